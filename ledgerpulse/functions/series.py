"""SQL expressions for short, evenly spaced time series stored as arrays, oldest value first."""

from __future__ import annotations


def slope(values: str) -> str:
    """Return SQL for the least-squares slope of ``values`` by index; 0 for fewer than two points.

    The first value is subtracted from every value, so a constant series gives exactly 0.
    """
    n = f"double(size({values}))"
    weighted_terms = (
        f"transform({values}, (y, x) -> (x - ({n} - 1) / 2) * double(y - {values}[0]))"
    )
    numerator = f"aggregate({weighted_terms}, 0D, (total, term) -> total + term)"
    return f"IF({n} < 2, 0D, {numerator} / ({n} * ({n} * {n} - 1) / 12))"
