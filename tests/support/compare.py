"""Compare results as unordered rows, allowing only for floating-point error."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerpulse.queries import load_expected_sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection


def run_reference_query(source: str | duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    """Run the SQL file ``name`` against a directory of tables or an existing DuckDB connection."""
    connection = connect_duckdb(source) if isinstance(source, str) else source
    return connection.sql(load_expected_sql(name)).to_arrow_table()


def collect_as_dicts(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dicts. Timestamps are in UTC regardless of the system time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result if isinstance(result, list) else result.to_pylist()


def _mask_floats(value: Any) -> Any:
    if isinstance(value, dict):
        return [(name, _mask_floats(value[name])) for name in sorted(value)]
    if isinstance(value, (list, tuple)):
        return [_mask_floats(item) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return "float" if isinstance(value, float) else value


def _extract_floats(value: Any) -> list[float]:
    if isinstance(value, dict):
        value = [value[name] for name in sorted(value)]
    if isinstance(value, (list, tuple)):
        return [number for item in value for number in _extract_floats(item)]
    return [value] if isinstance(value, float) else []


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, including duplicates, with a 1e-9 float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            (
                (repr(_mask_floats(row)), _extract_floats(row))
                for row in collect_as_dicts(result)
            )
        )
        for result in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for (row, floats), (expected_row, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert row == expected_row, f"\n   got {row}\nwanted {expected_row}"
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(floats, expected_floats)
        ), f"{row}\n   got {floats}\nwanted {expected_floats}"
