"""Helpers for building Spark SQL expression strings.

Definitions in this library are SQL strings rather than ``Column`` objects: a string can be a module
constant, an analyst can read it, and a whole expression reaches the JVM in one call.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return f"{int(value)}L"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build a predicate that is true when ``value`` exactly matches a string in ``choices``."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def array(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a SQL struct from the given field names and expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def not_blank(text: str) -> str:
    """Build a predicate for non-null, non-blank ``text``; non-breaking spaces count as content."""
    return rf"coalesce({text} RLIKE r'\P{{javaWhitespace}}', false)"


def extract_identifiers(expressions: Iterable[str]) -> set[str]:
    """Return all word tokens in ``expressions``, a superset of the columns they reference."""
    return set(re.findall(r"\w+", " ".join(expressions)))


def extract_column_names(expressions: Iterable[str]) -> set[str]:
    """Approximate the referenced columns, ignoring string literals, struct fields and aliases."""
    return extract_identifiers(
        re.sub(r"'[^']*'|\.\w+|\bAS \w+", " ", sql) for sql in expressions
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns defined before it."""
    if not expressions:
        return rows
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_column_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via a generator so that Catalyst cannot inline it into filters."""
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def explode_once(rows: DataFrame, array_expr: str, name: str) -> DataFrame:
    """Explode an expensive array. Plain ``explode`` would recompute it to filter empty arrays."""
    return rows.selectExpr("*", f"explode_outer({array_expr}) AS {name}").filter(
        f"{name} IS NOT NULL"
    )


def unnest(rows: DataFrame, column: str) -> DataFrame:
    """Select a struct column's fields as top-level columns, dropping rows where it is null."""
    return rows.filter(f"{column} IS NOT NULL").selectExpr(f"{column}.*")


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls. None entries are skipped."""
    result_df, *other_dfs = (df for df in dfs if df is not None)
    for other_df in other_dfs:
        result_df = result_df.unionByName(other_df, allowMissingColumns=True)
    return result_df
