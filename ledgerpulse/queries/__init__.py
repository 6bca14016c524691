"""Predefined queries: each takes a SparkSession and a directory of tables and returns a DataFrame.

They run the operators and jobs with fixed settings. Queries that write output use a new directory
under ``spark.checkpoint.dir`` and return the written data. The ``sql`` directory contains DuckDB
reference implementations that the tests compare results against.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime
from pathlib import Path

REPORTING_DATE = datetime(2025, 7, 1, tzinfo=UTC)
"""The cutoff at which the queries compute baselines, split incremental runs and start streams."""

EVENT_KEY = ("kind", "seq", "customer_id")

_SQL_FOLDER = Path(__file__).parent / "sql"


def load_expected_sql(name: str) -> str:
    """Load the DuckDB query in ``sql/<name>.sql``, with its ``-- uses:`` dependencies as CTEs."""
    statements: dict[str, str] = {}

    def load(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in statements:
                    load(dependency)
        statements[cte_name] = sql

    load(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
