from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return ``EDGE_CASE_ROWS`` via Parquet, plus columns that collide with operator columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """Return the path to a realistic dataset of 200 documents."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
