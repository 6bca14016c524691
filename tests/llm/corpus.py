"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    "row key_id key_hash copies kept bytes count label draw block epoch position weight quota "
    "offset n_tokens fingerprint root runs start end rank ids word score removed_spans _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no long word sequences with other seeds."""
    choice = random.Random(seed).choice
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
    ]
    return " ".join(
        "".join(choice(syllables) for _ in range(choice([1, 2, 3])))
        for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


LONG_TEXT = generate_text(1, 220_000)
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n", "web"),
    (4, "one", "books"),
    (5, generate_text(5, 150), "web"),
    (5, generate_text(5, 150), "web"),
    (6, generate_text(6, 150), "books"),
    (6, generate_text(7, 150), None),
    (None, generate_text(6, 150), "web"),
    (None, generate_text(8, 150), "web"),
    (None, None, None),
    (-(2**63), "ΣΟΦΟΣ İstanbul é   \x00 谢谢 😀 <|endoftext|>", "web"),
    (2**63 - 1, LONG_TEXT, "books"),
]
"""Nulls in every column; empty, blank and very long texts; duplicate rows and duplicate IDs."""
