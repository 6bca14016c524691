"""Tests that batch splitting bounds a task's memory and output batch size without dropping rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ledgerpulse.llm.batches import BATCH_BYTES, map_batches, split_batch
from tests.llm.corpus import table


@pytest.mark.parametrize(
    ("rows", "budget", "most"), [(0, 100, 0), (50, 1000, 10), (3, 1, 1)]
)
def test_split_batch_preserves_rows_and_order(rows, budget, most):
    texts = [f"{n:096d}" for n in range(rows)]
    chunks = list(
        split_batch(pa.record_batch({"text": pa.array(texts, pa.string())}), budget)
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks), default=0) == most


def test_map_batches_preserves_output_spanning_multiple_batches(spark):
    num_repeats = BATCH_BYTES // 10

    def repeat_text(batch: pa.RecordBatch) -> list:
        return [batch["text"], pc.binary_repeat(batch["text"], num_repeats)]

    docs_df = table(spark, [(n, str(n)) for n in range(30)]).coalesce(1)
    repeated_df = map_batches(docs_df, repeat_text, "text string, repeated string")
    matching_rows = (
        repeated_df.filter(f"repeated = repeat(text, {num_repeats})")
        .select("text")
        .collect()
    )
    assert sorted(int(row.text) for row in matching_rows) == list(range(30))
