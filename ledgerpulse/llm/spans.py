"""Remove byte ranges from documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from ledgerpulse.llm.documents import DOC_KEY, doc_key, text
from ledgerpulse.llm.workspace import materialise

REMOVAL_COLUMNS = ("removed_spans", "n_removed", "kept_bytes")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    A lambda that references a binary column directly would copy it for every array element.
    """
    return transform(array(value), func)[0]


def _merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans and return one sorted array of spans per document."""
    window = Window.partitionBy(DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.select(*DOC_KEY, "start", "end")
        .distinct()
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(cumulative_window))
        .groupBy(*DOC_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_list("span")).alias(output_col))
    )


def remove_spans(
    docs: DataFrame, spans: DataFrame, **extra_spans: DataFrame
) -> DataFrame:
    """Add ``REMOVAL_COLUMNS`` to ``docs``, given ``spans`` (document key, ``start``, ``end``).

    ``removed_spans`` holds the merged spans as half-open UTF-8 byte offsets into the original
    text, ``n_removed`` is their total length, and ``kept_bytes`` is the remaining content. Each
    DataFrame in ``extra_spans`` is merged and added as a column named after its keyword, but its
    spans are not removed. All spans are materialised eagerly, so their source tables are no longer
    needed after this call.
    """
    merged_spans = _merge_spans(spans, "removed_spans")
    for name, extra_df in extra_spans.items():
        merged_spans = merged_spans.join(_merge_spans(extra_df, name), DOC_KEY, "full")
    merged_spans = materialise(merged_spans)
    span_cols = [
        coalesce(name, array()).alias(name) for name in ("removed_spans", *extra_spans)
    ]
    removed = col("removed_spans")
    num_removed = aggregate(
        removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )

    def extract_kept_bytes(content: Column) -> Column:
        kept_segments = zip_with(
            array_prepend(removed["end"], 0),
            array_append(removed["start"], length(content)),
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(kept_segments, "").cast("binary")

    return (
        docs.drop(*REMOVAL_COLUMNS, *extra_spans)
        .select(*doc_key(), struct("*").alias("row"))
        .join(merged_spans, DOC_KEY, "left")
        .select("row.*", *span_cols)
        .withColumns(
            {
                "n_removed": num_removed,
                "kept_bytes": bind_once(text().cast("binary"), extract_kept_bytes),
            }
        )
    )
