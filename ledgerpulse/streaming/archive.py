"""Archive raw records from the nine topics to a table from which any job can be replayed."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerpulse.sources.schemas import ALL_FEEDS
from ledgerpulse.sources.topics import TopicSource, as_source
from ledgerpulse.streaming.batches import create_stream_writer


def start_archive(
    spark: SparkSession,
    source: str | TopicSource,
    output_dir: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every delivered record to ``output_dir`` exactly once, partitioned by topic."""
    raw_df = as_source(source).subscribe(spark, ALL_FEEDS, checkpoint)
    return (
        create_stream_writer(raw_df, checkpoint, interval)
        .partitionBy("topic")
        .start(output_dir, "parquet")
    )
