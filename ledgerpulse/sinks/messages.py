"""Sinks for DataFrames with ``msg_key`` and ``message`` columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.sinks.tables import get_current_version_paths, write_table

MESSAGE_CODEC = "zstd"
"""Consecutive messages are nearly identical, and Snappy compresses such long repeats poorly."""

# Keep row groups small: a message can be 100 KB, and Parquet readers load up to a row group at once.
# Messages are unique, so dictionary encoding would build a dictionary only to discard it.
_MESSAGE_WRITE_OPTIONS = {
    "compression": MESSAGE_CODEC,
    "parquet.block.row.count.limit": "500",
    "parquet.enable.dictionary#message": "false",
}

DEFAULT_MESSAGE_BYTES = 1_000_000
_RECORD_OVERHEAD_BYTES = 16_384

ARRIVAL = "struct(tick, seq) AS arrival"
"""Optional column holding a message's position in its customer's arrival order."""

_ARRIVAL_HEADERS = """array(
    struct('arrival-tick' AS key, binary(string(arrival.tick)) AS value),
    struct('arrival-seq' AS key, binary(string(arrival.seq)) AS value)) AS headers"""


class SinkPartitioning(Enum):
    """The input partitioning that a sink requires."""

    ANY = auto()
    BY_CUSTOMER = auto()
    """All of a customer's rows are in one partition, sorted by arrival."""
    BY_RANGE = auto()
    """Evenly sized ranges of customer and arrival, so a skewed customer spans several partitions."""

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df``. Call this before rendering messages, which are much larger.

        Range partitioning evaluates ``df`` twice, so materialise expensive inputs first.
        """
        sort_columns = ("customer_id", "tick", "seq")
        if self is SinkPartitioning.BY_CUSTOMER:
            return df.repartition("customer_id").sortWithinPartitions(*sort_columns)
        if self is SinkPartitioning.BY_RANGE:
            return df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        return df


class Sink(Protocol):
    order: SinkPartitioning

    def write(self, df: DataFrame, run_id: str) -> None:
        """Write one run or micro-batch, which may be a retry of an interrupted one."""


@dataclass(frozen=True)
class FolderSink:
    """An idempotent sink that writes one table per run. A retry overwrites that run's table."""

    path: str
    order = SinkPartitioning.ANY

    def write(self, df: DataFrame, run_id: str) -> None:
        options = _MESSAGE_WRITE_OPTIONS if "message" in df.columns else None
        write_table(df.drop("arrival"), f"{self.path}/run-{run_id}", options=options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all completed runs."""
        run_paths = get_current_version_paths(spark, f"{self.path}/run-*")
        if not run_paths:
            raise LookupError(f"Nothing has been written to {self.path} yet")
        return spark.read.parquet(*run_paths)


@dataclass(frozen=True)
class KafkaSink:
    """A Kafka sink with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    Messages are never truncated: one that exceeds ``max_message_bytes`` fails the job, reporting
    its key and size. Increase that limit together with the topic's ``max.message.bytes``.

    Each customer's messages are sent by a single task to preserve arrival order. A backfill can set
    ``parallel`` to spread them across tasks. In both modes, consumers can sort and deduplicate a
    customer's messages using the integers in the ``arrival-tick`` and ``arrival-seq`` headers.
    """

    bootstrap_servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    max_message_bytes: int = DEFAULT_MESSAGE_BYTES
    parallel: bool = False

    @property
    def order(self) -> SinkPartitioning:
        return (
            SinkPartitioning.BY_RANGE if self.parallel else SinkPartitioning.BY_CUSTOMER
        )

    def records(self, df: DataFrame) -> DataFrame:
        """Build the Kafka ``key``, ``value`` and ``headers``, preserving partitioning and order."""
        headers = [_ARRIVAL_HEADERS] if "arrival" in df.columns else []
        size_expr = "octet_length(message)"
        max_bytes = self.max_message_bytes
        error_expr = f"""raise_error(format_string(
            'The message for %s has %d bytes; max_message_bytes is {max_bytes}', msg_key, {size_expr}))"""
        value_expr = f"IF({size_expr} > {max_bytes}, {error_expr}, message) AS value"
        return df.selectExpr("msg_key AS key", value_expr, *headers)

    def write(self, df: DataFrame, run_id: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.max.request.size": str(
                self.max_message_bytes + _RECORD_OVERHEAD_BYTES
            ),
            "topic": self.topic,
            **self.options,
        }
        self.records(df).write.format("kafka").options(**options).save()


def as_sink(output: str | Sink) -> Sink:
    """Wrap a path in a ``FolderSink``, or return an existing sink unchanged."""
    return FolderSink(output) if isinstance(output, str) else output
