"""Scratch tables whose data can be replaced without rebuilding the query plans that read them.

Building the profile plans takes longer than running them on a small micro-batch. A stream
therefore builds them once over refreshable tables and reloads those tables for each batch.
"""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from ledgerpulse.functions.sql import aliased_columns
from ledgerpulse.sinks.folders import Folder, ScratchSpace


def write_observed(rows: DataFrame, folder: Folder, **metrics: str) -> dict[str, Any]:
    """Append ``rows`` to a folder and return the observed row count (``size``) and ``metrics``."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *aliased_columns(size="count(*)", **metrics)
    )
    observed_df.write.mode("append").parquet(folder.path)
    return observation.get


class RefreshableTable:
    """A scratch table whose ``rows`` DataFrame and all derived plans read the latest data."""

    def __init__(self, scratch: ScratchSpace, schema: StructType):
        self._folder = scratch.folder()
        self.rows = scratch.spark.read.schema(schema).parquet(self._folder.path)
        self.size = 0

    def clear(self) -> None:
        self._folder.clear()
        self.size = 0
        self._list_files()

    def add(self, rows: DataFrame, **metrics: str) -> dict[str, Any]:
        """Append ``rows`` and return the SQL aggregates in ``metrics``, computed over those rows."""
        observed_metrics = write_observed(rows, self._folder, **metrics)
        self.size += observed_metrics["size"]
        self._list_files()
        return observed_metrics

    def fill(self, rows: DataFrame, **metrics: str) -> dict[str, Any]:
        """Overwrite the table with ``rows`` and return the same metrics as ``add``."""
        self._folder.clear()
        self.size = 0
        return self.add(rows, **metrics)

    def _list_files(self) -> None:
        """Refresh the file index shared by all plans over ``rows``, using a temporary view."""
        view_name = f"standing_{uuid.uuid4().hex}"
        catalog = self.rows.sparkSession.catalog
        self.rows.createTempView(view_name)
        catalog.refreshTable(view_name)
        catalog.dropTempView(view_name)
