"""Model persistence. Models are versioned like result tables, so retraining never overwrites one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ledgerpulse.sinks.tables import locate_table, new_version


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    with new_version(spark, path) as folder:
        model.save(f"{folder}/pipeline")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version saved at ``path``."""
    return PipelineModel.load(f"{locate_table(spark, path)}/pipeline")
