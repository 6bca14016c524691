"""Tests for temporary Spark config overrides and background actions."""

from __future__ import annotations

from threading import Barrier

import pytest

from ledgerpulse.session import meanwhile, setting


@pytest.mark.parametrize(
    "name", ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
)
def test_setting_is_restored_even_if_previously_unset(spark, name):
    original_value = spark.conf.get(name, None)
    with pytest.raises(KeyError), setting(spark, name, "3"):
        assert spark.conf.get(name) == "3"
        raise KeyError
    assert spark.conf.get(name, None) == original_value


def test_background_action_runs_concurrently_and_inherits_job_group(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)
    job_groups = []

    def record_job_group():
        barrier.wait()
        job_groups.append(sc.getLocalProperty("spark.jobGroup.id"))

    sc.setLocalProperty("spark.jobGroup.id", "a stream")
    try:
        with meanwhile(spark, record_job_group):
            barrier.wait()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["a stream"]


def test_background_action_error_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass
