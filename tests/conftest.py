from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgerpulse.operators.slicing import SLICE_ROWS_SETTING
from ledgerpulse.session import build_session
from ledgerpulse.sinks.folders import ScratchSpace
from tests.support.awkward import generate_edge_case_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ledgerpulse-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a realistic dataset of about 100 customers."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_bank(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory) -> str:
    return awkward.land(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so customers with more than about 100 rows count as skewed keys."""
    spark.conf.set(SLICE_ROWS_SETTING, "40")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def many_partitions(spark):
    """Return a session without AQE partition coalescing, skew splitting or automatic broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


@pytest.fixture
def saved_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each scratch table saved during the test."""
    plans, original_save = [], ScratchSpace.save

    def record_plan_and_save(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchSpace, "save", record_plan_and_save)
    return plans
