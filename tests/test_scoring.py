"""Tests for model scoring: timeouts, failures and the service protocol. No network is used."""

from __future__ import annotations

import asyncio
import json
import multiprocessing
import os
import re
import resource
import threading
import time

import pyarrow as pa
import pytest

from ledgerpulse.queries.decisions import score_events_remote
from ledgerpulse.scoring.events import REQUEST_FIELDS, score_events, with_requests

SCORER_RESPONSE = {"intent_class": "HOME", "risk_score": 0.25, "opportunity_score": 1.0}
TIMEOUT_RESPONSE = {"timed_out": True}
SCORER_REQUEST = dict.fromkeys(REQUEST_FIELDS) | {
    "kind": "APP",
    "description": 'é "x"\n',
}


def burn_cpu(seconds: float) -> None:
    deadline = time.thread_time() + seconds
    while time.thread_time() < deadline:
        pass


class ModelProcessLog:
    """JSON Lines log written by the model's process and read by the test."""

    def __init__(self, path):
        self._path = path

    def note(self, entry) -> None:
        with self._path.open("a") as file:
            file.write(json.dumps(entry) + "\n")

    def entries(self) -> list:
        return list(map(json.loads, self._path.read_text().splitlines()))


@pytest.fixture
def diary(tmp_path):
    return ModelProcessLog(tmp_path / "diary")


@pytest.fixture
def detected(spark):
    return spark.range(5).selectExpr(
        "'TRANSACTION' AS kind",
        "'c' AS customer_id",
        "string(NULL) AS event_id",
        "id AS ts_ms",
        "id AS amount",
        "string(NULL) AS description",
        "string(NULL) AS merchant_category",
        "'home_search' AS pattern_phase",
        "array('I-18') AS patterns",
        "0 AS balance",
        "0D AS estimated_monthly_income",
        "false AS has_investments",
        "false AS has_mortgage",
        "string(NULL) AS segment",
    )


def test_remote_scoring_warns_on_dry_run(spark, awkward_dir):
    with pytest.warns(UserWarning, match="Dry run"):
        score_events_remote(spark, awkward_dir)


def test_all_events_are_marked_scored_without_a_scorer(detected):
    scored_df = score_events(detected, None).select(
        "intent_class", "risk_score", "scored"
    )
    assert scored_df.distinct().collect() == [(None, 0.0, True)]


def count_voluntary_context_switches() -> int:
    """Count the voluntary context switches of this thread and terminated child processes."""
    targets = (resource.RUSAGE_THREAD, resource.RUSAGE_CHILDREN)
    return sum(resource.getrusage(target).ru_nvcsw for target in targets)
