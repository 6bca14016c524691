"""Tests for chain traversal by pointer doubling."""

from __future__ import annotations

import re

import pytest

from ledgerpulse.operators import joins
from ledgerpulse.operators.chains import find_reachable_links
from ledgerpulse.sinks.folders import ScratchSpace


@pytest.mark.parametrize("few_reached", [True, False])
def test_links_table_is_not_broadcast(spark, saved_plans, monkeypatch, few_reached):
    if not few_reached:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    links_df = spark.range(40).selectExpr(
        "'c' AS customer_id", "id AS link", "id + 10 AS target"
    )
    with ScratchSpace(spark) as scratch:
        reachable_df = find_reachable_links(scratch.save(links_df), "link = 3", scratch)
        assert sorted(row.link for row in reachable_df.collect()) == [3, 13, 23, 33]
    join_types = re.findall(
        r"BroadcastHashJoin \[customer_id#.*\], (\w+), Build", "".join(saved_plans)
    )
    assert set(join_types) == ({"LeftSemi"} if few_reached else set())
