"""Distributed traversal of linked chains that are too long for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpulse.operators.joins import is_broadcastable, salted_join
from ledgerpulse.sinks.folders import ScratchSpace

_BY_LINK = ["customer_id", "link"]
_BY_TARGET = ["customer_id", "target"]
_LINK_NAME_BYTES = 200


def find_reachable_links(
    links: DataFrame, start_condition: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the materialized ``links`` reachable from those matching ``start_condition``.

    Within a customer, each row has a key ``link`` and its successor's key ``target``; the successor
    need not exist. Pointer jumping doubles the distance in each iteration, so chains of n links
    take log2(n) joins. Multiple links may share a target.

    Links compress so well that Spark would auto-broadcast them all in every iteration. Explicit
    join hints ensure that only the reached keys go through the driver, and only while they are few.
    """
    reached = links.filter(start_condition).select(_BY_LINK)
    pointers = links.select(*_BY_LINK, "target")
    while True:
        join_hint = (
            "broadcast" if is_broadcastable(reached, _LINK_NAME_BYTES) else "merge"
        )
        targets = pointers.join(reached.hint(join_hint), _BY_LINK, "left_semi").select(
            _BY_TARGET
        )
        existing_targets = links.join(
            targets.toDF(*_BY_LINK).hint(join_hint), _BY_LINK, "left_semi"
        )
        frontier = scratch.save(existing_targets.select(_BY_LINK))
        if frontier.isEmpty():
            return links.join(reached.hint(join_hint), _BY_LINK, "left_semi")
        reached = reached.unionByName(frontier)
        next_hops = pointers.selectExpr(
            "customer_id", "link AS target", "target AS beyond"
        )
        two_hop_paths = salted_join(
            pointers, next_hops, _BY_TARGET, spread_by=["link"], may_broadcast=False
        )
        pointers = scratch.save(two_hop_paths.selectExpr(*_BY_LINK, "beyond AS target"))
