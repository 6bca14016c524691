"""Determine which account snapshots set a customer's balance.

A snapshot is effective only if the balance is exactly 0 when it arrives, and overwriting a zero
balance is the same as adding to it. So once the effective snapshots are known, the balance is a
plain running sum.

Let *flow* be the running sum of transactions alone. Initially the balance is 0 wherever the flow is
0. After a snapshot ``s`` is applied at flow ``f``, it is 0 wherever the flow is ``f - s``. The
effective snapshots therefore form a chain, in which each is the first to arrive at the flow
where the balance set by its predecessor returns to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, aliased_columns, union_all
from ledgerpulse.operators.chains import find_reachable_links
from ledgerpulse.operators.running import Feature, with_running_features, count, total
from ledgerpulse.operators.slicing import SlicePlan
from ledgerpulse.operators.timeline import tag_arrivals, select_profile_updates
from ledgerpulse.sources.schemas import ACCOUNTS, MONEY_TOTAL, TRANSACTIONS

_CUMULATIVE_FLOW = Feature(running={"flow": total("amount", MONEY_TOTAL)})
_SNAPSHOTS_PER_FLOW_LEVEL = Feature(
    per={"flow_level": "level"}, running={"visits": count("arrives")}
)


def effective_snapshots(
    transactions: DataFrame,
    accounts: DataFrame,
    slice_plan: SlicePlan,
    opening_balances: DataFrame | None = None,
) -> DataFrame:
    """Return ``customer_id``, ``tick``, ``seq`` and the ``snapshot`` amount of effective snapshots.

    ``opening_balances`` carries balances forward from a previous run, as rows with an ``amount``.
    """
    payments = tag_arrivals(transactions, TRANSACTIONS.kind, "amount")
    reported_balances = select_profile_updates(
        accounts, ACCOUNTS, "current_balance AS snapshot"
    )
    events = union_all([payments, reported_balances, opening_balances]).filter(
        "amount != 0 OR snapshot != 0"
    )
    zero_balance_flow = f"CAST(flow - snapshot AS {MONEY_TOTAL}) AS used_up_at"
    snapshots = (
        with_running_features(events, [_CUMULATIVE_FLOW], slice_plan)
        .filter("snapshot IS NOT NULL")
        .selectExpr("customer_id", "tick", "seq", "snapshot", "flow", zero_balance_flow)
    )
    if slice_plan.is_cut:
        snapshots = slice_plan.scratch.save(snapshots)
        slice_plan = slice_plan.narrowed_to(snapshots)
    if not slice_plan.is_cut:
        return _traverse_chains_locally(snapshots)
    non_skewed = snapshots.join(slice_plan.cuts.table, "customer_id", "left_anti")
    skewed = snapshots.join(slice_plan.cuts.table, "customer_id", "left_semi")
    return _traverse_chains_locally(non_skewed).unionByName(
        _traverse_chains_by_pointer_jumping(skewed, slice_plan)
    )


def _traverse_chains_locally(snapshots: DataFrame) -> DataFrame:
    """Traverse each chain sequentially, for customers whose rows are known to fit in one task."""
    chain = f"""aggregate(
        candidates,
        struct(CAST(0 AS {MONEY_TOTAL}) AS zero_at, slice(candidates, 1, 0) AS taken),
        (chain, candidate) -> IF(
            candidate.flow = chain.zero_at,
            struct(candidate.used_up_at AS zero_at, concat(chain.taken, array(candidate)) AS taken),
            chain),
        chain -> chain.taken)"""
    candidates = (
        "sort_array(collect_list(struct(tick, seq, snapshot, flow, used_up_at)))"
    )
    return (
        snapshots.groupBy("customer_id")
        .agg(*aliased_columns(candidates=candidates))
        .selectExpr("customer_id", f"inline({chain})")
        .select("customer_id", "tick", "seq", "snapshot")
    )


def _traverse_chains_by_pointer_jumping(
    snapshots: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    """Traverse the chains of skewed customers by pointer jumping: n links take log2(n) joins.

    A snapshot is keyed by its flow and the running count of snapshots at that flow. Its successor's
    key can then be derived without lookahead: the next occurrence of the flow at which the balance
    returns to 0.
    """
    endpoints = snapshots.selectExpr(
        "*", "stack(2, true, flow, false, used_up_at) AS (arrives, level)"
    )
    links = slice_plan.scratch.save(
        extend(
            with_running_features(endpoints, [_SNAPSHOTS_PER_FLOW_LEVEL], slice_plan),
            visit="IF(arrives, visits, visits + 1)",
        )
        .groupBy(*slice_plan.partition, "tick", "seq", "snapshot")
        .agg(
            *aliased_columns(
                link="max(IF(arrives, struct(level, visit), NULL))",
                target="max(IF(arrives, NULL, struct(level, visit)))",
            )
        )
    )
    chains = find_reachable_links(
        links, "link.level = 0 AND link.visit = 1", slice_plan.scratch
    )
    return chains.select("customer_id", "tick", "seq", "snapshot")
