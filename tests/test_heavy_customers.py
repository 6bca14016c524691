"""Data skew tests: slicing a hot customer key spreads its rows across tasks without changing results."""

from __future__ import annotations

import json
import re
import time
from itertools import accumulate as running_sums

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerpulse.operators.enrichment import DECISION_FEATURES
from ledgerpulse.operators.joins import salted_join
from ledgerpulse.operators.running import (
    Feature,
    with_running_features,
    count,
    running_last,
    total,
)
from ledgerpulse.operators.slicing import SLICE_ROWS_SETTING, plan_slices
from ledgerpulse.profile import master, weeks
from ledgerpulse.profile.build import build_profile_history
from ledgerpulse.profile.state import ProfileRun, ProfileStore
from ledgerpulse.queries import alerts, decisions, feeds, market, profiles
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sources.landed import LandedFeeds
from tests.support.bank import START, BankDataBuilder
from tests.support.compare import (
    assert_same_rows,
    run_reference_query,
    collect_as_dicts,
)

pytestmark = pytest.mark.usefixtures("tiny_slices")


def test_sliced_market_series_matches_reference_sql(spark, sample_dir):
    context_df = market.market_context(spark, sample_dir)
    assert_same_rows(context_df, run_reference_query(sample_dir, "market_context"))


def test_hot_key_with_identical_timestamps_is_distributed_evenly(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'heavy', string(id % 2000)) AS customer_id",
        "7L AS tick",
        "id AS seq",
    )
    slice_plan = plan_slices(df, "customer_id")
    assert slice_plan.cuts.few_keys == ("heavy",)
    assert (
        slice_plan.cuts.most_per_key > 64
    ), "the search for a row's slice should need two levels"

    numbered_df = with_running_features(
        df, [Feature(running={"place": count("true")})], slice_plan
    )
    hot_key_rows = collect_as_dicts(
        numbered_df.selectExpr("*", "spark_partition_id() AS task").where("slice >= 0")
    )
    assert len(hot_key_rows) == 10_000
    assert all(row["place"] == row["seq"] // 3 + 1 for row in hot_key_rows)
    partition_ids = [row["task"] for row in hot_key_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 400


def test_window_passes_over_hot_key_scale_linearly_with_dependency_depth(spark):
    window_counts = []

    class CountingScratch(ScratchSpace):
        def save(self, df):
            window_counts.append(
                df._jdf.queryExecution().optimizedPlan().toString().count("Window [")
            )
            return super().save(df)

    df = spark.range(500).selectExpr(
        "'c' AS customer_id", "id AS tick", "id AS seq", "1L AS s0"
    )
    slice_plan = plan_slices(df, "customer_id", CountingScratch(spark))
    window_counts.clear()
    depth, features, expected = 6, (), [1] * 500
    for n in range(depth):
        features = (
            Feature(needs=features, running={f"s{n + 1}": total(f"s{n}", "bigint")}),
        )
        expected = list(running_sums(expected))
    assert (
        sorted(
            row[f"s{depth}"]
            for row in with_running_features(df, features, slice_plan).collect()
        )
        == expected
    )
    assert (
        sum(window_counts) < 3 * depth
    ), "two passes over the rows and one over the slices for each"


def test_detects_hot_key_caused_by_explode(spark, tmp_path):
    spark.range(100).selectExpr("'c' AS customer_id", "id AS tick").write.parquet(
        f"{tmp_path}/t"
    )
    df = spark.read.parquet(f"{tmp_path}/t").selectExpr(
        "*", "explode(sequence(1L, 12L)) AS seq"
    )
    assert plan_slices(df, "customer_id", repeated=True).is_cut


def test_salted_join_distributes_hot_key_and_preserves_all_rows(many_partitions):
    skewed_df = many_partitions.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    even_keys_df = many_partitions.range(0, 30_000, 2).selectExpr(
        "id AS key", "id + 1 AS value"
    )
    joined_df = salted_join(
        skewed_df, even_keys_df, ["key"], spread_by=["id"], how="left"
    )
    actual = (
        joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    )
    assert sorted(actual.id) == list(range(30_000))
    assert actual.value.equals((actual.key + 1).where(actual.key % 2 == 0))
    assert actual.task.value_counts().max() < 1.5 * 30_000 / 12


@pytest.mark.parametrize("folder", ["plain", "with a space and 100%"])
def test_detects_hot_key_in_small_highly_compressed_file(spark, tmp_path, folder):
    spark.conf.set(SLICE_ROWS_SETTING, "1000")
    path = tmp_path / folder / "rows.parquet"
    path.parent.mkdir()
    pq.write_table(
        pa.table(
            {
                "customer_id": ["heavy"] * 30_000,
                "tick": [7] * 30_000,
                "seq": range(30_000),
            }
        ),
        path,
        use_dictionary=["customer_id", "tick"],
        column_encoding={"seq": "DELTA_BINARY_PACKED"},
    )
    assert path.stat().st_size < 3000
    assert plan_slices(spark.read.parquet(str(path)), "customer_id").cuts.few_keys == (
        "heavy",
    )


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(5000).selectExpr(
        "string(id % 500) AS customer_id", "id AS tick", "id AS seq"
    )
    assert not plan_slices(df, "customer_id").is_cut


def test_running_balance_is_reinitialized_each_time_it_reaches_zero(spark, tmp_path):
    bank, expected = BankDataBuilder(), {}
    for day in range(1, 121):
        bank.account("sweeper", day)
        bank.account("sweeper", 5000)
        expected[bank.pay("sweeper", -0.5)] = day - 0.5
        expected[bank.pay("sweeper", 0.5 - day)] = 0
    balances = collect_as_dicts(profiles.running_balance(spark, bank.land(tmp_path)))
    assert {row["seq"]: row["balance"] for row in balances} == expected


def advance_profile_store(store, feeds, run_id, *columns) -> list:
    """Advance the profile store by one run and return the emitted events."""
    events = []
    store.advance(
        feeds, str(run_id), columns, lambda df, _: events.extend(df.collect())
    )
    return events


def add_app_events(bank, screen_counts, average=0.0) -> dict[int, float]:
    """Add one app event per screen count; return the expected moving average by ``seq``."""
    expected = {}
    for n in screen_counts:
        average = 0.9 * average + 0.1 * n if average else n
        expected[bank.use_app("kiosk", at=START, screens_visited_n=n)] = average
    return expected


def test_customer_with_20k_cards_is_processed_within_time_limit(spark, tmp_path):
    spark.conf.set(SLICE_ROWS_SETTING, "50000")
    first_batch = BankDataBuilder()
    second_batch = BankDataBuilder()
    for i in range(20_000):
        first_batch.card(
            "fleet", f"k{i}", plafond_limit=1000, plafond_used=900 * (i == 7)
        )
    first_batch.pay("fleet", -1)
    second_batch.card("fleet", "k8", plafond_used=5)
    second_batch.pay("fleet", -1)
    first_dir = first_batch.land(tmp_path / "first")
    start_time = time.monotonic()

    assert [
        row.card_id for row in alerts.card_limit_usage(spark, first_dir).collect()
    ] == ["k7"]
    assert decisions.detect_patterns(spark, first_dir).first().patterns == ["I-16:k7"]
    store = ProfileStore(spark, f"{tmp_path}/state", [master.CREDIT_CARDS])
    actual = []
    columns = ["size(credit_cards)", "array_remove(credit_cards.plafond_used, 0)"]
    for run_id, input_dir in enumerate(
        [first_dir, second_batch.land(tmp_path / "second")]
    ):
        actual += advance_profile_store(
            store, LandedFeeds(spark, input_dir), run_id, *columns
        )
    assert actual == [(20_000, [900]), (20_000, [900, 5])]
    assert (
        time.monotonic() - start_time < 180
    ), "a wallet after every update would take half an hour"


def test_slicing_does_not_change_full_profiles(spark, tmp_path):
    bank = BankDataBuilder()
    expected = {}
    spend_by_category = {}
    for i in range(600):
        if i % 250 == 100:
            bank.baseline("heavy", i)
            spend_by_category = {}
        category = "rare" if i % 200 == 5 else f"common {i % 3}"
        spend_by_category = {
            **spend_by_category,
            category: spend_by_category.get(category, 0) + 2,
        }
        expected[bank.pay("heavy", -2, merchant_category=category)] = spend_by_category
    messages = decisions.publish_full_profiles(spark, bank.land(tmp_path)).collect()
    snapshots = {
        row.seq: json.loads(row.message)["profileSnapshot"] for row in messages
    }
    assert len(messages) == len(expected)
    assert {
        seq: profile["merchantCatAmounts30d"] for seq, profile in snapshots.items()
    } == expected


def test_key_with_wide_rows_is_sliced_despite_small_row_share(spark):
    spark.conf.set(SLICE_ROWS_SETTING, "1000")
    df = spark.range(200_000).selectExpr(
        "IF(id % 40 = 0, 'heavy', string(id % 2000)) AS customer_id",
        "id AS tick",
        "id AS seq",
    )
    slice_plan = plan_slices(df, "customer_id", wide=True)
    assert slice_plan.cuts.few_keys == ("heavy",)
    sizes_df = slice_plan.assign(df).groupBy(slice_plan.partition).count()
    assert sizes_df.selectExpr("max(count)").first()[0] < 1000


@pytest.mark.parametrize("listed_keys", [100, 0])
def test_unsliced_customers_are_shuffled_without_slice_state(
    spark, awkward_dir, monkeypatch, listed_keys
):
    monkeypatch.setattr("ledgerpulse.operators.slicing._MAX_LISTED_KEYS", listed_keys)
    result_df = profiles.adopt_baseline(spark, awkward_dir)
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    shuffles = re.findall(r"RepartitionByExpression \[(.*)\]", plan)
    assert sorted("slice" in keys for keys in shuffles) == [False, True]
    assert_same_rows(result_df, run_reference_query(awkward_dir, "adopt_baseline"))


def test_wide_row_slices_are_smaller_than_average_task_size(spark):
    spark.conf.set(SLICE_ROWS_SETTING, "1000")
    df = spark.range(60_000).selectExpr(
        "IF(id % 40 = 0, 'heavy', string(id % 6000)) AS customer_id",
        "id AS tick",
        "id AS seq",
    )
    slice_plan = plan_slices(df, "customer_id", wide=True)
    sizes_df = slice_plan.assign(df).groupBy(slice_plan.partition).count()
    assert sizes_df.selectExpr("max(count)").first()[0] < 60_000 / slice_plan.tasks


def get_peak_sort_memory(plan) -> int:
    """Return the summed peak memory, in bytes, of all Sort nodes in an executed plan."""
    node_bytes = (
        plan.metrics().apply("peakMemory").value() if plan.nodeName() == "Sort" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        get_peak_sort_memory(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize("held", ["credit_cards", "all_cards"])
def test_sort_memory_does_not_scale_with_cards_times_payments(
    many_partitions, tmp_path, held
):
    def measure_sort_memory(cards: int) -> int:
        bank = BankDataBuilder()
        for i in range(cards):
            bank.card("fleet", f"k{i}", plafond_limit=1000)
        for _ in range(2000):
            bank.pay("fleet", -1)
        feeds = LandedFeeds(many_partitions, bank.land(tmp_path / str(cards)))
        features = [*DECISION_FEATURES, master.ALL_CARDS]
        columns = [f"size({held}) AS cards"]
        run = ProfileRun(
            feeds,
            None,
            features,
            ScratchSpace(many_partitions),
            columns=columns,
            wide=True,
        )
        assert [row.event.cards for row in run._history.collect() if row.event] == [
            cards
        ] * 2000
        return get_peak_sort_memory(run._history._jdf.queryExecution().executedPlan())

    assert measure_sort_memory(cards=200) < 1.5 * measure_sort_memory(cards=1)


def test_wide_row_slices_do_not_share_partitions_with_other_customers(spark, tmp_path):
    bank, expected = BankDataBuilder(), {}
    for i in range(200):
        expected[bank.pay("heavy", -1)] = i + 1
        expected[bank.pay(f"light{i}", -1)] = 1
    feeds = LandedFeeds(spark, bank.land(tmp_path))
    history_df, _ = build_profile_history(feeds, [weeks.EVENT_COUNT], wide=True)
    rows = history_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted((row.seq, row.event_count) for row in rows) == sorted(
        expected.items()
    )
    hot_key_partitions = {row.task for row in rows if row.customer_id == "heavy"}
    assert len(hot_key_partitions) > 1
    assert hot_key_partitions.isdisjoint(
        row.task for row in rows if row.customer_id != "heavy"
    )


def test_bulky_feature_is_computed_before_its_dependents(spark):
    items_expr = "IF(seq % 100 = 0, sequence(0, seq), NULL)"
    items_feature = Feature(running={"items": running_last(items_expr)}, bulky=True)
    dependent_feature = Feature(
        needs=(items_feature,), running={"seen": total("size(items)", "bigint")}
    )
    df = spark.range(500).selectExpr("'c' AS customer_id", "id AS tick", "id AS seq")
    actual = (
        with_running_features(df, [dependent_feature], plan_slices(df, "customer_id"))
        .select("seen")
        .collect()
    )
    sizes = (seq // 100 * 100 + 1 for seq in range(500))
    assert sorted(row.seen for row in actual) == list(running_sums(sizes))
