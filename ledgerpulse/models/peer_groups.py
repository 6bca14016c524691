"""Cluster customers by their share of spending per category, using k-means.

Spending mixes and centroids are stored in long format, so the number of categories is unbounded.
Spark's k-means assigns initial clusters from low-dimensional feature vectors. Exact iterations over
the full tables then reassign customers until almost all belong to their nearest centroid.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import array, extend, literal, aliased_columns, is_in
from ledgerpulse.operators.joins import salted_join
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.tables import write_table
from ledgerpulse.sources.schemas import MONEY_TOTAL
from ledgerpulse.vocabulary import NON_SPENDING_CATEGORIES

PEER_GROUPS = 8

# The most frequent categories each get a vector dimension; the rest are hashed into shared buckets.
_OWN_PLACES, _SHARED_PLACES = 96, 32
_CUSTOMERS_PER_TASK = 100_000
_SETTLED_SHARE, _NEARER_BY = 0.995, 1e-4


def compute_spending_mix(transactions: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``spent`` per customer and ``category``, with its ``share`` of their ``outflow``."""
    spending = transactions.filter(
        f"""customer_id IS NOT NULL AND amount < 0 AND merchant_category != ''
            AND NOT {is_in("merchant_category", NON_SPENDING_CATEGORIES)}"""
    )
    by_category = spending.groupBy(
        "customer_id", *aliased_columns(category="merchant_category")
    )
    category_spend = scratch.save(
        by_category.agg(*aliased_columns(spent="sum(-amount)"))
    )
    totals = category_spend.groupBy("customer_id").agg(
        *aliased_columns(outflow=f"CAST(sum(spent) AS {MONEY_TOTAL})")
    )
    spending_mix = salted_join(
        category_spend, totals, ["customer_id"], spread_by=["category"]
    )
    return scratch.save(extend(spending_mix, share="double(spent) / double(outflow)"))


def peer_groups(
    transactions: DataFrame, output: str, num_clusters: int = PEER_GROUPS
) -> DataFrame:
    """Return each spending customer's ``cluster`` and their ``distance`` from its centroid.

    Writes the assignments to ``members`` under ``output``, and the centroids to ``centres`` as the
    mean ``share`` per cluster and category.
    """
    with ScratchSpace(transactions.sparkSession) as scratch:
        spending_mix = compute_spending_mix(transactions, scratch)
        assignments = scratch.save(
            _assign_initial_clusters(
                scratch.save(_build_feature_vectors(spending_mix)), num_clusters
            )
        )
        while True:
            centroids = scratch.save(_compute_centroids(spending_mix, assignments))
            distances = scratch.save(
                _with_centroid_distances(spending_mix, assignments, centroids)
            )
            needs_reassignment = f"avg(int(distance - nearest.distance <= {_NEARER_BY})) < {_SETTLED_SHARE}"
            if not distances.selectExpr(needs_reassignment).first()[0]:
                break
            assignments = distances.select("customer_id", "nearest.cluster")
        write_table(centroids, f"{output}/centres")
        return write_table(distances.drop("nearest"), f"{output}/members")


def _build_feature_vectors(spending_mix: DataFrame) -> DataFrame:
    """Encode each customer's ``shares`` as a short, fixed-length array."""
    counts = spending_mix.groupBy(*aliased_columns(code="xxhash64(category)")).count()
    top_hashes = [
        literal(row.code)
        for row in counts.sort(-counts["count"], "code").head(_OWN_PLACES)
    ]
    top_index = f"array_position(CAST({array(top_hashes)} AS array<bigint>), xxhash64(category))"
    feature_index = (
        f"coalesce(nullif({top_index}, 0), -pmod(xxhash64(category), {_SHARED_PLACES}))"
    )
    all_indices = f"sequence({1 - _SHARED_PLACES}L, {len(top_hashes)}L)"
    return (
        spending_mix.groupBy(
            "customer_id", "outflow", *aliased_columns(place=feature_index)
        )
        .agg(*aliased_columns(share="double(sum(spent)) / double(outflow)"))
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                shares="map_from_entries(collect_list(struct(place, share)))"
            )
        )
        .selectExpr(
            "customer_id",
            f"transform({all_indices}, n -> coalesce(shares[n], 0)) AS shares",
        )
    )


def _assign_initial_clusters(vectors: DataFrame, num_clusters: int) -> DataFrame:
    num_customers, has_variation = vectors.selectExpr(
        "count(*)", "min(shares) < max(shares)"
    ).first()
    if not has_variation:
        return vectors.selectExpr("customer_id", "0 AS cluster")
    features_df = vectors.select(
        "customer_id", array_to_vector("shares").alias("features")
    )
    # K-means initialisation samples each partition, so partition deterministically for reproducibility.
    repartitioned = features_df.repartition(
        num_customers // _CUSTOMERS_PER_TASK + 1, "customer_id"
    )
    model = KMeans(k=num_clusters, predictionCol="cluster", maxIter=100, seed=1).fit(
        repartitioned.sortWithinPartitions("customer_id")
    )
    return model.transform(features_df).select("customer_id", "cluster")


def _compute_centroids(spending_mix: DataFrame, assignments: DataFrame) -> DataFrame:
    sizes = dict(assignments.groupBy("cluster").count().collect())
    sizes_expr = array(
        literal(sizes.get(cluster, 0)) for cluster in range(max(sizes, default=0) + 1)
    )
    return (
        salted_join(spending_mix, assignments, ["customer_id"], spread_by=["category"])
        .groupBy("cluster", "category")
        .agg(*aliased_columns(share=f"sum(share) / {sizes_expr}[cluster]"))
    )


def _with_centroid_distances(
    spending_mix: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Add each customer's ``distance`` to their assigned centroid, and their ``nearest`` one."""
    squared_norms = (
        centroids.groupBy("cluster")
        .agg(*aliased_columns(square="sum(share * share)"))
        .collect()
    )
    squared_norms = dict(squared_norms) or {0: 0.0}
    pivoted_centroids = centroids.groupBy("category").agg(
        *aliased_columns(
            **{f"mean_{n}": f"sum(IF(cluster = {n}, share, 0))" for n in squared_norms}
        )
    )
    # The centroid's squared norm accounts for categories in which the customer has no spending.
    distances_expr = array(
        f"""struct(sqrt(greatest({literal(squared_norm)} + sum(share * (share - 2 * mean_{n})), 0))
                   AS distance, {n} AS cluster)"""
        for n, squared_norm in squared_norms.items()
    )
    return (
        salted_join(
            spending_mix, pivoted_centroids, ["category"], spread_by=["customer_id"]
        )
        .groupBy("customer_id")
        .agg(*aliased_columns(outflow="max(outflow)", choices=distances_expr))
        .join(assignments, "customer_id")
        .selectExpr(
            "customer_id",
            "outflow",
            "cluster",
            "filter(choices, choice -> choice.cluster = cluster)[0].distance AS distance",
            "array_min(choices) AS nearest",
        )
    )
