"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ledgerpulse.llm.workspace import Workspace, ship_library
from ledgerpulse.operators.joins import salted_join

LINKS_IN_MEMORY = 1 << 20

_SCHEMA = "node long, root long"


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its component's smallest node, sorted by node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([nodes, nodes[parent]])[nodes != nodes[parent]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars that point to smaller nodes.

    The number of edges never increases.
    """

    def to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"node": edges[:, 0], "root": edges[:, 1]})

    buffer = [np.empty((0, 2), np.int64)]
    for batch in batches:
        buffer.append(np.column_stack([batch["node"], batch["root"]]))
        if sum(map(len, buffer)) >= LINKS_IN_MEMORY:
            star_edges = _to_star_edges(np.concatenate(buffer))
            # Carry over the last edge: in sorted input, its node may have more edges in the next
            # batch, and they must be contracted together.
            buffer = [star_edges[-1:]]
            yield to_record_batch(star_edges[:-1])
    yield to_record_batch(_to_star_edges(np.concatenate(buffer)))


def _has_converged(star_edges: DataFrame) -> bool:
    """Return whether every node either has exactly one root or is a root itself, but not both."""
    roles = star_edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    counts = roles.groupBy("node").agg(
        (F.sum("has_root") + F.max("is_root")).alias("roles")
    )
    return counts.filter("roles > 1").count() == 0


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two long columns. Each iteration contracts the edges within partitions and then
    points every node at its root's root (pointer jumping), as in the small-star and large-star
    algorithm of Kiveris et al. The edge count never increases, and the number of iterations is
    logarithmic in the size of the largest component. The result is saved in ``workspace``.
    """
    ship_library(edges.sparkSession)
    edges = edges.toDF("node", "root").mapInArrow(_contract_edges, _SCHEMA)
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        star_edges = workspace.save(partitioned.mapInArrow(_contract_edges, _SCHEMA))
        if _has_converged(star_edges):
            return star_edges
        parents = star_edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        joined = salted_join(
            star_edges,
            parents,
            ["root"],
            spread_by=["node"],
            how="left",
            may_broadcast=False,
        )
        edges = joined.select("node", coalesce("above", "root").alias("root"))
