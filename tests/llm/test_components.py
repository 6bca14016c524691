"""Tests for connected components."""

from __future__ import annotations

import random

import pyarrow as pa

from ledgerpulse.llm import components
from ledgerpulse.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.corpus import table


def test_components_match_reference_on_path_star_and_random_graphs(many_partitions):
    rng = random.Random(1)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    path_nodes = nodes[:200]
    star_nodes = nodes[200:500]
    random_nodes = nodes[500:]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(250)]
    with Workspace(many_partitions) as workspace:
        edges_df = table(many_partitions, edges, "a long, b long")
        roots_df = components.connected_components(edges_df, workspace)
        actual = sorted(map(tuple, roots_df.collect()))
    expected = brute_force.find_connected_components(nodes, edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_node_with_edges_across_batches_gets_single_root(monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 2)
    batches = [
        pa.record_batch({"node": [9, 9], "root": roots}) for roots in ([5, 6], [1, 7])
    ]
    contracted = pa.Table.from_batches(
        components._contract_edges(iter(batches))
    ).to_pydict()
    assert sorted(zip(contracted["node"], contracted["root"])) == [
        (5, 1),
        (6, 5),
        (7, 1),
        (9, 1),
    ]
