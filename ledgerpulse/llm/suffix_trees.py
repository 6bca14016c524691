"""Suffix trees for constant-time longest common extension (LCE) queries.

Each text gets its own tree, built in one pass with Ukkonen's algorithm. The length of two suffixes'
longest common prefix is the string depth of their leaves' lowest common ancestor, which is the
shallowest node that an Euler tour visits between those leaves (Bender and Farach-Colton).
"""

from __future__ import annotations

from array import array
from functools import cached_property
from itertools import pairwise

import numpy as np

_END_SYMBOL = -1
"""Sentinel appended to each text. It sorts first and ensures that every suffix ends at a leaf."""


class RangeMinimumTable:
    """Sparse table for range minimum queries over ranges of up to ``max_length`` values."""

    def __init__(self, values: np.ndarray, max_length: int):
        self._table = np.empty(
            (max(max_length, 1).bit_length(), len(values)), values.dtype
        )
        self._table[0] = values
        for level, (prev_row, row) in enumerate(pairwise(self._table)):
            half = 1 << level
            np.minimum(prev_row[:-half], prev_row[half:], out=row[:-half])
            row[-half:] = prev_row[-half:]

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``values[start:end]``. Ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )

    def next_smaller(self, positions: np.ndarray) -> np.ndarray:
        """Return the next position with a smaller value, or one beyond the search range if none."""
        thresholds = self._table[0].take(positions)
        next_positions = positions + 1
        for level in reversed(range(len(self._table))):
            next_positions += (
                self._table[level].take(next_positions, mode="clip") >= thresholds
            ) << level
        return next_positions


class SuffixTree:
    """Suffix tree of a text whose last symbol is unique.

    Internal nodes are numbered from 0, the root. A child is either an internal node's number or
    ``~start`` for the leaf of the suffix at ``start``.
    """

    def __init__(self, text: list[int]):
        self.depths = array("i", [0])
        # Most nodes are never visited again after the split that creates them. Their two symbols
        # and children are stored in a flat array, which takes a tenth of the memory of a dict.
        self._children: list[dict[int, int] | None] = [{}]
        self._as_split = array("i", [0] * 4)
        self._grow(text)

    def _enter(self, node: int) -> dict[int, int]:
        symbol_a, child_a, symbol_b, child_b = self._as_split[4 * node : 4 * node + 4]
        edges = self._children[node] = {symbol_a: child_a, symbol_b: child_b}
        return edges

    def _grow(self, text: list[int]) -> None:
        """Build the tree with Ukkonen's algorithm, one symbol at a time, following suffix links."""
        children = self._children
        depths = self.depths
        split_edges = self._as_split
        label_starts = array("i", [0])
        suffix_links = array("i", [0])
        # The longest suffix without a leaf begins at ``suffix_start``; its path goes through ``node``.
        suffix_start = 0
        node = 0
        depth = 0
        edges = children[0]
        for position, symbol in enumerate(text):
            unlinked_node = 0
            while True:
                match_length = position - suffix_start
                if match_length == depth:
                    if unlinked_node:
                        suffix_links[unlinked_node], unlinked_node = node, 0
                    if symbol in edges:
                        break
                    edges[symbol] = ~suffix_start
                else:
                    edge_symbol = text[suffix_start + depth]
                    child = edges[edge_symbol]
                    if child > 0 and depths[child] <= match_length:
                        node, depth = child, depths[child]
                        edges = children[node] or self._enter(node)
                        continue
                    next_symbol = text[
                        (label_starts[child] if child > 0 else ~child) + match_length
                    ]
                    if next_symbol == symbol:
                        break
                    edges[edge_symbol] = split_node = len(children)
                    children.append(None)
                    split_edges.fromlist([next_symbol, child, symbol, ~suffix_start])
                    depths.append(match_length)
                    label_starts.append(suffix_start)
                    suffix_links.append(0)
                    if unlinked_node:
                        suffix_links[unlinked_node] = split_node
                    unlinked_node = split_node
                suffix_start += 1
                if not match_length:
                    break
                node = suffix_links[node]
                depth = depths[node]
                edges = children[node] or self._enter(node)

    def euler_tour(self) -> array:
        """Return the Euler tour in symbol order: ``~start`` for leaves, depth for internal nodes."""
        children = self._children
        depths = self.depths
        split_edges = self._as_split
        # Stack of pending steps. Values of ``node_offset`` or more encode a node to descend into.
        tour, node_offset = array("i"), max(depths) + 1
        stack = [node_offset]
        while stack:
            step = stack.pop()
            if step < node_offset:
                tour.append(step)
                continue
            node = step - node_offset
            depth, edges = depths[node], children[node]
            tour.append(depth)
            if edges:
                reversed_children = map(edges.get, sorted(edges, reverse=True))
            else:
                symbol_a, child_a, symbol_b, child_b = split_edges[
                    4 * node : 4 * node + 4
                ]
                reversed_children = (
                    (child_a, child_b) if symbol_a > symbol_b else (child_b, child_a)
                )
            for child in reversed_children:
                stack += depth, child if child < 0 else child + node_offset
        return tour


class SuffixForest:
    """Suffix trees of the texts ``symbols[offsets[n]:offsets[n + 1]]``; symbols must be non-negative.

    *Positions* index the concatenated texts, including one sentinel after each, and text ``n``
    begins at position ``starts[n]``. ``ranks`` orders the positions by text and then by suffix.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        tours = array("i")
        for start, end in pairwise(offsets.tolist()):
            tours += SuffixTree(
                [*symbols[start:end].tolist(), _END_SYMBOL]
            ).euler_tour()
        tour = np.frombuffer(tours, np.intc)
        self.starts = offsets + np.arange(len(offsets))
        sizes = np.diff(self.starts)
        leaf_indices = np.flatnonzero(tour < 0)
        self.longest = int(sizes.max(initial=0))
        self.ranks = np.empty(len(leaf_indices), np.int32)
        self.ranks[np.repeat(self.starts[:-1], sizes) + ~tour[leaf_indices]] = (
            np.arange(sizes.sum())
        )
        # Queries only involve leaves, so store just the minimum depth between consecutive leaves.
        tour[leaf_indices] = self.longest
        self._between_leaves = np.minimum.reduceat(tour, leaf_indices)

    @cached_property
    def _shallowest(self) -> RangeMinimumTable:
        return RangeMinimumTable(self._between_leaves, self.longest)

    def common_extension(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions in the same text."""
        ranks = self.ranks.take(positions), self.ranks.take(other_positions)
        return self._shallowest.least(np.minimum(*ranks), np.maximum(*ranks))
