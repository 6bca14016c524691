"""A minimal acyclic transducer from words to lists of ids, stored in a memory-mappable file.

Ids are emitted on the earliest arc that determines them, and equivalent states are merged, so words
share both prefixes and suffixes (Mihov and Maurel).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ledgerpulse.llm.batches import (
    sizes_to_offsets,
    get_text_buffer,
    concat_lists,
    to_list_array,
)

_END_LABEL = 256
"""The label of the end-of-word arc. All other labels are byte values."""

_NUM_LABELS = 257


def compile_transducer(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build the transducer and serialise it as 32-bit integers: start state, arc count, and arcs.

    Words are added in sorted order, so a state can be frozen once a word diverges from its prefix.
    """
    state_ids: dict[tuple, int] = {(): 0}
    path: list[list[tuple]] = [[]]
    previous_word = b""

    def freeze_to_depth(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            common_output = commonprefix([ids for _, _, ids in arcs])
            state = tuple(
                (label, target, ids[len(common_output) :])
                for label, target, ids in arcs
            )
            state_id = state_ids.setdefault(state, len(state_ids))
            path[-1].append((previous_word[len(path) - 1], state_id, common_output))

    for word in sorted(entries):
        freeze_to_depth(len(commonprefix([previous_word, word])))
        path.extend([] for _ in range(len(word) + 1 - len(path)))
        path[-1].append((_END_LABEL, 0, entries[word]))
        previous_word = word
    freeze_to_depth(0)
    start_state = state_ids.setdefault(tuple(path[0]), len(state_ids))

    keys, targets, sizes, outputs = [], [], [], []
    for state, state_id in state_ids.items():
        for label, target, ids in sorted(state):
            keys.append(state_id * _NUM_LABELS + label)
            targets.append(target)
            sizes.append(len(ids))
            outputs += ids
    data = [
        start_state,
        len(keys),
        *keys,
        *targets,
        *sizes_to_offsets(sizes).tolist(),
        *outputs,
    ]
    return np.array(data, "<i4").tobytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all processes on a machine share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i4", "r"))
        self._start, num_arcs = data[:2].tolist()
        parts = np.split(data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        self._keys = parts[0]
        self._targets = parts[1]
        self._outputs = to_list_array(parts[2], parts[3])

    @property
    def states(self) -> int:
        return self._start + 1

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the accepted words and their ids, using one vectorised traversal."""
        data, offsets = get_text_buffer(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END_LABEL)
        starts = offsets[:-1] + np.arange(len(words))
        accepted = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self._keys) else 0)
        state = np.full(len(active), self._start, np.int32)
        transitions = []
        for depth in count():
            label = labels[starts[active] + depth]
            key = state * _NUM_LABELS + label
            arc = np.searchsorted(self._keys, key)
            matched = np.flatnonzero(self._keys.take(arc, mode="clip") == key)
            active = active[matched]
            arc = arc[matched]
            is_end = label[matched] == _END_LABEL
            transitions.append(np.stack([active, arc]))
            accepted[active[is_end]] = True
            active = active[~is_end]
            state = self._targets[arc[~is_end]]
            if not len(active):
                break
        word_indices, arc = np.concatenate(transitions, axis=1)
        word_indices, arc = (
            word_indices[accepted[word_indices]],
            arc[accepted[word_indices]],
        )
        outputs = self._outputs.take(arc[np.argsort(word_indices, kind="stable")])
        return accepted, concat_lists(
            outputs, sizes_to_offsets(np.diff(offsets)[accepted] + 1)
        )
