"""Minimal acceptors for word lists, and their composition with a single-edit transducer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from enum import IntEnum
from itertools import combinations
from os.path import commonprefix

_FINAL_STATE = 0


class EditState(IntEnum):
    """States of the single-edit transducer. Only ``DONE`` is final.

    The transducer is unambiguous: a letter is replaced only by a greater one, and inserted only
    before a different one. Two words therefore match along at most one path, with the edit at the
    first position where they differ.
    """

    TO_REPLACE = 0
    TO_INSERT = 1
    DONE = 2


State = tuple[int, EditState, int]
"""A state of the composition: (input acceptor state, edit state, output acceptor state)."""


class Acceptor:
    """A minimal acyclic automaton for multiple word lists, each with its own initial state.

    Equivalent states are merged, both within and across lists (Daciuk et al.).
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self._known: dict[tuple, int] = {(): _FINAL_STATE}

    def _state(self, arcs: dict[str, int]) -> int:
        state = self._known.setdefault(tuple(arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
        return state

    def add(self, words: Iterable[str]) -> int:
        """Add a non-empty list of equal-length words and return the state accepting only those."""
        path: list[dict[str, int]] = [{}]
        previous_word = ""
        for word in [*sorted(words), ""]:
            prefix_length = len(commonprefix([previous_word, word]))
            for letter in reversed(previous_word[prefix_length:]):
                frozen_state = self._state(path.pop())
                path[-1][letter] = frozen_state
            path += ({} for _ in word[prefix_length:])
            previous_word = word
        return self._state(path[0])


def _composed_arcs(
    acceptor: Acceptor, state: State
) -> Iterator[tuple[str, str, State]]:
    """Yield (input label, output label, target state) for each arc leaving ``state``."""
    left, edit, right = state
    left_arcs = acceptor.arcs[left]
    right_arcs = acceptor.arcs[right]
    for letter in left_arcs.keys() & right_arcs.keys():
        yield letter, letter, (left_arcs[letter], edit, right_arcs[letter])
    if edit is EditState.TO_REPLACE:
        for old, new in combinations(left_arcs, 2):
            yield old, new, (left_arcs[old], EditState.DONE, right_arcs[new])
    elif edit is EditState.TO_INSERT:
        for new, next_state in right_arcs.items():
            next_arcs = acceptor.arcs[next_state]
            for letter in left_arcs.keys() & next_arcs.keys() - {new}:
                yield letter, new + letter, (
                    left_arcs[letter],
                    EditState.DONE,
                    next_arcs[letter],
                )


def one_edit_pairs(
    acceptor: Acceptor, words: int, longer_words: int | None
) -> Iterator[tuple[str, str]]:
    """Yield each word pair accepted by the acceptor-transducer-acceptor composition exactly once.

    ``words`` is the initial state of a word list, and ``longer_words`` that of a list whose words
    are one letter longer. A pair is either two of ``words`` that differ by one substitution, or one
    of them and a longer word with a letter inserted anywhere but at the end. The composition is
    expanded lazily during traversal.
    """
    stack = [("", "", (words, EditState.TO_REPLACE, words))]
    if longer_words is not None:
        stack.append(("", "", (words, EditState.TO_INSERT, longer_words)))
    while stack:
        input_prefix, output_prefix, state = stack.pop()
        if state == (_FINAL_STATE, EditState.DONE, _FINAL_STATE):
            yield input_prefix, output_prefix
        for input_label, output_label, target in _composed_arcs(acceptor, state):
            stack.append(
                (input_prefix + input_label, output_prefix + output_label, target)
            )
