"""A minimal acyclic transducer from words to token ids.

Words that end alike share states, so the automaton holds each common suffix
once.  Every arc carries the number of words that sort before the ones behind
it; summed along a path these numbers give the word's place in the lexicon,
and that place points into one flat array of token ids.  Everything is a run
of 64-bit integers, so workers map the file instead of parsing it and those on
one machine share its pages.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np

_HEADER = 4  # number of arcs, states, words; start state


def _states(words: Sequence[bytes]) -> tuple[list[tuple[bool, tuple]], int]:
    """The minimal automaton of sorted distinct ``words``: its states and the start state.

    Words arrive in order, so once the next word leaves a branch, the branch is
    complete and is merged with an equal one that is already known.
    """
    known: dict[tuple[bool, tuple], int] = {}

    def freeze(node: list) -> int:
        return known.setdefault((node[0], tuple(node[1])), len(known))

    open_path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(open_path) - 1 > depth:
            done = open_path.pop()
            open_path[-1][1].append((last[len(open_path) - 1], freeze(done)))

    for word in words:
        shared = len(os.path.commonprefix((last, word)))
        close(shared)
        open_path.extend([False, []] for _ in range(len(word) - shared))
        open_path[-1][0] = True
        last = word
    close(0)
    start = freeze(open_path[0])
    return list(known), start


def compile_lexicon(words: Sequence[bytes], packed_ids: Sequence[bytes]) -> bytes:
    """The transducer of distinct ``words`` and their packed ids, as the bytes of its file."""
    outputs_of = dict(zip(words, packed_ids))
    ordered = sorted(outputs_of)
    states, start = _states(ordered)
    below: list[int] = []  # words that can be completed from each state; targets come first
    keys, targets, skips = [], [], []
    for state, (accepts, arcs) in enumerate(states):
        seen = int(accepts)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(seen)
            seen += below[target]
        below.append(seen)
    outputs = [np.frombuffer(outputs_of[w], "<u4") for w in ordered]
    ends = np.cumsum([0, *(len(o) for o in outputs)])
    parts = [
        [len(keys), len(states), len(ordered), start],
        keys, targets, skips, [accepts for accepts, _ in states], ends, *outputs,
    ]
    return np.concatenate([np.asarray(p, dtype=np.int64) for p in parts]).tobytes()


class Lexicon:
    """A compiled lexicon, mapped from its file."""

    def __init__(self, path: str):
        flat = np.asarray(np.memmap(path, dtype=np.int64, mode="r"))  # still mapped, as a plain array
        arcs, states, words, self._start = (int(x) for x in flat[:_HEADER])
        cuts = np.cumsum([_HEADER, arcs, arcs, arcs, states, words + 1])
        self._keys, self._targets, self._skips, self._accepts, self._ends = (
            flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])
        )
        self._ids = flat[cuts[-1]:]

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's place in the lexicon, -1 for words that it lacks; all words walk together."""
        place = np.full(len(words), -1, dtype=np.int64)
        if not len(self._keys) or not words:
            return place
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        first = np.cumsum(length) - length
        alive = np.flatnonzero(length > 0)
        state = np.full(len(alive), self._start, dtype=np.int64)
        rank = np.zeros(len(alive), dtype=np.int64)
        step = 0
        while len(alive):
            key = state << 8 | text[first[alive] + step]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            on = self._keys[arc] == key
            alive, arc = alive[on], arc[on]
            state, rank = self._targets[arc], rank[on] + self._skips[arc]
            step += 1
            ended = length[alive] == step
            whole = ended & (self._accepts[state] == 1)
            place[alive[whole]] = rank[whole]
            alive, state, rank = alive[~ended], state[~ended], rank[~ended]
        return place

    def ids(self, place: int) -> np.ndarray:
        """Token ids of the word at ``place``."""
        return self._ids[self._ends[place]:self._ends[place + 1]]
