"""Words of a text and their hashes, inside tasks.

A word is a run of characters other than ASCII white space; ``bytes.split()``
cuts UTF-8 text into exactly these.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# Words a worker remembers before it starts afresh.
_REMEMBERED = 1_000_000
# Odd multipliers that mix the hashes of neighbouring words.
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """Stable 64-bit hashes of words, remembered between texts."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        if len(self) > _REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def utf8(texts: pa.Array, rows: int = 256) -> Iterator[bytes]:
    """Each text of an Arrow array as UTF-8, empty for NULL, a few in memory at a time."""
    data = texts.cast(pa.large_binary())
    for start in range(0, len(data), rows):
        for text in data.slice(start, rows).to_pylist():
            yield text or b""


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(32))) * MIX[0]
    x = (x ^ (x >> np.uint64(29))) * MIX[1]
    return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run, an empty one none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    mixed = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        mixed = mixed * MIX[1] + hashes[k:len(hashes) - width + 1 + k]
    return scramble(mixed + np.uint64(width))
