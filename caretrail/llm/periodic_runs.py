"""Stretches of a text that repeat with a period, found by minimizers on several scales.

A run is a stretch of words in which words ``period`` apart are equal, with the
smallest such period, at least three periods long, and as long as it can be.

Periods are searched scale by scale; a scale spans periods up to a quarter
apart.  On each one the text is cut into grams as long as the scale's largest
period, and every window keeps its gram with the smallest hash.  Inside a run
the windows repeat after one period and so do the grams they keep, and no equal
gram lies between: two neighbours with equal grams name the period.  Comparing
words in both directions from there gives the run's ends.  Periods shorter than
the scales are found by comparing the text with itself at each distance.

All texts of a batch are searched as one array, with a word between them that
equals no other; the longest texts come first, so that each scale works on a
prefix that holds just the texts long enough for it.

NULL and empty texts have no words and no runs.  Texts are searched whole at
any length.  Repeated rows have equal runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.words import MIX, scramble, utf8

# A run has at least this many words and this many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
# Periods up to this one are searched by direct comparison.
SHORT_PERIODS = 8
# Words searched together; a longer text is searched alone.
_TOGETHER = 1 << 20
# Distinct words numbered before the numbering starts afresh.
_NUMBERED = 1_000_000

_RUNS = "array<struct<start: long, length: long, period: long>>"


class _Numbers(dict):
    """A number for every distinct word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def scales(longest: int) -> Iterator[tuple[int, int]]:
    """Smallest and largest period of every scale for texts of up to ``longest`` words."""
    low = SHORT_PERIODS + 1
    while low * MIN_PERIODS <= longest:
        high = low + low // 4
        yield low, high
        low = high + 1


def _gram_hashes(powers: list[np.ndarray], length: int, size: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words among the first ``size``, from two overlapping power-of-two runs.

    ``powers[k]`` holds the hashes of runs of ``2**k`` words; missing ones are added.
    """
    k = length.bit_length() - 1
    while len(powers) <= k:
        half = 1 << (len(powers) - 1)
        last = powers[-1]
        powers.append(scramble(last[:-half] * MIX[1] + last[half:]))
    count = size - length + 1
    part = powers[k]
    return scramble(part[:count] * MIX[0] + part[length - (1 << k):][:count])


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every window, the leftmost of equal ones."""
    bits = np.uint64(len(hashes).bit_length())
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places[np.r_[True, places[1:] != places[:-1]]]


def _seeds(powers: list[np.ndarray], size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring equal minimizers that lie a period of this scale apart."""
    hashes = _gram_hashes(powers, high, size)
    places = _minimizers(hashes, 2 * low - high + 1)
    kept = hashes[places]
    order = np.argsort(kept, kind="stable")
    kept, places = kept[order], places[order]
    apart = np.diff(places)
    pairs = np.flatnonzero((kept[1:] == kept[:-1]) & (apart >= low) & (apart <= high))
    return places[pairs], apart[pairs]


def _equal_words(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal the one ``lag`` later."""
    count, size = 0, 64
    while True:
        if step > 0:
            later = words[at + lag + count:at + lag + count + size]
            equal = words[at + count:at + count + len(later)] == later
        else:
            first = max(at - count - size + 1, 0)
            equal = (words[first:at - count + 1] == words[first + lag:at - count + 1 + lag])[::-1]
        if not equal.all():
            return count + int(equal.argmin())
        count += len(equal)
        size *= 2


def _runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, sorted, each place counted in ``words``.

    ``words`` holds texts of decreasing ``lengths``; a number that occurs once stands before each and at the end.
    """
    found: list[tuple[int, int, int]] = []
    sizes = np.cumsum(lengths + 1) + 1  # words up to the end of each text, with the one behind it

    def prefix(shortest: int) -> int:
        texts = int(np.searchsorted(-lengths, -shortest, side="right"))
        return int(sizes[texts - 1]) if texts else 0

    size = prefix(MIN_WORDS)
    for lag in range(1, SHORT_PERIODS + 1) if size else ():
        part = words[:size]
        breaks = np.flatnonzero(part[:-lag] != part[lag:])
        gaps = np.diff(breaks) - 1
        long = np.flatnonzero(gaps + lag >= max(MIN_WORDS, MIN_PERIODS * lag))
        found += zip((breaks[long] + 1).tolist(), (gaps[long] + lag).tolist(), [lag] * len(long))
    powers = [scramble(words[:size].astype(np.uint64) + MIX[0])]
    for low, high in scales(int(lengths[0]) if len(lengths) else 0):
        size = prefix(max(MIN_PERIODS * low, MIN_WORDS))
        powers = [p[:size] for p in powers]
        places, periods = _seeds(powers, size, low, high)
        order = np.lexsort((places, periods))
        end, last = 0, 0
        for place, period in zip(places[order].tolist(), periods[order].tolist()):
            if period == last and place < end:
                continue  # inside the run found before
            start = place + 1 - _equal_words(words, place, period, -1)
            end, last = place + _equal_words(words, place, period, 1), period
            if end + period - start >= max(MIN_WORDS, MIN_PERIODS * period):
                found.append((start, end + period - start, period))
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.array(sorted(found), dtype=np.int64)
    # A multiple of a run's period gives the same stretch again; the smallest period comes first.
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]]


def _batches(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, some texts at a time."""
    group: list[list[bytes]] = []
    held = 0
    for text in utf8(texts):
        words = text.split()
        if group and held + len(words) > _TOGETHER:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    yield group


def find_in(texts: list[list[bytes]], numbers: dict[bytes, int] | None = None) -> Iterator[np.ndarray]:
    """The runs of each of ``texts``, given as lists of words: rows (start, length, period) in that order."""
    numbers = _Numbers() if numbers is None else numbers
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts = np.cumsum(np.r_[1, lengths[order][:-1] + 1]) if len(texts) else lengths
    words = -np.arange(1, int(lengths.sum()) + len(texts) + 2, dtype=np.int64)  # what stays between texts occurs once
    for start, k in zip(starts.tolist(), order.tolist()):
        words[start:start + len(texts[k])] = np.fromiter(map(numbers.__getitem__, texts[k]), np.int64, len(texts[k]))
    runs = _runs(words, lengths[order])
    text_of = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[text_of] if len(runs) else 0
    cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    place = np.empty(len(texts), np.int64)
    place[order] = np.arange(len(texts))
    for at in place.tolist():
        yield runs[cuts[at]:cuts[at + 1]]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` without what any run repeats after its first period, joined by spaces."""
    if not len(runs):
        return b" ".join(words)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([w for w, n in zip(words, np.cumsum(repeats).tolist()) if not n])


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (start, length and period in words, in that order) and ``collapsed_text`` to every document.

    The collapsed text keeps one period of each run.  Existing columns of
    these names are replaced.
    """

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers = _Numbers()
        for batch in batches:
            per_text, collapsed = [], []
            for texts in _batches(batch):
                if len(numbers) > _NUMBERED:
                    numbers.clear()
                for words, runs in zip(texts, find_in(texts, numbers)):
                    per_text.append(runs)
                    collapsed.append(collapse(words, runs).decode())
            rows = np.concatenate([*per_text, np.empty((0, 3), np.int64)])
            structs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=["start", "length", "period"])
            offsets = np.cumsum([0, *map(len, per_text)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
            yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], names=["runs", "collapsed_text"])

    # Not deterministic to Spark: it would otherwise search each text once for every column taken from the result.
    found = F.arrow_udf(search, f"runs {_RUNS}, collapsed_text string").asNondeterministic()
    searched = docs.withColumn("_found", found(F.col(text).cast("string")))
    return searched.withColumns({c: F.col(f"_found.{c}") for c in ("runs", "collapsed_text")}).drop("_found")


def strongest(runs: str | Column = "runs") -> Column:
    """The run with the most periods, then the smallest start, then the smallest period; NULL without runs.

    The quotient of two numbers as doubles orders fractions exactly for texts of up to ten million words.
    """
    column = F.col(runs) if isinstance(runs, str) else runs
    ranked = F.transform(column, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r.alias("run"),
    ))
    return F.array_max(ranked)["run"]


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text")).withColumn("best", strongest())
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
