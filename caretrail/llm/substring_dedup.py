"""Removal of passages that repeat anywhere in the corpus, by level-wise doubling.

A passage of ``window`` words can repeat only if the shorter runs inside it
repeat.  So runs of a fraction of the window are looked up first, and what
repeats is looked up again at twice the length, up to the window itself.  On
the lower levels each window is represented by the run inside it with the
smallest hash: equal windows choose equal runs, and neighbouring windows
mostly share theirs, so a small part of all runs is enough.

Runs are counted by hash.  A run found once carries its own place back to its
document; runs found more often, however often, shrink to one row before the
shuffle, so a passage that a third of all documents share is no hot key.

NULL and empty texts have no words and lose none.  Repeated rows repeat each
other, so their windows go from every copy; a text shorter than the window is
kept whole.  Texts are processed whole at any length.  Runs are told apart by
128-bit hashes on the last level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.words import WordHashes, scramble, utf8
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table

WINDOW = 35
# Runs of the first level have at least half this many words.
SHORT_RUN = 20
_LEVEL = 40  # bits of a run's place below its level
_RUNS = "high long, low long, _row long, _text int, place long"


def run_lengths(window: int) -> list[int]:
    """Lengths of the levels, each at most twice the one before; the last is the window."""
    lengths = [window]
    while lengths[0] > SHORT_RUN:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, put together from runs of powers of two."""
    total, done, part, size = None, 0, words, 1
    factor = np.uint64(0xD6E8FEB86659FD93)
    while True:
        if length & size:
            total = part if total is None else total[:len(total) - size] * factor ** np.uint64(size) + part[done:]
            done += size
        size *= 2
        if size > length:
            return scramble(total)
        half = size // 2
        part = part[:-half] * factor ** np.uint64(half) + part[half:]


def _survivors(words: np.ndarray, window: int, levels: list[int], alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows whose runs repeat on all ``levels`` but the last, with their runs there and all run hashes.

    ``alone`` holds the runs found once, on whatever level.
    """
    windows = np.arange(len(words) - window + 1)
    for k, length in enumerate(levels):
        hashes = _run_hashes(words, length)
        runs = windows + sliding_window_view(hashes, window - length + 1)[windows].argmin(axis=1)
        if k == len(levels) - 1:
            return windows, runs, hashes
        windows = windows[~np.isin(runs, alone[alone >> _LEVEL == k] & ((1 << _LEVEL) - 1))]
    raise ValueError("at least one level is needed")


def _runs_of(window: int, levels: list[int]):
    """A function that emits the runs of a batch of documents on the last of ``levels``."""
    exact = levels[-1] == window

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows, texts, alone = batch.column("_row").to_pylist(), batch.column("_text").to_pylist(), batch.column("alone")
            found: list[tuple] = []
            held = 0
            for k, text in enumerate(utf8(batch.column("text"))):
                words = text.split()
                if len(words) >= window:
                    hashes = known.of(words)
                    once = np.asarray(alone[k].values if alone[k].is_valid else [], dtype=np.int64)
                    _, runs, high = _survivors(hashes, window, levels, once)
                    runs = np.unique(runs)
                    low = _run_hashes(scramble(hashes), levels[-1])[runs] if exact else np.zeros(len(runs), np.uint64)
                    found.append((high[runs], low, np.full(len(runs), rows[k]), np.full(len(runs), texts[k], np.int32), runs))
                    held += len(runs)
                if found and (held > 200_000 or k == batch.num_rows - 1):
                    high, low, row, text_hash, place = (np.concatenate(c) for c in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (high.view(np.int64), low.view(np.int64), row, text_hash, place)],
                        names=["high", "low", "_row", "_text", "place"],
                    )
                    found, held = [], 0

    return emit


def remove_repeats(docs: DataFrame, window: int = WINDOW, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed`` to every document.

    Each word inside a window whose words also start anywhere else goes, in
    the same document too; the kept words are joined by single spaces.
    Existing columns of these names are replaced.
    """
    workspace = Workspace(docs.sparkSession, "substrings")
    levels = run_lengths(window)
    keyed = docs.withColumns({
        "_row": F.coalesce(F.col(id_col).cast("long"), F.lit(-1)), "_text": F.hash(F.col(text).cast("string")),
    })
    texts = keyed.select("_row", "_text", F.col(text).cast("string").alias("text"))
    once = None  # runs found once, of all levels so far
    for k in range(len(levels)):
        lists = None if once is None else once.groupBy("_row", "_text").agg(F.collect_list("code").alias("alone"))
        listed = texts.withColumn("alone", F.lit(None).cast("array<long>")) if lists is None else texts.join(lists, ["_row", "_text"], "left")
        runs = listed.select("_row", "_text", "text", "alone").mapInArrow(_runs_of(window, levels[:k + 1]), _RUNS)
        counted = runs.groupBy("high", "low").agg(
            F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in ("_row", "_text", "place")]
        )
        single = counted.filter("n = 1").select("_row", "_text", (F.col("place") + (k << _LEVEL)).alias("code"))
        stored = workspace.store(single, f"once-{k}")
        once = stored if once is None else once.unionByName(stored)

    def strip(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = WordHashes()
        for batch, alone in batches:
            kept_texts, n_words, n_removed = [], [], []
            for k, data in enumerate(utf8(batch)):
                words = data.split()
                gone = np.zeros(len(words) + 1, np.int64)
                if len(words) >= window:
                    codes = np.asarray(alone[k].values if alone[k].is_valid else [], dtype=np.int64)
                    # One more level than there is: what survives the last one repeats.
                    starts, _, _ = _survivors(known.of(words), window, [*levels, window], codes)
                    gone[starts] += 1
                    gone[starts + window] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                kept_texts.append(b" ".join([w for w, out in zip(words, gone.tolist()) if not out]).decode())
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
            yield pa.StructArray.from_arrays(
                [pa.array(kept_texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["kept_text", "n_words", "n_removed"],
            )

    lists = once.groupBy("_row", "_text").agg(F.collect_list("code").alias("_alone"))
    # Not deterministic to Spark: it would otherwise strip each text again for a filter on the counts.
    strip_once = F.arrow_udf(strip, "kept_text string, n_words long, n_removed long").asNondeterministic()
    stripped = strip_once(F.col(text).cast("string"), F.col("_alone"))
    result = keyed.join(lists, ["_row", "_text"], "left").withColumn("_stripped", stripped)
    names = ("kept_text", "n_words", "n_removed")
    return result.withColumns({n: F.col(f"_stripped.{n}") for n in names}).drop("_row", "_text", "_alone", "_stripped")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
