"""Packing tokenized texts into sequences of a fixed size, by best fit with a bounded number of open sequences.

Pieces arrive one by one.  Each goes to the open sequence that it fills best;
which free spaces there are is one bitset, so the smallest sufficient one is
its lowest set bit above the piece's length.  Where none suffices a new
sequence opens, and if too many are open the fullest one closes first.

Every part of the table is packed by a task of its own, the largest pieces
first.  A sequence that is at most half full would have taken in any other such
one, so a part leaves one at most; these are then packed together in the same
way.  Parts and the order in them depend on the rows alone and every round is a
stored table, so a lost executor changes nothing.

A text's ids are followed by an end token, so NULL and empty texts are one token
long.  Only texts longer than a sequence are cut.  Repeated rows are packed as
often as they occur; an empty table gives no sequences.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretrail.llm.tokenizers_dir import tokenizer_path
from caretrail.llm.words import utf8
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table

# Tokens in a sequence.
CAPACITY = 4096
# Token that ends every text.
END_TOKEN = 1
# Sequences that one task keeps open.
OPEN_SEQUENCES = 8192
# Pieces packed by one task.
PART_ROWS = 1 << 15
# Words and pieces of words that a worker remembers before it starts afresh.
_REMEMBERED = 600_000
_ENCODED_TOGETHER = 500
# Pieces of words as the vocabulary splits them, and line ends.
_PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

# A sequence's number holds the round, the part and a count.
_ROUND_BITS, _PART_BITS = 56, 24
_PLACES = ("sequence_id", "offset", "_filled")



def _cut(data: bytes, ends: np.ndarray) -> list[bytes]:
    """Consecutive parts of ``data`` that end at ``ends``."""
    cuts = ends.tolist()
    return [data[a:b] for a, b in zip([0, *cuts], cuts)]


class Encoder:
    """Token ids of texts, put together from those of their words.

    New words are taken together as one text with a line for each.  The library
    encodes what pieces of them are new, as one text too: every piece ends with
    the only token of it that has the end-of-word suffix.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores are all in use
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(content)
        self._library.no_truncation()
        self._library.no_padding()
        spec, tokens = json.loads(content), self._library.get_vocab(with_added_tokens=True)
        suffix = spec["model"]["end_of_word_suffix"]
        self._ends = np.zeros(max(tokens.values()) + 1, bool)
        self._ends[[i for token, i in tokens.items() if token.endswith(suffix)]] = True
        self._special = [t["content"].encode() for t in spec["added_tokens"]]
        self._words: dict[bytes, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        lines = b"\n".join(words)
        if any(s in lines for s in self._special):
            special = [w for w in words if any(s in w for s in self._special)]
            self._words.update((w, self._encode(w.decode()).tobytes()) for w in special)
            words = [w for w in words if w not in self._words]
            lines = b"\n".join(words)
        # Capital sigma has one lower-case form here, at the end of a word too.
        found = _PIECES.findall(unicodedata.normalize("NFC", lines.decode()).replace("Σ", "σ").lower() + "\n")
        self._pieces["\n"] = b""
        new = [p for p in set(found) if p not in self._pieces]
        ids = self._encode(" ".join(new))
        self._pieces.update(zip(new, _cut(ids.tobytes(), (np.flatnonzero(self._ends[ids]) + 1) * ids.itemsize), strict=True))
        packed = list(map(self._pieces.__getitem__, found))
        ends = np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)))
        self._words.update(zip(words, _cut(b"".join(packed), ends[[p == "\n" for p in found]])))

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text."""
        if len(self._words) > _REMEMBERED:
            self._words.clear()
        if len(self._pieces) > _REMEMBERED:
            self._pieces.clear()
        split = [t.split() for t in texts]
        self._learn([w for w in set().union(*split) if w not in self._words])
        return [b"".join(map(self._words.__getitem__, words)) for words in split]


class OpenSequences:
    """The open sequences of one part by their free space, at most ``limit``."""

    def __init__(self, capacity: int, limit: int, first: int):
        self._capacity, self._limit, self._next = capacity, limit, first
        self._spaces = 0  # bit ``s`` is set while a sequence with ``s`` tokens of free space is open
        self._open: dict[int, list[int]] = {}
        self._count = 0

    def _take(self, space: int) -> int:
        """Remove an open sequence with that much free space."""
        same = self._open[space]
        if len(same) == 1:
            self._spaces ^= 1 << space
            del self._open[space]
        self._count -= 1
        return same.pop()

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: where the least space is left, or a new sequence."""
        enough = self._spaces >> length
        if enough:
            space = length + (enough & -enough).bit_length() - 1
            sequence = self._take(space)
        else:
            if self._count == self._limit:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            space, sequence = self._capacity, self._next
            self._next += 1
        left = space - length
        if left:
            self._open.setdefault(left, []).append(sequence)
            self._spaces |= 1 << left
            self._count += 1
        return sequence, self._capacity - space

    def open(self) -> list[tuple[int, int]]:
        """The sequences that are still open and how many tokens each holds."""
        return [(s, self._capacity - space) for space, same in sorted(self._open.items()) for s in same]


def _place_part(length: str, capacity: int, open_sequences: int, first: int):
    """A function that adds ``sequence_id`` and ``offset`` to the rows of one part.

    Rows of NULLs at its end tell by ``_filled`` which sequences are still open.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        sequences = OpenSequences(capacity, open_sequences, first + (part << _PART_BITS))
        schema = None
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column(length).to_pylist()]
            columns = [pa.array([p[k] for p in placed], pa.int64()) for k in (0, 1)]
            out = pa.RecordBatch.from_arrays(
                [*batch.columns, *columns, pa.nulls(len(placed), pa.int64())], names=[*batch.schema.names, *_PLACES]
            )
            schema = out.schema
            yield out
        if schema is not None:
            left = sequences.open()
            last = {"sequence_id": [s for s, _ in left], "_filled": [n for _, n in left]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(last[f.name], f.type) if f.name in last else pa.nulls(len(left), f.type) for f in schema], schema=schema
            )

    return place


def pack(
    pieces: DataFrame,
    length: str = "length",
    capacity: int = CAPACITY,
    open_sequences: int = OPEN_SEQUENCES,
    part_rows: int = PART_ROWS,
    _round: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece: where it lies in which sequence.

    ``length`` names a column of whole numbers from 1 to ``capacity``.  Offsets
    leave no gaps.  Existing columns of these names are replaced.
    """
    workspace = Workspace(pieces.sparkSession, "packing")
    pieces = pieces.drop(*_PLACES)
    rows = workspace.store(pieces, "pieces")
    parts = max(1, -(-rows.count() // part_rows))
    ordered = (
        rows.withColumn("_key", F.xxhash64(*rows.columns)).repartition(parts, "_key")
        .sortWithinPartitions(F.desc(length), "_key").drop("_key")
    )
    fields = [*rows.schema.fields, *(T.StructField(c, T.LongType()) for c in _PLACES)]
    placer = _place_part(length, capacity, open_sequences, _round << _ROUND_BITS)
    placed = workspace.store(ordered.mapInArrow(placer, T.StructType([T.StructField(f.name, f.dataType) for f in fields])), "placed")
    packed = placed.filter("_filled IS NULL").drop("_filled")
    if parts == 1:
        return packed
    loose = placed.filter(F.col("_filled") * 2 <= capacity).select(F.col("sequence_id").alias("_item"), F.col("_filled").alias("length"))
    moved = pack(loose, "length", capacity, open_sequences, part_rows, _round + 1).select(
        "_item", F.col("sequence_id").alias("_sequence"), F.col("offset").alias("_shift")
    )
    return packed.join(moved, packed["sequence_id"] == moved["_item"], "left").withColumns({
        "sequence_id": F.coalesce("_sequence", "sequence_id"), "offset": F.col("offset") + F.coalesce("_shift", F.lit(0)),
    }).drop("_item", "_sequence", "_shift")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """The ids of every text and its end token, cut into pieces of ``capacity`` tokens; the last may be shorter.

    Adds ``piece`` (from 0), ``start`` and ``length`` in tokens and ``ids``,
    packed as little-endian unsigned 32-bit integers, in place of ``text``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end = Encoder(shared.value), np.array([end_token], "<u4").tobytes()
        for batch in batches:
            texts = utf8(batch)
            yield pa.array([ids + end for group in iter(lambda: list(islice(texts, _ENCODED_TOGETHER)), []) for ids in encoder.encode(group)], pa.binary())

    # Not deterministic to Spark: it would otherwise encode each text again for every piece column.
    ids = F.arrow_udf(encode, "binary").asNondeterministic()(F.col("text").cast("string"))
    encoded = docs.withColumn("_ids", ids).withColumn("_n", (F.length("_ids") / 4).cast("long"))
    pieces = encoded.withColumn("piece", F.explode(F.sequence(F.lit(0), F.expr(f"int((_n - 1) div {capacity})"))))
    start = F.col("piece").cast("long") * capacity
    return pieces.withColumns({
        "start": start,
        "length": F.least(F.col("_n") - start, F.lit(capacity)),
        "ids": F.substring("_ids", F.col("piece") * capacity * 4 + 1, F.lit(capacity * 4)),
    }).drop("_ids", "_n", "text")


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence, put together from the ``ids`` of its pieces, with its number of tokens."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), pieces.alias("_pieces")).select(
        "sequence_id", "n_tokens", F.aggregate("_pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
