"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary.

The frequent words of the corpus are counted over all of it and compiled,
with their token ids, into a :mod:`lexicon <caretrail.llm.lexicon>` that every
worker maps into memory.  Other words are merged by the vocabulary's rules, so
the ids do not depend on what the lexicon holds.

A text without tokens (NULL, empty, white space alone) has no ids and decodes
to the empty text.  Texts are encoded whole at any length; repeated rows are
encoded alike; other columns are kept.
"""

from __future__ import annotations

import bisect
import json
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.lexicon import Lexicon, compile_lexicon
from caretrail.llm.tokenizers_dir import tokenizer_path
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table

# Most frequent words that the lexicon holds: it stays a few megabytes for any corpus.
LEXICON_WORDS = 100_000
# Words a worker remembers between texts before it starts afresh.
REMEMBERED_WORDS = 150_000
# Distinct words counted in memory before a partial count goes on to the shuffle.
COUNTED_WORDS = 500_000

# A merge rule is one number, its rank above the merged id; this one sorts after all.
_ID = (1 << 32) - 1
_NO_RULE = 1 << 62

# Pieces up to this many bytes are merged many at a time.
LONG_PIECE = 64
_MERGED_TOGETHER = 4096

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordVocabulary:
    """Vocabulary and merge rules of a tokenizer file whose words end in a suffix."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        symbols = _byte_symbols()
        self._inner = np.array([vocab[s] for s in symbols])
        self._last = np.array([vocab[s + suffix] for s in symbols])
        rules = sorted((vocab[a] << 32 | vocab[b], rank << 32 | vocab[a + b]) for rank, (a, b) in enumerate(model["merges"]))
        self._pairs, self._rules = np.array([*rules, (_NO_RULE, _NO_RULE)], dtype=np.int64).T.copy()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(s.split() != [s] for s in special):
            raise ValueError("special tokens that hold white space are not supported")
        self._special = special
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        strings = {i: s for s, i in vocab.items()} | {i: s for s, i in special.items()}
        self.strings = [strings.get(i, "") for i in range(max(strings) + 1)]

    def _rule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rule of each pair of neighbours; ``_NO_RULE`` where there is none."""
        pair = np.where(right < 0, -1, left << 32 | right)
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._rules[at], _NO_RULE)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pieces of similar length.

        All pieces advance together: in each step every one applies its
        earliest rule at the leftmost place, until none has a rule left.
        """
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(length.max())
        column = np.arange(width + 1)
        inside = column < length[:, None]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ids = np.full(inside.shape, -1, dtype=np.int64)  # with an empty column at the end
        ids[inside] = self._inner[data]
        ids[np.arange(len(pieces)), length - 1] = self._last[data[np.cumsum(length) - 1]]
        rules = self._rule(ids[:, :-1], ids[:, 1:])
        active = np.arange(len(pieces))
        while True:
            at = rules[active].argmin(axis=1)
            first = rules[active, at]
            on = first != _NO_RULE
            active, at, first = active[on], at[on], first[on]
            if not len(active):
                break
            rows = ids[active]
            rows[:, :-1] = np.where(column[:-1] > at[:, None], rows[:, 1:], rows[:, :-1])
            rows[:, -1] = -1
            here = np.arange(len(active))
            rows[here, at] = first & _ID
            ids[active] = rows
            near = rules[active]
            near[:, :-1] = np.where(column[:-2] > at[:, None], near[:, 1:], near[:, :-1])
            near[:, -1] = _NO_RULE
            near[here, at] = self._rule(rows[here, at], rows[here, at + 1])
            before = np.maximum(at - 1, 0)
            near[here, before] = np.where(at > 0, self._rule(rows[here, before], rows[here, at]), near[here, before])
            rules[active] = near
            length[active] -= 1
        packed = ids.astype("<u4")
        return [row[:n].tobytes() for row, n in zip(packed, length.tolist())]

    def _merge_long(self, piece: bytes) -> bytes:
        """Packed ids of one long piece: a rule is applied at all its places before the next is sought."""
        ids = self._inner[np.frombuffer(piece, np.uint8)]
        ids[-1] = self._last[piece[-1]]
        while len(ids) > 1:
            rules = self._rule(ids[:-1], ids[1:])
            first = rules.min()
            if first == _NO_RULE:
                break
            places = np.flatnonzero(rules == first)
            # Of places that touch (a letter that repeats), every second one from the left merges.
            start = np.r_[True, np.diff(places) > 1]
            run = np.maximum.accumulate(np.where(start, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            ids[places] = first & _ID
            ids = np.delete(ids, places + 1)
        return ids.astype("<u4").tobytes()

    def _pieces(self, word: bytes) -> list[bytes | int]:
        """The pieces of a word as lower-case UTF-8, special tokens as their ids."""
        if word.isalpha():
            return [word.lower()]
        found: list[bytes | int] = []
        text = word.decode()
        for part in self._special_split.split(text) if self._special_split else [text]:
            if part in self._special:
                found.append(self._special[part])
            elif part:
                # Capital sigma has one lower-case form here, at the end of a word too.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += map(str.encode, _PIECES.findall(plain))
        return found

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of runs of characters without ASCII white space."""
        split = [self._pieces(w) for w in words]
        pieces = sorted({p for parts in split for p in parts if isinstance(p, bytes)}, key=len)
        packed: dict[bytes | int, bytes] = {i: np.array([i], "<u4").tobytes() for i in self._special.values()}
        short = bisect.bisect_right(pieces, LONG_PIECE, key=len)
        for start in range(0, short, _MERGED_TOGETHER):
            group = pieces[start:min(start + _MERGED_TOGETHER, short)]
            packed.update(zip(group, self._merge(group)))
        packed.update((p, self._merge_long(p)) for p in pieces[short:])
        return [b"".join(map(packed.__getitem__, parts)) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by spaces, special tokens included."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


class _Encoder:
    """Encodes texts word by word: remembered words, then the lexicon, then merging."""

    def __init__(self, vocabulary: WordVocabulary, lexicon: Lexicon):
        self._vocabulary, self._lexicon = vocabulary, lexicon
        self._packed: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        packed = self._packed
        if len(packed) > REMEMBERED_WORDS:
            packed.clear()
        split = [t.split() for t in texts]
        new = [w for w in set().union(*split) if w not in packed]
        places = self._lexicon.find(new).tolist()
        packed.update((w, self._lexicon.ids(at).astype("<u4").tobytes()) for w, at in zip(new, places) if at >= 0)
        unseen = [w for w, at in zip(new, places) if at < 0]
        packed.update(zip(unseen, self._vocabulary.encode_words(unseen)))
        return [b"".join(map(packed.__getitem__, words)) for words in split]


def _slices(batch: pa.Array, rows: int = 500) -> Iterator[list[bytes]]:
    """The texts of ``batch`` as bytes, a few at a time."""
    data = batch.cast(pa.large_binary())
    for start in range(0, len(data), rows):
        yield [t or b"" for t in data.slice(start, rows).to_pylist()]


def _joined(parts: Iterator[list], kind: pa.DataType) -> pa.Array:
    """One Arrow array of all ``parts``, of which only one is held as Python objects at a time."""
    return pa.concat_arrays([pa.array([], kind), *(pa.array(part, kind) for part in parts)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    for batch in batches:
        for texts in _slices(batch.column(0)):
            for text in texts:
                counts.update(text.split())
            if len(counts) > COUNTED_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def frequent_words(df: DataFrame, text: str = "text", limit: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words over all texts, at most ``limit``.

    How frequent a word must be is read off a histogram of the counts, so that
    no more than these words are collected; equally frequent ones are all in or out.
    """
    if not limit:
        return []
    counted = df.select(F.col(text).cast("string")).mapInArrow(_count_words, "word binary, n long")
    totals = Workspace(df.sparkSession, "words").store(counted.groupBy("word").agg(F.sum("n").alias("n")), "totals")
    level = F.floor(F.log2("n") * 16)
    words, lowest = 0, None
    for row in totals.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # at most 1,024 levels
        words += row["count"]
        if words > limit:
            break
        lowest = row.level
    return [] if lowest is None else [bytes(r.word) for r in totals.filter(level >= lowest).select("word").collect()]


def encode(
    df: DataFrame,
    tokenizer: str,
    text: str = "text",
    ids: str = "ids",
    lexicon_words: int = LEXICON_WORDS,
) -> DataFrame:
    """Add ``ids``: the tokens of each text as packed little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizer file whose model has an
    end-of-word suffix.  An existing column named ``ids`` is replaced.
    """
    spark = df.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    vocabulary = WordVocabulary(content)
    words = frequent_words(df, text, lexicon_words)
    shipped = Workspace(spark, "bpe").ship("lexicon", compile_lexicon(words, vocabulary.encode_words(words)))
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def packed_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(shared.value, Lexicon(SparkFiles.get(shipped)))
        for batch in texts:
            yield _joined((encoder.encode(part) for part in _slices(batch)), pa.binary())

    return df.withColumn(ids, packed_ids(F.col(text).cast("string")))


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the text that packed ``ids`` stand for (empty for NULL)."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(WordVocabulary(file.read()))

    @F.arrow_udf("string")
    def text_of(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = shared.value
        for batch in packed:
            parts = ([vocabulary.decode(np.frombuffer(ids, "<u4")) for ids in part] for part in _slices(batch))
            yield _joined(parts, pa.string())

    return df.withColumn(decoded, text_of(F.col(ids)))


def token_digests(df: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to."""
    both = decode(encode(df.select("doc_id", "text"), tokenizer), tokenizer)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word-level vocabulary in ``TOKENIZER_DIR``."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
