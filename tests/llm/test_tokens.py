"""Encoding, decoding and counting against the tokenizers library."""

from __future__ import annotations

import numpy as np
from odd_texts import ODD, documents
from tokenizers import Tokenizer

from caretrail.llm import bpe, token_counts
from caretrail.llm.lexicon import Lexicon, compile_lexicon
from caretrail.llm.tokenizers_dir import tokenizer_path


def test_lexicon_finds_exactly_its_words(tmp_path):
    words = [b"walk", b"walks", b"walked", b"talk", b"talks", b"talked", b"a"]
    packed = [np.arange(k, dtype="<u4").tobytes() for k in range(len(words))]
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words, packed))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    places = lexicon.find([*words, b"", b"wal", b"walking", b"b"])
    assert [lexicon.ids(p).tolist() for p in places[:len(words)]] == [list(range(k)) for k in range(len(words))]
    assert places[len(words):].tolist() == [-1] * 4


def test_encoding_equals_the_library(spark):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for lexicon_words in (0, 50):  # merging alone, and with a lexicon
        rows = bpe.decode(bpe.encode(documents(spark), path, lexicon_words=lexicon_words), path).collect()
        assert len(rows) == len(ODD)
        for row in rows:
            expected = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == expected
            assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_counts_equal_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counted = token_counts.count_tokens(documents(spark), path).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {
        k: len(library.encode(t or "", add_special_tokens=False)) for k, t in enumerate(ODD)
    }


def test_one_call_counts_parts_of_many_texts():
    class Library:
        """Stands in for the tokenizer and notes what it is given."""

        calls = []

        def encode_batch_fast(self, parts, add_special_tokens):
            self.calls.append(parts)
            return [[0] * len(p) for p in parts]

    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counts._Counter(file.read())
    counter._tokenizer = Library()
    assert counter.count(["one two", "", "two one two"]) == [7, 0, 11]
    assert counter.count(["one"]) == [3]
    assert Library.calls == [["one", " two", "two", " one"]]


def test_empty_table(spark):
    empty = documents(spark).limit(0)
    assert bpe.encode(empty, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0
