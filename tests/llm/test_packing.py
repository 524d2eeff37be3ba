"""Packing against the tokenizers library and the least number of sequences."""

from __future__ import annotations

import random

import numpy as np
from odd_texts import ODD, documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caretrail.llm import packing
from caretrail.llm.tokenizers_dir import tokenizer_path


def test_fullest_sequence_closes_first():
    sequences = packing.OpenSequences(capacity=10, limit=2, first=0)
    assert [sequences.place(n) for n in (6, 7, 3, 8, 4, 9)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (3, 0)]
    assert sequences.open() == [(3, 9), (2, 8)]
    assert [sequences.place(n) for n in (5, 1, 2)] == [(4, 0), (2, 8), (4, 5)]  # 3 had closed


def test_sequences_hold_every_id_once(spark):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, *(prose(k, 5 + k % 60) for k in range(150))]
    expected = {k: [*library.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}
    pieces = packing.token_pieces(documents(spark, texts), path, capacity=256)
    for part_rows in (10_000, 40):  # one part, and several with a round for what they leave
        packed = packing.pack(pieces, capacity=256, part_rows=part_rows)
        rows = packed.collect()
        whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
        found = {k: {} for k in expected}
        for r in rows:
            assert r.length == min(256, len(expected[r.doc_id]) - r.start) and r.start == 256 * r.piece
            found[r.doc_id][r.piece] = whole[r.sequence_id][r.offset:r.offset + r.length].tolist()
        assert {k: [i for _, ids in sorted(p.items()) for i in ids] for k, p in found.items()} == expected
        tokens = sum(map(len, expected.values()))
        assert sum(map(len, whole.values())) == tokens and max(map(len, whole.values())) <= 256
        assert len(whole) <= -(-tokens // 256) + (1 if part_rows > len(rows) else 4)


def test_few_sequences_for_many_pieces():
    rng = random.Random(4)
    lengths = sorted((min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000)), reverse=True)
    sequences = packing.OpenSequences(4096, packing.OPEN_SEQUENCES, 0)
    used = len({sequences.place(n)[0] for n in lengths})
    assert used <= -(-sum(lengths) // 4096) + 1


def test_repeated_rows_and_empty_table(spark):
    same = spark.createDataFrame([(1, 600, "x")] * 9, "doc_id long, length int, offset string")
    packed = packing.pack(same, capacity=1300)
    assert packed.count() == 9 and packed.select("sequence_id").distinct().count() == 5
    assert dict(map(tuple, packed.groupBy("offset").agg(F.count("*")).collect())) == {0: 5, 600: 4}
    assert packing.pack(same.limit(0)).count() == 0
