"""Periodic runs against a search by definition."""

from __future__ import annotations

import random

import pytest
from odd_texts import ODD, documents, prose

from caretrail.llm import periodic_runs


def runs_by_definition(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive(seed):
    """Words with a few stretches that repeat at random periods."""
    rng = random.Random(seed)
    words = [b"%d" % rng.randrange(rng.choice((1, 2, 3, 40, 1000))) for _ in range(rng.randrange(300))]
    for _ in range(rng.randrange(4) if len(words) > 40 else 0):
        start = rng.randrange(len(words) - 5)
        period, end = rng.randint(1, (len(words) - start) // 2), rng.randint(start, len(words))
        for i in range(start, end):
            words[i] = words[start + (i - start) % period]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_the_definition(seed):
    texts = [repetitive(100 * seed + k) for k in range(60)]
    found = [list(map(tuple, runs.tolist())) for runs in periodic_runs.find_in(texts)]
    assert found == [runs_by_definition(words) for words in texts]
    assert any(found)


def test_runs_of_documents(spark):
    period = prose(9, 700)
    texts = [*ODD, " ".join(["again"] * 40), f"{prose(5, 30)} {' '.join([period] * 4)} {prose(6, 30)}", "a b " * 9]
    rows = {r.doc_id: r for r in periodic_runs.find_runs(documents(spark, texts)).withColumn("best", periodic_runs.strongest()).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_definition(words) if len(words) < 500 else [(30, 2800, 700)] if k == len(ODD) + 1 else []
        assert [tuple(r) for r in rows[k].runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert rows[k].collapsed_text.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (rows[k].best is None) == (not runs)
    assert rows[len(ODD)].collapsed_text == "again" and tuple(rows[len(ODD)].best) == (0, 40, 1)


def test_empty_table_and_digests(spark):
    assert periodic_runs.find_runs(documents(spark).limit(0)).count() == 0
    digests = periodic_runs.run_digests(documents(spark, [None, "x " * 30])).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in sorted(digests, key=lambda r: r.doc_id)] == [
        (0, None, None, None, None), (1, 0, 30, 1, 30000),
    ]
