"""The distributed manifest against a tree built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from odd_texts import ODD, documents, prose
from pyspark.sql import functions as F

from caretrail.llm import manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


def climb(node, place, tree):
    """The top of ``tree`` with another node at ``place``, and the siblings on the way."""
    siblings = ""
    for level in tree[:-1]:
        run = level[place - place % 3:][:3]
        siblings += "".join(run[:place % 3] + run[place % 3 + 1:])
        run[place % 3] = node
        node, place = digest("".join(run)), place // 3
    return node, siblings


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_versions_equal_a_tree_in_one_piece(spark, block_levels):
    texts = [*ODD, *(f"{prose(k, 5)}\n{k}" for k in range(70))]
    docs = documents(spark, texts)
    # Changed on purpose for the test: every second row is received without its line breaks.
    received = docs.withColumn("got", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    rows = {r.doc_id: r for r in manifest.verify(received, FIELDS, {"text": "got"}, block_levels=block_levels).collect()}
    sources: dict = {}
    for r in sorted(received.collect(), key=lambda r: r.doc_id):
        sources.setdefault(r.source, []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, s or ""))
    trees = {s: levels([leaf([r[f] for f in FIELDS]) for r in sources[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    assert len(rows) == len(texts)
    for at, name in enumerate(names):
        for place, r in enumerate(sources[name]):
            node, below = climb(leaf([*(r[f] for f in FIELDS[:-1]), r.got]), place, trees[name])
            root, above = climb(node, at, top)
            found = rows[r.doc_id]
            assert (found.leaf, found.subroot, found.root) == (trees[name][0][place], trees[name][-1][0], top[-1][0])
            assert (found.siblings, found.copied[-1]) == (digest(below + above), root)
            assert found.verified == (r.got == r.text)


def test_small_and_repeated_tables(spark):
    one = documents(spark, ["alone"])
    row = manifest.verify(one, FIELDS).first()
    assert row.leaf == row.subroot == row.root and row.verified and row.siblings == digest("")
    assert manifest.verify(one.limit(0), FIELDS).count() == 0
    twice = manifest.verify(documents(spark).unionAll(documents(spark)), FIELDS, block_levels=1)
    assert twice.filter("verified").count() == 2 * len(ODD)
