"""Near-duplicates, repeated passages and vector links against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
from odd_texts import ODD, documents, prose

from caretrail.llm import cover_tree, near_duplicates, substring_dedup


def components(nodes, linked):
    """Smallest node that each node reaches."""
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


def edited(text: str, seed: int, changes: int) -> str:
    words = text.split()
    for k in range(changes):
        words[(seed * 31 + k * 17) % len(words)] = f"new{seed}x{k}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    texts = [*ODD, *(edited(prose(3, 120), k, k % 16) for k in range(60)), *(prose(k, 80) for k in range(10, 30))]
    words = [(t or "").encode().lower().split() for t in texts]
    for width in (2, 5):
        sets = [{tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
        linked = [
            (a, b) for a in range(len(sets)) for b in range(a)
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ]
        expected = components(range(len(texts)), linked)
        rows = near_duplicates.near_duplicates(documents(spark, texts), shingle=width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
            k: (len(s), expected[k], expected[k] == k) for k, s in enumerate(sets)
        }


def test_repeated_passages_equal_brute_force(spark):
    shared = prose(50, 40)
    texts = [*ODD, f"{prose(51, 30)} {shared} {prose(52, 9)}", f"{shared} {prose(53, 50)}", "again " * 80, prose(54, 34), prose(54, 34)]
    window = 35
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(documents(spark, texts)).collect()}
    for k, own in enumerate(words):
        gone = [False] * len(own)
        for i in range(len(own) - window + 1):
            if seen[tuple(own[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        assert rows[k].kept_text == b" ".join(w for w, out in zip(own, gone) if not out).decode()
        assert (rows[k].n_words, rows[k].n_removed) == (len(own), sum(gone))


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(size=8)
    vectors = [*rng.normal(size=(40, 8)), *(near + 0.12 * rng.normal(size=(60, 8))), near, near, 2 * near]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(200, None), (201, []), (202, [0.0] * 8), (203, [1.0, None] * 4), (204, [float("nan")] * 8), (205, [1.0, 2.0]), (206, [2.0, 4.0])]
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v in rows if k < 200 or k > 204}
    linked = [(a, b) for a in usable for b in usable if a != b and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.95]
    expected, count = components([k for k, _ in rows], linked), Counter(a for a, _ in linked)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block in (8192, 16):
        found = cover_tree.link_vectors(table, block=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {k: (count[k], expected[k]) for k, _ in rows}


def test_large_groups_split_into_nested_ones(monkeypatch):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(size=6) + s * rng.normal(size=(50, 6)) for s in (0.01, 0.1, 0.3)])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    monkeypatch.setattr(cover_tree, "_LEAF", 16)
    found = cover_tree._Links(vectors, np.ones(len(vectors), np.int64), 0.95)
    everything = np.arange(len(vectors))
    found.traverse(everything, everything, 2.0)
    assert found.count.tolist() == ((vectors @ vectors.T >= 0.95).sum(axis=1) - 1).tolist()


def test_empty_tables(spark):
    empty = documents(spark).limit(0)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert cover_tree.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
