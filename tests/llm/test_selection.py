"""Quality rules and classifier, licences, shards and mixes."""

from __future__ import annotations

import os

import numpy as np
import pytest
from odd_texts import ODD, documents, prose
from pyspark.sql import functions as F

from caretrail.llm import licences, mixing, quality_classifier, quality_rules, sharding


def test_shards_are_even_and_slots_gapless(spark):
    texts = [*ODD, *[prose(7, 50)] * 300, *(prose(k, 20 + k % 90) for k in range(600))]
    rows = sharding.assign_shards(documents(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(5)]
    largest = max(r["size"] for r in rows)
    assert max(sizes) - min(sizes) <= 4 * largest
    for s in range(5):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(documents(spark).limit(0), shards=5).count() == 0


def test_copies_share_a_shard_unless_larger_than_one(spark):
    texts = [t for k in range(60) for t in [prose(k, 40)] * (1 + k % 7)] + [prose(99, 40)] * 400 + [None] * 5
    rows = sharding.assign_shards(documents(spark, texts).withColumn("lang", F.lit("en")), shards=6).collect()
    places, sizes = {}, [0] * 6
    for r in rows:
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r["size"]
    assert len(places.pop(prose(99, 40))) > 1
    assert all(len(p) == 1 for p in places.values())
    assert max(sizes) - min(sizes) <= 7 * max(r["size"] for r in rows)


def test_mix_meets_its_targets(spark):
    texts = [*ODD, *(prose(k, 20 + k % 90) for k in range(200))]
    docs = documents(spark, texts)
    rows = mixing.mix(docs).collect()
    assert [r["size"] for r in sorted(rows, key=lambda r: r.doc_id)] == [len((t or "").encode().split()) for t in texts]
    names = sorted({r.source for r in rows} - {None}) + [None]
    size = {n: sum(r["size"] for r in rows if r.source == n) for n in names}
    # Fill the sources by weight again and again, until none is above twice its size.
    target, left = dict.fromkeys(names, 0.0), 1.5 * sum(size.values())
    open_names = {n: (3, 1, 2)[k % 3] for k, n in enumerate(names)}
    while left > 1e-6:
        share = left / sum(open_names.values())
        left = 0.0
        for n, weight in list(open_names.items()):
            target[n] += share * weight
            if target[n] > 2 * size[n]:
                left += target[n] - 2 * size[n]
                target[n] = 2.0 * size[n]
                del open_names[n]
    for n in names:
        own = [r for r in rows if r.source == n]
        assert own[0].target == pytest.approx(target[n])
        assert abs(sum(r.taken for r in own) - target[n]) <= 1
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
    again = mixing.mix(docs.repartition(3)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}
    written = mixing.mixed_documents(docs)
    assert written.columns == docs.columns
    assert written.count() == sum(-(-r.taken // r["size"]) for r in rows if r["size"])
    assert mixing.mix(docs.limit(0)).count() == 0


def test_rules_tell_junk_from_prose(spark):
    junk = [" ".join(w + "###" for w in prose(k, 80).split()) for k in range(20)]
    texts = [*ODD, *(prose(k, 80) for k in range(100, 180)), *junk]
    rows = {r.doc_id: r for r in quality_rules.judge(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[k].p_good >= 0.5 for k in range(len(ODD), len(ODD) + 80))
    assert all(rows[k].p_good < 0.5 for k in range(len(ODD) + 80, len(texts)))
    assert quality_rules.repeated_words(b"a b c x a b c".split()) == 6
    assert quality_rules.judge(documents(spark).limit(0)).count() == 0


def test_classifier_on_held_out_labels(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet")
    grades = quality_classifier.graded_labels(spark.read.parquet(f"{root}/sf0.1/labels.parquet"))
    model = quality_classifier.fit(docs, grades.filter("doc_id % 4 > 0"))
    held_out = quality_classifier.score(docs.join(grades.filter("doc_id % 4 = 0"), "doc_id"), model)
    right = held_out.groupBy("grade").agg(F.avg((F.col("p_top") >= 0.5).cast("int"))).collect()
    kept = dict(map(tuple, right))
    assert kept[2] > 0.97 and kept[0] < 0.05
    toxic = held_out.filter("grade = 1").groupBy("lang").agg(F.avg((F.col("p_top") >= 0.5).cast("int"))).collect()
    assert len(toxic) == 4 and all(share < 0.2 for _, share in toxic)
    odd = quality_classifier.score(documents(spark), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.p_top <= 1 for r in odd)


def test_classifier_learns_from_few_ratings(spark):
    # Made-up texts: "grobnik" stands for an insult, and the junk is damaged on purpose.
    def rude(k):
        return " ".join(f"{w} grobnik{'aeiou'[k % 5]}" if i % 40 == 7 else w for i, w in enumerate(prose(k, 200).split()))

    junk = [" ".join(w + "###" for w in prose(k, 80).split()) for k in range(40)]
    rated = [*(prose(k, 200) for k in range(100, 400)), *map(rude, range(500, 510)), *junk]
    grades = spark.createDataFrame([(k, 2 if k < 300 else 1 if k < 310 else 0) for k in range(len(rated))], "doc_id long, grade int")
    model = quality_classifier.fit(documents(spark, rated), grades)
    texts = [*(prose(k, 150) for k in range(600, 620)), *map(rude, range(700, 720))]
    kept = {r.doc_id: r.p_top >= 0.5 for r in quality_classifier.score(documents(spark, texts), model).collect()}
    assert [kept[k] for k in range(len(texts))] == [True] * 20 + [False] * 20


def test_long_clean_texts_are_kept(spark):
    # Made-up texts: words from "0grob" to "59grob" stand for insults, and the junk is damaged on purpose.
    rude = [" ".join([prose(k, 100), *(f"{(k * 7 + i) % 60}grob" for i in range(20))]) for k in range(100)]
    junk = [" ".join(w + "###" for w in prose(k, 80).split()) for k in range(40)]
    rated = [*(prose(k, 200) for k in range(100, 400)), *rude, *junk]
    grades = spark.createDataFrame([(k, 2 if k < 300 else 1 if k < 400 else 0) for k in range(len(rated))], "doc_id long, grade int")
    model = quality_classifier.fit(documents(spark, rated), grades)
    long = " ".join(f"{k:x}{w}" for k, w in enumerate(prose(3, 100_000).split(), 1 << 20))
    kept = {r.doc_id: r.p_top >= 0.5 for r in quality_classifier.score(documents(spark, [long, rude[0]]), model).collect()}
    assert kept == {0: True, 1: False}


def test_ratings_of_one_grade_are_an_error():
    with pytest.raises(ValueError):
        quality_classifier.fit_ordinal([(np.array([1]), np.array([1.0]))], np.array([2]))


def test_licences_are_found_and_confirmed(spark):
    model = licences.fit([prose(k, 12) for k in range(300)])
    texts = [*ODD, f"{prose(1, 9)}\nReleased under the MIT License.\n{prose(2, 9)}", "Licensed under CC BY-NC 4.0.", prose(3, 400)]
    rows = licences.scan(documents(spark, texts), model).filter("confirmed").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in rows} == {(len(ODD), 1, "mit"), (len(ODD) + 1, 0, "creative-commons-nc")}


def test_licences_inside_long_lines_are_found(spark):
    model = licences.fit([prose(k, 40) for k in range(300)])
    gpl = "This work is licensed under the GNU General Public License, version 3."
    texts = [f"{prose(k, 1000 + k)} Released under the MIT License. {prose(k + 50, 990)} {gpl} {prose(k + 90, 300)}" for k in range(30)]
    rows = licences.scan(documents(spark, [*texts, prose(3, 20_000)]), model).filter("confirmed").collect()
    assert sorted((r.doc_id, r.family) for r in rows) == [(k, f) for k in range(30) for f in ("gpl", "mit")]


# Notices as files carry them, with the family that each belongs to.
NOTICES = [
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("agpl", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published"),
    ("gpl", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published"),
    ("creative-commons-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0\nInternational License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the Software), to deal"),
    ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"),
    ("mit", "SPDX-License-Identifier: MIT"), ("mpl", "SPDX-License-Identifier: MPL-2.0"), ("isc", "Released under the ISC License."),
]


def test_similar_and_wrapped_notices_are_told_apart(spark):
    model = licences.fit([prose(k, 40) for k in range(300)])
    texts = [f"{prose(k, 30)}\n\n{notice}\n\n{prose(k + 50, 30)}" for k, (_, notice) in enumerate(NOTICES)]
    rows = licences.scan(documents(spark, [*texts, "\n".join(["Released under the MIT License.", "Licensed under CC BY-NC 4.0."])]), model)
    found = sorted((r.doc_id, r.family) for r in rows.filter("confirmed").collect())
    both = [(len(NOTICES), "creative-commons-nc"), (len(NOTICES), "mit")]
    assert found == [(k, family) for k, (family, _) in enumerate(NOTICES)] + both
    assert {r.paragraph for r in rows.filter(f"confirmed AND doc_id < {len(NOTICES)}").collect()} == {2}
