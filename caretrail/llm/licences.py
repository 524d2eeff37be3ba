"""Licence scan by a trained paragraph classifier.

Logistic regression on hashed words and word pairs assigns every paragraph (a
line of text) a licence family, ``other`` for licence wording of no known
family, or ``none``.  It is trained here: on the template statements below with
words dropped and ordinary words around them, and on a bounded sample of
paragraphs from the corpus as ``none``.  Part of the training set is held back
to calibrate the probabilities.  Long paragraphs are judged in overlapping
windows, so that a statement counts the same wherever it stands, and lines that
follow each other are judged together too, as notices are often wrapped.  A find is
confirmed when its window holds most of the word pairs of one of the family's
templates and no other family's wording is closer.

NULL and empty texts have no paragraphs.  Repeated rows have the same finds; a
corpus without licences gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.prefix_sums import hash_key
from caretrail.llm.words import MIX, WordHashes, utf8
from caretrail.sources.tables import read_table

# Statements by which texts name their licence.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "creative-commons-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "creative-commons-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "other": [
        "Licensed under the {} License.",
        "Released under the {} licence, version {}.",
        "This work is licensed under the terms of the {} agreement.",
        "Copyright {} {}. All rights reserved.",
    ],
}
FAMILIES = ("none", *TEMPLATES)
# Paragraphs of the corpus that stand for ordinary text in training.
ORDINARY_PARAGRAPHS = 4000
VARIANTS = 150
# Share of a template's word pairs that confirms a find.
CONFIRMED = 0.8
_PUNCTUATION = str.maketrans(dict.fromkeys(".,;:()\"'", " "))


def _words(paragraph: str) -> list[bytes]:
    return paragraph.translate(_PUNCTUATION).lower().encode().split()


# Windows start every _STEP words and are twice as long, so that each statement lies whole in one of them.
_STEP = max(len(_words(t)) for templates in TEMPLATES.values() for t in templates)
_WINDOW = 2 * _STEP


def _pairs(single: np.ndarray) -> np.ndarray:
    """Hashes of the word pairs that single words begin."""
    return single[:-1] * MIX[0] + single[1:] * MIX[1]


@dataclass
class LicenceModel:
    """Weights by feature and family, one bias a family, and the calibration's temperature.

    Features are the words and word pairs of the templates, known by their
    sorted 64-bit hashes; the last row of ``weights`` is for all others and zero.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of ``weights`` for these hashes."""
        place = np.searchsorted(self.features, hashes)
        known = self.features[np.minimum(place, len(self.features) - 1)] == hashes
        return np.where(known, place, len(self.features))

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = (logits + self.bias) / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def _examples(ordinary: list[str], seed: int = 0) -> tuple[list[str], np.ndarray]:
    """Training paragraphs and the places of their families in :data:`FAMILIES`."""
    rng = np.random.default_rng(seed)
    filler = [w for p in ordinary[:500] for w in p.split()[:20]] or ["text"]
    paragraphs, families = list(ordinary), [0] * len(ordinary)
    for family, templates in TEMPLATES.items():
        for k in range(VARIANTS):
            template = templates[k % len(templates)]
            words = template.format(*rng.choice(filler, 2)).split()
            words = [w for w in words if rng.random() > 0.05 * (k >= len(templates))]
            around = list(rng.choice(filler, rng.integers(0, _WINDOW - len(words) + 1) * (k % 2)))
            before = rng.integers(0, len(around) + 1)
            paragraphs.append(" ".join([*around[:before], *words, *around[before:]]))
            families.append(FAMILIES.index(family))
    return paragraphs, np.array(families)


def fit(ordinary: list[str], steps: int = 600) -> LicenceModel:
    """Softmax regression on the examples; every fifth is held back for calibration.

    Only the wording of the templates carries weight, so that ordinary words
    around a statement do not speak against it.
    """
    paragraphs, families = _examples(ordinary)
    hashes = WordHashes()

    def features(paragraph: str) -> np.ndarray:
        single = hashes.of(_words(paragraph))
        return np.concatenate([single, _pairs(single)])

    used = np.unique(np.concatenate([features(part) for templates in TEMPLATES.values() for t in templates for part in t.split("{}")]))
    model = LicenceModel(used, np.zeros((len(used) + 1, len(FAMILIES))), np.zeros(len(FAMILIES)))
    known = [k[k < len(used)] for k in (model.places(features(p)) for p in paragraphs)]
    row, column = np.repeat(np.arange(len(known)), list(map(len, known))), np.concatenate(known)
    truth = np.eye(len(FAMILIES))[families]
    held = np.arange(len(families)) % 5 == 0
    weights, bias = model.weights, model.bias
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def logits() -> np.ndarray:
        return np.stack([np.bincount(row, w[column], minlength=len(known)) for w in weights.T], axis=1)

    for step in range(1, steps + 1):
        error = np.where(held[:, None], 0, model.probabilities(logits()) - truth) / (~held).sum()
        gradient = np.stack([np.bincount(column, e[row], minlength=len(weights)) for e in error.T], axis=1) + 1e-6 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        bias -= 0.5 * error.sum(axis=0)
    scores, best = logits()[held], (np.inf, 1.0)
    for temperature in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0):
        model.temperature = temperature
        loss = -np.log(np.maximum((model.probabilities(scores) * truth[held]).sum(axis=1), 1e-12)).mean()
        best = min(best, (loss, temperature))
    model.temperature = best[1]
    return model


_TEMPLATE_PAIRS = {
    family: [{p for p in zip(w, w[1:]) if b"{}" not in p} for w in map(_words, templates)] for family, templates in TEMPLATES.items()
}


def template_match(words: list[bytes], family: str) -> tuple[float, set[int]]:
    """Largest share of the word pairs of one template of ``family`` among ``words``, and where these pairs begin."""
    pairs = list(zip(words, words[1:]))
    found = set(pairs)
    share, wanted = max(((len(found & t) / len(t), t) for t in _TEMPLATE_PAIRS[family] if t), key=lambda x: x[0])
    return share, {k for k, p in enumerate(pairs) if p in wanted}


def _outmatched(words: list[bytes], family: str, match: float) -> bool:
    """Whether the wording of another family is closer to ``words``, as where licences differ by one word."""
    found = set(zip(words, words[1:]))
    return any(len(found & t) > match * len(t) for other, templates in _TEMPLATE_PAIRS.items() if other != family for t in templates if t)


def _windows(length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paragraph, first word and end of every window over paragraphs of these lengths, which follow each other."""
    count = 1 + np.maximum(0, -(-(length - _WINDOW) // _STEP))
    paragraph = np.repeat(np.arange(len(length)), count)
    end = np.cumsum(length)
    first = (end - length)[paragraph] + _STEP * (np.arange(len(paragraph)) - (np.cumsum(count) - count)[paragraph])
    return paragraph, first, np.minimum(first + _WINDOW, end[paragraph])


def _paragraphs(by_line: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every line, and of every run of lines without an empty one between them."""
    length = np.array(list(map(len, by_line)))
    end = np.cumsum(length)
    blank = np.flatnonzero(length == 0)
    edges = np.unique(np.concatenate([[0], end[blank], end[-1:]]))
    wrapped = np.searchsorted(end, edges[:-1], "right") < np.searchsorted(end, edges[1:], "left")
    lines = length > 0
    return (
        np.concatenate([(end - length)[lines], edges[:-1][wrapped]]),
        np.concatenate([end[lines], edges[1:][wrapped]]),
    )


def _finds(model: LicenceModel, hashes: WordHashes, text: str) -> list[dict]:
    lines = text.split("\n")
    by_line = [_words(line) for line in lines]
    words = [w for line in by_line for w in line]
    if not words:
        return []
    start, stop = _paragraphs(by_line)
    paragraph, first, end = _windows(stop - start)
    shift = (start - (np.cumsum(stop - start) - (stop - start)))[paragraph]
    first, end = first + shift, end + shift
    single = hashes.of(words)
    sums = np.zeros((2, len(words) + 1, len(FAMILIES)))
    np.cumsum(model.weights[model.places(single)], axis=0, dtype=float, out=sums[0, 1:])
    np.cumsum(model.weights[model.places(_pairs(single))], axis=0, dtype=float, out=sums[1, 1:-1])
    probabilities = model.probabilities(sums[0, end] - sums[0, first] + sums[1, end - 1] - sums[1, first])
    candidates = []
    for k in np.flatnonzero(probabilities.argmax(axis=1) > 0):
        family = FAMILIES[int(probabilities[k].argmax())]
        match, where = template_match(words[first[k]:end[k]], family)
        if match:  # else none of the wording of any known statement
            candidates.append((match, float(probabilities[k].max()), -int(k), family, {int(first[k]) + w for w in where}))
    finds, taken, line_ends = [], set(), np.cumsum(list(map(len, by_line)))
    for match, probability, _, family, where in sorted(candidates, key=lambda c: (c[0] >= CONFIRMED, len(c[4]), *c[:3]), reverse=True):
        if taken.isdisjoint(where):  # else a neighbouring window shows more of the same statement
            taken |= where
            line, last = (int(np.searchsorted(line_ends, w, "right")) for w in (min(where), max(where) + 1))
            confirmed = match >= CONFIRMED and not _outmatched(words[min(where):max(where) + 2], family, match)
            finds.append(
                {"paragraph": line, "family": family, "probability": probability, "template_match": match,
                 "confirmed": confirmed, "statement": "\n".join(lines[line:last + 1])}
            )
    return sorted(finds, key=lambda f: f["paragraph"])


_FINDS = "array<struct<paragraph: int, family: string, probability: double, template_match: double, confirmed: boolean, statement: string>>"
_ARROW_FINDS = pa.list_(pa.struct([
    ("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
    ("template_match", pa.float64()), ("confirmed", pa.bool_()), ("statement", pa.string()),
]))


def ordinary_paragraphs(docs: DataFrame, limit: int = ORDINARY_PARAGRAPHS) -> list[str]:
    """One window of a paragraph from each of at most ``limit`` documents, without any that name a licence."""
    drawn = docs.select("doc_id").orderBy(hash_key("doc_id"), "doc_id").limit(limit)
    lines = F.split(F.col("text").cast("string"), "\n")
    line = F.element_at(lines, (hash_key("doc_id", seed=1) % F.size(lines) + 1).cast("int"))
    first = hash_key("doc_id", seed=2) % F.greatest(F.size("words") - _WINDOW + 1, F.lit(1)) + 1
    picked = (
        docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", F.split(line, r"\s+").alias("words"))
        .select("doc_id", F.array_join(F.slice("words", first.cast("int"), _WINDOW), " ").alias("p"))
    )
    rows = picked.filter("p IS NOT NULL AND NOT lower(p) RLIKE 'licen[cs]e|copyright|redistribut'").orderBy("doc_id").collect()
    return [r.p for r in rows]


def scan(docs: DataFrame, model: LicenceModel, text: str = "text") -> DataFrame:
    """One row per find: the columns of ``docs`` but the text, and what was found."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def finds(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted, hashes = shared.value, WordHashes()
        for batch in texts:
            yield pa.array([_finds(fitted, hashes, t.decode()) for t in utf8(batch)], _ARROW_FINDS)

    found = docs.withColumn("_finds", F.explode(F.arrow_udf(finds, _FINDS)(F.col(text).cast("string"))))
    names = ("paragraph", "family", "probability", "template_match", "confirmed", "statement")
    return found.withColumns({n: F.col(f"_finds.{n}") for n in names}).drop("_finds", text)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    docs = read_table(spark, data_dir, "documents")
    return scan(docs.select("doc_id", "text"), fit(ordinary_paragraphs(docs)))
