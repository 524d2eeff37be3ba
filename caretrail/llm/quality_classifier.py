"""A quality classifier for graded ratings: ordinal regression on hashed text.

One set of weights over the shares of words, stems and word shapes in a text
gives it a score, whatever its length, and ordered thresholds on the score separate the grades (a cumulative-link model).
The fitted model gives the expected grade, for ranking, and the probability of
the top grade, for selection.

The model is fitted on at most ``max_rated`` rated texts, drawn by a hash of
their ids; it then scores every text whole.  NULL and empty texts have no
features and get the scores of the thresholds alone.  Repeated rows score
alike.  Without ratings of at least two grades there is nothing to fit, which
is an error; an empty table to score gives no rows.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.prefix_sums import hash_key
from caretrail.llm.words import WordHashes, utf8
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table

# Most rated texts that the model is fitted on.
MAX_RATED = 8192
# A feature needs this many rated texts.
MIN_TEXTS = 3
_STEMS = (4, 5)  # lengths of stems
# Words without any evidence that every text counts as having besides its own, so that one word does not decide on a short text.
_NEUTRAL_WORDS = 50
_REPEATED = b"# repeated"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CLASSES = bytes.maketrans(
    bytes(range(256)),
    bytes(ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else ord("0") if 48 <= b <= 57 else b for b in range(256)),
)


class _Features(dict):
    """Hashes of a word's features: the bare lower-case word, its first letters (a stem, whatever the ending), its shape (``Word,`` is ``Aa,``)."""

    def __init__(self):
        self.hashes = WordHashes()

    def find(self, word: bytes) -> list[int]:
        shape = word.translate(_CLASSES)
        short = bytes(b for i, b in enumerate(shape[:64]) if i == 0 or b != shape[i - 1])
        bare = word.strip(_PUNCTUATION).decode(errors="replace").lower()
        return [self.hashes[part] for part in (bare.encode(), *((bare[:n] + "~").encode() for n in _STEMS), b"#" + short)]

    def __missing__(self, word: bytes) -> bytes:
        value = self[word] = np.array(self.find(word), "<u8").tobytes()
        return value

    def trim(self) -> None:
        """Start afresh when many words are remembered."""
        if len(self) > 500_000:
            self.clear()
            self.hashes.clear()

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Features of a text and how often each occurs in a hundred words.

        One more feature is for words that repeat the one before.
        """
        words = text.split()
        if not words:
            return np.empty(0, np.uint64), np.empty(0)
        self.trim()
        count = Counter(words)
        found = np.frombuffer(b"".join(map(self.__getitem__, count)), "<u8")
        features, place = np.unique(found, return_inverse=True)
        times = np.bincount(place, np.repeat(np.fromiter(count.values(), float, len(count)), len(found) // len(count)))
        return np.append(features, np.uint64(self.hashes[_REPEATED])), np.append(times, _repeats(words)) * _per_hundred(words)


def _repeats(words: list[bytes]) -> int:
    return sum(map(operator.eq, words[1:], words))


def _per_hundred(words: list[bytes]) -> float:
    return 100 / (len(words) + _NEUTRAL_WORDS)


class _WordWeights(_Features):
    """Sum of the weights of a word's features."""

    def __init__(self, model: OrdinalModel):
        super().__init__()
        self._weights = dict(zip(model.features.tolist(), model.weights.tolist()))

    def __missing__(self, word: bytes) -> float:
        value = self[word] = sum(self._weights.get(f, 0.0) for f in self.find(word))
        return value

    def score(self, text: bytes) -> float:
        words = text.split()
        self.trim()
        repeated = self._weights.get(self.hashes[_REPEATED], 0.0) * _repeats(words)
        return (sum(map(self.__getitem__, words)) + repeated) * _per_hundred(words)


@dataclass
class OrdinalModel:
    """Features by their whole hashes, so that no other word can meet them, their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade above the lowest, or a higher one."""
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds, -50, 50)))


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 300, ridge: float = 1.0) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by gradient steps over all rows.

    Features only count against a text: the many harmless words of a long text
    could otherwise outweigh what is wrong with it.  Each is scaled by how many
    standard errors its texts are graded below the mean, so that the penalty
    shrinks weak features most and none is cut off for having few ratings.
    Features of fewer than three texts are left out.
    """
    levels = np.unique(grades)
    if len(levels) < 2:
        raise ValueError("ratings of at least two grades are needed")
    feature = np.concatenate([f for f, _ in rows])
    value = np.concatenate([v for _, v in rows]).astype(float)
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(f) for f, _ in rows])
    known, texts = np.unique(feature, return_counts=True)
    known = known[texts >= MIN_TEXTS]

    def only_known() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not len(known):
            return np.empty(0, int), np.empty(0), np.empty(0, int)
        column = np.minimum(np.searchsorted(known, feature), len(known) - 1)
        keep = known[column] == feature
        return column[keep], value[keep], row[keep]

    column, value_known, row_known = only_known()
    apart = np.bincount(column, value_known * ((grades.mean() - grades) / grades.std())[row_known], minlength=len(known))
    errors = apart / np.sqrt(np.bincount(column, value_known**2, minlength=len(known)))
    known, errors = known[errors > 0], errors[errors > 0]
    column, value, row = only_known()
    value = value * errors[column]
    above = grades[:, None] >= np.arange(levels.min() + 1, levels.max() + 1)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    parameters = np.concatenate([np.zeros(len(known)), -np.log(share / (1 - share))])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, thresholds = parameters[:len(known)], np.sort(parameters[len(known):])
        score = np.bincount(row, weights[column] * value, minlength=len(rows))
        tail = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -50, 50)))
        padded = np.concatenate([np.ones((len(rows), 1)), tail, np.zeros((len(rows), 1))], axis=1)
        grade = (grades - levels.min()).astype(int)
        here = np.arange(len(rows))
        likelihood = np.maximum(padded[here, grade] - padded[here, grade + 1], 1e-12)
        slope = padded * (1 - padded)
        d_score = (slope[here, grade] - slope[here, grade + 1]) / likelihood
        d_thresholds = np.zeros(len(thresholds) + 2)
        np.add.at(d_thresholds, grade, -slope[here, grade] / likelihood)
        np.add.at(d_thresholds, grade + 1, slope[here, grade + 1] / likelihood)
        gradient = -np.concatenate([np.bincount(column, d_score[row] * value, minlength=len(known)), d_thresholds[1:-1]]) / len(rows)
        gradient[:len(known)] += ridge / len(rows) * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        parameters = parameters - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        parameters[:len(known)] = np.minimum(parameters[:len(known)], 0)
    weights = parameters[:len(known)] * errors
    return OrdinalModel(known[weights < 0], weights[weights < 0], np.sort(parameters[len(known):]))


def _rated_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every feature of every text, and one without a feature for the text itself."""
    features, row = _Features(), TaskContext.get().partitionId() << 32
    for batch in batches:
        for text, grade in zip(utf8(batch.column("text")), batch.column("grade").to_pylist()):
            found, values = features.of(text)
            count = len(found) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(count, row)), pa.array(np.full(count, grade, np.int32)),
                pa.array(np.append(found, np.uint64(0)).view(np.int64), mask=np.arange(count) == count - 1),
                pa.array(np.append(values, 0.0).astype(np.float32)),
            ], names=["row", "grade", "feature", "value"])
            row += 1


def fit(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit on ``ratings`` (``doc_id``, integer ``grade``) of texts in ``docs``.

    Which features can count is found out where the texts are; only those are
    collected.  An empty table of texts gives a model without features.
    """
    if docs.isEmpty():
        return OrdinalModel(np.empty(0, np.uint64), np.empty(0), np.zeros(1))
    rated = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna().dropDuplicates(["doc_id"])
    drawn = rated.orderBy(hash_key("doc_id"), "doc_id").limit(max_rated)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")  # ``max_rated`` short rows
    rows = texts.select("text", "grade").mapInArrow(_rated_features, "row long, grade int, feature long, value float")
    rows = Workspace(docs.sparkSession, "ratings").store(rows, "features")
    graded = rows.filter("feature IS NULL").select("row", "grade").orderBy("row").toArrow()
    grades = graded.column("grade").to_numpy()
    below = F.sum((F.lit(float(grades.mean()) if len(grades) else 0.0) - F.col("grade")) * F.col("value"))
    useful = rows.filter("feature IS NOT NULL").groupBy("feature").agg(F.count(F.lit(1)).alias("texts"), below.alias("below"))
    useful = useful.filter((F.col("texts") >= MIN_TEXTS) & (F.col("below") > 0)).select("feature")
    kept = rows.join(useful, "feature").select("row", "feature", "value").orderBy("row", "feature").toArrow()
    cuts = np.searchsorted(kept.column("row").to_numpy(), graded.column("row").to_numpy()[1:])
    features, values = kept.column("feature").to_numpy().view(np.uint64), kept.column("value").to_numpy()
    return fit_ordinal(list(zip(np.split(features, cuts), np.split(values, cuts))), grades)


def score(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` (from 0) and ``p_top``, the probability of the highest grade."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grades(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        weights = _WordWeights(fitted)
        for batch in texts:
            scores = np.array([weights.score(t) for t in utf8(batch)], float)
            tails = fitted.tails(scores)
            yield pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], names=["expected_grade", "p_top"])

    graded = docs.withColumn("_grades", F.arrow_udf(grades, "expected_grade double, p_top double")(F.col(text).cast("string")))
    return graded.withColumns({"expected_grade": F.col("_grades.expected_grade"), "p_top": F.col("_grades.p_top")}).drop("_grades")


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from reviewed labels: 0 poor, 1 well written but toxic, 2 good."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely than not of the top grade."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, graded_labels(read_table(spark, data_dir, "labels")))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", "expected_grade", "p_top", (F.col("p_top") >= 0.5).alias("kept"))
