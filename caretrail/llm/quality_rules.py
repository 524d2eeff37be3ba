"""Quality rules as weak supervision.

Each rule looks at one trait of a text and votes for good, for bad, or
abstains.  No rule decides alone: expectation maximisation estimates from the
votes over the whole corpus how often each rule votes what on good and on bad
texts, and from that each text's probability to be good.  Texts with the same
votes have the same probability, so the model sees one count per combination
of votes, a table whose size the rules bound and not the corpus.

A text without words gets no votes for good and fails the base check.  NULL
counts as empty.  Repeated rows are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.words import MIX, utf8
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))
_MARKS = b"!?"

# What is measured of each text.
TRAITS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_marks")


Trait = Callable[[str], Column]


def _share(part: str, whole: str) -> Callable[[Trait], Column]:
    return lambda trait: trait(part) / F.greatest(trait(whole), F.lit(1.0))


def _capitals(trait: Trait) -> Column:
    return trait("n_upper") / F.greatest(trait("n_upper") + trait("n_lower"), F.lit(1.0))


@dataclass(frozen=True)
class Rule:
    """Casts ``vote`` (1 good, -1 bad) where ``applies`` holds, and abstains elsewhere."""

    name: str
    vote: int
    applies: Callable[[Trait], Column]

    def cast(self) -> Column:
        return F.when(self.applies(lambda trait: F.col(trait).cast("double")), self.vote).otherwise(0)


_symbols, _marks = _share("n_symbols", "n_words"), _share("n_marks", "n_words")
_word_length = _share("word_chars", "n_words")

# Six signs of junk, and two of plain prose.
RULES = (
    Rule("symbols", -1, lambda t: _symbols(t) > 0.1),
    Rule("repeated lines", -1, lambda t: _share("n_dup_lines", "n_lines")(t) > 0.3),
    Rule("repeated phrases", -1, lambda t: _share("n_repeat_words", "n_words")(t) > 0.4),
    Rule("capitals", -1, lambda t: _capitals(t) > 0.4),
    Rule("exclamations", -1, lambda t: _marks(t) > 0.25),
    Rule("word length", -1, lambda t: (_word_length(t) < 2.5) | (_word_length(t) > 14)),
    Rule("plain characters", 1, lambda t: (t("n_words") > 0) & (_symbols(t) < 0.02) & (_marks(t) < 0.1) & (_capitals(t) < 0.2)),
    Rule("varied phrases", 1, lambda t: (t("n_words") >= 50) & (_symbols(t) < 0.02) & (_share("n_repeat_words", "n_words")(t) < 0.1)),
)


def _dropped(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside runs of ``width`` words that occur at least twice in the text."""
    if len(words) <= width:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = runs * MIX[0] + hashes[k:len(runs) + k]
    _, place, count = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(count[place] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[repeated + k] = True
    return int(covered.sum())


def _traits(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.decode()) - _dropped(text, _SPACE),
        _dropped(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        _dropped(text, _UPPER),
        _dropped(text, _LOWER),
        _dropped(text, _MARKS),
    )


def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The :data:`TRAITS` of each text."""
    for batch in texts:
        values = np.array([_traits(t) for t in utf8(batch)], np.int64).reshape(-1, len(TRAITS))
        yield pa.StructArray.from_arrays([pa.array(c) for c in values.T], names=list(TRAITS))


def fit_votes(votes: np.ndarray, count: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy of each rule, and the probability of good for each combination of votes.

    ``votes`` holds -1, 0 or 1 per combination and rule, ``count`` the texts
    with it.  A rule is taken to be right nine times in ten until the votes of
    others say otherwise, and good and bad are equally likely before any vote.
    """
    cast, prior = votes != 0, 0.01 * count.sum() + 1
    accuracy = np.full(votes.shape[1], 0.9)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))
        right = np.where(votes > 0, good[:, None], 1 - good[:, None]) * cast
        update = (count @ right + 0.9 * prior) / (count @ cast + prior)
        update = np.clip(update, 0.5, 1 - 1e-6)
        done = np.abs(update - accuracy).max(initial=0) < 1e-9
        accuracy = update
        if done:
            break
    return accuracy, 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Traits, votes (``votes``, an array in the order of ``rules``) and ``p_good`` of every text."""
    spark = docs.sparkSession
    text_traits = F.arrow_udf(measure, ", ".join(f"{t} long" for t in TRAITS))
    traits = docs.select(id_col, text_traits(F.col(text).cast("string")).alias("t")).select(id_col, "t.*")
    voted = Workspace(spark, "rules").store(traits.withColumn("votes", F.array(*[r.cast() for r in rules])), "votes")
    seen = voted.groupBy("votes").count().collect()  # at most 3 to the number of rules
    if not seen:
        return voted.withColumn("p_good", F.lit(None).cast("double"))
    _, good = fit_votes(np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen], float))
    model = spark.createDataFrame([(r["votes"], float(p)) for r, p in zip(seen, good)], "votes array<int>, p_good double")
    return voted.join(F.broadcast(model), "votes")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's base measures, base check and verdict of the rules."""
    judged = judge(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"), "p_good", "votes",
    )
