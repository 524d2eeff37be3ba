"""From raw documents to token ids: grade, de-duplicate, strip repeats, mix and encode.

``run(spark, data_dir)`` applies :data:`STAGES` to the ``documents`` table in
``data_dir``, which also holds the reviewed ``labels``.  Every stage gets what
the one before kept, written as Parquet and read again, so a lost executor or a
restart costs one stage at most.  All stages but the last return the columns of
``documents``; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm import bpe, mixing, near_duplicates, quality_classifier, substring_dedup
from caretrail.llm.tokenizers_dir import tokenizer_path
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table


def _aside(docs: DataFrame) -> DataFrame:
    """Id and text of every document, with the whole row beside them: its columns can't clash with new ones."""
    return docs.select("doc_id", "text", F.struct("*").alias("_document"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the reviewed labels, puts into the top grade.

    NULL and empty texts get the grade that is likeliest without evidence.
    Repeated rows stay or go together; an empty table stays empty.
    """
    labels = quality_classifier.graded_labels(read_table(spark, data_dir, "labels"))
    graded = quality_classifier.score(_aside(docs), quality_classifier.fit(docs, labels))
    return graded.filter("p_top >= 0.5").select("_document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Rows are told apart by id and text, so rows that share an id are judged one
    by one; of repeated rows one stays.  NULL and empty texts are in no group
    and stay.
    """
    rows = docs.select("*", F.xxhash64("doc_id", F.col("text").isNull(), "text").alias("_row"))
    others = near_duplicates.near_duplicates(rows, id_col="_row").filter("NOT kept").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(others, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)


def strip_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that other documents share; a text with nothing else goes.

    Texts that lose nothing, NULL and empty ones among them, stay as they are.
    """
    stripped = substring_dedup.remove_repeats(_aside(docs)).filter("n_removed = 0 OR n_removed < n_words")
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return stripped.select(*[
        (F.when(F.col("n_removed") > 0, new[c]).otherwise(F.col("_document")[c]) if c in new else F.col("_document")[c]).alias(c)
        for c in docs.columns
    ])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them.

    A NULL source is a source of its own; texts without words are left out.
    """
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``ids``, packed 32-bit token ids, and their number ``n_tokens``; NULL and empty texts have none."""
    encoded = bpe.encode(docs, tokenizer_path("word_bpe_49k.json"))
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", strip_repeats),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs, workspace = read_table(spark, data_dir, "documents"), Workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = workspace.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
