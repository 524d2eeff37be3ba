"""Mixing sources to target weights.

Every document gets a random-looking key from its id.  Within its source the
documents are ordered by that key, a distributed prefix sum over their sizes
gives each its place, and the mix takes what lies before the source's budget.
A budget above the source's size starts another epoch over the same order.

Documents without words take no place.  A NULL source is a source of its own
and sorts last.  Repeated rows count as often as they occur; rows that also
share their id are told apart by nothing and need not be.  An empty table
gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.llm.prefix_sums import hash_key, running_sum
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table

# Weights dealt to the sources in order of their names, again and again.
WEIGHTS = (3, 1, 2)
# The mix is this share of the size of all sources together.
SHARE = 1.5
# Most epochs over one source.
MAX_EPOCHS = 2


def _source_key() -> Column:
    """The source as a key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    bare = F.btrim(text, F.lit(" \t\n\v\f\r"))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Add ``target`` to one row per source with its ``source`` and ``source_size``.

    Targets are in proportion to the weights, but no source gives more than
    ``max_epochs`` times its size; what it can't give goes to the others by
    weight.  Sources fill up in order of size by weight, so the first fill
    level that the next source can still hold is the common one.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    most = F.col("source_size") * F.lit(float(max_epochs))
    filled = Window.orderBy(F.col("_most") / F.col("_weight"), "_name").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(filled), F.lit(0.0))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levelled = (
        sizes.withColumns({"_weight": weight, "_most": most, "_name": F.row_number().over(by_name)})
        .withColumn("_level", (budget - before("_most")) / (F.sum("_weight").over(everything) - before("_weight")))
        .withColumn("_level", F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level")))
        .withColumn("_level", F.max("_level").over(everything))  # the first is the highest
    )
    target = F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most")))
    return levelled.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    size: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` is by default the number of words.  ``taken`` counts every
    repeat; the document at a source's cut is taken in part, so that the
    source's sum is its target rounded down.
    """
    spark = docs.sparkSession
    measured = docs.select("doc_id", "source", (word_count("text") if size is None else size).cast("long").alias("size"))
    # Texts are read and split once; everything below works on these narrow rows.
    measured = Workspace(spark, "mix").store(measured.withColumn("_key", hash_key("doc_id", seed=seed)), "sizes")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n"))
    targets = source_targets(sizes.drop("_n"), weights, share, max_epochs)
    named = measured.withColumn("_source", _source_key())
    placed = running_sum(named, "_source", "_key", ["doc_id", "size"], "size", "_before")
    targets = targets.select(_source_key().alias("_source"), "source_size", "target")
    budget, epoch = F.floor("target"), F.greatest("source_size", F.lit(1))
    whole, rest = F.floor(budget / epoch), budget % epoch
    partial = F.greatest(F.least(rest - F.col("_before"), F.col("size")), F.lit(0))
    return placed.join(targets, "_source").select(
        "doc_id", "source", "size", "source_size", "target", (whole * F.col("size") + partial).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it.

    Texts stay whole: a document that a cut divides is in.  Documents without
    words are left out.  Rows that share an id are taken alike.
    """
    taken = mix(docs, **options).groupBy("doc_id").agg(F.max(F.ceil(F.col("taken") / F.greatest("size", F.lit(1)))).alias("_copies"))
    chosen = taken.filter("_copies > 0").withColumnRenamed("doc_id", "_id")
    repeated = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_id"]))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources by weight."""
    return mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
