"""Shards of near equal size by a k-d tree over document metadata.

The tree halves the documents again and again along the metadata dimension in
which a node is widest, at the weighted median of their sizes.  All nodes of a
level are cut together: the executors sum sizes in a histogram of each node,
and only the bin that holds the median is looked at more closely in the next
pass, so the driver sees some hundred sums a node at any scale.  The finished
tree is one expression that gives every row its shard.

Rows with the same metadata are ordered by a hash of their text, and no cut falls
among equal texts: copies with the same metadata share a shard.  Only copies that
together are larger than a shard are ordered by a hash of the row too, and
divided.  Missing metadata counts as the lowest
value, also that of a missing text, which has no bytes; each row has a shard, repeated rows too.  An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretrail.llm.prefix_sums import hash_key, running_sum
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table

SHARDS = 40
# Bytes that a stored document takes besides its text.
ROW_BYTES = 16
DIMENSIONS = ("lang", "n_chars")
BINS = 256
# A median is close enough when it is off by at most this share of a shard.
TOLERANCE = 0.001
_SCALE = (1 << 31) - 1


@dataclass
class _Node:
    """A range of shards, and once it is cut: the dimension, the last key on its left and its halves."""

    first: int
    shards: int
    dimension: int = 0
    cut: int | None = None
    halves: tuple[_Node, ...] = field(default=())
    low: int = 0
    high: int = 0
    left: float = 0.0  # size left of ``low``
    wanted: float = 0.0


def _coordinates(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Each dimension on a scale from 0 to ``_SCALE`` over the whole table; text values by hash."""
    kinds = {f.name: f.dataType for f in docs.schema}
    numbers = {
        d: F.nanvl(F.col(d).cast("double"), F.lit(None)) if not isinstance(kinds[d], T.StringType) else hash_key(d).cast("double")
        for d in dimensions
    }
    spans = docs.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(numbers.values()) for n, f in (("a", F.min), ("b", F.max))]).first()
    return [
        F.coalesce(F.round((c - (spans[f"a{i}"] or 0.0)) / ((spans[f"b{i}"] or 0.0) - (spans[f"a{i}"] or 0.0) or 1.0) * _SCALE), F.lit(0)).cast("long")
        for i, c in enumerate(numbers.values())
    ]


def _locate(node: _Node, value) -> Column:
    """``value(leaf)`` of the leaf that a row falls into."""
    if not node.halves:
        return value(node)
    left, right = node.halves
    return F.when(F.col(f"_key{node.dimension}") <= node.cut, _locate(left, value)).otherwise(_locate(right, value))


def _cut_level(items: DataFrame, tree: _Node, leaves: list[_Node], n_dimensions: int) -> None:
    """Cut every leaf that stands for more than one shard at its weighted median."""
    keys = [f"_key{d}" for d in range(n_dimensions)]
    placed = items.withColumn("_node", _locate(tree, lambda n: F.lit(n.first)))
    spans = placed.groupBy("_node").agg(F.sum("size"), *[f(k) for k in keys for f in (F.min, F.max)]).collect()
    by_first = {n.first: n for n in leaves}
    waiting = {}
    for row in spans:
        node = by_first[row[0]]
        ranges = [(row[2 + 2 * d], row[3 + 2 * d]) for d in range(n_dimensions)]
        node.dimension = max(range(n_dimensions), key=lambda d: (ranges[d][1] >> 32) - (ranges[d][0] >> 32))
        node.low, node.high = ranges[node.dimension]
        node.wanted = row[1] * (node.shards // 2) / node.shards
        node.left = 0.0
        if node.shards > 1:
            waiting[node.first] = (node, TOLERANCE * row[1] / node.shards)
    for node in leaves:
        node.cut = -1  # a node without rows
    while waiting:
        bins = None
        for first, (node, _) in waiting.items():
            key, width = f"_key{node.dimension}", (node.high - node.low) // BINS + 1
            bin_of = F.expr(f"({key} - {node.low}L) div {width}L")
            one = F.when(
                (F.col("_node") == first) & F.col(key).between(node.low, node.high),
                F.struct(F.lit(first).alias("node"), bin_of.alias("bin"), F.col(key).alias("key")),
            )
            bins = one if bins is None else F.coalesce(bins, one)
        sums = (
            placed.select(bins.alias("b"), "size").filter("b IS NOT NULL")
            .groupBy("b.node", "b.bin").agg(F.sum("size").alias("size"), F.min("b.key").alias("low"), F.max("b.key").alias("high"))
            .collect()
        )
        for first in list(waiting):
            node, tolerance = waiting[first]
            for b in sorted((r for r in sums if r.node == first), key=lambda r: r.bin):
                if node.left + b.size >= node.wanted:
                    break
                node.left += b.size
                node.cut = b.high
            if b.low == b.high or b.size <= tolerance:
                if node.left + b.size - node.wanted < node.wanted - node.left:
                    node.cut = b.high
                del waiting[first]
            else:
                node.low, node.high = b.low, b.high


def assign_shards(docs: DataFrame, shards: int = SHARDS, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Give every document a shard: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the bytes of the text and :data:`ROW_BYTES`; ``slot`` numbers
    the rows of a shard from 0.
    """
    items = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("_text"),
        *[F.when(F.col("text").isNull(), 0).otherwise(c).alias(f"_at{d}") for d, c in enumerate(_coordinates(docs, dimensions))],
    )
    workspace = Workspace(docs.sparkSession, "shards")
    items = workspace.store(items, "items")
    shard_size = (items.agg(F.sum("size")).first()[0] or 0) / shards
    # Fewer texts than there are shards can be that large.
    divided = [r[0] for r in items.groupBy("_text").agg(F.sum("size").alias("s")).filter(F.col("s") > shard_size).select("_text").collect()]
    within = F.when(F.col("_text").isin(divided), hash_key("doc_id")).otherwise(hash_key("_text", seed=1))
    copies = F.shiftleft(hash_key("_text") % 65536, 16) + within % 65536
    keys = [f"_key{d}" for d in range(len(dimensions))]
    # Stored, as every cut refers to the keys many times.
    items = workspace.store(
        items.select("doc_id", "size", "text_crc32", *[(F.shiftleft(F.col(f"_at{d}"), 32) + copies).alias(k) for d, k in enumerate(keys)]), "keyed"
    )
    tree = _Node(0, shards)
    leaves = [tree]
    while any(n.shards > 1 for n in leaves):
        _cut_level(items, tree, leaves, len(keys))
        for node in leaves:
            if node.shards > 1:
                half = node.shards // 2
                node.halves = (_Node(node.first, half), _Node(node.first + half, node.shards - half))
        leaves = [n for leaf in leaves for n in (leaf.halves or (leaf,))]
    placed = items.select("doc_id", "size", "text_crc32", _locate(tree, lambda n: F.lit(n.first)).cast("int").alias("shard"))
    placed = placed.withColumn("_order", hash_key("doc_id", "text_crc32", seed=1))
    slotted = running_sum(placed, "shard", "_order", ["doc_id", "text_crc32"], F.lit(1), "slot")
    return slotted.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
