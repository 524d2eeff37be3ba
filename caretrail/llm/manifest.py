"""A Merkle manifest of a dataset: one digest for the whole, a proof for every row.

Every row becomes a leaf.  The leaves of a source stand in order; every three
neighbours become their parent, level by level, until one node is left, and the
sources' last nodes are joined the same way into the root.

The tree is persistent.  A row that was received changed makes a version of the
tree: its new leaf and copies of that leaf's ancestors, while all other nodes
are shared with the original.  Leaves lie in aligned blocks, whole subtrees that
one task holds, so a block's versions are made where its nodes are.  The blocks'
top nodes form the next round's leaves, again in blocks, and every version goes
on from its block's top through copies of the ancestors there.  A source of any
size is thus spread over the cluster.

A NULL value reads ``-`` in a leaf, which no other value does; a NULL source is
a source of its own and comes first.  Rows that share source and id are ordered
by their digests; repeated rows are leaves of their own.  An empty table has no
leaves and gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.llm.workspace import Workspace

# Children of a node.
FAN_OUT = 3
# Levels of the subtree that one task holds.
BLOCK_LEVELS = 8

_NODES = "tree string, place long, node string, nodes long"
_PATHS = "tree string, place long, path array<string>, subroot string, root string"
_VERSIONS = "leaf string, siblings string, copied array<string>, subroot string, root string"


def digest(text: str) -> str:
    """Lower-case hexadecimal SHA-256."""
    return sha256(text.encode()).hexdigest()


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(rows: DataFrame, tree: str, order: list[str], workspace: Workspace, name: str) -> DataFrame:
    """Add ``place``, each row's rank from 0 in its ``tree`` by ``order``, and ``nodes``, the size of the tree.

    Rows are dealt to ranges; a range's rows are numbered by themselves and
    counted from the ranges before it, so a tree of any size is spread out.
    """
    ranged = workspace.store(rows.repartitionByRange(tree, *order).withColumn("_range", F.spark_partition_id()), name)
    counts = ranged.groupBy(tree, "_range").agg(F.count(F.lit(1)).alias("_n"))
    ranges = Window.partitionBy(tree).orderBy("_range")
    before = counts.select(
        F.col(tree).alias("_tree"), F.col("_range").alias("_at"),
        (F.sum("_n").over(ranges) - F.col("_n")).alias("_before"), F.sum("_n").over(Window.partitionBy(tree)).alias("nodes"),
    )
    within = F.row_number().over(Window.partitionBy(tree, "_range").orderBy(*order)) - 1
    numbered = ranged.withColumn("_within", within)
    joined = numbered.join(before, (numbered[tree] == before["_tree"]) & (numbered["_range"] == before["_at"]))
    return joined.withColumn("place", F.col("_before") + F.col("_within")).drop("_range", "_within", "_tree", "_at", "_before")


class Block:
    """An aligned subtree: all its levels, from its leaves to its top."""

    def __init__(self, leaves: list[str], height: int | None):
        """The block rises by ``height`` levels; without one it is a whole tree and ends at one node."""
        self.levels = [leaves]
        while len(self.levels[-1]) > 1 if height is None else len(self.levels) <= height:
            below = self.levels[-1]
            self.levels.append([digest("".join(below[i:i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])

    def path(self, place: int) -> list[str]:
        """The siblings of a leaf and its ancestors below the top: on each level those before, then those after."""
        path = []
        for level in self.levels[:-1]:
            first = place - place % FAN_OUT
            path += ["".join(level[first:place]), "".join(level[place + 1:first + FAN_OUT])]
            place //= FAN_OUT
        return path


def copied_nodes(leaf: str, path: list[str]) -> list[str]:
    """The nodes that a version with another ``leaf`` has of its own, from the leaf to the top of ``path``."""
    copies = [leaf]
    for before, after in zip(path[::2], path[1::2]):
        copies.append(digest(before + copies[-1] + after))
    return copies


class _Rounds:
    """The rounds of a tree whose blocks have ``height`` levels."""

    def __init__(self, workspace: Workspace, height: int):
        self._workspace, self._height = workspace, height

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", F.expr(f"place div {FAN_OUT ** self._height}"))

    def up(self, leaves: DataFrame, name: str) -> list[DataFrame]:
        """The stored nodes of each round, from the leaves to one top node for every tree."""
        height = self._height
        columns = ["tree", "place", "node", "nodes"]

        def top(rows: pa.Table) -> pa.Table:
            rows, block = _in_order(rows, height)
            first, size = rows.slice(0, 1).to_pylist()[0], FAN_OUT ** height
            return pa.table({
                "tree": [first["tree"]], "place": [first["place"] // size], "node": block.levels[-1], "nodes": [-(-first["nodes"] // size)],
            })

        rounds, largest = [leaves], leaves.agg(F.max("nodes")).first()[0] or 0
        while largest > 1:
            blocks = self._blocks(rounds[-1].select(columns)).groupBy("tree", "block")
            rounds.append(self._workspace.store(blocks.applyInArrow(top, _NODES), f"{name}-{len(rounds)}"))
            largest = -(-largest // FAN_OUT ** height)
        return rounds

    def down(self, nodes: DataFrame, paths: DataFrame, extend: Callable[[pa.Table, list[list[str]]], dict], columns: str) -> DataFrame:
        """What ``extend`` makes of the rows of each block and their paths to the root, and the roots.

        ``paths`` holds those of the blocks' top nodes.
        """
        height = self._height

        def joined(rows: pa.Table, above: pa.Table) -> pa.Table:
            rows, block = _in_order(rows, height)
            upper = above.to_pylist()[0]
            made = extend(rows, [block.path(k) + upper["path"] for k in range(rows.num_rows)])
            return pa.table(made | {c: [upper[c]] * rows.num_rows for c in ("subroot", "root")})

        upper = paths.withColumnRenamed("place", "block").groupBy("tree", "block")
        return self._blocks(nodes).groupBy("tree", "block").cogroup(upper).applyInArrow(joined, columns)

    def paths(self, rounds: list[DataFrame], paths: DataFrame, name: str) -> DataFrame:
        """Paths of the nodes of the first of ``rounds``, from those of the top nodes above the last."""
        for k, nodes in reversed(list(enumerate(rounds))):
            paths = self._workspace.store(self.down(nodes.select("tree", "place", "node", "nodes"), paths, _paths, _PATHS), f"{name}-{k}")
        return paths


def _in_order(rows: pa.Table, height: int) -> tuple[pa.Table, Block]:
    """The rows of a block in order, and the block."""
    rows = rows.sort_by("place")
    whole = rows.column("nodes")[0].as_py() <= FAN_OUT ** height
    return rows, Block(rows.column("node").to_pylist(), None if whole else height)


def _paths(rows: pa.Table, paths: list[list[str]]) -> dict:
    return {"tree": rows.column("tree"), "place": rows.column("place"), "path": pa.array(paths, pa.list_(pa.string()))}


def _versions(rows: pa.Table, paths: list[list[str]]) -> dict:
    copied = list(map(copied_nodes, rows.column("received").to_pylist(), paths))
    return {
        "doc_id": rows.column("doc_id"), "leaf": rows.column("node"),
        "siblings": [digest("".join(path)) for path in paths], "copied": pa.array(copied, pa.list_(pa.string())),
    }


def verify(docs: DataFrame, fields: Sequence[str], received: dict[str, str] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check every row as it was received against the manifest of ``docs``, each as a version of its own.

    ``fields`` are the columns of a leaf; ``received`` maps those that may have
    changed to the columns that hold what was received.  Rows are ordered by
    ``doc_id`` within their ``source``.  Returns for each row ``doc_id``, its
    ``leaf``, the ``subroot`` of its source and the ``root``, ``siblings`` (a
    digest of the nodes that prove it), ``copied`` (the version's own nodes from
    leaf to root) and ``verified``, whether the version's root is the original one.
    """
    workspace = Workspace(docs.sparkSession, "manifest")
    changed = received or {}
    leaves = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        leaf_digest(fields).alias("node"),
        leaf_digest([changed.get(f, f) for f in fields]).alias("received"),
    )
    leaves = placed(workspace.store(leaves, "leaves"), "tree", ["doc_id", "node", "received"], workspace, "ranges")
    leaves = workspace.store(leaves, "placed")
    trees = _Rounds(workspace, block_levels)
    rounds = trees.up(leaves, "nodes")

    # The sources' top nodes are the leaves of one more tree.
    sources = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    sources = workspace.store(placed(sources, "tree", ["source"], workspace, "source-ranges"), "sources")
    upper = trees.up(sources, "upper")
    no_path = F.array().cast("array<string>").alias("path")
    top = upper[-1].select("tree", F.lit(0).cast("long").alias("place"), no_path, F.lit("").alias("subroot"), F.col("node").alias("root"))
    to_root = trees.paths(upper[:-1], top, "upper-paths").select("place", "path", "root")
    top = sources.join(to_root, "place").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("node").alias("subroot"), "root"
    )
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_VERSIONS}"
    versions = trees.down(leaves, trees.paths(rounds[1:-1], top, "paths"), _versions, columns)
    return versions.withColumn("verified", F.element_at("copied", -1) == F.col("root"))
