"""Links between nearby vectors by a cover tree and dual traversal.

Unit vectors are grouped around centres, level by level within half the
radius.  Two groups whose centres are further apart than their covering radii
and the link distance together hold no link and are dropped as a pair; two
groups that are surely close enough link as a whole; only what is left is
compared vector by vector.

The upper level spreads the work: cells around pivot vectors are cut into
blocks of bounded size, and one task compares one pair of blocks, for those
pairs of cells that the bounds leave.  A task returns sums and a spanning set
of links, never all pairs of a group.

Vectors that are NULL, empty, zero, or hold NULL or non-finite numbers link with
nothing.  Equal vectors are one node that counts as often as it occurs.  Vectors
of different lengths don't link.  A row without an id has no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.components import components
from caretrail.llm.hot_keys import join_hot
from caretrail.llm.prefix_sums import hash_key, running_sum
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table

COSINE = 0.95
# Vectors of one block; a task holds two blocks.
BLOCK = 8192
# Most pivots, and the vectors that they are chosen from.
PIVOTS, PIVOT_SAMPLE = 256, 2048
# Groups are split until a pair of them has at most this many vector pairs.
_LEAF = 1 << 20
_SLACK = 1e-5


def _distance(cosine: np.ndarray | float) -> np.ndarray:
    """Distance of unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def nested_groups(vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The centre of each vector, at most ``radius`` away, and the distance to it; centres are further apart."""
    centre = np.full(len(vectors), -1)
    reach = np.zeros(len(vectors))
    least = 1 - radius * radius / 2
    for start in range(0, len(vectors), 512):
        cosine = vectors[start:start + 512] @ vectors.T
        near = cosine >= least
        alone = near.sum(axis=1) == 1
        for k in range(len(near)):
            own = start + k
            if centre[own] >= 0:
                continue
            centre[own] = own
            if not alone[k]:
                members = np.flatnonzero(near[k] & (centre < 0))
                centre[members] = own
                reach[members] = _distance(cosine[k, members])
    return centre, reach


class _Links:
    """Sums and connected groups of the links found in one task."""

    def __init__(self, vectors: np.ndarray, weight: np.ndarray, cosine: float):
        self.vectors, self.weight, self.cosine = vectors, weight, cosine
        self.limit = float(_distance(cosine))
        self.count = np.zeros(len(vectors), np.int64)
        self.label = np.arange(len(vectors))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while (label[a] != label[b]).any():
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label[:] = label[label]

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Count the links between vectors ``a`` and ``b``, one by one; with ``a is b`` each pair once."""
        linked = self.vectors[a] @ self.vectors[b].T >= self.cosine
        if a is b:
            np.fill_diagonal(linked, False)
        self.count[a] += linked @ self.weight[b]
        if a is not b:
            self.count[b] += self.weight[a] @ linked
        left, right = np.nonzero(linked)
        self.join(a[left], b[right])

    def traverse(self, a: np.ndarray, b: np.ndarray, radius: float) -> None:
        """Links between two groups (or within one, ``a is b``) whose vectors lie within ``radius`` of centres."""
        if len(a) * len(b) <= _LEAF:
            self.compare(a, b)
            return
        half = radius / 2
        left, right = self._split(a, half), None
        right = left if a is b else self._split(b, half)
        for i, (one, centre, bound) in enumerate(left):
            for other, centre2, bound2 in right[i:] if a is b else right:
                apart = float(_distance(centre @ centre2))
                if apart - bound - bound2 > self.limit + _SLACK:
                    continue
                if apart + bound + bound2 < self.limit - _SLACK:
                    self._link_all(one, other)
                else:
                    self.traverse(one, other, half)

    def _split(self, members: np.ndarray, radius: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
        centre, reach = nested_groups(self.vectors[members], radius)
        order = np.argsort(centre, kind="stable")
        cuts = np.flatnonzero(np.diff(centre[order])) + 1
        return [(members[g], self.vectors[members[centre[g[0]]]], float(reach[g].max())) for g in np.split(order, cuts)]

    def _link_all(self, a: np.ndarray, b: np.ndarray) -> None:
        self.count[a] += self.weight[b].sum() - (self.weight[a] if a is b else 0)
        if a is not b:
            self.count[b] += self.weight[a].sum()
        if len(a) * len(b) > (a is b):
            self.join(np.concatenate([a, np.full(len(b), a[0])]), np.concatenate([np.full(len(a), b[0]), b]))


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def _first_radius(cosine: float) -> float:
    """The smallest power of two that is no less than the link distance."""
    return float(2.0 ** np.ceil(np.log2(max(_distance(cosine), 1e-6))))


def _block_groups(cosine: float):
    """Adds to the vectors of one block the centre (``hub``) of their group."""

    def group(block: pa.Table) -> pa.Table:
        centre, reach = nested_groups(_unpack(block["vector"]), _first_radius(cosine))
        names = np.asarray(block["node"])
        return block.append_column("hub", pa.array(names[centre])).append_column("reach", pa.array(reach))

    return group


def _pair_links(cosine: float):
    """Links between the two blocks of a task, or within its one block."""

    def links(table: pa.Table) -> pa.Table:
        vectors, nodes = _unpack(table["vector"]), np.asarray(table["node"])
        second, hubs = np.asarray(table["second"]), np.asarray(table["hub"])
        found = _Links(vectors, np.asarray(table["weight"]), cosine)

        def side(rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
            order = rows[np.lexsort((nodes[rows] != hubs[rows], hubs[rows]))]  # the centre first in its group
            cuts = np.flatnonzero(hubs[order][1:] != hubs[order][:-1]) + 1
            groups = np.split(order, cuts)
            reach = np.maximum.reduceat(np.asarray(table["reach"])[order], np.concatenate([[0], cuts]))
            return groups, vectors[[g[0] for g in groups]].astype(np.float32), reach.astype(np.float32)

        within = not second.any() or second.all()
        left = side(np.flatnonzero(~second) if not within else np.arange(len(nodes)))
        right = left if within else side(np.flatnonzero(second))
        radius = _first_radius(cosine)
        widest = right[2].max()
        for start in range(0, len(left[0]), 1024):
            part = left[1][start:start + 1024] @ right[1].T
            # Cheap bound first: the widest group decides what can be near at all.
            bound = left[2][start:start + 1024, None] + np.float32(found.limit + 10 * _SLACK)
            i, j = np.nonzero(part >= 1 - (bound + widest) ** 2 / 2)
            near = _distance(part[i, j]) <= bound[i, 0] + right[2][j]
            for a, b in zip((i[near] + start).tolist(), j[near].tolist()):
                if not within or a <= b:
                    found.traverse(left[0][a], right[0][b], radius)
        linked = np.flatnonzero(found.count)
        return pa.table({"a": nodes[linked], "b": nodes[found.label[linked]], "links": found.count[linked]})

    return links


def _pivots(nodes: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` vectors far from each other, from a bounded sample."""
    sample = nodes.orderBy(hash_key("node"), "node").limit(PIVOT_SAMPLE).collect()
    vectors = np.stack([np.frombuffer(r.vector, "<f8") for r in sample])
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def _blocks(nodes: DataFrame, pivots: np.ndarray, block: int) -> DataFrame:
    """Put each vector into the ``cell`` of its nearest pivot and a ``chunk`` of at most ``block`` vectors."""
    shared = nodes.sparkSession.sparkContext.broadcast(pivots)

    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            cosine = _unpack(batch) @ shared.value.T
            cell = cosine.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(cell.astype(np.int32)), pa.array(_distance(cosine.max(axis=1)))], names=["cell", "away"]
            )

    placed = nodes.withColumn("_c", F.arrow_udf(nearest, "cell int, away double")("vector")).select("*", "_c.*").drop("_c")
    placed = placed.withColumn("_key", hash_key("node", seed=1))
    slotted = running_sum(placed.select("node", "cell", "_key"), "cell", "_key", ["node"], F.lit(1), "_slot")
    return placed.drop("_key", "cell").join(slotted.select("node", "cell", F.floor(F.col("_slot") / block).cast("int").alias("chunk")), "node")


def link_vectors(
    vectors: DataFrame, cosine: float = COSINE, vector: str = "embedding", id_col: str = "vec_id", block: int = BLOCK
) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for the id of every vector.

    Vectors link from a cosine of ``cosine`` on.  ``component_id`` is the
    smallest id that a chain of links reaches; that vector is kept.
    """
    spark = vectors.sparkSession
    workspace = Workspace(spark, "cover-tree")

    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            packed = []
            for row in batch:
                values = np.array(row.as_py() or [], dtype=float)  # NULL becomes NaN
                scale = np.abs(values).max(initial=0)
                if np.isfinite(scale) and scale > 0:
                    values = values / scale
                    packed.append((values / np.linalg.norm(values)).astype("<f8").tobytes())
                else:
                    packed.append(None)
            yield pa.array(packed, pa.binary())

    rows = vectors.select(F.col(id_col).alias("vec_id"), F.arrow_udf(pack, "binary")(F.col(vector).cast("array<double>")).alias("vector"))
    rows = workspace.store(rows.withColumn("node", F.xxhash64("vector")), "vectors")
    valid = rows.filter("vector IS NOT NULL")
    nodes = workspace.store(valid.groupBy("node").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("weight")), "nodes")
    found = None
    for (size,) in sorted(nodes.select(F.length("vector")).distinct().collect()):  # one for each length of vector
        part = _links_of(nodes.filter(F.length("vector") == size), cosine, block, workspace, str(size))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "a long, b long, links long")
    groups = components(found.select("a", "b"), workspace, "groups")
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    grouped = nodes.select("node", "weight").join(groups, "node", "left").join(links, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    placed = join_hot(valid.select("vec_id", "node"), grouped, "node")
    smallest = placed.groupBy("component").agg(F.min("vec_id").alias("_smallest"))
    full = join_hot(placed, smallest, "component").select("vec_id", "n_links", "_smallest")
    rest = rows.filter("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("_smallest"))
    return full.unionByName(rest).select(
        "vec_id", "n_links",
        F.when(F.col("vec_id").isNotNull(), F.col("_smallest")).alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("_smallest"), F.lit(True)).alias("kept"),
    )


def _links_of(nodes: DataFrame, cosine: float, block: int, workspace: Workspace, name: str) -> DataFrame:
    """Link sums and spanning links (``a``, ``b``, ``links``) between vectors of equal length."""
    pivots = _pivots(nodes, min(PIVOTS, -(-nodes.count() // block)))
    blocks = workspace.store(_blocks(nodes, pivots, block), f"cells-{name}")
    grouped = blocks.groupBy("cell", "chunk").applyInArrow(
        _block_groups(cosine), "node long, vector binary, weight long, away double, cell int, chunk int, hub long, reach double"
    )
    grouped = workspace.store(grouped, f"blocks-{name}")
    cells = {r.cell: r for r in blocks.groupBy("cell").agg(F.max("away").alias("away"), F.max("chunk").alias("last")).collect()}
    pairs = [
        (p, q, cells[p]["last"], cells[q]["last"])
        for p in cells for q in cells
        if p <= q and _distance(pivots[p] @ pivots[q]) <= cells[p].away + cells[q].away + _distance(cosine) + _SLACK
    ]
    chunk = lambda last: F.explode(F.sequence(F.lit(0), last))
    units = workspace.spark.createDataFrame(pairs, "p int, q int, lp int, lq int")
    units = units.withColumn("cp", chunk("lp")).withColumn("cq", chunk("lq")).filter("p < q OR cp <= cq")
    units = units.withColumn("unit", F.struct("p", "cp", "q", "cq"))
    sides = units.select("unit", F.lit(False).alias("second"), F.col("p").alias("cell"), F.col("cp").alias("chunk")).unionByName(
        units.filter("p != q OR cp != cq").select("unit", F.lit(True).alias("second"), F.col("q").alias("cell"), F.col("cq").alias("chunk"))
    )
    tasks = grouped.join(sides, ["cell", "chunk"]).select("unit", "second", "node", "vector", "weight", "hub", "reach")
    return workspace.store(tasks.groupBy("unit").applyInArrow(_pair_links(cosine), "a long, b long, links long"), f"links-{name}")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and components of all embeddings, whatever their labels."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
