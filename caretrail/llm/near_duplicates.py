"""Near-duplicate documents by SuperMinHash signatures.

A text is the set of its word shingles.  In a SuperMinHash signature every
shingle takes a different place at each rank, so places are filled more evenly
than by independent hashes and a signature is complete, and the ranking stops,
after few ranks.  Texts whose signatures agree on a band of places share a
bucket.

Buckets only suggest pairs.  Equal sets are one node from the start.  In each
of a few rounds a text is compared, on the full sets, with a few texts of other
groups from its buckets; a large group of copies so grows together by a few
comparisons a text.  Then whatever a bucket holds besides its largest group is
compared with all the rest of the bucket, so that no suggested link is lost.

Texts without words (NULL, empty, white space) link with nothing.  Fewer words
than a shingle has make one shingle.  Repeated rows are one group.  Rows
without an id are not compared and have no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.components import components
from caretrail.llm.hot_keys import join_hot
from caretrail.llm.words import MIX, WordHashes, scramble, shingles, utf8
from caretrail.llm.workspace import Workspace
from caretrail.sources.tables import read_table

SHINGLE = 5
# Links need this similarity, in percent of the union.
SIMILAR = 80
# 31 bands of 5 places miss a pair at 80 percent once in 200,000.
BANDS, ROWS = 31, 5
# Places of a signature: a prime, so that every step visits all of them.
PLACES = 157
# Texts of other groups that a text is compared with in each round.
ROUNDS = (1, 8)
_TOGETHER = 200_000  # shingles ranked at once
_PART = 1024  # texts of one part of a bucket


def signatures(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """SuperMinHash signature of each non-empty set of 64-bit hashes."""
    signature = np.full((len(sets), places), np.iinfo(np.int64).max)
    flat = signature.reshape(-1)
    element = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    start = (element % np.uint64(places)).astype(np.int64)
    step = 1 + (scramble(element) % np.uint64(places - 1)).astype(np.int64)
    for rank in range(places):
        turn = np.uint64((rank + 1) * int(MIX[0]) % (1 << 64))
        random = (scramble(element + turn) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(flat, row * places + (start + rank * step) % places, rank << 32 | random)
        # Later ranks are larger: a signature without gaps or higher ranks is final.
        open_rows = signature.max(axis=1) >= (rank + 1) << 32
        left = open_rows[row]
        if not left.any():
            break
        element, row, start, step = element[left], row[left], start[left], step[left]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of each signature."""
    grouped = signature[:, :BANDS * ROWS].reshape(len(signature), BANDS, ROWS).view(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(signature), 1), np.uint64)
    for k in range(ROWS):
        keys = scramble(keys * MIX[1] + grouped[:, :, k])
    return keys.view(np.int64)


def _shingle_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    return np.unique(shingles(hashes.of(text.lower().split()), width))


def _name(found: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64))


def _sketch(width: int):
    def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in texts:
            names, sizes, keys = [], [], []
            waiting: list[np.ndarray] = []

            def rank() -> None:
                filled = [s for s in waiting if len(s)]
                found = iter(band_keys(signatures(filled)) if filled else ())
                keys.extend(next(found) if len(s) else None for s in waiting)
                waiting.clear()

            held = 0
            for text in utf8(batch):
                found = _shingle_set(text, width, hashes)
                names.append(_name(found))
                sizes.append(len(found))
                waiting.append(found)
                held += len(found)
                if held > _TOGETHER:
                    rank()
                    held = 0
            rank()
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["node", "n_shingles", "bands"],
            )

    return F.arrow_udf(sketch, "node long, n_shingles long, bands array<long>")


def _full_sets(width: int):
    def sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in texts:
            found = [_shingle_set(t, width, hashes) for t in utf8(batch)]
            yield pa.StructArray.from_arrays(
                [pa.array(map(_name, found), pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())], names=["node", "set"]
            )

    return F.arrow_udf(sets, "node long, set binary")


def _shared(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Size of the intersection of two packed sets."""
    for left, right in pairs:
        yield pa.array(
            [len(np.intersect1d(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), assume_unique=True)) for a, b in zip(left, right)],
            pa.int64(),
        )


def _links_between(similar: int):
    """Links from the few texts of a task to texts of other groups, one for each group."""

    def links(table: pa.Table) -> pa.Table:
        few, nodes, groups = (np.asarray(table[c]) for c in ("few", "node", "group"))
        sets = [np.frombuffer(s, np.uint64) for s in table["set"].to_pylist()]
        others = np.flatnonzero(~few)
        size = np.array([len(sets[k]) for k in others])
        element = np.concatenate([sets[k] for k in others])
        order = np.argsort(element, kind="stable")
        element, holder = element[order], np.repeat(np.arange(len(others)), size)[order]
        a, b = [], []
        for k in np.flatnonzero(few):
            first, last = np.searchsorted(element, sets[k]), np.searchsorted(element, sets[k], side="right")
            hits = np.concatenate([holder[i:j] for i, j in zip(first.tolist(), last.tolist())])
            shared = np.bincount(hits, minlength=len(others))
            linked = others[(100 * shared >= similar * (size + len(sets[k]) - shared)) & (groups[others] != groups[k])]
            linked = linked[np.unique(groups[linked], return_index=True)[1]]
            a += [nodes[k]] * len(linked)
            b += nodes[linked].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


class _Grouping:
    """Groups of nodes that grow by confirmed links."""

    def __init__(self, members: DataFrame, sets: DataFrame, similar: int, workspace: Workspace):
        self.members, self.sets, self.similar, self.workspace = members, sets, similar, workspace
        self.groups: DataFrame | None = None
        self.turn = 0

    def grouped(self, rows: DataFrame, node: str, group: str) -> DataFrame:
        """Add the group of ``node``: itself while it has no links."""
        if self.groups is None:
            return rows.withColumn(group, F.col(node))
        known = self.groups.select(F.col("node").alias(node), F.col("component").alias("_component"))
        return rows.join(known, node, "left").withColumn(group, F.coalesce("_component", node)).drop("_component")

    def confirm(self, pairs: DataFrame) -> None:
        """Compare pairs (``a``, ``b``) on their full sets and join the groups of those that link."""
        self.turn += 1
        side = lambda n: self.sets.select(F.col("node").alias(n), F.col("set").alias(f"set_{n}"))
        shared = F.arrow_udf(_shared, "long")("set_a", "set_b")
        size = (F.length("set_a") + F.length("set_b")) / 8
        compared = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", size.alias("size"), shared.alias("shared"))
        found = compared.filter(100 * F.col("shared") >= self.similar * (F.col("size") - F.col("shared"))).select("a", "b")
        self._add(found)

    def _add(self, found: DataFrame) -> None:
        found = self.workspace.store(found, f"links-{self.turn}")
        if self.groups is not None:
            found = found.unionByName(self.groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        self.groups = components(found, self.workspace, f"groups-{self.turn}")

    def likely_pairs(self, mask: int, most: int) -> DataFrame:
        """For each node the ``most`` texts of other groups that lead most of its buckets.

        ``mask`` shuffles who leads.  A node has one leader a band, so the lists are short.
        """
        leads = self.members.groupBy("key").agg(F.min(F.col("node").bitwiseXOR(F.lit(mask))).alias("_lead"))
        led = join_hot(self.members, leads, "key").select(F.col("node").alias("a"), F.col("_lead").bitwiseXOR(F.lit(mask)).alias("b"))
        counted = led.filter("a != b").groupBy("a", "b").count()
        apart = self.grouped(self.grouped(counted, "a", "_ga"), "b", "_gb").filter("_ga != _gb")
        ranked = apart.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("count", "b")), asc=False).alias("_led"))
        return ranked.select("a", F.explode(F.slice("_led", 1, most)).alias("_l")).select("a", "_l.b")

    def compare_rest(self) -> None:
        """Compare what each bucket holds outside its largest group with all that it holds.

        A task gets two parts of a bucket, each of about ``_PART`` texts, and
        returns links between groups; the pairs themselves are never rows.
        """
        self.turn += 1
        rows = self.grouped(self.members, "node", "group").select("key", "node", "group")
        counted = rows.groupBy("key", "group").count()
        mixed = counted.groupBy("key").agg(
            F.max_by("group", F.struct("count", "group")).alias("main"), F.count(F.lit(1)).alias("n"),
            F.sum("count").alias("all"), F.max("count").alias("most"),
        ).filter("n > 1")
        parts = lambda n: F.ceil(n / F.lit(_PART)).cast("int")
        mixed = mixed.select("key", "main", parts(F.col("all")).alias("parts"), parts(F.col("all") - F.col("most")).alias("few_parts"))
        mixed = self.workspace.store(join_hot(rows, mixed, "key"), "mixed")
        own = lambda n: F.pmod(F.hash("node"), F.col(n))
        each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        everything = mixed.withColumn("part", own("parts")).withColumn("few_part", each("few_parts")).withColumn("few", F.lit(False))
        few = mixed.filter("group != main").withColumn("few_part", own("few_parts")).withColumn("part", each("parts")).withColumn("few", F.lit(True))
        columns = ["key", "part", "few_part", "few", "node", "group"]
        tasks = everything.select(columns).unionByName(few.select(columns)).join(self.sets, "node")
        self._add(tasks.groupBy("key", "part", "few_part").applyInArrow(_links_between(self.similar), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similar: int = SIMILAR, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for the id of every document.

    Documents are in one component when a chain of links joins them; its
    smallest id names it, and that document is kept.
    """
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    sketched = docs.select(F.col(id_col).alias("doc_id"), _sketch(shingle)(F.col(text).cast("string")).alias("s")).select("doc_id", "s.*")
    sketched = workspace.store(sketched, "sketches")
    nodes = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    # Buckets with more than one node; equal sets count once.
    banded = nodes.select("node", "n_shingles", "bands").dropDuplicates(["node"]).select("node", "n_shingles", F.explode("bands").alias("key"))
    banded = workspace.store(banded, "bands")
    shared = banded.groupBy("key").agg(F.min("node").alias("_low"), F.max("node").alias("_high")).filter("_low != _high")
    members = workspace.store(join_hot(banded, shared.select("key"), "key"), "members")
    workspace.discard("bands")

    # The full set of every node in such a bucket, from one of its texts.
    first = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(members.select("node").distinct(), "node")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text).cast("string").alias("text"))
    # No filter on the result: Spark would push it below the join and build the sets of all texts for it.
    sets = texts.join(first.select("doc_id").distinct(), "doc_id").select(_full_sets(shingle)("text").alias("s"))
    sets = workspace.store(sets.select("s.*").dropDuplicates(["node"]), "sets")

    grouping = _Grouping(members, sets, similar, workspace)
    for turn, most in enumerate(ROUNDS):
        grouping.confirm(grouping.likely_pairs(int(MIX[turn % 2]) >> (turn + 2), most))
    grouping.compare_rest()

    placed = grouping.grouped(sketched.drop("bands"), "node", "group")
    smallest = placed.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("_smallest"))
    empty = placed.filter("n_shingles = 0").withColumn("_smallest", F.col("doc_id"))
    full = join_hot(placed.filter("n_shingles > 0"), smallest, "group")
    return full.unionByName(empty).select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.col("_smallest")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("_smallest"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=2)
