"""Hashes in place of wide values, so that less is shuffled.

Groups of columns with few distinct combinations, such as a code and its
description, travel as short codes and get their values back afterwards.  Rows
are told apart by a hash first, and by all their values only where they share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.operators.joins import is_small
from caretrail.sources.sinks import materialize


def code_columns(rows: DataFrame, groups: list[list[str]], source: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replace each group of columns by one number; returns the rows and the values of each code.

    ``source`` is where the combinations are looked up, ``rows`` by default; it
    must hold all of them.  A group with too many combinations to broadcast
    keeps its columns, as does one where two combinations have the same hash.
    """
    codes = {}
    for k, group in enumerate(groups):
        name, columns = f"__code{k}", [F.col(c) for c in group]
        code = F.xxhash64(*columns, *[c.isNull() for c in columns])  # NULLs alone leave no trace in the hash
        found = (source or rows).select(*group).distinct().withColumn(name, code)
        values = materialize(rows.sparkSession, found, "codes")
        if is_small(values) and values.groupBy(name).count().filter("count > 1").isEmpty():
            rows = rows.withColumn(name, code).drop(*group)
            codes[name] = values
    return rows, codes


def decode_columns(rows: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Put the values of :func:`code_columns` back in place of their codes."""
    for name, values in codes.items():
        rows = rows.join(F.broadcast(values), name, "left").drop(name)
    return rows


def split_by_hash(rows: DataFrame, key: list[str]) -> tuple[DataFrame | None, DataFrame]:
    """The rows whose ``key`` is certainly no other row's, and those that must be compared.

    Only hashes of the key are shuffled.  With too many shared ones to
    broadcast, all rows must be compared and the first part is None.
    """
    hashed = rows.withColumn("__hash", F.xxhash64(*key))
    shared = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("__hash")
    shared = materialize(rows.sparkSession, shared, "shared-hashes")
    if not is_small(shared):
        return None, rows
    return tuple(hashed.join(F.broadcast(shared), "__hash", how).drop("__hash") for how in ("left_anti", "left_semi"))
