"""Running sums within groups of any size.

Rows get a place by a hash key.  The key space of a group is cut into about as
many equal ranges as the square root of its number of rows, so a range holds
about that many rows, and the table of range totals that many rows a group: a
group with a third of all rows is spread over the cluster like the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.llm.hot_keys import join_hot

_KEY_BITS = 31


def hash_key(*columns: str | Column, seed: int = 0) -> Column:
    """A random-looking number below 2**31 that depends on the values and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _KEY_BITS)


def running_sum(df: DataFrame, group: str, key: str, ties: list[str], value: str | Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that sort before a row.

    Rows sort by ``key`` (from :func:`hash_key`), then by ``ties``.  ``group``
    must not be NULL.
    """
    value = F.col(value) if isinstance(value, str) else value
    rows = df.groupBy(group).agg(F.ceil(F.sqrt(F.count(F.lit(1)))).alias("_ranges"))
    ranged = join_hot(df, rows, group).withColumn(
        "_range", F.shiftright(F.col(key) * F.col("_ranges"), _KEY_BITS)
    )
    totals = ranged.groupBy(group, "_range").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(offsets, [group, "_range"])
        .withColumn(name, F.col("_offset") + F.col("_within"))
        .drop("_ranges", "_range", "_within", "_offset")
    )
