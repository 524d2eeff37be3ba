"""Data-quality checks.

Every check returns rows of ``(check, subject, violations, total, pct,
threshold, passed)``.  ``pct`` is ``100 * violations / total`` rounded to two
places and 0 on empty input; a check fails only when ``pct`` is strictly above
its threshold.  Checks that share an input are computed in one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions import count_where, pct
from caretrail.operators.coding import split_by_hash

CHECK_COLUMNS = ["check", "subject", "violations", "total", "pct", "threshold", "passed"]


class QualityGateError(RuntimeError):
    """Raised by a gate run with ``on_fail='raise'`` when a check does not pass."""


def violation_checks(df: DataFrame, rules: Sequence[tuple[str, str, Column, float]]) -> DataFrame:
    """Evaluate ``(check, subject, violation predicate, threshold)`` rules in one pass.

    A NULL predicate is not a violation.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, (_, _, cond, _) in enumerate(rules):
        aggs.append(count_where(cond).alias(f"__v{i}"))
    counts = df.agg(*aggs)
    stack = ", ".join(
        f"'{check}', '{subject}', __v{i}, cast({float(th)!r} as double)"
        for i, (check, subject, _, th) in enumerate(rules)
    )
    long = counts.selectExpr(
        "__total as total",
        f"stack({len(rules)}, {stack}) as (check, subject, violations, threshold)",
    )
    return finish_checks(long)


def finish_checks(df: DataFrame) -> DataFrame:
    out = df.withColumn("pct", pct(F.col("violations"), F.col("total")))
    out = out.withColumn("passed", F.col("pct") <= F.col("threshold"))
    return out.select(
        F.col("check").cast("string"),
        F.col("subject").cast("string"),
        F.col("violations").cast("bigint"),
        F.col("total").cast("bigint"),
        "pct",
        F.col("threshold").cast("double"),
        "passed",
    )


def check_null_rate(df: DataFrame, cols: Sequence[str], threshold: float) -> DataFrame:
    """Share of NULLs in each column."""
    return violation_checks(df, [("null_rate", c, F.col(c).isNull(), threshold) for c in cols])


def check_negative_rate(df: DataFrame, cols: Sequence[str], threshold: float) -> DataFrame:
    """Share of negative values in each column."""
    return violation_checks(df, [("negative_rate", c, F.col(c) < 0, threshold) for c in cols])


def check_duplicates(
    df: DataFrame,
    cols: Sequence[str],
    threshold: float,
    check: str = "duplicate_rate",
    subject: str = "business_row",
) -> DataFrame:
    """Rows minus distinct value tuples of ``cols`` (NULL equal to NULL).

    Only tuples that share their hash with another are compared in full, with
    a grouped aggregate that reduces repeated tuples before the shuffle.
    """
    alone, alike = split_by_hash(df.select(*cols), list(cols))
    distinct = alike.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).select("__n")
    if alone is not None:
        distinct = distinct.unionByName(alone.select(F.lit(1).cast("long").alias("__n")))
    counts = distinct.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("total"),
        F.count(F.lit(1)).alias("__groups"),
    )
    long = counts.select(
        F.lit(check).alias("check"),
        F.lit(subject).alias("subject"),
        (F.col("total") - F.col("__groups")).alias("violations"),
        "total",
        F.lit(float(threshold)).alias("threshold"),
    )
    return finish_checks(long)


def check_min_rows(df: DataFrame, n: int = 1) -> bool:
    """Whether ``df`` holds at least ``n`` rows."""
    return df.limit(n).count() >= n


def gate(results: DataFrame, on_fail: str = "warn") -> DataFrame:
    """Return the check rows; with ``on_fail='raise'`` raise if any did not pass."""
    if on_fail == "raise":
        failed = results.filter(~F.col("passed")).select("check", "subject", "pct").collect()
        if failed:
            raise QualityGateError(f"quality gates failed: {[tuple(r) for r in failed]}")
    return results
