"""Report building blocks over gold rows.

Gold rows repeat their cohort's values, so a report that sums or averages a
cohort value over rows equals a weighted sum over cohorts.  ``by_cohort``
therefore groups rows by (cohort, report dimensions) first, which reduces
them map-side, and only then attaches the cohort profile: full rows are
never shuffled for a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.operators.joins import join_null_safe
from caretrail.operators.profile import cohort_profile

WEIGHT = "__n"
DEC2 = "decimal(18,2)"


def gold_defaults(silver: DataFrame) -> DataFrame:
    """Apply gold's label defaults: NULL race, ethnicity and primary payer read ``Unknown``."""
    return silver.withColumns(
        {
            "Race": F.coalesce(F.col("Race"), F.lit("Unknown")),
            "Ethnicity": F.coalesce(F.col("Ethnicity"), F.lit("Unknown")),
            "Payment_Typology_1": F.coalesce(F.col("Payment_Typology_1"), F.lit("Unknown")),
        }
    )


def by_cohort(
    silver: DataFrame,
    dims: Mapping[str, Column],
    row_aggs: Mapping[str, Column] | None = None,
    keys: list[str] | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Rows grouped by (cohort, dims) with a row count ``__n``, joined to the cohort profile.

    The profile is computed from the full ``silver`` so cohort values are
    those of the whole cohort even when ``silver`` was pre-filtered by the
    caller through ``profile``.
    """
    keys = keys or schema.COHORT_KEY
    row_aggs = row_aggs or {}
    grouped = silver.groupBy(*keys, *[c.alias(n) for n, c in dims.items()]).agg(
        F.count(F.lit(1)).alias(WEIGHT), *[a.alias(n) for n, a in row_aggs.items()]
    )
    prof = profile if profile is not None else cohort_profile(silver, keys)
    return join_null_safe(grouped, prof, keys, "left")


def wsum(c: str, cast: str = DEC2) -> Column:
    """Sum over rows of a cohort value: the value times the row count, summed exactly."""
    return F.sum(F.col(WEIGHT) * F.col(c).cast(cast))


def rows() -> Column:
    """Gold rows represented by the grouped rows."""
    return F.sum(WEIGHT)


def wmean(c: str, places: int | None = 2) -> Column:
    """Mean over rows of a cohort value, rounded half-up (or unrounded with ``places=None``)."""
    if places is None:  # a decimal quotient would end after six places
        return F.try_divide(wsum(c).cast("double"), F.sum(WEIGHT).cast("double"))
    return F.round(F.try_divide(wsum(c), F.sum(WEIGHT).cast("decimal(38,0)")), places).cast("double")


def share(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half-up; 0 when ``whole`` is 0."""
    r = F.try_divide(part.cast("decimal(38,0)") * 100, whole.cast("decimal(38,0)"))
    return F.coalesce(F.round(r, places).cast("double"), F.lit(0.0))


def distribution(counts: DataFrame, dim_cols: list[str], count_col: str, places: int) -> DataFrame:
    """Add ``share_pct``: each group's share of its dimension's total, from the grouped rows."""
    w = Window.partitionBy(*dim_cols) if dim_cols else Window.partitionBy()
    return counts.withColumn("share_pct", share(F.col(count_col), F.sum(count_col).over(w), places))


def top_k(df: DataFrame, measure: str, label: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (ties by ``label`` ascending), ranked 1..k.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps its
    best ``k``), so only ``k`` rows per partition reach the final merge.
    """
    order = [F.col(measure).desc(), F.col(label).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
