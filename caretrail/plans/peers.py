"""Encounters and facilities held against their peers: costs far above the group's, results against the case mix.

Peers are the silver encounters with the same diagnosis related group and
severity.  Codes count as integers; a code that is not one is NULL, and NULL is
a group of its own.  Everything that is compared comes from grouped tables, so
a group with a third of all encounters is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import code_int
from caretrail.functions.columns import money_sum
from caretrail.operators.joins import broadcast_if_small, join_null_safe
from caretrail.plans import base
from caretrail.sources.sinks import cut_lineage

PEER_KEY = ["drg_code", "severity_code"]
# A cost counts as above the limit when it exceeds it by more than this.
COST_MARGIN = 0.001


def with_peer_key(silver: DataFrame) -> DataFrame:
    """Silver with the two codes that make encounters comparable."""
    return silver.withColumns({"drg_code": code_int("APR_DRG_Code"), "severity_code": code_int("APR_Severity_of_Illness_Code")})


def _value_range(value: Column) -> Column:
    """The number of a range that holds ``value``: ranges ascend and are 0.4% wide, so each holds few amounts."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * 256)).cast("int")


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, percents: list[int]) -> DataFrame:
    """Per group its number of values ``n`` and, as ``q25`` and so on, exact quantiles of them.

    A quantile is the smallest value that at least so many percent of the
    group's values do not exceed; nothing is interpolated.  Values are counted
    first; then the counts of value ranges tell which range holds a quantile,
    and only the values of those ranges are sorted.
    """
    counted = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    counted = counted.withColumn("__range", _value_range(F.col(value)))
    group = Window.partitionBy(*keys)
    ranges = counted.groupBy(*keys, "__range").agg(F.sum("__n").alias("__in")).select(
        *keys, "__range", F.sum("__in").over(group).alias("n"),
        (F.sum("__in").over(group.orderBy("__range")) - F.col("__in")).alias("__before"), "__in",
    )
    reached = lambda count, percent: 100 * count >= percent * F.col("n")
    holds = F.lit(False)
    for p in percents:
        holds = holds | (~reached(F.col("__before"), p) & reached(F.col("__before") + F.col("__in"), p))
    near = join_null_safe(counted, ranges.filter(holds).drop("__in"), [*keys, "__range"], "inner")
    upto = F.col("__before") + F.sum("__n").over(Window.partitionBy(*keys, "__range").orderBy(value))
    return near.withColumn("__upto", upto).groupBy(*keys).agg(
        F.first("n").alias("n"), *[F.min(F.when(reached(F.col("__upto"), p), F.col(value))).alias(f"q{p}") for p in percents]
    )


def find_cost_outliers(silver: DataFrame, factor: float = 3.0) -> DataFrame:
    """Encounters whose cost exceeds the third quartile of their peers by more than ``factor`` quartile ranges."""
    rows = with_peer_key(silver).filter("Total_Costs IS NOT NULL")
    quartiles = cut_lineage(exact_quantiles(rows, PEER_KEY, "Total_Costs", [25, 50, 75]))
    limits = quartiles.select(
        *PEER_KEY, F.col("n").alias("peers"), F.col("q50").alias("median_cost"),
        (F.col("q75") + factor * (F.col("q75") - F.col("q25"))).alias("cost_limit"),
    )
    return join_null_safe(rows, broadcast_if_small(limits), PEER_KEY, "inner").filter(
        F.col("Total_Costs") > F.col("cost_limit") + COST_MARGIN
    ).select(
        schema.SOURCE_FILE, schema.LINE_NUMBER, F.col("Facility_Id").alias("facility_id"), *PEER_KEY,
        F.col("Total_Costs").alias("costs"), "peers", "median_cost", "cost_limit",
    )


def cost_outliers(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Encounters that cost far more than others of the same diagnosis related group and severity."""
    return find_cost_outliers(base.silver(spark, data_dir), factor)


def benchmark_facilities(silver: DataFrame) -> DataFrame:
    """Per facility its stay days, costs and deaths, what its case mix leads one to expect, and the ratio.

    An encounter is expected to have the mean stay, cost and death rate of its
    peers in all facilities, so expected and actual totals agree over all
    facilities.  Missing stays and costs count on neither side.  A ratio is
    NULL where nothing is expected.
    """
    # One row per facility and peer group: all that follows is small.
    cases = with_peer_key(silver).groupBy("Facility_Id", *PEER_KEY).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("Length_of_Stay").alias("with_stay"),
        F.coalesce(F.sum("Length_of_Stay"), F.lit(0)).alias("stay_days"),
        F.count("Total_Costs").alias("with_costs"),
        F.coalesce(money_sum("Total_Costs"), F.lit(0)).alias("costs"),
        F.count_if(F.col("Patient_Disposition") == "Expired").alias("deaths"),
    )
    measures = {"stay_days": "with_stay", "costs": "with_costs", "deaths": "cases"}
    peers = cases.groupBy(*PEER_KEY).agg(
        *[F.try_divide(F.sum(m).cast("double"), F.sum(n).cast("double")).alias(f"mean_{m}") for m, n in measures.items()]
    )
    totals = join_null_safe(cases, peers, PEER_KEY, "inner").groupBy(F.col("Facility_Id").alias("facility_id")).agg(
        F.sum("cases").alias("cases"),
        *[F.sum(m).alias(m) for m in measures],
        *[F.coalesce(F.sum(F.col(n) * F.col(f"mean_{m}")), F.lit(0.0)).alias(f"expected_{m}") for m, n in measures.items()],
    ).withColumn("costs", F.col("costs").cast("double"))
    index = lambda m: F.try_divide(F.col(m).cast("double"), F.col(f"expected_{m}"))
    return totals.select(
        "facility_id", "cases", "stay_days", "expected_stay_days", index("stay_days").alias("stay_index"),
        "costs", "expected_costs", index("costs").alias("cost_index"),
        "deaths", "expected_deaths", index("deaths").alias("death_index"),
    )


def facility_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every facility's stays, costs and deaths against those of the same cases elsewhere."""
    return benchmark_facilities(base.silver(spark, data_dir))
