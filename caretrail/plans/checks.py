"""Data-quality checks over silver and gold.

Each check returns ``(check, subject, violations, total, pct, threshold,
passed)`` rows, except the summary checks whose layouts are stated on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import code_int, quality_score
from caretrail.functions.columns import MONEY_TYPE
from caretrail.operators.profile import cohort_profile, running_totals, with_order_keys
from caretrail.operators.quality import finish_checks, violation_checks
from caretrail.operators.reports import WEIGHT, by_cohort, gold_defaults
from caretrail.plans import base, reports

ACCEPTED_VALUES = {
    "Gender": ["Male", "Female", "U"],
    "Type_of_Admission": ["Emergency", "Elective", "Urgent", "Newborn", "Trauma", "Not Available"],
    "Emergency_Department_Indicator": ["Y", "N"],
    "APR_Risk_of_Mortality": ["Minor", "Moderate", "Major", "Extreme"],
}
ACCEPTED_SCORES = [40, 60, 80, 100]

NOT_NULL_LABELS = [
    "Age_Group",
    "Gender",
    "Race",
    "Ethnicity",
    "Payment_Typology_1",
    "Patient_Disposition",
    "Facility_Name",
]


def gold_not_null_check_of(silver: DataFrame) -> DataFrame:
    """Report labels that are NULL or blank (ASCII spaces only) after gold's defaults."""
    s = gold_defaults(silver)
    rules = [
        ("not_null", c, F.col(c).isNull() | (F.trim(F.col(c)) == ""), 0.0) for c in NOT_NULL_LABELS
    ]
    return violation_checks(s, rules)


def gold_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that report label columns are never NULL or blank after defaults."""
    return gold_not_null_check_of(base.silver(spark, data_dir))


def gold_accepted_values_check_of(silver: DataFrame) -> DataFrame:
    """Coded columns outside their accepted values (exact, case-sensitive; NULL is no violation)."""
    rules = [
        ("accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(values), 0.0)
        for c, values in ACCEPTED_VALUES.items()
    ]
    score = quality_score("Facility_Id", "Total_Charges", "Total_Costs", "Length_of_Stay")
    rules.append(("accepted_values", "data_quality_score", ~score.isin(ACCEPTED_SCORES), 0.0))
    return violation_checks(silver, rules)


def gold_accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that coded columns hold only their accepted values."""
    return gold_accepted_values_check_of(base.silver(spark, data_dir))


def gold_range_check_of(silver: DataFrame, run_year: int = 2025) -> DataFrame:
    """Amounts below 0, stays outside 0..120, cohort home rates outside 0..100, years after ``run_year``.

    The home rate is a cohort value, so rows are first reduced to (cohort,
    violation counts) and the rate's violations are weighted by row counts.
    """
    stay = F.col("Length_of_Stay")
    row_rules = {
        "Total_Charges": F.col("Total_Charges") < 0,
        "Total_Costs": F.col("Total_Costs") < 0,
        "Length_of_Stay": (stay < 0) | (stay > 120),
        "Discharge_Year": code_int("Discharge_Year") > run_year,
    }
    grouped = by_cohort(
        silver, {}, {f"__v_{k}": F.count_if(F.coalesce(v, F.lit(False))) for k, v in row_rules.items()}
    )
    rate = F.col("home_rate")
    flagged = grouped.withColumn(
        "__v_home_rate",
        F.when(F.coalesce((rate < 0) | (rate > 100), F.lit(False)), F.col(WEIGHT)).otherwise(F.lit(0)),
    )
    subjects = ["Total_Charges", "Total_Costs", "Length_of_Stay", "home_rate", "Discharge_Year"]
    totals = flagged.agg(
        F.coalesce(F.sum(WEIGHT), F.lit(0)).alias("total"),
        *[F.coalesce(F.sum(f"__v_{s}"), F.lit(0)).alias(f"__v_{s}") for s in subjects],
    )
    stack = ", ".join(f"'range', '{s}', __v_{s}, cast(0.0 as double)" for s in subjects)
    long = totals.selectExpr("total", f"stack({len(subjects)}, {stack}) as (check, subject, violations, threshold)")
    return finish_checks(long)


def gold_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check amounts, stay, home rate and discharge year stay within their ranges."""
    return gold_range_check_of(base.silver(spark, data_dir))


def charge_order_check_of(silver: DataFrame) -> DataFrame:
    """Each encounter's charge is at most its cumulative charge, itself at most the cohort's lifetime charge."""
    keys = schema.COHORT_KEY
    lifetime = cohort_profile(silver, keys).select(*keys, "lifetime_total_charges")
    ran = running_totals(
        with_order_keys(silver),
        keys,
        {"cumulative_charges": F.col("Total_Charges").cast(MONEY_TYPE)},
        extra_bucket_columns=lifetime,
    )
    current = F.round(F.coalesce(F.col("Total_Charges"), F.lit(0.0)).cast(MONEY_TYPE), 2)
    cumulative = F.round(F.col("cumulative_charges"), 2)
    lifetime_c = F.round(F.col("lifetime_total_charges").cast("decimal(18,2)"), 2)
    return violation_checks(
        ran,
        [
            ("order", "current_le_cumulative", current > cumulative, 0.0),
            ("order", "cumulative_le_lifetime", cumulative > lifetime_c, 0.0),
        ],
    )


def charge_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check current <= cumulative <= lifetime charges for every encounter."""
    return charge_order_check_of(base.silver(spark, data_dir))


def sequence_start_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts, cohorts whose encounter sequence does not start at 1, and whether there are none."""
    ran = reports.encounter_running_totals(spark, data_dir)
    per_cohort = ran.groupBy(*schema.COHORT_KEY).agg(F.min("encounter_sequence_number").alias("__first"))
    out = per_cohort.agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.count_if(F.col("__first") != 1).alias("violations"),
    )
    return out.withColumn("passed", F.col("violations") == 0)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-report totals and share sums, each against its direct value within 0.1%.

    Every metric is assembled from one-row aggregates by a union and a
    grouped maximum, so no report is joined to another.
    """
    silver = base.silver(spark, data_dir)
    execs = reports.executive_kpis_of(silver)
    yearly = reports.yearly_trend_of(silver)
    demo = reports.demographic_distribution_of(silver)
    mix = reports.payer_mix_of(silver)
    acuity = reports.acuity_distribution_of(silver)

    def metric(name: str, report: DataFrame, direct: DataFrame) -> DataFrame:
        r = report.select(F.lit(name).alias("metric"), F.col("v").cast("double").alias("report_value"),
                          F.lit(None).cast("double").alias("direct_value"))
        d = direct.select(F.lit(name).alias("metric"), F.lit(None).cast("double").alias("report_value"),
                          F.col("v").cast("double").alias("direct_value"))
        return r.unionByName(d)

    hundred = spark.range(1).select(F.lit(100.0).alias("v"))
    parts = [
        metric("encounters_vs_yearly", execs.select(F.col("encounters").alias("v")),
               yearly.agg(F.sum("encounters").alias("v"))),
        metric("encounters_vs_demographics", execs.select(F.col("encounters").alias("v")),
               demo.filter(F.col("dimension") == "age_group").agg(F.sum("rows").alias("v"))),
        metric("encounters_vs_payer_mix", execs.select(F.col("encounters").alias("v")),
               mix.agg(F.sum("rows").alias("v"))),
        metric("shares_age_group", hundred,
               demo.filter(F.col("dimension") == "age_group").agg(F.sum("share_pct").alias("v"))),
        metric("shares_severity", hundred,
               acuity.filter(F.col("dimension") == "severity").agg(F.sum("share_pct").alias("v"))),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    values = union.groupBy("metric").agg(
        F.max("report_value").alias("report_value"), F.max("direct_value").alias("direct_value")
    )
    diff = F.abs(F.col("report_value") - F.col("direct_value"))
    rel = F.when((F.col("report_value") == 0) & (F.col("direct_value") == 0), F.lit(0.0)).otherwise(
        F.try_divide(diff, F.abs(F.col("direct_value")))
    )
    return values.withColumn("rel_diff", rel).withColumn("passed", F.coalesce(F.col("rel_diff") <= 0.001, F.lit(False)))
