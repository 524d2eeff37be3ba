"""Queries over the gold profile and the proposed year dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import code_int
from caretrail.plans import base
from caretrail.plans.gold import build_gold
from caretrail.plans.silver import MANY_ROWS


def gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 88-column gold profile over every silver encounter."""
    silver = base.silver(spark, data_dir)
    return build_gold(silver, base.QUERY_RUN_TS, code_texts=silver.count() > MANY_ROWS)


def patient_gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 88-column profile with cohorts keyed by the five demographic fields, so a patient spans facilities."""
    silver = base.silver(spark, data_dir)
    return build_gold(silver, base.QUERY_RUN_TS, keys=schema.PATIENT_FIELDS, code_texts=silver.count() > MANY_ROWS)


def year_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per integer discharge year: encounters, cohorts and facilities seen that year."""
    s = base.silver(spark, data_dir)
    year = code_int("Discharge_Year")
    cohorts = (
        s.groupBy(year.alias("discharge_year"), *schema.COHORT_KEY).agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("discharge_year")
        .agg(
            F.sum("__n").alias("encounters"),
            F.count(F.lit(1)).alias("cohorts"),
            F.count_distinct("Facility_Id").alias("facilities"),
        )
    )
    return cohorts.filter(F.col("discharge_year").isNotNull()).select(
        "discharge_year", F.col("discharge_year").cast("string").alias("year_label"), "encounters", "cohorts",
        "facilities",
    )
