"""Queries over silver encounters and the facility dimension.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import surrogate_key
from caretrail.operators.enrich import join_coverage
from caretrail.operators.joins import join_null_safe
from caretrail.operators.quality import check_duplicates
from caretrail.plans import base
from caretrail.plans.jobs import Warehouse, run_build_silver
from caretrail.plans.silver import SILVER_TABLE, prepare_batch, silver_gates
from caretrail.session import work_folder


def build_silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table after a full load: gated, one row per distinct record, enriched with its facility."""
    wh = Warehouse(work_folder(spark, "silver-build"))
    run_build_silver(spark, wh, base.records(spark, data_dir), base.facility_records(spark, data_dir), base.QUERY_RUN_TS)
    return wh.read(spark, SILVER_TABLE).select(
        "Facility_Id",
        "Facility_Name",
        "Age_Group",
        "Zip_Code_3_digits",
        "Gender",
        "Race",
        "Length_of_Stay",
        "Discharge_Year",
        "CCS_Diagnosis_Code",
        "Payment_Typology_1",
        "Patient_Disposition",
        "Total_Charges",
        "Total_Costs",
        "facility_Facility_Name",
        "facility_Total_Beds",
        "facility_Hospital_Ownership",
        "source_file",
    )


def facility_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current facility dimension under lower-case names."""
    dim = base.facility_dimension(spark, data_dir)
    return dim.select(
        *[F.col(f).alias(f.lower()) for f in schema.FACILITY_FIELDS],
        F.col(schema.SOURCE_FILE),
    )


def facility_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of discharge records (repeats included) whose facility id the dimension lists."""
    return join_coverage(base.records(spark, data_dir), base.facility_dimension(spark, data_dir))


def silver_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, duplicate and negative-amount gates over the cleaned, enriched records."""
    batch = prepare_batch(base.records(spark, data_dir), base.facility_dimension(spark, data_dir))
    return silver_gates(batch)


def silver_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated business rows (must be none) and repeated six-column merge keys in silver."""
    s = base.silver(spark, data_dir)
    rows = check_duplicates(s, schema.BUSINESS_KEY, 0.0, check="unique", subject="business_row")
    keys = check_duplicates(s, schema.MERGE_KEY_6, 0.0, check="unique", subject="merge_key_6")
    return rows.unionByName(keys)


def distinct_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discharge-year text: silver rows, distinct cohorts and distinct demographic patients.

    Distinct tuples are counted by grouping on them first, which keeps NULL
    as a value and reduces repeats map-side.
    """
    s = base.silver(spark, data_dir)
    rows = s.groupBy("Discharge_Year").agg(F.count(F.lit(1)).alias("rows"))
    cohorts = (
        s.groupBy("Discharge_Year", *schema.COHORT_KEY).agg(F.lit(1).alias("__x"))
        .groupBy("Discharge_Year").agg(F.count(F.lit(1)).alias("cohorts"))
    )
    patients = (
        s.groupBy("Discharge_Year", *schema.PATIENT_FIELDS).agg(F.lit(1).alias("__x"))
        .groupBy("Discharge_Year").agg(F.count(F.lit(1)).alias("patients"))
    )
    out = join_null_safe(join_null_safe(rows, cohorts, ["Discharge_Year"], "inner"), patients, ["Discharge_Year"], "inner")
    return out.select("Discharge_Year", "rows", "cohorts", "patients")


def zip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per three-digit zip text (NULL and ``OOS`` groups of their own)."""
    s = base.silver(spark, data_dir)
    return s.groupBy(F.col("Zip_Code_3_digits").alias("zip_code_3_digits")).agg(F.count(F.lit(1)).alias("rows"))


def unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patient surrogate ids: the five demographic fields joined by '_', skipping NULLs."""
    s = base.silver(spark, data_dir)
    ids = s.select(surrogate_key(schema.PATIENT_FIELDS).alias("__id")).groupBy("__id").count()
    return ids.agg(F.count(F.lit(1)).alias("unique_patients"))
