"""The 88-column gold queries agree with the independently computed profiles."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from caretrail import schema
from caretrail.plans import gold_views, reports
from data_folders import data_root


def _data():
    return os.path.join(data_root(), "odd")


def test_gold_rows_carry_their_cohort_profile(spark):
    d = _data()
    gold = gold_views.gold_profile(spark, d)
    per_cohort = gold.select(
        F.col("current_encounter_facility_id").alias("Facility_Id"),
        F.col("patient_age_group").alias("Age_Group"),
        F.col("patient_gender").alias("Gender"),
        F.col("total_lifetime_encounters").alias("encounters"),
        "lifetime_total_charges",
        "lifetime_total_costs",
        "lifetime_gross_margin",
        F.col("avg_patient_length_of_stay").alias("avg_length_of_stay"),
        F.col("home_discharge_rate").alias("home_rate"),
        "ever_expired",
        F.col("highest_mortality_risk_ever").alias("highest_mortality_risk"),
    ).distinct()
    profile = reports.cohort_profile_view(spark, d).select(*per_cohort.columns)
    assert per_cohort.exceptAll(profile).count() == 0 and profile.exceptAll(per_cohort).count() == 0


def test_patient_gold_rows_carry_the_patient_profile(spark):
    d = _data()
    gold = gold_views.patient_gold_profile(spark, d)
    # Race and ethnicity are filled with 'Unknown' in gold, so compare on the surrogate id and totals.
    per_patient = gold.groupBy("patient_surrogate_id", "lifetime_total_charges", "lifetime_total_costs").agg(
        F.count(F.lit(1)).alias("rows")
    )
    profile = reports.patient_level_profile(spark, d).groupBy(
        "patient_surrogate_id", "lifetime_total_charges", "lifetime_total_costs"
    ).agg(F.sum("encounters").alias("rows"))
    assert per_patient.exceptAll(profile).count() == 0 and profile.exceptAll(per_patient).count() == 0
    assert gold.count() == sum(r["rows"] for r in profile.collect())
    assert gold.filter(F.col("encounter_sequence_number") < 1).count() == 0
    firsts = gold.groupBy(*[f"patient_{c.lower()}" if c != "Zip_Code_3_digits" else "patient_zip_code_3_digits"
                            for c in schema.PATIENT_FIELDS]).agg(F.min("encounter_sequence_number").alias("m"))
    assert firsts.filter(F.col("m") != 1).count() == 0
