"""File paths on any storage, headers of streamed files, dashboard slices and gold samples.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import surrogate_key
from caretrail.plans import audit_views, base, reports
from caretrail.sources.files import file_root, relative_path

RUN = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("root,file", [
    ("s3a://lake/landing", "s3a://lake/landing/discharges/2024/a.csv"),
    ("hdfs://host:8020/landing/", "hdfs://host:8020/landing/discharges/2024/a.csv"),
    ("file:/data/landing", "file:///data/landing/discharges/2024/a.csv"),
])
def test_paths_are_relative_to_the_landing_root(spark, root, file):
    assert spark.range(1).select(relative_path(F.lit(file), root)).first()[0] == "discharges/2024/a.csv"


def test_local_root_has_a_scheme(spark, scratch):
    assert file_root(spark, scratch) == f"file:{scratch}"


@pytest.mark.parametrize("selection", [{}, {"age_group": ["0 to 17", "18 to 29"], "gender": ["Male"]}, {"discharge_year": ["1900"]}])
def test_slices_add_up_to_any_selection(spark, sf0001, selection):
    silver = base.silver(spark, sf0001)
    summed = reports.kpis_of_slices(reports.dashboard_slices_of(silver), selection).first()
    direct = reports.executive_kpis_of(silver, {reports.SLICERS[c]: v for c, v in selection.items()}).first()
    assert summed.encounters == (direct.encounters or 0)
    for name in summed.asDict():
        assert (summed[name] or 0) == pytest.approx(direct[name] or 0, abs=0.011)


def test_charge_points_with_and_without_selections(spark, sf0001):
    silver = base.silver(spark, sf0001)
    assert reports.charge_cost_points_of(silver).count() == silver.count()
    chosen = reports.charge_cost_points_of(silver, severity_codes=[2], age_groups=["0 to 17"])
    assert {tuple(r) for r in chosen.select("severity_code", "age_group").distinct().collect()} == {(2, "0 to 17")}


def test_sampled_gold_rows_equal_the_full_figures(spark, sf0001):
    rows = audit_views.gold_sample_rows(spark, sf0001, 7)
    place = ["source_file", "line_number"]
    running = reports.encounter_running_totals(spark, sf0001)
    profile = reports.cohort_profile_view(spark, sf0001)
    assert rows.count() == rows.select(*place).distinct().count() == 7
    full = running.join(profile.select(*schema.COHORT_KEY, "lifetime_total_charges"), schema.COHORT_KEY)
    named = base.silver(spark, sf0001).select(*place, surrogate_key(schema.PATIENT_FIELDS).alias("patient_surrogate_id"))
    columns = [*place, "patient_surrogate_id", "encounter_sequence_number", "lifetime_total_charges"]
    known = rows.join(full.select(*place), place, "left_semi").select(*columns)  # cohorts without a NULL in their key
    assert known.exceptAll(full.join(named, place).select(*columns)).count() == 0
