"""Upserts, group replacement and the silver and gold loads against full rebuilds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.plans import base
from caretrail.plans.jobs import (
    EmptyFirstBatchError,
    Warehouse,
    load_history,
    run_build_gold,
    run_build_silver,
    run_refresh_gold,
    run_upsert_silver,
)
from caretrail.plans.silver import SILVER_TABLE

T0 = dt.datetime(2025, 1, 1)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_empty_first_batch_fails(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"))
    empty = base.records(spark, _dir()).limit(0)
    with pytest.raises(EmptyFirstBatchError):
        run_build_silver(spark, wh, empty, None, T0)


def _dir():
    from data_folders import data_root
    import os

    return os.path.join(data_root(), "sf0.001")


def test_refresh_with_no_new_rows_changes_nothing(spark):
    data = _dir()
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"))
    records = base.records(spark, data)
    run_build_silver(spark, wh, records, base.facility_records(spark, data), T0)
    run_build_gold(spark, wh, T0)
    before = wh.read(spark, "gold_cohort_profile").count()
    result = run_refresh_gold(spark, wh, T0 + dt.timedelta(days=1))
    assert result.mode == "skipped"
    assert wh.read(spark, "gold_cohort_profile").count() == before


def test_coarse_merge_key_collapses_a_batch_and_overwrites_matches(spark):
    """With the six-column key, two batch rows that differ only in charges become one row."""
    from caretrail.sources.tables import records_from_landing_rows

    data = _dir()
    rows = spark.read.parquet(f"{data}/discharge_rows.parquet")
    first = rows.orderBy("source_file", "line_number").limit(1)
    base_row = first.withColumn("total_charges", F.lit("100.00")).withColumn("source_file", F.lit("a.csv"))
    later_a = first.withColumn("total_charges", F.lit("200.00")).withColumn("source_file", F.lit("b.csv")).withColumn(
        "file_modified_at", F.col("file_modified_at") + F.expr("INTERVAL 1 DAY"))
    later_b = later_a.withColumn("total_charges", F.lit("300.00")).withColumn("line_number", F.lit(2).cast("bigint"))
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"))
    run_build_silver(spark, wh, records_from_landing_rows(base_row), None, T0)
    batch = records_from_landing_rows(base_row.unionByName(later_a).unionByName(later_b))
    run_upsert_silver(spark, wh, batch, None, T0 + dt.timedelta(minutes=1), merge_key=schema.MERGE_KEY_6)
    got = [r["Total_Charges"] for r in wh.read(spark, SILVER_TABLE).collect()]
    assert got == [200.0]
    wh2 = Warehouse(tempfile.mkdtemp(prefix="wh-"))
    run_build_silver(spark, wh2, records_from_landing_rows(base_row), None, T0)
    run_upsert_silver(spark, wh2, batch, None, T0 + dt.timedelta(minutes=1))
    assert sorted(r["Total_Charges"] for r in wh2.read(spark, SILVER_TABLE).collect()) == [100.0, 200.0, 300.0]
