"""Queries that run the load jobs, checked against full builds and brute-force counts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from caretrail import schema
from caretrail.plans import control_views
from data_folders import data_root


def _data():
    return os.path.join(data_root(), "sf0.001")


def test_refresh_sizes_compare_only_records_that_may_repeat(spark, scratch):
    """The second day repeats a record of the first and adds one to the same cohort; the rows are made up for the test."""
    days = [dt.datetime(2024, 1, d) for d in (1, 2)]
    rows = [("a", days[0], 1, "7", "M", "2023"), ("a", days[0], 2, "8", "F", "2024"),
            ("b", days[1], 1, "7", "M", "2023"), ("b", days[1], 2, "7", "M", "2024")]
    columns = "source_file string, file_modified_at timestamp, line_number long, facility_id string, gender string, discharge_year string"
    spark.createDataFrame(rows, columns).write.parquet(os.path.join(scratch, "discharge_rows.parquet"))
    got = control_views.affected_cohorts_by_batch(spark, scratch)
    assert sorted(map(tuple, got.collect())) == [(days[0].date(), 2, 1, 2, 2), (days[1].date(), 2, 1, 1, 2)]
    assert "LeftAnti" in got._jdf.queryExecution().optimizedPlan().toString()
