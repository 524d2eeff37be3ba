"""Compaction, table statistics, approximate distinct counts and small bookkeeping views."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import surrogate_key
from caretrail.operators.bookkeeping import apply_slicers, batch_stats, sample_rows
from caretrail.plans import base
from caretrail.plans.reports import approx_unique_patients_of
from caretrail.sources.sinks import read_evolved, sink_append_evolve
from data_folders import data_root


def _data():
    return os.path.join(data_root(), "sf0.01")


def test_approximate_patients_stay_within_five_percent(spark):
    silver = base.silver(spark, _data())
    approx = {r["discharge_year"]: r for r in approx_unique_patients_of(silver).collect()}
    exact = {
        r["Discharge_Year"]: r["n"]
        for r in silver.groupBy("Discharge_Year").agg(
            F.count_distinct(surrogate_key(schema.PATIENT_FIELDS)).alias("n")
        ).collect()
    }
    assert set(approx) == set(exact)
    for year, n in exact.items():
        est = approx[year]["approx_patients"]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_bookkeeping_views(spark):
    df = spark.createDataFrame(
        [("b1", 1, "2024-01-01 00:00:00"), ("b2", 2, "2024-01-02 00:00:00"), ("b2", 3, None)],
        "batch string, v int, ts string",
    ).withColumn("ts", F.to_timestamp("ts"))
    stats = batch_stats(df, "batch", "b2", "ts").first()
    assert (stats["batch_rows"], stats["total_rows"]) == (2, 3)
    assert [r["v"] for r in sample_rows(df, ["v", "missing"], ["v"], 2).collect()] == [1, 2]
    assert apply_slicers(df, {"batch": ["b1"], "v": []}).count() == 1


def test_append_with_new_columns(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="evolve-"), "t")
    sink_append_evolve(spark.createDataFrame([(1,)], "a int"), path)
    sink_append_evolve(spark.createDataFrame([(2, "x")], "a int, b string"), path)
    rows = sorted((r["a"], r["b"]) for r in read_evolved(spark, path).collect())
    assert rows == [(1, None), (2, "x")]
