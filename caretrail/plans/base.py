"""Shared inputs of the query functions: records, the facility dimension and silver.

Each query function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed tables ``discharge_rows``, ``facility_rows``, ``landed_files`` and
``load_control``, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators.enrich import facility_latest
from caretrail.operators.profile import with_order_keys
from caretrail.plans.silver import silver_rows
from caretrail.session import work_folder
from caretrail.sources.tables import discharge_records, facility_records, read_table, table_exists, table_path

# Run time stamped on rows built by the read-only query functions, so their
# output is the same on every run.
QUERY_RUN_TS = dt.datetime(2025, 12, 31, 0, 0, 0)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed discharge records."""
    return discharge_records(spark, data_dir)


def facility_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current facility row per facility id."""
    return facility_latest(facility_records(spark, data_dir))


def silver_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full silver build over every landed record, as a lazy plan (rebuilt on every action)."""
    return silver_rows(records(spark, data_dir), facility_records(spark, data_dir), QUERY_RUN_TS)


_MATERIALIZED: dict[tuple, str] = {}


def _input_signature(spark: SparkSession, data_dir: str, tables: list[str]) -> tuple:
    """Path, size and modification time of each input table, read through the file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for t in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(spark, data_dir, t))
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        out.append((t, fs.getFileStatus(path).getModificationTime(), summary.getLength(), summary.getFileCount()))
    return tuple(out)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over every landed record, built once per session and input and read back as a table.

    The build is written to the session's shared work folder; later calls
    with the same, unchanged inputs scan that table instead of rebuilding
    it, the way reports read a stored silver table.
    """
    key = (spark.sparkContext.applicationId, data_dir, _input_signature(spark, data_dir, ["discharge_rows", "facility_rows"]))
    path = _MATERIALIZED.get(key)
    if path is None or not table_exists(spark, path):
        path = work_folder(spark, "silver")
        silver_plan(spark, data_dir).write.mode("overwrite").parquet(path)
        _MATERIALIZED[key] = path
    return spark.read.parquet(path)


def ordered_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with the integer year and its sort key."""
    return with_order_keys(silver(spark, data_dir))


def control(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored load-control table."""
    return read_table(spark, data_dir, "load_control")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing of landed files."""
    return read_table(spark, data_dir, "landed_files")
