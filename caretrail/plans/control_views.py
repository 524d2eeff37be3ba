"""Load bookkeeping queries: control-table lookups, landing statistics and pending files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.operators import control as ctl
from caretrail.operators.coding import split_by_hash
from caretrail.plans import base
from caretrail.plans.silver import prepare_batch
from caretrail.sources.tables import read_table


def current_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored high-water mark, whatever the status of the run that wrote it."""
    return ctl.current_watermarks(base.control(spark, data_dir))


def last_batch_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the details of the control row updated last."""
    return ctl.last_batch_info(base.control(spark, data_dir))


def control_status(spark: SparkSession, data_dir: str, table_name: str | None = None) -> DataFrame:
    """Control rows newest first (optionally for one table), metadata flattened to sorted JSON."""
    return ctl.control_status(base.control(spark, data_dir), table_name)


def watermark_advance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the newest landing time of the discharge records is not below each stored mark."""
    rows = read_table(spark, data_dir, "discharge_rows")
    new_mark = rows.agg(F.max("file_modified_at")).first()[0]
    check = ctl.watermark_advance_check(
        base.control(spark, data_dir), new_mark, ["bronze_discharges", "silver_encounters", "gold_cohort_profile"]
    )
    return check.select("table_name", "watermark_column", "previous_mark", "new_mark", "passed")


def pending_files_of(files: DataFrame, control: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """Landed discharge files after the bronze mark, with whether their header is the standard one.

    The mark is read once and applied as a literal filter, so it reaches the
    scan of the file listing.  With no mark every landed file is pending.
    """
    mark = ctl.watermark_value(control, "bronze_discharges", "bronze_load_timestamp")
    expected = ",".join(headers or schema.DISCHARGE_HEADERS)
    pending = files.filter(F.col("feed") == "discharges")
    if mark is not None:
        pending = pending.filter(F.col("landed_at") > F.lit(mark))
    return pending.select("source_file", "landed_at", (F.col("header_line") == expected).alias("header_ok"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed discharge files that the bronze load has not yet recorded."""
    return pending_files_of(base.landed_files(spark, data_dir), base.control(spark, data_dir))


def batch_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: its records, the running total and the newest landing time so far.

    Records are reduced to one row per day first; only that small table is
    windowed.
    """
    rows = read_table(spark, data_dir, "discharge_rows")
    daily = rows.groupBy(F.to_date("file_modified_at").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("batch_rows"), F.max("file_modified_at").alias("__max")
    )
    w = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "batch_date",
        "batch_rows",
        F.sum("batch_rows").over(w).alias("total_rows"),
        F.max("__max").over(w).alias("max_load_time"),
    )


def rows_by_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Record counts of the ``k`` most recently landed files that have records."""
    rows = read_table(spark, data_dir, "discharge_rows")
    per_file = rows.groupBy("source_file").agg(
        F.max("file_modified_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )
    return per_file.orderBy(F.col("landed_at").desc(), F.col("source_file").desc()).limit(k)


def affected_cohorts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each landing day's gold refresh: batch records, late records, cohorts and their history.

    ``history_rows`` counts distinct records landed up to that day in the
    day's cohorts.  A record joins a cohort's history on the first day any of
    its copies landed, which only records that share a hash are compared for;
    per-cohort history sizes are running sums over days,
    computed on a table with one row per (cohort, day).
    """
    keys = schema.COHORT_KEY
    batch = prepare_batch(base.records(spark, data_dir), None).withColumn(
        "__date", F.to_date(schema.LANDED_AT)
    )
    year = F.col("Discharge_Year").try_cast("int")
    per_day = batch.groupBy("__date").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(F.coalesce(year < F.year("__date"), F.lit(False))).alias("late_rows"),
    )
    touched = batch.groupBy("__date", *keys).agg(F.lit(1).alias("__t"))
    alone, alike = split_by_hash(batch.select(*schema.BUSINESS_KEY, "__date"), schema.BUSINESS_KEY)
    distinct = alike.groupBy(*schema.BUSINESS_KEY).agg(F.min("__date").alias("__date")).select(*keys, "__date")
    if alone is not None:
        distinct = distinct.unionByName(alone.select(*keys, "__date"))
    first_seen = distinct.groupBy(*keys, "__date").agg(F.count(F.lit(1)).alias("__new"))
    events = touched.select(*keys, "__date", F.lit(0).cast("bigint").alias("__new"), F.lit(1).alias("__t")).unionByName(
        first_seen.select(*keys, "__date", "__new", F.lit(0).alias("__t"))
    )
    per_cohort_day = events.groupBy(*keys, "__date").agg(F.sum("__new").alias("__new"), F.max("__t").alias("__t"))
    w = Window.partitionBy(*keys).orderBy("__date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = per_cohort_day.withColumn("__hist", F.sum("__new").over(w)).filter(F.col("__t") == 1)
    sizes = history.groupBy("__date").agg(
        F.count(F.lit(1)).alias("cohorts"), F.sum("__hist").cast("bigint").alias("history_rows")
    )
    out = per_day.join(sizes, "__date", "inner")
    return out.select(
        F.col("__date").alias("batch_date"), "batch_rows", "late_rows", "cohorts", "history_rows"
    )
