"""Load jobs: silver build and upsert, gold build and refresh, summaries, control bookkeeping.

A *warehouse* is a folder holding one Parquet folder per table.  Every job
reads its inputs from the warehouse (or from record DataFrames), writes its
table, and advances its control-table mark only after the write, so a job
stopped midway is simply run again.  A table that is missing (or lost its
commit marker) is rebuilt in full from the layer below.

Stored tables change by partition.  Silver is partitioned by a hash of the
facility and gold by year and age group; a job reads and rewrites only the
partitions that it has to, and new files replace old ones when all are written.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.operators import control as ctl
from caretrail.operators.coding import code_columns, decode_columns
from caretrail.operators.enrich import facility_latest
from caretrail.operators.incremental import affected_keys, merge_upsert, replace_groups, semi_join_keys
from caretrail.operators.quality import (
    QualityGateError,
    check_min_rows,
    check_negative_rate,
    check_null_rate,
    finish_checks,
    gate,
)
from caretrail.operators.joins import broadcast_if_small, join_null_safe
from caretrail.plans.gold import FACILITY_COLUMNS as GOLD_FACILITY_COLUMNS
from caretrail.plans.gold import GOLD_TABLE, build_gold
from caretrail.operators.enrich import enrich_facilities
from caretrail.plans.silver import (
    DESCRIPTIONS,
    MANY_ROWS,
    SILVER_BUCKET,
    SILVER_COLUMNS,
    SILVER_TABLE,
    batch_id,
    dedup_records,
    prepare_batch,
    stamp_silver,
    with_bucket,
)
from caretrail.sources.files import new_files
from caretrail.sources.sinks import cut_lineage, in_partitions, replace_partitions, sink_append, sink_overwrite, sink_partitioned
from caretrail.sources.tables import scan_since_watermark, table_exists

CONTROL_TABLE = "load_control"
# Discharge files that were taken back; no load reads them again.
WITHDRAWN_FILES = "withdrawn_files"
# The facility attributes that silver and gold hold.
SILVER_FACILITIES = "silver_facilities"
RUNS_TABLE = "load_runs"
BRONZE_MARK = "bronze_load_timestamp"
SILVER_MARK = "silver_load_timestamp"
GOLD_MARK = "load_timestamp"
# The control entry that the three summary tables share.
SUMMARIES = "gold_summaries"
SUMMARY_TABLES = ["patient_summary", "diagnosis_summary", "facility_summary"]


class EmptyFirstBatchError(RuntimeError):
    """A first load found no rows to build from."""


@dataclass
class Warehouse:
    """Table locations under one root folder.

    ``silver_buckets`` is fixed once silver is built.
    """

    root: str
    silver_buckets: int = 16

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def exists(self, spark: SparkSession, table: str) -> bool:
        """Whether the table was written completely (its commit marker is present)."""
        return table_exists(spark, os.path.join(self.path(table), "_SUCCESS"))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


# Control table -----------------------------------------------------------------------


def read_control(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The warehouse's control table, empty when none was written yet."""
    if wh.exists(spark, CONTROL_TABLE):
        return ctl.conform_control(wh.read(spark, CONTROL_TABLE))
    return ctl.empty_control(spark)


def seed_control(spark: SparkSession, wh: Warehouse, control: DataFrame) -> None:
    """Start the warehouse's control table from an existing one (the state of earlier loads)."""
    sink_overwrite(ctl.conform_control(control), wh.path(CONTROL_TABLE))


def forget_missing(spark: SparkSession, wh: Warehouse, tables: list[str]) -> None:
    """Drop the control entries of those ``tables`` that don't exist, so that no mark outlives its table."""
    missing = [t for t in tables if not wh.exists(spark, t)]
    control = read_control(spark, wh)
    if missing and control.filter(F.col("table_name").isin(missing)).count():
        kept = cut_lineage(control.filter(~F.col("table_name").isin(missing)))
        sink_overwrite(kept.coalesce(1), wh.path(CONTROL_TABLE))


def record_load(
    spark: SparkSession,
    wh: Warehouse,
    table: str,
    layer: str,
    column: str,
    mark: dt.datetime | None,
    run_ts: dt.datetime,
    batch_rows: int | None,
    total_rows: int | None,
    metadata: dict[str, str] | None = None,
) -> None:
    """Upsert one control row; the new content is checkpointed before it replaces the table."""
    entry = ctl.control_entry(
        spark, table, layer, column, mark, batch_id(layer, run_ts), batch_rows, total_rows, run_ts,
        "SUCCESS", metadata,
    )
    merged = cut_lineage(ctl.upsert_control(read_control(spark, wh), entry))
    sink_overwrite(merged.coalesce(1), wh.path(CONTROL_TABLE))
    sink_append(entry, wh.path(RUNS_TABLE))


def load_history(spark: SparkSession, wh: Warehouse, table: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` most recent recorded loads (optionally of one table), newest first.

    ``version`` numbers each table's successful loads from 0 in the order they
    were recorded; ``operation`` is the run mode and the remaining metadata are
    the run's metrics.
    """
    if not wh.exists(spark, RUNS_TABLE):
        return ctl.empty_control(spark).select(F.lit(0).alias("version"), "*").limit(0)
    runs = ctl.conform_control(wh.read(spark, RUNS_TABLE)).filter("status = 'SUCCESS'")
    if table is not None:
        runs = runs.filter(F.col("table_name") == table)
    from pyspark.sql import Window

    w = Window.partitionBy("table_name").orderBy("last_updated", "watermark_column")
    ranked = runs.withColumn("version", F.row_number().over(w) - 1).select(
        "version",
        "table_name",
        F.col("last_updated").alias("timestamp"),
        F.col("metadata").getItem("run_mode").alias("operation"),
        F.col("last_batch_record_count").alias("rows_written"),
        F.col("total_record_count").alias("rows_total"),
        "watermark_value",
        "last_batch_id",
    )
    return ranked.orderBy(F.col("timestamp").desc(), F.col("table_name")).limit(n)


def stored_mark(spark: SparkSession, wh: Warehouse, table: str, column: str) -> dt.datetime | None:
    return ctl.watermark_value(read_control(spark, wh), table, column)


def read_to(spark: SparkSession, wh: Warehouse, table: str, column: str) -> int | None:
    """Newest load time (in microseconds) of the layer below that ``table`` has taken up, if recorded."""
    own = (F.col("table_name") == table) & (F.col("watermark_column") == column)
    row = read_control(spark, wh).filter(own).select(F.col("metadata")["read_to"].cast("long")).first()
    return row[0] if row else None


def newest_load(df: DataFrame, loaded_at: str) -> int | None:
    """Newest load time of the rows in microseconds; None for rows that carry none."""
    return df.agg(F.max(F.unix_micros(loaded_at))).first()[0] if loaded_at in df.columns else None


def unread(df: DataFrame, loaded_at: str, read: int | None, mark: dt.datetime | None) -> DataFrame:
    """Rows loaded after ``read``, whenever their file landed.

    Rows without a load time, or a table that never recorded one, go by the
    landing time instead.  Either way a literal filter reaches the scan.
    """
    if read is None or loaded_at not in df.columns:
        return scan_since_watermark(df, schema.LANDED_AT, mark)
    return df.filter(F.col(loaded_at) > F.timestamp_micros(F.lit(read)))


def next_stamp(df: DataFrame, loaded_at: str, run_ts: dt.datetime) -> dt.datetime:
    """``run_ts``, or just after the newest load time of ``df`` if that is not earlier."""
    last = df.agg(F.max(loaded_at)).first()[0]
    return run_ts if last is None or last < run_ts else last + dt.timedelta(microseconds=1)


def _with_read_to(metadata: dict[str, str], read: int | None) -> dict[str, str]:
    return metadata if read is None else metadata | {"read_to": str(read)}


def without_withdrawn(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Records or listed files but those of withdrawn files."""
    return new_files(rows, wh.read(spark, WITHDRAWN_FILES)) if wh.exists(spark, WITHDRAWN_FILES) else rows


def _max_landed(df: DataFrame) -> dt.datetime | None:
    return df.agg(F.max(schema.LANDED_AT)).first()[0]


def _later(a: dt.datetime | None, b: dt.datetime | None) -> dt.datetime | None:
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


# Silver ------------------------------------------------------------------------------


def batch_gates(batch: DataFrame, deduped: DataFrame) -> DataFrame:
    """The silver gates of an enriched batch, reusing its de-duplicated rows for the duplicate rate.

    The distinct-record count is the size of the de-duplicated batch, so the
    35-field key is shuffled once for both the gate and the load.
    """
    nulls = check_null_rate(batch, schema.NULL_RATE_COLUMNS, schema.NULL_RATE_THRESHOLD)
    negs = check_negative_rate(batch, schema.NEGATIVE_RATE_COLUMNS, schema.NEGATIVE_RATE_THRESHOLD)
    distinct = deduped.count()
    dups = batch.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit("duplicate_rate").alias("check"),
        F.lit("business_row").alias("subject"),
        (F.col("total") - F.lit(distinct)).alias("violations"),
        "total",
        F.lit(schema.DUPLICATE_RATE_THRESHOLD).alias("threshold"),
    )
    return nulls.unionByName(finish_checks(dups)).unionByName(negs)


@dataclass
class SilverLoad:
    mode: str
    batch_rows: int
    silver_rows: int
    mark: dt.datetime | None
    gates: list


def store_silver(
    wh: Warehouse, deduped: DataFrame, dim: DataFrame | None, run_ts: dt.datetime, coded_from: DataFrame | None = None
) -> None:
    """Replace the stored silver table by distinct records, partitioned as later loads expect it.

    Facility attributes are added after the rows are spread over the
    partitions, so they are not shuffled.  Descriptions are shuffled as short
    codes if ``coded_from``, the records with their repeats, is given.
    """
    rows, codes = code_columns(deduped, DESCRIPTIONS, coded_from) if coded_from is not None else (deduped, {})
    spread = with_bucket(rows, wh.silver_buckets).hint("rebalance", SILVER_BUCKET)
    silver = stamp_silver(enrich_facilities(decode_columns(spread, codes), dim), run_ts).select(*SILVER_COLUMNS, SILVER_BUCKET)
    silver.write.mode("overwrite").partitionBy(SILVER_BUCKET).parquet(wh.path(SILVER_TABLE))


def run_build_silver(
    spark: SparkSession,
    wh: Warehouse,
    records: DataFrame,
    facility_records: DataFrame | None,
    run_ts: dt.datetime,
    on_fail: str = "warn",
) -> SilverLoad:
    """Full silver load: clean, enrich, gate, de-duplicate and write; then record the mark."""
    records = without_withdrawn(spark, wh, records)
    if not check_min_rows(records):
        raise EmptyFirstBatchError("the first silver load found no records")
    dim = facility_latest(facility_records) if facility_records is not None else None
    # Read again for each step: copies of all records would take more room than the scans take time.
    batch = prepare_batch(records, dim)
    deduped = dedup_records(batch)
    gates = gate(batch_gates(batch, deduped), on_fail).collect()
    n_batch = records.count()
    store_silver(wh, deduped, dim, run_ts, records if n_batch > MANY_ROWS else None)
    if dim is not None:
        sink_overwrite(dim.coalesce(1), wh.path(SILVER_FACILITIES))
    mark = _max_landed(batch)
    n_silver = wh.read(spark, SILVER_TABLE).count()
    record_load(spark, wh, SILVER_TABLE, "silver", SILVER_MARK, mark, run_ts, n_batch, n_silver,
                _with_read_to({"run_mode": "full", "records_processed": str(n_batch)}, newest_load(records, BRONZE_MARK)))
    return SilverLoad("full", n_batch, n_silver, mark, gates)


def first_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` (NULL equal to NULL): the first by (source file, line number)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*key).orderBy(schema.SOURCE_FILE, schema.LINE_NUMBER)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def same_buckets(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored silver rows in the buckets of ``rows``; other buckets are not read."""
    buckets = [r[0] for r in rows.select(SILVER_BUCKET).distinct().collect()]
    return stored.filter(F.col(SILVER_BUCKET).isin(buckets))


def _add_records(wh: Warehouse, stored: DataFrame, fresh: DataFrame) -> None:
    """Append the records that silver lacks; move the others to their first file and line.

    A bucket is rewritten only if the batch has an earlier occurrence of one
    of its records, as a file that arrives late may.
    """
    place = [schema.SOURCE_FILE, schema.LINE_NUMBER, schema.LANDED_AT, SILVER_MARK]
    seen = F.struct(*place)
    here = same_buckets(stored, fresh).select(*schema.BUSINESS_KEY, seen.alias("__stored"))
    batch = broadcast_if_small(fresh.select(*schema.BUSINESS_KEY, SILVER_BUCKET, seen.alias("__new")))
    known = cut_lineage(join_null_safe(here, batch, schema.BUSINESS_KEY, "inner"))
    moved = known.filter(F.col("__new") < F.col("__stored"))
    if not moved.isEmpty():
        joined = join_null_safe(same_buckets(stored, moved), broadcast_if_small(moved.drop("__stored", SILVER_BUCKET)), schema.BUSINESS_KEY)
        first = {c: F.coalesce(F.col("__new")[c], F.col(c)) for c in place}
        replace_partitions(joined.withColumns(first).select(*stored.columns), wh.path(SILVER_TABLE), [SILVER_BUCKET])
    new = semi_join_keys(fresh, broadcast_if_small(known.select(*schema.BUSINESS_KEY)), schema.BUSINESS_KEY, anti=True)
    sink_partitioned(new.select(*stored.columns), wh.path(SILVER_TABLE), [SILVER_BUCKET], mode="append")


def run_upsert_silver(
    spark: SparkSession,
    wh: Warehouse,
    records: DataFrame,
    facility_records: DataFrame | None,
    run_ts: dt.datetime,
    on_fail: str = "warn",
    merge_key: list[str] | None = None,
) -> SilverLoad:
    """Incremental silver load: records not yet taken up, upserted on the business key.

    Records with a bronze load time are new when they were loaded after the
    last silver load, so a file listed late counts however old it is; others
    are new when they landed after the stored mark.  Records that silver holds
    already stay as they are, unless the batch has an earlier file or line of
    them; the others are appended.  With no silver table yet (or no mark) this
    is a full build; an empty batch changes nothing.  Facility attributes of
    stored rows are the work of :func:`run_refresh_facilities`.

    ``merge_key`` swaps the 35-field business key for a coarser one (such as
    :data:`caretrail.schema.MERGE_KEY_6` or ``MERGE_KEY_11``); the batch is
    then reduced to its first row per key, and every silver row with that
    key takes its values.  The key must hold the facility.
    """
    mark = stored_mark(spark, wh, SILVER_TABLE, SILVER_MARK)
    if mark is None or not wh.exists(spark, SILVER_TABLE):
        return run_build_silver(spark, wh, records, facility_records, run_ts, on_fail)
    records = without_withdrawn(spark, wh, records)
    new = unread(records, BRONZE_MARK, read_to(spark, wh, SILVER_TABLE, SILVER_MARK), mark)
    if not check_min_rows(new):
        n = wh.read(spark, SILVER_TABLE).count()
        return SilverLoad("skipped", 0, n, mark, [])
    dim = facility_latest(facility_records) if facility_records is not None else None
    batch = prepare_batch(new, dim).persist(StorageLevel.MEMORY_AND_DISK)
    deduped = dedup_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gates = gate(batch_gates(batch, deduped), on_fail).collect()
        current = wh.read(spark, SILVER_TABLE)
        fresh = stamp_silver(enrich_facilities(deduped, dim), next_stamp(current, SILVER_MARK, run_ts)).select(*SILVER_COLUMNS)
        fresh = with_bucket(fresh, wh.silver_buckets)
        if merge_key is None or merge_key == schema.BUSINESS_KEY:
            _add_records(wh, current, fresh)
        else:
            merged = merge_upsert(same_buckets(current, fresh), first_per_key(fresh, merge_key), merge_key)
            replace_partitions(merged, wh.path(SILVER_TABLE), [SILVER_BUCKET])
        n_batch = batch.count()
        new_mark = _later(mark, _max_landed(batch))
    finally:
        deduped.unpersist()
        batch.unpersist()
    n_silver = wh.read(spark, SILVER_TABLE).count()
    record_load(spark, wh, SILVER_TABLE, "silver", SILVER_MARK, new_mark, run_ts, n_batch, n_silver,
                _with_read_to({"run_mode": "incremental", "records_processed": str(n_batch)}, newest_load(records, BRONZE_MARK)))
    return SilverLoad("incremental", n_batch, n_silver, new_mark, gates)


# Gold --------------------------------------------------------------------------------


@dataclass
class GoldLoad:
    mode: str
    cohorts: int
    rows_written: int
    mark: dt.datetime | None
    partitions: int | None = None
    touched: DataFrame | None = None


def run_build_gold(
    spark: SparkSession, wh: Warehouse, run_ts: dt.datetime, keys: list[str] | None = None
) -> GoldLoad:
    """Full gold build from the silver table, written partitioned by year and age group."""
    silver = wh.read(spark, SILVER_TABLE)
    gold = build_gold(silver, run_ts, keys, lineage=True, code_texts=silver.count() > MANY_ROWS, spread=True)
    gold.write.mode("overwrite").partitionBy(*schema.GOLD_PARTITIONS).parquet(wh.path(GOLD_TABLE))
    mark = _max_landed(silver)
    n = wh.read(spark, GOLD_TABLE).count()
    record_load(spark, wh, GOLD_TABLE, "gold", GOLD_MARK, mark, run_ts, n, n,
                _with_read_to({"run_mode": "full"}, newest_load(silver, SILVER_MARK)))
    return GoldLoad("full", -1, n, mark)


GOLD_COHORT_COLUMNS = ["current_encounter_facility_id", "patient_age_group", "patient_gender"]


def rebuild_cohorts(
    spark: SparkSession, wh: Warehouse, cohorts: DataFrame, run_ts: dt.datetime, keys: list[str], parts: list | None = None
) -> tuple[int, int]:
    """Replace the gold rows of ``cohorts`` by their history in silver; returns partitions and rows written.

    Only the gold partitions that the history falls in are rewritten, or
    ``parts`` where the history may have left some.
    """
    wanted = broadcast_if_small(cohorts)
    silver = wh.read(spark, SILVER_TABLE)
    if "Facility_Id" in keys:
        silver = same_buckets(silver, with_bucket(cohorts, wh.silver_buckets))
    history = semi_join_keys(silver, wanted, keys)
    # The partitions the rebuilt rows fall in, at most as many as gold has.
    counts = history.groupBy(F.col("Discharge_Year").try_cast("int").alias("year"), "Age_Group").count().collect()
    parts = parts or [(r.year, r.Age_Group) for r in counts]
    gold_keys = dict(zip(keys, GOLD_COHORT_COLUMNS))
    groups = wanted.select(*[F.col(k).alias(gold_keys[k]) for k in keys])
    old = in_partitions(wh.read(spark, GOLD_TABLE), schema.GOLD_PARTITIONS, parts)
    n_rows = sum(r["count"] for r in counts)
    fresh = build_gold(history, run_ts, keys, lineage=True, code_texts=n_rows > MANY_ROWS)
    replace_partitions(replace_groups(old, fresh, groups, GOLD_COHORT_COLUMNS), wh.path(GOLD_TABLE), schema.GOLD_PARTITIONS)
    return len(parts), n_rows


def run_refresh_gold(
    spark: SparkSession, wh: Warehouse, run_ts: dt.datetime, keys: list[str] | None = None, batch: DataFrame | None = None
) -> GoldLoad:
    """Recompute only the cohorts of silver rows that gold has not taken up.

    ``batch`` names the cohorts by its cleaned records instead, those that
    silver held before included.  Deletion and recomputation use the same
    cohort key (NULL-safe).  Only the year/age partitions that the recomputed
    rows fall in are read and rewritten; their other rows are carried over.
    Without a gold table this is a full build.
    """
    keys = keys or schema.COHORT_KEY
    mark = stored_mark(spark, wh, GOLD_TABLE, GOLD_MARK)
    if mark is None or not wh.exists(spark, GOLD_TABLE):
        return run_build_gold(spark, wh, run_ts, keys)
    silver = wh.read(spark, SILVER_TABLE)
    changed = unread(silver, SILVER_MARK, read_to(spark, wh, GOLD_TABLE, GOLD_MARK), mark)
    touched = changed if batch is None else changed.select(*keys).unionByName(batch.select(*keys))
    cohorts = cut_lineage(affected_keys(touched, keys))
    n_cohorts = cohorts.count()
    if not n_cohorts:
        return GoldLoad("skipped", 0, 0, mark)
    parts, n_rows = rebuild_cohorts(spark, wh, cohorts, run_ts, keys)
    newest = changed.agg(F.max(schema.LANDED_AT), F.max(F.unix_micros(SILVER_MARK))).first()
    new_mark, read = _later(mark, newest[0]), newest[1] or read_to(spark, wh, GOLD_TABLE, GOLD_MARK)
    n = wh.read(spark, GOLD_TABLE).count()
    record_load(spark, wh, GOLD_TABLE, "gold", GOLD_MARK, new_mark, run_ts, n_rows, n,
                _with_read_to({"run_mode": "incremental", "cohorts_recomputed": str(n_cohorts)}, read))
    return GoldLoad("incremental", n_cohorts, n_rows, new_mark, parts, cohorts)


# Facilities --------------------------------------------------------------------------


def facility_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` that ``before`` lacks or has with other attributes, NULL equal to NULL.

    Adds ``is_new`` and ``changed_fields``, how many attributes differ; a new
    facility counts as one whose attributes were all NULL.
    """
    attributes = schema.FACILITY_ATTRIBUTES
    old = before.select("Facility_Id", F.struct(*attributes).alias("__old"))
    differs = [(~F.col(a).eqNullSafe(F.col("__old")[a])).cast("int") for a in attributes]
    compared = join_null_safe(after.select("Facility_Id", *attributes), old, ["Facility_Id"]).withColumns(
        {"is_new": F.col("__old").isNull(), "changed_fields": sum(differs, F.lit(0))}
    )
    return compared.filter("is_new OR changed_fields > 0").drop("__old")


def _with_new_attributes(rows: DataFrame, facility: str, changes: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with the changed attributes of their facility; ``columns`` maps columns to attributes."""
    new = changes.select(F.col("Facility_Id").alias("__id"), F.struct(*columns.values()).alias("__new"))
    joined = rows.join(new, rows[facility] == new["__id"], "left")
    changed = {c: F.when(F.col("__id").isNotNull(), F.col("__new")[a]).otherwise(F.col(c)) for c, a in columns.items()}
    return joined.withColumns(changed).select(*rows.columns)


def run_refresh_facilities(spark: SparkSession, wh: Warehouse, facility_records: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Bring the facility attributes in silver and gold up to date after a new facility file.

    The stored facility table tells what silver and gold were enriched with.
    Only partitions that hold encounters of a changed facility are rewritten,
    and in them only those encounters change; a facility that the new file
    lacks keeps its attributes.  Returns the changed facilities with their
    number of ``encounters``.  A stopped run is finished by running it again,
    as the stored facility table is replaced last.
    """
    after = cut_lineage(facility_latest(facility_records))
    before = wh.read(spark, SILVER_FACILITIES) if wh.exists(spark, SILVER_FACILITIES) else after.limit(0)
    changes = cut_lineage(facility_changes(before, after))
    few = broadcast_if_small(changes)
    silver = wh.read(spark, SILVER_TABLE)
    ids = few.select("Facility_Id")
    found = same_buckets(silver, with_bucket(changes, wh.silver_buckets)).join(ids, "Facility_Id", "left_semi")
    counts = cut_lineage(found.groupBy("Facility_Id", SILVER_BUCKET).agg(F.count(F.lit(1)).alias("encounters")))
    if not counts.isEmpty():
        prefixed = {schema.FACILITY_PREFIX + a: a for a in schema.FACILITY_ATTRIBUTES}
        rows = _with_new_attributes(same_buckets(silver, counts), "Facility_Id", few, prefixed)
        replace_partitions(rows, wh.path(SILVER_TABLE), [SILVER_BUCKET])
        if wh.exists(spark, GOLD_TABLE):
            gold = wh.read(spark, GOLD_TABLE)
            theirs = gold.join(ids, gold["current_encounter_facility_id"] == ids["Facility_Id"], "left_semi")
            parts = theirs.select(*schema.GOLD_PARTITIONS).distinct().collect()
            rows = in_partitions(gold, schema.GOLD_PARTITIONS, parts)
            rows = _with_new_attributes(rows, "current_encounter_facility_id", few, GOLD_FACILITY_COLUMNS)
            replace_partitions(rows, wh.path(GOLD_TABLE), schema.GOLD_PARTITIONS)
    n_changes = changes.count()
    if n_changes or not wh.exists(spark, SILVER_FACILITIES):
        sink_overwrite(after.coalesce(1), wh.path(SILVER_FACILITIES))
        record_load(spark, wh, SILVER_FACILITIES, "silver", SILVER_MARK, _max_landed(facility_records), run_ts, n_changes,
                    after.count(), {"run_mode": "incremental"})
    per_facility = counts.select("Facility_Id", "encounters")
    return join_null_safe(changes, per_facility, ["Facility_Id"]).fillna(0, ["encounters"])


# Summaries ---------------------------------------------------------------------------


def run_summaries(spark: SparkSession, wh: Warehouse, run_ts: dt.datetime, force: bool = False) -> dict[str, int]:
    """Replace the three summary tables from the gold table, unless they already show its last load (``force``: always)."""
    source = read_to(spark, wh, GOLD_TABLE, GOLD_MARK)
    shown = read_to(spark, wh, SUMMARIES, GOLD_MARK)
    if not force and source is not None and shown == source and all(wh.exists(spark, t) for t in SUMMARY_TABLES):
        return {}
    gold = wh.read(spark, GOLD_TABLE)
    tables = {
        "patient_summary": gold.groupBy("patient_age_group", "patient_gender").agg(
            F.count(F.lit(1)).alias("patient_count"), F.avg("lifetime_total_charges").alias("avg_charges")
        ),
        "diagnosis_summary": gold.groupBy("most_recent_diagnosis").agg(F.count(F.lit(1)).alias("patient_count")),
        "facility_summary": gold.groupBy("most_recent_facility_name").agg(
            F.count(F.lit(1)).alias("patient_count"), F.avg("lifetime_total_charges").alias("avg_charges")
        ),
    }
    counts = {}
    for name, df in tables.items():
        sink_overwrite(df.coalesce(1), wh.path(name))
        counts[name] = wh.read(spark, name).count()
    record_load(spark, wh, SUMMARIES, "gold", GOLD_MARK, None, run_ts, None, None,
                _with_read_to({"run_mode": "overwrite"}, source))
    return counts


__all__ = [
    "EmptyFirstBatchError",
    "QualityGateError",
    "Warehouse",
    "read_control",
    "record_load",
    "run_build_gold",
    "run_build_silver",
    "run_refresh_facilities",
    "run_refresh_gold",
    "run_summaries",
    "run_upsert_silver",
    "seed_control",
]
