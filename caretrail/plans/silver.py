"""Silver layer: cleaned, enriched, checked and de-duplicated encounters.

``silver_rows`` is the lazy plan; :func:`run_build_silver` and
:func:`run_upsert_silver` are the jobs that check, write and record a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.operators.cleanse import clean_discharges
from caretrail.operators.enrich import enrich_facilities, facility_latest
from caretrail.operators.coding import split_by_hash
from caretrail.operators.joins import broadcast_if_small
from caretrail.operators.quality import check_duplicates, check_negative_rate, check_null_rate

SILVER_TABLE = "silver_encounters"
SOURCE_SYSTEM = "discharge_files"
# The stored table is partitioned by a hash of the facility, which every business and cohort key holds.
SILVER_BUCKET = "facility_bucket"
# Rows from which on shuffling codes in place of descriptions pays.
MANY_ROWS = 1_000_000
# Columns that mostly go together, and so have few combinations.
DESCRIPTIONS = [
    ["Facility_Name", "Health_Service_Area", "Hospital_County", "Operating_Certificate_Number"],
    ["CCS_Diagnosis_Code", "CCS_Diagnosis_Description"],
    ["CCS_Procedure_Code", "CCS_Procedure_Description"],
    ["APR_DRG_Code", "APR_DRG_Description", "APR_MDC_Code", "APR_MDC_Description", "APR_Medical_Surgical_Description"],
    ["APR_Severity_of_Illness_Code", "APR_Severity_of_Illness_Description", "APR_Risk_of_Mortality"],
    ["Payment_Typology_1", "Payment_Typology_2", "Payment_Typology_3"],
    ["Type_of_Admission", "Patient_Disposition", "Emergency_Department_Indicator", "Abortion_Edit_Indicator"],
]


def batch_id(layer: str, run_ts: dt.datetime) -> str:
    """``<layer>_batch_YYYYMMDD_HHMMSS`` for a run time."""
    return f"{layer}_batch_{run_ts:%Y%m%d_%H%M%S}"


def prepare_batch(
    records: DataFrame,
    facility_dim: DataFrame | None,
    gender_mapping: dict[str, str] | None = None,
    cap_stay: bool = False,
) -> DataFrame:
    """Clean and enrich landed records, one row per record (repeats kept)."""
    cleaned = clean_discharges(records, gender_mapping=gender_mapping, cap_stay=cap_stay)
    return enrich_facilities(cleaned, facility_dim)


def silver_gates(batch: DataFrame) -> DataFrame:
    """Null-rate, duplicate-rate and negative-amount gates over an enriched batch."""
    nulls = check_null_rate(batch, schema.NULL_RATE_COLUMNS, schema.NULL_RATE_THRESHOLD)
    dups = check_duplicates(batch, schema.BUSINESS_KEY, schema.DUPLICATE_RATE_THRESHOLD)
    negs = check_negative_rate(batch, schema.NEGATIVE_RATE_COLUMNS, schema.NEGATIVE_RATE_THRESHOLD)
    return nulls.unionByName(dups).unionByName(negs)


def dedup_business_rows(batch: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per distinct business key (NULL equal to NULL), keeping the first occurrence.

    The first occurrence is the smallest ``(source_file, line_number)``; the
    row keeps that file, line and landing time.  Facility attributes depend
    on the key only, so they ride along in the same aggregate.  Repeats are
    collapsed map-side before the shuffle.
    """
    key = key or schema.BUSINESS_KEY
    payload = [c for c in batch.columns if c not in key and c not in (schema.SOURCE_FILE, schema.LINE_NUMBER)]
    first = F.min(F.struct(F.col(schema.SOURCE_FILE), F.col(schema.LINE_NUMBER), *[F.col(c) for c in payload]))
    return batch.groupBy(*key).agg(first.alias("__first")).select(
        *key, F.col(f"__first.{schema.SOURCE_FILE}"), F.col(f"__first.{schema.LINE_NUMBER}"),
        *[F.col(f"__first.{c}") for c in payload]
    )


def stamp_silver(df: DataFrame, run_ts: dt.datetime, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Add the silver audit columns."""
    return df.withColumns(
        {
            "silver_load_timestamp": F.lit(run_ts).cast("timestamp"),
            "silver_batch_id": F.lit(batch_id("silver", run_ts)),
            "source_system": F.lit(source_system),
        }
    )


def file_ordinals(records: DataFrame) -> DataFrame:
    """One row per landed file: its path, landing time and 0-based rank in path order.

    This is metadata (one row per file), so the global window is cheap.
    """
    files = records.groupBy(schema.SOURCE_FILE).agg(F.max(schema.LANDED_AT).alias(schema.LANDED_AT))
    w = Window.orderBy(schema.SOURCE_FILE)
    return files.withColumn("__file_ord", (F.row_number().over(w) - 1).cast("bigint"))


_LINE_BITS = 32


def dedup_records(cleaned: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per distinct business key of cleaned records, with its first (file, line).

    Records are told apart by a hash of the key first, so that only hashes are
    shuffled.  A record whose hash no other has is distinct and stays where it
    is; those that share theirs are compared on the key itself.  With too many
    of these hashes to broadcast, all records are compared on the key.

    File path and landing time come from the file table (one row per file),
    broadcast once a count proves it small; that count reads only the file
    column.
    """
    key = key or schema.BUSINESS_KEY
    files = broadcast_if_small(file_ordinals(cleaned))
    rows = cleaned.select(*key, schema.SOURCE_FILE, schema.LINE_NUMBER)
    alone, alike = split_by_hash(rows, key)
    first = _first_occurrences(alike, files, key)
    return first if alone is None else alone.join(files, schema.SOURCE_FILE, "inner").select(*first.columns).unionByName(first)


def _first_occurrences(rows: DataFrame, files: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` at its first (file, line), given the table of :func:`file_ordinals`.

    The first occurrence is reduced as one number, ``file rank * 2^32 +
    line``, so the aggregate keeps fixed-width buffers and runs as a hash
    aggregate with map-side combining (a string or struct minimum would
    force a sort of every row).
    """
    coded = rows.join(files.select(schema.SOURCE_FILE, "__file_ord"), schema.SOURCE_FILE, "inner")
    order = F.shiftleft(F.col("__file_ord"), _LINE_BITS) + F.col(schema.LINE_NUMBER)
    first = coded.groupBy(*key).agg(F.min(order).alias("__first"))
    decoded = first.select(
        *key,
        F.shiftright(F.col("__first"), _LINE_BITS).alias("__file_ord"),
        (F.col("__first") - F.shiftleft(F.shiftright(F.col("__first"), _LINE_BITS), _LINE_BITS)).alias(
            schema.LINE_NUMBER
        ),
    )
    out = decoded.join(files, "__file_ord", "inner")
    return out.select(*key, schema.SOURCE_FILE, schema.LINE_NUMBER, schema.LANDED_AT)


def silver_rows(
    records: DataFrame,
    facility_records: DataFrame | None,
    run_ts: dt.datetime | None = None,
    gender_mapping: dict[str, str] | None = None,
    cap_stay: bool = False,
) -> DataFrame:
    """Full silver build as a lazy plan: clean, de-duplicate, enrich with the latest facility row.

    Enrichment depends on the facility id only, so it runs after the
    de-duplication, on fewer rows.
    """
    run_ts = run_ts or dt.datetime(1970, 1, 1)
    dim = facility_latest(facility_records) if facility_records is not None else None
    cleaned = clean_discharges(records, gender_mapping=gender_mapping, cap_stay=cap_stay)
    return stamp_silver(enrich_facilities(dedup_records(cleaned), dim), run_ts)


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add the storage bucket of each row, which depends on its facility alone."""
    return df.withColumn(SILVER_BUCKET, F.pmod(F.xxhash64("Facility_Id"), F.lit(buckets)).cast("int"))


SILVER_COLUMNS = (
    schema.DISCHARGE_FIELDS
    + schema.ENRICHED_FACILITY_COLUMNS
    + [schema.SOURCE_FILE, schema.LINE_NUMBER, schema.LANDED_AT]
    + schema.SILVER_AUDIT
)


def conform_silver(df: DataFrame) -> DataFrame:
    """Silver columns in their stored order."""
    return df.select(*SILVER_COLUMNS)
