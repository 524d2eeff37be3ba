"""Facility reference data: the current row per facility and the encounter enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import pct
from caretrail.operators.joins import broadcast_if_small


def latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the payload of the row with the largest ``order`` tuple.

    Expressed as an aggregate (``max_by`` over a struct), so each key is
    reduced map-side before the shuffle and a key with many rows stays cheap.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(best.alias("__best")).select(key, "__best.*")


def facility_latest(facility_records: DataFrame) -> DataFrame:
    """Current facility dimension: one cleaned row per trimmed facility id.

    The chosen line is the one in the newest file (``landed_at``), ties broken
    by the highest line number.  Every string field is trimmed of ASCII spaces
    and ``Total_Beds`` becomes an int, NULL when it is not an integer
    (``1,050`` and ``N/A`` give NULL).  ``source_file`` is the chosen line's file.
    """
    fields = [f for f in schema.FACILITY_FIELDS if f in facility_records.columns]
    trimmed = facility_records.select(
        *[F.trim(F.col(f)).alias(f) for f in fields],
        schema.SOURCE_FILE,
        schema.LANDED_AT,
        schema.LINE_NUMBER,
    )
    payload = [f for f in fields if f != "Facility_Id"] + [schema.SOURCE_FILE]
    latest = latest_per_key(trimmed, "Facility_Id", [schema.LANDED_AT, schema.LINE_NUMBER], payload)
    if "Total_Beds" in fields:
        latest = latest.withColumn("Total_Beds", F.col("Total_Beds").try_cast("int"))
    return latest


def enrich_facilities(records: DataFrame, facilities: DataFrame | None, key: str = "Facility_Id") -> DataFrame:
    """Left-join facility attributes onto encounters as ``facility_<Name>`` columns.

    Matching is exact on the record's own ``key``; unmatched encounters keep
    NULL attributes.  Without a dimension every attribute is a typed NULL, so
    the output layout never depends on the reference data being present.
    The dimension is broadcast once a count shows it is small.
    """
    if facilities is None:
        nulls = {
            schema.FACILITY_PREFIX + a: F.lit(None).cast("int" if a == "Total_Beds" else "string")
            for a in schema.FACILITY_ATTRIBUTES
        }
        return records.withColumns(nulls)
    attrs = [a for a in schema.FACILITY_ATTRIBUTES if a in facilities.columns]
    dim = facilities.select(
        F.col(key).alias("__fac_key"),
        *[F.col(a).alias(schema.FACILITY_PREFIX + a) for a in attrs],
    )
    dim = broadcast_if_small(dim)
    joined = records.join(dim, records[key] == dim["__fac_key"], "left").drop("__fac_key")
    missing = {
        schema.FACILITY_PREFIX + a: F.lit(None).cast("string")
        for a in schema.FACILITY_ATTRIBUTES
        if a not in attrs
    }
    return joined.withColumns(missing) if missing else joined


def join_coverage(records: DataFrame, facilities: DataFrame, key: str = "Facility_Id") -> DataFrame:
    """Matched records, total records and the matched percentage (0 on empty input)."""
    dim = broadcast_if_small(facilities.select(F.col(key).alias("__fac_key")).distinct())
    joined = records.select(key).join(dim, F.col(key) == F.col("__fac_key"), "left")
    return joined.agg(
        F.count("__fac_key").alias("matched"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("pct", pct(F.col("matched"), F.col("total")))
