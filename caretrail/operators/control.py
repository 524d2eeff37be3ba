"""Load-control table: one row per (table, watermark column) with the newest mark consumed.

The control table is small (tables times watermark columns), so its
operators are plain DataFrame transformations; the table itself is stored as
Parquet and replaced as a whole after each load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTROL_KEY = ["table_name", "watermark_column"]

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("layer", T.StringType(), False),
        T.StructField("watermark_column", T.StringType(), False),
        T.StructField("watermark_value", T.TimestampType(), True),
        T.StructField("last_batch_id", T.StringType(), True),
        T.StructField("last_batch_record_count", T.LongType(), True),
        T.StructField("total_record_count", T.LongType(), True),
        T.StructField("last_updated", T.TimestampType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType()), True),
    ]
)


def empty_control(spark: SparkSession) -> DataFrame:
    """A control table with no rows."""
    return spark.createDataFrame([], CONTROL_SCHEMA)


def conform_control(df: DataFrame) -> DataFrame:
    """Cast and order columns to the control layout."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONTROL_SCHEMA.fields])


def control_entry(
    spark: SparkSession,
    table_name: str,
    layer: str,
    watermark_column: str,
    watermark_value: dt.datetime | None,
    batch_id: str | None,
    batch_count: int | None,
    total_count: int | None,
    last_updated: dt.datetime,
    status: str = "SUCCESS",
    metadata: dict[str, str] | None = None,
) -> DataFrame:
    """One control row, built with the explicit schema (an empty map cannot be inferred)."""
    row = (
        table_name,
        layer,
        watermark_column,
        watermark_value,
        batch_id,
        batch_count,
        total_count,
        last_updated,
        status,
        metadata,
    )
    return spark.createDataFrame([row], CONTROL_SCHEMA)


def upsert_control(control: DataFrame, entries: DataFrame) -> DataFrame:
    """Replace the rows of ``control`` whose (table, column) appear in ``entries``; add the rest."""
    kept = control.join(entries.select(*CONTROL_KEY), CONTROL_KEY, "left_anti")
    return conform_control(kept).unionByName(conform_control(entries))


def get_watermark(control: DataFrame, table_name: str, watermark_column: str) -> DataFrame:
    """The stored mark of one (table, column) pair: one row, or none when absent."""
    return control.filter(
        (F.col("table_name") == table_name) & (F.col("watermark_column") == watermark_column)
    ).select("table_name", "watermark_column", "watermark_value")


def watermark_value(control: DataFrame, table_name: str, watermark_column: str) -> dt.datetime | None:
    """The stored mark as a Python value (None when absent or never loaded)."""
    rows = get_watermark(control, table_name, watermark_column).limit(1).collect()
    return rows[0]["watermark_value"] if rows else None


def current_watermarks(control: DataFrame) -> DataFrame:
    """Every stored mark, whatever the status of the run that wrote it."""
    return control.select("table_name", "watermark_column", "watermark_value")


def last_batch_info(control: DataFrame) -> DataFrame:
    """Per table, the control row updated last (ties: smallest watermark column)."""
    w = Window.partitionBy("table_name").orderBy(F.col("last_updated").desc(), F.col("watermark_column").asc())
    ranked = control.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    return ranked.select(
        "table_name",
        "watermark_column",
        "last_batch_id",
        "last_batch_record_count",
        "total_record_count",
        "watermark_value",
        "status",
        "last_updated",
    )


def sorted_map_json(c: str) -> F.Column:
    """A string map as a JSON object with keys in ascending order; NULL stays NULL."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(F.col(c)))))


def control_status(control: DataFrame, table_name: str | None = None) -> DataFrame:
    """Control rows newest first, optionally for one table, with a 1-based position."""
    rows = control if table_name is None else control.filter(F.col("table_name") == table_name)
    w = Window.orderBy(F.col("last_updated").desc(), F.col("table_name").asc(), F.col("watermark_column").asc())
    return rows.select(
        F.row_number().over(w).cast("int").alias("position"),
        "table_name",
        "layer",
        "watermark_column",
        "watermark_value",
        "last_batch_id",
        "status",
        "last_updated",
        sorted_map_json("metadata").alias("metadata_json"),
    )


def watermark_advance_check(control: DataFrame, new_mark: dt.datetime | None, tables: list[str]) -> DataFrame:
    """Whether a load's new mark is not below the mark each listed table stored before.

    A never-loaded table (NULL previous mark) passes; a missing new mark fails
    against any stored mark.
    """
    prev = control.filter(F.col("table_name").isin(tables)).select(
        "table_name", "watermark_column", F.col("watermark_value").alias("previous_mark")
    )
    out = prev.withColumn("new_mark", F.lit(new_mark).cast("timestamp"))
    return out.withColumn(
        "passed",
        F.when(F.col("previous_mark").isNull(), F.lit(True)).otherwise(
            F.coalesce(F.col("new_mark") >= F.col("previous_mark"), F.lit(False))
        ),
    )
