"""Landed CSV files: raw scans, header-aware loads and bronze ingestion.

Landing files are headed CSV.  Spark binds a declared CSV schema by
position, so a file whose header is reordered would silently swap values.
The loaders therefore group files by their header line (from the landing
listing), read each group with its own header order and union the groups by
name.  Every row keeps its ``source_file`` (path relative to the landing
root), ``line_number`` (1-based data line) and ``landed_at`` (file time).
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretrail import schema

RESCUE_COLUMN = "_rescued_data"


def string_schema(names: list[str]) -> T.StructType:
    """All-string schema over raw header names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def file_root(spark: SparkSession, root: str) -> str:
    """``root`` as its file system names it, with scheme and host where it has them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def relative_path(path: F.Column, root: str) -> F.Column:
    """A file's full path made relative to ``root`` (from :func:`file_root`), on any file system."""
    local = re.sub("^file:/+", "/", root).rstrip("/")
    return F.regexp_replace(path, "^file:/+", "/").substr(F.lit(len(local) + 2), F.lit(1 << 30))


def place_in_split(path: F.Column, block: F.Column) -> F.Column:
    """Place of each row, from 1, within the split of a file that it was read from.

    For use right on a scan: a task reads each of its splits from end to end,
    so rows are numbered as they pass, and none is shuffled or sorted.
    """

    def number(splits: Iterator[pd.Series]) -> Iterator[pd.Series]:
        last, seen = None, 0
        for part in splits:
            split, row = part.to_numpy(), np.arange(len(part))
            begins = np.ones(len(part), dtype=bool)
            begins[1:] = split[1:] != split[:-1]
            begins[:1] = last is None or split[:1] != last
            place = row + 1 - np.maximum.accumulate(np.where(begins, row, -seen))
            if len(part):
                last, seen = split[-1], place[-1]
            yield pd.Series(place)

    # Not deterministic, so that no later filter is moved before the numbering.
    return F.pandas_udf(number, "long").asNondeterministic()(F.xxhash64(path, block))


def with_file_lineage(df: DataFrame, root: str, whole_files: bool = False) -> DataFrame:
    """Add ``source_file``, ``landed_at`` and ``line_number`` from the scan's file metadata.

    Rows keep their order within each split of a file, and splits are
    ordered by their start offset.  Line numbers are therefore a two-level
    prefix sum: rows are counted per split, the counts are summed over the
    earlier splits of the same file (a table with one row per split), and
    each row adds its position within its own split.  ``whole_files`` says that
    the scan never splits a file, so that there is nothing to add.
    """
    path, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    staged = df.select(
        "*",
        relative_path(path, file_root(df.sparkSession, root)).alias(schema.SOURCE_FILE),
        F.col("_metadata.file_modification_time").alias(schema.LANDED_AT),
        block.alias("__block"),
        place_in_split(path, block).alias(schema.LINE_NUMBER),
    )
    if whole_files:
        return staged.drop("__block")
    splits = staged.groupBy(schema.SOURCE_FILE, "__block").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(schema.SOURCE_FILE).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        schema.SOURCE_FILE, "__block", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    joined = staged.join(offsets, [schema.SOURCE_FILE, "__block"], "inner")
    return joined.withColumn(schema.LINE_NUMBER, F.col(schema.LINE_NUMBER) + F.col("__offset")).drop("__block", "__offset")


def scan_csv_raw(
    spark: SparkSession,
    paths: list[str],
    header_names: list[str],
    root: str,
    multi_line: bool = True,
) -> DataFrame:
    """Read headed CSV files that share one header, every field a string.

    Quoted fields may hold newlines and doubled quotes (``"q""r"`` reads as
    ``q"r``); an empty field is NULL.  Columns keep their raw header names.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .schema(string_schema(header_names))
    )
    return with_file_lineage(reader.csv(paths), root, whole_files=multi_line)


def header_groups(files: DataFrame) -> list[tuple[str, list[str]]]:
    """(header line, file paths) per distinct header of a landing listing.

    The listing is metadata (one row per file); distinct headers are few.
    """
    grouped = files.groupBy("header_line").agg(F.sort_array(F.collect_list("source_file")).alias("files"))
    return [(r["header_line"], list(r["files"])) for r in grouped.collect()]


def read_by_header(
    spark: SparkSession,
    root: str,
    files: DataFrame,
    expected: list[str],
    rescue: bool = False,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Read every listed file under its own header; values stay under their names.

    Columns are the cleaned ``expected`` names (absent ones NULL).  With
    ``rescue``, names outside ``expected`` go to ``_rescued_data``: a JSON
    object from each raw name to its value (null when empty), NULL for files
    with only expected names.  Without it they are dropped.
    """
    expected_clean = [schema.clean_column_name(h, renames) for h in expected]
    parts = []
    for header, paths in header_groups(files):
        names = header.split(",")
        raw = scan_csv_raw(spark, [os.path.join(root, p) for p in paths], names, root)
        cleaned = {schema.clean_column_name(n, renames): n for n in names}
        cols = [
            (F.col(f"`{cleaned[c]}`") if c in cleaned else F.lit(None).cast("string")).alias(c)
            for c in expected_clean
        ]
        extras = [n for c, n in cleaned.items() if c not in expected_clean]
        if rescue:
            if extras:
                payload = F.struct(*[F.col(f"`{n}`").alias(n) for n in extras])
                rescued = F.to_json(payload, {"ignoreNullFields": "false"})
            else:
                rescued = F.lit(None).cast("string")
            cols.append(rescued.alias(RESCUE_COLUMN))
        parts.append(raw.select(*cols, schema.SOURCE_FILE, schema.LINE_NUMBER, schema.LANDED_AT))
    if not parts:
        fields = [T.StructField(c, T.StringType()) for c in expected_clean]
        if rescue:
            fields.append(T.StructField(RESCUE_COLUMN, T.StringType()))
        fields += [
            T.StructField(schema.SOURCE_FILE, T.StringType()),
            T.StructField(schema.LINE_NUMBER, T.LongType()),
            T.StructField(schema.LANDED_AT, T.TimestampType()),
        ]
        return spark.createDataFrame([], T.StructType(fields))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stamp_bronze(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add the bronze audit columns: load time and ``bronze_batch_YYYYMMDD_HHMMSS``."""
    return df.withColumns(
        {
            "bronze_load_timestamp": F.lit(run_ts).cast("timestamp"),
            "bronze_batch_id": F.lit(f"bronze_batch_{run_ts:%Y%m%d_%H%M%S}"),
        }
    )


def new_files(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Listed files of which ``loaded`` has no row, whenever they landed."""
    return files.join(loaded.select(schema.SOURCE_FILE).distinct(), on=schema.SOURCE_FILE, how="left_anti")
