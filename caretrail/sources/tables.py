"""Reading stored tables and landed-record tables.

A *record* DataFrame is the common input of the silver layer: the 35
discharge fields as raw strings under their cleaned names, plus the lineage
columns ``source_file``, ``line_number`` and ``landed_at`` (when the file
landed).  Records come either from a parsed landing table (one row per data
line, fields named in snake case) or from a bronze table loaded from CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail import schema


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if table_exists(spark, candidate) else candidate.removesuffix(".parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored table ``name`` under ``root``, a folder on any file system that Spark reads."""
    return spark.read.parquet(table_path(spark, root, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def records_from_landing_rows(rows: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """Parsed landing rows (snake-case field names) to records under cleaned names.

    ``file_modified_at`` becomes ``landed_at``.  Fields missing from ``rows``
    are NULL strings, so a narrower landing table still yields the full layout.
    """
    headers = headers or schema.DISCHARGE_HEADERS
    present = set(rows.columns)
    cols = [
        F.col(schema.SOURCE_FILE),
        F.col(schema.LINE_NUMBER).cast("bigint").alias(schema.LINE_NUMBER),
        F.col("file_modified_at").alias(schema.LANDED_AT),
    ]
    for h in headers:
        snake = schema.snake_name(h)
        name = schema.clean_column_name(h)
        cols.append((F.col(snake) if snake in present else F.lit(None).cast("string")).alias(name))
    return rows.select(*cols)


def facility_records_from_landing_rows(rows: DataFrame) -> DataFrame:
    """Parsed facility landing rows to records under cleaned names."""
    return records_from_landing_rows(rows, schema.FACILITY_HEADERS)


def discharge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed discharge records of a data folder."""
    return records_from_landing_rows(read_table(spark, data_dir, "discharge_rows"))


def facility_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed facility records of a data folder."""
    return facility_records_from_landing_rows(read_table(spark, data_dir, "facility_rows"))


def scan_since_watermark(df: DataFrame, ts_col: str, mark) -> DataFrame:
    """Rows strictly after ``mark`` on ``ts_col``; every row when there is no mark or no such column.

    The mark is a literal, so the comparison reaches the Parquet scan as a
    pushed filter.
    """
    if mark is None or ts_col not in df.columns:
        return df
    return df.filter(F.col(ts_col) > F.lit(mark))
