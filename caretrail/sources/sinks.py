"""Writing tables: overwrite, append, partitioned writes and materialisation.

Tables are Parquet folders.  A table that is rewritten from its own content
is first checkpointed (to the shared checkpoint folder), so the overwrite
never reads the files it replaces.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caretrail.session import work_folder
from caretrail.sources.tables import table_exists


def sink_overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``, rows and schema."""
    df.write.mode("overwrite").parquet(path)


def sink_append(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path`` (creating it when absent)."""
    df.write.mode("append").parquet(path)


def _columns_path(path: str) -> str:
    return f"{path.rstrip('/')}_columns"


def sink_append_evolve(df: DataFrame, path: str) -> None:
    """Append a batch that may carry new columns; rows stored earlier read them as NULL.

    The table's columns are kept beside it, one line for every time they grew,
    so readers need no footers of older files and no stored file is rewritten.
    They grow before the rows arrive: a stopped append leaves a table that
    reads as before.  Read the table with :func:`read_evolved`.
    """
    spark = df.sparkSession
    known = _stored_columns(spark, path)
    if known is None:
        known = spark.read.parquet(path).schema if table_exists(spark, path) else StructType()
    types = {f.name: f.dataType for f in known}
    for field in df.schema:
        if types.setdefault(field.name, field.dataType) != field.dataType:
            raise ValueError(f"column {field.name} is stored as {types[field.name].simpleString()}")
    if len(types) > len(known) or not table_exists(spark, _columns_path(path)):
        grown = StructType([StructField(name, kind) for name, kind in types.items()])
        spark.createDataFrame([(grown.json(),)], "value string").coalesce(1).write.mode("append").text(_columns_path(path))
    df.write.mode("append").parquet(path)


def _stored_columns(spark: SparkSession, path: str) -> StructType | None:
    """The widest columns that were stored for the table at ``path``; None if there are none."""
    if not table_exists(spark, _columns_path(path)):
        return None
    lines = [StructType.fromJson(json.loads(r.value)) for r in spark.read.text(_columns_path(path)).collect()]
    return max(lines, key=len, default=None)


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that :func:`sink_append_evolve` wrote, with all columns it ever got."""
    columns = _stored_columns(spark, path)
    return spark.read.schema(columns).parquet(path) if columns else spark.read.option("mergeSchema", True).parquet(path)


def sink_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite") -> None:
    """Write partitioned by ``by``.

    Rows are rebalanced on those columns: adaptive execution merges small
    partitions into few large files and splits a hot partition value across
    several tasks, so no single writer receives a third of the table.
    """
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)


def in_partitions(df: DataFrame, by: list[str], values: list) -> DataFrame:
    """Rows of ``df`` in the partitions with these ``values`` of ``by``, NULL a value; no other partition is read."""
    wanted = None
    for row in values:
        here = F.lit(True)
        for column, value in zip(by, row):
            here = here & F.col(column).eqNullSafe(F.lit(value))
        wanted = here if wanted is None else wanted | here
    return df.filter(F.lit(False) if wanted is None else wanted)


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; the others stay as they are.

    ``df`` may read those very partitions: the new files are written beside
    them and take their place when all are complete.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def empty_partitions(spark: SparkSession, path: str, by: list[str], gone: Column) -> None:
    """Leave no rows in the partitions that hold rows where ``gone``.

    For use after :func:`replace_partitions`, which can't replace a partition
    by nothing: where it had no rows to write, the old ones are still there.
    """
    table = spark.read.parquet(path)
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
    stored = StructType([f for f in table.schema if f.name not in by])
    for row in table.filter(gone).select(folder.alias("folder")).distinct().collect():
        spark.createDataFrame([], stored).write.mode("overwrite").parquet(unquote(row.folder))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in a new folder of the shared work area and read it back."""
    path = work_folder(spark, name)
    sink_overwrite(df, path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder (reliable, survives executor loss)."""
    return df.checkpoint(eager=True)
