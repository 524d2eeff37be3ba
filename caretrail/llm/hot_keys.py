"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def join_hot(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with a table of one row per ``key``; the rows of a frequent key go to several tasks."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    copies = per_key.withColumn("_salt", F.explode(F.array(*map(F.lit, range(SALTS)))))
    return salted.join(copies, [key, "_salt"]).drop("_salt")
