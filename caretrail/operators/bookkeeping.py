"""Small bookkeeping views: batch statistics, row samples, slicer and predicate filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_stats(df: DataFrame, batch_col: str, batch_id: str, ts_col: str) -> DataFrame:
    """Rows of one batch, rows of the table and the newest load time, in a single aggregate."""
    return df.agg(
        F.count_if(F.col(batch_col) == batch_id).alias("batch_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.max(ts_col).alias("max_load_time"),
    )


def sample_rows(df: DataFrame, cols: list[str], order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` of whichever listed columns exist (a distributed top-n)."""
    present = [c for c in cols if c in df.columns]
    return df.select(*present, *[c for c in order if c not in present]).orderBy(*order).limit(n).select(*present)


def apply_slicers(df: DataFrame, selections: Mapping[str, Iterable[str]] | None) -> DataFrame:
    """Keep rows whose value is in every non-empty selection; NULL never matches a selection."""
    out = df
    for col, values in (selections or {}).items():
        values = list(values or [])
        if values:
            out = out.filter(F.col(col).isin(values))
    return out


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where ``predicate`` holds (a Column or a SQL expression)."""
    return df.filter(predicate)
