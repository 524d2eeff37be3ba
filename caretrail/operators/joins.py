"""Join helpers: size-checked broadcast and null-safe equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes, that a join broadcasts after measuring it.
BROADCAST_MAX_BYTES = 128 << 20


def is_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the measured size of ``df`` is at most ``max_bytes``.

    Text counts by its length and every value by 16 bytes more.
    """
    texts = [F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    row_bytes = sum(texts, F.lit(16 * len(df.columns)).cast("long"))
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return size <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is at most ``max_bytes``.

    Beyond the bound the frame is returned unhinted and Spark plans a shuffle
    join (or converts it to a broadcast at run time from measured sizes).
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the keys appear once, from ``left``.

    Spark turns ``<=>`` into ordinary hash keys, so this still plans as a
    sort-merge or broadcast hash join.
    """
    r = right
    renamed = {}
    for k in keys:
        alias = f"__r_{k}"
        renamed[k] = alias
        r = r.withColumnRenamed(k, alias)
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[renamed[k]])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*renamed.values())
