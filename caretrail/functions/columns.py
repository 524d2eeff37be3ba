"""Scalar column functions used across the silver, gold and report layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is accumulated as a fixed-point decimal so that sums do not depend on
# the order in which partitions are combined; results are cast to double last.
MONEY_TYPE = "decimal(18,4)"

# Characters a money string keeps before it is parsed.
_MONEY_NOISE = r"[^0-9.\-]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: str | Column) -> Column:
    """Drop everything but digits, ``.`` and ``-``, then parse as double.

    ``$12,345.67`` gives 12345.67 and ``-$5.00`` gives -5.0.  The rule is
    literal: ``(12.50)`` reads as 12.5 and ``1e3`` as 13.0.  Anything that does
    not parse afterwards (``N/A``, ``1.2.3``, empty) is NULL.
    """
    return F.regexp_replace(_col(c), _MONEY_NOISE, "").try_cast("double")


def parse_int(c: str | Column) -> Column:
    """Whitespace-trimmed integer text to int; anything else (``3.5``, ``120 +``) is NULL."""
    return _col(c).try_cast("int")


def parse_capped_int(c: str | Column, capped: str = "120 +", cap: int = 120) -> Column:
    """Like :func:`parse_int`, but reads the capped label (``120 +``) as its cap."""
    return F.when(F.trim(_col(c)) == capped, F.lit(cap)).otherwise(parse_int(c))


def code_int(c: str | Column) -> Column:
    """Code or year text to int; ``NaN`` and other non-integers give NULL."""
    return parse_int(c)


year_int = code_int


def standardize_gender(c: str | Column, mapping: dict[str, str] | None = None) -> Column:
    """Trimmed, upper-cased codes become labels; other values pass through unchanged.

    Trimming removes ASCII spaces only.  The default maps ``M`` to ``Male`` and
    ``F`` to ``Female``, so `` m `` is standardised while ``male``, ``U`` and a
    tab-led ``F`` stay as written.
    """
    mapping = mapping or {"M": "Male", "F": "Female"}
    col = _col(c)
    key = F.upper(F.trim(col))
    out = None
    for code, label in mapping.items():
        out = (F.when(key == code, F.lit(label)) if out is None else out.when(key == code, F.lit(label)))
    return out.otherwise(col)


def surrogate_key(cols: list[str], sep: str = "_") -> Column:
    """Join the given fields with ``sep``, skipping NULLs (all NULL gives '')."""
    return F.concat_ws(sep, *[F.col(c) for c in cols])


def quality_score(
    facility: str | Column,
    charges: str | Column,
    costs: str | Column,
    stay: str | Column,
) -> Column:
    """Completeness score of an encounter: 100, 80, 60 or 40.

    100 with a facility id, charges > 0, costs > 0 and stay >= 0; 80 with a
    facility id and either amount > 0; 60 with a facility id; else 40.  NULL
    amounts and stays count as 0, as they read after the gold defaults.
    """
    fac = _col(facility).isNotNull()
    chg = F.coalesce(_col(charges), F.lit(0.0))
    cst = F.coalesce(_col(costs), F.lit(0.0))
    sty = F.coalesce(_col(stay), F.lit(0))
    return (
        F.when(fac & (chg > 0) & (cst > 0) & (sty >= 0), F.lit(100))
        .when(fac & ((chg > 0) | (cst > 0)), F.lit(80))
        .when(fac, F.lit(60))
        .otherwise(F.lit(40))
    )


def money_sum(c: str | Column) -> Column:
    """Exact sum of a double money column (NULLs ignored), as a decimal."""
    return F.sum(_col(c).cast(MONEY_TYPE))


def round2(c: Column, places: int = 2) -> Column:
    """Round half-up and return a double."""
    return F.round(c, places).cast("double")


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half-up in exact arithmetic; 0 when whole is 0."""
    ratio = F.try_divide(part.cast("decimal(38,0)") * F.lit(100), whole.cast("decimal(38,0)"))
    return F.coalesce(F.round(ratio, places).cast("double"), F.lit(0.0))


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def null_safe_join_condition(left, right, keys: list[str]) -> Column:
    """Conjunction of ``left.k <=> right.k`` over ``keys``."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond

