"""Column expressions: parsers, standardisers and derived values.

Every function returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation.
"""

from caretrail.functions.columns import (
    code_int,
    count_where,
    money_sum,
    null_safe_join_condition,
    parse_capped_int,
    parse_int,
    parse_money,
    pct,
    quality_score,
    round2,
    standardize_gender,
    surrogate_key,
    year_int,
)

__all__ = [
    "code_int",
    "count_where",
    "money_sum",
    "null_safe_join_condition",
    "parse_capped_int",
    "parse_int",
    "parse_money",
    "pct",
    "quality_score",
    "round2",
    "standardize_gender",
    "surrogate_key",
    "year_int",
]
