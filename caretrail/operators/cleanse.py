"""Silver cleansing: type the discharge fields and standardise their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import parse_capped_int, parse_int, parse_money, standardize_gender


def clean_column_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename every column with :func:`caretrail.schema.clean_column_name`, in one projection."""
    return df.toDF(*[schema.clean_column_name(c, renames) for c in df.columns])


def trim_strings(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Trim leading and trailing ASCII spaces of every string column not excluded."""
    exclude = set(exclude or [])
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "string" and field.name not in exclude:
            cols.append(F.trim(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def clean_discharges(
    records: DataFrame,
    gender_mapping: dict[str, str] | None = None,
    cap_stay: bool = False,
) -> DataFrame:
    """Type money and stay, standardise gender; every other field stays raw.

    ``Total_Charges`` and ``Total_Costs`` become doubles (see
    :func:`caretrail.functions.parse_money`), ``Length_of_Stay`` an int (``120 +``
    is NULL unless ``cap_stay``) and ``Gender`` is standardised.  Columns that
    are absent are left absent, so partial layouts pass through.
    """
    stay = parse_capped_int if cap_stay else parse_int
    present = set(records.columns)
    typed = {}
    if "Total_Charges" in present:
        typed["Total_Charges"] = parse_money("Total_Charges")
    if "Total_Costs" in present:
        typed["Total_Costs"] = parse_money("Total_Costs")
    if "Length_of_Stay" in present:
        typed["Length_of_Stay"] = stay("Length_of_Stay")
    if "Gender" in present:
        typed["Gender"] = standardize_gender("Gender", gender_mapping)
    return records.withColumns(typed)
