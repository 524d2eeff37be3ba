"""Scalar rules on hand-built values, including the odd ones the landing files carry."""

from __future__ import annotations

from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import parse_capped_int, parse_int, parse_money, standardize_gender, surrogate_key


def test_clean_column_name():
    assert schema.clean_column_name("Age Group") == "Age_Group"
    assert schema.clean_column_name("Cost (USD)") == "Cost_USD"
    assert schema.clean_column_name("Zip Code - 3 digits", renames={}) == "Zip_Code_-_3_digits"
    assert schema.clean_column_name("Zip Code - 3 digits") == "Zip_Code_3_digits"
    assert schema.snake_name("Zip Code - 3 digits") == "zip_code_3_digits"


def test_parse_money(spark):
    values = ["$12,345.67", "-$5.00", "(12.50)", "1e3", "N/A", "1.2.3", "", " $1,050.00 ", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_money("s")).collect()]
    assert got == [12345.67, -5.0, 12.5, 13.0, None, None, None, 1050.0, None]


def test_parse_stay(spark):
    values = [" 7 ", "3.5", "120 +", "12", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(parse_int("s")).collect()] == [7, None, None, 12, None]
    assert [r[0] for r in df.select(parse_capped_int("s")).collect()] == [7, None, 120, 12, None]


def test_standardize_gender(spark):
    values = [" m ", "f", "male", "U", None, "\tF", "Female"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(standardize_gender("s")).collect()]
    assert got == ["Male", "Female", "male", "U", None, "\tF", "Female"]


def test_surrogate_key_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b"), (None, None, None)], "x string, y string, z string")
    assert [r[0] for r in df.select(surrogate_key(["x", "y", "z"])).collect()] == ["a_b", ""]


def test_code_nan_is_null(spark):
    df = spark.createDataFrame([("NaN",), ("42",)], "s string")
    assert [r[0] for r in df.select(F.col("s").try_cast("int")).collect()] == [None, 42]


def test_scan_since_watermark(spark):
    import datetime as dt

    from caretrail.sources.tables import scan_since_watermark

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 2, 1),)], "t timestamp")
    assert scan_since_watermark(df, "t", dt.datetime(2024, 1, 1)).count() == 1
    assert scan_since_watermark(df, "t", None).count() == 2
    assert scan_since_watermark(df, "missing", dt.datetime(2030, 1, 1)).count() == 2
