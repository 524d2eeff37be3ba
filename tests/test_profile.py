"""The gold profile on hand-computed rows, and running totals against a brute-force window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.operators.coding import code_columns, decode_columns
from caretrail.operators.profile import latest_by_year, order_codes, running_totals, with_order_keys
from caretrail.operators.quality import check_duplicates
from caretrail.plans import base
from caretrail.plans.silver import dedup_records

RUN_TS = dt.datetime(2025, 1, 2, 3, 4, 5)


def _silver(spark, rows):
    """Silver-shaped rows; every field not given is NULL.  The values are made up for the test."""
    cols = schema.DISCHARGE_FIELDS + schema.ENRICHED_FACILITY_COLUMNS + ["source_file", "line_number"]
    types = {"Total_Charges": "double", "Total_Costs": "double", "Length_of_Stay": "int",
             "facility_Total_Beds": "int", "line_number": "bigint"}
    ddl = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in cols)
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ddl)


def _hand_rows():
    base = {"Age_Group": "30 to 49", "Gender": "Female", "Race": "White", "Ethnicity": "Not Span/Hispanic",
            "Zip_Code_3_digits": "104"}
    return [
        dict(base, Facility_Id="1", Discharge_Year="2014", Length_of_Stay=2, Total_Charges=100.0, Total_Costs=60.0,
             CCS_Diagnosis_Description="A", APR_Severity_of_Illness_Code="1",
             APR_Severity_of_Illness_Description="Minor", APR_Risk_of_Mortality="Minor",
             Payment_Typology_1="Medicaid", Type_of_Admission="Elective", Patient_Disposition="Home or Self Care",
             source_file="f1", line_number=1),
        dict(base, Facility_Id="1", Discharge_Year="2015", Length_of_Stay=None, Total_Charges=300.0, Total_Costs=200.0,
             CCS_Diagnosis_Description=None, APR_Severity_of_Illness_Code="4",
             APR_Severity_of_Illness_Description="Extreme", APR_Risk_of_Mortality="Major",
             Payment_Typology_1="Medicare", Type_of_Admission="Emergency",
             Patient_Disposition="Skilled Nursing Home", source_file="f1", line_number=2),
        dict(base, Facility_Id="1", Discharge_Year="2016", Length_of_Stay=5, Total_Charges=50.5, Total_Costs=None,
             CCS_Diagnosis_Description="B", APR_Severity_of_Illness_Code="2",
             APR_Severity_of_Illness_Description="Moderate", APR_Risk_of_Mortality=None,
             Payment_Typology_1="Medicare", Type_of_Admission="Emergency", Patient_Disposition="Expired",
             source_file="f1", line_number=3),
        dict(base, Facility_Id="2", Discharge_Year="2016", Length_of_Stay=1, Total_Charges=None, Total_Costs=None,
             CCS_Diagnosis_Description="A", APR_Severity_of_Illness_Code=None,
             APR_Severity_of_Illness_Description=None, APR_Risk_of_Mortality=None, Payment_Typology_1=None,
             Type_of_Admission="Urgent", Patient_Disposition="Short-term Hospital", source_file="f1", line_number=4),
    ]


def test_running_totals_match_single_window(spark, sf0001):
    """The two-level prefix sum equals one window over each whole cohort, with tiny buckets."""
    from caretrail.plans import base

    silver = with_order_keys(base.silver(spark, sf0001))
    keys = schema.COHORT_KEY
    measures = {"cum_stay": F.col("Length_of_Stay").cast("bigint"), "cum_chg": F.col("Total_Charges").cast("decimal(18,4)")}
    got = running_totals(silver, keys, measures, chunk_lines=3).select(
        "source_file", "line_number", "encounter_sequence_number", "cum_stay", "cum_chg"
    )
    w = Window.partitionBy(*keys).orderBy("__year_sort", "source_file", "line_number")
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = silver.select(
        "source_file",
        "line_number",
        F.row_number().over(w).alias("encounter_sequence_number"),
        F.coalesce(F.sum(measures["cum_stay"]).over(frame), F.lit(0)).alias("cum_stay"),
        F.coalesce(F.sum(measures["cum_chg"]).over(frame), F.lit(0)).alias("cum_chg"),
    )
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_as_of_carries_values_over_years_with_only_nulls(spark):
    """A year whose rows all lack the value still sees the latest earlier value."""
    from caretrail.operators.profile import as_of_latest

    rows = _hand_rows()
    silver = with_order_keys(_silver(spark, rows))
    got = as_of_latest(silver, schema.COHORT_KEY, {"dx": F.col("CCS_Diagnosis_Description")})
    by_year = {(r["Facility_Id"], r["__year_sort"]): r["dx"] for r in got.collect()}
    assert by_year == {("1", 2014): "A", ("1", 2015): "A", ("1", 2016): "B", ("2", 2016): "A"}


def test_latest_values_take_no_row_for_each_value(spark):
    """Texts, coded or not, and numbers come out as they are, from one row for each cohort and year."""
    silver = order_codes(with_order_keys(_silver(spark, _hand_rows())))
    sources = {"dx": F.col("CCS_Diagnosis_Description"), "stay": F.col("Length_of_Stay")}
    for coded in (True, False):
        got = latest_by_year(silver, ["Facility_Id"], sources, code_texts=coded)
        assert sorted(map(tuple, got.collect())) == [("1", 2014, "A", 2), ("1", 2015, "A", 2), ("1", 2016, "B", 5), ("2", 2016, "A", 1)]
        assert "Generate" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_codes_keep_every_value_and_leave_columns_with_many_alone(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, None, None), (4, "a", None)], "id int, x string, y string")
    coded, codes = code_columns(rows, [["x", "y"]])
    assert coded.columns == ["id", "__code0"] and codes["__code0"].count() == 3
    back = decode_columns(coded, codes).select("id", "x", "y")
    assert sorted(back.collect(), key=lambda r: r.id) == rows.collect()


def test_records_that_share_a_hash_are_told_apart_by_their_values(spark):
    """NULLs leave no trace in a hash, so the first two records have the same; the last repeats the first."""
    at = dt.datetime(2025, 1, 1)
    rows = [("b", 1, at, "x", None), ("b", 2, at, None, "x"), ("a", 7, at, "y", "y"), ("a", 9, at, "x", None)]
    records = spark.createDataFrame(rows, "source_file string, line_number long, landed_at timestamp, p string, q string")
    got = dedup_records(records, ["p", "q"]).select("p", "q", "source_file", "line_number").collect()
    assert sorted(map(tuple, got), key=str) == [("x", None, "a", 9), ("y", "y", "a", 7), (None, "x", "b", 2)]
    check = check_duplicates(records, ["p", "q"], 0.0).first()
    assert (check.violations, check.total) == (1, 4)
