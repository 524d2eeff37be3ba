"""CSV landing files: header-aware reads, rescue of unexpected columns, the file stream.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from caretrail import schema
from caretrail.sources.files import read_by_header, scan_csv_raw

STANDARD = ",".join(schema.DISCHARGE_HEADERS)


def _write(root: str, rel: str, header: list[str], rows: list[list[str]], landed: dt.datetime) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")
    ts = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def _record(facility: str, gender: str, charges: str) -> dict[str, str]:
    rec = {h: "" for h in schema.DISCHARGE_HEADERS}
    rec.update({"Facility Id": facility, "Gender": gender, "Total Charges": charges, "Discharge Year": "2024"})
    return rec


def _landing(spark, root: str):
    std = schema.DISCHARGE_HEADERS
    swapped = list(std)
    i, j = swapped.index("Zip Code - 3 digits"), swapped.index("Birth Weight")
    swapped[i], swapped[j] = swapped[j], swapped[i]
    extra = std + ["Record Note"]
    files = [
        ("landing/discharges/2024/01/02/a.csv", std, [_record("1", "M", "$10.00"), _record("2", "F", "5")],
         dt.datetime(2024, 1, 2, 1, 0, 0)),
        ("landing/discharges/2024/01/03/b.csv", swapped, [dict(_record("3", " f ", "7.5"), **{"Birth Weight": "2500"})],
         dt.datetime(2024, 1, 3, 1, 0, 0)),
        ("landing/discharges/2024/01/04/c.csv", extra, [dict(_record("4", "U", "1"), **{"Record Note": ""})],
         dt.datetime(2024, 1, 4, 1, 0, 0)),
    ]
    listing = []
    for rel, header, recs, landed in files:
        _write(root, rel, header, [[r.get(h, "") for h in header] for r in recs], landed)
        listing.append((rel, "discharges", landed, ",".join(header)))
    return spark.createDataFrame(listing, "source_file string, feed string, landed_at timestamp, header_line string")


def test_values_stay_under_their_names_and_extras_are_rescued(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    listing = _landing(spark, root)
    rows = read_by_header(spark, root, listing, schema.DISCHARGE_HEADERS, rescue=True)
    got = {r["Facility_Id"]: r for r in rows.collect()}
    assert set(got) == {"1", "2", "3", "4"}
    assert got["3"]["Birth_Weight"] == "2500" and got["3"]["Zip_Code_3_digits"] is None
    assert got["3"]["Gender"] == " f "
    assert got["4"]["_rescued_data"] == '{"Record Note":null}'
    assert got["1"]["_rescued_data"] is None
    assert (got["1"]["source_file"], got["1"]["line_number"]) == ("landing/discharges/2024/01/02/a.csv", 1)
    assert got["2"]["line_number"] == 2
    assert got["1"]["landed_at"] == dt.datetime(2024, 1, 2, 1, 0, 0)


def test_quoted_fields(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(root, "q.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b,c\n"line one\nline two","q""r",\n')
    df = scan_csv_raw(spark, [path], ["a", "b", "c"], root)
    row = df.collect()[0]
    assert row["a"] == "line one\nline two" and row["b"] == 'q"r' and row["c"] is None
    assert row["line_number"] == 1 and row["source_file"] == "q.csv"


def test_lines_are_numbered_where_they_are_read(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    sizes = {"a.csv": 7, "b.csv": 1, "c.csv": 12}
    for name, n in sizes.items():
        _write(root, name, ["v"], [[str(k)] for k in range(1, n + 1)], dt.datetime(2024, 1, 2))
    paths = [os.path.join(root, name) for name in sizes]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")  # files span batches
    try:
        rows = scan_csv_raw(spark, paths, ["v"], root)
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
        split = scan_csv_raw(spark, paths, ["v"], root, multi_line=False)
        for got in (rows.collect(), split.collect(), rows.coalesce(1).collect(), rows.filter("v > 1").collect()):
            assert got and all(r["line_number"] == int(r["v"]) for r in got)
        assert {r[0]: r[1] for r in rows.groupBy("source_file").count().collect()} == sizes
    finally:
        spark.conf.set(setting, before)
