"""Queries that data engineers look at after a load: raw values, lost values, file lineage, samples and history.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import code_int, surrogate_key
from caretrail.functions.columns import MONEY_TYPE, parse_int, parse_money
from caretrail.operators.incremental import affected_keys, semi_join_keys
from caretrail.operators.joins import broadcast_if_small, join_null_safe
from caretrail.operators.profile import YEAR_SORT, with_order_keys
from caretrail.plans import base
from caretrail.sources.sinks import cut_lineage
from caretrail.sources.tables import read_table

RAW_FIELDS = [schema.snake_name(h) for h in schema.DISCHARGE_HEADERS]
_BLANK = " \t"


def _by_value(rows: DataFrame, fields: list[str], *within: str) -> DataFrame:
    """How many rows have each value of each field (``within`` other columns): one scan, reduced before the shuffle."""
    values = F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).cast("string").alias("value")) for f in fields])
    return rows.select(*within, F.explode(values).alias("v")).groupBy(*within, "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))


def column_profile(rows: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field: missing, blank and padded values, exact distinct values, lengths, the commonest value.

    Values are exact text.  Everything is taken from the distinct values and
    their counts.  A field without values has NULL lengths and commonest value;
    a table without rows still gives a row per field.
    """
    spark = rows.sparkSession
    every_field = spark.range(1).select(F.explode(F.array(*map(F.lit, fields))).alias("column_name"))
    counted = _by_value(rows, fields).unionByName(
        every_field.select("column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    )
    value, n = F.col("value"), F.col("n")
    bare = F.btrim(value, F.lit(_BLANK))
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value.alias("value"))))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).alias
    return counted.groupBy("column_name").agg(
        F.sum(n).alias("total_rows"),
        total(value.isNull())("null_rows"),
        total(bare == "")("blank_rows"),
        total((bare != "") & (bare != value))("padded_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.char_length(value)).alias("max_length"),
        top.alias("_top"),
    ).withColumns({"top_value": F.col("_top.value"), "top_rows": F.coalesce(-F.col("_top.n"), F.lit(0))}).drop("_top")


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of all 35 raw discharge columns before any cleaning."""
    return column_profile(read_table(spark, data_dir, "discharge_rows"), RAW_FIELDS)


# Coded columns whose values are the same from day to day.
CODED_FIELDS = [
    "facility_id", "ccs_diagnosis_code", "apr_drg_code", "age_group", "gender", "race", "ethnicity", "type_of_admission",
    "patient_disposition", "apr_severity_of_illness_code", "apr_risk_of_mortality", "payment_typology_1",
    "emergency_department_indicator",
]


def value_drift(rows: DataFrame, fields: list[str], day: Column) -> DataFrame:
    """Per day but the first and field: how far its values differ from those of all earlier days.

    ``drift`` is the share of the day's rows that would have to change their
    value to match the earlier shares: 0 for equal shares, 1 if no value is
    common.  It is summed over the day's own values, those above their earlier
    share, so no day is compared with values that it lacks.  Values are exact
    text, and NULL is a value of its own.
    """
    counted = _by_value(rows.withColumn("__day", day), fields, "__day")

    def before(n: str, *keys: str) -> Column:
        days_before = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(n).over(days_before), F.lit(0))

    days = counted.groupBy("column_name", "__day").agg(F.sum("n").alias("batch_rows"))
    days = days.withColumn("earlier_rows", before("batch_rows", "column_name")).filter("earlier_rows > 0")
    values = counted.withColumn("__earlier", before("n", "column_name", "value")).join(days, ["column_name", "__day"])
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    above = F.greatest(whole("n") * whole("earlier_rows") - whole("__earlier") * whole("batch_rows"), F.lit(0))
    new = F.col("value").isNotNull() & (F.col("__earlier") == 0)
    return values.groupBy(F.col("__day").alias("batch_date"), "column_name", "batch_rows", "earlier_rows").agg(
        F.count_if(new).alias("new_values"),
        F.coalesce(F.sum(F.when(new, F.col("n"))), F.lit(0)).alias("new_value_rows"),
        F.sum(above).cast("double").alias("__above"),
    ).withColumn("drift", F.col("__above") / (whole("batch_rows") * whole("earlier_rows")).cast("double")).drop("__above")


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each landing day's coded values differ from everything landed before."""
    return value_drift(read_table(spark, data_dir, "discharge_rows"), CODED_FIELDS, F.to_date("file_modified_at"))


def typed_fields() -> dict[str, Column]:
    """The raw columns that cleaning or gold gives a type, as they are typed."""
    codes = [
        "discharge_year", "operating_certificate_number", "ccs_diagnosis_code", "ccs_procedure_code", "apr_drg_code",
        "apr_mdc_code", "apr_severity_of_illness_code", "birth_weight",
    ]
    money = {c: parse_money(c) for c in ("total_charges", "total_costs")}
    return money | {"length_of_stay": parse_int("length_of_stay")} | {c: code_int(c) for c in codes}


def lost_values(rows: DataFrame, typed: dict[str, Column]) -> DataFrame:
    """Raw values that become NULL when typed: per column and text, its records and the first file with it."""
    lost = [
        F.when(F.col(c).isNotNull() & expression.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, expression in typed.items()
    ]
    found = rows.select(schema.SOURCE_FILE, F.explode(F.array_compact(F.array(*lost))).alias("v"))
    # Counted by file first, so that the text minimum runs over few rows.
    per_file = found.groupBy("v.column_name", "v.raw_value", schema.SOURCE_FILE).agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("column_name", "raw_value").agg(F.sum("n").alias("records"), F.min(schema.SOURCE_FILE).alias("first_file"))


def values_lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts, stays and codes of the landed records that typing turns into NULL."""
    return lost_values(read_table(spark, data_dir, "discharge_rows"), typed_fields())


def trace_files(listing: DataFrame, records: DataFrame, silver: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per discharge file, listed or loaded: its records, those that silver keeps, repeats, and facilities not found."""
    known = broadcast_if_small(facilities.select(F.col("Facility_Id").alias("__known")).filter("__known IS NOT NULL"))
    landed = records.select(schema.SOURCE_FILE, "Facility_Id").join(known, F.col("Facility_Id") == F.col("__known"), "left")
    none = F.lit(0).cast("long")
    parts = [
        listing.filter("feed = 'discharges'").select(schema.SOURCE_FILE, "landed_at", none.alias("bronze"), none.alias("silver"), none.alias("unmatched")),
        landed.groupBy(schema.SOURCE_FILE).agg(F.count(F.lit(1)).alias("bronze"), F.count_if(F.col("__known").isNull()).alias("unmatched"))
        .select(schema.SOURCE_FILE, F.lit(None).cast("timestamp").alias("landed_at"), "bronze", none.alias("silver"), "unmatched"),
        silver.groupBy(schema.SOURCE_FILE).agg(F.count(F.lit(1)).alias("silver"))
        .select(schema.SOURCE_FILE, F.lit(None).cast("timestamp").alias("landed_at"), none.alias("bronze"), "silver", none.alias("unmatched")),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.groupBy(schema.SOURCE_FILE).agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("bronze").alias("bronze_rows"),
        F.sum("silver").alias("silver_rows"),
        (F.sum("bronze") - F.sum("silver")).alias("repeated_rows"),
        F.sum("unmatched").alias("unmatched_rows"),
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every discharge file traced through the layers; a record repeated across files belongs to the first."""
    return trace_files(
        base.landed_files(spark, data_dir), base.records(spark, data_dir), base.silver(spark, data_dir),
        base.facility_dimension(spark, data_dir),
    )


def sample_gold(silver: DataFrame, n: int = 5) -> DataFrame:
    """``n`` gold rows with their facility enrichment, computed from the history of their cohorts alone."""
    keys = schema.COHORT_KEY
    picked = F.broadcast(cut_lineage(with_order_keys(silver.limit(n))))  # ``n`` rows
    place = [YEAR_SORT, schema.SOURCE_FILE, schema.LINE_NUMBER]
    history = semi_join_keys(with_order_keys(silver), F.broadcast(affected_keys(picked, keys)), keys)
    ends = picked.select(*keys, F.struct(*place).alias("__end"))
    reached = join_null_safe(history.select(*keys, "Total_Charges", F.struct(*place).alias("__at")), ends, keys, "inner")
    counted = reached.groupBy(*keys, "__end").agg(
        F.count_if(F.col("__at") <= F.col("__end")).cast("int").alias("encounter_sequence_number"),
        F.coalesce(F.round(F.sum(F.col("Total_Charges").cast(MONEY_TYPE)), 2).cast("double"), F.lit(0.0)).alias("lifetime_total_charges"),
    )
    ended = counted.select(F.col(f"__end.{schema.SOURCE_FILE}"), F.col(f"__end.{schema.LINE_NUMBER}"), "encounter_sequence_number", "lifetime_total_charges")
    return picked.join(ended, [schema.SOURCE_FILE, schema.LINE_NUMBER]).select(
        schema.SOURCE_FILE, schema.LINE_NUMBER,
        surrogate_key(schema.PATIENT_FIELDS).alias("patient_surrogate_id"),
        "encounter_sequence_number",
        F.col("Facility_Name").alias("facility_name"),
        F.col("facility_Facility_Name").alias("facility_name_enriched"),
        "lifetime_total_charges",
    )


def gold_sample_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few gold rows to look over after a load."""
    return sample_gold(base.silver(spark, data_dir), n)


def number_loads(runs: DataFrame, table_name: str | None = None, n: int | None = None) -> DataFrame:
    """The successful loads of each table by time: ``version`` from 0, ``recency`` from 1 for the newest.

    Loads are numbered within their day and counted from the days before, so
    a table with most of the log is spread over its days.
    """
    loads = runs.filter("status = 'SUCCESS'")
    if table_name is not None:
        loads = loads.filter(F.col("table_name") == table_name)
    loads = loads.withColumn("__day", F.to_date("logged_at"))
    table = Window.partitionBy("table_name")
    days = loads.groupBy("table_name", "__day").agg(F.count(F.lit(1)).alias("__n"))
    days = days.select(
        "table_name", "__day", (F.sum("__n").over(table.orderBy("__day")) - F.col("__n")).alias("__before"),
        F.sum("__n").over(table).alias("__loads"),
    )
    within = F.row_number().over(Window.partitionBy("table_name", "__day").orderBy("logged_at", "run_id"))
    numbered = loads.withColumn("__within", within).join(days, ["table_name", "__day"])
    version = F.col("__before") + F.col("__within") - 1
    history = numbered.select(
        "table_name", version.alias("version"), (F.col("__loads") - version).alias("recency"), F.col("logged_at").alias("loaded_at"),
        "operation", "batch_id", F.trim(F.col("metrics")["rows_written"]).try_cast("long").alias("rows_written"),
    )
    return history if n is None else history.filter(F.col("recency") <= n)


def load_history(spark: SparkSession, data_dir: str, table_name: str | None = None, n: int | None = None) -> DataFrame:
    """The load history of every table (or one) from the appended run log."""
    return number_loads(read_table(spark, data_dir, "load_runs"), table_name, n)
