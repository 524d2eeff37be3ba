"""Longitudinal cohort profile.

A cohort is a group of encounters that share a key (by default facility, age
group and gender; NULL equal to NULL).  Encounters are ordered within a
cohort by discharge year (NULL first), then source file, then line number.

Everything here is built so that one very large cohort never lands whole in
a single task:

* lifetime metrics are grouped aggregates, reduced map-side before the shuffle;
* "most recent as of the row's year" values are reduced to one row per
  (cohort, year) and only that small table is windowed;
* running totals are a two-level prefix sum: rows are cut into buckets of at
  most ``chunk_lines`` lines of successive files, bucket totals are
  prefix-summed per cohort, and each bucket adds its offset to a window over
  its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import code_int, count_where, pct
from caretrail.functions.columns import MONEY_TYPE

# Year sort key for a NULL year: ahead of every real year.
NULL_YEAR_FIRST = -(2**31)
# Year sort key for a NULL year when NULL sorts last.
NULL_YEAR_LAST = 2**31 - 1

# Lines of successive files per running-total bucket.
DEFAULT_CHUNK_LINES = 1 << 20

YEAR = "__year"
YEAR_SORT = "__year_sort"


def with_order_keys(silver: DataFrame) -> DataFrame:
    """Add the integer discharge year and its sort key (NULL first)."""
    year = code_int("Discharge_Year")
    return silver.withColumns(
        {YEAR: year, YEAR_SORT: F.coalesce(year, F.lit(NULL_YEAR_FIRST))}
    )


def null_safe_keys(df: DataFrame, keys: list[str], prefix: str = "__k") -> tuple[DataFrame, list[str]]:
    """Add non-NULL stand-ins for ``keys``: the value with '' for NULL, plus a NULL flag.

    The pair is injective, so joining or partitioning on the stand-ins is the
    same as NULL-safe matching on ``keys``, and both can share one exchange.
    """
    cols = {}
    names = []
    for i, k in enumerate(keys):
        field = df.schema[k].dataType
        filler = F.lit("") if field.typeName() == "string" else F.lit(0).cast(field)
        cols[f"{prefix}{i}_v"] = F.coalesce(F.col(k), filler)
        cols[f"{prefix}{i}_n"] = F.col(k).isNull()
        names += [f"{prefix}{i}_v", f"{prefix}{i}_n"]
    return df.withColumns(cols), names


def _money(c: str) -> Column:
    return F.col(c).cast(MONEY_TYPE)


def _round_money(c: Column) -> Column:
    return F.round(c, 2).cast("double")


def _severity_rank(label: Column) -> Column:
    return (
        F.when(label == "Extreme", 3).when(label == "Major", 2).when(label == "Moderate", 1).otherwise(0)
    )


def _risk_rank(label: Column) -> Column:
    return (
        F.when(label == "Extreme", 4)
        .when(label == "Major", 3)
        .when(label == "Moderate", 2)
        .when(label == "Minor", 1)
        .otherwise(0)
    )


def profile_items() -> list[Column]:
    """The (kind, value, detail) tuples each row contributes to the cohort value sets.

    Diagnosis code, (payer, year), facility id, mortality risk and (kept
    severity label, severity code).
    """
    sev_label = F.col("APR_Severity_of_Illness_Description")
    sev_kept = F.when(sev_label.isin("Extreme", "Major", "Moderate"), sev_label).otherwise(F.lit("Minor"))
    year_last = F.coalesce(code_int("Discharge_Year"), F.lit(NULL_YEAR_LAST)).cast("string")
    sev_code = F.coalesce(code_int("APR_Severity_of_Illness_Code"), F.lit(NULL_YEAR_FIRST)).cast("string")
    return [
        value_item("dx", code_int("CCS_Diagnosis_Code")),
        value_item("payer", F.col("Payment_Typology_1"), year_last),
        value_item("facility", F.col("Facility_Id")),
        value_item("risk", F.col("APR_Risk_of_Mortality")),
        value_item("severity", sev_kept, sev_code),
    ]


def value_item(kind: str, value: Column, detail: Column | None = None) -> Column:
    """One (kind, value as text, detail) struct."""
    return F.struct(
        F.lit(kind).alias("kind"),
        value.cast("string").alias("value"),
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
    )


def cohort_value_sets(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Per cohort, the distinct values behind the distinct counts and the string picks.

    Grouping rows on their (kind, value, detail) tuples is a hash aggregate
    whose output is bounded by the number of distinct values per cohort, not
    by rows, so the string comparisons that follow run on a small table.
    """
    exploded = silver.select(*keys, F.explode(F.array(*profile_items())).alias("__i")).select(
        *keys, "__i.kind", "__i.value", "__i.detail"
    )
    return exploded.groupBy(*keys, "kind", "value", "detail").agg(F.count(F.lit(1)).alias("__n"))


def cohort_picks(value_sets: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct counts and string picks per cohort, from :func:`cohort_value_sets`."""
    kind, value, detail = F.col("kind"), F.col("value"), F.col("detail")
    present = value.isNotNull()
    return value_sets.groupBy(*keys).agg(
        F.count(F.when((kind == "dx") & present, 1)).alias("unique_diagnoses"),
        F.count_distinct(F.when((kind == "payer") & present, value)).alias("unique_payers"),
        F.count(F.when((kind == "facility") & present, 1)).alias("unique_facilities"),
        F.min(F.when((kind == "risk") & present, F.struct((-_risk_rank(value)).alias("r"), value.alias("v")))).alias(
            "__risk"
        ),
        F.max(
            F.when(
                kind == "severity",
                F.struct(detail.cast("int").alias("c"), _severity_rank(value).alias("r"), value.alias("v")),
            )
        ).alias("__sev"),
        F.min(F.when((kind == "payer") & present, F.struct(detail.cast("int").alias("y"), value.alias("v")))).alias(
            "__first_payer"
        ),
    )


def measure_sum_aggs() -> list[Column]:
    """Additive per-group sums and counts behind the cohort measures (fixed-width buffers)."""
    disp = F.col("Patient_Disposition")
    return [
        F.count(F.lit(1)).alias("__rows"),
        F.sum(_money("Total_Charges")).alias("__sum_chg"),
        F.sum(_money("Total_Costs")).alias("__sum_cost"),
        F.count("Total_Charges").alias("__n_chg"),
        F.count("Total_Costs").alias("__n_cost"),
        F.sum(F.col("Length_of_Stay").cast("bigint")).alias("__sum_stay"),
        F.count("Length_of_Stay").alias("__n_stay"),
        count_where(F.col("Type_of_Admission") == schema.EMERGENCY_ADMISSION).alias("__emergency"),
        count_where(F.col("Emergency_Department_Indicator") == schema.ED_YES).alias("__ed"),
        count_where(disp == schema.HOME_DISPOSITION).alias("__home"),
        count_where(disp.contains(schema.SNF_MARKER)).alias("__snf"),
        count_where(disp.contains(schema.HOSPITAL_MARKER)).alias("__hospital"),
        count_where(disp == schema.EXPIRED_DISPOSITION).alias("__expired"),
    ]


MEASURE_SUMS = [
    "__rows",
    "__sum_chg",
    "__sum_cost",
    "__n_chg",
    "__n_cost",
    "__sum_stay",
    "__n_stay",
    "__emergency",
    "__ed",
    "__home",
    "__snf",
    "__hospital",
    "__expired",
]


def roll_up_measures(partial: DataFrame, keys: list[str]) -> DataFrame:
    """Add up partial measure sums (per bucket, per batch) to one row per cohort."""
    return partial.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in MEASURE_SUMS])


def finish_profile(measures: DataFrame, picks: DataFrame, keys: list[str]) -> DataFrame:
    """Final cohort columns from rolled-up measure sums and the per-cohort picks."""
    from caretrail.operators.joins import join_null_safe

    agg = join_null_safe(measures, picks, keys, "left")
    both = F.col("__sum_chg").isNotNull() & F.col("__sum_cost").isNotNull()

    def mean(total: str, n: str) -> Column:
        return F.try_divide(F.col(total).cast("decimal(38,4)"), F.col(n).cast("decimal(38,0)"))

    return agg.select(
        *keys,
        F.col("__rows").alias("encounters"),
        F.coalesce(_round_money(F.col("__sum_chg")), F.lit(0.0)).alias("lifetime_total_charges"),
        F.coalesce(_round_money(F.col("__sum_cost")), F.lit(0.0)).alias("lifetime_total_costs"),
        F.when(both, _round_money(F.col("__sum_chg") - F.col("__sum_cost"))).otherwise(F.lit(0.0)).alias(
            "lifetime_gross_margin"
        ),
        F.coalesce(_round_money(mean("__sum_chg", "__n_chg")), F.lit(0.0)).alias("avg_charge_per_encounter"),
        F.coalesce(_round_money(mean("__sum_cost", "__n_cost")), F.lit(0.0)).alias("avg_cost_per_encounter"),
        F.coalesce(_round_money(mean("__sum_stay", "__n_stay")), F.lit(0.0)).alias("avg_length_of_stay"),
        F.coalesce(F.col("unique_diagnoses"), F.lit(0)).alias("unique_diagnoses"),
        F.coalesce(F.col("unique_payers"), F.lit(0)).alias("unique_payers"),
        F.coalesce(F.col("unique_facilities"), F.lit(0)).alias("unique_facilities"),
        F.col("__emergency").alias("emergency_count"),
        F.col("__ed").alias("ed_visit_count"),
        F.col("__home").alias("home_count"),
        F.col("__snf").alias("snf_count"),
        F.col("__hospital").alias("hospital_count"),
        pct(F.col("__home"), F.col("__rows")).alias("home_rate"),
        F.when(F.col("__expired") > 0, F.lit("Yes")).otherwise(F.lit("No")).alias("ever_expired"),
        F.coalesce(F.col("__risk.v"), F.lit("Unknown")).alias("highest_mortality_risk"),
        F.col("__sev.v").alias("highest_severity"),
        F.coalesce(F.col("__first_payer.v"), F.lit("Unknown")).alias("first_payer"),
        F.col("__sum_stay").alias("__lifetime_stay"),
    )


def cohort_profile(silver: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Lifetime metrics per cohort, one row per key value (NULL a value of its own).

    Money and stay ignore NULLs and round half-up to two places (0 when no
    value exists); the margin is 0 unless both sums exist.  Counts match
    labels exactly: emergency admissions, ED indicator ``Y``, ``Home or Self
    Care``, dispositions containing ``Skilled Nursing`` or ``Hospital``.
    ``highest_mortality_risk`` is the worst non-NULL risk (Extreme > Major >
    Moderate > Minor > other, the smallest other text winning), else
    ``Unknown``; ``highest_severity`` is the kept label (Extreme, Major or
    Moderate, else Minor) of a row with the highest severity code, the worst
    label winning ties; ``first_payer`` is the smallest primary payer of the
    earliest year (NULL year last), ``Unknown`` with none.

    Two hash aggregates over the rows (additive measures; distinct value
    sets) meet in one join of per-cohort tables.
    """
    keys = keys or schema.COHORT_KEY
    measures = silver.groupBy(*keys).agg(*measure_sum_aggs())
    picks = cohort_picks(cohort_value_sets(silver, keys), keys)
    return finish_profile(measures, picks, keys)


COHORT_PROFILE_COLUMNS = [
    "encounters",
    "lifetime_total_charges",
    "lifetime_total_costs",
    "lifetime_gross_margin",
    "avg_charge_per_encounter",
    "avg_cost_per_encounter",
    "avg_length_of_stay",
    "unique_diagnoses",
    "unique_payers",
    "emergency_count",
    "ed_visit_count",
    "home_count",
    "snf_count",
    "hospital_count",
    "home_rate",
    "ever_expired",
    "highest_mortality_risk",
]


def modal_payer(silver: DataFrame, keys: list[str] | None = None, payer: str = "Payment_Typology_1") -> DataFrame:
    """Per cohort, the most common non-NULL payer (ties: smallest text) and its share of rows.

    Counted as two grouped aggregates, (cohort, payer) then cohort, so no
    cohort is gathered in one task.  Cohorts with no payer read ``Unknown``
    with a share of 0.
    """
    keys = keys or schema.COHORT_KEY
    per_payer = (
        silver.filter(F.col(payer).isNotNull())
        .groupBy(*keys, payer)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    best = per_payer.groupBy(*keys).agg(F.min(F.struct((-F.col("__n")).alias("n"), F.col(payer).alias("v"))).alias("__b"))
    totals = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    from caretrail.operators.joins import join_null_safe

    out = join_null_safe(totals, best, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("__b.v"), F.lit("Unknown")).alias("modal_payer"),
        F.coalesce(pct(-F.col("__b.n"), F.col("__rows")), F.lit(0.0)).alias("modal_share"),
    )


def most_recent_sources() -> dict[str, Column]:
    """Columns whose last non-NULL value as of a row's year the gold profile carries."""
    return {
        "most_recent_diagnosis_code": code_int("CCS_Diagnosis_Code"),
        "most_recent_diagnosis": F.col("CCS_Diagnosis_Description"),
        "most_recent_procedure_code": code_int("CCS_Procedure_Code"),
        "most_recent_procedure": F.col("CCS_Procedure_Description"),
        "most_recent_drg_code": code_int("APR_DRG_Code"),
        "most_recent_drg_description": F.col("APR_DRG_Description"),
        "most_recent_facility_id": F.col("Facility_Id"),
        "most_recent_facility_name": F.col("Facility_Name"),
        "most_recent_disposition": F.col("Patient_Disposition"),
    }


def order_codes(rows: DataFrame) -> DataFrame:
    """Add ``__order``: one number that sorts rows by (source file, line number).

    Files are ranked by path on a table with one row per file, broadcast once
    a count (a scan of the file column only) proves it small; the code is
    ``file rank * 2^32 + line``.
    """
    from caretrail.operators.joins import broadcast_if_small

    files = rows.select(schema.SOURCE_FILE).distinct()
    ranked = files.withColumn("__file_rank", F.row_number().over(Window.orderBy(schema.SOURCE_FILE)).cast("bigint"))
    coded = rows.join(broadcast_if_small(ranked), schema.SOURCE_FILE, "inner")
    return coded.withColumn("__order", F.shiftleft(F.col("__file_rank"), 32) + F.col(schema.LINE_NUMBER)).drop(
        "__file_rank"
    )


def as_of_latest(
    rows: DataFrame, keys: list[str], sources: dict[str, Column] | None = None, whole_life: bool = False
) -> DataFrame:
    """:func:`latest_by_year` for rows that carry the order keys of :func:`with_order_keys` only."""
    return latest_by_year(order_codes(rows), keys, sources, whole_life)


def latest_by_year(
    rows: DataFrame,
    keys: list[str],
    sources: dict[str, Column] | None = None,
    whole_life: bool = False,
    code_texts: bool = True,
) -> DataFrame:
    """Per (cohort, year), the last non-NULL value of each source among rows up to that year.

    ``rows`` carries the order keys of :func:`with_order_keys` and
    :func:`order_codes`.  All rows of the same year see each other and no
    later year; a NULL year sorts first and sees only NULL-year rows.  With
    ``whole_life`` every year sees the cohort's latest value overall instead.

    Rows are reduced to one per (cohort, year) before the shuffle, and the
    carry across years is a window over that reduced table.  ``code_texts``
    has texts travel as numbers, which keeps the reduction a hash aggregate
    and takes a scan for each source.
    """
    from caretrail.operators.coding import code_columns, decode_columns

    sources = sources or most_recent_sources()
    places = {name: F.when(expr.isNotNull(), F.col("__order")).alias(f"__at_{name}") for name, expr in sources.items()}
    found = rows.select(*keys, YEAR_SORT, *[expr.alias(name) for name, expr in sources.items()], *places.values())
    held, codes = {name: name for name in sources}, {}
    if code_texts:
        texts = [name for name in sources if found.schema[name].dataType.typeName() == "string"]
        found, codes = code_columns(found, [[name] for name in texts])
        held |= {values.columns[0]: code for code, values in codes.items()}
    latest = [F.max_by(column, f"__at_{name}").alias(column) for name, column in held.items()]
    per_year = found.groupBy(*keys, YEAR_SORT).agg(*latest)
    upto = Window.unboundedFollowing if whole_life else Window.currentRow
    w = Window.partitionBy(*keys).orderBy(YEAR_SORT).rowsBetween(Window.unboundedPreceding, upto)
    carried = [F.last(column, ignorenulls=True).over(w).alias(column) for column in held.values()]
    return decode_columns(per_year.select(*keys, YEAR_SORT, *carried), codes).select(*keys, YEAR_SORT, *sources)


def with_places(rows: DataFrame) -> DataFrame:
    """Add ``__place``, the row's line number in all files put one after the other by path."""
    from caretrail.operators.joins import broadcast_if_small

    files = rows.groupBy(schema.SOURCE_FILE).agg(F.max(schema.LINE_NUMBER).alias("__lines"))
    earlier = Window.orderBy(schema.SOURCE_FILE).rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(schema.SOURCE_FILE, F.coalesce(F.sum("__lines").over(earlier), F.lit(0)).alias("__start"))
    placed = rows.join(broadcast_if_small(starts), schema.SOURCE_FILE, "inner")
    return placed.withColumn("__place", F.col("__start") + F.col(schema.LINE_NUMBER)).drop("__start")


def bucket_totals(
    rows: DataFrame,
    keys: list[str],
    measures: dict[str, Column],
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    extra_aggs: list[Column] | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Cut rows into running-total buckets and total each bucket.

    A bucket is (cohort, year, chunk), in encounter order; a chunk is
    ``chunk_lines`` lines of all files put one after the other, so small files
    share one.  Returns the staged rows, the bucket table (counts, measure sums
    and any ``extra_aggs``, with the raw keys) and the names of the NULL-safe
    key stand-ins.
    """
    placed = with_places(rows)
    staged = placed.withColumn("__chunk", F.floor(F.col("__place") / F.lit(chunk_lines)).cast("bigint"))
    for name, expr in measures.items():
        staged = staged.withColumn(f"__m_{name}", expr)
    staged, nk = null_safe_keys(staged, keys)
    bucket = nk + [YEAR_SORT, "__chunk"]
    sums = [F.sum(f"__m_{name}").alias(f"__b_{name}") for name in measures]
    # The raw keys are determined by their stand-ins; grouping on both keeps them without
    # a string-valued aggregate (which would turn the hash aggregate into a sort).
    buckets = staged.groupBy(*bucket, *keys).agg(F.count(F.lit(1)).alias("__b_n"), *sums, *(extra_aggs or []))
    return staged, buckets, nk


def apply_bucket_offsets(
    staged: DataFrame,
    buckets: DataFrame,
    nk: list[str],
    keys: list[str],
    measures: list[str],
    extra_bucket_columns: DataFrame | None = None,
) -> DataFrame:
    """Number and sum the rows within their bucket, then add the totals of the cohort's earlier buckets.

    The window runs before the join, so rows are sorted once and without the
    extra columns, which are attached to the buckets.
    """
    bucket = nk + [YEAR_SORT, "__chunk"]
    before = Window.partitionBy(*nk).orderBy(YEAR_SORT, "__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        *bucket,
        F.coalesce(F.sum("__b_n").over(before), F.lit(0)).alias("__o_n"),
        *[F.sum(f"__b_{name}").over(before).alias(f"__o_{name}") for name in measures],
    )
    if extra_bucket_columns is not None:
        extra, enk = null_safe_keys(extra_bucket_columns, keys)
        extra = extra.drop(*keys)
        for a, b in zip(enk, nk):
            extra = extra.withColumnRenamed(a, b)
        on = nk + ([YEAR_SORT] if YEAR_SORT in extra.columns else [])
        offsets = offsets.join(extra, on, "left")

    within = Window.partitionBy(*bucket).orderBy("__place")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = staged.select(
        "*", F.row_number().over(within).alias("__m_n"), *[F.sum(f"__m_{name}").over(running).alias(f"__r_{name}") for name in measures]
    )
    joined = numbered.join(offsets, bucket, "inner")
    out = joined.withColumn("encounter_sequence_number", (F.col("__o_n") + F.col("__m_n")).cast("int"))
    for name in measures:
        out = out.withColumn(name, F.coalesce(F.col(f"__o_{name}"), F.lit(0)) + F.coalesce(F.col(f"__r_{name}"), F.lit(0)))
    drop = [c for c in out.columns if c.startswith(("__b_", "__o_", "__m_", "__r_"))]
    return out.drop(*drop, *nk, "__chunk", "__place")


def running_totals(
    rows: DataFrame,
    keys: list[str],
    measures: dict[str, Column],
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    extra_bucket_columns: DataFrame | None = None,
) -> DataFrame:
    """Sequence number and running sums per cohort, as a two-level prefix sum.

    ``rows`` carries the order keys of :func:`with_order_keys`.  ``measures``
    maps output names to the column summed (NULLs ignored, 0 when none).
    Returns ``rows`` with ``encounter_sequence_number`` and one column per
    measure.  ``extra_bucket_columns``, keyed by the cohort keys (and
    ``YEAR_SORT`` when it has that column), is attached to each bucket
    before the single join back to the rows, so per-cohort and per-year
    values ride along without another shuffle of the rows.
    """
    staged, buckets, nk = bucket_totals(rows, keys, measures, chunk_lines)
    return apply_bucket_offsets(staged, buckets, nk, keys, list(measures), extra_bucket_columns)
