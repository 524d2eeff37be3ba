"""Report queries over gold rows (one per silver encounter, carrying its cohort's values).

Each public function takes ``(spark, data_dir)``; the ``*_of`` functions
take silver rows and options, so the same reports run over a stored silver
table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail import schema
from caretrail.functions import code_int, quality_score, surrogate_key
from caretrail.functions.columns import MONEY_TYPE
from caretrail.operators.bookkeeping import apply_slicers
from caretrail.operators.joins import join_null_safe
from caretrail.operators.profile import (
    YEAR_SORT,
    as_of_latest,
    cohort_profile,
    modal_payer,
    running_totals,
    with_order_keys,
)
from caretrail.operators.reports import (
    WEIGHT,
    by_cohort,
    distribution,
    gold_defaults,
    rows,
    share,
    top_k,
    wmean,
    wsum,
)
from caretrail.plans import base
from caretrail.sources.sinks import materialize


def _money_total(c: str) -> F.Column:
    return F.coalesce(F.round(F.sum(F.col(c).cast(MONEY_TYPE)), 2).cast("double"), F.lit(0.0))


def _score() -> F.Column:
    return quality_score("Facility_Id", "Total_Charges", "Total_Costs", "Length_of_Stay")


# Executive figures -----------------------------------------------------------------


def _executive(grouped: DataFrame) -> DataFrame:
    return grouped.agg(
        rows().cast("bigint").alias("encounters"),
        F.round(wsum("lifetime_total_charges"), 2).cast("double").alias("total_charges"),
        F.round(wsum("lifetime_total_costs"), 2).cast("double").alias("total_costs"),
        F.round(wsum("lifetime_gross_margin"), 2).cast("double").alias("total_margin"),
        wmean("avg_length_of_stay").alias("avg_stay"),
        wmean("home_rate").alias("avg_home_rate"),
        F.round(F.try_divide(F.sum("__score").cast("decimal(38,0)"), rows().cast("decimal(38,0)")), 2)
        .cast("double")
        .alias("avg_quality_score"),
    )


def executive_kpis_of(silver: DataFrame, slicers: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Encounters, summed lifetime money, and mean stay, home rate and quality score.

    ``slicers`` maps a column (``Discharge_Year``, ``Age_Group``, ``Gender``,
    ``Facility_Id``, ``Health_Service_Area``, ``Type_of_Admission``) to the
    values kept; an empty or absent set keeps everything and NULL never
    matches a set.  Cohort values stay those of the whole cohort.
    """
    profile = cohort_profile(silver)
    sliced = apply_slicers(silver, slicers)
    grouped = by_cohort(sliced, {}, {"__score": F.sum(_score())}, profile=profile)
    return _executive(grouped)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all gold rows; a cohort of n rows counts n times."""
    return executive_kpis_of(base.silver(spark, data_dir))


SLICERS = {
    "discharge_year": "Discharge_Year",
    "age_group": "Age_Group",
    "gender": "Gender",
    "facility_id": "Facility_Id",
    "service_area": "Health_Service_Area",
    "admission_type": "Type_of_Admission",
}


def dashboard_slices_of(silver: DataFrame) -> DataFrame:
    """Additive executive measures per combination of the six slicers, NULL a value of its own.

    A slice lies within one cohort, so its rows are counted first and the
    cohort's values are multiplied by their number.
    """
    slices = silver.groupBy(*SLICERS.values()).agg(F.count(F.lit(1)).alias("encounters"), F.sum(_score()).cast("bigint").alias("quality_score_sum"))
    joined = join_null_safe(slices, cohort_profile(silver).drop("encounters"), schema.COHORT_KEY, "left")
    total = lambda c: F.round(F.col(c).cast(MONEY_TYPE) * F.col("encounters"), 2).cast("double")
    return joined.select(
        *[F.col(c).alias(name) for name, c in SLICERS.items()],
        "encounters",
        total("lifetime_total_charges").alias("total_charges"),
        total("lifetime_total_costs").alias("total_costs"),
        total("lifetime_gross_margin").alias("total_margin"),
        total("avg_length_of_stay").alias("stay_sum"),
        total("home_rate").alias("home_rate_sum"),
        "quality_score_sum",
    )


def kpis_of_slices(slices: DataFrame, selections: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Executive figures of any selection, added up from :func:`dashboard_slices_of` without reading gold."""
    chosen = apply_slicers(slices, selections)
    total = lambda c: F.round(F.sum(F.col(c).cast("decimal(24,2)")), 2).cast("double")
    mean = lambda c: F.round(F.try_divide(F.sum(F.col(c).cast("decimal(24,2)")), F.sum("encounters").cast("decimal(20,0)")), 2).cast("double")
    return chosen.agg(
        F.coalesce(F.sum("encounters"), F.lit(0)).alias("encounters"),
        *[total(c).alias(c) for c in ("total_charges", "total_costs", "total_margin")],
        mean("stay_sum").alias("avg_stay"), mean("home_rate_sum").alias("avg_home_rate"), mean("quality_score_sum").alias("avg_quality_score"),
    )


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored aggregate that answers every combination of dashboard selections."""
    return materialize(spark, dashboard_slices_of(base.silver(spark, data_dir)), "dashboard_slices")


def sliced_executive_kpis(
    spark: SparkSession, data_dir: str, slicers: Mapping[str, Iterable[str]] | None = None
) -> DataFrame:
    """Executive figures restricted by multi-select slicers (none given selects all rows)."""
    return executive_kpis_of(base.silver(spark, data_dir), slicers)


def financial_kpis_of(silver: DataFrame) -> DataFrame:
    """Summed margin, mean cohort cost and charge per encounter, and the top primary payer.

    Rows are reduced to (cohort, payer), then to payer, then to one row; the
    top payer is the one on most rows, ties by text ascending.
    """
    s = gold_defaults(silver)
    grouped = by_cohort(s, {"payer": F.col("Payment_Typology_1")}, profile=cohort_profile(silver))
    per_payer = grouped.groupBy("payer").agg(
        rows().alias("__rows"),
        wsum("lifetime_gross_margin").alias("__margin"),
        wsum("avg_cost_per_encounter").alias("__cost"),
        wsum("avg_charge_per_encounter").alias("__charge"),
    )
    total = F.sum("__rows").cast("decimal(38,0)")
    best = F.min(F.struct((-F.col("__rows")).alias("n"), F.col("payer").alias("p")))
    out = per_payer.agg(
        F.round(F.sum("__margin"), 2).cast("double").alias("total_margin"),
        F.round(F.try_divide(F.sum("__cost"), total), 2).cast("double").alias("avg_cost_per_encounter"),
        F.round(F.try_divide(F.sum("__charge"), total), 2).cast("double").alias("avg_charge_per_encounter"),
        best.alias("__best"),
        F.sum("__rows").alias("__all"),
    )
    return out.select(
        "total_margin",
        "avg_cost_per_encounter",
        "avg_charge_per_encounter",
        F.col("__best.p").alias("top_payer"),
        share(-F.col("__best.n"), F.col("__all"), 1).alias("top_payer_pct"),
    )


def financial_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial headline figures over all gold rows."""
    return financial_kpis_of(base.silver(spark, data_dir))


def clinical_kpis_of(silver: DataFrame) -> DataFrame:
    """Summed emergency and ED counts and the share of rows whose cohort ever had a death."""
    grouped = by_cohort(silver, {})
    return grouped.agg(
        wsum("emergency_count", "bigint").cast("bigint").alias("emergency_encounters"),
        wsum("ed_visit_count", "bigint").cast("bigint").alias("ed_visits"),
        share(F.sum(F.when(F.col("ever_expired") == "Yes", F.col(WEIGHT)).otherwise(0)), rows(), 2).alias(
            "expired_pct"
        ),
    )


def clinical_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical headline figures over all gold rows."""
    return clinical_kpis_of(base.silver(spark, data_dir))


def gold_key_metrics_of(silver: DataFrame) -> DataFrame:
    """Distinct patients and facilities, and unrounded means of lifetime values over gold rows.

    Rows are reduced to (cohort, patient id) first; distinct patients and
    facilities are then counted over those groups.
    """
    grouped = by_cohort(
        silver, {"__id": surrogate_key(schema.PATIENT_FIELDS)}, {"__score": F.sum(_score())}
    )
    n = rows().cast("double")
    return grouped.agg(
        F.count_distinct("__id").alias("unique_patients"),
        F.count_distinct("Facility_Id").alias("unique_facilities"),
        wmean("lifetime_total_charges", None).alias("avg_lifetime_charges"),
        wmean("lifetime_total_costs", None).alias("avg_lifetime_costs"),
        F.try_divide(wsum("encounters", "decimal(38,0)").cast("double"), n).alias("avg_lifetime_encounters"),
        wmean("home_rate", None).alias("avg_home_rate"),
        F.try_divide(F.sum("__score").cast("double"), n).alias("avg_quality_score"),
    )


def gold_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline gold metrics over all gold rows."""
    return gold_key_metrics_of(base.silver(spark, data_dir))


# Trends and distributions ------------------------------------------------------------


def yearly_trend_of(silver: DataFrame) -> DataFrame:
    """Per integer discharge year: encounters, own charges and costs, summed hospital transfers."""
    grouped = by_cohort(
        silver,
        {"discharge_year": code_int("Discharge_Year")},
        {
            "__chg": F.sum(F.col("Total_Charges").cast(MONEY_TYPE)),
            "__cost": F.sum(F.col("Total_Costs").cast(MONEY_TYPE)),
        },
    )
    return grouped.groupBy("discharge_year").agg(
        rows().cast("bigint").alias("encounters"),
        F.coalesce(F.round(F.sum("__chg"), 2).cast("double"), F.lit(0.0)).alias("charges"),
        F.coalesce(F.round(F.sum("__cost"), 2).cast("double"), F.lit(0.0)).alias("costs"),
        wsum("hospital_count", "bigint").cast("bigint").alias("hospital_transfers"),
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters, charges, costs and hospital transfers per discharge year."""
    return yearly_trend_of(base.silver(spark, data_dir))


def _top_labels(silver: DataFrame, label: str, out_name: str, k: int) -> DataFrame:
    counts = silver.groupBy(F.col(label).alias("__label")).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("__all", F.sum("rows").over(Window.partitionBy()))
    top = top_k(counts.filter(F.col("__label").isNotNull()), "rows", "__label", k)
    return top.select(
        "rank",
        F.col("__label").alias(out_name),
        "rows",
        share(F.col("rows"), F.col("__all"), 1).alias("share_pct"),
    )


def top_diagnoses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most common diagnosis descriptions (exact text) with their share of rows."""
    return _top_labels(base.silver(spark, data_dir), "CCS_Diagnosis_Description", "diagnosis", k)


def top_procedures(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most common procedure descriptions with their share of rows."""
    return _top_labels(base.silver(spark, data_dir), "CCS_Procedure_Description", "procedure", k)


def demographic_distribution_of(silver: DataFrame) -> DataFrame:
    """Rows and share by age group, gender, race and ethnicity, in one pass over the rows."""
    s = gold_defaults(silver)
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), F.col(c).alias("value"))
            for name, c in [
                ("age_group", "Age_Group"),
                ("gender", "Gender"),
                ("race", "Race"),
                ("ethnicity", "Ethnicity"),
            ]
        ]
    )
    exploded = s.select(F.explode(pairs).alias("__p")).select("__p.dimension", "__p.value")
    counts = exploded.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))
    return distribution(counts, ["dimension"], "rows", 1)


def demographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of rows per demographic value."""
    return demographic_distribution_of(base.silver(spark, data_dir))


def acuity_distribution_of(silver: DataFrame) -> DataFrame:
    """Rows and share by cohort's highest severity and by highest mortality risk."""
    grouped = by_cohort(silver, {})
    pairs = F.array(
        F.struct(F.lit("severity").alias("dimension"), F.col("highest_severity").alias("value")),
        F.struct(F.lit("mortality").alias("dimension"), F.col("highest_mortality_risk").alias("value")),
    )
    exploded = grouped.select(WEIGHT, F.explode(pairs).alias("__p")).select(WEIGHT, "__p.dimension", "__p.value")
    counts = exploded.groupBy("dimension", "value").agg(rows().cast("bigint").alias("rows"))
    return distribution(counts, ["dimension"], "rows", 1)


def acuity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share by highest severity ever and by highest mortality risk ever."""
    return acuity_distribution_of(base.silver(spark, data_dir))


def payer_mix_of(silver: DataFrame) -> DataFrame:
    """Rows and share by each cohort's first payer seen (its stored most frequent payer)."""
    grouped = by_cohort(silver, {})
    counts = grouped.groupBy(F.col("first_payer").alias("most_frequent_payer")).agg(
        rows().cast("bigint").alias("rows")
    )
    return distribution(counts, [], "rows", 1)


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share by most frequent payer."""
    return payer_mix_of(base.silver(spark, data_dir))


# Grouped means ----------------------------------------------------------------------


def _grouped_mean(silver: DataFrame, dim_name: str, dim: F.Column, value: str, out: str) -> DataFrame:
    grouped = by_cohort(gold_defaults(silver), {"__dim": dim}, profile=cohort_profile(silver))
    return grouped.groupBy(F.col("__dim").alias(dim_name)).agg(
        rows().cast("bigint").alias("rows"), wmean(value).alias(out)
    )


def encounters_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lifetime encounters per gold row by age group and gender."""
    grouped = by_cohort(base.silver(spark, data_dir), {})
    return grouped.groupBy(F.col("Age_Group").alias("age_group"), F.col("Gender").alias("gender")).agg(
        rows().cast("bigint").alias("rows"),
        F.round(F.try_divide(wsum("encounters", "decimal(38,0)"), rows().cast("decimal(38,0)")), 2)
        .cast("double")
        .alias("avg_lifetime_encounters"),
    )


def stay_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cohort length of stay by race (NULL race reads Unknown)."""
    return _grouped_mean(base.silver(spark, data_dir), "race", F.col("Race"), "avg_length_of_stay", "avg_stay")


def home_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cohort home-discharge rate by age group."""
    return _grouped_mean(base.silver(spark, data_dir), "age_group", F.col("Age_Group"), "home_rate", "avg_home_rate")


def cost_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cohort cost per encounter by age group."""
    return _grouped_mean(
        base.silver(spark, data_dir), "age_group", F.col("Age_Group"), "avg_cost_per_encounter", "avg_cost"
    )


def margin_by_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed cohort lifetime margin over rows, by the record's health service area."""
    silver = base.silver(spark, data_dir)
    grouped = by_cohort(silver, {"health_service_area": F.col("Health_Service_Area")})
    return grouped.groupBy("health_service_area").agg(
        rows().cast("bigint").alias("rows"),
        F.round(wsum("lifetime_gross_margin"), 2).cast("double").alias("total_margin"),
    )


def charges_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed own charges by primary payer (NULL payer reads Unknown)."""
    s = gold_defaults(base.silver(spark, data_dir))
    return s.groupBy(F.col("Payment_Typology_1").alias("primary_payer")).agg(
        F.count(F.lit(1)).alias("rows"), _money_total("Total_Charges").alias("charges")
    )


def charge_by_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean own charge (NULL as 0) by integer DRG code."""
    s = base.silver(spark, data_dir)
    chg = F.coalesce(F.col("Total_Charges"), F.lit(0.0)).cast(MONEY_TYPE)
    return s.groupBy(code_int("APR_DRG_Code").alias("drg_code")).agg(
        F.count(F.lit(1)).alias("rows"), F.round(F.avg(chg), 2).cast("double").alias("avg_charge")
    )


def snf_by_diagnosis(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` diagnosis descriptions by summed cohort skilled-nursing transfers."""
    silver = base.silver(spark, data_dir)
    grouped = by_cohort(
        silver.filter(F.col("CCS_Diagnosis_Description").isNotNull()),
        {"diagnosis": F.col("CCS_Diagnosis_Description")},
        profile=cohort_profile(silver),
    )
    sums = grouped.groupBy("diagnosis").agg(wsum("snf_count", "bigint").cast("bigint").alias("snf_transfers"))
    return top_k(sums, "snf_transfers", "diagnosis", k).select("rank", "diagnosis", "snf_transfers")


def top_cost_facilities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` facilities by summed cohort lifetime costs over their rows."""
    silver = base.silver(spark, data_dir)
    grouped = by_cohort(
        silver.filter(F.col("Facility_Id").isNotNull()),
        {},
        {"__name": F.min("Facility_Name")},
        profile=cohort_profile(silver),
    )
    sums = grouped.groupBy(F.col("Facility_Id").alias("facility_id")).agg(
        F.min("__name").alias("facility_name"),
        F.round(wsum("lifetime_total_costs"), 2).cast("double").alias("total_lifetime_costs"),
    )
    return top_k(sums, "total_lifetime_costs", "facility_id", k).select(
        "rank", "facility_id", "facility_name", "total_lifetime_costs"
    )


def charge_cost_points_of(
    silver: DataFrame,
    severity_codes: Iterable[int] | None = None,
    age_groups: Iterable[str] | None = None,
) -> DataFrame:
    """Own charge and cost (NULL as 0) of rows with a selected severity code and age group.

    An empty selection keeps every row, those with NULL included; a selection with members never keeps NULL.
    """
    sev = code_int("APR_Severity_of_Illness_Code")
    rows_ = silver
    codes = list(severity_codes or [])
    ages = list(age_groups or [])
    if codes:
        rows_ = rows_.filter(sev.isin(codes))
    if ages:
        rows_ = rows_.filter(F.col("Age_Group").isin(ages))
    return rows_.select(
        schema.SOURCE_FILE,
        schema.LINE_NUMBER,
        sev.alias("severity_code"),
        F.col("Age_Group").alias("age_group"),
        F.coalesce(F.col("Total_Charges"), F.lit(0.0)).alias("charges"),
        F.coalesce(F.col("Total_Costs"), F.lit(0.0)).alias("costs"),
    )


def charge_cost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge and cost per encounter for a scatter view, every severity and age group selected."""
    return charge_cost_points_of(base.silver(spark, data_dir))


def quality_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows per data quality score."""
    s = base.silver(spark, data_dir)
    return s.groupBy(_score().alias("data_quality_score")).agg(F.count(F.lit(1)).alias("rows"))


# Summaries keyed by "most recent" values ---------------------------------------------


def _as_of_grouped(silver: DataFrame, value_name: str, value: F.Column, default: str) -> DataFrame:
    """Rows grouped by (cohort, year) with the as-of value of ``value`` and the cohort profile."""
    keys = schema.COHORT_KEY
    ordered = with_order_keys(silver)
    as_of = as_of_latest(ordered, keys, {value_name: value})
    grouped = ordered.groupBy(*keys, YEAR_SORT).agg(
        F.count(F.lit(1)).alias(WEIGHT),
        F.sum(code_int("APR_Severity_of_Illness_Code")).alias("__sev_sum"),
        F.count(code_int("APR_Severity_of_Illness_Code")).alias("__sev_n"),
    )
    with_value = join_null_safe(grouped, as_of, keys + [YEAR_SORT], "left")
    with_value = with_value.withColumn(value_name, F.coalesce(F.col(value_name), F.lit(default)))
    return join_null_safe(with_value, cohort_profile(silver, keys), keys, "left")


def facility_summary_of(silver: DataFrame) -> DataFrame:
    """Gold rows and unrounded mean lifetime charges per most recent facility name."""
    g = _as_of_grouped(silver, "most_recent_facility_name", F.col("Facility_Name"), "Unknown Facility")
    return g.groupBy("most_recent_facility_name").agg(
        rows().cast("bigint").alias("patient_count"),
        wmean("lifetime_total_charges", None).alias("avg_charges"),
    )


def facility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary table: gold rows and mean lifetime charges per most recent facility name."""
    return materialize(spark, facility_summary_of(base.silver(spark, data_dir)), "facility_summary")


def diagnosis_summary_of(silver: DataFrame) -> DataFrame:
    """Gold rows per most recent diagnosis description as of each row's year."""
    g = _as_of_grouped(silver, "most_recent_diagnosis", F.col("CCS_Diagnosis_Description"), "Not Specified")
    return g.groupBy("most_recent_diagnosis").agg(rows().cast("bigint").alias("patient_count"))


def diagnosis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary table: gold rows per most recent diagnosis."""
    return materialize(spark, diagnosis_summary_of(base.silver(spark, data_dir)), "diagnosis_summary")


def patient_summary_of(silver: DataFrame) -> DataFrame:
    """Encounter rows and unrounded mean lifetime charges by age group and gender."""
    grouped = by_cohort(silver, {})
    return grouped.groupBy(
        F.col("Age_Group").alias("patient_age_group"), F.col("Gender").alias("patient_gender")
    ).agg(
        rows().cast("bigint").alias("patient_count"),
        wmean("lifetime_total_charges", None).alias("avg_charges"),
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary table: encounter rows and mean lifetime charges by age group and gender."""
    return materialize(spark, patient_summary_of(base.silver(spark, data_dir)), "patient_summary")


def severity_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean own severity code (NULLs ignored) by most recent facility name."""
    g = _as_of_grouped(
        base.silver(spark, data_dir), "most_recent_facility_name", F.col("Facility_Name"), "Unknown Facility"
    )
    return g.groupBy("most_recent_facility_name").agg(
        rows().cast("bigint").alias("rows"),
        F.round(
            F.try_divide(F.sum("__sev_sum").cast("decimal(38,0)"), F.sum("__sev_n").cast("decimal(38,0)")), 2
        )
        .cast("double")
        .alias("avg_severity"),
    )


# Profiles -----------------------------------------------------------------------------


def cohort_profile_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime metrics per cohort (facility, age group, gender)."""
    p = cohort_profile(base.silver(spark, data_dir))
    return p.select(*schema.COHORT_KEY, *[c for c in _PROFILE_OUT])


_PROFILE_OUT = [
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


def patient_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime metrics keyed by the five demographic fields, so a patient spans facilities."""
    keys = schema.PATIENT_FIELDS
    p = cohort_profile(base.silver(spark, data_dir), keys)
    return p.select(
        *keys,
        surrogate_key(keys).alias("patient_surrogate_id"),
        "encounters",
        "unique_facilities",
        "lifetime_total_charges",
        "lifetime_total_costs",
        "ever_expired",
    )


def cohort_modal_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: the first payer seen and the most common payer with its share of rows."""
    silver = base.silver(spark, data_dir)
    first = cohort_profile(silver).select(*schema.COHORT_KEY, "first_payer")
    modal = modal_payer(silver)
    out = join_null_safe(first, modal, schema.COHORT_KEY, "inner")
    return out.select(*schema.COHORT_KEY, "first_payer", "modal_payer", "modal_share")


def approx_unique_patients_of(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per discharge-year text: exact rows and an HLL estimate of distinct patients.

    The DataSketches HLL sketch counts small sets exactly and keeps a relative
    error near 0.8% at ``lg_config_k=14``; its sketches merge, so per-day
    sketches can be combined over any history.
    """
    sid = surrogate_key(schema.PATIENT_FIELDS)
    return silver.groupBy(F.col("Discharge_Year").alias("discharge_year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(sid, lg_config_k)).alias("approx_patients"),
    )


def approx_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per discharge year."""
    return approx_unique_patients_of(base.silver(spark, data_dir))


def encounter_running_totals_of(silver: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per encounter: its 1-based place in the cohort and running stay, charge and cost totals."""
    keys = keys or schema.COHORT_KEY
    rows_ = with_order_keys(silver)
    lifetime = cohort_profile(silver, keys).select(*keys, F.col("encounters").alias("total_lifetime_encounters"))
    measures = {
        "cumulative_length_of_stay": F.col("Length_of_Stay").cast("bigint"),
        "cumulative_charges": F.col("Total_Charges").cast(MONEY_TYPE),
        "cumulative_costs": F.col("Total_Costs").cast(MONEY_TYPE),
    }
    ran = running_totals(rows_, keys, measures, extra_bucket_columns=lifetime)
    return ran.select(
        *keys,
        schema.SOURCE_FILE,
        schema.LINE_NUMBER,
        "encounter_sequence_number",
        "total_lifetime_encounters",
        F.col("cumulative_length_of_stay").cast("bigint"),
        F.round("cumulative_charges", 2).cast("double").alias("cumulative_charges"),
        F.round("cumulative_costs", 2).cast("double").alias("cumulative_costs"),
    )


def encounter_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter, its place in the cohort's history and running totals up to it."""
    return encounter_running_totals_of(base.silver(spark, data_dir))
