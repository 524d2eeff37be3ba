"""Reference SQL for the gold reports, written for DuckDB over the landed tables.

``GOLD_CTE`` extends the silver statements with ``profile`` (lifetime metrics
per cohort) and ``gold`` (every silver row with its cohort's values and the
label defaults applied).
"""

from __future__ import annotations

from caretrail.plans.silver_sql import SILVER_CTE

_INT = r"\s*[+-]?[0-9]+\s*"


def int_sql(expr: str) -> str:
    """DuckDB text-to-int that, like Spark's cast, refuses fractions such as '3.5'."""
    return f"(CASE WHEN regexp_full_match({expr}, '{_INT}') THEN TRY_CAST(trim({expr}, ' \t\n\r') AS INTEGER) END)"


_COHORT_ON = (
    "g.Facility_Id IS NOT DISTINCT FROM p.Facility_Id AND g.Age_Group IS NOT DISTINCT FROM p.Age_Group "
    "AND g.Gender IS NOT DISTINCT FROM p.Gender"
)

PROFILE_CTE = f"""
, profile AS (
  SELECT Facility_Id, Age_Group, Gender,
    count(*) AS encounters,
    coalesce(round(sum(CAST(Total_Charges AS DECIMAL(18,4))), 2), 0)::DOUBLE AS lifetime_total_charges,
    coalesce(round(sum(CAST(Total_Costs AS DECIMAL(18,4))), 2), 0)::DOUBLE AS lifetime_total_costs,
    CASE WHEN sum(Total_Charges) IS NULL OR sum(Total_Costs) IS NULL THEN 0
         ELSE round(sum(CAST(Total_Charges AS DECIMAL(18,4))) - sum(CAST(Total_Costs AS DECIMAL(18,4))), 2) END::DOUBLE
      AS lifetime_gross_margin,
    coalesce(round(avg(CAST(Total_Charges AS DECIMAL(18,4))), 2), 0)::DOUBLE AS avg_charge_per_encounter,
    coalesce(round(avg(CAST(Total_Costs AS DECIMAL(18,4))), 2), 0)::DOUBLE AS avg_cost_per_encounter,
    -- The mean rounded half-up in whole numbers, so that 4.975 gives 4.98.
    coalesce((200 * sum(Length_of_Stay) + count(Length_of_Stay)) // (2 * nullif(count(Length_of_Stay), 0)) / 100, 0)::DOUBLE
      AS avg_length_of_stay,
    count(DISTINCT {int_sql('CCS_Diagnosis_Code')}) AS unique_diagnoses,
    count(DISTINCT Payment_Typology_1) AS unique_payers,
    count(DISTINCT Facility_Id) AS unique_facilities,
    (count(*) FILTER (WHERE Type_of_Admission = 'Emergency')) AS emergency_count,
    (count(*) FILTER (WHERE Emergency_Department_Indicator = 'Y')) AS ed_visit_count,
    (count(*) FILTER (WHERE Patient_Disposition = 'Home or Self Care')) AS home_count,
    (count(*) FILTER (WHERE contains(Patient_Disposition, 'Skilled Nursing'))) AS snf_count,
    (count(*) FILTER (WHERE contains(Patient_Disposition, 'Hospital'))) AS hospital_count,
    round(100.0 * (count(*) FILTER (WHERE Patient_Disposition = 'Home or Self Care')) / count(*), 2) AS home_rate,
    CASE WHEN (count(*) FILTER (WHERE Patient_Disposition = 'Expired')) > 0 THEN 'Yes' ELSE 'No' END AS ever_expired,
    coalesce(first(APR_Risk_of_Mortality ORDER BY
        CASE APR_Risk_of_Mortality WHEN 'Extreme' THEN 4 WHEN 'Major' THEN 3 WHEN 'Moderate' THEN 2
             WHEN 'Minor' THEN 1 ELSE 0 END DESC, APR_Risk_of_Mortality ASC)
      FILTER (WHERE APR_Risk_of_Mortality IS NOT NULL), 'Unknown') AS highest_mortality_risk,
    first(CASE WHEN APR_Severity_of_Illness_Description IN ('Extreme', 'Major', 'Moderate')
               THEN APR_Severity_of_Illness_Description ELSE 'Minor' END
          ORDER BY coalesce({int_sql('APR_Severity_of_Illness_Code')}, -2147483648) DESC,
                   CASE APR_Severity_of_Illness_Description WHEN 'Extreme' THEN 3 WHEN 'Major' THEN 2
                        WHEN 'Moderate' THEN 1 ELSE 0 END DESC) AS highest_severity,
    coalesce(first(Payment_Typology_1 ORDER BY coalesce({int_sql('Discharge_Year')}, 2147483647), Payment_Typology_1)
      FILTER (WHERE Payment_Typology_1 IS NOT NULL), 'Unknown') AS first_payer
  FROM silver GROUP BY Facility_Id, Age_Group, Gender
),
gold AS (
  SELECT g.* REPLACE (coalesce(g.Race, 'Unknown') AS Race, coalesce(g.Ethnicity, 'Unknown') AS Ethnicity,
                      coalesce(g.Payment_Typology_1, 'Unknown') AS Payment_Typology_1),
         {int_sql('g.Discharge_Year')} AS year_int,
         CASE WHEN g.Facility_Id IS NOT NULL AND coalesce(g.Total_Charges, 0) > 0 AND coalesce(g.Total_Costs, 0) > 0
                   AND coalesce(g.Length_of_Stay, 0) >= 0 THEN 100
              WHEN g.Facility_Id IS NOT NULL AND (coalesce(g.Total_Charges, 0) > 0 OR coalesce(g.Total_Costs, 0) > 0) THEN 80
              WHEN g.Facility_Id IS NOT NULL THEN 60 ELSE 40 END AS quality_score,
         p.* EXCLUDE (Facility_Id, Age_Group, Gender)
  FROM silver g LEFT JOIN profile p ON {_COHORT_ON}
)
"""

GOLD_CTE = SILVER_CTE + PROFILE_CTE


def _as_of_cte(value: str, name: str) -> str:
    """Per (cohort, year) the last non-NULL ``value`` up to that year, and gold rows carrying it."""
    return f"""
, year_last AS (
  SELECT Facility_Id, Age_Group, Gender, coalesce(year_int, -2147483648) AS ys,
         first({value} ORDER BY source_file DESC, line_number DESC) FILTER (WHERE {value} IS NOT NULL) AS v
  FROM gold GROUP BY ALL
),
as_of AS (
  SELECT Facility_Id, Age_Group, Gender, ys,
         last_value(v IGNORE NULLS) OVER (PARTITION BY Facility_Id, Age_Group, Gender ORDER BY ys
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {name}
  FROM year_last
),
gold_as_of AS (
  SELECT g.*, a.{name}
  FROM gold g JOIN as_of a ON g.Facility_Id IS NOT DISTINCT FROM a.Facility_Id
    AND g.Age_Group IS NOT DISTINCT FROM a.Age_Group AND g.Gender IS NOT DISTINCT FROM a.Gender
    AND coalesce(g.year_int, -2147483648) = a.ys
)
"""


EXECUTIVE_KPIS_SQL = GOLD_CTE + """
SELECT count(*) AS encounters,
       round(sum(CAST(lifetime_total_charges AS DECIMAL(18,2))), 2)::DOUBLE AS total_charges,
       round(sum(CAST(lifetime_total_costs AS DECIMAL(18,2))), 2)::DOUBLE AS total_costs,
       round(sum(CAST(lifetime_gross_margin AS DECIMAL(18,2))), 2)::DOUBLE AS total_margin,
       round(avg(avg_length_of_stay), 2) AS avg_stay,
       round(avg(home_rate), 2) AS avg_home_rate,
       round(avg(quality_score), 2) AS avg_quality_score
FROM gold
"""

SLICED_EXECUTIVE_KPIS_SQL = EXECUTIVE_KPIS_SQL

FINANCIAL_KPIS_SQL = GOLD_CTE + """
, payer_rows AS (SELECT Payment_Typology_1 AS payer, count(*) AS n FROM gold GROUP BY 1),
top AS (SELECT payer, n FROM payer_rows ORDER BY n DESC, payer ASC LIMIT 1)
SELECT round(sum(CAST(lifetime_gross_margin AS DECIMAL(18,2))), 2)::DOUBLE AS total_margin,
       round(avg(avg_cost_per_encounter), 2) AS avg_cost_per_encounter,
       round(avg(avg_charge_per_encounter), 2) AS avg_charge_per_encounter,
       (SELECT payer FROM top) AS top_payer,
       round(100.0 * (SELECT n FROM top) / count(*), 1) AS top_payer_pct
FROM gold
"""

CLINICAL_KPIS_SQL = GOLD_CTE + """
SELECT sum(emergency_count)::BIGINT AS emergency_encounters, sum(ed_visit_count)::BIGINT AS ed_visits,
       round(100.0 * (count(*) FILTER (WHERE ever_expired = 'Yes')) / count(*), 2) AS expired_pct
FROM gold
"""

GOLD_KEY_METRICS_SQL = GOLD_CTE + """
SELECT count(DISTINCT concat_ws('_', Age_Group, Gender, Race_raw, Ethnicity_raw, Zip_Code_3_digits)) AS unique_patients,
       count(DISTINCT Facility_Id) AS unique_facilities,
       avg(lifetime_total_charges) AS avg_lifetime_charges,
       avg(lifetime_total_costs) AS avg_lifetime_costs,
       avg(encounters) AS avg_lifetime_encounters,
       avg(home_rate) AS avg_home_rate,
       avg(quality_score) AS avg_quality_score
FROM (SELECT g.*, s.Race AS Race_raw, s.Ethnicity AS Ethnicity_raw FROM gold g
      JOIN silver s ON g.source_file = s.source_file AND g.line_number = s.line_number)
"""

YEARLY_TREND_SQL = GOLD_CTE + """
SELECT year_int AS discharge_year, count(*) AS encounters,
       coalesce(round(sum(CAST(Total_Charges AS DECIMAL(18,4))), 2), 0)::DOUBLE AS charges,
       coalesce(round(sum(CAST(Total_Costs AS DECIMAL(18,4))), 2), 0)::DOUBLE AS costs,
       sum(hospital_count)::BIGINT AS hospital_transfers
FROM gold GROUP BY 1
"""


def _top_sql(label: str, out: str, k: int) -> str:
    return GOLD_CTE + f"""
, counts AS (SELECT {label} AS lbl, count(*) AS n FROM gold WHERE {label} IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, lbl ASC) AS INTEGER) AS rank, lbl AS {out}, n AS rows,
       round(100.0 * n / (SELECT count(*) FROM gold), 1) AS share_pct
FROM counts ORDER BY n DESC, lbl ASC LIMIT {k}
"""


TOP_DIAGNOSES_SQL = _top_sql("CCS_Diagnosis_Description", "diagnosis", 10)
TOP_PROCEDURES_SQL = _top_sql("CCS_Procedure_Description", "procedure", 10)

DEMOGRAPHIC_DISTRIBUTION_SQL = GOLD_CTE + """
, d AS (
  SELECT 'age_group' AS dimension, Age_Group AS value FROM gold
  UNION ALL SELECT 'gender', Gender FROM gold
  UNION ALL SELECT 'race', Race FROM gold
  UNION ALL SELECT 'ethnicity', Ethnicity FROM gold
)
SELECT dimension, value, count(*) AS rows,
       round(100.0 * count(*) / (SELECT count(*) FROM gold), 1) AS share_pct
FROM d GROUP BY 1, 2
"""

ACUITY_DISTRIBUTION_SQL = GOLD_CTE + """
, d AS (
  SELECT 'severity' AS dimension, highest_severity AS value FROM gold
  UNION ALL SELECT 'mortality', highest_mortality_risk FROM gold
)
SELECT dimension, value, count(*) AS rows,
       round(100.0 * count(*) / (SELECT count(*) FROM gold), 1) AS share_pct
FROM d GROUP BY 1, 2
"""

PAYER_MIX_SQL = GOLD_CTE + """
SELECT first_payer AS most_frequent_payer, count(*) AS rows,
       round(100.0 * count(*) / (SELECT count(*) FROM gold), 1) AS share_pct
FROM gold GROUP BY 1
"""

ENCOUNTERS_HEATMAP_SQL = GOLD_CTE + """
SELECT Age_Group AS age_group, Gender AS gender, count(*) AS rows,
       round(avg(encounters), 2) AS avg_lifetime_encounters
FROM gold GROUP BY 1, 2
"""

STAY_BY_RACE_SQL = GOLD_CTE + """
SELECT Race AS race, count(*) AS rows, round(avg(avg_length_of_stay), 2) AS avg_stay FROM gold GROUP BY 1
"""

HOME_RATE_BY_AGE_SQL = GOLD_CTE + """
SELECT Age_Group AS age_group, count(*) AS rows, round(avg(home_rate), 2) AS avg_home_rate FROM gold GROUP BY 1
"""

COST_BY_AGE_SQL = GOLD_CTE + """
SELECT Age_Group AS age_group, count(*) AS rows, round(avg(avg_cost_per_encounter), 2) AS avg_cost
FROM gold GROUP BY 1
"""

MARGIN_BY_SERVICE_AREA_SQL = GOLD_CTE + """
SELECT Health_Service_Area AS health_service_area, count(*) AS rows,
       round(sum(CAST(lifetime_gross_margin AS DECIMAL(18,2))), 2)::DOUBLE AS total_margin
FROM gold GROUP BY 1
"""

CHARGES_BY_PAYER_SQL = GOLD_CTE + """
SELECT Payment_Typology_1 AS primary_payer, count(*) AS rows,
       coalesce(round(sum(CAST(Total_Charges AS DECIMAL(18,4))), 2), 0)::DOUBLE AS charges
FROM gold GROUP BY 1
"""

CHARGE_BY_DRG_SQL = GOLD_CTE + f"""
SELECT {int_sql('APR_DRG_Code')} AS drg_code, count(*) AS rows,
       round(avg(CAST(coalesce(Total_Charges, 0) AS DECIMAL(18,4))), 2)::DOUBLE AS avg_charge
FROM gold GROUP BY 1
"""

SNF_BY_DIAGNOSIS_SQL = GOLD_CTE + """
, sums AS (SELECT CCS_Diagnosis_Description AS lbl, sum(snf_count) AS s FROM gold
           WHERE CCS_Diagnosis_Description IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY s DESC, lbl ASC) AS INTEGER) AS rank, lbl AS diagnosis,
       s::BIGINT AS snf_transfers
FROM sums ORDER BY s DESC, lbl ASC LIMIT 10
"""

TOP_COST_FACILITIES_SQL = GOLD_CTE + """
, sums AS (SELECT Facility_Id, min(Facility_Name) AS facility_name,
                  round(sum(CAST(lifetime_total_costs AS DECIMAL(18,2))), 2)::DOUBLE AS c
           FROM gold WHERE Facility_Id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY c DESC, Facility_Id ASC) AS INTEGER) AS rank, Facility_Id AS facility_id,
       facility_name, c AS total_lifetime_costs
FROM sums ORDER BY c DESC, Facility_Id ASC LIMIT 5
"""

CHARGE_COST_POINTS_SQL = GOLD_CTE + f"""
SELECT source_file, line_number, {int_sql('APR_Severity_of_Illness_Code')} AS severity_code, Age_Group AS age_group,
       coalesce(Total_Charges, 0) AS charges, coalesce(Total_Costs, 0) AS costs
FROM gold
"""

QUALITY_SCORE_DISTRIBUTION_SQL = GOLD_CTE + """
SELECT quality_score AS data_quality_score, count(*) AS rows FROM gold GROUP BY 1
"""

PATIENT_SUMMARY_SQL = GOLD_CTE + """
SELECT Age_Group AS patient_age_group, Gender AS patient_gender, count(*) AS patient_count,
       avg(lifetime_total_charges) AS avg_charges
FROM gold GROUP BY 1, 2
"""

FACILITY_SUMMARY_SQL = GOLD_CTE + _as_of_cte("Facility_Name", "mrf") + """
SELECT coalesce(mrf, 'Unknown Facility') AS most_recent_facility_name, count(*) AS patient_count,
       avg(lifetime_total_charges) AS avg_charges
FROM gold_as_of GROUP BY 1
"""

DIAGNOSIS_SUMMARY_SQL = GOLD_CTE + _as_of_cte("CCS_Diagnosis_Description", "mrd") + """
SELECT coalesce(mrd, 'Not Specified') AS most_recent_diagnosis, count(*) AS patient_count
FROM gold_as_of GROUP BY 1
"""

SEVERITY_BY_FACILITY_SQL = GOLD_CTE + _as_of_cte("Facility_Name", "mrf") + f"""
SELECT coalesce(mrf, 'Unknown Facility') AS most_recent_facility_name, count(*) AS rows,
       round(avg({int_sql('APR_Severity_of_Illness_Code')}), 2) AS avg_severity
FROM gold_as_of GROUP BY 1
"""

COHORT_PROFILE_SQL = GOLD_CTE + """
SELECT Facility_Id, Age_Group, Gender, encounters, lifetime_total_charges, lifetime_total_costs,
       lifetime_gross_margin, avg_charge_per_encounter, avg_cost_per_encounter, avg_length_of_stay,
       unique_diagnoses, unique_payers, emergency_count, ed_visit_count, home_count, snf_count,
       hospital_count, home_rate, ever_expired, highest_mortality_risk
FROM profile
"""

PATIENT_LEVEL_PROFILE_SQL = SILVER_CTE + """
SELECT Age_Group, Gender, Race, Ethnicity, Zip_Code_3_digits,
       concat_ws('_', Age_Group, Gender, Race, Ethnicity, Zip_Code_3_digits) AS patient_surrogate_id,
       count(*) AS encounters, count(DISTINCT Facility_Id) AS unique_facilities,
       coalesce(round(sum(CAST(Total_Charges AS DECIMAL(18,4))), 2), 0)::DOUBLE AS lifetime_total_charges,
       coalesce(round(sum(CAST(Total_Costs AS DECIMAL(18,4))), 2), 0)::DOUBLE AS lifetime_total_costs,
       CASE WHEN (count(*) FILTER (WHERE Patient_Disposition = 'Expired')) > 0 THEN 'Yes' ELSE 'No' END AS ever_expired
FROM silver GROUP BY Age_Group, Gender, Race, Ethnicity, Zip_Code_3_digits
"""

COHORT_MODAL_PAYER_SQL = GOLD_CTE + """
, pc AS (SELECT Facility_Id, Age_Group, Gender, Payment_Typology_1 AS payer, count(*) AS n
         FROM silver WHERE Payment_Typology_1 IS NOT NULL GROUP BY ALL),
best AS (SELECT Facility_Id, Age_Group, Gender, first(payer ORDER BY n DESC, payer ASC) AS modal_payer,
                max(n) AS modal_n FROM pc GROUP BY ALL)
SELECT p.Facility_Id, p.Age_Group, p.Gender, p.first_payer,
       coalesce(b.modal_payer, 'Unknown') AS modal_payer,
       coalesce(round(100.0 * b.modal_n / p.encounters, 2), 0) AS modal_share
FROM profile p LEFT JOIN best b ON p.Facility_Id IS NOT DISTINCT FROM b.Facility_Id
  AND p.Age_Group IS NOT DISTINCT FROM b.Age_Group AND p.Gender IS NOT DISTINCT FROM b.Gender
"""

ENCOUNTER_RUNNING_TOTALS_SQL = GOLD_CTE + """
, ordered AS (
  SELECT *, coalesce(year_int, -2147483648) AS ys FROM gold
)
SELECT Facility_Id, Age_Group, Gender, source_file, line_number,
  CAST(row_number() OVER w AS INTEGER) AS encounter_sequence_number,
  encounters AS total_lifetime_encounters,
  coalesce(sum(Length_of_Stay) OVER w, 0)::BIGINT AS cumulative_length_of_stay,
  coalesce(round(sum(CAST(Total_Charges AS DECIMAL(18,4))) OVER w, 2), 0)::DOUBLE AS cumulative_charges,
  coalesce(round(sum(CAST(Total_Costs AS DECIMAL(18,4))) OVER w, 2), 0)::DOUBLE AS cumulative_costs
FROM ordered
WINDOW w AS (PARTITION BY Facility_Id, Age_Group, Gender ORDER BY ys, source_file, line_number
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DASHBOARD_SLICES_SQL = GOLD_CTE + """
SELECT Discharge_Year AS discharge_year, Age_Group AS age_group, Gender AS gender, Facility_Id AS facility_id,
       Health_Service_Area AS service_area, Type_of_Admission AS admission_type, count(*) AS encounters,
       round(sum(CAST(lifetime_total_charges AS DECIMAL(18,2))), 2)::DOUBLE AS total_charges,
       round(sum(CAST(lifetime_total_costs AS DECIMAL(18,2))), 2)::DOUBLE AS total_costs,
       round(sum(CAST(lifetime_gross_margin AS DECIMAL(18,2))), 2)::DOUBLE AS total_margin,
       round(sum(CAST(avg_length_of_stay AS DECIMAL(18,2))), 2)::DOUBLE AS stay_sum,
       round(sum(CAST(home_rate AS DECIMAL(18,2))), 2)::DOUBLE AS home_rate_sum,
       sum(quality_score)::BIGINT AS quality_score_sum
FROM gold GROUP BY ALL
"""
