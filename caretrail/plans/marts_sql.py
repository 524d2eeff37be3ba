"""Reference SQL for the star schema, written for DuckDB over the landed tables."""

from __future__ import annotations

from caretrail.plans.reports_sql import int_sql
from caretrail.plans.silver_sql import SILVER_CTE

_DIAG = int_sql("CCS_Diagnosis_Code")

DIAGNOSIS_DIMENSION_SQL = SILVER_CTE + f"""
SELECT {_DIAG} AS diagnosis_code, max(CCS_Diagnosis_Description) AS diagnosis_description, count(*) AS rows
FROM silver WHERE {_DIAG} IS NOT NULL GROUP BY 1
"""

PAYER_DIMENSION_SQL = SILVER_CTE + """
SELECT md5(coalesce(Payment_Typology_1, 'Unknown')) AS payer_key, coalesce(Payment_Typology_1, 'Unknown') AS payer_name,
       count(*) AS rows
FROM silver GROUP BY 2
"""

FACILITY_DIMENSION_SQL = SILVER_CTE + """
, seen AS (SELECT Facility_Id, max(Facility_Name) AS facility_name, max(Health_Service_Area) AS health_service_area,
                  max(Hospital_County) AS hospital_county, count(*) AS rows
           FROM silver WHERE Facility_Id IS NOT NULL GROUP BY 1)
SELECT s.Facility_Id AS facility_id, s.facility_name, s.health_service_area, s.hospital_county,
       f.Facility_Type AS facility_type, f.Hospital_Ownership AS hospital_ownership, f.Total_Beds AS total_beds, s.rows
FROM seen s LEFT JOIN facility_latest f ON s.Facility_Id = f.Facility_Id
"""

# The demographic key's form is free, so this restates every column but the key.
DEMOGRAPHIC_DIMENSION_COUNTS_SQL = SILVER_CTE + """
SELECT Age_Group AS age_group, Gender AS gender, Race AS race, Ethnicity AS ethnicity, count(*) AS rows
FROM silver GROUP BY 1, 2, 3, 4
"""

BILLING_MART_SQL = SILVER_CTE + f"""
SELECT {_DIAG} AS diagnosis_code, {int_sql('APR_MDC_Code')} AS mdc_code, count(*) AS cases,
       round(avg(CAST(Total_Charges AS DECIMAL(18,4))), 2)::DOUBLE AS avg_charge,
       round(avg(CAST(Total_Costs AS DECIMAL(18,4))), 2)::DOUBLE AS avg_cost,
       round(avg(Length_of_Stay), 2) AS avg_stay,
       count(*) FILTER (WHERE {int_sql('APR_Severity_of_Illness_Code')} = 4) AS extreme_cases,
       count(DISTINCT Facility_Id) AS facilities
FROM silver GROUP BY 1, 2
"""

DIAGNOSIS_MART_SQL = SILVER_CTE + f"""
SELECT {_DIAG} AS diagnosis_code, count(*) AS cases,
       round(sum(CAST(Total_Charges AS DECIMAL(18,4))), 2)::DOUBLE AS total_charges,
       round(sum(CAST(Total_Costs AS DECIMAL(18,4))), 2)::DOUBLE AS total_costs,
       count(*) FILTER (WHERE Age_Group = '0 to 17') AS pediatric_cases,
       count(*) FILTER (WHERE Age_Group = '18 to 29') AS young_adult_cases,
       count(*) FILTER (WHERE Age_Group = '70 or Older') AS senior_cases,
       round(100.0 * count(*) FILTER (WHERE Age_Group = '0 to 17') / count(*), 2) AS pediatric_pct,
       round(100.0 * count(*) FILTER (WHERE Age_Group = '18 to 29') / count(*), 2) AS young_adult_pct,
       round(100.0 * count(*) FILTER (WHERE Age_Group = '70 or Older') / count(*), 2) AS senior_pct,
       count(*) FILTER (WHERE Type_of_Admission = 'Urgent') AS urgent_admissions,
       count(*) FILTER (WHERE contains(Patient_Disposition, 'Skilled Nursing')) AS snf_transfers
FROM silver GROUP BY 1
"""

FACILITY_MART_SQL = SILVER_CTE + f"""
SELECT Facility_Id AS facility_id, count(*) AS cases, round(avg(Length_of_Stay), 2) AS avg_stay,
       round(avg({int_sql('APR_Severity_of_Illness_Code')}), 2) AS case_mix_index,
       count(*) FILTER (WHERE Type_of_Admission = 'Elective') AS elective_admissions,
       count(*) FILTER (WHERE Type_of_Admission = 'Emergency') AS emergency_admissions,
       round(avg(CAST(Total_Charges AS DECIMAL(18,4))), 2)::DOUBLE AS avg_charge,
       round(avg(CAST(Total_Costs AS DECIMAL(18,4))), 2)::DOUBLE AS avg_cost,
       count(*) FILTER (WHERE Patient_Disposition = 'Home or Self Care') AS home_discharges,
       count(*) FILTER (WHERE contains(Patient_Disposition, 'Skilled Nursing')) AS snf_discharges
FROM silver GROUP BY 1
"""

PAYER_MART_SQL = SILVER_CTE + """
, g AS (
  SELECT coalesce(Payment_Typology_1, 'Unknown') AS payer, count(*) AS cases,
         sum(CAST(Total_Charges AS DECIMAL(18,4))) AS tc, sum(CAST(Total_Costs AS DECIMAL(18,4))) AS tk,
         count(*) FILTER (WHERE Patient_Disposition = 'Home or Self Care') AS home_discharges,
         count(*) FILTER (WHERE Patient_Disposition = 'Expired') AS deaths
  FROM silver GROUP BY 1
)
SELECT payer, cases, round(tc, 2)::DOUBLE AS total_charges, round(tk, 2)::DOUBLE AS total_costs,
       coalesce(CASE WHEN tc = 0 THEN 0 ELSE round(100 * (tc - tk) / tc, 2) END, 0)::DOUBLE AS margin_pct,
       round(100.0 * cases / (SELECT count(*) FROM silver), 2) AS market_share_pct,
       home_discharges, deaths, round(100.0 * deaths / cases, 2) AS death_rate
FROM g
"""

DEMOGRAPHICS_MART_SQL = SILVER_CTE + """
SELECT Age_Group AS age_group, Gender AS gender, Ethnicity AS ethnicity, count(*) AS cases,
       count(*) FILTER (WHERE Emergency_Department_Indicator = 'Y') AS ed_visits
FROM silver GROUP BY 1, 2, 3
"""

MART_MEASURES_SQL = (
    "WITH dm AS (" + DIAGNOSIS_MART_SQL.replace("\n", " ") + "), fm AS (" + FACILITY_MART_SQL.replace("\n", " ") + ")"
    + """
, d AS (SELECT round(sum(CAST(total_charges AS DECIMAL(18,2))), 2) AS tc,
               round(sum(CAST(total_costs AS DECIMAL(18,2))), 2) AS tk,
               sum(pediatric_cases + young_adult_cases + senior_cases) AS total_cases FROM dm),
f AS (SELECT round(avg(avg_stay), 2) AS avg_facility_stay, round(avg(case_mix_index), 2) AS avg_case_mix FROM fm)
SELECT tc::DOUBLE AS total_charges, tk::DOUBLE AS total_costs, (tc - tk)::DOUBLE AS net_margin,
       CASE WHEN coalesce(tc, 0) = 0 THEN 0 ELSE round((tc - tk) / tc, 4) END::DOUBLE AS margin_ratio,
       (SELECT avg_facility_stay FROM f) AS avg_facility_stay, (SELECT avg_case_mix FROM f) AS avg_case_mix,
       total_cases::BIGINT AS total_cases
FROM d
"""
)

STAR_SLICE_SQL = SILVER_CTE + """
SELECT coalesce(Payment_Typology_1, 'Unknown') AS payer_name, count(*) AS cases,
       round(sum(CAST(Total_Charges AS DECIMAL(18,4))), 2)::DOUBLE AS charges,
       round(100.0 * count(*) / (SELECT count(*) FROM silver), 2) AS share_pct
FROM silver GROUP BY 1
"""

# Every fact column but the free-form demographic key.
FACT_ENCOUNTER_MEASURES_SQL = SILVER_CTE + f"""
SELECT md5(concat_ws(chr(1), source_file, CAST(line_number AS VARCHAR))) AS encounter_id, {_DIAG} AS diagnosis_code,
       md5(coalesce(Payment_Typology_1, 'Unknown')) AS payer_key, Facility_Id AS facility_id,
       {int_sql('Discharge_Year')} AS discharge_year, Total_Charges AS charges, Total_Costs AS costs,
       Length_of_Stay AS length_of_stay, Patient_Disposition AS disposition
FROM silver
"""
