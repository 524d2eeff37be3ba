"""Reference SQL for comparisons with peers and for the public extract, written for DuckDB over the landed tables."""

from __future__ import annotations

from caretrail.plans.release import GIVEN_UP, PATIENT_FIELDS
from caretrail.plans.reports_sql import int_sql
from caretrail.plans.silver_sql import SILVER_CTE

_CODED = SILVER_CTE + f"""
, coded AS (
  SELECT *, {int_sql('APR_DRG_Code')} AS drg_code, {int_sql('APR_Severity_of_Illness_Code')} AS severity_code FROM silver
)"""

COST_OUTLIERS_SQL = _CODED + """
, ranked AS (
  SELECT *, count(*) OVER (PARTITION BY drg_code, severity_code) AS peers,
         count(*) OVER (PARTITION BY drg_code, severity_code ORDER BY Total_Costs) AS upto
  FROM coded WHERE Total_Costs IS NOT NULL
),
quartiles AS (
  SELECT drg_code, severity_code, min(Total_Costs) FILTER (4 * upto >= peers) AS q1,
         min(Total_Costs) FILTER (2 * upto >= peers) AS median_cost, min(Total_Costs) FILTER (4 * upto >= 3 * peers) AS q3
  FROM ranked GROUP BY ALL
)
SELECT source_file, line_number, Facility_Id AS facility_id, r.drg_code, r.severity_code, Total_Costs AS costs, peers,
       median_cost, q3 + 3 * (q3 - q1) AS cost_limit
FROM ranked r JOIN quartiles q
  ON r.drg_code IS NOT DISTINCT FROM q.drg_code AND r.severity_code IS NOT DISTINCT FROM q.severity_code
WHERE Total_Costs > q3 + 3 * (q3 - q1) + 0.001
"""

FACILITY_BENCHMARK_SQL = _CODED + """
, expected AS (
  SELECT *, avg(Length_of_Stay) OVER peers AS mean_stay, avg(Total_Costs) OVER peers AS mean_costs,
         avg((Patient_Disposition IS NOT DISTINCT FROM 'Expired')::INT) OVER peers AS death_rate
  FROM coded WINDOW peers AS (PARTITION BY drg_code, severity_code)
),
totals AS (
  SELECT Facility_Id AS facility_id, count(*) AS cases, coalesce(sum(Length_of_Stay), 0)::BIGINT AS stay_days,
         coalesce(sum(mean_stay) FILTER (Length_of_Stay IS NOT NULL), 0) AS expected_stay_days,
         coalesce(sum(Total_Costs), 0) AS costs, coalesce(sum(mean_costs) FILTER (Total_Costs IS NOT NULL), 0) AS expected_costs,
         count(*) FILTER (Patient_Disposition = 'Expired') AS deaths, sum(death_rate) AS expected_deaths
  FROM expected GROUP BY ALL
)
SELECT facility_id, cases, stay_days, expected_stay_days, stay_days / nullif(expected_stay_days, 0) AS stay_index,
       costs, expected_costs, costs / nullif(expected_costs, 0) AS cost_index,
       deaths, expected_deaths, deaths / nullif(expected_deaths, 0) AS death_index
FROM totals
"""

# Step by step: rows whose combination occurs 11 times leave, and the others hide one more field.
PUBLIC_RELEASE_SQL = SILVER_CTE + ", left0 AS (SELECT * FROM silver)"
for _step in range(len(GIVEN_UP) + 1):
    _alike = f"count(*) OVER (PARTITION BY {', '.join(PATIENT_FIELDS)})"
    PUBLIC_RELEASE_SQL += f", released{_step} AS (SELECT * FROM left{_step} QUALIFY {_alike} >= 11)"
    if _step < len(GIVEN_UP):
        PUBLIC_RELEASE_SQL += (
            f", left{_step + 1} AS (SELECT * REPLACE ('*' AS {GIVEN_UP[_step]}) FROM left{_step} QUALIFY {_alike} < 11)"
        )
PUBLIC_RELEASE_SQL += f"""
SELECT {", ".join(f"{f} AS {f.lower()}" for f in PATIENT_FIELDS)}, {int_sql('Discharge_Year')} AS discharge_year,
       {int_sql('CCS_Diagnosis_Code')} AS diagnosis_code, Length_of_Stay AS length_of_stay,
       Total_Charges AS total_charges, Total_Costs AS total_costs
FROM ({" UNION ALL ".join(f"SELECT * FROM released{k}" for k in range(len(GIVEN_UP) + 1))})
"""
