"""Reference SQL for the year dimension, written for DuckDB over the landed tables."""

from __future__ import annotations

from caretrail.plans.reports_sql import int_sql
from caretrail.plans.silver_sql import SILVER_CTE

YEAR_DIMENSION_SQL = SILVER_CTE + f"""
SELECT {int_sql('Discharge_Year')} AS discharge_year, CAST({int_sql('Discharge_Year')} AS VARCHAR) AS year_label,
       count(*) AS encounters, count(DISTINCT (Facility_Id, Age_Group, Gender)) AS cohorts,
       count(DISTINCT Facility_Id) AS facilities
FROM silver WHERE {int_sql('Discharge_Year')} IS NOT NULL GROUP BY 1
"""
