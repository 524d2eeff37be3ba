"""Reference SQL for the queries that run incremental loads, written for DuckDB over the landed tables."""

from __future__ import annotations

from caretrail import schema
from caretrail.plans.reports_sql import GOLD_CTE
from caretrail.plans.silver_sql import SILVER_CTE

_OLDER = SILVER_CTE.split("rec AS (")[0].rstrip().rstrip(",").replace("WITH fac_ranked", ", old_ranked").replace(
    "FROM facility_rows", "FROM facility_rows WHERE source_file <> (SELECT source_file FROM facility_rows "
    "ORDER BY file_modified_at DESC, source_file DESC LIMIT 1)"
).replace("facility_latest AS", "old_latest AS").replace("FROM fac_ranked", "FROM old_ranked")
_DIFFERS = " + ".join(f"(f.{a} IS DISTINCT FROM o.{a})::INT" for a in schema.FACILITY_ATTRIBUTES)

REFRESH_FACILITY_ATTRIBUTES_SQL = SILVER_CTE + _OLDER + f"""
, compared AS (
  SELECT f.Facility_Id AS facility_id, o.source_file IS NULL AS is_new, {_DIFFERS} AS changed_fields
  FROM facility_latest f LEFT JOIN old_latest o ON f.Facility_Id IS NOT DISTINCT FROM o.Facility_Id
)
SELECT facility_id, is_new, changed_fields::INT AS changed_fields,
       (SELECT count(*) FROM silver s WHERE s.Facility_Id = c.facility_id) AS encounters
FROM compared c WHERE is_new OR changed_fields > 0
"""

# By default the batch is the newest landing day, so the table afterwards covers every record.
REFRESH_GOLD_BATCH_SQL = GOLD_CTE + """
, batch AS (
  SELECT DISTINCT Facility_Id, Age_Group, Gender FROM rec
  WHERE landed_at::DATE = (SELECT max(landed_at::DATE) FROM rec)
),
placed AS (
  SELECT source_file, line_number, Facility_Id, Age_Group, Gender, year_int::INT AS discharge_year,
         (row_number() OVER w)::INT AS encounter_sequence_number,
         round(coalesce(sum(CAST(Total_Charges AS DECIMAL(18,4))) OVER w, 0), 2)::DOUBLE AS cumulative_charges,
         encounters, lifetime_total_charges,
         EXISTS (SELECT 1 FROM batch b WHERE b.Facility_Id IS NOT DISTINCT FROM g.Facility_Id
                 AND b.Age_Group IS NOT DISTINCT FROM g.Age_Group AND b.Gender IS NOT DISTINCT FROM g.Gender) AS recomputed
  FROM gold g
  WINDOW w AS (PARTITION BY Facility_Id, Age_Group, Gender ORDER BY year_int NULLS FIRST, source_file, line_number
               ROWS UNBOUNDED PRECEDING)
)
SELECT *, (SELECT count(*) FROM batch) AS cohorts_recomputed,
       (SELECT count(*) FROM (SELECT DISTINCT discharge_year, Age_Group FROM placed WHERE recomputed)) AS partitions_rewritten
FROM placed
"""

APPEND_NEW_COLUMNS_SQL = SILVER_CTE + """
, batch AS (SELECT max(landed_at::DATE) AS day FROM rec)
SELECT source_file, line_number, Facility_Id, Gender, Total_Charges, Length_of_Stay,
       CASE WHEN landed_at::DATE = day THEN facility_Facility_Name END AS facility_Facility_Name,
       CASE WHEN landed_at::DATE = day THEN facility_Total_Beds END AS facility_Total_Beds
FROM enriched, batch
"""

# By default the first file by path is withdrawn: gold is that of the other files' records.
WITHDRAW_FILES_SQL = GOLD_CTE.replace(
    "FROM discharge_rows", "FROM discharge_rows WHERE source_file <> (SELECT min(source_file) FROM discharge_rows)"
) + """
SELECT source_file, line_number, Facility_Id, Age_Group, Gender, (row_number() OVER w)::INT AS encounter_sequence_number,
       round(coalesce(sum(CAST(Total_Charges AS DECIMAL(18,4))) OVER w, 0), 2)::DOUBLE AS cumulative_charges,
       encounters, lifetime_total_charges
FROM gold
WINDOW w AS (PARTITION BY Facility_Id, Age_Group, Gender ORDER BY year_int NULLS FIRST, source_file, line_number
             ROWS UNBOUNDED PRECEDING)
"""
