"""Reference SQL for the load-bookkeeping queries, written for DuckDB over the landed tables."""

from __future__ import annotations

from caretrail import schema
from caretrail.plans.reports_sql import int_sql
from caretrail.plans.silver_sql import SILVER_CTE

CURRENT_WATERMARKS_SQL = """
SELECT table_name, watermark_column, watermark_value FROM load_control
"""

LAST_BATCH_INFO_SQL = """
SELECT table_name, watermark_column, last_batch_id, last_batch_record_count, total_record_count,
       watermark_value, status, last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY last_updated DESC, watermark_column ASC) AS rn
      FROM load_control)
WHERE rn = 1
"""

CONTROL_STATUS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_updated DESC, table_name ASC, watermark_column ASC) AS INTEGER) AS position,
       table_name, layer, watermark_column, watermark_value, last_batch_id, status, last_updated,
       CASE WHEN metadata IS NULL THEN NULL ELSE
         (SELECT '{' || string_agg(to_json(k) || ':' || to_json(v), ',' ORDER BY k) || '}'
          FROM (SELECT unnest(map_keys(metadata)) AS k, unnest(map_values(metadata)) AS v)) END AS metadata_json
FROM load_control
"""

WATERMARK_ADVANCE_CHECK_SQL = """
SELECT table_name, watermark_column, watermark_value AS previous_mark,
       (SELECT max(file_modified_at) FROM discharge_rows) AS new_mark,
       CASE WHEN watermark_value IS NULL THEN true
            ELSE coalesce((SELECT max(file_modified_at) FROM discharge_rows) >= watermark_value, false) END AS passed
FROM load_control
WHERE table_name IN ('bronze_discharges', 'silver_encounters', 'gold_cohort_profile')
"""

PENDING_FILES_SQL = f"""
WITH mark AS (SELECT max(watermark_value) AS m FROM load_control
              WHERE table_name = 'bronze_discharges' AND watermark_column = 'bronze_load_timestamp')
SELECT source_file, landed_at, header_line = '{",".join(schema.DISCHARGE_HEADERS)}' AS header_ok
FROM landed_files
WHERE feed = 'discharges' AND ((SELECT m FROM mark) IS NULL OR landed_at > (SELECT m FROM mark))
"""

BATCH_LOAD_STATS_SQL = """
WITH d AS (SELECT CAST(file_modified_at AS DATE) AS batch_date, count(*) AS batch_rows, max(file_modified_at) AS mx
           FROM discharge_rows GROUP BY 1)
SELECT batch_date, batch_rows,
       sum(batch_rows) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_rows,
       max(mx) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_load_time
FROM d
"""

ROWS_BY_BATCH_SQL = """
SELECT source_file, max(file_modified_at) AS landed_at, count(*) AS rows
FROM discharge_rows GROUP BY 1 ORDER BY landed_at DESC, source_file DESC LIMIT 10
"""

AFFECTED_COHORTS_BY_BATCH_SQL = SILVER_CTE + f"""
, b AS (SELECT *, CAST(landed_at AS DATE) AS d FROM enriched),
per_day AS (SELECT d, count(*) AS batch_rows,
                   count(*) FILTER (WHERE {int_sql('Discharge_Year')} < year(d)) AS late_rows
            FROM b GROUP BY d),
touched AS (SELECT DISTINCT d, Facility_Id, Age_Group, Gender FROM b),
first_seen AS (SELECT min(d) AS fd, Facility_Id, Age_Group, Gender FROM b
               GROUP BY {", ".join(schema.DISCHARGE_FIELDS)}),
hist AS (SELECT t.d, count(f.fd) AS n FROM touched t LEFT JOIN first_seen f
         ON t.Facility_Id IS NOT DISTINCT FROM f.Facility_Id AND t.Age_Group IS NOT DISTINCT FROM f.Age_Group
            AND t.Gender IS NOT DISTINCT FROM f.Gender AND f.fd <= t.d
         GROUP BY t.d, t.Facility_Id, t.Age_Group, t.Gender)
SELECT p.d AS batch_date, p.batch_rows, p.late_rows, count(*) AS cohorts, sum(h.n)::BIGINT AS history_rows
FROM per_day p JOIN hist h ON p.d = h.d
GROUP BY p.d, p.batch_rows, p.late_rows
"""
