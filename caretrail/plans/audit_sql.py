"""Reference SQL for the load-audit queries, written for DuckDB over the landed tables."""

from __future__ import annotations

from caretrail import schema
from caretrail.plans.audit_views import CODED_FIELDS
from caretrail.plans.reports_sql import int_sql
from caretrail.plans.silver_sql import SILVER_CTE

_RAW_FIELDS = [schema.snake_name(h) for h in schema.DISCHARGE_HEADERS]


def _profile_sql(column: str) -> str:
    bare = f"trim({column}, ' \t')"
    return f"""
SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
       count(*) FILTER ({bare} = '') AS blank_rows, count(*) FILTER ({bare} <> '' AND {bare} <> {column}) AS padded_rows,
       count(DISTINCT {column}) AS distinct_values, max(length({column}))::INT AS max_length,
       (SELECT {column} FROM discharge_rows WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, {column} LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM discharge_rows WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC LIMIT 1), 0) AS top_rows
FROM discharge_rows"""


PROFILE_RAW_COLUMNS_SQL = " UNION ALL ".join(map(_profile_sql, _RAW_FIELDS))

_CODES = [
    "length_of_stay", "discharge_year", "operating_certificate_number", "ccs_diagnosis_code", "ccs_procedure_code",
    "apr_drg_code", "apr_mdc_code", "apr_severity_of_illness_code", "birth_weight",
]
_TYPED = {c: f"TRY_CAST(regexp_replace({c}, '[^0-9.\\-]', '', 'g') AS DOUBLE)" for c in ("total_charges", "total_costs")}
_TYPED |= {c: int_sql(c) for c in _CODES}

VALUES_LOST_IN_CLEANING_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS records, min(source_file) AS first_file
FROM discharge_rows WHERE {c} IS NOT NULL AND {typed} IS NULL GROUP BY {c}"""
    for c, typed in _TYPED.items()
)

FILE_LINEAGE_SQL = SILVER_CTE + """
, files AS (
  SELECT source_file FROM landed_files WHERE feed = 'discharges' UNION SELECT source_file FROM discharge_rows
),
counted AS (
  SELECT source_file, (SELECT landed_at FROM landed_files l WHERE l.source_file = f.source_file AND feed = 'discharges') AS landed_at,
         (SELECT count(*) FROM rec r WHERE r.source_file = f.source_file) AS bronze_rows,
         (SELECT count(*) FROM silver s WHERE s.source_file = f.source_file) AS silver_rows,
         (SELECT count(*) FROM rec r WHERE r.source_file = f.source_file
            AND NOT EXISTS (SELECT 1 FROM facility_latest d WHERE d.Facility_Id = r.Facility_Id)) AS unmatched_rows
  FROM files f
)
SELECT source_file, landed_at, bronze_rows, silver_rows, bronze_rows - silver_rows AS repeated_rows, unmatched_rows FROM counted
"""

LOAD_HISTORY_SQL = """
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY logged_at, run_id) - 1 AS version,
       row_number() OVER (PARTITION BY table_name ORDER BY logged_at DESC, run_id DESC) AS recency,
       logged_at AS loaded_at, operation, batch_id,
       CASE WHEN regexp_full_match(trim(metrics['rows_written']), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(metrics['rows_written']) AS BIGINT) END AS rows_written
FROM load_runs WHERE status = 'SUCCESS'
"""


def _drift_sql(column: str) -> str:
    return f"""
SELECT d.day AS batch_date, '{column}' AS column_name, d.n AS batch_rows, d.earlier AS earlier_rows,
       (SELECT count(DISTINCT {column}) FROM landed WHERE day = d.day
          AND {column} NOT IN (SELECT {column} FROM landed WHERE day < d.day AND {column} IS NOT NULL)) AS new_values,
       (SELECT count({column}) FROM landed WHERE day = d.day
          AND {column} NOT IN (SELECT {column} FROM landed WHERE day < d.day AND {column} IS NOT NULL)) AS new_value_rows,
       (SELECT sum(abs(here / d.n - before / d.earlier)) / 2 FROM (
          SELECT count(*) FILTER (day = d.day) AS here, count(*) FILTER (day < d.day) AS before FROM landed GROUP BY {column})) AS drift
FROM days d WHERE d.earlier > 0"""


BATCH_VALUE_DRIFT_SQL = """
WITH landed AS (SELECT *, file_modified_at::DATE AS day FROM discharge_rows),
days AS (SELECT day, count(*) AS n, (sum(count(*)) OVER (ORDER BY day) - count(*))::BIGINT AS earlier FROM landed GROUP BY day)
""" + " UNION ALL ".join(map(_drift_sql, CODED_FIELDS))
