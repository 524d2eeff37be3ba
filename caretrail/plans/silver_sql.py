"""Reference SQL for the silver layer, written for DuckDB over the landed tables.

These statements restate what the silver queries compute in plain SQL over
the views ``discharge_rows``, ``facility_rows``, ``landed_files`` and
``load_control``; the tests run both and compare.  ``SILVER_CTE`` ends with
the relations ``facility_latest``, ``enriched`` (cleaned records, repeats
kept) and ``silver`` (one row per distinct record).
"""

from __future__ import annotations

from caretrail import schema

_INT_TEXT = r"\s*[+-]?[0-9]+\s*"


def _int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_INT_TEXT}') THEN TRY_CAST(trim({expr}, ' \t\n\r') AS INTEGER) END"


def _record_column(header: str) -> str:
    snake = schema.snake_name(header)
    name = schema.clean_column_name(header)
    if name in ("Total_Charges", "Total_Costs"):
        return f"TRY_CAST(regexp_replace({snake}, '[^0-9.\\-]', '', 'g') AS DOUBLE) AS {name}"
    if name == "Length_of_Stay":
        return f"{_int_sql(snake)} AS {name}"
    if name == "Gender":
        return (
            f"CASE upper(trim({snake})) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' "
            f"ELSE {snake} END AS {name}"
        )
    return f"{snake} AS {name}"


def _facility_column(header: str) -> str:
    snake = schema.snake_name(header)
    name = schema.clean_column_name(header)
    if name == "Total_Beds":
        return f"{_int_sql(f'trim({snake})')} AS {name}"
    return f"trim({snake}) AS {name}"


_FIELDS = ", ".join(schema.DISCHARGE_FIELDS)
_FAC_ATTRS = ", ".join(f"f.{a} AS facility_{a}" for a in schema.FACILITY_ATTRIBUTES)

SILVER_CTE = f"""
WITH fac_ranked AS (
  SELECT {", ".join(_facility_column(h) for h in schema.FACILITY_HEADERS)}, source_file,
         row_number() OVER (PARTITION BY trim(facility_id)
                            ORDER BY file_modified_at DESC, line_number DESC) AS fac_rank
  FROM facility_rows
),
facility_latest AS (SELECT * EXCLUDE (fac_rank) FROM fac_ranked WHERE fac_rank = 1),
rec AS (
  SELECT source_file, line_number, file_modified_at AS landed_at,
         {", ".join(_record_column(h) for h in schema.DISCHARGE_HEADERS)}
  FROM discharge_rows
),
enriched AS (
  SELECT r.*, {_FAC_ATTRS}
  FROM rec r LEFT JOIN facility_latest f ON r.Facility_Id = f.Facility_Id
),
dup_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_FIELDS} ORDER BY source_file, line_number) AS dup_rank
  FROM enriched
),
silver AS (SELECT * EXCLUDE (dup_rank) FROM dup_ranked WHERE dup_rank = 1)
"""

BUILD_SILVER_SQL = (
    SILVER_CTE
    + """
SELECT Facility_Id, Facility_Name, Age_Group, Zip_Code_3_digits, Gender, Race, Length_of_Stay,
       Discharge_Year, CCS_Diagnosis_Code, Payment_Typology_1, Patient_Disposition,
       Total_Charges, Total_Costs, facility_Facility_Name, facility_Total_Beds,
       facility_Hospital_Ownership, source_file
FROM silver
"""
)

FACILITY_LATEST_SQL = (
    SILVER_CTE
    + """
SELECT Facility_Id AS facility_id, Facility_Name AS facility_name, Facility_Type AS facility_type,
       Hospital_County AS hospital_county, Health_Service_Area AS health_service_area,
       Hospital_Ownership AS hospital_ownership, Total_Beds AS total_beds, Description AS description,
       Address AS address, City AS city, State AS state, Zip_Code AS zip_code, Phone AS phone, source_file
FROM facility_latest
"""
)

FACILITY_JOIN_COVERAGE_SQL = """
WITH fac AS (SELECT DISTINCT trim(facility_id) AS fid FROM facility_rows),
j AS (SELECT d.facility_id, f.fid FROM discharge_rows d LEFT JOIN fac f ON d.facility_id = f.fid)
SELECT count(fid) AS matched, count(*) AS total,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(fid) / count(*), 2) END AS pct
FROM j
"""


def _check_select(check: str, subject: str, violations: str, threshold: float, source: str) -> str:
    return (
        f"SELECT '{check}' AS \"check\", '{subject}' AS subject, {violations} AS violations, "
        f"count(*) AS total, CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * ({violations}) / count(*), 2) END AS pct, "
        f"{float(threshold)} AS threshold, "
        f"(CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * ({violations}) / count(*), 2) END) <= {float(threshold)} AS passed "
        f"FROM {source}"
    )


SILVER_QUALITY_GATES_SQL = (
    SILVER_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        [_check_select("null_rate", c, f"(count(*) FILTER (WHERE {c} IS NULL))", 5, "enriched") for c in schema.NULL_RATE_COLUMNS]
        + [
            _check_select(
                "duplicate_rate", "business_row", "count(*) - (SELECT count(*) FROM silver)", 10, "enriched"
            )
        ]
        + [_check_select("negative_rate", c, f"(count(*) FILTER (WHERE {c} < 0))", 0.5, "enriched") for c in schema.NEGATIVE_RATE_COLUMNS]
    )
)

SILVER_UNIQUE_CHECK_SQL = (
    SILVER_CTE
    + "\n"
    + _check_select("unique", "business_row", "count(*) - (SELECT count(*) FROM (SELECT DISTINCT "
                    + _FIELDS + " FROM silver))", 0, "silver")
    + "\nUNION ALL\n"
    + _check_select("unique", "merge_key_6", "count(*) - (SELECT count(*) FROM (SELECT DISTINCT "
                    + ", ".join(schema.MERGE_KEY_6) + " FROM silver))", 0, "silver")
)

DISTINCT_COHORTS_SQL = (
    SILVER_CTE
    + """
SELECT Discharge_Year, count(*) AS rows,
       count(DISTINCT (Facility_Id, Age_Group, Gender)) AS cohorts,
       count(DISTINCT (Age_Group, Gender, Race, Ethnicity, Zip_Code_3_digits)) AS patients
FROM silver GROUP BY Discharge_Year
"""
)

ZIP_DISTRIBUTION_SQL = (
    SILVER_CTE
    + """
SELECT Zip_Code_3_digits AS zip_code_3_digits, count(*) AS rows FROM silver GROUP BY 1
"""
)

UNIQUE_PATIENTS_SQL = (
    SILVER_CTE
    + """
SELECT count(DISTINCT concat_ws('_', Age_Group, Gender, Race, Ethnicity, Zip_Code_3_digits)) AS unique_patients
FROM silver
"""
)
