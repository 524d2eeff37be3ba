"""Reference SQL for the data-quality checks, written for DuckDB over the landed tables."""

from __future__ import annotations

from caretrail.plans.reports_sql import ENCOUNTER_RUNNING_TOTALS_SQL, GOLD_CTE, int_sql


def _check(check: str, subject: str, violations: str, source: str) -> str:
    pct = f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * ({violations}) / count(*), 2) END"
    return (
        f"SELECT '{check}' AS \"check\", '{subject}' AS subject, ({violations})::BIGINT AS violations, "
        f"count(*) AS total, {pct} AS pct, 0.0 AS threshold, ({pct}) <= 0.0 AS passed FROM {source}"
    )


GOLD_NOT_NULL_CHECK_SQL = GOLD_CTE + "\n" + "\nUNION ALL\n".join(
    _check("not_null", c, f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '')", "gold")
    for c in ["Age_Group", "Gender", "Race", "Ethnicity", "Payment_Typology_1", "Patient_Disposition", "Facility_Name"]
)

GOLD_ACCEPTED_VALUES_CHECK_SQL = GOLD_CTE + "\n" + "\nUNION ALL\n".join(
    [
        _check("accepted_values", "Gender", "count(*) FILTER (WHERE Gender NOT IN ('Male', 'Female', 'U'))", "gold"),
        _check(
            "accepted_values",
            "Type_of_Admission",
            "count(*) FILTER (WHERE Type_of_Admission NOT IN "
            "('Emergency', 'Elective', 'Urgent', 'Newborn', 'Trauma', 'Not Available'))",
            "gold",
        ),
        _check(
            "accepted_values",
            "Emergency_Department_Indicator",
            "count(*) FILTER (WHERE Emergency_Department_Indicator NOT IN ('Y', 'N'))",
            "gold",
        ),
        _check(
            "accepted_values",
            "APR_Risk_of_Mortality",
            "count(*) FILTER (WHERE APR_Risk_of_Mortality NOT IN ('Minor', 'Moderate', 'Major', 'Extreme'))",
            "gold",
        ),
        _check("accepted_values", "data_quality_score",
               "count(*) FILTER (WHERE quality_score NOT IN (40, 60, 80, 100))", "gold"),
    ]
)

GOLD_RANGE_CHECK_SQL = GOLD_CTE + "\n" + "\nUNION ALL\n".join(
    [
        _check("range", "Total_Charges", "count(*) FILTER (WHERE Total_Charges < 0)", "gold"),
        _check("range", "Total_Costs", "count(*) FILTER (WHERE Total_Costs < 0)", "gold"),
        _check("range", "Length_of_Stay",
               "count(*) FILTER (WHERE Length_of_Stay < 0 OR Length_of_Stay > 120)", "gold"),
        _check("range", "home_rate", "count(*) FILTER (WHERE home_rate < 0 OR home_rate > 100)", "gold"),
        _check("range", "Discharge_Year", "count(*) FILTER (WHERE year_int > 2025)", "gold"),
    ]
)

_RUN = ENCOUNTER_RUNNING_TOTALS_SQL.replace(
    "SELECT Facility_Id, Age_Group, Gender, source_file, line_number,",
    "SELECT Facility_Id, Age_Group, Gender, source_file, line_number, Total_Charges, lifetime_total_charges,",
)

CHARGE_ORDER_CHECK_SQL = (
    "WITH r AS (" + _RUN + ")\n"
    + _check("order", "current_le_cumulative",
             "count(*) FILTER (WHERE round(CAST(coalesce(Total_Charges, 0) AS DECIMAL(18,4)), 2) > cumulative_charges)",
             "r")
    + "\nUNION ALL\n"
    + _check("order", "cumulative_le_lifetime",
             "count(*) FILTER (WHERE cumulative_charges > lifetime_total_charges)", "r")
)

SEQUENCE_START_CHECK_SQL = (
    "WITH r AS (" + ENCOUNTER_RUNNING_TOTALS_SQL + "), c AS (SELECT min(encounter_sequence_number) AS f FROM r "
    "GROUP BY Facility_Id, Age_Group, Gender)\n"
    "SELECT count(*) AS cohorts, count(*) FILTER (WHERE f <> 1) AS violations, "
    "count(*) FILTER (WHERE f <> 1) = 0 AS passed FROM c"
)

REPORT_RECONCILIATION_SQL = GOLD_CTE + f"""
, ex AS (SELECT count(*)::DOUBLE AS n FROM gold),
yr AS (SELECT count(*)::DOUBLE AS n FROM gold),
age AS (SELECT count(*) AS rows, round(100.0 * count(*) / (SELECT count(*) FROM gold), 1) AS s FROM gold GROUP BY Age_Group),
sev AS (SELECT round(100.0 * count(*) / (SELECT count(*) FROM gold), 1) AS s FROM gold GROUP BY highest_severity),
mix AS (SELECT count(*) AS rows FROM gold GROUP BY first_payer),
m AS (
  SELECT 'encounters_vs_yearly' AS metric, (SELECT n FROM ex) AS report_value, (SELECT n FROM yr) AS direct_value
  UNION ALL SELECT 'encounters_vs_demographics', (SELECT n FROM ex), (SELECT sum(rows)::DOUBLE FROM age)
  UNION ALL SELECT 'encounters_vs_payer_mix', (SELECT n FROM ex), (SELECT sum(rows)::DOUBLE FROM mix)
  UNION ALL SELECT 'shares_age_group', 100.0, (SELECT sum(s)::DOUBLE FROM age)
  UNION ALL SELECT 'shares_severity', 100.0, (SELECT sum(s)::DOUBLE FROM sev)
)
SELECT metric, report_value, direct_value,
       CASE WHEN report_value = 0 AND direct_value = 0 THEN 0.0
            ELSE abs(report_value - direct_value) / abs(direct_value) END AS rel_diff,
       (CASE WHEN report_value = 0 AND direct_value = 0 THEN 0.0
            ELSE abs(report_value - direct_value) / abs(direct_value) END) <= 0.001 AS passed
FROM m
"""
