"""Column presets for hospital inpatient discharge data.

Everything that names a column of the discharge or facility feeds lives here,
so that jobs take keys and column lists as arguments and the hospital layout
is one preset among possible others.
"""

from __future__ import annotations

import re

# The 35 header names of a discharge file, in their standard order.
DISCHARGE_HEADERS = [
    "Facility Id",
    "Facility Name",
    "Health Service Area",
    "Hospital County",
    "Operating Certificate Number",
    "Permanent Facility Id",
    "Age Group",
    "Zip Code - 3 digits",
    "Gender",
    "Race",
    "Ethnicity",
    "Length of Stay",
    "Type of Admission",
    "Patient Disposition",
    "Discharge Year",
    "CCS Diagnosis Code",
    "CCS Diagnosis Description",
    "CCS Procedure Code",
    "CCS Procedure Description",
    "APR DRG Code",
    "APR DRG Description",
    "APR MDC Code",
    "APR MDC Description",
    "APR Severity of Illness Code",
    "APR Severity of Illness Description",
    "APR Risk of Mortality",
    "APR Medical Surgical Description",
    "Payment Typology 1",
    "Payment Typology 2",
    "Payment Typology 3",
    "Emergency Department Indicator",
    "Total Charges",
    "Total Costs",
    "Birth Weight",
    "Abortion Edit Indicator",
]

# The 13 header names of a facility reference file.
FACILITY_HEADERS = [
    "Facility Id",
    "Facility Name",
    "Facility Type",
    "Hospital County",
    "Health Service Area",
    "Hospital Ownership",
    "Total Beds",
    "Description",
    "Address",
    "City",
    "State",
    "Zip Code",
    "Phone",
]

# Characters that a cleaned column name may not contain; each run becomes one "_".
_NAME_BREAKS = re.compile(r"[ ,;{}()=\t\n]+")

# Renames applied after cleaning: the zip header keeps its hyphen otherwise.
DEFAULT_RENAMES = {"Zip_Code_-_3_digits": "Zip_Code_3_digits"}


def clean_column_name(name: str, renames: dict[str, str] | None = None) -> str:
    """Header name to a storage-safe column name.

    Spaces, ``,;{}()=``, tabs and newlines become ``_``; runs collapse and the
    ends are stripped.  Hyphens survive, so ``Zip Code - 3 digits`` becomes
    ``Zip_Code_-_3_digits`` before ``renames`` apply.
    """
    cleaned = _NAME_BREAKS.sub("_", name)
    cleaned = re.sub("_+", "_", cleaned).strip("_")
    mapping = DEFAULT_RENAMES if renames is None else renames
    return mapping.get(cleaned, cleaned)


def snake_name(name: str) -> str:
    """Header name in lower case with every other run of characters as ``_``."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


DISCHARGE_FIELDS = [clean_column_name(h) for h in DISCHARGE_HEADERS]
FACILITY_FIELDS = [clean_column_name(h) for h in FACILITY_HEADERS]

# Facility attributes carried onto encounters, prefixed with "facility_".
FACILITY_PREFIX = "facility_"
FACILITY_ATTRIBUTES = [f for f in FACILITY_FIELDS if f != "Facility_Id"]
ENRICHED_FACILITY_COLUMNS = [FACILITY_PREFIX + f for f in FACILITY_ATTRIBUTES]

# Keys.
COHORT_KEY = ["Facility_Id", "Age_Group", "Gender"]
PATIENT_FIELDS = ["Age_Group", "Gender", "Race", "Ethnicity", "Zip_Code_3_digits"]
MERGE_KEY_6 = [
    "Facility_Id",
    "Discharge_Year",
    "Age_Group",
    "Gender",
    "CCS_Diagnosis_Code",
    "APR_DRG_Code",
]
MERGE_KEY_11 = [
    "Facility_Id",
    "Operating_Certificate_Number",
    "Discharge_Year",
    "Age_Group",
    "Gender",
    "Race",
    "Ethnicity",
    "Zip_Code_3_digits",
    "CCS_Diagnosis_Code",
    "CCS_Procedure_Code",
    "Length_of_Stay",
]
BUSINESS_KEY = list(DISCHARGE_FIELDS)

# Lineage columns every record carries from its landed file.
SOURCE_FILE = "source_file"
LINE_NUMBER = "line_number"
LANDED_AT = "landed_at"

# Silver audit columns.
SILVER_AUDIT = ["silver_load_timestamp", "silver_batch_id", "source_system"]

# Quality-gate defaults (percent thresholds; a rate fails only when above).
NULL_RATE_COLUMNS = [
    "Facility_Id",
    "facility_Facility_Name",
    "Discharge_Year",
    "Age_Group",
    "Gender",
    "Patient_Disposition",
]
NULL_RATE_THRESHOLD = 5.0
DUPLICATE_RATE_THRESHOLD = 10.0
NEGATIVE_RATE_COLUMNS = ["Total_Charges", "Total_Costs"]
NEGATIVE_RATE_THRESHOLD = 0.5

# Outcome and admission labels matched exactly by the profile counts.
EMERGENCY_ADMISSION = "Emergency"
ED_YES = "Y"
HOME_DISPOSITION = "Home or Self Care"
SNF_MARKER = "Skilled Nursing"
HOSPITAL_MARKER = "Hospital"
EXPIRED_DISPOSITION = "Expired"

# Mortality risk and severity labels, worst first.
RISK_LEVELS = ["Extreme", "Major", "Moderate", "Minor"]

# Control table.
CONTROL_COLUMNS = [
    "table_name",
    "layer",
    "watermark_column",
    "watermark_value",
    "last_batch_id",
    "last_batch_record_count",
    "total_record_count",
    "last_updated",
    "status",
    "metadata",
]

# Gold partition layout.
GOLD_PARTITIONS = ["encounter_discharge_year", "patient_age_group"]
