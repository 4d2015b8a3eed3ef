"""Column-level rules shared by every table builder: dates, numbers, text, codes, risk."""

from spark_cohorts.functions.codes import DIABETES_CODES, DIABETES_PATTERN, code_matches
from spark_cohorts.functions.dates import (
    UNKNOWN_DATE_KEY,
    age_fractional,
    age_in_years,
    as_date,
    date_key,
    date_key_or_unknown,
    date_parts,
    iso_date,
    leading_iso_date,
)
from spark_cohorts.functions.numbers import is_number, parse_number, to_money
from spark_cohorts.functions.risk import mock_label, risk_probability, seeded_uniform
from spark_cohorts.functions.text import blank_to_null, clean_zip, present

__all__ = [
    "DIABETES_CODES",
    "DIABETES_PATTERN",
    "UNKNOWN_DATE_KEY",
    "age_fractional",
    "age_in_years",
    "as_date",
    "blank_to_null",
    "clean_zip",
    "code_matches",
    "date_key",
    "date_key_or_unknown",
    "date_parts",
    "is_number",
    "iso_date",
    "leading_iso_date",
    "mock_label",
    "parse_number",
    "present",
    "risk_probability",
    "seeded_uniform",
    "to_money",
]
