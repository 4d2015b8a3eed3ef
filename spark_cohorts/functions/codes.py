"""Diagnosis code selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The diabetes cohort: a description containing this text in any case, or one of these codes
# (SNOMED-CT diabetes mellitus and the ICD-10 diabetes categories).
DIABETES_PATTERN = "diabetes"
DIABETES_CODES = ("44054006", "E08", "E09", "E10", "E11", "E13")


def code_matches(code: Column, description: Column, pattern: str, codes: Sequence[str] = ()) -> Column:
    """True when the description contains `pattern` ignoring case, or the code is listed exactly.

    An empty pattern matches every non-null description; an empty list adds no code. The
    pattern is plain text, not a LIKE pattern, so `%` and `_` match themselves.
    """
    by_text = F.contains(F.lower(description), F.lit(pattern.lower()))
    by_code = code.isin(list(codes)) if codes else F.lit(False)
    return F.coalesce(by_text, F.lit(False)) | F.coalesce(by_code, F.lit(False))
