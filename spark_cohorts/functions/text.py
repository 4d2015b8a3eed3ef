"""Text clean-up rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column) -> Column:
    """Empty text counts as missing; everything else, blanks included, is kept as written."""
    return F.nullif(text, F.lit(""))


def clean_zip(text: Column) -> Column:
    """Remove one trailing `.0` left by a float round trip; nothing is padded."""
    return F.regexp_replace(blank_to_null(text), r"\.0\z", "")


def present(text: Column) -> Column:
    """True when a raw value is neither null nor empty."""
    return blank_to_null(text).isNotNull()
