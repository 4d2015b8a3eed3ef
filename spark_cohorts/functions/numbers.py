"""Numeric parsing rules as Column expressions.

A number is an optional sign, digits, an optional fraction and an optional exponent, with no
blanks, thousands separators, `NaN` or type suffixes. The regular expression guards the cast,
which on its own would accept `1d`, `2f`, `NaN` and surrounding blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_cohorts.functions.text import blank_to_null

NUMBER = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"

MONEY_TYPE = "decimal(10,2)"


def is_number(text: Column) -> Column:
    return F.coalesce(blank_to_null(text).rlike(NUMBER), F.lit(False))


def parse_number(text: Column) -> Column:
    """Text as a double when it is a plain number, else null."""
    return F.when(is_number(text), text.try_cast("double"))


def to_money(text: Column) -> Column:
    """Text as DECIMAL(10,2), rounded half away from zero; null when not a number or too large."""
    return F.when(is_number(text), text.try_cast(MONEY_TYPE))
