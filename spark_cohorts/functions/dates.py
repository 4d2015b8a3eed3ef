"""Date rules as Column expressions.

Dates are taken as written: text is cast straight to DATE and never goes through a
timestamp, so the session time zone cannot move a day. Invalid text gives null instead
of raising, whatever the ANSI setting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_cohorts.functions.text import blank_to_null

# Key used by the facts for a missing or unusable date, and its calendar day.
UNKNOWN_DATE_KEY = 19000101
UNKNOWN_DATE = dt.date(1900, 1, 1)

# Fallback calendar bounds when no encounter date is known.
DEFAULT_FIRST_DAY = dt.date(2000, 1, 1)
DEFAULT_LAST_DAY = dt.date(2030, 12, 31)

_YMD = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
ISO_DATE_ONLY = rf"^{_YMD}\z"
ISO_DATE_OR_DATETIME = rf"^{_YMD}({_TIME})?\z"


def as_date(value) -> Column:
    """A date literal from a `datetime.date`, ISO text or an existing Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if value is None:
        return F.current_date()
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(str(value)).cast("date")


def iso_date(text: Column) -> Column:
    """A real calendar date written exactly YYYY-MM-DD, else null."""
    text = blank_to_null(text)
    return F.when(text.rlike(ISO_DATE_ONLY), text.try_cast("date"))


def _is_leading_iso(text: Column) -> Column:
    return F.coalesce(text.rlike(ISO_DATE_OR_DATETIME), F.lit(False))


def leading_iso_date(text: Column) -> Column:
    """The date written at the start of YYYY-MM-DD or YYYY-MM-DDThh:mm[:ss][zone], else null."""
    return F.when(_is_leading_iso(text), F.substring(text, 1, 10).try_cast("date"))


def date_key(day: Column) -> Column:
    """A date as the integer yyyymmdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_key_or_unknown(text: Column) -> Column:
    """Fact date key: yyyymmdd of the written date, or 19000101 when missing or invalid.

    The pattern is tested once; the key arithmetic then reads the same cast date.
    """
    key = date_key(F.substring(text, 1, 10).try_cast("date"))
    return F.coalesce(F.when(_is_leading_iso(text), key), F.lit(UNKNOWN_DATE_KEY))


def is_weekend(day: Column) -> Column:
    """True on Saturday and Sunday (weekday() counts Monday as 0)."""
    return F.weekday(day) >= 5


def date_parts(day: Column) -> list[Column]:
    """The calendar attributes of a day, in dimension column order."""
    return [
        date_key(day).alias("date_id"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.quarter(day).alias("quarter"),
        is_weekend(day).alias("is_weekend"),
    ]


def age_in_years(birth: Column, as_of) -> Column:
    """Completed calendar years from birth to as_of; negative for births after as_of.

    Comparing yyyymmdd keys counts a 29 February birthday on 1 March in common years and
    truncates towards zero, so a birth less than a year ahead gives 0.
    """
    gap = date_key(as_date(as_of)) - date_key(birth)
    return (gap / 10000).cast("int")


def age_fractional(birth: Column, as_of) -> Column:
    """Whole days from birth to as_of divided by 365.25."""
    return F.datediff(as_date(as_of), birth) / F.lit(365.25)
