"""The four dimensions of the star schema, built from raw extracts.

Builders take DataFrames from `sources.extracts.read_extract` and return lazy DataFrames in
warehouse column order; they do no I/O and never collect data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_cohorts.functions.dates import (
    DEFAULT_FIRST_DAY,
    DEFAULT_LAST_DAY,
    UNKNOWN_DATE,
    date_parts,
    iso_date,
    leading_iso_date,
)
from spark_cohorts.functions.text import blank_to_null, clean_zip
from spark_cohorts.operators.keys import first_by_order, with_surrogate_key

# Vocabulary tags, assigned by source table rather than by the form of the code.
CONDITION_VOCABULARY = "SNOMED-CT"
OBSERVATION_VOCABULARY = "LOINC"
UNKNOWN_MARITAL_STATUS = "Unknown"
# Orders conditions rows (source 0) before observations rows (source 1) in one long.
SOURCE_ORDER_STRIDE = 1 << 62


def _copy(name: str) -> Column:
    return blank_to_null(F.col(name))


def dim_patients_columns() -> list[Column]:
    return [
        _copy("Id").alias("patient_id"),
        _copy("FIRST").alias("first_name"),
        _copy("LAST").alias("last_name"),
        _copy("GENDER").alias("gender"),
        _copy("RACE").alias("race"),
        _copy("ETHNICITY").alias("ethnicity"),
        F.coalesce(_copy("MARITAL"), F.lit(UNKNOWN_MARITAL_STATUS)).alias("marital_status"),
        iso_date(F.col("BIRTHDATE")).alias("birth_date"),
        _copy("CITY").alias("city"),
        _copy("STATE").alias("state"),
        clean_zip(F.col("ZIP")).alias("zip"),
        F.lit(None).cast("double").alias("risk_score"),
    ]


def dim_patients(patients: DataFrame) -> DataFrame:
    """One row per raw patient record, repeats and missing ids kept; risk_score is empty."""
    return patients.select(*dim_patients_columns())


def dim_providers_columns() -> list[Column]:
    return [
        _copy("Id").alias("provider_id"),
        _copy("NAME").alias("name"),
        _copy("SPECIALITY").alias("specialty"),
        _copy("ORGANIZATION").alias("organization_id"),
        _copy("CITY").alias("city"),
        _copy("STATE").alias("state"),
    ]


def dim_providers(providers: DataFrame) -> DataFrame:
    """One row per raw provider record with renamed columns, values copied as written."""
    return providers.select(*dim_providers_columns())


def dim_clinical_codes(conditions: DataFrame, observations: DataFrame | None) -> DataFrame:
    """One row per distinct code over conditions and observations.

    With `observations=None` the dictionary covers the condition codes only. For anything
    joined on condition codes (cohorts, diagnoses) that is the same dictionary: a code that
    occurs in conditions always takes its description from conditions, and codes seen only
    in observations never match a condition. It spares a scan of the largest extract.

    The description is that of the code's first conditions row in input order, or of its
    first observations row when the code never occurs in conditions; a null description on
    that row is kept. The vocabulary follows the winning source.

    Input order is packed into one long (source, then the row's surrogate key), so the
    heavy step is a hash aggregate over distinct (code, description, source) keeping the
    smallest order, combined map-side; no row-level sort is needed. Choosing one
    description per code then runs over that small table.
    """

    def tagged(df: DataFrame, source: int) -> DataFrame:
        keyed = with_surrogate_key(df, "_k")
        return keyed.select(
            _copy("CODE").alias("code"),
            _copy("DESCRIPTION").alias("description"),
            F.lit(source).alias("source"),
            (F.lit(source).cast("long") * F.lit(SOURCE_ORDER_STRIDE) + F.col("_k")).alias("_order"),
        )

    both = tagged(conditions, 0)
    if observations is not None:
        both = both.unionByName(tagged(observations, 1))
    both = both.filter(F.col("code").isNotNull())
    pairs = both.groupBy("code", "description", "source").agg(F.min("_order").alias("_order"))
    first = first_by_order(pairs, ["code"], ["description", "source"], F.col("_order"))
    return first.select(
        "code",
        "description",
        F.when(F.col("source") == 0, F.lit(CONDITION_VOCABULARY))
        .otherwise(F.lit(OBSERVATION_VOCABULARY))
        .alias("code_type"),
    )


def encounter_date_bounds(encounters: DataFrame) -> DataFrame:
    """One row: the earliest valid START day and the latest valid STOP day, each with a fallback."""
    return encounters.agg(
        F.coalesce(F.min(leading_iso_date(F.col("START"))), F.lit(DEFAULT_FIRST_DAY)).alias("first_day"),
        F.coalesce(F.max(leading_iso_date(F.col("STOP"))), F.lit(DEFAULT_LAST_DAY)).alias("last_day"),
    )


def calendar(bounds: DataFrame, first: str = "first_day", last: str = "last_day") -> DataFrame:
    """One row per day from `first` to `last` inclusive of a one-row bounds frame; none if reversed."""
    days = bounds.filter(F.col(first) <= F.col(last)).select(
        F.explode(F.sequence(F.col(first), F.col(last))).alias("_day")
    )
    return days.select(*date_parts(F.col("_day")))


def encounter_calendar(encounters: DataFrame) -> DataFrame:
    """The calendar between the encounter date bounds, without the unknown-date row."""
    return calendar(encounter_date_bounds(encounters))


def known_date_span(
    encounters: DataFrame, conditions: DataFrame | None, observations: DataFrame | None
) -> DataFrame:
    """One row, `lo` and `hi`: the earliest and latest valid date of the given tables, null when they have none.

    Each table is reduced to one row by its own global aggregate (combined map-side), so the
    scans run in parallel and only one row per table meets at the end. Tables passed as None
    are left out, for a calendar that only has to cover the others.
    """

    def span(df: DataFrame, columns: list[str]) -> DataFrame:
        days = [leading_iso_date(F.col(c)) for c in columns]
        lo = F.least(*days) if len(days) > 1 else days[0]
        hi = F.greatest(*days) if len(days) > 1 else days[0]
        return df.agg(F.min(lo).alias("lo"), F.max(hi).alias("hi"))

    spans = span(encounters, ["START", "STOP"])
    if conditions is not None:
        spans = spans.unionByName(span(conditions, ["START"]))
    if observations is not None:
        spans = spans.unionByName(span(observations, ["DATE"]))
    return spans.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def fact_calendar(span: DataFrame) -> DataFrame:
    """Every day of a one-row span, or of the default bounds, plus the 1900-01-01 unknown-date row."""
    bounds = span.select(
        F.coalesce("lo", F.lit(DEFAULT_FIRST_DAY)).alias("first_day"),
        F.coalesce("hi", F.lit(DEFAULT_LAST_DAY)).alias("last_day"),
    )
    unknown = F.lit(UNKNOWN_DATE)
    sentinel = bounds.filter(~unknown.between(F.col("first_day"), F.col("last_day"))).select(
        *date_parts(unknown.alias("_day"))
    )
    return calendar(bounds).unionByName(sentinel)


def dim_date(encounters: DataFrame, conditions: DataFrame | None, observations: DataFrame | None) -> DataFrame:
    """Every day between the earliest and latest fact date, plus the unknown-date row.

    Passing None for conditions or observations gives the calendar that covers the other
    tables' dates, enough for a roll-up of encounters and cheaper to build.
    """
    return fact_calendar(known_date_span(encounters, conditions, observations))
