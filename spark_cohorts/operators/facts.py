"""The three fact tables of the star schema, one row per raw record, repeats kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_cohorts.functions.dates import date_key_or_unknown
from spark_cohorts.functions.numbers import parse_number, to_money
from spark_cohorts.functions.text import blank_to_null
from spark_cohorts.operators.keys import with_surrogate_key

NUMERIC_TYPE = "numeric"
TEXT_TYPE = "text"


def _copy(name: str) -> Column:
    return blank_to_null(F.col(name))


def fact_encounters_columns() -> list[Column]:
    return [
        _copy("Id").alias("encounter_id"),
        _copy("PATIENT").alias("patient_id"),
        _copy("PROVIDER").alias("provider_id"),
        date_key_or_unknown(F.col("START")).alias("start_date_id"),
        date_key_or_unknown(F.col("STOP")).alias("stop_date_id"),
        _copy("ENCOUNTERCLASS").alias("encounter_class"),
        to_money(F.col("BASE_ENCOUNTER_COST")).alias("base_cost"),
        to_money(F.col("TOTAL_CLAIM_COST")).alias("total_cost"),
        _copy("REASONCODE").alias("reason_code"),
    ]


def fact_encounters(encounters: DataFrame) -> DataFrame:
    """Visits with date keys and money typed; costs round half away from zero to cents."""
    return encounters.select(*fact_encounters_columns())


def fact_conditions_columns() -> list[Column]:
    return [
        _copy("PATIENT").alias("patient_id"),
        _copy("ENCOUNTER").alias("encounter_id"),
        date_key_or_unknown(F.col("START")).alias("start_date_id"),
        _copy("CODE").alias("condition_code"),
    ]


def condition_records(conditions: DataFrame) -> DataFrame:
    """fact_conditions without its surrogate key, for consumers that never read the key.

    Numbering rows needs an extra pass over the extract, which Spark cannot prune away on
    its own, so cohorts read this narrower frame instead.
    """
    return conditions.select(*fact_conditions_columns())


def fact_conditions(conditions: DataFrame) -> DataFrame:
    """Diagnosis records numbered 1 to n in input order, with an onset date key."""
    keyed = with_surrogate_key(conditions, "condition_id")
    return keyed.select("condition_id", *fact_conditions_columns())


def fact_observations_columns() -> list[Column]:
    kind = F.col("TYPE")
    return [
        _copy("PATIENT").alias("patient_id"),
        _copy("ENCOUNTER").alias("encounter_id"),
        date_key_or_unknown(F.col("DATE")).alias("date_id"),
        _copy("CODE").alias("observation_code"),
        F.when(kind == F.lit(NUMERIC_TYPE), parse_number(F.col("VALUE"))).alias("numeric_value"),
        F.when(kind == F.lit(TEXT_TYPE), _copy("VALUE")).alias("text_value"),
        _copy("UNITS").alias("units"),
    ]


def fact_observations_unkeyed(observations: DataFrame) -> DataFrame:
    """fact_observations without observation_id, for roll-ups that never read the key."""
    return observations.select(*fact_observations_columns())


def fact_observations(observations: DataFrame) -> DataFrame:
    """Measurements numbered 1 to n in input order; VALUE split into a number or a text by TYPE."""
    keyed = with_surrogate_key(observations, "observation_id")
    return keyed.select("observation_id", *fact_observations_columns())
