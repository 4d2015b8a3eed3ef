"""Visits, each counted once, and patients as their first record in the extract describes them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.operators.dimensions import dim_patients_columns
from spark_cohorts.operators.keys import first_by_order, with_surrogate_key


def distinct_visits(fact_encounters: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per non-null encounter_id with the given columns; of rows that differ, the smallest."""
    rows = fact_encounters.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id")
    return rows.agg(F.min(F.struct(*columns)).alias("visit")).select("encounter_id", "visit.*")


def first_patient_records(patients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per non-null patient_id with the given dim_patients columns of its first record in the extract."""
    numbered = with_surrogate_key(patients, "input_row").select(*dim_patients_columns(), "input_row")
    known = numbered.where(F.col("patient_id").isNotNull())
    return first_by_order(known, ["patient_id"], columns, F.col("input_row"))
