"""Diagnosis cohorts: patients joined to their diagnoses and filtered by code.

Plan shape, chosen for large fact tables:

1. the code dimension is filtered to qualifying codes first; that small side is counted and
   broadcast into the conditions scan (no shuffle of conditions for the code join);
2. the matching diagnoses are reduced to distinct (patient, diagnosis, onset) triples,
   combined map-side, so a patient with a huge number of repeated records shrinks before
   any shuffle;
3. only then are they joined to the patient dimension, which is never hinted for broadcast
   (Spark's own size threshold may still broadcast a small one);
4. with the shuffle join used for a large patient dimension, the final distinct runs in the
   join's partitions (its keys include patient_id) and adds no further exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.functions.codes import DIABETES_CODES, DIABETES_PATTERN, code_matches
from spark_cohorts.functions.dates import age_in_years
from spark_cohorts.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast

COHORT_COLUMNS = (
    "patient_id",
    "first_name",
    "last_name",
    "gender",
    "age",
    "city",
    "state",
    "risk_score",
    "diagnosis",
    "start_date_id",
)


def patient_diagnoses(dim_patients: DataFrame, fact_conditions: DataFrame, dim_codes: DataFrame) -> DataFrame:
    """Every diagnosis record joined to each patient row with its id and to its code.

    Records of unknown patients or codes drop out; null keys match nothing.
    """
    codes = bounded_broadcast(
        dim_codes.select(
            F.col("code").alias("condition_code"), F.col("description").alias("diagnosis"), "code_type"
        ),
        MAX_BROADCAST_CODES,
    )
    dx = fact_conditions.select("patient_id", "condition_id", "condition_code", "start_date_id").join(
        codes, "condition_code", "inner"
    )
    patients = dim_patients.select("patient_id").filter(F.col("patient_id").isNotNull())
    return dx.join(patients, "patient_id", "inner").select(
        "patient_id", "condition_id", "condition_code", "diagnosis", "code_type", "start_date_id"
    )


def diagnosis_cohort(
    dim_patients: DataFrame,
    fact_conditions: DataFrame,
    dim_codes: DataFrame,
    pattern: str,
    codes: Sequence[str] = (),
    as_of=None,
) -> DataFrame:
    """Distinct (patient row, diagnosis text, onset day) for codes matching pattern or list.

    A code qualifies when its description contains `pattern` ignoring case or it equals a
    listed code. Age is completed years at `as_of` (default: today), null without a birth
    date.
    """
    qualifying = dim_codes.filter(code_matches(F.col("code"), F.col("description"), pattern, codes)).select(
        F.col("code").alias("condition_code"), F.col("description").alias("diagnosis")
    )
    qualifying = bounded_broadcast(qualifying, MAX_BROADCAST_CODES)
    dx = (
        fact_conditions.select("patient_id", "condition_code", "start_date_id")
        .filter(F.col("patient_id").isNotNull())
        .join(qualifying, "condition_code", "inner")
        .select("patient_id", "diagnosis", "start_date_id")
        .distinct()
    )
    patients = dim_patients.filter(F.col("patient_id").isNotNull()).select(
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        age_in_years(F.col("birth_date"), as_of).alias("age"),
        "city",
        "state",
        "risk_score",
    )
    return dx.join(patients, "patient_id", "inner").select(*COHORT_COLUMNS).distinct()


def diabetes_registry(
    dim_patients: DataFrame, fact_conditions: DataFrame, dim_codes: DataFrame, as_of=None
) -> DataFrame:
    """Patients with an active or historical diabetes-related diagnosis."""
    return diagnosis_cohort(dim_patients, fact_conditions, dim_codes, DIABETES_PATTERN, DIABETES_CODES, as_of)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a cohort as `global_temp.<name>` for all sessions of this application."""
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.table(f"global_temp.{name}")
