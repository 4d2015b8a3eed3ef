"""What else registry patients have: their other diagnoses, and their latest laboratory control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.functions.codes import DIABETES_CODES, DIABETES_PATTERN, code_matches
from spark_cohorts.functions.dates import UNKNOWN_DATE_KEY
from spark_cohorts.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast

HBA1C_NAMES = ("glycated hemoglobin", "hemoglobin a1c")
PERCENT = "%"


def _with_registry_flag(dim_codes: DataFrame) -> DataFrame:
    qualifies = code_matches(F.col("code"), F.col("description"), DIABETES_PATTERN, DIABETES_CODES)
    return dim_codes.select(F.col("code").alias("condition_code"), F.col("description").alias("diagnosis"), qualifies.alias("qualifies"))


def registry_patients(dim_patients: DataFrame, fact_conditions: DataFrame, dim_codes: DataFrame) -> DataFrame:
    """The distinct patient_id of the diabetes registry."""
    codes = bounded_broadcast(_with_registry_flag(dim_codes).where("qualifies").select("condition_code"), MAX_BROADCAST_CODES)
    diagnosed = fact_conditions.select("patient_id", "condition_code").join(codes, "condition_code", "left_semi")
    return diagnosed.select("patient_id").distinct().join(dim_patients.select("patient_id"), "patient_id", "left_semi")


def registry_comorbidities(dim_patients: DataFrame, fact_conditions: DataFrame, dim_codes: DataFrame) -> DataFrame:
    """How common each other diagnosis is among registry patients and among all other patients.

    One row per code that doesn't qualify for the registry and that at least one registry patient has.
    Diagnoses are first reduced to distinct patients and codes, so repeats change nothing and a code
    that most rows carry is combined before it is shuffled. `other_share` is null without other patients.
    """
    members = registry_patients(dim_patients, fact_conditions, dim_codes).withColumn("member", F.lit(True))
    everyone = dim_patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct().join(members, "patient_id", "left")
    everyone = everyone.select("patient_id", F.coalesce("member", F.lit(False)).alias("member"))
    total = everyone.agg(F.count_if("member").alias("members"), F.count_if(~F.col("member")).alias("others")).first()
    diagnoses = fact_conditions.select("patient_id", "condition_code").where(F.col("condition_code").isNotNull()).distinct()
    counts = diagnoses.join(everyone, "patient_id").groupBy("condition_code").agg(
        F.count_if("member").alias("registry_patients"), F.count_if(~F.col("member")).alias("other_patients")
    )
    named = counts.where("registry_patients > 0").join(_with_registry_flag(dim_codes).where("NOT qualifies"), "condition_code")
    return named.select(
        "condition_code",
        "diagnosis",
        "registry_patients",
        "other_patients",
        (F.col("registry_patients") / F.lit(total["members"])).alias("registry_share"),
        F.try_divide("other_patients", F.lit(total["others"])).alias("other_share"),
    )


def registry_lab_control(
    dim_patients: DataFrame, fact_conditions: DataFrame, dim_codes: DataFrame, fact_observations: DataFrame, threshold: float
) -> DataFrame:
    """Registry patients whose latest HbA1c is above `threshold` percent, with the value and its day.

    A day that isn't known counts as earlier than all others; on one day the last record counts.
    """
    name = F.lower("description")
    codes = dim_codes.where(F.contains(name, F.lit(HBA1C_NAMES[0])) | F.contains(name, F.lit(HBA1C_NAMES[1])))
    codes = bounded_broadcast(codes.select(F.col("code").alias("observation_code")), MAX_BROADCAST_CODES)
    results = fact_observations.where((F.col("units") == PERCENT) & F.col("numeric_value").isNotNull() & F.col("patient_id").isNotNull())
    day = F.when(F.col("date_id") != UNKNOWN_DATE_KEY, F.col("date_id")).otherwise(0)
    latest = results.join(codes, "observation_code", "left_semi").groupBy("patient_id").agg(
        F.max(F.struct(day.alias("day"), "observation_id", "numeric_value", "date_id")).alias("latest")
    )
    high = latest.where(F.col("latest.numeric_value") > threshold)
    members = registry_patients(dim_patients, fact_conditions, dim_codes)
    return high.join(members, "patient_id", "left_semi").select(
        "patient_id", F.col("latest.numeric_value").alias("hba1c"), F.col("latest.date_id").alias("date_id")
    )
