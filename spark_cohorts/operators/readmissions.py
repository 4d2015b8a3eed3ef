"""Whether inpatient stays were followed by another one: the observed outcome behind the risk model.

The next admission is searched among each patient's distinct days, not among their stays. A patient has
at most as many of those as the calendar, so even one who holds most stays fits into a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_cohorts.functions.dates import UNKNOWN_DATE_KEY, as_date

INPATIENT = "inpatient"
READMISSION_DAYS = 30


def key_to_date(key: Column) -> Column:
    """The day that a yyyymmdd key stands for."""
    return F.to_date(key.cast("string"), "yyyyMMdd")


def inpatient_stays(fact_encounters: DataFrame) -> DataFrame:
    """One row per inpatient encounter_id: patient_id, start_date_id and stop_date_id."""
    rows = fact_encounters.where((F.col("encounter_class") == INPATIENT) & F.col("encounter_id").isNotNull())
    stay = F.min(F.struct("patient_id", "start_date_id", "stop_date_id")).alias("stay")
    return rows.groupBy("encounter_id").agg(stay).select("encounter_id", "stay.*")


def _next_admissions(stays: DataFrame) -> DataFrame:
    """For each patient and discharge day: the next day with admissions, how many, and the day of those after that."""
    of_patient = Window.partitionBy("patient_id")
    admitted = stays.groupBy("patient_id", F.col("start_date_id").alias("day")).agg(F.count(F.lit(1)).alias("stays"))
    admitted = admitted.withColumn("later", F.lead("day").over(of_patient.orderBy("day")))
    admitted = admitted.select("patient_id", "day", F.struct("day", "stays", "later").alias("admission"))
    discharged = stays.select("patient_id", F.col("stop_date_id").alias("day")).distinct()
    after = of_patient.orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, -1)
    both = admitted.unionByName(discharged, allowMissingColumns=True).withColumn("next", F.min("admission").over(after))
    return both.where(F.col("admission").isNull()).select("patient_id", F.col("day").alias("stop_date_id"), "next")


def readmission_outcomes(fact_encounters: DataFrame, as_of, days: int = READMISSION_DAYS) -> DataFrame:
    """One row per inpatient stay with a known stop day, and whether another stay began within `days` after it.

    `readmitted` is null while the period after the discharge is still open at `as_of`. Stays that begin
    on or before the discharge day are no readmission, and nor is the stay itself if its days are reversed.
    """
    stays = inpatient_stays(fact_encounters)
    known = stays.where(F.col("patient_id").isNotNull())
    found = stays.where(F.col("stop_date_id") != UNKNOWN_DATE_KEY).join(
        _next_admissions(known), ["patient_id", "stop_date_id"], "left"
    )
    only_itself = (F.col("next.day") == F.col("start_date_id")) & (F.col("next.stays") == 1)
    found = found.withColumn("next_admission_date_id", F.when(only_itself, F.col("next.later")).otherwise(F.col("next.day")))
    discharge = key_to_date(F.col("stop_date_id"))
    soon = F.datediff(key_to_date(F.col("next_admission_date_id")), discharge) <= days
    closed = F.datediff(as_date(as_of), discharge) >= days
    return found.select(
        "encounter_id",
        "patient_id",
        F.col("stop_date_id").alias("discharge_date_id"),
        "next_admission_date_id",
        F.when(soon, True).when(closed, False).alias("readmitted"),
    )
