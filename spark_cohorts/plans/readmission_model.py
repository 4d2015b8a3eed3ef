"""The probability of readmission at each inpatient discharge, learned from observed outcomes.

Features hold only what was known on the day of discharge: the patient's visits that had ended by then,
their cost, and the patient's age. Visits are summed per patient and day before the running totals are
taken, so a patient who holds a large part of all visits still fits into a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_cohorts.functions.dates import UNKNOWN_DATE_KEY, age_fractional, as_date
from spark_cohorts.operators.readmissions import READMISSION_DAYS, key_to_date, readmission_outcomes
from spark_cohorts.operators.visits import distinct_visits
from spark_cohorts.plans.risk_model import (
    UndefinedModelError,
    load_risk_model,
    positive_probability,
    save_risk_model,
    train_risk_model,
)

DISCHARGE_FEATURES = ("prior_cost", "prior_visits", "age")


def discharge_histories(patients: DataFrame, fact_encounters: DataFrame, as_of) -> DataFrame:
    """One row per inpatient stay with a known stop day: its outcome and the features known at discharge.

    `patients` has one row per patient_id with birth_date. The stay itself belongs to its history. A stay
    without a patient_id has no other visits. Ages that aren't known stay null.
    """
    ended = distinct_visits(fact_encounters, ["patient_id", "stop_date_id", "total_cost"])
    ended = ended.where(F.col("stop_date_id") != UNKNOWN_DATE_KEY).withColumnRenamed("stop_date_id", "discharge_date_id")
    until = Window.partitionBy("patient_id").orderBy("discharge_date_id")
    day = ended.where(F.col("patient_id").isNotNull()).groupBy("patient_id", "discharge_date_id")
    day = day.agg(F.count(F.lit(1)).alias("visits"), F.sum("total_cost").alias("cost"))
    history = day.select(
        "patient_id",
        "discharge_date_id",
        F.sum("visits").over(until).alias("prior_visits"),
        F.sum("cost").over(until).alias("prior_cost"),
    )
    stays = readmission_outcomes(fact_encounters, as_of).select("encounter_id", "patient_id", "discharge_date_id", "readmitted")
    alone = ended.where(F.col("patient_id").isNull()).select("encounter_id", F.col("total_cost").alias("own_cost"))
    rows = stays.join(history, ["patient_id", "discharge_date_id"], "left").join(alone, "encounter_id", "left")
    rows = rows.join(patients.select("patient_id", "birth_date"), "patient_id", "left")
    return rows.select(
        *stays.columns,
        F.coalesce("prior_visits", F.lit(1)).cast("long").alias("prior_visits"),
        F.coalesce("prior_cost", "own_cost", F.lit(0)).cast("decimal(20,2)").alias("prior_cost"),
        age_fractional(F.col("birth_date"), key_to_date(F.col("discharge_date_id"))).alias("age"),
    )


def predict_readmissions(patients: DataFrame, fact_encounters: DataFrame, as_of, work: str) -> DataFrame:
    """`discharge_histories` with unknown ages filled by the mean, and each stay's `readmission_risk`.

    The model learns from stays whose 30 days have passed by `as_of` and is saved as `<work>/model`. The
    risk is null when those stays all ended alike, or when no age is known.
    """
    spark = fact_encounters.sparkSession
    discharge_histories(patients, fact_encounters, as_of).write.parquet(f"{work}/histories")
    rows = spark.read.parquet(f"{work}/histories")
    rows = rows.withColumn("age", F.coalesce("age", F.lit(rows.agg(F.avg("age")).first()[0]).cast("double")))
    closed = F.datediff(as_date(as_of), key_to_date(F.col("discharge_date_id"))) >= READMISSION_DAYS
    examples = rows.where(closed).withColumn("label", F.col("readmitted").cast("int"))
    try:
        save_risk_model(train_risk_model(examples, features=DISCHARGE_FEATURES), f"{work}/model")
    except UndefinedModelError:
        return rows.select(*_columns(rows), F.lit(None).cast("double").alias("readmission_risk"))
    return positive_probability(load_risk_model(spark, f"{work}/model"), rows.select(*_columns(rows)), "readmission_risk")


def _columns(rows: DataFrame) -> list[str]:
    return [*rows.columns[:4], "prior_visits", "prior_cost", "age"]
