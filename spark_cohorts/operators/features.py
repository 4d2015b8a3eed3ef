"""Per-patient risk features, the seeded mock label and the scaling statistics.

Features are computed for every patient row (repeats included) from one aggregate of the
visit facts: cost and visit count per patient id, combined map-side so a patient with a
huge share of the visits is a single row before the shuffle. That aggregate is left-joined
to the patients on the id. The mean age of the batch, a single number from a one-column
aggregate of the patients, is attached with a one-row broadcast, so no window or global
sort is involved and the join is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.functions.dates import age_fractional
from spark_cohorts.functions.risk import DEFAULT_SEED, mock_label, risk_probability

FEATURES = ("total_cost", "encounter_count", "age")


def encounter_usage(fact_encounters: DataFrame) -> DataFrame:
    """Per patient id: summed non-null total cost and the number of visits with an id."""
    return (
        fact_encounters.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.sum("total_cost").alias("_cost"),
            F.count("encounter_id").alias("_visits"),
        )
    )


def with_features(patients: DataFrame, fact_encounters: DataFrame, as_of) -> DataFrame:
    """`patients` (any columns incl. patient_id and birth_date) plus the three features.

    Patients without visits get cost 0 and count 0; a null patient id matches nothing. A
    missing age is filled with the mean age over the rows of this batch that have one.
    """
    joined = patients.join(encounter_usage(fact_encounters), "patient_id", "left")
    joined = joined.withColumns(
        {
            "total_cost": F.coalesce(F.col("_cost").cast("double"), F.lit(0.0)),
            "encounter_count": F.coalesce(F.col("_visits"), F.lit(0)).cast("long"),
            "age": age_fractional(F.col("birth_date"), as_of),
        }
    ).drop("_cost", "_visits")
    # Output rows are the patient rows one to one, so their mean age needs only birth dates.
    mean_age = patients.agg(F.avg(age_fractional(F.col("birth_date"), as_of)).alias("_mean_age"))
    return (
        joined.crossJoin(F.broadcast(mean_age))
        .withColumn("age", F.coalesce(F.col("age"), F.col("_mean_age")))
        .drop("_mean_age")
    )


def patient_features(dim_patients: DataFrame, fact_encounters: DataFrame, as_of) -> DataFrame:
    """One row per patient row: patient_id, total_cost, encounter_count, age."""
    return with_features(dim_patients.select("patient_id", "birth_date"), fact_encounters, as_of).select(
        "patient_id", *FEATURES
    )


def with_mock_label(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add risk_prob (fixed logistic formula of unscaled features) and the seeded 0/1 label."""
    prob = risk_probability(F.col("age"), F.col("encounter_count"), F.col("total_cost"))
    return features.withColumn("risk_prob", prob).withColumn(
        "label", mock_label(seed, F.col("patient_id"), F.col("risk_prob"))
    )


def feature_statistics(features: DataFrame) -> DataFrame:
    """One row per feature: mean and population standard deviation (1 when it is 0)."""
    aggs = []
    for name in FEATURES:
        aggs += [F.avg(name).alias(f"{name}__mean"), F.stddev_pop(name).alias(f"{name}__std")]
    stats = features.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                F.col(f"{name}__mean").alias("mean"),
                F.when(F.col(f"{name}__std") == 0, F.lit(1.0)).otherwise(F.col(f"{name}__std")).alias("std"),
            )
            for name in FEATURES
        ]
    )
    return stats.select(F.explode(rows).alias("_s")).select("_s.*")
