"""Reports over the published registry: key figures for a dashboard, and what changed between two versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = ("state", "gender", "diagnosis")


def registry_dashboard(registry: DataFrame) -> DataFrame:
    """Patients, mean age and mean risk by every subset of state, gender and diagnosis.

    `split_by` names the subset, so that a null value and a column left out can be told apart. Rows are
    first reduced to distinct patients, and to distinct patients and diagnoses. Every group then holds a
    patient once, and plain counts and means replace distinct ones.
    """
    figures = [F.count(F.lit(1)).alias("patients"), F.avg("age").alias("mean_age"), F.avg("risk_score").alias("mean_risk")]

    def by_place(rows: DataFrame, *always: str) -> DataFrame:
        state, gender = F.col("state"), F.col("gender")
        more = [F.col(name) for name in always]
        sets = [[state, gender, *more], [state, *more], [gender, *more], *([more] if more else [])]
        names = [F.when(F.grouping(name) == 0, F.lit(name)) for name in ("state", "gender")]
        split_by = F.concat_ws(",", *names, *[F.lit(name) for name in always]).alias("split_by")
        return rows.groupingSets(sets, state, gender, *more).agg(split_by, *figures)

    patient = ["patient_id", "state", "gender", "age", "risk_score"]
    diagnosed = registry.select(*patient, "diagnosis").distinct()
    patients = registry.select(*patient).distinct()
    total = patients.agg(*figures).withColumn("split_by", F.lit(""))  # has its row over an empty registry, too
    parts = by_place(diagnosed, "diagnosis").unionByName(by_place(patients), allowMissingColumns=True)
    return parts.unionByName(total, allowMissingColumns=True).select("split_by", *SPLITS, "patients", "mean_age", "mean_risk")


def registry_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Who joined or left the registry, new and removed diagnoses, and both risk scores, per patient.

    A diagnosis is its text and onset day, nulls being equal. Patients of whom only names, places or
    scores changed are `kept`. Both registries go through one aggregate per diagnosis and one per patient.
    """
    diagnosis = ["patient_id", "diagnosis", "start_date_id"]
    sides = [
        registry.select(*diagnosis, F.lit(True).alias(f"in_{side}"), F.col("risk_score").alias(f"{side}_risk"))
        for side, registry in (("earlier", earlier), ("later", later))
    ]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    columns = ["in_earlier", "in_later", "earlier_risk", "later_risk"]
    diagnoses = both.groupBy(*diagnosis).agg(*[F.max(name).alias(name) for name in columns])
    patients = diagnoses.groupBy("patient_id").agg(
        F.count_if(F.col("in_earlier").isNull()).alias("added_diagnoses"),
        F.count_if(F.col("in_later").isNull()).alias("removed_diagnoses"),
        *[F.max(name).alias(name) for name in columns],
    )
    changed = F.col("added_diagnoses") + F.col("removed_diagnoses") > 0
    change = F.when(F.col("in_earlier").isNull(), "joined").when(F.col("in_later").isNull(), "left")
    change = change.when(changed, "updated").otherwise("kept")
    return patients.select("patient_id", change.alias("change"), "added_diagnoses", "removed_diagnoses", "earlier_risk", "later_risk")
