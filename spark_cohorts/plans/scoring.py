"""Scoring patients with a saved model and merging scores into the patient dimension."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.operators.features import FEATURES, with_features
from spark_cohorts.plans.risk_model import positive_probability
from spark_cohorts.schemas import WAREHOUSE_SCHEMAS

PATIENT_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["dim_patients"].fields]


def score_patients(pipeline: PipelineModel, dim_patients: DataFrame, fact_encounters: DataFrame, as_of) -> DataFrame:
    """Every patient row, unchanged except risk_score: the model's probability of label 1.

    Features are recomputed for `as_of` with this batch's mean age and standardised with
    the statistics saved in the model. Rows are scored where they are; there is no join
    back, so repeated patient rows keep their multiplicity.
    """
    rows = with_features(dim_patients.drop("risk_score"), fact_encounters, as_of)
    scored = positive_probability(pipeline, rows, "risk_score")
    return scored.select(*PATIENT_COLUMNS)


def attach_risk_score(target: DataFrame, scores: DataFrame) -> DataFrame:
    """The target patient rows with risk_score replaced by the score of the same patient id.

    Scores are reduced to one per patient id first (the largest, should an id carry two),
    so every target row appears exactly once; ids without a score, and null ids, get null.
    Earlier scores never survive, and merging twice gives the same table.
    """
    per_patient = (
        scores.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.max("risk_score").alias("_new_score"))
    )
    merged = target.drop("risk_score").join(per_patient, "patient_id", "left")
    return merged.withColumn("risk_score", F.col("_new_score")).select(*PATIENT_COLUMNS)


__all__ = ["FEATURES", "attach_risk_score", "score_patients"]
