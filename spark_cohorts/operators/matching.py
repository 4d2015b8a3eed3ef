"""What registry patients cost beside the most similar patient outside the registry.

The nearest control is searched among days, not among patients: of all controls with one gender and birth
date only the first by id can be chosen. What is left per gender is at most a calendar, however many
patients there are, so it fits into a task and one pass in date order finds the nearest day on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_cohorts.operators.joins import MAX_BROADCAST_DAYS, bounded_broadcast
from spark_cohorts.operators.visits import distinct_visits


def nearest_controls(wanted: DataFrame, controls: DataFrame) -> DataFrame:
    """For each gender and birth_date of `wanted`: `control_id` and `days_apart` of the nearest control.

    Genders must be equal. Of two controls equally far away the older one counts, then the smaller
    patient_id. Days whose gender has no control are left out, as are null genders and birth dates.
    """
    day = ["gender", "birth_date"]
    known = F.col("gender").isNotNull() & F.col("birth_date").isNotNull()
    first = controls.where(known).groupBy(*day).agg(F.min("patient_id").alias("control_id"))
    days = first.select(*day, F.struct("birth_date", "control_id").alias("control"))
    days = days.join(wanted.where(known).select(*day).distinct().withColumn("wanted", F.lit(True)), day, "full")
    in_order = Window.partitionBy("gender").orderBy("birth_date")
    days = days.select(
        *day,
        "wanted",
        F.last("control", True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("older"),
        F.first("control", True).over(in_order.rowsBetween(0, Window.unboundedFollowing)).alias("younger"),
    )
    back, ahead = F.datediff("birth_date", "older.birth_date"), F.datediff("younger.birth_date", "birth_date")
    nearest = F.when(F.col("younger").isNull() | (back <= ahead), F.col("older")).otherwise(F.col("younger"))
    days = days.where("wanted").select(*day, nearest.alias("nearest")).where(F.col("nearest").isNotNull())
    apart = F.abs(F.datediff("birth_date", "nearest.birth_date"))
    return days.select(*day, F.col("nearest.control_id").alias("control_id"), apart.alias("days_apart"))


def patient_costs(fact_encounters: DataFrame) -> DataFrame:
    """Per patient_id, the cost of all visits, each counted once."""
    visits = distinct_visits(fact_encounters, ["patient_id", "total_cost"]).where(F.col("patient_id").isNotNull())
    return visits.groupBy("patient_id").agg(F.sum("total_cost").alias("cost"))


def registry_cost_comparison(patients: DataFrame, members: DataFrame, fact_encounters: DataFrame) -> DataFrame:
    """Each registry patient's cost and that of the nearest patient outside the registry.

    `patients` has one row per patient_id with gender and birth_date; `members` the patient_id of the
    registry. A control may serve many patients, so its cost is looked up before it is joined to them.
    """
    costs = patient_costs(fact_encounters)
    cases = patients.join(members, "patient_id", "left_semi")
    controls = nearest_controls(cases, patients.join(members, "patient_id", "left_anti"))
    control_costs = costs.select(F.col("patient_id").alias("control_id"), F.col("cost").alias("control_cost"))
    none = F.lit(0).cast("decimal(20,2)")
    controls = controls.join(control_costs, "control_id", "left").withColumn("control_cost", F.coalesce("control_cost", none))
    matched = cases.join(costs, "patient_id", "left").join(
        bounded_broadcast(controls, MAX_BROADCAST_DAYS), ["gender", "birth_date"], "left"
    )
    return matched.select("patient_id", "control_id", "days_apart", F.coalesce("cost", none).alias("patient_cost"), "control_cost")
