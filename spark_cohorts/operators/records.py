"""Each patient's whole record as one nested document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast
from spark_cohorts.operators.visits import distinct_visits

VISIT = ("encounter_id", "start_date_id", "stop_date_id", "encounter_class", "total_cost")
DIAGNOSIS = ("condition_id", "encounter_id", "start_date_id", "condition_code", "description")
MEASUREMENT = (
    "observation_id", "encounter_id", "date_id", "observation_code", "description", "numeric_value", "text_value", "units",
)


def _listed(rows: DataFrame, name: str, fields: tuple[str, ...], order: tuple[str, str]) -> DataFrame:
    """Per patient_id, the rows as a list of structs in the given order, which no two rows share."""
    entry = F.struct(*order, F.struct(*fields).alias("entry"))
    lists = rows.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.sort_array(F.collect_list(entry)).alias(name))
    return lists.select("patient_id", F.col(f"{name}.entry").alias(name))


def patient_records(
    patients: DataFrame, fact_encounters: DataFrame, fact_conditions: DataFrame, fact_observations: DataFrame, dim_codes: DataFrame
) -> DataFrame:
    """One row per patient with their visits, diagnoses and measurements in time order; lists may be empty.

    `patients` has one row per patient_id with names, gender and birth_date. A document holds a whole
    record, so the longest record must fit into a task's memory. Facts of unknown patients are left out.
    """
    codes = bounded_broadcast(dim_codes.select("code", "description"), MAX_BROADCAST_CODES)

    def described(facts: DataFrame, code: str) -> DataFrame:
        return facts.join(codes.withColumnRenamed("code", code), code, "left")

    visits = distinct_visits(fact_encounters, ["patient_id", *VISIT[1:]])
    lists = {
        "visits": _listed(visits, "visits", VISIT, ("start_date_id", "encounter_id")),
        "diagnoses": _listed(described(fact_conditions, "condition_code"), "diagnoses", DIAGNOSIS, ("start_date_id", "condition_id")),
        "measurements": _listed(described(fact_observations, "observation_code"), "measurements", MEASUREMENT, ("date_id", "observation_id")),
    }
    records = patients.select("patient_id", "first_name", "last_name", "gender", "birth_date")
    for name, rows in lists.items():
        records = records.join(rows, "patient_id", "left").withColumn(name, F.coalesce(name, F.array().cast(rows.schema[name].dataType)))
    return records
