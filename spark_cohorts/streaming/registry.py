"""Keeping a diagnosis cohort current while condition records stream in.

The patient and code dimensions are read once. Each arriving condition row becomes a fact
row, is matched against the qualifying codes (a small, counted, broadcast side), and is
reduced to its (patient, diagnosis, onset) triple. A streaming `dropDuplicates` keeps the
triples already seen in checkpointed state, bounded by the size of the cohort itself, so a
triple is emitted once however many records produce it. There is no watermark: late
records still count.

New triples are joined to the patient dimension in `foreachBatch`. The dimension is
hash-partitioned on patient_id and persisted once, so each micro-batch shuffles only its
own rows. Every batch is written to its own `batch_id=<n>` folder, replaced on replay, so
a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spark_cohorts.functions.codes import DIABETES_CODES, DIABETES_PATTERN, code_matches
from spark_cohorts.functions.dates import age_in_years
from spark_cohorts.operators.cohorts import COHORT_COLUMNS
from spark_cohorts.operators.facts import fact_conditions_columns
from spark_cohorts.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast
from spark_cohorts.streaming.sources import extract_stream


def _cohort_patients(dim_patients: DataFrame, as_of, partitions: int) -> DataFrame:
    rows = dim_patients.filter(F.col("patient_id").isNotNull()).select(
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        age_in_years(F.col("birth_date"), as_of).alias("age"),
        "city",
        "state",
        "risk_score",
    )
    return rows.repartition(partitions, "patient_id").persist(StorageLevel.MEMORY_AND_DISK)


def _cohort_rows(triples: DataFrame, patients: DataFrame) -> DataFrame:
    """The cohort rows of one batch, joined where the patients are: broadcasting would gather every batch on the driver."""
    return triples.hint("merge").join(patients, "patient_id", "inner").select(*COHORT_COLUMNS).distinct()


def start_cohort_stream(
    spark: SparkSession,
    conditions_source: str,
    dim_patients: DataFrame,
    dim_codes: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    as_of,
    pattern: str = DIABETES_PATTERN,
    codes: Sequence[str] = DIABETES_CODES,
    fmt: str = "parquet",
    available_now: bool = False,
    interval: str | None = None,
    patient_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; the sink folder accumulates each distinct cohort row once."""
    qualifying = bounded_broadcast(
        dim_codes.filter(code_matches(F.col("code"), F.col("description"), pattern, codes)).select(
            F.col("code").alias("condition_code"), F.col("description").alias("diagnosis")
        ),
        MAX_BROADCAST_CODES,
    )
    partitions = patient_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    patients = _cohort_patients(dim_patients, as_of, partitions)
    records = extract_stream(spark, conditions_source, "conditions", fmt, max_files_per_trigger=max_files_per_trigger)
    triples = (
        records.select(*fact_conditions_columns())
        .filter(F.col("patient_id").isNotNull())
        .join(qualifying, "condition_code", "inner")
        .select("patient_id", "diagnosis", "start_date_id")
        .dropDuplicates()
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _cohort_rows(batch, patients).write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")

    writer = triples.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


COHORT_SCHEMA = (
    "patient_id string, first_name string, last_name string, gender string, age int, "
    "city string, state string, risk_score double, diagnosis string, start_date_id int"
)


def read_cohort(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(COHORT_SCHEMA).parquet(sink_dir).select(*COHORT_COLUMNS)
