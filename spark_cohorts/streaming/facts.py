"""Continuous ingestion of encounter and observation files into their fact tables.

Both streams are stateless per row, and neither sets a watermark, so late rows are kept.
Exactly-once output across stops and restarts comes from the checkpoint:

- encounters use Spark's file sink, whose commit log lists the files of finished batches;
  readers of the sink folder see committed batches only;
- observations need a key per row, stable once written. Each micro-batch is written with
  `foreachBatch` to its own `batch_id=<n>` folder, replaced if the batch is replayed after
  a failure, and keys are `batch_id * 2**40 +` the row's position in the batch (files in
  path order, rows in file order), so a replay writes the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spark_cohorts.operators.facts import fact_encounters_columns, fact_observations_columns
from spark_cohorts.operators.keys import with_surrogate_key
from spark_cohorts.schemas import WAREHOUSE_SCHEMAS
from spark_cohorts.streaming.sources import extract_stream

BATCH_KEY_STRIDE = 1 << 40


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_encounter_fact_stream(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one fact_encounters row per arriving encounter row to the Parquet sink."""
    rows = extract_stream(spark, source, "encounters", fmt, max_files_per_trigger=max_files_per_trigger)
    writer = (
        rows.select(*fact_encounters_columns())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def read_encounter_facts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(WAREHOUSE_SCHEMAS["fact_encounters"]).parquet(sink_dir)


def observation_batch_writer(sink_dir: str):
    """The foreachBatch function writing one micro-batch of observations idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The stream lists a batch's files on the driver anyway, so their offsets can be broadcast.
        keyed = with_surrogate_key(batch, "_row_in_batch", few_segments=True)
        out = keyed.select(
            (F.lit(batch_id).cast("long") * F.lit(BATCH_KEY_STRIDE) + F.col("_row_in_batch")).alias("observation_id"),
            *fact_observations_columns(),
        )
        out.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def start_observation_fact_stream(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write every arriving observation row as a fact_observations row with a stable key."""
    rows = extract_stream(spark, source, "observations", fmt, max_files_per_trigger=max_files_per_trigger, ordered=True)
    writer = rows.writeStream.foreachBatch(observation_batch_writer(sink_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    return _trigger(writer, available_now, interval).start()


def read_observation_facts(spark: SparkSession, sink_dir: str) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS["fact_observations"]
    return spark.read.schema(schema).parquet(sink_dir).select(*[f.name for f in schema.fields])
