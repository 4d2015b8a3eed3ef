"""Session settings and shared working folders.

Jobs that write intermediate or output tables without an explicit path put them under the
cluster's shared checkpoint folder (`spark.checkpoint.dir`), never under a machine-local
temporary folder, so that any executor can read what another wrote.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and partition
# counts at runtime and splits skewed join partitions; streaming state (the registry's
# deduplication) lives in RocksDB, off the JVM heap and spilling to local disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Where a deployment can fix the run date of jobs that aren't given one.
AS_OF_CONF = "spark.cohorts.asOf"
AS_OF_VARIABLE = "SPARK_COHORTS_AS_OF"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def configured_date(spark: SparkSession, as_of=None) -> dt.date | None:
    """The reporting date that was passed, or fixed by the session setting or environment variable, if any."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if not as_of or isinstance(as_of, dt.date):
        return as_of or None
    return dt.date.fromisoformat(str(as_of))


def run_date(spark: SparkSession, as_of=None) -> dt.date:
    """The reporting date: the configured one, else today."""
    return configured_date(spark, as_of) or dt.date.today()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: `spark.checkpoint.dir`, or the context's checkpoint dir."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or pass explicit output paths")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_root(spark)}/spark_cohorts/{job}/{uuid.uuid4().hex}"
