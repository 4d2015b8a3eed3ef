"""Releasing the published warehouse to researchers without names or identifiers.

Patient and encounter ids become HMAC-SHA256 pseudonyms: the same secret gives the same ones in every
release, and without it none can be computed from an id. The secret is turned into two key blocks that
reach the tasks as a one-row table. It is thus never part of an expression, which Spark would write to
plans and event logs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_cohorts.functions.dates import age_in_years
from spark_cohorts.sources.versions import read_published

OLDEST_AGE = 90
FACTS = {"fact_encounters": "encounters", "fact_conditions": "conditions", "fact_observations": "observations"}
_BLOCK = 64  # bytes that SHA-256 takes at a time


def key_blocks(spark: SparkSession, secret: bytes) -> DataFrame:
    """One row with the inner and outer key block of HMAC-SHA256; `secret` has at most 64 bytes."""
    if not 16 <= len(secret) <= _BLOCK:
        raise ValueError(f"the secret must have 16 to {_BLOCK} bytes")
    padded = secret.ljust(_BLOCK, b"\0")
    blocks = [bytearray(byte ^ pad for byte in padded) for pad in (0x36, 0x5C)]
    return spark.createDataFrame([tuple(blocks)], "inner_key binary, outer_key binary")


def pseudonym(value: Column) -> Column:
    """HMAC-SHA256 of a text in hex, by the columns of `key_blocks`; null stays null."""
    inner = F.unhex(F.sha2(F.concat(F.col("inner_key"), value.cast("binary")), 256))
    return F.sha2(F.concat(F.col("outer_key"), inner), 256)


def _year(key: str) -> Column:
    return F.floor(F.col(key) / 10000).cast("int").alias(key.replace("date_id", "year"))


def released_tables(tables: dict[str, DataFrame], keys: DataFrame, as_of) -> dict[str, DataFrame]:
    """The patients and the three fact tables, row for row, without what identifies a person.

    Left out are names, places below the state, birth dates, free text and row numbers. Dates keep their
    year, ages above 90 count as 90, and risk scores two decimals, as exact ones would give away the age.
    """
    patient, encounter = pseudonym(F.col("patient_id")).alias("patient_key"), pseudonym(F.col("encounter_id")).alias("encounter_key")
    age = age_in_years(F.col("birth_date"), as_of)
    columns = {
        "dim_patients": [
            patient, "gender", "race", "ethnicity", "marital_status", "state",
            F.when(age > OLDEST_AGE, OLDEST_AGE).otherwise(age).alias("age"), F.round("risk_score", 2).alias("risk_score"),
        ],
        "fact_encounters": [
            encounter, patient, "provider_id", _year("start_date_id"), _year("stop_date_id"),
            "encounter_class", "base_cost", "total_cost", "reason_code",
        ],
        "fact_conditions": [patient, encounter, _year("start_date_id"), "condition_code"],
        "fact_observations": [patient, encounter, _year("date_id"), "observation_code", "numeric_value", "units"],
    }
    return {name: tables[name].crossJoin(F.broadcast(keys)).select(*chosen) for name, chosen in columns.items()}


def deidentify_warehouse(spark: SparkSession, publish_dir: str, release_dir: str, as_of, secret: bytes | None = None) -> DataFrame:
    """Write the released tables below `release_dir`; one row per patient with the number of facts released.

    Without a `secret` a new one is drawn and forgotten, so that no later release can be linked to this one.
    """
    tables = read_published(spark, publish_dir, ("dim_patients", *FACTS))
    keys = key_blocks(spark, secret or secrets.token_bytes(32))
    for name, rows in released_tables(tables, keys, as_of).items():
        rows.write.parquet(f"{release_dir.rstrip('/')}/{name}", compression="zstd")
    released = spark.read.parquet(f"{release_dir.rstrip('/')}/dim_patients").drop("risk_score")
    for name, counted in FACTS.items():
        counts = spark.read.parquet(f"{release_dir.rstrip('/')}/{name}").groupBy("patient_key").agg(F.count(F.lit(1)).alias(counted))
        released = released.join(counts, "patient_key", "left").withColumn(counted, F.coalesce(counted, F.lit(0)))
    return released
