"""Raw extracts to the seven warehouse tables, and staging them.

`star_schema` is the lazy plan; `build_star_schema` runs it: it writes every table with the
warehouse types under the stage folder, replacing earlier ones, and reports the row count
of each table as read back. The same input always yields the same staged tables: surrogate
keys and first-description choices follow input order, not execution order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_cohorts.operators.dimensions import dim_clinical_codes, dim_date, dim_patients, dim_providers
from spark_cohorts.operators.facts import fact_conditions, fact_encounters, fact_observations
from spark_cohorts.schemas import LOAD_ORDER
from spark_cohorts.sources.extracts import extract_path, read_extracts
from spark_cohorts.sources.staged import assert_not_inside, read_staged, write_staged


def star_schema(raw: Mapping[str, DataFrame], names=LOAD_ORDER) -> dict[str, DataFrame]:
    """The warehouse tables as lazy DataFrames over the raw extracts."""
    builders = {
        "dim_patients": lambda: dim_patients(raw["patients"]),
        "dim_providers": lambda: dim_providers(raw["providers"]),
        "dim_clinical_codes": lambda: dim_clinical_codes(raw["conditions"], raw["observations"]),
        "dim_date": lambda: dim_date(raw["encounters"], raw["conditions"], raw["observations"]),
        "fact_encounters": lambda: fact_encounters(raw["encounters"]),
        "fact_conditions": lambda: fact_conditions(raw["conditions"]),
        "fact_observations": lambda: fact_observations(raw["observations"]),
    }
    return {name: builders[name]() for name in names}


def row_count_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, one small aggregate each."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in LOAD_ORDER
        if name in tables
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def build_star_schema(
    spark: SparkSession, source_dir: str, stage_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Read the five extracts, stage the seven tables under `stage_dir`, report their counts."""
    inputs = [extract_path(source_dir, n, fmt) for n in ("patients", "providers", "encounters", "conditions", "observations")]
    assert_not_inside(stage_dir, inputs)
    raw = read_extracts(spark, source_dir, fmt)
    write_staged(star_schema(raw), stage_dir)
    return row_count_report(spark, read_staged(spark, stage_dir))
