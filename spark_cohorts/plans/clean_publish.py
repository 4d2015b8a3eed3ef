"""Publishing what passes the quality rules, and setting aside the rest with a reason.

Tables are judged in load order, each against the parents as they were just written, so a patient who
is set aside takes their visits along, and those visits their diagnoses and measurements. A row is set
aside as

- `invalid`: its key is missing, or a rule finds fault with the row itself,
- `duplicate`: an earlier valid row of the extract has its key,
- `orphan`: it refers to a row that isn't published.

The new version is checked by the whole quality gate before readers are switched to it. The rows set
aside are part of it and stay readable with `read_set_aside`.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_cohorts.functions.dates import as_date
from spark_cohorts.operators import dimensions, facts, quality
from spark_cohorts.operators.features import with_features
from spark_cohorts.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast
from spark_cohorts.operators.keys import with_surrogate_key
from spark_cohorts.plans.risk_model import positive_probability
from spark_cohorts.schemas import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, WAREHOUSE_SCHEMAS
from spark_cohorts.sources.staged import path_exists
from spark_cohorts.sources.versions import current_version, new_run, read_version, switch_version, table_paths

REASONS = ("invalid", "duplicate", "orphan")
PUBLISHED = "published"
# The row's place in its extract, kept with published rows and those set aside; absent from built tables.
INPUT_ROW = "input_row"
# Row numbers take about 30 bytes each when broadcast.
MAX_BROADCAST_ROWS = 4_000_000
REPORT_SCHEMA = (
    "table_name string, staged_rows long, invalid_rows long, duplicate_rows long, orphan_rows long, published_rows long"
)


def _numbered_tables(raw: Mapping[str, DataFrame], pipeline: PipelineModel, as_of) -> dict[str, DataFrame]:
    """The seven tables, patients scored, with `input_row` and source columns where rules need them."""
    numbered = {name: with_surrogate_key(raw[name], INPUT_ROW) for name in ("patients", "providers", "encounters")}
    patients = quality.patients_with_source(numbered["patients"], INPUT_ROW).drop("risk_score")
    featured = with_features(patients, facts.fact_encounters(raw["encounters"]), as_of)
    return {
        "dim_patients": positive_probability(pipeline, featured, "risk_score").select(*patients.columns, "risk_score"),
        "dim_providers": numbered["providers"].select(*dimensions.dim_providers_columns(), INPUT_ROW),
        "dim_clinical_codes": dimensions.dim_clinical_codes(raw["conditions"], raw["observations"]),
        "dim_date": dimensions.dim_date(raw["encounters"], raw["conditions"], raw["observations"]),
        "fact_encounters": quality.encounters_with_source(numbered["encounters"], INPUT_ROW),
        "fact_conditions": facts.fact_conditions(raw["conditions"]),
        "fact_observations": facts.fact_observations(raw["observations"]),
    }


def _is_invalid(table: str, as_of) -> Column:
    faults = [condition for _, _, condition in quality.type_faults(table)]
    if table == "dim_patients":
        faults.append(F.col("birth_date") > as_date(as_of))
    if table == "fact_encounters":
        faults.append(quality.has_negative_cost(F.col("source_base"), F.col("source_total")))
    return reduce(lambda a, b: a | F.coalesce(b, F.lit(False)), faults, F.col(PRIMARY_KEYS[table]).isNull())


def _mark_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Add `repeated`: whether an earlier valid row has the key.

    Only keys with several valid rows are joined back, each with the number of its first one. They
    are broadcast when they are few, so the rows aren't shuffled.
    """
    keys = rows.where(~F.col("invalid")).groupBy(key).agg(F.min(INPUT_ROW).alias("first_row"), F.count(F.lit(1)).alias("valid_rows"))
    shared = bounded_broadcast(keys.where("valid_rows > 1").select(key, "first_row"), MAX_BROADCAST_CODES)
    return rows.join(shared, key, "left").withColumn("repeated", F.coalesce(F.col(INPUT_ROW) > F.col("first_row"), F.lit(False)))


def _mark_orphans(rows: DataFrame, table: str, parents: Mapping[str, DataFrame], work: str) -> DataFrame:
    """Add `orphan`: whether a non-null reference names no row of `parents`.

    References are reduced to distinct values before they meet the parent, and only the values
    without a parent are joined back. They are broadcast when they are few.
    """
    orphan = F.lit(False)
    for child, column, parent, key in FOREIGN_KEYS:
        if child != table:
            continue
        known = parents[parent].select(F.col(key).alias(column))
        path = f"{work}/missing/{table}/{column}"
        rows.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti").write.parquet(path)
        missing = rows.sparkSession.read.parquet(path)
        few = missing.count() <= MAX_BROADCAST_CODES
        flag = f"no_{column}"
        missing = missing.withColumn(flag, F.lit(True))
        rows = rows.join(F.broadcast(missing) if few else missing, column, "left")
        orphan = orphan | F.coalesce(F.col(flag), F.lit(False))
    return rows.withColumn("orphan", orphan)


def _outcome() -> Column:
    return F.when(F.col("invalid"), "invalid").when(F.col("repeated"), "duplicate").when(F.col("orphan"), "orphan").otherwise(PUBLISHED)


def _without_set_aside(staged: DataFrame, judged: str) -> DataFrame:
    """The published rows as staged, with their source columns; rows set aside are few, so they are broadcast."""
    set_aside = staged.sparkSession.read.parquet(judged).where(F.col("outcome") != PUBLISHED).select(INPUT_ROW)
    return staged.join(bounded_broadcast(set_aside, MAX_BROADCAST_ROWS), INPUT_ROW, "left_anti")


def publish_clean_warehouse(
    spark: SparkSession, raw: Mapping[str, DataFrame], pipeline: PipelineModel, as_of, publish_dir: str, work: str
) -> DataFrame:
    """Publish the scored warehouse without the rows that break a rule; one report row per table."""
    tables = _numbered_tables(raw, pipeline, as_of)

    def stage(name: str) -> DataFrame:
        tables[name].withColumn("invalid", _is_invalid(name, as_of)).write.parquet(f"{work}/staged/{name}", compression="zstd")
        return spark.read.parquet(f"{work}/staged/{name}")

    with ThreadPoolExecutor(len(LOAD_ORDER)) as pool:
        staged = dict(zip(LOAD_ORDER, pool.map(stage, LOAD_ORDER), strict=True))

    before, run = current_version(spark, publish_dir), new_run()
    root = f"{publish_dir.rstrip('/')}/{run}"
    paths, published, report = {}, {}, []
    for name in LOAD_ORDER:
        rows, columns = staged[name], [f.name for f in WAREHOUSE_SCHEMAS[name].fields]
        if INPUT_ROW in rows.columns:
            rows, columns = _mark_repeats(rows, PRIMARY_KEYS[name]), [*columns, INPUT_ROW]
        else:
            rows = rows.withColumn("repeated", F.lit(False))  # built tables have a key of their own
        judged = _mark_orphans(rows, name, published, work).select(*columns, _outcome().alias("outcome"))
        judged.write.partitionBy("outcome").parquet(f"{root}/{name}", compression="zstd")
        for outcome in (PUBLISHED, *REASONS):
            if not path_exists(spark, f"{root}/{name}/outcome={outcome}"):
                spark.createDataFrame([], judged.drop("outcome").schema).write.parquet(f"{root}/{name}/outcome={outcome}")
        paths[name] = [f"{run}/{name}/outcome={PUBLISHED}"]
        paths |= {f"{reason}/{name}": [f"{run}/{name}/outcome={reason}"] for reason in REASONS}
        published[name] = spark.read.parquet(f"{root}/{name}/outcome={PUBLISHED}")
        counts = {r["outcome"]: r["count"] for r in spark.read.parquet(f"{root}/{name}").groupBy("outcome").count().collect()}
        report.append((name, sum(counts.values()), *[counts.get(outcome, 0) for outcome in (*REASONS, PUBLISHED)]))

    sources = {name: _without_set_aside(staged[name], f"{root}/{name}") for name in quality.SOURCE_RULES}
    quality.enforce_gate(quality.report_rules(published, sources, as_of))
    switch_version(spark, publish_dir, before, paths)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def read_set_aside(spark: SparkSession, publish_dir: str, table: str) -> DataFrame:
    """The rows of `table` that the current version leaves out, each with its `table_name` and `reason`."""
    version = current_version(spark, publish_dir)
    parts = [
        read_version(spark, publish_dir, version, f"{reason}/{table}").withColumn("reason", F.lit(reason))
        for reason in REASONS
        if table_paths(publish_dir, version, f"{reason}/{table}")
    ]
    if not parts:
        raise ValueError(f"the current version has set no rows of {table} aside")
    return reduce(DataFrame.unionByName, parts).withColumn("table_name", F.lit(table))
