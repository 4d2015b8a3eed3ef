"""Invariants: input order across files, reruns, row counts, and the shape of the plans."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from spark_cohorts.operators.dimensions import dim_clinical_codes
from spark_cohorts.operators.facts import fact_conditions, fact_observations
from spark_cohorts.plans import jobs
from spark_cohorts.plans.star_schema import build_star_schema
from spark_cohorts.sources.extracts import read_extract
from spark_cohorts.sources.staged import read_staged

AS_OF = dt.date(2024, 6, 30)


def _split_csv(src: Path, out: Path, parts: int) -> list[str]:
    """Split a headered CSV into `parts` files whose names sort in the original order."""
    header, *rows = src.read_text().splitlines()
    out.mkdir(parents=True)
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        (out / f"part-{i:02d}.csv").write_text("\n".join([header, *chunk]) + "\n")
    return rows


def test_keys_follow_file_then_row_order_over_many_csv_files(spark, sf0001, tmp_path):
    whole = tmp_path / "conditions.csv"
    spark.read.parquet(f"{sf0001}/conditions.parquet").toPandas().to_csv(whole, index=False)
    rows = _split_csv(whole, tmp_path / "split", 5)
    # Small splits force several tasks per file, so order must come from the scan metadata.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = read_extract(spark, str(tmp_path / "split"), "csv", csv_options={"multiLine": "false"})
        keyed = fact_conditions(split).orderBy("condition_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.condition_id for r in keyed] == list(range(1, len(rows) + 1))
    first_patients = [line.split(",")[2] for line in rows[:20]]
    assert [r.patient_id for r in keyed[:20]] == first_patients


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    cond = read_extract(spark, f"{sf0001}/conditions.parquet")
    obs = read_extract(spark, f"{sf0001}/observations.parquet")
    base = sorted(map(tuple, dim_clinical_codes(cond, obs).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, dim_clinical_codes(cond, obs).collect()))
        ids = fact_observations(obs).agg(F.min("observation_id"), F.max("observation_id"), F.count("*")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base
    assert tuple(ids) == (1, obs.count(), obs.count())


def test_rerun_stages_identical_tables_and_fact_counts_match_extracts(spark, sf0001, tmp_path):
    first = str(tmp_path / "a")
    second = str(tmp_path / "b")
    build_star_schema(spark, sf0001, first).collect()
    build_star_schema(spark, sf0001, second).collect()
    a, b = read_staged(spark, first), read_staged(spark, second)
    for name in a:
        assert sorted(map(tuple, a[name].collect())) == sorted(map(tuple, b[name].collect())), name
    for table, extract in (("fact_encounters", "encounters"), ("fact_conditions", "conditions"), ("fact_observations", "observations")):
        assert a[table].count() == spark.read.parquet(f"{sf0001}/{extract}.parquet").count()


def test_every_fact_date_key_has_a_calendar_row(spark, sf0001):
    report = {r.column_name: r.row_count for r in jobs.check_foreign_keys(spark, sf0001).collect() if "date" in r.column_name}
    assert report == {}


def test_plans_stay_on_the_jvm_and_broadcast_only_small_sides(spark, sf0001):
    registry = jobs.diabetes_registry(spark, sf0001, as_of=AS_OF)
    plan = registry._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    facts = jobs.fact_observations(spark, sf0001)
    physical = facts._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in physical or "BroadcastExchange" in physical
    # The observation rows themselves are never shuffled: the only exchanges carry segment counts.
    assert physical.count("Exchange hashpartitioning") <= 1


def test_registry_combines_diagnoses_map_side_before_shuffling(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = jobs.diabetes_registry(spark, sf0001, as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(patient_id" in line)
    assert "HashAggregate" in lines[exchange + 1] and "start_date_id" in lines[exchange]
