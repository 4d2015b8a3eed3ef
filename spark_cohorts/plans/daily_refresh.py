"""The daily end-to-end run: transform, train, score, check, load.

Steps run in order and a failed step stops the rest (later steps are reported `skipped`).
Every run starts again from the raw extracts and writes to fixed paths under its work
folder, replacing earlier output, so a rerun after a stop mid-run yields the same staged
tables, model and report. Publishing happens only in the last step, after the quality gate
has passed, so a failed gate leaves the published tables as they were.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from spark_cohorts.functions.risk import DEFAULT_SEED
from spark_cohorts.operators.features import patient_features, with_mock_label
from spark_cohorts.operators.quality import enforce_gate, quality_report
from spark_cohorts.plans.registry_view import publish_registry_view
from spark_cohorts.plans.risk_model import load_risk_model, save_risk_model, train_risk_model
from spark_cohorts.plans.scoring import score_patients
from spark_cohorts.plans.star_schema import build_star_schema
from spark_cohorts.sources.extracts import read_extracts
from spark_cohorts.sources.staged import read_staged, read_table, write_table
from spark_cohorts.sources.warehouse import reload_warehouse

log = logging.getLogger(__name__)

STEPS = ("extract_transform", "train_model", "score_patients", "data_quality", "load")


def refresh_paths(work_dir: str) -> dict[str, str]:
    root = work_dir.rstrip("/")
    return {
        "stage": f"{root}/staged",
        "model": f"{root}/model",
        "scored_patients": f"{root}/scored/dim_patients",
        "published": f"{root}/published",
    }


def run_daily_refresh(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    as_of,
    seed: int = DEFAULT_SEED,
    publish_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the five steps; return one row per step with its status."""
    paths = refresh_paths(work_dir)
    publish = publish_dir or paths["published"]

    def extract_transform():
        build_star_schema(spark, source_dir, paths["stage"], fmt).collect()

    def train_model():
        staged = read_staged(spark, paths["stage"], ["dim_patients", "fact_encounters"])
        examples = with_mock_label(patient_features(staged["dim_patients"], staged["fact_encounters"], as_of), seed)
        save_risk_model(train_risk_model(examples), paths["model"])

    def score():
        staged = read_staged(spark, paths["stage"], ["dim_patients", "fact_encounters"])
        pipeline = load_risk_model(spark, paths["model"])
        scored = score_patients(pipeline, staged["dim_patients"], staged["fact_encounters"], as_of)
        write_table(scored, "dim_patients", paths["scored_patients"])

    def data_quality():
        tables = read_staged(spark, paths["stage"])
        tables["dim_patients"] = read_table(spark, "dim_patients", paths["scored_patients"])
        raw = read_extracts(spark, source_dir, fmt)
        enforce_gate(quality_report(raw, tables, as_of))

    def load():
        reload_warehouse(spark, paths["stage"], publish, staged_paths={"dim_patients": paths["scored_patients"]})
        publish_registry_view(spark, publish)

    actions = dict(
        zip(STEPS, (extract_transform, train_model, score, data_quality, load), strict=True)
    )
    rows = []
    failed = False
    for step in STEPS:
        if failed:
            rows.append((step, "skipped"))
            continue
        try:
            actions[step]()
            rows.append((step, "succeeded"))
        except Exception as exc:
            log.error("step %s failed: %s", step, exc)
            rows.append((step, "failed"))
            failed = True
    return spark.createDataFrame(rows, "step string, status string")
