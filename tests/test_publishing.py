"""Versioned publishing: failures, rows set aside, the registry view, and batches applied one after another."""

from collections import Counter

import pandas as pd
import pytest

from spark_cohorts.functions.codes import DIABETES_CODES, DIABETES_PATTERN
from spark_cohorts.operators.cohorts import diagnosis_cohort
from spark_cohorts.operators.quality import report_rules
from spark_cohorts.plans import jobs
from spark_cohorts.plans.clean_publish import read_set_aside
from spark_cohorts.plans.incremental_refresh import apply_batch
from spark_cohorts.plans.registry_view import publish_registry_view
from spark_cohorts.plans.star_schema import build_star_schema
from spark_cohorts.schemas import EXTRACTS, LOAD_ORDER
from spark_cohorts.sources import warehouse
from spark_cohorts.sources.extracts import read_extracts
from spark_cohorts.sources.staged import read_staged
from spark_cohorts.sources.versions import current_version, read_published
from spark_cohorts.sources.warehouse import LoadError, reload_warehouse


def _content(tables):
    return {name: Counter(map(tuple, df.collect())) for name, df in tables.items()}


@pytest.fixture(scope="module")
def staged(spark, sf0001, tmp_path_factory):
    stage = str(tmp_path_factory.mktemp("staged"))
    build_star_schema(spark, sf0001, stage).collect()
    return stage


@pytest.mark.parametrize("broken", ["dim_patients", "fact_observations", "switch"])
def test_a_write_that_fails_at_any_point_leaves_all_tables(spark, staged, tmp_path, monkeypatch, broken):
    publish = str(tmp_path / "published")
    reload_warehouse(spark, staged, publish)
    before = _content(read_published(spark, publish))
    assert set(before) == set(LOAD_ORDER) and all(before.values())

    def fail(*args, **kwargs):
        raise OSError("the disk is full")

    if broken == "switch":
        monkeypatch.setattr(warehouse, "switch_version", fail)
    else:
        read = warehouse.read_table
        monkeypatch.setattr(warehouse, "read_table", lambda s, name, path: fail() if name == broken else read(s, name, path))
    with pytest.raises(OSError if broken == "switch" else LoadError) as raised:
        reload_warehouse(spark, staged, publish)
    if broken != "switch":
        assert {row[0]: row[1] for row in raised.value.report_rows} == {n: "failed" if n == broken else "skipped" for n in LOAD_ORDER}
    assert current_version(spark, publish).number == 1
    assert _content(read_published(spark, publish)) == before


@pytest.fixture(scope="module")
def clean(spark, odd_dir, tmp_path_factory):
    publish = str(tmp_path_factory.mktemp("clean") / "published")
    report = jobs.publish_clean_warehouse(spark, odd_dir, publish).collect()
    return publish, {row.table_name: row for row in report}


def test_published_rows_pass_every_rule_and_the_rest_is_kept(spark, odd_dir, clean):
    publish, report = clean
    tables = read_published(spark, publish)
    # The sources of published rows: each extract record whose key was published, as copies are equal.
    raw = read_extracts(spark, odd_dir)
    for name, row in report.items():
        assert tables[name].count() == row.published_rows
        aside = read_set_aside(spark, publish, name)
        assert Counter(r.reason for r in aside.select("reason").collect()) == Counter(
            invalid=row.invalid_rows, duplicate=row.duplicate_rows, orphan=row.orphan_rows
        )
        assert row.staged_rows == row.invalid_rows + row.duplicate_rows + row.orphan_rows + row.published_rows
    assert all(sum(getattr(row, f"{why}_rows") for row in report.values()) for why in ("invalid", "duplicate", "orphan"))
    from spark_cohorts.operators.quality import encounters_with_source, patients_with_source

    sources = {
        "dim_patients": patients_with_source(raw["patients"]).join(tables["dim_patients"].select("patient_id", "birth_date"), ["patient_id", "birth_date"], "left_semi"),
        "fact_encounters": encounters_with_source(raw["encounters"]).join(tables["fact_encounters"].select("encounter_id"), "encounter_id", "left_semi"),
    }
    assert all(row.passed for row in report_rules(tables, sources, "2024-06-30").collect())


def test_the_registry_view_outlives_sessions_and_other_cohorts(spark, odd_dir, clean):
    publish, _ = clean
    view = publish_registry_view(spark, publish, "2024-06-30", "registry_under_test")
    first = Counter(map(tuple, spark.newSession().table(view).collect()))
    jobs.diabetes_registry(spark, odd_dir).count()
    jobs.diagnosis_cohort(spark, odd_dir).count()
    other = spark.newSession()
    assert Counter(map(tuple, other.table(view).collect())) == first
    tables = read_published(spark, publish)
    cohort = diagnosis_cohort(tables["dim_patients"], tables["fact_conditions"], tables["dim_clinical_codes"], DIABETES_PATTERN, DIABETES_CODES, "2024-06-30")
    assert Counter(map(tuple, cohort.collect())) == first
    assert first and all(0 < row[7] < 1 for row in first)
    assert len({row[0] for row in first}) == len({row[:8] for row in first})


def _slice(source, target, part):
    for name in EXTRACTS:
        part(name, pd.read_parquet(f"{source}/{name}.parquet")).to_parquet(f"{target}/{name}.parquet", index=False)
    return str(target)


def test_batches_end_with_the_tables_of_a_full_rebuild(spark, odd_dir, tmp_path):
    folders = {name: tmp_path / name for name in ("first", "second", "third")}
    for folder in folders.values():
        folder.mkdir()
    # The second batch brings nothing but patients.
    cuts = {"first": (0, 0.6), "second": (0.6, 0.6), "third": (0.6, 1)}

    def part(batch):
        lo, hi = cuts[batch]
        return lambda name, df: df.iloc[int(len(df) * lo) : int(len(df) * (0.8 if (batch, name) == ("second", "patients") else hi))] if (batch, name) != ("third", "patients") else df.iloc[int(len(df) * 0.8) :]

    first, second, third = [_slice(odd_dir, folder, part(name)) for name, folder in folders.items()]
    stage, publish, whole = [str(tmp_path / name) for name in ("staged", "published", "whole")]
    build_star_schema(spark, first, stage).collect()
    reload_warehouse(spark, stage, publish)
    apply_batch(spark, publish, read_extracts(spark, second), "monday")
    facts = current_version(spark, publish).tables["fact_encounters"]
    report = {row.table_name: row for row in apply_batch(spark, publish, read_extracts(spark, third), "tuesday").collect()}
    build_star_schema(spark, odd_dir, whole).collect()
    expected = _content(read_staged(spark, whole))
    assert _content(read_published(spark, publish)) == expected
    assert current_version(spark, publish).tables["fact_encounters"][: len(facts)] == facts
    assert report["fact_conditions"].added_rows > 0 and report["dim_clinical_codes"].row_count == expected["dim_clinical_codes"].total()

    again = apply_batch(spark, publish, read_extracts(spark, third), "tuesday").collect()
    assert all(row.added_rows == row.changed_rows == 0 for row in again)
    assert _content(read_published(spark, publish)) == expected


def test_a_diagnosis_takes_over_a_code_known_from_observations(spark):
    from spark_cohorts.plans.incremental_refresh import merge_codes

    schema = "code string, description string, code_type string"
    earlier = spark.createDataFrame([("a", "lab", "LOINC"), ("b", None, "SNOMED-CT"), ("c", "lab", "LOINC")], schema)
    arrived = spark.createDataFrame([("a", None, "SNOMED-CT"), ("b", "late", "SNOMED-CT"), ("c", "other", "LOINC"), ("d", "new", "LOINC")], schema)
    got = {row.code: (row.description, row.code_type, row.changed) for row in merge_codes(earlier, arrived).collect()}
    assert got == {"a": (None, "SNOMED-CT", True), "b": (None, "SNOMED-CT", False), "c": ("lab", "LOINC", False), "d": ("new", "LOINC", False)}
