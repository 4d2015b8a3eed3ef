"""Each single edit of the clean edge fixture fires its rule, and a failed gate publishes nothing."""

import datetime as dt

import pytest

from spark_cohorts.plans import jobs
from spark_cohorts.plans.daily_refresh import run_daily_refresh
from spark_cohorts.sources.staged import read_staged
from spark_cohorts.sources.versions import read_published
from tests.edge_fixture import write_extracts

AS_OF = dt.date(2024, 6, 30)
LONG_UNITS = "u" * 51

VARIANTS = [
    ("patients", ("p3,2000-02-29", "p3,2024-07-01"), "future_births"),
    ("patients", ("p3,2000-02-29", ",2000-02-29"), "missing_patient_ids"),
    ("encounters", ("wellness,0.00,0.00", "wellness,-0.01,0.00"), "negative_costs"),
    ("encounters", ("wellness,0.00,0.00", "wellness,0.00,-0.01"), "negative_costs"),
    ("encounters", ("wellness,0.00,0.00", "wellness,0.00,-0.004"), "negative_costs"),
    (
        "patients",
        ("p3,2000-02-29,Cy,Cole,S,asian,hispanic,M,Lowell,MA,,x\n", "p3,2000-02-29,Cy,Cole,S,asian,hispanic,M,Lowell,MA,,x\n" * 2),
        "primary_keys",
    ),
    ("encounters", (",p4,d1,", ",p4,d9,"), "foreign_keys"),
    ("observations", ("7.2,%,numeric", f"7.2,{LONG_UNITS},numeric"), "types"),
    ("encounters", ("100.00,1000.25", "100000000,1000.25"), "types"),
    ("patients", ("p3,2000-02-29", "p3,junk"), "types"),
    ("encounters", ("e1,2024-02-27T22:00:00Z", "e1,junk"), "types"),
]


def _report(spark, folder):
    return {r.rule: r.violations for r in jobs.quality_report(spark, folder, as_of=AS_OF, fmt="csv").collect()}


def test_birth_on_run_date_passes(spark, tmp_path):
    folder = write_extracts(str(tmp_path), {"patients": ("p3,2000-02-29", "p3,2024-06-30")})
    assert _report(spark, folder)["future_births"] == 0


@pytest.mark.parametrize(("extract", "edit", "rule"), VARIANTS)
def test_variant_fires_its_rule(spark, tmp_path, extract, edit, rule):
    report = _report(spark, write_extracts(str(tmp_path), {extract: edit}))
    assert report[rule] > 0


def test_failed_gate_publishes_nothing(spark, tmp_path):
    publish = str(tmp_path / "published")
    clean = write_extracts(str(tmp_path / "clean"))
    first = dict(run_daily_refresh(spark, clean, str(tmp_path / "run1"), AS_OF, publish_dir=publish, fmt="csv").collect())
    assert all(status == "succeeded" for status in first.values())
    before = {name: sorted(map(tuple, df.collect())) for name, df in read_published(spark, publish).items()}
    assert len(before) == 7

    bad = write_extracts(str(tmp_path / "bad"), {"encounters": (",p4,d1,", ",p4,d9,")})
    second = dict(run_daily_refresh(spark, bad, str(tmp_path / "run2"), AS_OF, publish_dir=publish, fmt="csv").collect())
    assert second["data_quality"] == "failed" and second["load"] == "skipped"
    after = {name: sorted(map(tuple, df.collect())) for name, df in read_published(spark, publish).items()}
    assert after == before


def test_rerun_repeats_the_whole_run_with_the_same_outputs(spark, tmp_path):
    from spark_cohorts.plans.daily_refresh import refresh_paths
    from spark_cohorts.plans.risk_model import load_risk_model

    folder = write_extracts(str(tmp_path / "clean"))
    work = str(tmp_path / "work")
    outputs = []
    for _ in range(2):
        report = [tuple(r) for r in run_daily_refresh(spark, folder, work, AS_OF, fmt="csv").collect()]
        paths = refresh_paths(work)
        staged = {name: sorted(map(tuple, df.collect())) for name, df in read_staged(spark, paths["stage"]).items()}
        model = load_risk_model(spark, paths["model"]).stages[-1]
        outputs.append((report, staged, model.coefficients.toArray().tolist(), model.intercept))
    assert outputs[0] == outputs[1]
    assert all(status == "succeeded" for _, status in outputs[0][0])
