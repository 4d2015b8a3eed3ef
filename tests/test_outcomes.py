"""Readmissions, model evaluation and CSV ingest against plain versions over made-up rows."""

import datetime as dt
import math
import random

import pytest

from spark_cohorts.operators.readmissions import readmission_outcomes
from spark_cohorts.plans.evaluation import area_under_curve, log_loss
from spark_cohorts.sources.extracts import ORDER_COLUMNS, ExtractError, ingest_csv_extracts, read_extracts
from tests.edge_fixture import write_extracts

ENCOUNTERS = "encounter_id string, patient_id string, start_date_id int, stop_date_id int, encounter_class string"


def _key(day):
    return int(day.strftime("%Y%m%d")) if day else 19000101


def test_readmissions_equal_brute_force_when_one_patient_holds_most_stays(spark):
    draw, as_of, first = random.Random(2), dt.date(2024, 6, 30), dt.date(2023, 1, 1)
    stays = {}
    for i in range(900):
        patient = draw.choice(["hot"] * 8 + ["a", "b", None])
        start = first + dt.timedelta(days=draw.randrange(540)) if draw.random() > 0.02 else None
        # Some stays end before they begin, on the same day, or at an unknown time.
        stop = None if draw.random() < 0.05 or not start else start + dt.timedelta(days=draw.choice([-40, 0, 0, 1, 3, 60]))
        stays[f"e{i}"] = (patient, start, stop)
    stays["alone"] = ("c", first + dt.timedelta(days=9), first)
    rows = [(e, p, _key(a), _key(z), "inpatient") for e, (p, a, z) in stays.items()]
    rows += rows[:50] + [("other", "a", 20230601, 20230601, "Inpatient"), (None, "a", 20230601, 20230601, "inpatient")]
    got = {r.encounter_id: tuple(r)[2:] for r in readmission_outcomes(spark.createDataFrame(rows, ENCOUNTERS), as_of).collect()}
    assert set(got) == {e for e, (_, _, stop) in stays.items() if stop}
    for e, (_, following, readmitted) in got.items():
        patient, _, stop = stays[e]
        later = [a for f, (p, a, _) in stays.items() if f != e and p == patient and p and a and a > stop]
        soon = later and (min(later) - stop).days <= 30
        assert following == (_key(min(later)) if later else None)
        assert readmitted == (True if soon else None if (as_of - stop).days < 30 else False)


def test_area_under_curve_equals_a_count_of_pairs(spark, tmp_path):
    draw = random.Random(1)
    rows = [(fold, draw.choice([0, 1]), round(draw.gauss(0, 1), 1)) for fold in (0, 1) for _ in range(300)] + [(2, 1, 0.5)]
    got = {r.fold: r.auc for r in area_under_curve(spark.createDataFrame(rows, "fold int, label int, log_odds double"), str(tmp_path / "c")).collect()}
    for fold in (0, 1):
        high, low = [[s for f, y, s in rows if f == fold and y == label] for label in (1, 0)]
        pairs = [(a > b) + (a == b) / 2 for a in high for b in low]
        assert got[fold] == pytest.approx(sum(pairs) / len(pairs), rel=1e-12)
    assert got[2] is None


def test_log_loss_is_finite_for_sure_models(spark):
    rows = spark.createDataFrame([(1, 2.0), (0, 2.0), (1, -900.0), (0, -900.0)], "label int, z double")
    got = [r[0] for r in rows.select(log_loss(rows.z, rows.label)).collect()]
    assert got == pytest.approx([math.log1p(math.exp(-2)), 2 + math.log1p(math.exp(-2)), 900.0, 0.0])


def test_ingest_keeps_line_breaks_and_stops_at_extra_fields(spark, tmp_path):
    folder = write_extracts(str(tmp_path / "csv"), {"conditions": ("Adult-onset DM", '"Adult-onset\nDM, ""II"""')})
    report = {r.extract: r for r in ingest_csv_extracts(spark, folder, str(tmp_path / "extracts")).collect()}
    assert report["conditions"].line_break_values == 1 and report["patients"].line_break_values == 0
    staged, direct = read_extracts(spark, str(tmp_path / "extracts")), read_extracts(spark, folder, "csv")
    for name in direct:
        assert sorted(staged[name].drop(*ORDER_COLUMNS).collect(), key=str) == sorted(direct[name].collect(), key=str)
    assert 'Adult-onset\nDM, "II"' in {r.DESCRIPTION for r in staged["conditions"].collect()}
    extra = write_extracts(str(tmp_path / "extra"), {"conditions": ("Adult-onset DM", "Adult-onset, DM")})
    with pytest.raises(ExtractError):
        ingest_csv_extracts(spark, extra, str(tmp_path / "refused"))
