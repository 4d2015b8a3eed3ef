"""The star schema, registry, features and checks on hand-made extracts with awkward values."""

import datetime as dt
from decimal import Decimal

import pytest

from spark_cohorts.plans import jobs
from tests.edge_fixture import write_extracts

AS_OF = dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    return write_extracts(str(tmp_path_factory.mktemp("edge")))


def test_csv_quoting_and_patient_cleanup(spark, edge_dir):
    rows = {r.patient_id: r for r in jobs.dim_patients(spark, edge_dir, fmt="csv").collect()}
    assert rows["p2"].last_name == 'Bell, "Jr"'
    assert [rows[p].marital_status for p in ("p1", "p2", "p3", "p4")] == ["M", "Unknown", "S", "S"]
    assert [rows[p].zip for p in ("p1", "p2", "p3", "p4")] == ["02138", "1970", None, "02169-1234"]
    assert rows["p4"].birth_date is None and rows["p3"].birth_date == dt.date(2000, 2, 29)
    assert all(r.risk_score is None for r in rows.values())


def test_registry(spark, edge_dir):
    rows = sorted(
        (r.patient_id, r.age, r.diagnosis, r.start_date_id)
        for r in jobs.diabetes_registry(spark, edge_dir, as_of=AS_OF, fmt="csv").collect()
    )
    assert rows == [
        ("p1", 64, "Diabetes mellitus type 2", 20240227),
        ("p1", 64, "Diabetes mellitus type 2", 20240302),
        ("p2", 63, "Prediabetes", 20240225),
        ("p4", None, None, 20240301),
    ]


def test_code_dictionary_prefers_conditions_and_first_rows(spark, edge_dir):
    codes = {r.code: (r.description, r.code_type) for r in jobs.dim_clinical_codes(spark, edge_dir, fmt="csv").collect()}
    assert len(codes) == 7
    assert codes["44054006"] == ("Diabetes mellitus type 2", "SNOMED-CT")
    assert codes["E11"] == (None, "SNOMED-CT")
    assert codes["4548-4"] == ("Hemoglobin A1c", "LOINC")


def test_features_and_labels(spark, edge_dir):
    feats = {r.patient_id: r for r in jobs.patient_features(spark, edge_dir, as_of=AS_OF, fmt="csv").collect()}
    assert feats["p1"].total_cost == pytest.approx(1250.75) and feats["p1"].encounter_count == 2
    assert feats["p2"].total_cost == 0.0 and feats["p2"].encounter_count == 1
    assert feats["p3"].encounter_count == 0
    assert feats["p1"].age == pytest.approx(64.0, abs=1e-6)
    assert feats["p2"].age == pytest.approx(63.997262, abs=1e-6)
    assert feats["p3"].age == pytest.approx(24.334018, abs=1e-6)
    assert feats["p4"].age == pytest.approx(50.777093, abs=1e-6)
    labels = {r.patient_id: r.label for r in jobs.mock_risk_label(spark, edge_dir, as_of=AS_OF, fmt="csv").collect()}
    assert labels == {"p1": 1, "p2": 0, "p3": 0, "p4": 0}


def test_fact_keys_values_and_calendar(spark, edge_dir):
    enc = {r.encounter_id: r for r in jobs.fact_encounters(spark, edge_dir, fmt="csv").collect()}
    assert enc["e3"].stop_date_id == 19000101 and enc["e3"].total_cost is None
    assert enc["e1"].total_cost == Decimal("250.50")
    cond = sorted(jobs.fact_conditions(spark, edge_dir, fmt="csv").collect(), key=lambda r: r.condition_id)
    assert [r.condition_id for r in cond] == list(range(1, 8))
    assert cond[-1].start_date_id == 19000101
    obs = sorted(jobs.fact_observations(spark, edge_dir, fmt="csv").collect(), key=lambda r: r.observation_id)
    assert [(r.numeric_value, r.text_value) for r in obs] == [(7.2, None), (None, None), (None, "Never smoker"), (None, None)]
    bounds = jobs.encounter_date_bounds(spark, edge_dir, fmt="csv").first()
    assert (bounds.first_day, bounds.last_day) == (dt.date(2024, 2, 27), dt.date(2024, 3, 3))
    cal = jobs.encounter_calendar(spark, edge_dir, fmt="csv").collect()
    assert len(cal) == 6 and sum(r.is_weekend for r in cal) == 2
    days = jobs.dim_date(spark, edge_dir, fmt="csv").collect()
    assert len(days) == 9 and min(r.date_id for r in days) == 19000101
    assert min(r.date_id for r in days if r.date_id != 19000101) == 20240225


def test_clean_fixture_passes_every_rule(spark, edge_dir):
    report = {r.rule: r.violations for r in jobs.quality_report(spark, edge_dir, as_of=AS_OF, fmt="csv").collect()}
    assert report == {
        "future_births": 0,
        "missing_patient_ids": 0,
        "negative_costs": 0,
        "primary_keys": 0,
        "foreign_keys": 0,
        "types": 0,
    }
