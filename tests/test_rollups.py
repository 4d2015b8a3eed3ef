"""Approximate and summary roll-ups against brute-force answers computed with pandas."""

import datetime as dt
import math

import pandas as pd
import pytest

from spark_cohorts.operators import rollups
from spark_cohorts.plans import jobs

AS_OF = dt.date(2024, 6, 30)


def _rank_ok(values: list[float], estimate: float, q: float, slack: float = 0.01) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return any(abs(r - target) <= slack * n for r in ranks)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_distinct_patients_per_state_within_error(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    registry = jobs.diabetes_registry(spark, folder, as_of=AS_OF).toPandas()
    exact = registry.dropna(subset=["patient_id"]).groupby("state", dropna=False)["patient_id"].nunique()
    states = set(registry["state"].where(registry["state"].notna(), None))
    got = {r.state: r.approx_patients for r in jobs.approx_registry_patients_by_state(spark, folder, as_of=AS_OF).collect()}
    assert set(got) == states
    for state, estimate in got.items():
        truth = int(exact.get(state, 0)) if state is not None else int(exact[exact.index.isna()].sum())
        assert abs(estimate - truth) <= (2 if truth < 40 else 0.05 * truth)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_cost_quantiles_are_values_of_the_right_rank(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    facts = jobs.fact_encounters(spark, folder).toPandas()
    for row in jobs.approx_cost_quantiles_by_class(spark, folder).collect():
        costs = [float(v) for v in facts.loc[facts["encounter_class"] == row.encounter_class, "total_cost"].dropna()]
        assert row.cost_rows == len(costs)
        if not costs:
            assert row.p50 is None and row.p90 is None and row.p99 is None
            continue
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(costs, estimate, q), (row.encounter_class, q, estimate)


def test_lab_summary_matches_pandas(spark, sf0001):
    obs = jobs.fact_observations(spark, sf0001).toPandas()
    numeric = obs.dropna(subset=["numeric_value"])
    numeric = numeric.assign(units=numeric["units"].astype(object).where(numeric["units"].notna(), "<null>"))
    expected = numeric.groupby(["observation_code", "units"]).agg(
        values=("numeric_value", "size"),
        patients=("patient_id", "nunique"),
        mean=("numeric_value", "mean"),
        std=("numeric_value", lambda s: s.std(ddof=0)),
        min=("numeric_value", "min"),
        max=("numeric_value", "max"),
    )
    rows = jobs.lab_value_summary(spark, sf0001).collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected.loc[(r.observation_code, r.units if r.units is not None else "<null>")]
        assert r.values == e["values"] and r.patients == e["patients"]
        assert r.mean == pytest.approx(e["mean"]) and r.std == pytest.approx(e["std"], abs=1e-9)
        assert (r.min, r.max) == (e["min"], e["max"])
        group = numeric.loc[
            (numeric["observation_code"] == r.observation_code) & (numeric["units"] == (r.units or "<null>")),
            "numeric_value",
        ].tolist()
        assert _rank_ok(group, r.approx_median, 0.5)


def test_onset_years_count_each_patient_once(spark, sf0001):
    registry = jobs.diabetes_registry(spark, sf0001, as_of=AS_OF).toPandas()
    known = registry[(registry["start_date_id"] != 19000101) & registry["patient_id"].notna()]
    expected = (known.groupby("patient_id")["start_date_id"].min() // 10000).value_counts().to_dict()
    got = {r.onset_year: r.new_patients for r in jobs.registry_onset_by_year(spark, sf0001, as_of=AS_OF).collect()}
    assert got == expected
    assert pd.Series(got).sum() == known["patient_id"].nunique()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_length_of_stay_matches_pandas(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    facts = jobs.fact_encounters(spark, folder).toPandas()
    known = (facts["start_date_id"] != 19000101) & (facts["stop_date_id"] != 19000101)

    def to_day(keys):
        return pd.to_datetime(keys.astype(str), format="%Y%m%d")

    days = (to_day(facts.loc[known, "stop_date_id"]) - to_day(facts.loc[known, "start_date_id"])).dt.days
    facts = facts.assign(days=days)
    rows = jobs.encounter_length_of_stay(spark, folder).collect()
    assert {r.encounter_class for r in rows} == set(facts["encounter_class"])
    for r in rows:
        group = facts[facts["encounter_class"] == r.encounter_class]
        values = group["days"].dropna().astype(int).tolist()
        assert r.visits == len(values) and r.unknown_days == len(group) - len(values)
        if values:
            assert r.mean_days == pytest.approx(sum(values) / len(values)) and r.max_days == max(values)
            assert _rank_ok(values, r.approx_median_days, 0.5) and _rank_ok(values, r.approx_p90_days, 0.9)


def test_lab_summary_keeps_no_sketch_per_patient(spark):
    rows = [("a", "1", "mg", 1.0), ("a", "1", "mg", 3.0), ("b", "1", "mg", 5.0), (None, "1", None, 7.0), ("b", "1", None, 9.0), ("b", "2", "mg", None)]
    measured = spark.createDataFrame(rows, "patient_id string, observation_code string, units string, numeric_value double")
    summary = rollups.lab_value_summary(measured)
    found = {r["units"]: (r["values"], r["patients"], r["mean"], r["approx_median"]) for r in summary.collect()}
    assert found == {"mg": (3, 2, 3.0, 3.0), None: (2, 1, 8.0, 7.0)}
    plan = summary._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "percentile_approx" in line]
    assert sketches and not any("patient_id" in line.partition("functions=")[0] for line in sketches)
