"""The fitted risk model against an independent NumPy solution of the same objective."""

import datetime as dt

import numpy as np
import pytest

from spark_cohorts.operators.features import FEATURES, with_mock_label
from spark_cohorts.plans import jobs
from spark_cohorts.plans.risk_model import TrainingError, train_risk_model

AS_OF = dt.date(2024, 6, 30)


def newton_logistic(x: np.ndarray, y: np.ndarray, iterations: int = 50) -> np.ndarray:
    """Minimise sum(logistic loss) + 0.5 * |w|^2 with an unpenalised intercept (last entry)."""
    design = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(design.shape[1])
    penalty = np.eye(design.shape[1])
    penalty[-1, -1] = 0.0
    for _ in range(iterations):
        p = 1.0 / (1.0 + np.exp(-design @ theta))
        grad = design.T @ (p - y) + penalty @ theta
        hess = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_coefficients_match_newton_solution(spark, sf0001):
    feats = jobs.patient_features(spark, sf0001, as_of=AS_OF).collect()
    labelled = with_mock_label(spark.createDataFrame(feats), 42).collect()
    x = np.array([[r[f] for f in FEATURES] for r in labelled], dtype=float)
    y = np.array([r["label"] for r in labelled], dtype=float)
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1.0, x.std(axis=0))
    expected = newton_logistic(z, y)

    terms = {r.term: r for r in jobs.train_risk_model(spark, sf0001, as_of=AS_OF).collect()}
    got = np.array([terms[f].coefficient for f in FEATURES] + [terms["intercept"].coefficient])
    assert np.max(np.abs(got - expected)) < 1e-6
    for i, name in enumerate(FEATURES):
        assert terms[name].mean == pytest.approx(x[:, i].mean(), rel=1e-12)
        assert terms[name].std == pytest.approx(x[:, i].std(), rel=1e-12)


def test_single_class_labels_fail(spark):
    rows = spark.createDataFrame(
        [(1.0, 1, 30.0, 0), (2.0, 2, 40.0, 0)], "total_cost double, encounter_count long, age double, label int"
    )
    with pytest.raises(TrainingError):
        train_risk_model(rows)


def test_scores_are_probabilities_and_round_trip_exactly(spark, sf0001):
    scored = jobs.score_patients(spark, sf0001, as_of=AS_OF).collect()
    assert scored and all(0.0 < r.risk_score < 1.0 for r in scored)
    pairs = jobs.model_round_trip(spark, sf0001, as_of=AS_OF).collect()
    assert pairs and all(r.score_saved == r.score_loaded for r in pairs)


def test_attach_replaces_scores_and_is_idempotent(spark, sf0001):
    from spark_cohorts.plans.scoring import attach_risk_score

    merged = jobs.attach_risk_score(spark, sf0001, as_of=AS_OF)
    target = jobs.dim_patients(spark, sf0001)
    assert merged.count() == target.count()
    again = attach_risk_score(merged, merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert all(r.risk_score is not None for r in merged.filter("patient_id IS NOT NULL").collect())


def test_scores_match_a_numpy_recomputation(spark, sf0001):
    terms = {r.term: r for r in jobs.train_risk_model(spark, sf0001, as_of=AS_OF).collect()}
    feats = jobs.patient_features(spark, sf0001, as_of=AS_OF).collect()
    z = np.array(
        [[(r[f] - terms[f].mean) / terms[f].std for f in FEATURES] for r in feats], dtype=float
    )
    w = np.array([terms[f].coefficient for f in FEATURES])
    expected = 1.0 / (1.0 + np.exp(-(terms["intercept"].coefficient + z @ w)))
    scored = jobs.score_patients(spark, sf0001, as_of=AS_OF).collect()
    assert sorted(r.risk_score for r in scored) == pytest.approx(sorted(expected.tolist()), abs=1e-12)


def test_scored_registry_is_the_registry_with_current_scores(spark, sf0001):
    plain = jobs.diabetes_registry(spark, sf0001, as_of=AS_OF).collect()
    scored = jobs.scored_diabetes_registry(spark, sf0001, as_of=AS_OF).collect()
    scores = {r.patient_id: r.risk_score for r in jobs.score_patients(spark, sf0001, as_of=AS_OF).collect()}
    assert len(scored) == len(plain)
    assert all(0.0 < r.risk_score < 1.0 for r in scored)
    assert sorted((r.patient_id, r.diagnosis or "", r.start_date_id) for r in scored) == sorted(
        (r.patient_id, r.diagnosis or "", r.start_date_id) for r in plain
    )
    for r in scored:
        assert r.risk_score == pytest.approx(scores[r.patient_id], abs=1e-12)
