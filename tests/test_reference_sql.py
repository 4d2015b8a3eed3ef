"""Every job with reference SQL returns exactly what DuckDB computes from the same extracts."""

import pytest

from spark_cohorts.plans import jobs
from spark_cohorts.plans.reference_sql import QUERIES
from tests.oracle import compare, duckdb_over

BATCH_JOBS = sorted(name for name in QUERIES if hasattr(jobs, name))


def _job(name):
    """The job that a statement describes; for the gate, its report, since the gate itself raises."""
    return jobs.quality_report if name == "quality_gate" else getattr(jobs, name)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_reference_sql_on_smallest_scale(spark, sf0001, name):
    spark_only, sql_only = compare(_job(name)(spark, sf0001), duckdb_over(sf0001), QUERIES[name])
    assert not spark_only and not sql_only, (list(spark_only)[:3], list(sql_only)[:3])


@pytest.mark.parametrize(
    "name",
    [
        "dim_patients",
        "dim_clinical_codes",
        "dim_date",
        "fact_encounters",
        "fact_conditions",
        "fact_observations",
        "diabetes_registry",
        "patient_features",
        "mock_risk_label",
        "check_primary_keys",
        "check_foreign_keys",
        "check_types",
        "quality_gate",
        "monthly_encounter_costs",
        "registry_cost_comparison",
    ],
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    spark_only, sql_only = compare(_job(name)(spark, odd_dir), duckdb_over(odd_dir), QUERIES[name])
    assert not spark_only and not sql_only, (list(spark_only)[:3], list(sql_only)[:3])
