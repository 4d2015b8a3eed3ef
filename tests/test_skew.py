"""Jobs stay exact when one patient, provider and code hold most of the rows."""

import pandas as pd
import pytest

from spark_cohorts.plans import jobs
from spark_cohorts.plans.reference_sql import QUERIES
from tests.oracle import compare, duckdb_over

HOT_ROWS = 3000


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Made-up extracts for this test: patient h1 owns most visits and diagnoses."""
    root = tmp_path_factory.mktemp("skewed")
    patients = pd.DataFrame(
        {
            "Id": ["h1", "c1", "c2", "c3", "h1"],
            "FIRST": ["Hot", "Cold", "Cool", "Calm", "Hot"],
            "LAST": ["One", "Two", "Three", "Four", "One"],
            "GENDER": ["F", "M", "F", "M", "F"],
            "RACE": ["white"] * 5,
            "ETHNICITY": ["nonhispanic"] * 5,
            "MARITAL": ["M", None, "S", "S", "M"],
            "BIRTHDATE": ["1950-01-01", "1980-05-05", None, "2000-02-29", "1950-01-01"],
            "CITY": ["Aston"] * 5,
            "STATE": ["North", "South", "South", None, "North"],
            "ZIP": ["01000", "1000.0", None, "02169-1234", "01000"],
        }
    )
    providers = pd.DataFrame(
        {"Id": ["d1", "d2"], "NAME": ["Doc One", "Doc Two"], "SPECIALITY": ["ENDOCRINOLOGY", "GENERAL PRACTICE"],
         "ORGANIZATION": ["o1", "o1"], "CITY": ["Aston", "Aston"], "STATE": ["North", "North"]}
    )
    visits = [("h1", "d1", f"2020-{1 + i % 12:02d}-{1 + i % 28:02d}T10:00:00Z", f"{(i % 50) * 10}.25") for i in range(HOT_ROWS)]
    visits += [(p, "d2", "2021-03-03T09:00:00Z", "80.00") for p in ("c1", "c2", "c3", "zz")]
    encounters = pd.DataFrame(
        {
            "Id": [f"e{i}" for i in range(len(visits))],
            "START": [v[2] for v in visits],
            "STOP": [v[2] for v in visits],
            "PATIENT": [v[0] for v in visits],
            "PROVIDER": [v[1] for v in visits],
            "ENCOUNTERCLASS": ["ambulatory"] * len(visits),
            "BASE_ENCOUNTER_COST": ["50.00"] * len(visits),
            "TOTAL_CLAIM_COST": [v[3] for v in visits],
            "REASONCODE": [None] * len(visits),
        }
    )
    diagnoses = [("h1", f"e{i}", f"2020-{1 + i % 12:02d}-{1 + i % 28:02d}", "E11" if i % 3 else "44054006",
                  "Type 2 diabetes" if i % 3 else "Diabetes mellitus type 2") for i in range(HOT_ROWS)]
    diagnoses += [("c1", f"e{HOT_ROWS}", "2021-03-03", "E11", "Type 2 diabetes"), ("c2", None, "not-a-date", "C9", "Asthma")]
    conditions = pd.DataFrame(diagnoses, columns=["PATIENT", "ENCOUNTER", "START", "CODE", "DESCRIPTION"])
    observations = pd.DataFrame(
        {"DATE": ["2020-01-01T10:00:00Z"] * 3, "PATIENT": ["h1", "h1", "c1"], "ENCOUNTER": ["e0", "e1", None],
         "CODE": ["4548-4", "4548-4", "E11"], "DESCRIPTION": ["HbA1c", "HbA1c", "Shadow"], "VALUE": ["7.1", "6.9", "1"],
         "UNITS": ["%", "%", None], "TYPE": ["numeric", "numeric", "text"]}
    )
    for name, frame in (("patients", patients), ("providers", providers), ("encounters", encounters),
                        ("conditions", conditions), ("observations", observations)):
        frame.astype(object).where(frame.notna(), None).to_parquet(root / f"{name}.parquet", index=False)
    return str(root)


@pytest.fixture()
def small_partitions(spark):
    keys = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize(
    "name",
    ["diabetes_registry", "patient_features", "provider_workload", "check_foreign_keys", "check_primary_keys",
     "monthly_encounter_costs", "dim_clinical_codes", "latest_lab_values", "registry_onset_by_year"],
)
def test_hot_keys_give_exact_results(spark, skewed_dir, small_partitions, name):
    spark_only, sql_only = compare(getattr(jobs, name)(spark, skewed_dir), duckdb_over(skewed_dir), QUERIES[name])
    assert not spark_only and not sql_only, (list(spark_only)[:3], list(sql_only)[:3])
