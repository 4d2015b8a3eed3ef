"""Joining a batch of newly found diagnoses to the patients."""

from spark_cohorts.streaming import registry


def test_batches_are_not_gathered_on_the_driver(spark):
    patients = spark.createDataFrame(
        [("p1", "Ann", "Lee", "F", 40, "Bonn", "NW", None)],
        "patient_id string, first_name string, last_name string, gender string, age int, city string, state string, risk_score double",
    )
    triples = spark.createDataFrame([("p1", "Diabetes", 20200101), ("p2", "Diabetes", 20200101)], "patient_id string, diagnosis string, start_date_id int")
    rows = registry._cohort_rows(triples, patients)
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in rows.select("patient_id", "diagnosis").collect()] == [("p1", "Diabetes")]
