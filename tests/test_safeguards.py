"""Faults that must not lose, alter or misplace rows. All values here are made up for the tests."""

import pytest

from spark_cohorts.functions.dates import iso_date
from spark_cohorts.functions.numbers import parse_number
from spark_cohorts.operators.rollups import latest_numeric_values
from spark_cohorts.schemas import WAREHOUSE_SCHEMAS
from spark_cohorts.sources.extracts import read_extract
from spark_cohorts.sources.staged import write_table
from spark_cohorts.sources.versions import read_published
from spark_cohorts.sources.warehouse import LoadError, reload_warehouse


def test_latest_value_over_centuries_and_unknown_days(spark):
    rows = [
        ("p", "c", "u", 1.0, 23000101, 5), ("p", "c", "u", 2.0, 18900101, 2**62), ("p", "c", "u", 3.0, 99991231, 1),
        ("q", "c", "u", 4.0, 18900101, 1), ("q", "c", "u", 5.0, 19000101, 9),
    ]
    schema = "patient_id string, observation_code string, units string, numeric_value double, date_id int, observation_id long"
    found = {r.patient_id: r.latest_value for r in latest_numeric_values(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"p": 3.0, "q": 4.0}


def test_a_trailing_line_break_is_no_part_of_a_number_or_date(spark):
    df = spark.createDataFrame([("12.5\n", "2020-01-31\n"), ("12.5", "2020-01-31")], "n string, d string")
    broken, whole = df.select(parse_number(df.n).alias("n"), iso_date(df.d).alias("d")).collect()
    assert (broken.n, broken.d) == (None, None) and whole.n is not None and whole.d is not None


def test_a_quoted_line_break_stays_in_its_record(spark, sf0001, tmp_path):
    patients = spark.read.parquet(f"{sf0001}/patients.parquet").limit(4).toPandas()
    patients.loc[1, "CITY"] = "Bos\nton"
    patients.to_csv(tmp_path / "patients.csv", index=False)
    assert sorted(r.Id for r in read_extract(spark, str(tmp_path / "patients.csv"), "csv").collect()) == sorted(patients["Id"])


def test_a_failed_reload_keeps_the_published_table(spark, tmp_path):
    stage, publish = tmp_path / "staged", tmp_path / "published"
    codes = spark.createDataFrame([("c1", "one", "x"), ("c2", "two", "x")], WAREHOUSE_SCHEMAS["dim_clinical_codes"])
    write_table(codes, "dim_clinical_codes", str(stage / "dim_clinical_codes"))
    reload_warehouse(spark, str(stage), str(publish), ["dim_clinical_codes"])
    for file in (stage / "dim_clinical_codes").glob("part-*"):
        file.write_bytes(b"deliberately corrupt")
    with pytest.raises(LoadError):
        reload_warehouse(spark, str(stage), str(publish), ["dim_clinical_codes"])
    report = reload_warehouse(spark, str(stage), str(publish), ["dim_clinical_codes"], fail=False).first()
    assert (report.status, report.row_count) == ("failed", 2)
    assert read_published(spark, str(publish))["dim_clinical_codes"].count() == 2
