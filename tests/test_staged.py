"""Multiset comparison and the CSV round trip of awkward values."""

import datetime as dt

from spark_cohorts.schemas import WAREHOUSE_SCHEMAS
from spark_cohorts.sources.staged import export_csv, multiset_equal

PATIENT = ("p1", "Ana", 'Bell, "Jr"', "F", "white", "nonhispanic", "M", dt.date(1960, 6, 30), " Boston ", "MA", "02138", 0.25)


def _patients(spark, rows):
    return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["dim_patients"])


def test_comparison_sees_values_repeats_and_moved_nulls(spark):
    base = _patients(spark, [PATIENT, PATIENT[:1] + ("Ben",) + PATIENT[2:]])
    same = _patients(spark, [PATIENT[:1] + ("Ben",) + PATIENT[2:], PATIENT])
    changed = _patients(spark, [PATIENT, PATIENT[:1] + ("Bem",) + PATIENT[2:]])
    repeated = _patients(spark, [PATIENT, PATIENT])
    assert multiset_equal(base, same).first().equal
    assert not multiset_equal(base, changed).first().equal
    assert not multiset_equal(base, repeated).first().equal
    left = spark.createDataFrame([("c1", "text", None)], "code string, a string, b string")
    moved = spark.createDataFrame([("c1", None, "text")], "code string, a string, b string")
    assert not multiset_equal(left, moved).first().equal


def test_csv_export_round_trips_quotes_blanks_zeros_and_nulls(spark, tmp_path):
    rows = [PATIENT, ("p2", None, "Line\nbreak", None, None, None, "Unknown", None, None, None, "01000", None)]
    tables = {"dim_patients": _patients(spark, rows)}
    report = export_csv(spark, tables, str(tmp_path / "csv")).collect()
    assert [(r.table_name, r.row_count, r.round_trip_equal) for r in report] == [("dim_patients", 2, True)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_frames_are_compared_row_by_row_without_shuffling_rows(spark):
    schema = "a string, b string, c double"
    rows = [("x", None, 0.0), (None, "x", 1.5), ("x", None, 0.0), ("é", "", None)]
    left = spark.createDataFrame(rows, schema)
    compared = multiset_equal(left, spark.createDataFrame(rows[::-1], schema))
    assert compared.first()["equal"] and "hashpartitioning" not in _plan(compared)
    others = [rows[:3], [*rows[:2], rows[1], rows[3]], [(b, a, c) for a, b, c in rows], [*rows, rows[0]], []]
    assert not any(multiset_equal(left, spark.createDataFrame(other, schema)).first()["equal"] for other in others)
    assert multiset_equal(left.limit(0), left.limit(0)).first()["equal"]
