"""Judging rows for publishing without shuffling them, however large their table is."""

import pytest

from spark_cohorts.plans import clean_publish


@pytest.fixture()
def no_small_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_marked_after_the_first_valid_row(spark, no_small_tables):
    rows = spark.createDataFrame([(1, "a", True), (2, "a", False), (3, "a", False), (4, "b", False), (5, None, True)], "input_row long, k string, invalid boolean")
    marked = clean_publish._mark_repeats(rows, "k")
    assert "SortMergeJoin" not in _plan(marked)
    assert {r.input_row: r.repeated for r in marked.where("not invalid").collect()} == {2: False, 3: True, 4: False}
    assert marked.count() == 5


def test_source_columns_of_published_rows_are_found_without_a_shuffle(spark, no_small_tables, scratch):
    judged = spark.createDataFrame([(1, "published"), (2, "orphan"), (3, "published")], "input_row long, outcome string")
    judged.write.partitionBy("outcome").parquet(f"{scratch}/judged")
    rows = clean_publish._without_set_aside(judged.withColumnRenamed("outcome", "source"), f"{scratch}/judged")
    assert "SortMergeJoin" not in _plan(rows)
    assert sorted(r.input_row for r in rows.collect()) == [1, 3]
