"""Key and reference violations against plain counts, for integer keys around the edges of a bitmap block."""

from collections import Counter

import pytest

from spark_cohorts.operators import quality
from spark_cohorts.schemas import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS

KEYS = {
    "unique": list(range(1, 300)),
    "edges": [-65, -64, -1, 0, 63, 64, 127, 128, 2**40, 64, -1, -1],
    "nulls": [None, None, 5, 6],
    "hot": [7] * 500 + list(range(1000)),
    "empty": [],
}


def _tables(spark, integers):
    tables = {}
    for table in LOAD_ORDER:
        key = PRIMARY_KEYS[table]
        if table in ("fact_observations", "fact_conditions"):
            tables[table] = spark.createDataFrame([(k,) for k in integers], f"`{key}` long")
        elif table == "dim_date":
            tables[table] = spark.createDataFrame([(20200101,), (20200102,)], f"`{key}` int")
        else:
            tables[table] = spark.createDataFrame([("a",), ("A",), ("a ",), ("b",), ("b",), (None,)], f"`{key}` string")
    return tables


@pytest.mark.parametrize("limit", [0, 500_000])
@pytest.mark.parametrize("case", KEYS)
def test_violations_equal_a_plain_count(spark, monkeypatch, case, limit):
    monkeypatch.setattr(quality, "MAX_BROADCAST_BLOCKS", limit)
    tables = _tables(spark, KEYS[case])
    expected = set()
    for table, rows in tables.items():
        counts = Counter(r[0] for r in rows.collect())
        expected |= {(table, None if k is None else str(k), n) for k, n in counts.items() if k is None or n > 1}
    found = [tuple(r) for r in quality.check_primary_keys(tables).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected


def _references(spark, patients, encounters, conditions):
    """Tables whose other references are all null."""
    columns = {name: {PRIMARY_KEYS[name]} for name in LOAD_ORDER}
    for child, column, _, _ in FOREIGN_KEYS:
        columns[child].add(column)
    rows = {
        "dim_patients": [{"patient_id": p} for p in patients],
        "fact_encounters": [{"encounter_id": e, "patient_id": p} for e, p in encounters],
        "fact_conditions": [{"patient_id": p, "encounter_id": e} for p, e in conditions],
    }
    tables = {}
    for name, wanted in columns.items():
        schema = ", ".join(f"`{c}` string" for c in sorted(wanted))
        tables[name] = spark.createDataFrame([tuple(r.get(c) for c in sorted(wanted)) for r in rows.get(name, [])], schema)
    return tables


def test_references_without_a_parent_are_counted_without_a_join(spark):
    encounters = [("e1", "p1"), ("e2", "p9"), ("e2", None), (None, "P1")]
    conditions = [("p9", "e1"), ("p9", "p1"), ("p2", "e3"), (None, "e3")]
    found = quality.check_foreign_keys(_references(spark, ["p1", "p1", "p2", None], encounters, conditions))
    assert sorted(map(tuple, found.collect())) == [
        ("fact_conditions", "encounter_id", "e3", 2),
        ("fact_conditions", "encounter_id", "p1", 1),
        ("fact_conditions", "patient_id", "p9", 2),
        ("fact_encounters", "patient_id", "P1", 1),
        ("fact_encounters", "patient_id", "p9", 1),
    ]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
