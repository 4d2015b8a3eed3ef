"""Creating, publishing and describing the warehouse tables."""

import duckdb

from spark_cohorts.plans.star_schema import build_star_schema
from spark_cohorts.schemas import LOAD_ORDER, WAREHOUSE_SCHEMAS
from spark_cohorts.sources.versions import read_published
from spark_cohorts.sources.warehouse import create_warehouse_schema, redact, reload_warehouse, warehouse_ddl


def test_create_schema_is_repeatable_and_typed(spark, tmp_path):
    target = str(tmp_path / "published")
    for _ in range(2):
        report = {r.table_name: r.row_count for r in create_warehouse_schema(spark, target).collect()}
        assert report == {name: 0 for name in LOAD_ORDER}
    tables = read_published(spark, target)
    assert {name: df.schema for name, df in tables.items()} == WAREHOUSE_SCHEMAS


def test_ddl_runs_in_an_embedded_database_and_enforces_keys():
    con = duckdb.connect()
    for statement in warehouse_ddl():
        con.execute(statement)
    con.execute("INSERT INTO dim_patients (patient_id) VALUES ('p1')")
    try:
        con.execute("INSERT INTO dim_patients (patient_id) VALUES ('p1')")
        raised = False
    except duckdb.ConstraintException:
        raised = True
    assert raised
    ddl = "\n".join(warehouse_ddl())
    assert "gender VARCHAR(50)" in ddl and "description TEXT" in ddl and "total_cost DECIMAL(10,2)" in ddl


def test_reload_skips_absent_tables_and_keeps_them(spark, sf0001, tmp_path):
    stage = str(tmp_path / "staged")
    publish = str(tmp_path / "published")
    build_star_schema(spark, sf0001, stage).collect()
    first = {r.table_name: (r.status, r.row_count) for r in reload_warehouse(spark, stage, publish).collect()}
    assert all(status == "loaded" for status, _ in first.values())
    partial = str(tmp_path / "partial")
    build_star_schema(spark, sf0001, partial).collect()
    # Point the second load at a stage folder holding only one table.
    second = {
        r.table_name: (r.status, r.row_count)
        for r in reload_warehouse(
            spark, str(tmp_path / "nothing"), publish, staged_paths={"dim_providers": f"{partial}/dim_providers"}
        ).collect()
    }
    assert second["dim_providers"][0] == "loaded"
    for name in LOAD_ORDER:
        if name != "dim_providers":
            assert second[name] == ("skipped", first[name][1])


def test_connection_passwords_are_redacted():
    # Made-up connection strings and password, for this test only.
    assert "secret" not in redact("postgresql://user:secret@db:5432/warehouse")
    assert "secret" not in redact("jdbc:postgresql://db/warehouse?user=u&password=secret")


def test_publishing_refuses_to_overwrite_its_input(spark, sf0001, tmp_path):
    import pytest

    stage = str(tmp_path / "staged")
    build_star_schema(spark, sf0001, stage).collect()
    with pytest.raises(ValueError):
        reload_warehouse(spark, stage, stage)
    with pytest.raises(ValueError):
        build_star_schema(spark, sf0001, sf0001)
