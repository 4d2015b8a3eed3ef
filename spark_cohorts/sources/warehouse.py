"""Publishing staged tables: a Parquet warehouse folder, or an external database over JDBC.

Both loaders work table by table in load order (dimensions before facts), replace each
target's content with the staged rows matched by column name, and return one report row
per table: `loaded`, `skipped` (the target is left as it is) or `failed`. They raise `LoadError` after the report when any table failed. Connection addresses are
never logged with their credentials.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spark_cohorts.schemas import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, WAREHOUSE_SCHEMAS, text_limit
from spark_cohorts.sources.staged import assert_not_inside, conform, path_exists, read_table
from spark_cohorts.sources.versions import Version, current_version, new_run, read_version, switch_version

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, status string, row_count bigint"


class LoadError(RuntimeError):
    def __init__(self, report_rows):
        self.report_rows = report_rows
        failed = [r[0] for r in report_rows if r[1] == "failed"]
        super().__init__(f"loading failed for {failed}")


def redact(url: str) -> str:
    """A connection address with any password removed."""
    url = re.sub(r"(//[^:/@]+:)[^@]*@", r"\1***@", url)
    return re.sub(r"(?i)(password=)[^;&]*", r"\1***", url)


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def reload_warehouse(
    spark: SparkSession,
    stage_dir: str,
    publish_dir: str,
    names: Iterable[str] = LOAD_ORDER,
    fail: bool = True,
    staged_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the staged rows of every named table under `publish_dir` as one new version.

    `staged_paths` may point single tables elsewhere than `<stage_dir>/<table>` (for
    instance the scored patient dimension). A table whose staged folder is absent is
    skipped and keeps its published content.

    The new tables are written beside the published ones, and readers move to them together
    (see `sources.versions`). If any table can't be written, none is replaced: that table is
    reported as failed, the others as skipped. row_count is what the published table holds
    afterwards, 0 when it was never published.
    """
    assert_not_inside(publish_dir, [stage_dir, *(staged_paths or {}).values()])
    names, before, run = list(names), current_version(spark, publish_dir), new_run()
    written, failed = {}, set()
    for name in names:
        staged = (staged_paths or {}).get(name) or f"{stage_dir.rstrip('/')}/{name}"
        if not path_exists(spark, staged):
            continue
        try:
            read_table(spark, name, staged).write.parquet(f"{publish_dir.rstrip('/')}/{run}/{name}")
            written[name] = [f"{run}/{name}"]
        except Exception as exc:
            log.error("publishing %s failed: %s", name, type(exc).__name__)
            failed.add(name)
    after = before
    if written and not failed:
        after = switch_version(spark, publish_dir, before, written)
    rows = []
    for name in names:
        status = "failed" if name in failed else "loaded" if name in written and not failed else "skipped"
        rows.append((name, status, _published_count(spark, publish_dir, after, name)))
    if fail and failed:
        raise LoadError(rows)
    return _report(spark, rows)


def _published_count(spark: SparkSession, publish_dir: str, version: Version, name: str) -> int:
    return read_version(spark, publish_dir, version, name).count() if name in version.tables else 0


def load_jdbc_warehouse(
    spark: SparkSession,
    stage_dir: str,
    url: str,
    properties: dict[str, str] | None = None,
    names: Iterable[str] = LOAD_ORDER,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
    fail: bool = True,
) -> DataFrame:
    """Truncate (cascading) and bulk-insert each existing database table from its staged rows.

    The target tables must already exist with the warehouse DDL. Rows are inserted by column
    name, in parallel over `num_partitions` connections. Key and type violations make the
    database reject a table, which is then reported as failed.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    rows = []
    for name in names:
        staged = f"{stage_dir.rstrip('/')}/{name}"
        if not path_exists(spark, staged):
            rows.append((name, "skipped", _jdbc_count(spark, url, name, props)))
            continue
        df: DataFrame = conform(read_table(spark, name, staged), name)
        if num_partitions:
            df = df.repartition(num_partitions)
        try:
            (
                df.write.mode("overwrite")
                .option("truncate", "true")
                .option("cascadeTruncate", "true")
                .jdbc(url, name, properties=props)
            )
            rows.append((name, "loaded", _jdbc_count(spark, url, name, props)))
        except Exception as exc:
            log.error("loading %s into %s failed: %s", name, redact(url), type(exc).__name__)
            rows.append((name, "failed", _jdbc_count(spark, url, name, props)))
    if fail and any(r[1] == "failed" for r in rows):
        raise LoadError(rows)
    return _report(spark, rows)


def _jdbc_count(spark: SparkSession, url: str, table: str, props: dict[str, str]) -> int | None:
    try:
        query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
        return int(spark.read.jdbc(url, query, properties=props).first()[0])
    except Exception:
        return None


def create_warehouse_schema(spark: SparkSession, publish_dir: str, names: Iterable[str] = LOAD_ORDER) -> DataFrame:
    """Publish a version in which each named table is empty, with its warehouse types.

    Repeatable: running it twice leaves the same seven empty tables. Returns one row per
    table with its row count afterwards (0).
    """
    names, before, run = list(names), current_version(spark, publish_dir), new_run()
    for name in names:
        spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]).write.parquet(f"{publish_dir.rstrip('/')}/{run}/{name}")
    after = switch_version(spark, publish_dir, before, {name: [f"{run}/{name}"] for name in names})
    return _report(spark, [(name, "created", _published_count(spark, publish_dir, after, name)) for name in names])


def _sql_type(table: str, field) -> str:
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        limit = text_limit(field.name)
        return "TEXT" if limit is None else f"VARCHAR({limit})"
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    return {
        T.IntegerType: "INTEGER",
        T.LongType: "BIGINT",
        T.DoubleType: "DOUBLE PRECISION",
        T.DateType: "DATE",
        T.BooleanType: "BOOLEAN",
    }[type(dtype)]


def warehouse_ddl() -> list[str]:
    """CREATE TABLE statements for a relational warehouse, with primary and foreign keys.

    Dimensions come before the facts that reference them; run them with the database's own
    client before `load_jdbc_warehouse`, which expects the tables to exist.
    """
    statements = []
    for table in LOAD_ORDER:
        columns = [f"    {f.name} {_sql_type(table, f)}" for f in WAREHOUSE_SCHEMAS[table].fields]
        columns.append(f"    PRIMARY KEY ({PRIMARY_KEYS[table]})")
        for child, column, parent, parent_column in FOREIGN_KEYS:
            if child == table:
                columns.append(f"    FOREIGN KEY ({column}) REFERENCES {parent} ({parent_column})")
        statements.append(f"CREATE TABLE {table} (\n" + ",\n".join(columns) + "\n)")
    return statements
