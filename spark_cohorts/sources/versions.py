"""Published warehouse versions: tables are written next to the current ones, then one row switches to them.

A publish folder holds

- `data/<run>/<table>`: what one run wrote; nothing in it changes afterwards,
- `versions`: a table with one row per version, which lists the folders of every published table and the
  batches that went into them. Spark moves a finished file into place whole, so a reader sees a version
  completely or not at all.

The row with the highest number is the current version. A run that fails, or stops, before its row is
written leaves the current version as it was. One publisher may write at a time. Earlier versions stay
readable; delete their data folders by your own retention rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from spark_cohorts.schemas import LOAD_ORDER, WAREHOUSE_SCHEMAS
from spark_cohorts.sources.staged import conform, path_exists

VERSION_SCHEMA = "version long, tables map<string,array<string>>, batches array<string>"


@dataclass(frozen=True)
class Version:
    """A published version: each table's folders below the publish folder, and the batches applied so far."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)


def _log(publish_dir: str) -> str:
    return f"{publish_dir.rstrip('/')}/versions"


def current_version(spark: SparkSession, publish_dir: str) -> Version:
    """The current version; number 0 without tables when nothing has been published."""
    if not path_exists(spark, _log(publish_dir)):
        return Version()
    row = spark.read.schema(VERSION_SCHEMA).json(_log(publish_dir)).orderBy("version", ascending=False).first()
    return Version(row["version"], row["tables"], row["batches"]) if row else Version()


def earlier_version(spark: SparkSession, publish_dir: str, number: int) -> Version:
    """The version with the given number; raises LookupError when there is none."""
    versions = spark.read.schema(VERSION_SCHEMA).json(_log(publish_dir)) if path_exists(spark, _log(publish_dir)) else None
    row = versions.where(versions["version"] == number).first() if versions else None
    if row is None:
        raise LookupError(f"version {number} has not been published")
    return Version(row["version"], row["tables"], row["batches"])


def new_run() -> str:
    """The folder, below the publish folder, for one run's tables."""
    return f"data/{uuid.uuid4().hex}"


def switch_version(
    spark: SparkSession, publish_dir: str, before: Version, tables: Mapping[str, list[str]], batches: Iterable[str] = ()
) -> Version:
    """Make `tables`, with the other tables of `before`, the current version.

    What belongs to a replaced table, named `<kind>/<table>`, goes with it.
    """
    kept = {name: paths for name, paths in before.tables.items() if name.rpartition("/")[2] not in tables}
    after = Version(before.number + 1, {**kept, **tables}, [*before.batches, *batches])
    row = spark.createDataFrame([(after.number, after.tables, after.batches)], VERSION_SCHEMA)
    row.coalesce(1).write.mode("append").json(_log(publish_dir))
    return after


def table_paths(publish_dir: str, version: Version, name: str) -> list[str]:
    return [f"{publish_dir.rstrip('/')}/{path}" for path in version.tables.get(name, [])]


def read_version(spark: SparkSession, publish_dir: str, version: Version, name: str) -> DataFrame:
    """A version's table with its warehouse schema; tables with another name keep the schema they were written with."""
    paths = table_paths(publish_dir, version, name)
    if name in WAREHOUSE_SCHEMAS:
        return conform(spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(*paths), name)
    return spark.read.parquet(*paths)


def read_published(spark: SparkSession, publish_dir: str, names: Iterable[str] = LOAD_ORDER) -> dict[str, DataFrame]:
    """The named tables of the current version, as far as they have been published."""
    version = current_version(spark, publish_dir)
    return {name: read_version(spark, publish_dir, version, name) for name in names if name in version.tables}
