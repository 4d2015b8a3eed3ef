"""Staged warehouse tables: Parquet hand-off between steps, and CSV export.

Staging writes each table to `<stage_dir>/<table>` with the warehouse schema, replacing the
previous run. Reads always apply the warehouse schema instead of inferring one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_cohorts.schemas import LOAD_ORDER, WAREHOUSE_SCHEMAS

# CSV as written for export: header row, quotes doubled, blanks kept, null as an empty field.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
CSV_IMPORT_OPTIONS = {**CSV_EXPORT_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of `table` by name, in warehouse order."""
    schema = WAREHOUSE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _local_path(path: str) -> str | None:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def assert_not_inside(output: str, inputs: Iterable[str]) -> None:
    """Refuse to write where an input lives: overwriting a path being read deletes the data."""
    out = os.path.normpath(_local_path(output) or output)
    for src in inputs:
        src_path = os.path.normpath(_local_path(src) or src)
        if out == src_path or out.startswith(src_path + os.sep) or src_path.startswith(out + os.sep):
            raise ValueError(f"refusing to write {output}: it overlaps the input {src}")


def write_table(df: DataFrame, table: str, path: str, fmt: str = "parquet") -> None:
    writer = conform(df, table).write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_EXPORT_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[table]
    if fmt == "parquet":
        return conform(spark.read.schema(schema).parquet(path), table)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_IMPORT_OPTIONS).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def write_staged(
    tables: Mapping[str, DataFrame], stage_dir: str, fmt: str = "parquet", concurrent: int = len(LOAD_ORDER)
) -> None:
    """Write every given table to `<stage_dir>/<table>`.

    The tables are independent of each other, so their writes are submitted as concurrent
    Spark jobs (up to `concurrent` at once); the scheduler interleaves their tasks, so a
    table whose last tasks straggle does not leave the cluster idle. Any failed write raises.
    """
    names = [name for name in LOAD_ORDER if name in tables]
    if concurrent <= 1:
        for name in names:
            write_table(tables[name], name, f"{stage_dir.rstrip('/')}/{name}", fmt)
        return
    with ThreadPoolExecutor(max_workers=min(concurrent, len(names))) as pool:
        futures = [
            pool.submit(write_table, tables[name], name, f"{stage_dir.rstrip('/')}/{name}", fmt) for name in names
        ]
        for future in futures:
            future.result()


def read_staged(
    spark: SparkSession, stage_dir: str, names: Iterable[str] = LOAD_ORDER, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """The staged tables that exist under `stage_dir`, each with its warehouse schema."""
    out = {}
    for name in names:
        path = f"{stage_dir.rstrip('/')}/{name}"
        if path_exists(spark, path):
            out[name] = read_table(spark, name, path, fmt)
    return out


def multiset_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, `equal`: whether two frames hold the same rows as multisets, nulls equal.

    Every row becomes two independent 64-bit hashes of all its values. Each is summed over the left
    rows less the right ones, so equal frames give 0 whatever their order, and only sums are
    shuffled. Frames that differ are taken for equal with a chance of about 1 in 2**128.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(right.select(*cols, F.lit(-1).alias("_side")))
    # Hashing skips nulls, so where they stand is hashed along.
    values = [part for c in cols for part in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]
    sums = [F.coalesce(F.sum(F.col("_side") * part), F.lit(0)) for part in (F.lit(1), *hashes)]
    return tagged.agg(*[(total == 0).alias(f"_{i}") for i, total in enumerate(sums)]).select((F.col("_0") & F.col("_1") & F.col("_2")).alias("equal"))


def export_csv(spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str) -> DataFrame:
    """Write each table as one headered CSV folder (concurrently), read it back typed, compare.

    Returns one row per table: table_name, row_count (rows read back) and round_trip_equal.
    All values of all rows are compared, see `multiset_equal`.
    """
    inputs = [path for df in tables.values() for path in df.inputFiles()]
    assert_not_inside(export_dir, inputs)
    write_staged(tables, export_dir, "csv")
    parts = []
    for name in LOAD_ORDER:
        if name not in tables:
            continue
        back = read_table(spark, name, f"{export_dir.rstrip('/')}/{name}", "csv")
        counted = back.agg(F.count(F.lit(1)).alias("row_count"))
        equal = multiset_equal(conform(tables[name], name), back)
        parts.append(
            counted.crossJoin(equal).select(
                F.lit(name).alias("table_name"), "row_count", F.col("equal").alias("round_trip_equal")
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
