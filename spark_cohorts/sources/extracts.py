"""Reading the five raw medical-record extracts.

Extracts are read by header name with every value as text; extra columns are ignored and
a missing extract or column is an error.

Operators that depend on input order (files in path order, rows in file order) call
`with_input_order`, which adds three columns taken from the scan's file metadata, because
Spark itself promises no row order:

- `_src_file`: the file the row came from,
- `_src_split`: the byte offset of the file split (0 for Parquet, whose row index is per file),
- `_src_row`: the row's position, consecutive within a (file, split) segment.

Parquet uses the exact `_metadata.row_index`; CSV uses the split offset plus
`monotonically_increasing_id()`, which is consecutive within a split. The columns are added
only where they are used: a referenced but unused `_metadata` struct is not pruned from
the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_cohorts.schemas import EXTRACTS, REQUIRED_COLUMNS

ORDER_FILE = "_src_file"
ORDER_SPLIT = "_src_split"
ORDER_ROW = "_src_row"
ORDER_COLUMNS = (ORDER_FILE, ORDER_SPLIT, ORDER_ROW)

# For ingesting: a record must have exactly the fields of its header, and every file the same header.
# Without column pruning the parser sees whole records even when few columns are read.
STRICT_CSV_OPTIONS = {"mode": "FAILFAST", "columnPruning": "false", "enforceSchema": "false"}

# CSV as the extracts are written: a header row, double quotes doubled inside quoted values.
# Quoted values may contain line breaks, so each file is read by one task: deliver large extracts
# as many files. Pass csv_options={"multiLine": "false"} to split files known to have no such breaks.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ExtractError(ValueError):
    """An extract is absent or lacks a required column."""


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def with_input_order(df: DataFrame) -> DataFrame:
    """Add the input-order columns to a frame read straight from extract files.

    Call it on the frame as read (projections are fine, filters are not), before any
    shuffle. Frames that already carry the columns are returned unchanged.
    """
    if ORDER_FILE in df.columns:
        return df
    try:
        fields = df.select("_metadata").schema[0].dataType.fieldNames()
    except AnalysisException as exc:
        raise ValueError("input order needs a frame read from files") from exc
    return _with_order(df, "parquet" if "row_index" in fields else "csv")


def _with_order(df: DataFrame, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return df.withColumns(
            {
                ORDER_FILE: F.col("_metadata.file_path"),
                ORDER_SPLIT: F.lit(0).cast("long"),
                ORDER_ROW: F.col("_metadata.row_index"),
            }
        )
    return df.withColumns(
        {
            ORDER_FILE: F.col("_metadata.file_path"),
            ORDER_SPLIT: F.col("_metadata.file_block_start"),
            ORDER_ROW: F.monotonically_increasing_id(),
        }
    )


def read_extract(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    required: Iterable[str] = (),
    name: str | None = None,
    csv_options: dict[str, str] | None = None,
) -> DataFrame:
    """One raw extract as text columns.

    Raises ExtractError when the path is absent or a required header name is missing.
    """
    label = name or path
    try:
        if fmt == "parquet":
            df = spark.read.parquet(path)
        elif fmt == "csv":
            df = spark.read.options(**{**CSV_READ_OPTIONS, **(csv_options or {})}).csv(path)
        else:
            raise ValueError(f"unsupported extract format {fmt!r}")
    except AnalysisException as exc:
        raise ExtractError(f"extract {label} is absent: {path}") from exc
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ExtractError(f"extract {label} lacks required columns {missing}")
    casts = {
        f.name: F.col(f.name).cast("string")
        for f in df.schema.fields
        if not isinstance(f.dataType, T.StringType) and f.name not in ORDER_COLUMNS
    }
    if casts:
        df = df.withColumns(casts)
    return df


def read_extracts(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    names: Iterable[str] = EXTRACTS,
    csv_options: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """The named extracts from `<source_dir>/<name>.<fmt>`, each checked for its required columns."""
    return {
        name: read_extract(
            spark,
            extract_path(source_dir, name, fmt),
            fmt,
            REQUIRED_COLUMNS[name],
            name=name,
            csv_options=csv_options,
        )
        for name in names
    }


def ingest_csv_extracts(
    spark: SparkSession, source_dir: str, stage_dir: str, csv_options: dict[str, str] | None = None
) -> DataFrame:
    """Stage the five CSV extracts as Parquet, record by record as they were delivered.

    A record with more or fewer fields than its header stops the job. The input-order columns are
    written along in the same pass, so keys derived from the staged extracts never depend on how the
    files are read again. One row per extract: extract, row_count and line_break_values, the values
    that contain a line feed. `read_extracts(spark, stage_dir)` reads what was staged.
    """
    strict = {**STRICT_CSV_OPTIONS, **(csv_options or {})}
    parts = []
    for name, df in read_extracts(spark, source_dir, "csv", csv_options=strict).items():
        columns = df.columns
        try:
            with_input_order(df).write.parquet(extract_path(stage_dir, name), compression="zstd")
        except Exception as exc:
            if "MALFORMED_CSV_RECORD" in str(exc):
                raise ExtractError(f"extract {name} has a record that doesn't fit its header") from exc
            raise
        breaks = [F.count_if(F.contains(F.col(f"`{c}`"), F.lit("\n"))) for c in columns]
        staged = spark.read.parquet(extract_path(stage_dir, name))
        parts.append(
            staged.agg(F.count(F.lit(1)).alias("row_count"), sum(breaks, F.lit(0)).cast("long").alias("line_break_values")).select(
                F.lit(name).alias("extract"), "row_count", "line_break_values"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def validate_raw_extracts(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    fail: bool = True,
    csv_options: dict[str, str] | None = None,
) -> DataFrame:
    """Report per extract: its row count and the required header names it lacks.

    The header check needs no job; the counts are one small aggregate per extract. With
    `fail`, an absent extract or any missing column raises ExtractError after all five
    extracts have been examined.
    """
    parts = []
    problems = []
    for name in EXTRACTS:
        path = extract_path(source_dir, name, fmt)
        try:
            df = read_extract(spark, path, fmt, (), name=name, csv_options=csv_options)
        except ExtractError as exc:
            problems.append(str(exc))
            continue
        missing = sorted(set(REQUIRED_COLUMNS[name]) - set(df.columns))
        if missing:
            problems.append(f"extract {name} lacks required columns {missing}")
        missing_col = F.array(*[F.lit(m) for m in missing]) if missing else F.array().cast("array<string>")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("extract"), "row_count", missing_col.alias("missing_columns")
            )
        )
    if problems and fail:
        raise ExtractError("; ".join(problems))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
