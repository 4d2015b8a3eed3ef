"""Raw extract files as a stream.

A folder (or glob) receives extract files over time; each file is read once, oldest first.
Rows carry the same input-order columns as the batch reader, taken from the file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_cohorts.schemas import REQUIRED_COLUMNS
from spark_cohorts.sources.extracts import CSV_READ_OPTIONS, ORDER_FILE, ORDER_ROW, ORDER_SPLIT


def extract_stream(
    spark: SparkSession,
    source: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    ordered: bool = False,
) -> DataFrame:
    """A streaming DataFrame of one extract's rows as text, with input-order columns if `ordered`.

    Parquet needs only the required columns (matched by name). CSV binds columns by
    position, so pass the file's full header as `schema` when it has extra columns.
    """
    if schema is None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS[name]])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "parquet":
        if not ordered:
            return reader.parquet(source)
        return reader.parquet(source).withColumns(
            {
                ORDER_FILE: F.col("_metadata.file_path"),
                ORDER_SPLIT: F.lit(0).cast("long"),
                ORDER_ROW: F.col("_metadata.row_index"),
            }
        )
    if fmt == "csv":
        if not ordered:
            return reader.options(**CSV_READ_OPTIONS).csv(source)
        return reader.options(**CSV_READ_OPTIONS).csv(source).withColumns(
            {
                ORDER_FILE: F.col("_metadata.file_path"),
                ORDER_SPLIT: F.col("_metadata.file_block_start"),
                ORDER_ROW: F.monotonically_increasing_id(),
            }
        )
    raise ValueError(f"unsupported extract format {fmt!r}")
