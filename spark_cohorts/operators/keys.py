"""Order-dependent operators: surrogate keys and first-row-wins selection.

Both rely on the input-order columns added at the scan (see `sources.extracts`), never on
the order rows happen to have after a shuffle.

Surrogate keys avoid a global `row_number()`, which would pull a whole fact table into one
task. Instead each (file, split) segment is counted, the counts are turned into running
offsets over the small segment table, and every row gets offset + position within its
segment. The big table isn't shuffled: the offsets are broadcast when the number of segments
is within a bound, and shuffle-joined beyond it. The number is derived from the file listing,
or counted where the order columns were stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_cohorts.operators.joins import bounded_broadcast
from spark_cohorts.sources.extracts import ORDER_COLUMNS, ORDER_FILE, ORDER_ROW, ORDER_SPLIT, with_input_order

# One offsets row per (file, split): about 100 bytes each, so a million segments is ~100 MB.
MAX_BROADCAST_SEGMENTS = 1_000_000


def _segment_bound(df: DataFrame) -> int:
    """Upper bound on (file, split) segments: one per file plus one per extra split."""
    return len(df.inputFiles()) + df.rdd.getNumPartitions()


def with_surrogate_key(
    df: DataFrame, name: str, max_broadcast_segments: int = MAX_BROADCAST_SEGMENTS, few_segments: bool = False
) -> DataFrame:
    """Add `name`: 1 to n in input order over every row, repeated rows included.

    `df` is a frame read from extract files (see `sources.extracts.with_input_order`). Pass
    `few_segments` when it carries the order columns and is known to come from few files.
    """
    stored = ORDER_FILE in df.columns
    df = with_input_order(df)
    seg = [ORDER_FILE, ORDER_SPLIT]
    segments = df.groupBy(*seg).agg(F.count(F.lit(1)).alias("_seg_rows"), F.min(ORDER_ROW).alias("_seg_first"))
    before = Window.orderBy(*seg).rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        *seg,
        "_seg_first",
        F.coalesce(F.sum("_seg_rows").over(before), F.lit(0)).alias("_seg_offset"),
    )
    if few_segments or (not stored and _segment_bound(df) <= max_broadcast_segments):
        offsets = F.broadcast(offsets)
    elif stored:  # they name the files of an earlier read, which today's file listing doesn't bound
        offsets = bounded_broadcast(offsets, max_broadcast_segments)
    keyed = df.join(offsets, seg, "inner")
    key = (F.col("_seg_offset") + (F.col(ORDER_ROW) - F.col("_seg_first")) + F.lit(1)).cast("long")
    return keyed.withColumn(name, key).drop("_seg_first", "_seg_offset", *ORDER_COLUMNS)


def first_by_order(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the values of the key's earliest row by `order`, even when null.

    `min_by` over a struct buffers variable-width values, which Spark aggregates by sorting,
    so apply it to frames already reduced to few rows per key.
    """
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*values), order).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])
