"""Weighted rendezvous sharding: stable placement of records that moves few of them when shards change.

Every shard draws a score for a record from a hash of the record's key and the shard's number,
and the highest score wins. A new shard can only win records for itself; all others stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bid(key: Column, shard: Column, weight: Column) -> Column:
    """The shard's score for the key: -weight / ln(u), with u uniform in (0, 1)."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double") + 0.5) / F.lit(float(2**53))
    return F.struct((-weight / F.ln(uniform)).alias("score"), (-shard).alias("rank"))


def _best(key: Column, weights: Sequence[float]) -> Column:
    bids = F.transform(F.array(*[F.lit(float(w)) for w in weights]), lambda w, i: _bid(key, i, w))
    return F.array_max(bids)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of `key` among `len(weights)` shards; shard i gets a share in proportion to weights[i]."""
    return -_best(key, weights)["rank"]


def assign_shards(
    records: DataFrame, key: str, weights: Sequence[float], new_weight: float = 1.0, slices: int = 64
) -> DataFrame:
    """`records` with `shard`, `slot` (0, 1, … without gaps in each shard) and `grown_shard`.

    `grown_shard` is the shard after one more of weight `new_weight` joins. Slots are numbered
    within `slices` hash slices of each shard, and each slice starts where the one before ends, so
    no task handles a whole shard. The slice comes from all columns: rows that repeat a key spread
    out unless they are equal throughout. All rows of one key, null included, share a shard.
    """
    if not weights or min(*weights, new_weight) <= 0:
        raise ValueError("every shard needs a weight above zero")
    taken = {"shard", "slot", "grown_shard", "shard_slice", "slice_start"} & set(records.columns)
    if taken:
        raise ValueError(f"columns already present: {sorted(taken)}")
    column = F.col(f"`{key}`")
    extra = _bid(column, F.lit(len(weights)), F.lit(float(new_weight)))
    every = [F.col(f"`{c}`") for c in records.columns]
    placed = records.select(
        *every, _best(column, weights).alias("best"), F.pmod(F.xxhash64(F.lit("slot"), *every), F.lit(slices)).alias("shard_slice")
    ).select(
        *every, "shard_slice", (-F.col("best.rank")).alias("shard"), (-F.greatest(F.col("best"), extra)["rank"]).alias("grown_shard")
    )
    before = Window.partitionBy("shard").orderBy("shard_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "shard_slice").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "shard_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slice_start"))
    within = Window.partitionBy("shard", "shard_slice").orderBy(*every)
    # `starts` has at most len(weights) * slices rows, whatever the input.
    return (
        placed.withColumn("slot", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "shard_slice"])
        .select(*every, "shard", (F.col("slot") + F.col("slice_start")).alias("slot"), "grown_shard")
    )
