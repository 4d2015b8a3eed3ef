"""Joining a possibly small side without trusting planner estimates.

Broadcasting is only safe for a side whose size is known. `bounded_broadcast` persists the
side, counts it in the same pass, and hints a broadcast only under the row bound. Beyond the
bound the plain DataFrame is returned and Spark plans a shuffle join, which works at any
size. The persisted copy only serves the count and the broadcast build; a lost executor's
blocks are recomputed from lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds for the dimensions that are usually broadcast.
MAX_BROADCAST_CODES = 500_000
# A calendar spans at most years 0001 to 9999, about 3.65 million days.
MAX_BROADCAST_DAYS = 4_000_000


def has_checkpoint_dir(df: DataFrame) -> bool:
    return df.sparkSession.sparkContext.getCheckpointDir() is not None


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint directory and cut its lineage.

    The frame is persisted first so that writing the checkpoint does not compute it twice.
    """
    if not has_checkpoint_dir(df):
        return df
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpointed = cached.checkpoint(eager=True)
    cached.unpersist()
    return checkpointed


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """`df` with a broadcast hint when it holds at most `max_rows` rows, else `df` as it is."""
    side = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = side.count()
    return F.broadcast(side) if rows <= max_rows else side
