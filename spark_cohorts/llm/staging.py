"""Helpers for multi-step jobs: tables in the cluster's shared folder, and sorted groups in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from spark_cohorts.session import new_work_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once under the shared folder and return the written table.

    Later steps read the files instead of repeating the work, and the plan starts afresh.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_large(df: DataFrame, job: str) -> DataFrame:
    """As `stage`, for results of large shuffles: packs the table tighter and deletes the shuffle files once it is written."""
    conf, path = df.sparkSession.conf, new_work_dir(df.sparkSession, job)
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores as it takes to differ from all columns of `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows_at_once: int) -> Iterator[pd.DataFrame]:
    """Re-cut batches that are sorted by `key` so that no key's rows are divided."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += len(batch)
        if size >= rows_at_once:
            rows = pd.concat(held, ignore_index=True)
            whole = int(np.searchsorted(rows[key].to_numpy(), rows[key].iloc[-1]))
            if whole:
                yield rows.iloc[:whole]
            held, size = [rows.iloc[whole:]], len(rows) - whole
    if size:
        yield pd.concat(held, ignore_index=True)
