"""Connected components of links: within a task's arrays, and across a distributed table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.llm.staging import stage


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair (a[i], b[i]). `parent` holds every element's root, its set's smallest member."""
    while True:
        root_a, root_b = parent[a], parent[b]
        apart = root_a != root_b
        if not apart.any():
            return
        a, b, root_a, root_b = a[apart], b[apart], root_a[apart], root_b[apart]
        np.minimum.at(parent, np.maximum(root_a, root_b), np.minimum(root_a, root_b))
        while not np.array_equal(higher := parent[parent], parent):
            parent[:] = higher


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node either has one link to a centre or is a centre itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    return ends.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre")).where("leaf + centre > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for each node with a smaller one in reach.

    `links` has long columns `a` and `b`; direction, repeats and self-links don't matter. Nodes that
    are absent from the result are their own component. Large-star and small-star steps alternate
    until all links are stars; each result is a table in the shared folder, and nothing but the
    stop test reaches the driver.
    """
    links = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component_links"
    )
    while not _is_settled(links):
        links = stage(_small_star(_large_star(links)), "component_links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
