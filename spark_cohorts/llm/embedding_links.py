"""Near-duplicate embeddings: all pairs above a cosine threshold, by dual traversal of cover trees.

Vectors are cut into cells around a bounded set of pivots, and cells too far apart for any link are
never compared. Inside a pair of cells, each side becomes a cover tree whose levels halve their
radius. Two nodes are compared by their centres, and dropped with all below them when the distance
exceeds the threshold plus both covering radii. Vectors that share a node with no other have no
radius to prune by; they are compared by matrix products, and that work grows with the square of
their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.llm.components import connected_components, unite
from spark_cohorts.llm.staging import stage

# Vectors per cell aimed at, and the most pivots; cells above CELL_SIZE are divided, so no task holds more.
CELL_SIZE, MAX_PIVOTS = 8192, 1024
# Nodes up to this size are leaves. A level is skipped if over half of about TRIAL vectors would be its centres.
LEAF_SIZE, TRIAL = 128, 512
# Rows of a matrix product, and close cases decided in double precision at a time; both only bound memory.
BLOCK, CLOSE_AT_ONCE = 1024, 1 << 14
# Rows that a task sends on at a time. A vector is sent once for every cell in reach, which may be all of them.
SENT_AT_ONCE = 1 << 14
# Distances are compared with this much room for rounding; links themselves are decided exactly.
ROUNDING = 1e-7


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def _near(rough: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which members of `a` may be within `most[j]` of member j of `b`, as a matrix."""
    least = (1 - most**2 / 2 - _room(rough)).astype(np.float32)
    return np.concatenate([rough[a[at : at + BLOCK]] @ rough[b].T >= least for at in range(0, len(a), BLOCK)])


def _room(rough: np.ndarray) -> float:
    """More than the rounding error of a single-precision product of unit vectors."""
    return 2.5e-7 * (rough.shape[1] + 4)


def _cover(rough: np.ndarray, members: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres about a radius apart that cover all members, and the number of each member's centre."""
    centres, owner, least = members[:0], np.empty(len(members), np.int64), 1 - radius**2 / 2
    for at in range(0, len(members), BLOCK):
        block, place = members[at : at + BLOCK], np.arange(at, min(at + BLOCK, len(members)))
        if len(centres):
            product = rough[block] @ rough[centres].T
            nearest = product.argmax(axis=1)
            owner[place] = nearest
            apart = product[np.arange(len(block)), nearest] < least
            block, place = block[apart], place[apart]
        between = rough[block] @ rough[block].T >= least
        free, chosen = np.ones(len(block), bool), []
        for i in range(len(block)):
            if free[i]:
                between[i, i] = True
                owner[place[free & between[i]]] = len(centres) + len(chosen)
                free &= ~between[i]
                chosen.append(i)
        centres = np.r_[centres, block[chosen]]
    return centres, owner


class CoverTree:
    """A node over unit vectors: lone members, and child nodes for centres that cover others, too.

    Levels halve their radius. Levels that would hold nearly as many nodes as vectors are skipped,
    down to the link distance `limit`. Nodes of that radius are leaves, as nothing in them is far apart.
    """

    def __init__(self, vectors: np.ndarray, rough: np.ndarray, members: np.ndarray, limit: float, radius: float | None = None):
        self.members = self.lone = members
        self.children: list[CoverTree] = []
        radius = radius or limit * 2 ** math.ceil(math.log2(2 / limit))
        if len(members) <= LEAF_SIZE or radius <= limit:
            return
        half, trial = radius / 2, members[:: -(-len(members) // TRIAL)]
        while half > limit and 2 * len(_cover(rough, trial, half)[0]) > len(trial):
            half /= 2
        centres, owner = _cover(rough, members, half)
        sizes = np.bincount(owner, minlength=len(centres))
        away = np.sqrt(((vectors[members] - vectors[centres[owner]]) ** 2).sum(axis=1))
        radii = np.zeros(len(centres))
        np.maximum.at(radii, owner, away)
        wide = np.flatnonzero(sizes > 1)
        groups = np.split(members[np.argsort(owner, kind="stable")], np.cumsum(sizes)[:-1])
        self.lone, self.centres, self.radii = members[sizes[owner] == 1], centres[wide], radii[wide]
        self.children = [CoverTree(vectors, rough, groups[i], limit, half) for i in wide]


def _lone_pairs(vectors: np.ndarray, rough: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs between two sets of members by single-precision products; close cases are decided in double precision."""
    room = _room(rough)
    for at in range(0, len(a), BLOCK):
        for to in range(at if a is b else 0, len(b), BLOCK):
            left, right = a[at : at + BLOCK], b[to : to + BLOCK]
            product = (rough[left] @ rough[right].T).ravel()
            found = np.flatnonzero(product >= cosine - room)
            i, j = np.divmod(found, len(right))
            linked = product[found] >= cosine + room
            close = np.flatnonzero(~linked)
            for some in np.array_split(close, len(close) // CLOSE_AT_ONCE + 1):
                linked[some] = np.einsum("ij,ij->i", vectors[left[i[some]]], vectors[right[j[some]]]) >= cosine
            if a is b and at == to:
                linked &= i < j
            if linked.any():
                yield left[i[linked]], right[j[linked]]


def near_pairs(vectors: np.ndarray, rough: np.ndarray, a: CoverTree, b: CoverTree, cosine: float, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs with at least this cosine between the members of two trees; with a tree itself, each pair once.

    `rough` holds the vectors in single precision, and `limit` is the distance that the cosine stands for.
    """
    yield from _lone_pairs(vectors, rough, a.lone, b.lone, cosine)
    for one, other in [(a, b)] if a is b else [(a, b), (b, a)]:
        if len(one.lone) and other.children:
            near = _near(rough, one.lone, other.centres, limit + other.radii)
            for i in np.flatnonzero(near.any(axis=0)):
                lone = CoverTree(vectors, rough, one.lone[near[:, i]], limit, limit)
                yield from near_pairs(vectors, rough, lone, other.children[i], cosine, limit)
    if a.children and b.children:
        for at in range(0, len(a.centres), BLOCK):
            near = _distances(vectors[a.centres[at : at + BLOCK]], vectors[b.centres])
            i, j = np.nonzero(near <= limit + a.radii[at : at + BLOCK, None] + b.radii)
            for x, y in zip(i + at, j):
                if a is not b or x <= y:
                    yield from near_pairs(vectors, rough, a.children[x], b.children[y], cosine, limit)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large or small numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _unpack(unit: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(unit), np.float64).reshape(len(unit), -1)


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For each vector with links between the two cells: their number, and the smallest vector they lead to."""
    vectors, side, copies = _unpack(rows["unit"]), rows["side"].to_numpy(), rows["copies"].to_numpy()
    links, parent = np.zeros(len(rows), np.int64), np.arange(len(rows))
    rough, limit = vectors.astype(np.float32), math.sqrt(2 - 2 * cosine) + ROUNDING
    first = CoverTree(vectors, rough, np.flatnonzero(side == 0), limit)
    second = CoverTree(vectors, rough, np.flatnonzero(side == 1), limit) if (side == 1).any() else first
    if len(first.members):
        for a, b in near_pairs(vectors, rough, first, second, cosine, limit):
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            unite(parent, a, b)
    linked, ids = np.flatnonzero(links), rows["vec_id"].to_numpy()
    return pd.DataFrame({"a": ids[linked], "b": ids[parent[linked]], "links": links[linked]})


def link_embeddings(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every vector.

    `n_links` counts the other vectors with at least this cosine, `component_id` is the smallest
    vec_id reachable by links, and `kept` marks that one. Vectors that are null, empty, zero or hold
    null or non-finite numbers link with nothing, and neither do vectors of different length. Equal
    vectors are compared once. Each vec_id must be unique and not null; other columns are not read.
    """
    spark, limit = embeddings.sparkSession, math.sqrt(2 - 2 * cosine) + ROUNDING
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~unusable & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = embeddings.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = stage(distinct.withColumn("width", F.size("embedding")), "distinct_vectors")

    outcomes = []
    for width, total in [(r.width, r["count"]) for r in distinct.groupBy("width").count().collect()]:
        vectors = distinct.where(F.col("width") == width)
        pivots = vectors.orderBy(F.xxhash64("vec_id")).limit(min(MAX_PIVOTS, -(-total // CELL_SIZE))).toPandas()
        outcomes.append(_link_cells(vectors, _unit(pivots["embedding"]), cosine, limit))
    found = spark.createDataFrame([], "a long, b long, links long")
    for outcome in outcomes:
        found = found.unionByName(outcome)
    found = stage(found, "vector_links")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "vec_id")
    settled = distinct.join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    joined = embeddings.select("vec_id", "embedding").join(settled, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _send(batch: pd.DataFrame, pivots: np.ndarray, reach: np.ndarray, parts: np.ndarray) -> Iterator[pd.DataFrame]:
    """Number the divided cells through, and pair each vector's own with all in reach, some vectors at a time."""
    starts, rows_at_once = np.cumsum(parts) - parts, max(1, SENT_AT_ONCE // int(parts.sum()))
    for at in range(0, len(batch), rows_at_once):
        some = batch.iloc[at : at + rows_at_once]
        # A cell pair needs the vectors of one side that reach the other, from both sides.
        row, other = np.nonzero(_distances(_unpack(some["unit"]), pivots) <= reach)
        # Parts go by hash, as ids with a common step would fill some and leave others empty.
        cell, mixed = some["cell"].to_numpy(), pd.util.hash_array(some["vec_id"].to_numpy())
        own = starts[cell] + (mixed % parts[cell].astype(np.uint64)).astype(np.int64)
        times = parts[other]
        row, first = np.repeat(row, times), np.repeat(starts[other], times)
        other = first + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        low, high = np.minimum(own[row], other), np.maximum(own[row], other)
        sent = some.iloc[row][["vec_id", "unit", "copies"]]
        yield sent.assign(low=low, high=high, side=(own[row] != low).astype("int32"))


def _link_cells(vectors: DataFrame, pivots: np.ndarray, cosine: float, limit: float) -> DataFrame:
    """Send each vector to every pair of cells in which it may have a link, and compare the pairs."""

    @F.pandas_udf("unit binary, cell int, distance double")
    def nearest(batch: pd.Series) -> pd.DataFrame:
        unit = _unit(batch)
        distance = _distances(unit, pivots)
        return pd.DataFrame({"unit": [u.tobytes() for u in unit], "cell": distance.argmin(axis=1).astype("int32"), "distance": distance.min(axis=1)})

    celled = stage(vectors.withColumn("home", nearest("embedding")).select("vec_id", "copies", "home.*"), "vector_cells")
    cells = celled.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).toPandas()  # one row per pivot at most
    radii, parts = np.full(len(pivots), -10.0), np.ones(len(pivots), np.int64)
    radii[cells["cell"]], parts[cells["cell"]] = cells["radius"], -(-cells["n"] // CELL_SIZE)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _send(batch, pivots, radii + limit, parts)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["low"].iloc[0] != rows["high"].iloc[0] and rows["side"].nunique() < 2:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")  # nothing in reach on the other side
        return _compare(rows, cosine)

    schema = "vec_id long, unit binary, copies long, low long, high long, side int"
    return celled.mapInPandas(send, schema).groupBy("low", "high").applyInPandas(compare, "a long, b long, links long")
