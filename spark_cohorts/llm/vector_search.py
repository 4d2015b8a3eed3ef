"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn each vector into a binary code; the more bits differ, the wider the angle. Codes
are cut into bytes, and each byte has an index: for every value, the vectors that are within 0, 1, 2, …
bits of it. If two codes differ in at most r bits, some byte differs in at most r / bytes of them, so the
union of one entry per byte holds every code within r bits. Those are then ranked by their vectors.

How far a query must look follows from a bounded sample: its results are at least as near as the best of
the sample, which gives the widest angle that matters and with it the bits that may differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_cohorts.llm.staging import stage

# Bits of a code, and the most vectors that rotations and search radii are learned from.
BITS, SAMPLE = 256, 4096
# Standard deviations that the differing bits of a pair may exceed their expected number by.
MARGIN = 2.0
# Queries that are answered in one pass over the index.
QUERIES_AT_ONCE = 1 << 15


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, and holding finite numbers that aren't all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of very large or small numbers finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rows(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def learn_rotations(vectors: np.ndarray, bits: int = BITS, rounds: int = 20) -> np.ndarray:
    """Orthogonal rotations side by side whose signs lie close to the rotated unit vectors, `bits` columns in all."""
    width, draw, rotations = vectors.shape[1], np.random.default_rng(0), []
    for _ in range(-(-bits // width)):
        rotation = np.linalg.qr(draw.normal(size=(width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    return np.concatenate(rotations, axis=1)[:, :bits]


def encode(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The code of each vector, as bytes."""
    return np.packbits(_unit(vectors) @ rotations > 0, axis=1)


class ByteIndex:
    """Which codes have, at each byte, a value within so many bits of a given one, as bitmaps over the codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = np.arange(256, dtype=np.uint8)[:, None]
        self.near = [np.stack([np.packbits(values == codes[:, i], axis=1) for i in range(codes.shape[1])])]

    def _within(self, bits: int) -> np.ndarray:
        while len(self.near) <= bits:
            last = self.near[-1]
            wider = last.copy()
            for bit in range(8):
                wider |= last[:, np.arange(256) ^ (1 << bit)]
            self.near.append(wider)
        return self.near[bits]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The places of all codes that differ from `code` in at most `radius` bits."""
        width, places = len(code), np.arange(len(code))
        each, more = divmod(min(radius, 8 * width), width)
        # If the first `more` + 1 bytes all differed in over `each` bits and the others in `each`, the sum would exceed the radius.
        found = np.bitwise_or.reduce(self._within(each)[places[: more + 1], code[: more + 1]])
        if each:
            found = found | np.bitwise_or.reduce(self._within(each - 1)[places[more + 1 :], code[more + 1 :]], axis=0)
        some = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        return some[np.bitwise_count(self.codes[some] ^ code).sum(axis=1) <= radius]


def _radius(cosine: float, bits: int) -> int:
    """The bits that codes may differ in at this cosine or more: their expected number and a margin."""
    share = np.arccos(np.clip(cosine, -1.0, 1.0)) / np.pi
    return int(np.ceil(bits * share + MARGIN * np.sqrt(bits * share * (1 - share))))


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products whose rounding depends on the two vectors alone, so that equal vectors tie."""
    return (vectors * query).sum(axis=1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, n: int = 20) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score`: the `n` vectors with the largest inner product found for each query.

    Both tables have `vec_id` and `embedding`; other columns are not read. A query is compared with all
    vectors of its length but those with its own vec_id. Vectors that are null, empty, zero or hold null
    or non-finite numbers take no part, and nor do those without an id. Equal scores are ranked by vec_id.
    With no more vectors than `n`, all are returned.
    """
    def packed(rows: DataFrame) -> DataFrame:
        return rows.where("vec_id is not null").where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    spark, vectors, queries = vectors.sparkSession, packed(vectors), packed(queries)
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for (width,) in queries.select(F.size("embedding")).distinct().collect():
        alike = [rows.where(F.size("embedding") == width) for rows in (vectors, queries)]
        for answer in _search(*alike, n):
            found = found.unionByName(answer)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, queries: DataFrame, n: int) -> Iterator[DataFrame]:
    """What each pass over the index finds, for all queries together."""
    context = vectors.sparkSession.sparkContext
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    if not len(sample):
        return
    known, ids = np.stack(sample["embedding"]), sample["vec_id"].to_numpy()
    rotations = learn_rotations(_unit(known))
    shared = context.broadcast((known, ids, rotations))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["embedding"])
                codes = encode(rows, shared.value[2])
                yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": [r.tobytes() for r in rows], "code": [c.tobytes() for c in codes]})

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add the score of the sample's n-th best vector, which none of the results falls below."""
        known, ids, _ = shared.value
        for batch in index(batches):
            scores = _rows(batch["vector"]) @ known.T
            scores[batch["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            enough = scores.shape[1] >= n
            yield batch.assign(least=np.partition(scores, -n, axis=1)[:, -n] if enough else -np.inf)

    indexed = stage(vectors.mapInPandas(index, "vec_id long, vector binary, code binary"), "vector_codes")
    asked = stage(queries.mapInPandas(prepare, "vec_id long, vector binary, code binary, least double"), "vector_queries")
    parts = -(-asked.count() // QUERIES_AT_ONCE)
    for part in range(parts):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toPandas()
        if len(some):
            yield stage(indexed.mapInPandas(_probe(context.broadcast(some), n), "query_id long, vec_id long, score double"), "vector_matches")


def _probe(queries, n: int):
    """A task's work: the n best of its vectors for each query, among the codes within the query's radius."""

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = queries.value
        wanted, least = _rows(asked["vector"]), asked["least"].to_numpy().copy()
        lengths, codes = np.linalg.norm(wanted, axis=1), np.frombuffer(b"".join(asked["code"]), np.uint8).reshape(len(asked), -1)
        for batch in batches:
            if not len(batch):
                continue
            vectors, ids = _rows(batch["vector"]), batch["vec_id"].to_numpy()
            index = ByteIndex(np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(len(batch), -1))
            longest = np.linalg.norm(vectors, axis=1).max()
            found = []
            for i, (query_id, query, code) in enumerate(zip(asked["vec_id"], wanted, codes, strict=True)):
                room = 1e-9 * lengths[i] * longest  # rounding must not part equal scores
                cosine = (least[i] - room) / (lengths[i] * longest)
                if cosine > 1:
                    continue
                near = index.within(code, _radius(cosine, 8 * len(code)))
                near = near[ids[near] != query_id]
                scores = _products(vectors[near], query)
                near, scores = near[scores >= least[i] - room], scores[scores >= least[i] - room]
                if len(near) >= n:
                    best = np.lexsort((ids[near], -scores))[:n]
                    near, scores = near[best], scores[best]
                    least[i] = max(least[i], scores[-1])
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near], "score": scores}))
            if found:
                yield pd.concat(found, ignore_index=True)

    return probe
