"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds documents in blocks of alike size. Each document is a row of bits, a Bloom filter of its
terms and of how often they occur (at least once, twice, four times, …), and a block is stored as slices:
for every bit position the bitmap of its documents. ANDing a term's slices gives the documents that may
hold it; as a filter never misses a term, weighted sums of these bitmaps bound every document's score
from above. The documents with the highest bounds are scored exactly, which gives each query a score
that its results must reach. All documents whose bound reaches it are scored exactly in turn.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_cohorts.llm.hashing import mix
from spark_cohorts.llm.staging import stage

# Terms consist of ASCII letters and digits and all characters beyond ASCII; only A-Z are lower-cased.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
# Text split into terms at a time, bytes of a block's slices, and documents in a block: all only bound memory.
PIECE, BLOCK_BYTES, BLOCK_DOCUMENTS = 1 << 22, 1 << 20, 4096
# Slices per term, and bits per term and document: about 1 in 500 absent terms seems present.
SLICES, BITS = 4, 12
# Queries that are answered in one pass over the index.
QUERIES_AT_ONCE = 2000
# Documents scored exactly at first, for each result asked for: more of them leave fewer to score later.
FIRST = 10
_LEVEL = np.uint64(0xD6E8FEB86659FD93)


def count_terms(text: str | None) -> Counter:
    """How often each term occurs in the text, as UTF-8 bytes; null has none."""
    folded, counts, at = (text or "").encode().translate(FOLD), Counter(), 0
    while at < len(folded):
        end = folded.find(b" ", at + PIECE)
        end = len(folded) if end < 0 else end
        counts.update(folded[at:end].split())
        at = end
    return counts


def _positions(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bit positions, one row per term, that say that a term occurs 2**level times or more."""
    keys = mix(terms + np.array([level], np.uint64) * _LEVEL)
    return ((keys[:, None] + np.arange(SLICES, dtype=np.uint64) * ((keys >> np.uint64(32)) | np.uint64(1))[:, None]) & np.uint64(width - 1)).astype(np.int64)


def _hashes(terms: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(t) for t in terms), np.uint64, len(terms))


def _block(width: int, documents: list[tuple[int, int, list[np.ndarray]]]) -> dict:
    slices = np.zeros((width, -(-len(documents) // 8)), np.uint8)
    for i, (_, _, positions) in enumerate(documents):
        for at in positions:
            slices[at, i >> 3] |= np.uint8(1 << (i & 7))
    ids, sizes, _ = zip(*documents, strict=True)
    return {"width": width, "ids": np.array(ids, np.int64).tobytes(), "sizes": np.array(sizes, np.int64).tobytes(), "slices": slices.tobytes()}


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting: dict[int, list] = {}
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            counts = count_terms(text)
            if not counts:
                continue
            terms, times = _hashes(list(counts)), np.fromiter(counts.values(), np.int64, len(counts))
            often = [terms[times >= 2**level] for level in range(int(times.max()).bit_length())]
            width = 1 << max(6, (BITS * sum(map(len, often)) - 1).bit_length())
            block = waiting.setdefault(width, [])
            block.append((doc_id, int(times.sum()), [_positions(t, level, width).ravel() for level, t in enumerate(often)]))
            if len(block) >= min(BLOCK_DOCUMENTS, max(8, BLOCK_BYTES * 8 // width)):
                yield pd.DataFrame([_block(width, waiting.pop(width))])
    for width, block in waiting.items():
        yield pd.DataFrame([_block(width, block)])


def build_index(documents: DataFrame) -> DataFrame:
    """The signature blocks of all documents that have an id and at least one term."""
    rows = documents.select("doc_id", "text").where("doc_id is not null")
    return stage(rows.mapInPandas(_index, "width long, ids binary, sizes binary, slices binary"), "signatures")


class _Queries:
    """Up to QUERIES_AT_ONCE queries with the weights of their terms, and what a score needs from the corpus."""

    def __init__(self, documents: DataFrame, queries: pd.DataFrame):
        counts = [count_terms(text) for text in queries["text"]]
        self.ids, self.terms = queries["item_id"].tolist(), sorted(set().union(*counts))
        place = {term: i for i, term in enumerate(self.terms)}
        self.documents, self.length, holding = self._statistics(documents, place)
        weight = [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in holding]
        self.hashes = _hashes(self.terms)
        self.members = [np.array([place[t] for t in c], np.int64) for c in counts]
        # A term that a query repeats counts as often as it stands there.
        self.weights = [np.array([n * weight[place[t]] for t, n in c.items()], np.int64) for c in counts]

    @staticmethod
    def _statistics(documents: DataFrame, place: dict[bytes, int]) -> tuple[int, int, list[int]]:
        """Documents with a term, terms in all of them, and for each query term the documents that hold it."""
        shared = documents.sparkSession.sparkContext.broadcast(place)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            place = shared.value
            found = np.zeros(len(place) + 2, np.int64)
            for batch in batches:
                for text in batch["text"]:
                    if counts := count_terms(text):
                        found[[place[t] for t in place.keys() & counts.keys()]] += 1
                        found[-2:] += 1, counts.total()
            some = np.flatnonzero(found)
            yield pd.DataFrame({"term": some, "n": found[some]})

        total = dict(documents.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).toPandas().to_numpy().tolist())
        at = len(place)
        return total.get(at, 0), total.get(at + 1, 0), [total.get(i, 0) for i in range(at)]

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """What a document's length, beside the average, adds below the line of its term scores."""
        return 8 * (25 + 75 * sizes * self.documents // max(self.length, 1))

    def score(self, counts: Counter, query: int) -> int:
        slack = int(self.slack(np.int64(counts.total())))
        times = [counts.get(self.terms[t], 0) for t in self.members[query]]
        return sum(w * (1_000_000_000 * n // (1000 * n + slack)) for w, n in zip(self.weights[query].tolist(), times, strict=True) if n)

    def bounds(self, block: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
        """For each query with a possible match in the block, a bound of every document's score."""
        sizes = np.frombuffer(block["sizes"], np.int64)
        width, slack = block["width"], self.slack(sizes)
        slices = np.frombuffer(block["slices"], np.uint8).reshape(width, -1)
        levels = [_positions(self.hashes, level, width) for level in range(int(sizes.max()).bit_length())]
        most = [np.minimum(2 ** (level + 1) - 1, sizes) for level in range(len(levels))]
        reached = [1_000_000_000 * n // (1000 * n + slack) for n in most]
        for query, (members, weights) in enumerate(zip(self.members, self.weights, strict=True)):
            bound, before, held = np.zeros(len(sizes), np.int64), 0, None
            for positions, score in zip(levels, reached, strict=True):
                maybe = np.bitwise_and.reduce(slices[positions[members]], axis=1)
                held = maybe if held is None else held & maybe
                some = held.any(axis=1)
                if not some.any():
                    break
                members, weights, held = members[some], weights[some], held[some]
                sums = weights.astype(np.float64) @ np.unpackbits(held, axis=1, count=len(sizes), bitorder="little")
                bound += sums.astype(np.int64) * (score - before)
                before = score
            if bound.any():
                yield query, bound


def _highest(scores: np.ndarray, n: int) -> np.ndarray:
    return np.argpartition(-scores, n - 1)[:n] if len(scores) > n else np.arange(len(scores))


def _rescore(documents: DataFrame, pairs: DataFrame, shared) -> DataFrame:
    """The exact score of each (query, document) pair; every row that has the document's id is scored."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, queries in zip(batch["doc_id"], batch["text"], batch["queries"], strict=True):
                counts = count_terms(text)
                found += [(q, doc_id, shared.value.score(counts, q)) for q in queries]
            yield pd.DataFrame(found, columns=["query", "doc_id", "score"], dtype="int64")

    wanted = pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
    rows = documents.select("doc_id", "text").join(wanted, "doc_id")
    return rows.mapInPandas(score, "query long, doc_id long, score long").where("score > 0")


def _top(scored: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def search(documents: DataFrame, index: DataFrame, queries: DataFrame, n: int = 10) -> DataFrame:
    """`item_id`, `rank`, `doc_id` and `score`: the `n` highest-scoring documents of each query.

    A query's row has `item_id` and `text`, a document's `doc_id` and `text`; other columns are not read.
    Null and empty texts have no terms: such queries find nothing, and such documents count nowhere.
    Documents without an id count in the statistics, but are never found. Equal scores are ranked by
    doc_id, and rows that share an id each take a rank. Queries are answered QUERIES_AT_ONCE at a time.
    """
    parts = -(-queries.count() // QUERIES_AT_ONCE)
    asked = stage(queries.select("item_id", "text", F.ntile(max(parts, 1)).over(Window.orderBy("item_id", "text")).alias("part")), "queries")
    answers = [_answer(documents, index, asked.where(F.col("part") == part + 1).toPandas(), n) for part in range(parts)]
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for answer in answers:
        found = found.unionByName(answer)
    return found


def _answer(documents: DataFrame, index: DataFrame, queries: pd.DataFrame, n: int) -> DataFrame:
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(_Queries(documents, queries))

    def best_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The documents of this task with the highest bounds for each query."""
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for _, block in batch.iterrows():
                ids = np.frombuffer(block["ids"], np.int64)
                for query, bound in shared.value.bounds(block):
                    at = _highest(bound, FIRST * n)
                    held = best.get(query, (ids[:0], bound[:0]))
                    of, scores = np.r_[held[0], ids[at]], np.r_[held[1], bound[at]]
                    at = _highest(scores, FIRST * n)
                    best[query] = of[at], scores[at]
        for query, (of, scores) in best.items():
            yield pd.DataFrame({"query": query, "doc_id": of, "score": scores})

    first = _top(index.mapInPandas(best_bounds, "query long, doc_id long, score long").where("score > 0"), FIRST * n)
    reached = _top(_rescore(documents, first, shared), n).where(F.col("rank") == n).select("query", "score").toPandas()
    least = np.ones(len(queries), np.int64)  # a query with fewer matches so far takes all that may match
    least[reached["query"]] = reached["score"]

    def may_reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                ids = np.frombuffer(block["ids"], np.int64)
                for query, bound in shared.value.bounds(block):
                    yield pd.DataFrame({"query": query, "doc_id": ids[bound >= least[query]]})

    candidates = stage(index.mapInPandas(may_reach, "query long, doc_id long"), "search_candidates")
    names = spark.createDataFrame(list(enumerate(queries["item_id"].tolist())), "query long, item_id long")
    return stage(_top(_rescore(documents, candidates, shared), n).join(names, "query").select("item_id", "rank", "doc_id", "score"), "search_results")
