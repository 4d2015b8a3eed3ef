"""Near-duplicate texts by SimHash, found with a Gray-order hierarchical index.

Each text becomes a 64-bit fingerprint. Fingerprints within a few bits of each other agree on at
least two of several bit blocks, so equal block pairs bring every such pair into one group. Inside
a group, fingerprints are sorted by Gray rank, which puts similar ones side by side. Upper index
nodes keep the bits that all fingerprints below them share, and two nodes whose shared bits already
differ too much are dropped with everything below.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spark_cohorts.llm.components import connected_components, unite
from spark_cohorts.llm.staging import stage, whole_groups

SEED = 42
FAN_OUT = 4
# Groups above this size are cut into chunks, and each pair of chunks is searched on its own.
MAX_GROUP = 8192
# Node pairs compared at a time and fingerprints indexed at a time; both only bound memory.
PAIRS_AT_ONCE = 1 << 15
ROWS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of the lower-cased word shingles, as an unsigned number; 0 without words."""
    words = (text or "").encode().lower().split()  # for bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *[end + 1 for end in ends[:-1]]]
    spans = zip(starts, ends[shingle - 1 :]) if len(words) > shingle else [(0, len(joined))]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # a bounded slice of a very long text
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """`doc_id` and the fingerprint's 64 bits as a (signed) long."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], dtype=np.uint64).view(np.int64))

    return documents.select("doc_id", simhash("text").alias("bits"))


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each 64-bit word in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


class GrayIndex:
    """An index over fingerprints sorted by (group, Gray rank); no node spans two groups."""

    def __init__(self, bits: np.ndarray, groups: np.ndarray):
        firsts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        everything = np.full(len(bits), ~np.uint64(0))
        # Each level: bits shared below the node, the mask of those bits, and the children's range.
        self.levels = [(bits, everything, None, None)]
        low, high = bits, bits
        while len(low) > len(firsts):
            sizes = np.diff(np.r_[firsts, len(low)])
            within = np.arange(len(low)) - np.repeat(firsts, sizes)
            starts = np.flatnonzero(within % FAN_OUT == 0)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            shared = ~(low ^ high)
            self.levels.append((low & shared, shared, starts, np.r_[starts[1:], len(within)]))
            firsts = np.r_[0, np.cumsum(-(-sizes // FAN_OUT))[:-1]]
        self.roots = len(low)

    def pairs(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of positions i < j in one group whose fingerprints differ in at most `max_bits` bits."""
        roots = np.arange(self.roots)
        waiting = [(len(self.levels) - 1, roots, roots)]
        steps = np.arange(FAN_OUT)
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                yield a, b
                continue
            if len(a) > PAIRS_AT_ONCE:
                waiting += [(level, a[i : i + PAIRS_AT_ONCE], b[i : i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
                continue
            _, _, starts, ends = self.levels[level]
            left, right = (starts[a][:, None] + steps)[:, :, None], (starts[b][:, None] + steps)[:, None, :]
            ordered = left <= right if level > 1 else left < right
            exists = (left < ends[a][:, None, None]) & (right < ends[b][:, None, None]) & ordered
            left, right = np.broadcast_to(left, exists.shape)[exists], np.broadcast_to(right, exists.shape)[exists]
            value, mask, _, _ = self.levels[level - 1]
            near = np.bitwise_count((value[left] ^ value[right]) & mask[left] & mask[right]) <= max_bits
            if near.any():
                waiting.append((level - 1, left[near], right[near]))


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that connect all near fingerprints of the given whole groups, without listing every pair."""
    bits, groups, nodes = rows["bits"].to_numpy().view(np.uint64), rows["part"].to_numpy(), rows["node"].to_numpy()
    order = np.lexsort((gray_rank(bits), groups))
    bits, groups, nodes = bits[order], groups[order], nodes[order]
    parent = np.arange(len(bits))
    for a, b in GrayIndex(bits, groups).pairs(max_bits):
        unite(parent, a, b)
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[parent[linked]]})


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (`a`, `b`) that connect all nodes whose fingerprints are within `max_bits` bits, directly or in steps.

    `nodes` has distinct `bits` and a long `node` each.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [(x | y) - (1 << 64 if (x | y) >> 63 else 0) for x, y in combinations(parts, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(masks)])
    keyed = nodes.select("node", "bits", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / MAX_GROUP).cast("int")
    chunk = F.pmod(F.xxhash64("bits"), chunks)
    shared = keyed.join(sizes, "key").select(
        "node", "bits", "key", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other")
    )
    part = F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("part")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "part", ROWS_AT_ONCE):
            yield _links(rows, max_bits)

    return shared.select("node", "bits", part).repartition("part").sortWithinPartitions("part").mapInPandas(search, "a long, b long")


def group_near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hex digits) and `component_id`, the smallest doc_id reachable by links.

    Texts link when their fingerprints differ in at most `max_bits` bits. Texts without words, null
    ones included, have fingerprint zero and link like any other. Equal fingerprints are searched
    once. Rows that repeat a `doc_id` are kept, an empty table gives an empty result, and only
    `doc_id` and `text` are read.
    """
    marked = stage(fingerprints(documents, shingle), "fingerprints")
    nodes = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    components = connected_components(near_links(nodes, max_bits))
    grouped = nodes.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(grouped, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with the smallest doc_id of each near-duplicate group, with all their columns.

    Rows without a `doc_id` have no place in that order: they all stay and displace no other document.
    """
    known = documents.where("doc_id is not null")
    kept = group_near_duplicates(known, shingle, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    return known.join(kept, "doc_id", "left_semi").unionByName(documents.where("doc_id is null"))
