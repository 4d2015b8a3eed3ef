"""Vector search, lexical search and the dataset manifest against plain versions over small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_cohorts.llm import lexical_search, vector_search
from spark_cohorts.llm.manifest import build_manifest, check_received, record_digest


# Vector search

VECTORS = "vec_id long, embedding array<double>, score string"


def _neighbours(rows, query_ids, n):
    usable = [(i, np.array(v)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, q in usable:
        if i in query_ids:
            scored = [(-float((v * q).sum()), j) for j, v in usable if j != i and len(v) == len(q)]
            out[i] = [j for _, j in sorted(scored)[:n]]
    return out


def test_neighbours_of_tight_groups_and_spread_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = np.concatenate([centres.repeat(10, axis=0) + draw.normal(scale=0.05, size=(400, 16)), draw.normal(size=(600, 16)) * draw.uniform(0.5, 2, (600, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    data = spark.createDataFrame([(*r, "x") for r in rows], VECTORS)
    got = vector_search.nearest_neighbours(data, data.where("vec_id % 10 = 0"), n=8).collect()
    want = _neighbours(rows, set(range(0, 1000, 10)), 8)
    hits = sum(r.vec_id in want[r.query_id] for r in got)
    assert len(got) == 800 and hits >= 0.97 * 800
    assert all(r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), rel=1e-12) for r in got)


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [-1.0, 0.0]), (10, [1.0, 1.0, 1.0]), (11, [0.5, 0.5])]
    data = spark.createDataFrame([(*r, None) for r in rows], VECTORS)
    got = {}
    for r in vector_search.nearest_neighbours(data, data, n=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: [1, 2, 11, 9], 1: [0, 2, 11, 9], 2: [0, 1, 11, 9], 9: [11, 0, 1, 2], 11: [0, 1, 2, 9]}
    assert vector_search.nearest_neighbours(data.where("false"), data.where("false")).count() == 0


def test_byte_index_finds_every_code_within_the_radius():
    codes = np.random.default_rng(5).integers(0, 256, (300, 4), dtype=np.uint8)
    index = vector_search.ByteIndex(codes)
    apart = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius in range(0, 34):
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


# Lexical search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _ranking(documents, items, n):
    counts = [(d, Counter(_terms(t))) for d, t in documents if _terms(t)]
    total, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * total // length
            weigh = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) for t in set(_terms(text))}
            score = sum(weigh[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
            if score and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:n])}
    return out


def _search(spark, documents, items, n=3):
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int")
    found = lexical_search.search(docs, lexical_search.build_index(docs), spark.createDataFrame(items, "item_id long, text string"), n)
    return {tuple(r) for r in found.collect()}


def test_search_equals_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST", 1)
    draw = random.Random(4)
    # Made-up words; a few are in most documents, and documents repeat some of them often.
    words = [f"Wort{i}é" for i in range(300)]
    documents = [(i, " ".join(draw.choices(words, [1 / (k + 1) for k in range(300)], k=draw.choice([3, 30, 300])))) for i in range(400)]
    documents += [(1000 + i, documents[7][1]) for i in range(20)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(15)] + [(99, documents[7][1])]
    assert _search(spark, documents, items) == _ranking(documents, items, 3)


def test_search_of_odd_texts_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 2)
    documents = [(1, None), (2, ""), (3, "...  "), (4, "Ab aB ÀB"), (5, "ab"), (5, "ab"), (None, "ab only"), (6, "x" * 100_000), (7, "y z")]
    items = [(1, "AB"), (2, None), (3, "?!"), (4, "x" * 100_000), (5, "nowhere")]
    assert _search(spark, documents, items) == _ranking(documents, items, 3)
    assert _search(spark, [], items) == set() and _search(spark, documents, []) == set()


# Dataset manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """The root over `nodes`, and for each what stands left and right of it on every level."""
    sides, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, own in zip(sides, at, strict=True):
            first = own - own % fanout
            proof.append(("".join(nodes[first:own]), "".join(nodes[own + 1 : first + fanout])))
        nodes = [_hash(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [own // fanout for own in at]
    return nodes[0], sides


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_plain_tree(spark, fanout):
    groups = {None: 3, "": 1, "de": 130, "z": 9, "é": 8}
    rows = [(i, g, f"{g}{i}") for g, n in groups.items() for i in range(n)]
    data = spark.createDataFrame(rows, "id long, part string, hash string").withColumn("leaf", F.sha2("hash", 256)).repartition(5)
    got = {(r.id, r.leaf): r for r in build_manifest(data, "part", "id", "leaf", fanout=fanout).collect()}
    trees = [_tree([_hash(f"{g}{i}") for i in range(n)], fanout) for g, n in groups.items()]
    root, above = _tree([subroot for subroot, _ in trees], fanout)
    assert len(got) == len(rows)
    for (g, n), (subroot, sides), top in zip(groups.items(), trees, above, strict=True):
        for i in range(n):
            r = got[i, _hash(f"{g}{i}")]
            assert (r.subroot, r.root, [tuple(s) for s in r.proof]) == (subroot, root, sides[i] + top)


def test_changed_records_do_not_verify(spark):
    rows = [(i, "a", None if i % 3 else "text", i) for i in range(20)] + [(5, "a", "again", 0), (None, "a", "", None)]
    data = spark.createDataFrame(rows, "id long, part string, text string, n long")
    seen = F.when(F.col("id") == 7, F.lit(None)).otherwise(F.col("n"))
    data = data.select("id", "part", record_digest("id", "text", "n").alias("leaf"), record_digest("id", "text", seen).alias("received"))
    checked = check_received(data, "part", "id", "leaf", "received").collect()
    assert len(checked) == len(rows) and [r.id for r in checked if not r.verified] == [7]
    assert check_received(data.where("false"), "part", "id", "leaf", "received").count() == 0


def test_record_digest_tells_null_from_empty_and_keeps_values_apart(spark):
    rows = spark.createDataFrame([("é", "b"), ("éb", ""), ("éb", None), ("-", None)], "x string, y string")
    digests = [r[0] for r in rows.select(record_digest("x", "y")).collect()]
    assert digests[0] == _hash("2:é1:b") and digests[2] == _hash("3:éb-") and len(set(digests)) == 4
