"""The text operations against brute force on small invented rows, odd ones included."""

import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_cohorts.llm import toxicity
from spark_cohorts.llm.byte_bpe import encode_documents
from spark_cohorts.llm.embedding_links import link_embeddings
from spark_cohorts.llm.language_model import model_folder, score_documents, train_language_model
from spark_cohorts.llm.packing import pack_documents, worker_encoder
from spark_cohorts.llm.quality_rules import judge_quality, keep_good_documents
from spark_cohorts.llm.repeated_passages import drop_repeated_passages, gathered_stretches, remove_repeated_passages, stretches
from spark_cohorts.llm.sharding import assign_shards
from spark_cohorts.llm.simhash import group_near_duplicates, keep_one_per_group
from spark_cohorts.llm.toxicity import fit_nonnegative_pu, learn_toxicity, score_toxicity, word_hashes
from spark_cohorts.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, links string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _texts() -> list[str | None]:
    """Invented texts: plain ones, copies, near copies, shared passages, repeats, nothing, and one long word."""
    rng = np.random.default_rng(3)
    words = np.array(["".join(rng.choice(list("abcdeüé"), rng.integers(2, 9))) for _ in range(300)])
    plain = [" ".join(rng.choice(words, n)) for n in rng.integers(3, 200, 40)]
    shared = " ".join(rng.choice(words, 40))
    near = plain[5].split()
    near[len(near) // 2] = "changed"
    odd = [None, "", "  \n\t ", "a\x0bb\x1cc <|endoftext|> don't", "abc" * 3000, "line\nline\n\nline", "日本語 ١٢٣ é"]
    return [*plain, plain[0], plain[0], " ".join(near), f"one {shared} two", f"three\n{shared}", f"{shared} {shared}", *odd]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", "web", "extra") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_equal_brute_force(documents):
    found = {r.doc_id: r for r in remove_repeated_passages(documents, 100).collect()}
    seen = set()
    for i, text in enumerate(_texts()):
        data = (text or "").encode()
        keep = bytearray(b"\1" * len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                keep[at : at + 100] = bytes(100)
            seen.add(window)
        left = bytes(c for c, k in zip(data, keep) if k)
        assert (bytes(found[i].kept), found[i].n_removed) == (left, len(data) - len(left))
        assert found[i].n_spans == len(re.findall(b"\0+", bytes(keep)))


def test_encoding_equals_the_tokenizer(documents):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    for r in encode_documents(documents, f"{TOKENIZERS}/byte_bpe_50k.json").collect():
        text = _texts()[r.doc_id] or ""
        assert r.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_workers_encode_on_one_thread(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    worker_encoder.cache_clear()
    path, text = f"{TOKENIZERS}/word_bpe_49k.json", "one word, two words"
    encoded = worker_encoder(path).encode([text.encode()])[0]
    assert np.frombuffer(encoded, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_packing_holds_every_id_once(documents):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    pieces = pack_documents(documents, f"{TOKENIZERS}/word_bpe_49k.json", end_id=2).collect()
    for i, text in enumerate(_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(ids[at : at + p.length].tobytes()), len(ids))
            at += p.length
        assert at == len(ids)
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= p.context


def test_simhash_groups_equal_brute_force(documents):
    rows = sorted(group_near_duplicates(documents).collect(), key=lambda r: r.doc_id)
    bits = [int(r.fingerprint, 16) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(rows))]
    assert [r.component_id for r in rows] == group
    assert rows[41].component_id == 0 and {rows[i].fingerprint for i in (46, 47, 48)} == {"0" * 16}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60, 8))
    vectors[20:50] = vectors[3] + rng.normal(size=(30, 8)) * 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(60, None), (61, [0.0] * 8), (62, [1.0, None] + [0.0] * 6), (63, [float("nan")] * 8), (64, vectors[3].tolist()), (65, [1.0]), (66, [])]
    found = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    every = np.vstack([vectors, vectors[3]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(61, dtype=bool)
    ids = [*range(60), 64]
    assert [found[i].n_links for i in ids] == links.sum(axis=1).tolist()
    group = np.arange(61)
    for _ in ids:
        group = np.array([min(group[i], group[links[i]].min(initial=99)) for i in range(61)])
    assert [found[i].component_id for i in ids] == [ids[g] for g in group]
    assert all(found[i].n_links == 0 and found[i].kept for i in (60, 61, 62, 63, 65, 66))


def test_quality_counts_equal_brute_force(documents):
    for r in judge_quality(documents).collect():
        text = _texts()[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert not (r.kept and r.base_failed)


def test_a_new_shard_only_takes_records(documents):
    placed = assign_shards(documents.select("doc_id"), "doc_id", [1.0, 2.0, 1.0])
    again = {r.doc_id: r.shard for r in assign_shards(documents.select("doc_id"), "doc_id", [1.0, 2.0, 1.0, 1.0]).collect()}
    rows = placed.collect()
    for r in rows:
        assert r.grown_shard == again[r.doc_id] and r.grown_shard in (r.shard, 3)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_url_rules_equal_brute_force(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "", "allow"), ("a.example.net", "/en/x", "block"), ("", "/", "block")]
    hosts = ["net", "example.net", "badexample.net", "a.example.net", "b.a.example.net", "example-x.net", "org", "EXAMPLE.net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/xy?q=/en/", "/de#x")] + [None, "no host", "http://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="allow")
    for r in found.collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [(len(h), len(p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow"))


def test_language_model_beats_word_counts(spark, documents):
    model = train_language_model(documents, model_folder(spark))
    rows = {r.doc_id: r for r in score_documents(documents, model).collect()}
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    assert rows[46].n_tokens == 1 and rows[46].train_tokens == sum(r.n_tokens for r in rows.values())


def _kneser_ney(texts: list[str], order: int):
    """The log10 probability of a text by plain counting, with the same estimates of the discounts."""
    split = lambda text: ["<s>", *text.split(), "</s>"]
    grams = lambda words, k: [tuple(words[i : i + k]) for i in range(len(words) - k + 1)]
    plain = {k: Counter(g for t in texts for g in grams(split(t), k)) for k in range(1, order + 1)}
    counts = {order: plain[order]}
    for k in range(1, order):
        before = Counter(g[1:] for g in plain[k + 1])
        counts[k] = before + Counter({g: n for g, n in plain[k].items() if k > 1 and g[0] == "<s>"})
    discounts = {}
    for k, found in counts.items():
        n = [sum(c == i for c in found.values()) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if all(n[1:]) else None
        least, most = (0, 0.05, 0.1, 0.15), (0, 1, 2, 3)
        discounts[k] = [0, *[min(most[i], max(least[i], i - (i + 1) * y * n[i + 1] / n[i])) for i in (1, 2, 3)]] if y else [0, 0.5, 1, 1.5]
    followers = {k: {} for k in counts}
    for k, found in counts.items():
        for g, c in found.items():
            followers[k].setdefault(g[:-1], []).append(c)

    def chance(gram: tuple) -> float:
        k = len(gram)
        lower = chance(gram[1:]) if k > 1 else 1 / (len(counts[1]) + 1)
        after = followers[k].get(gram[:-1])
        if not after:
            return lower
        cut, c = discounts[k], counts[k][gram]
        return (max(0, c - cut[min(c, 3)]) + lower * sum(cut[min(x, 3)] for x in after)) / sum(after)

    return lambda text: sum(np.log10(chance(tuple(split(text)[max(0, i + 1 - order) : i + 1]))) for i in range(1, len(split(text))))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_plain_counting(spark, order):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.5, n) % 30) for n in rng.integers(1, 40, 60)]
    unseen = ["", "w1 new w2 w1", "w1 w2 w3 w1 w1", "new"]
    rows = spark.createDataFrame(list(enumerate([*texts, *unseen])), "doc_id long, text string").repartition(3)
    model = train_language_model(rows.where(f"doc_id < {len(texts)}"), model_folder(spark), order)
    found = {r.doc_id: r.score for r in score_documents(rows, model).collect()}
    expected = _kneser_ney(texts, order)
    assert [found[i] for i in range(len(found))] == pytest.approx([expected(t) for t in [*texts, *unseen]])


def test_language_model_sees_two_preceding_words_by_default(spark):
    texts = ["a x one", "b x two"] * 20
    rows = spark.createDataFrame(list(enumerate([*texts, "a x two"])), "doc_id long, text string")
    model = train_language_model(rows.where(f"doc_id < {len(texts)}"), model_folder(spark))
    found = {r.doc_id: r.score for r in score_documents(rows, model).collect()}
    assert found[0] > found[len(texts)] + 1


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark):
    rng = np.random.default_rng(2)
    clean = lambda: " ".join(f"w{i}" for i in rng.integers(0, 400, 60))
    texts = [f"{clean()} nastyword vileword" if i % 8 == 0 else clean() for i in range(800)]  # invented insults
    model = fit_nonnegative_pu([word_hashes(t) for t in texts[:400:8]], [word_hashes(t) for t in texts[:400]], 1 / 8)
    called = [model.score(t) >= 0.7 for t in texts[400:]]
    assert called == [i % 8 == 0 for i in range(400)]
    assert 0 <= model.score(None) == model.score("") < 0.7


def test_toxicity_samples_each_id_once(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(toxicity, "fit_nonnegative_pu", lambda toxic, other, prior: samples.extend([toxic, other]))
    rows = [(i, f"text{i}") for i in range(30)] + [(i, f"text{i} again") for i in range(30) for _ in range(50)]
    labels = spark.createDataFrame([(i, int(i < 5)) for i in range(10)], "doc_id long, toxic int")
    learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels, max_unlabelled=20)
    assert [len(s) for s in samples] == [5, 20]


def test_documents_without_id_are_not_lost(spark):
    good, other, bad = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("word", 60), ("term", 70), ("few", 5)))
    rows = [(None, good, "en", "web", ""), (None, bad, "en", "web", ""), (1, good, "en", "web", ""), (2, other, None, None, ""), (3, bad, "en", "web", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    assert found(keep_good_documents(table)) == Counter([(None, good), (1, good), (2, other)])
    assert found(keep_one_per_group(table)) == Counter((r[0], r[1]) for r in rows)


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        judge_quality(empty), keep_good_documents(empty), group_near_duplicates(empty), drop_repeated_passages(empty),
        pack_documents(empty, f"{TOKENIZERS}/word_bpe_49k.json", 2), encode_documents(empty, f"{TOKENIZERS}/byte_bpe_50k.json"),
        score_toxicity(empty, learn_toxicity(empty, labels)), score_documents(empty, train_language_model(empty, model_folder(spark))),
        link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")), assign_shards(empty, "doc_id", [1.0]),
        judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "host string, path string, verdict string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_columns_that_share_their_names(documents):
    """Extra columns named like a stage's own are passed on unchanged."""
    names = ["kept_key", "score", "predicted", "kept", "n_bytes", "n_removed", "n_spans", "left_over", "bits", "component_id"]
    wide = documents.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    model = toxicity.ToxicityModel(np.empty(0, np.int64), np.empty(0), -5.0)
    stages = [keep_good_documents, lambda df: toxicity.keep_nontoxic(df, model), keep_one_per_group, drop_repeated_passages]
    for stage in stages:
        left = stage(wide)
        assert left.columns == wide.columns
        assert {tuple(row) for row in left.select(names).collect()} <= {tuple(range(len(names)))}


def test_text_without_repeats_leaves_no_stretches_to_compare():
    text = np.random.default_rng(3).integers(97, 123, 200_000, dtype=np.uint8).tobytes()
    least, _, _, start, windows, repeats, *_ = stretches([text], 100)
    assert len(np.unique(least)) == len(least) and not repeats.any()
    assert start[0] == 0 and (start[1:] == start[:-1] + windows[:-1]).all()
    assert start[-1] + windows[-1] == len(text) - 99


def test_cutting_many_texts_takes_little_memory():
    letters = np.random.default_rng(4).integers(97, 123, (1000, 2000), dtype=np.uint8)
    texts = [row.tobytes() for row in letters]
    tracemalloc.start()
    found = gathered_stretches(pa.array([t.decode() for t in texts]), 100)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40e6
    for column, whole in zip(found, stretches(texts, 100), strict=True):
        assert (column == whole).all()


def test_passages_are_dropped_by_one_python_worker_per_task(documents):
    plan = drop_repeated_passages(documents)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
