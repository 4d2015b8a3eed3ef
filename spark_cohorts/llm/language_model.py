"""An interpolated modified Kneser-Ney model over n-grams of words.

Words are counted first and numbered, frequent ones low. N-grams of the full order are then counted in
Spark, merged by the hash of their context, and passed on to the next lower order, where an n-gram counts
once for each different word before it. Those at the start of a text have none and keep their plain count.
Each shard becomes sorted hash arrays in a shared folder, which workers map into memory to score texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from spark_cohorts.llm.hashing import substring_hashes
from spark_cohorts.session import new_work_dir

END = np.uint64(2)  # the hash that stands for the end of a text
# Word numbers: before the start mark, the start mark, a word not in the model, and the first word.
NOTHING, BEGIN, UNKNOWN, FIRST = np.arange(4, dtype=np.uint64)
# Tokens counted or scored at a time; this only bounds memory.
TOKENS_AT_ONCE, BYTES_AT_ONCE = 3_000_000, 1 << 21
PACKED = "shard long, size long, packed binary"
_blank = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lower-cased words, with END after each text, and the tokens per text."""
    data = np.frombuffer(b" ".join([*texts, b""]).lower() or b" ", np.uint8)
    solid = np.r_[False, ~_blank[data], False]
    starts, stops = np.flatnonzero(solid[1:] & ~solid[:-1]), np.flatnonzero(solid[:-1] & ~solid[1:])
    hashes = substring_hashes(data, starts, stops)
    ends = np.cumsum([len(t) + 1 for t in texts])
    words = np.searchsorted(starts, ends)
    return np.insert(hashes, words, END), np.diff(words, prepend=0) + 1


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before ^ (before >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + word
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def gram_keys(words: np.ndarray) -> np.ndarray:
    """A hash of every n-gram; row i of `words` has the numbers of their i-th words."""
    keys = np.zeros(words.shape[1], np.uint64)
    for word in words:
        keys = pair_keys(keys, word)
    return keys


def _shard_keys(words: np.ndarray) -> np.ndarray:
    """N-grams with one context share a key; single words have their own."""
    return gram_keys(words[:-1] if len(words) > 1 else words)


def _grams(numbers: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends in each token, as one row per place."""
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = [numbers]
    for back in range(1, order):
        earlier = np.r_[np.zeros(back, np.uint64), numbers][: len(numbers)]
        rows.append(np.where(place >= back, earlier, np.where(place == back - 1, BEGIN, NOTHING)))
    return np.stack(rows[::-1])


def _sum_by(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, a position of each, and the sums of the values."""
    order = np.argsort(key)
    ordered = key[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(key) else np.empty(0, np.int64)
    add = lambda v: np.add.reduceat(v[order], starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)
    return ordered[starts], order[starts], *[add(v) for v in values]


def _by_shard(shards: int, key: np.ndarray, columns: np.ndarray) -> pd.DataFrame:
    """One row per shard of `key`, with that shard's part of the columns, compressed.

    Rows are sorted by the first column, which is kept as differences, and bytes of equal weight stand together.
    """
    shard = (key % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((columns[0], shard))
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    rows = []
    for s in np.flatnonzero(np.diff(cuts)):
        part = np.array(columns[:, order[cuts[s] : cuts[s + 1]]], "<u8", order="C")
        part[0, 1:] -= part[0, :-1].copy()
        planes = np.ascontiguousarray(part.view(np.uint8).reshape(*part.shape, 8).transpose(0, 2, 1))
        rows.append((s, part.shape[1], pa.compress(planes, "zstd", asbytes=True)))
    return pd.DataFrame(rows, columns=["shard", "size", "packed"])


def _unpack(rows: pd.DataFrame, width: int) -> np.ndarray:
    parts = []
    for size, packed in zip(rows["size"], rows["packed"]):
        planes = np.frombuffer(pa.decompress(packed, width * 8 * size, "zstd", asbytes=True), np.uint8)
        part = planes.reshape(width, 8, size).transpose(0, 2, 1).copy(order="C").view("<u8")[:, :, 0]
        part[0] = np.cumsum(part[0], dtype=np.uint64)
        parts.append(part)
    return np.concatenate(parts, axis=1)


def _discounts(n: np.ndarray) -> np.ndarray:
    """The discounts for counts 0, 1, 2 and 3 or more, from how many n-grams have counts 1 to 4."""
    plain = np.array([0.0, 0.5, 1.0, 1.5])
    if (n == 0).any():
        return plain
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], plain / 10, [0, 1, 2, 3])


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write a file whole or not at all, so that a repeated task leaves the same result."""
    part = f"{folder}/{name}.{os.getpid()}.part"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, f"{folder}/{name}.npy")


def _save_keys(folder: str, name: str, keys: np.ndarray) -> None:
    """Write sorted keys as the start of each bucket of equal first bits and the next 32 bits of each key.

    There are at most 64 keys to a bucket on average, so about one unknown key in 70 million or fewer is taken for a known one.
    """
    bits = max(8, (len(keys) // 64).bit_length())
    starts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    _save(folder, name, np.r_[np.uint32(bits), starts.astype("<u4"), (keys >> np.uint64(32 - bits)).astype("<u4")])


def _places(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of every key among the saved ones, -1 where it is missing."""
    bits = int(table[0])
    starts, rest = table[1 : (1 << bits) + 2], table[(1 << bits) + 2 :]
    if not len(rest):
        return np.full(len(keys), -1)
    bucket, wanted = (keys >> np.uint64(64 - bits)).astype(np.int64), (keys >> np.uint64(32 - bits)).astype(np.uint32)
    low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    high = end
    while (undecided := low < high).any():
        middle = (low + high) // 2
        less = undecided & (rest[np.minimum(middle, len(rest) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(undecided & ~less, middle, high)
    return np.where((low < end) & (rest[np.minimum(low, len(rest) - 1)] == wanted), low, -1)


def _count_words(documents: DataFrame, folder: str, shards: int) -> None:
    """Save every word's count and its rank in its shard, the most frequent first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tokens, _ in _held(batches):
            words, counts = np.unique(tokens, return_counts=True)
            yield _by_shard(shards, words, np.stack([words, counts.astype(np.uint64)]))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        shard, (words, counts) = rows["shard"].iloc[0], _unpack(rows, 2)
        words, _, totals = _sum_by(words, counts)
        ranks = np.empty(len(words), np.int64)
        ranks[np.argsort(-totals, kind="stable")] = np.arange(len(words))
        _save_keys(folder, f"words-{shard}", words)
        _save(folder, f"totals-{shard}", _in_32_bits(np.stack([totals, ranks], axis=1)))
        _save(folder, f"statistics-0-{shard}", np.array([totals.sum(), len(words)]))
        return rows.iloc[:0]

    documents.select("text").mapInPandas(count, PACKED).groupBy("shard").applyInPandas(merge, PACKED).collect()


def _in_32_bits(counts: np.ndarray) -> np.ndarray:
    """Counts as the model stores them; raises when one doesn't fit instead of storing another number."""
    if counts.size and counts.max() >= 1 << 32:
        raise OverflowError("a count exceeds the model's 32 bits")
    return counts.astype("<u4")


def _statistics(folder: str, level: int, shards: int, width: int) -> np.ndarray:
    paths = [f"{folder}/statistics-{level}-{s}.npy" for s in range(shards)]
    return np.sum([np.zeros(width, np.int64), *[np.load(p) for p in paths if os.path.exists(p)]], axis=0)


def train_language_model(documents: DataFrame, folder: str, order: int = 3) -> dict:
    """Count the n-grams of up to `order` words in all of `documents`.

    The model's arrays are written to `folder`, which every worker must have mounted.
    """
    if order < 1:
        raise ValueError("the order must be 1 or more")
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    _count_words(documents, folder, shards)

    def packed(words: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        _, first, totals = _sum_by(gram_keys(words), counts)
        words = words[:, first]
        return _by_shard(shards, _shard_keys(words), np.vstack([words, totals.astype(np.uint64)]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tokens, sizes in _held(batches):
            _, numbers = _look_up_words(folder, shards, tokens)
            yield packed(_grams(numbers, sizes, order), np.ones(len(tokens), np.int64))

    def merge(level: int):
        def merge_level(rows: pd.DataFrame) -> pd.DataFrame:
            shard, columns = rows["shard"].iloc[0], _unpack(rows, level + 1)
            keys, first, counts = _sum_by(gram_keys(columns[:-1]), columns[-1])
            words = columns[:-1, first]
            whole = words[0] != NOTHING  # the others are shorter n-grams on their way down
            kept, n = keys[whole], counts[whole]
            _save_keys(folder, f"once-{level}-{shard}", kept[n == 1])
            _save_keys(folder, f"more-{level}-{shard}", kept[n > 1])
            _save(folder, f"counts-{level}-{shard}", _in_32_bits(n[n > 1]))
            _save(folder, f"statistics-{level}-{shard}", np.array([*[(n == k).sum() for k in (1, 2, 3, 4)], len(n), n.sum()]))
            if level == 1:
                return rows.iloc[:0]
            contexts, _, *sums = _sum_by(gram_keys(words[:-1, whole]), n, n == 1, n == 2, n > 2)
            # A context that is known as an n-gram but not listed here was seen once; the start mark is no n-gram.
            listed = (sums[0] > 1) | (contexts == gram_keys(np.array([[BEGIN]])))
            _save_keys(folder, f"contexts-{level}-{shard}", contexts[listed])
            _save(folder, f"followers-{level}-{shard}", _in_32_bits(np.stack(sums, axis=1)[listed]))
            return packed(words[1:], np.where(whole, 1, counts))

        return merge_level

    grams = documents.select("text").mapInPandas(count, PACKED)
    for level in range(order, 0, -1):
        grams = grams.groupBy("shard").applyInPandas(merge(level), PACKED)
    grams.collect()  # no rows: the last level only writes its arrays
    tokens, distinct = _statistics(folder, 0, shards, 2)
    found = [_statistics(folder, level, shards, 6) for level in range(1, order + 1)]
    discounts = [_discounts(f[:4]) for f in found]
    one, two, _, _, size, kinds = found[0]
    return {
        "folder": folder, "shards": shards, "order": order, "tokens": int(tokens), "distinct": int(distinct),
        "kinds": max(1, int(kinds)), "discounts": discounts,
        # With no training text all weight falls to the uniform part.
        "left_over": float((discounts[0][1:] * [one, two, size - one - two]).sum() / kinds) if kinds else 1.0,
    }


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], pd.DataFrame]]:
    """The texts as bytes, about BYTES_AT_ONCE at a time, with their rows."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        block = np.cumsum([len(t) for t in texts]) // BYTES_AT_ONCE
        for b in np.unique(block):
            chosen = np.flatnonzero(block == b)
            yield [texts[i] for i in chosen], batch.iloc[chosen]


def _held(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens and tokens per text of whole texts, about TOKENS_AT_ONCE at a time."""
    held, size = [], 0
    for texts, _ in _blocks(batches):
        held.append(token_hashes(texts))
        size += len(held[-1][0])
        if size >= TOKENS_AT_ONCE:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held, size = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


@lru_cache(maxsize=100_000)
def _mapped(path: str) -> np.ndarray | None:
    return np.asarray(np.load(path, mmap_mode="r")) if os.path.exists(path) else None


def _find(folder: str, files: list[tuple[str, str | None]], shards: int, shard_key: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """The values stored for each key, 0 where there are none.

    `files` names the keys and values to search in turn; without values, each known key has 1.
    """
    shard = shard_key % np.uint64(shards)
    # By shard and then roughly by key, so that neighbours read neighbouring parts of the files.
    order = np.argsort((shard << np.uint64(40)) | (keys >> np.uint64(24)))
    ordered, found = keys[order], np.zeros((len(keys), width), np.int64)
    cuts = np.r_[0, np.cumsum(np.bincount(shard.astype(np.int64), minlength=shards))]
    for s in np.flatnonzero(np.diff(cuts)):
        at, wanted = order[cuts[s] : cuts[s + 1]], ordered[cuts[s] : cuts[s + 1]]
        for keys_file, values_file in files:
            stored = _mapped(f"{folder}/{keys_file}-{s}.npy")
            if stored is None:
                continue
            place = _places(stored, wanted)
            hit = place >= 0
            if hit.any():
                found[at[hit]] = _mapped(f"{folder}/{values_file}-{s}.npy")[place[hit]].reshape(-1, width) if values_file else 1
            at, wanted = at[~hit], wanted[~hit]
    return found


def _look_up_words(folder: str, shards: int, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each token was counted, and its number."""
    words, where = np.unique(tokens, return_inverse=True)
    totals, ranks = _find(folder, [("words", "totals")], shards, words, words, 2).T
    numbers = ranks.astype(np.uint64) * np.uint64(shards) + words % np.uint64(shards) + FIRST
    return totals[where], np.where(totals > 0, numbers, UNKNOWN)[where]


def _gram_counts(model: dict, words: np.ndarray) -> np.ndarray:
    level = len(words)
    files = [(f"more-{level}", f"counts-{level}"), (f"once-{level}", None)]
    return _find(model["folder"], files, model["shards"], _shard_keys(words), gram_keys(words), 1)[:, 0]


def _chances(model: dict, grams: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The probability of the last word of each n-gram after the others; texts start at `firsts`."""
    discounts = model["discounts"]
    count = _gram_counts(model, grams[-1:])
    chance = np.maximum(0, count - discounts[0][np.minimum(count, 3)]) / model["kinds"] + model["left_over"] / (model["distinct"] + 1)
    for level in range(2, model["order"] + 1):
        words, discount = grams[-level:], discounts[level - 1]
        context = gram_keys(words[:-1])
        files = [(f"contexts-{level}", f"followers-{level}")]
        followers = _find(model["folder"], files, model["shards"], context, context, 4)
        # The context is the shorter n-gram that ends in the token before; known but not listed means seen once.
        known = np.r_[False, count[:-1] > 0]
        known[firsts] = False
        followers[known & (followers[:, 0] == 0)] = [1, 1, 0, 0]
        seen, one, two, more = followers.T
        count = _gram_counts(model, words)
        left = np.where(seen > 0, (discount[1] * one + discount[2] * two + discount[3] * more) / np.maximum(1, seen), 1.0)
        chance = np.maximum(0, count - discount[np.minimum(count, 3)]) / np.maximum(1, seen) + left * chance
    return chance


def _score_block(model: dict, texts: list[bytes]) -> dict[str, np.ndarray]:
    tokens, sizes = token_hashes(texts)
    total, numbers = _look_up_words(model["folder"], model["shards"], tokens)
    firsts = np.cumsum(sizes) - sizes
    chance = _chances(model, _grams(numbers, sizes, model["order"]), firsts)
    base = np.log10((total + 0.1) / (model["tokens"] + 0.1 * (model["distinct"] + 1)))
    add = lambda x: np.add.reduceat(x, firsts)
    return {"n_tokens": sizes, "n_known": add((total > 0).astype(np.int64)), "base_score": add(base), "score": add(np.log10(chance))}


def score_documents(documents: DataFrame, model: dict) -> DataFrame:
    """`doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and `perplexity` of every text.

    Tokens are lower-cased words and one end per text, so a null or empty text has one token.
    `score` is the model's log10 probability of the text; `base_score` is that of smoothed word
    counts alone. Repeated rows are scored each; only `doc_id` and `text` are read.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts, rows in _blocks(batches):
            found = _score_block(model, texts)
            perplexity = 10 ** np.minimum(300, -found["score"] / found["n_tokens"])
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), **found, "train_tokens": model["tokens"], "perplexity": perplexity})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, train_tokens long, perplexity double"
    return documents.select("doc_id", "text").mapInPandas(score, schema)


def model_folder(spark) -> str:
    """A new folder for a model under the shared folder, as a path that workers can map files from."""
    address = urlparse(new_work_dir(spark, "language_model"))
    if address.scheme not in ("", "file"):
        raise ValueError("the model needs a shared folder that every worker has mounted; pass its path instead")
    os.makedirs(address.path)
    return address.path
