"""Byte-level BPE through a minimal acyclic transducer of frequent words.

The frequent words are those that the tokenizer's vocabulary holds whole. They are compiled into an
automaton that shares prefixes and suffixes and gives each word's id as the sum of outputs along its
path. Workers map the compiled file into memory. Words outside it go through the exact merges.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.session import new_work_dir

# The published split pattern of this family of tokenizers.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank before a visible character always starts a new pretoken, so texts can be cut there.
CUT = re.compile(r" (?=[!-~\w])")
SHORT_WORD = 64
# Distinct chunks and words remembered; this only bounds memory.
MAX_KNOWN = 600_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, mapped to the byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes, merge ranks and special tokens from a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = byte_characters()
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: as_bytes(t) for t, i in ids.items() if t not in self.special}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.bytes = [0] * 256
        for character, byte in to_byte.items():
            self.bytes[byte] = ids[character]
        # The same merges as sorted arrays, to look up many pairs at once.
        ordered = sorted((a << 32 | b, rank, merged) for (a, b), (rank, merged) in self.merges.items())
        self.pairs, self.ranks, _ = np.array([*ordered, (1 << 62, len(pairs), 0)], np.int64).T.copy()
        self.merged = np.zeros(len(pairs) + 1, np.int64)
        self.merged[self.ranks] = [merged for *_, merged in ordered] + [0]

    def merge(self, word: bytes) -> list[int]:
        """The word's ids: the best-ranked neighbours merge first, from the left."""
        ids = [self.bytes[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            _, merged, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has merged otherwise
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (found := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(queue, (*found, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; pairs that never merge, and places past a word's end (-1), rank last."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (right >= 0), self.ranks[at], len(self.merged) - 1)

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """`merge` for many words. Short ones of similar length take each step together."""
        result: list[list[int]] = [[] for _ in words]
        lengths = np.array([len(w) for w in words], np.int64)
        for i in np.flatnonzero(lengths > SHORT_WORD).tolist():
            result[i] = self.merge(words[i])
        for low, width in zip((0, 8, 12, 16, 24, 32), (8, 12, 16, 24, 32, SHORT_WORD)):
            place = np.flatnonzero((lengths > low) & (lengths <= width))
            letters = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in place.tolist()), np.uint8).reshape(-1, width)
            ids = np.where(np.arange(width) < lengths[place, None], np.array(self.bytes)[letters], -1)
            ids = np.c_[ids, np.full(len(ids), -1)]
            ranks = self._rank(ids[:, :-1], ids[:, 1:])
            while len(place):
                row, best = np.arange(len(place)), ranks.argmin(axis=1)
                rank = ranks[row, best]
                done = rank == len(self.merged) - 1
                if done.any():
                    for i, found in zip(place[done].tolist(), ids[done].tolist()):
                        result[i] = found[: found.index(-1)]
                    place, ids, ranks, best, rank = place[~done], ids[~done], ranks[~done], best[~done], rank[~done]
                    row = np.arange(len(place))
                # The right one of the two goes, and all after it move up.
                behind = np.arange(width) > best[:, None]
                ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
                ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
                ids[row, best] = self.merged[rank]
                ranks[row, best] = self._rank(ids[row, best], ids[row, best + 1])
                inner = np.flatnonzero(best)
                ranks[inner, best[inner] - 1] = self._rank(ids[inner, best[inner] - 1], ids[inner, best[inner]])
        return result


def compile_lexicon(words: dict[bytes, int]) -> np.ndarray:
    """A minimal acyclic transducer from words to ids, as rows (state * 256 + byte, next state, output).

    States with equal futures are one state. An output counts the words passed over, so the outputs
    of a path add up to the word's place in sorted order. The rows are sorted by their first field.
    The first row holds (number of rows, start state, number of words); after the rows follow the
    ids in word order and then the final states, each in the first field.
    """
    ordered = sorted(words)
    register: dict[tuple, int] = {}
    sizes: list[int] = []
    edges: list[tuple[int, int, int]] = []

    def settle(final: bool, children: list[tuple[int, int]]) -> int:
        key = (final, *children)
        if key not in register:
            state = register[key] = len(sizes)
            passed = int(final)
            for byte, child in children:
                edges.append((state * 256 + byte, child, passed))
                passed += sizes[child]
            sizes.append(passed)
        return register[key]

    # The open path of the latest word: for each prefix, whether it is a word, and its settled children.
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    previous = b""
    for word in [*ordered, b""]:
        common = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        for depth in range(len(previous), common, -1):
            state = settle(*path.pop())
            path[-1][1].append((previous[depth - 1], state))
        path += [(False, []) for _ in range(len(path) - 1, len(word))]
        if word:
            path[-1] = (True, path[-1][1])
        previous = word
    start = settle(*path[0])
    finals = [(state, 0, 0) for key, state in register.items() if key[0]]
    rows = [(len(edges), start, len(ordered)), *sorted(edges), *[(words[w], 0, 0) for w in ordered], *sorted(finals)]
    return np.array(rows, dtype="<u4")


class Lexicon:
    """A compiled transducer in a memory-mapped file."""

    def __init__(self, path: str):
        table = np.memmap(path, dtype="<u4", mode="r").reshape(-1, 3)
        edges, self.start, words = map(int, table[0])
        self.keys, self.next, self.output = table[1 : edges + 1].T
        self.keys = np.ascontiguousarray(self.keys)  # searched most; the rest stays in the mapped file
        self.ids = table[edges + 1 : edges + 1 + words, 0]
        self.final = table[edges + 1 + words :, 0]

    def find(self, words: list[bytes]) -> list[int]:
        """The id of each word, -1 for those the lexicon lacks. All words take each step together."""
        lengths = np.array([len(w) for w in words])
        letters, firsts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        state, place = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        live = np.flatnonzero(lengths)
        alive, depth = np.zeros(len(words), bool), 0
        while len(live):
            key = (state[live] * 256 + letters[firsts[live] + depth]).astype(np.uint32)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            live, at = live[found], at[found]
            state[live], place[live] = self.next[at], place[live] + self.output[at]
            depth += 1
            alive[live[lengths[live] == depth]] = True
            live = live[lengths[live] > depth]
        ended = np.flatnonzero(alive)
        alive[ended] = np.isin(state[ended], self.final)
        result = np.full(len(words), -1)
        result[alive] = self.ids[place[alive]]
        return result.tolist()


class Encoder:
    """Encodes whole texts; every distinct chunk between cuts is worked out once."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def _learn(self, chunks: list[str]) -> None:
        split = [PRETOKEN.findall(c) for c in chunks]
        new = list({w for part in split for w in part if w not in self.words})
        if len(self.words) + len(new) > MAX_KNOWN:
            self.words.clear()
            new = list({w for part in split for w in part})
        encoded = [w.encode() for w in new]
        found = self.lexicon.find(encoded)
        merged = iter(self.vocabulary.merge_all([w for w, i in zip(encoded, found) if i < 0]))
        for word, i in zip(new, found):
            ids = [i] if i >= 0 else next(merged)
            self.words[word] = struct.pack(f"<{len(ids)}I", *ids)
        self.known.update((c, b"".join([self.words[w] for w in part])) for c, part in zip(chunks, split))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; special tokens in a text become their ids."""
        cut: list[list[str]] = []
        for text in texts:
            chunks: list[str] = []
            for part in self.special.split(text) if self.special else [text]:
                if part in self.vocabulary.special:
                    chunks.append(part)
                elif part:
                    first, *rest = CUT.split(part)
                    chunks += [first, *[" " + c for c in rest]]
            cut.append(chunks)
        wanted = {c for chunks in cut for c in chunks}
        if len(self.known) + len(wanted) > MAX_KNOWN:
            self.known.clear()
        if not self.known:
            self.known.update((t, np.array([i], "<u4").tobytes()) for t, i in self.vocabulary.special.items())
        self._learn([c for c in wanted if c not in self.known])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "<u4") for chunks in cut]


@lru_cache(maxsize=1)
def _worker_encoder(definition: str, lexicon_path: str) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    return Encoder(Vocabulary(definition), Lexicon(lexicon_path))


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """`doc_id`, `ids` (the text's token ids) and `decoded` (the text that the ids give back) per row.

    A null text counts as empty and has no ids. Texts are encoded whole, without truncation or
    padding. Repeated rows are encoded each, and only `doc_id` and `text` are read.
    """
    return _encode(documents, tokenizer_path, "doc_id {id}, ids array<int>, decoded string", lambda ids, text: (ids, text))


def digest_encodings(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Like `encode_documents`, with the count and SHA-256 digests in place of the ids and the text."""

    def digests(ids: np.ndarray, text: str) -> tuple:
        listed = ",".join(map(str, ids.tolist()))
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _encode(documents, tokenizer_path, "doc_id {id}, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _encode(documents: DataFrame, tokenizer_path: str, schema: str, row) -> DataFrame:
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = Vocabulary(definition)
    whole = {t: i for i, t in vocabulary.tokens.items() if t.decode("utf-8", "replace") not in vocabulary.special and vocabulary.merge(t) == [i]}
    name = f"lexicon-{uuid.uuid4().hex}"
    _publish(spark, name, compile_lexicon(whole).tobytes())
    columns = [c.split()[0] for c in schema.split(", ")]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _worker_encoder(definition, SparkFiles.get(name))
        words = encoder.vocabulary
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                encoded = encoder.encode([t or "" for t in part["text"]])
                decoded = (b"".join(map(words.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace") for ids in encoded)
                rows = [(key, *row(ids, text)) for key, ids, text in zip(part["doc_id"], encoded, decoded)]
                yield pd.DataFrame(rows, columns=columns)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(work, schema.replace("{id}", id_type))


def _publish(spark, name: str, content: bytes) -> None:
    """Write a small file to the shared folder and have Spark give every executor a local copy."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
