"""Packing of tokenized documents into training sequences of several context sizes.

A document goes to the smallest context tier that holds it; longer ones first give off full
windows. Each tier is packed from its longest documents down, gaps in a window are filled from
shorter documents, and what is left of a gap takes the front of one more. Finished windows of a tier
form step groups with equal token counts. Every partition packs its own documents as they stream
through, so nothing is shuffled.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 16
# Tokens packed at a time and distinct words remembered; both only bound memory.
TOKENS_AT_ONCE = 1 << 21
MAX_KNOWN = 1_000_000

PIECE_SCHEMA = (
    "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_group long"
)


class WordEncoder:
    """Encodes texts by encoding each distinct word once.

    This is exact for tokenizers that drop white space, since no token then reaches across it.
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [t.split() for t in texts]
        new = list({w for words in split for w in words if w not in self.known})
        if len(self.known) + len(new) > MAX_KNOWN:
            # Words met early are mostly the frequent ones; the later half makes room.
            self.known = dict(islice(self.known.items(), MAX_KNOWN // 2))
            new = list({w for words in split for w in words if w not in self.known})
        for at in range(0, len(new), 2_000):
            part = new[at : at + 2_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, struct.pack(f"<{len(e)}I", *e.ids)) for w, e in zip(part, encoded))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@cache
def worker_encoder(tokenizer_path: str) -> WordEncoder:
    """This worker's encoder, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core, so more threads only compete
    return WordEncoder(tokenizer_path)


class Packer:
    """Packs pieces (length, number, start) of numbered documents; lengths are in tokens."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.waiting: list[tuple[int, int, int]] = []  # sorted by length

    def add(self, number: int, tokens: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Take a document in; give off the windows that it fills on its own."""
        longest, start = self.tiers[-1], 0
        while tokens - start >= longest:
            yield longest, [(longest, number, start)]
            start += longest
        if tokens > start:
            insort(self.waiting, (tokens - start, number, start))

    def _fill(self, gap: int) -> list[tuple[int, int, int]]:
        """Pieces for `gap` tokens: the longest that fit, then the front of the shortest that doesn't."""
        window = []
        while gap and self.waiting:
            at = bisect_right(self.waiting, gap, key=lambda piece: piece[0])
            if at:
                window.append(self.waiting.pop(at - 1))
            else:
                length, number, start = self.waiting.pop(0)
                window.append((gap, number, start))
                insort(self.waiting, (length - gap, number, start + gap))
            gap -= window[-1][0]
        return window

    def pack(self, last: bool) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Full windows, as (context size, pieces). With `last`, also one that may stay partly empty."""
        total = sum(length for length, _, _ in self.waiting)
        while self.waiting:
            longest = self.waiting[-1][0]
            tier = self.tiers[bisect_left(self.tiers, longest)]
            if total < tier:  # too little left for this tier: fill the largest one that it can fill
                smaller = [t for t in self.tiers if t <= total]
                if not smaller and not last:
                    return
                tier = smaller[-1] if smaller else self.tiers[-1]
            window = self._fill(tier)
            total -= sum(length for length, _, _ in window)
            yield tier, window


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies in a sequence.

    Each document is its ids by the tokenizer plus `end_id`; a null or empty text has `end_id` alone.
    Every id lies in exactly one piece. `sequence_id` names a sequence of `context` tokens, `offset`
    is the piece's place in it, and `step_group` gathers sequences of one context size with equal
    token totals. Only the last sequence of a partition can need padding. `ids_crc32` is the checksum
    of the piece's ids. Rows that repeat a doc_id are packed each; other columns are not read.
    """
    tiers = tuple(sorted(tiers))
    ending = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = worker_encoder(tokenizer_path), Packer(tiers)
        first = TaskContext.get().partitionId() << 40
        ids: dict[int, tuple[object, bytes]] = {}
        counts, number, sequence, held = dict.fromkeys(tiers, 0), 0, first, 0

        def rows(windows) -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for context, pieces in windows:
                group = first + (counts[context] * context // STEP_TOKENS) * len(tiers) + tiers.index(context)
                counts[context] += 1
                offset = 0
                for length, doc, start in pieces:
                    key, encoded = ids[doc]
                    crc = zlib.crc32(memoryview(encoded)[4 * start : 4 * (start + length)])
                    out.append((key, start, length, crc, len(encoded) // 4, sequence, offset, context, group))
                    offset += length
                sequence += 1
            columns = list(zip(*out)) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        schema = None
        for batch in batches:
            if schema is None:
                names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
                types = [batch.schema.field(0).type, *[pa.int64()] * 6, pa.int32(), pa.int64()]
                schema = pa.schema(list(zip(names, types)))
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pc.fill_null(part.column(1), "").cast(pa.binary()).to_pylist()
                windows = []
                for key, encoded in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids[number] = (key, encoded + ending)
                    windows += packer.add(number, len(encoded) // 4 + 1)
                    held += len(encoded) // 4 + 1
                    number += 1
                if held >= TOKENS_AT_ONCE:
                    windows += packer.pack(last=False)
                    yield rows(windows)
                    ids = {doc: ids[doc] for _, doc, _ in packer.waiting}
                    held = 0
                elif windows:
                    yield rows(windows)
        if schema is not None:
            yield rows(packer.pack(last=True))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA.replace("{id}", id_type))
