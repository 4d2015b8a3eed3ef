"""Removal of long passages that repeat earlier text, byte for byte.

Two equal passages of `length` bytes hold the same smallest `GRAM`-byte hash, so windows are grouped
by that hash and only groups with different surroundings need their text compared. There, a
Burrows-Wheeler transform of the gathered text is extended backwards, breadth first: common
prefixes come out by increasing length, and the search stops at `length`. Windows that are not told
apart by then are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_cohorts.llm.hashing import BYTE_VALUES, mix, substring_hashes
from spark_cohorts.llm.staging import free_name, stage_large, whole_groups

GRAM = 32
# Bytes of text whose stretches are gathered at a time, bytes cut at a time, which take about 60 times their size, and
# stretches compared at a time; all only bound memory.
BYTES_AT_ONCE, BYTES_CUT_AT_ONCE, STRETCHES_AT_ONCE = 1 << 21, 1 << 18, 5000
# A group with more stretches is compared in parts, and what stays in each part once more by digest.
MAX_GROUP = 20000


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each `width` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = choose(values[:-step], values[step:])
        covered += step
    return values


def _occurrences(grams: np.ndarray, least: np.ndarray, width: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """How often least[start[i]] is found in grams[start[i]:stop[i]].

    Only grams that are the least of some window can count. They are few, so they are sorted by value
    and place and looked up there.
    """
    margin = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(_sliding(np.maximum, np.r_[margin, least, margin], width) == grams)
    values, rank = np.unique(grams[places], return_inverse=True)
    size = len(grams) + 1
    keys = np.sort(rank * size + places)
    base = np.searchsorted(values, least[start]) * size
    return np.searchsorted(keys, base + stop) - np.searchsorted(keys, base + start)


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Cut all windows of `length` bytes into stretches whose windows share their smallest gram hash.

    Returns for each stretch: that hash, a hash of all its bytes, the text's number, the first
    window's start, the number of windows, and whether the gram occurs again in the stretch, as it
    must where a window repeats within it.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3, np.empty(0, bool))
    grams, width = BYTE_VALUES[0][data], 1
    while width < GRAM:
        grams = grams[:-width] * BYTE_VALUES[1][width] + grams[width:]
        width *= 2
    grams = mix(grams)
    wanted = length - GRAM + 1
    least = _sliding(np.minimum, grams, wanted)
    ends, firsts = np.cumsum(sizes), np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    valid = np.arange(len(least)) + length <= ends[owner]
    change = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~valid[:-1]]
    run = np.flatnonzero(change & valid)
    stop = np.minimum(np.r_[np.flatnonzero(change), len(least)][np.searchsorted(np.flatnonzero(change), run) + 1], ends[owner[run]] - length + 1)
    # At most `wanted` windows hold one gram. Longer runs repeat it, and are cut to bound the text of a stretch;
    # shorter ones stay whole, as their parts would be compared with each other.
    pieces = -(-(stop - run) // wanted)
    start = np.repeat(run, pieces) + wanted * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    count = np.minimum(wanted, np.repeat(stop, pieces) - start)
    content = substring_hashes(data, start, start + count + length - 1)
    number = owner[start]
    seen = _occurrences(grams, least, wanted, start, start + count + wanted - 1)
    return least[start], content, number, start - firsts[number], count, seen > 1


def _ranges(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about `most` bytes each; a longer text can't be divided."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=-1))
    return zip(edges.tolist(), [*edges[1:].tolist(), len(sizes)])


def gathered_stretches(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """The stretches of many texts, as `stretches` gives them, cut from a few texts at a time."""
    found = []
    for first, stop in _ranges(pc.binary_length(texts).to_numpy(), BYTES_CUT_AT_ONCE):
        least, content, number, *others = stretches(texts[first:stop].cast(pa.binary()).to_pylist(), length)
        found.append((least, content, number + first, *others))
    return tuple(map(np.concatenate, zip(*found)))


def _suffix_order(data: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by sorting prefixes of doubling length."""
    size = len(data)
    padded = np.r_[data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)]  # 0 stands for the end
    key = np.zeros(size, np.uint64)
    for i in range(7):
        key = (key << np.uint64(9)) | padded[i : i + size]
    width = 7
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        if rank[order[-1]] == size:
            return order
        key = rank * np.uint64(size + 1)
        key[: max(0, size - width)] += rank[width:]
        width *= 2


def equal_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of `data` in order, and whether each differs from the one before within `length` bytes.

    Works level by level: where two neighbours first differ after n bytes, their extensions by the
    same preceding byte first differ after n + 1.
    """
    order = _suffix_order(data)
    size = len(order)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    transform = data[order - 1].astype(np.int16)
    transform[place[0]] = 256  # nothing stands before the whole text
    extended = place[order - 1]
    by_byte = np.argsort(transform, kind="stable")
    earlier = np.full(size, -1)
    same = transform[by_byte[1:]] == transform[by_byte[:-1]]
    earlier[by_byte[1:][same]] = by_byte[:-1][same]
    first = data[order]
    differs = np.r_[True, first[1:] != first[:-1]]
    fresh = np.flatnonzero(differs)
    for _ in range(1, length):
        if not len(fresh):
            break
        bounds = np.r_[np.flatnonzero(differs), size]
        sizes = bounds[np.searchsorted(bounds, fresh) + 1] - fresh
        inside = np.arange(sizes.sum()) + np.repeat(fresh - (np.cumsum(sizes) - sizes), sizes)
        reached = extended[inside[earlier[inside] < np.repeat(fresh, sizes)]]
        fresh = np.unique(reached[~differs[reached]])
        differs[fresh] = True
    return order, differs


def _alike(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """`rows` cut down to runs of windows whose hash occurs twice; no others can be equal.

    Windows of divided groups stay, as their partner may be in another part.
    """
    contents, windows = rows["content"].tolist(), rows["windows"].to_numpy()
    sizes = np.array([len(c) for c in contents])
    owner = np.repeat(np.arange(len(rows)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(sizes) - sizes)[owner] + offset
    hashes = substring_hashes(np.frombuffer(b"".join(contents), np.uint8), at, at + length)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    stays = rows["divided"].to_numpy(bool)[owner]
    stays[order[same]] = stays[order[same + 1]] = True
    edge = np.r_[True, owner[1:] != owner[:-1], True]
    begin = np.flatnonzero(stays & (edge[:-1] | ~np.r_[False, stays[:-1]]))
    count = np.flatnonzero(stays & (edge[1:] | ~np.r_[stays[1:], False])) + 1 - begin
    first = offset[begin]
    cut = [contents[i][a:b] for i, a, b in zip(owner[begin], first, first + count + length - 1, strict=True)]
    kept = rows.iloc[owner[begin]].reset_index(drop=True)
    return kept.assign(content=cut, start=kept["start"] + first, windows=count)


def _merge_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches that follow each other in a text, as one."""
    rows = rows.sort_values(["doc_id", "start"])
    doc, start, stop = rows["doc_id"].to_numpy(), rows["start"].to_numpy(), (rows["start"] + rows["windows"]).to_numpy()
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != stop[:-1])][: len(rows)])
    last = np.r_[first[1:], len(rows)][: len(first)] - 1
    return rows.iloc[first].assign(windows=stop[last] - start[first])


def _compare(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of windows that repeat earlier ones among whole groups, and digests of windows that others may repeat."""
    parts = [c + b"\xff" + i.to_bytes(4, "big") for i, c in enumerate(rows["content"])]  # 0xFF never occurs in UTF-8
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    firsts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(len(data)) - firsts[owner]
    order, differs = equal_windows(data, length)
    group = np.cumsum(differs)
    is_window = (offset < rows["windows"].to_numpy()[owner])[order]
    at, group = order[is_window], group[is_window]
    doc, start = rows["doc_id"].to_numpy()[owner[at]], rows["start"].to_numpy()[owner[at]] + offset[at]
    ranked = np.lexsort((start, doc, group))
    at, group, doc, start = at[ranked], group[ranked], doc[ranked], start[ranked]
    leads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    lead = np.repeat(leads, np.diff(np.r_[leads, len(group)]))
    repeated = np.zeros(len(data) + 1, bool)
    repeated[at[(doc != doc[lead]) | (start != start[lead])]] = True
    run = np.flatnonzero(repeated[1:] & ~repeated[:-1]) + 1
    run = np.r_[0, run] if repeated[0] else run
    stop = np.flatnonzero(repeated[:-1] & ~repeated[1:]) + 1
    begin = rows["start"].to_numpy()[owner[run]] + offset[run]
    found = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner[run]], "start": begin, "stop": begin + (stop - run) - 1 + length, "digest": None})
    lead = leads[rows["divided"].to_numpy()[owner[at[leads]]]]
    if not len(lead):
        return found
    digests = [hashlib.blake2b(data[i : i + length].tobytes(), digest_size=16).digest() for i in at[lead]]
    return pd.concat([found, pd.DataFrame({"doc_id": doc[lead], "start": start[lead], "stop": start[lead] + length, "digest": digests})])


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """`doc_id`, `start` and `stop` of byte ranges that equal windows starting earlier cover; ranges may overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            for first, stop in _ranges(pc.binary_length(texts).to_numpy(), BYTES_AT_ONCE):
                least, content, number, start, windows, inner = gathered_stretches(texts[first:stop], length)
                doc = ids[first:stop][number]
                rank = np.lexsort((start, doc, content, least))
                rows = pd.DataFrame({"least": least.view(np.int64), "content": content.view(np.int64), "doc_id": doc, "start": start, "windows": windows, "inner": inner}).iloc[rank]
                # A stretch that this block already holds earlier is settled here and needs no partner.
                rows["settled"] = (np.diff(rows["least"], prepend=0) == 0) & (np.diff(rows["content"], prepend=0) == 0) & (np.arange(len(rows)) > 0)
                rows["settled"] &= (np.diff(rows["doc_id"], prepend=0) != 0) | (np.diff(rows["start"], prepend=0) != 0)
                rows = pd.concat([rows[~rows["settled"]], _merge_neighbours(rows[rows["settled"]])])
                yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pass over sorted stretches: later copies are repeats; those with unlike partners or repeats inside stay open."""
        held, held_open = None, False
        for batch in batches:
            known = batch[batch["settled"]].assign(open=False)
            rows = batch[~batch["settled"]]
            if not len(rows):
                yield known
                continue
            rows = rows if held is None else pd.concat([held, rows])
            least, content = rows["least"].to_numpy(), rows["content"].to_numpy()
            new_group = np.r_[True, least[1:] != least[:-1]]
            leads = np.flatnonzero(new_group | np.r_[True, content[1:] != content[:-1]])
            lead = np.repeat(leads, np.diff(np.r_[leads, len(rows)]))
            doc, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
            later = (doc != doc[lead]) | (start != start[lead])
            has_next = np.r_[~new_group[leads[1:]], False]
            is_open = has_next | np.r_[held_open, has_next[:-1]] | rows["inner"].to_numpy()[leads]
            out = rows.iloc[leads[:-1]][is_open[:-1]].assign(open=True)
            held, held_open = rows.iloc[leads[-1:]], bool(is_open[-1])
            yield pd.concat([known, rows[later].assign(open=False), out])
        if held is not None and held_open:
            yield held.assign(open=True)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = f"least long, content long, doc_id {id_type}, start long, windows long, inner boolean, settled boolean"
    texts = documents.where(f"doc_id is not null and octet_length(text) >= {length}").select("doc_id", "text")
    # Settled stretches need no partner, so they travel by their own key.
    key = F.when(F.col("settled"), F.xxhash64("doc_id", "start")).otherwise(F.col("least"))
    found = texts.mapInArrow(cut, columns).withColumn("least", key).repartition("least")
    found = found.sortWithinPartitions("least", "content", "doc_id", "start").mapInPandas(settle, columns + ", open boolean")
    found = found.select(F.when(F.col("open"), F.col("least")).alias("least"), "doc_id", "start", "windows", "open")
    found = stage_large(found, "repeated_stretches")
    alike = found.where("not open").select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))

    sizes = found.where("open").groupBy("least").agg(F.count("*").alias("n")).where(f"n > {MAX_GROUP}")
    unsure = found.where("open").join(sizes, "least", "left").select(
        "doc_id",
        F.struct(
            F.xxhash64("least", F.pmod(F.xxhash64("doc_id", "start"), F.ceil(F.coalesce("n", F.lit(1)) / MAX_GROUP))).alias("part"),
            "start", "windows", F.col("n").isNotNull().alias("divided"),
        ).alias("s"),
    )

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["part", "doc_id", "start", "windows", "divided", "content"]
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"]):
                data = text.encode()
                rows += [(s["part"], doc_id, s["start"], s["windows"], s["divided"], data[s["start"] : s["start"] + s["windows"] + length - 1]) for s in wanted]
                if len(rows) >= STRETCHES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "part", STRETCHES_AT_ONCE):
            rows = _alike(rows, length)
            if len(rows):
                yield _compare(rows, length)

    wanted = unsure.groupBy("doc_id").agg(F.collect_list("s").alias("wanted"))
    compared = texts.join(wanted, "doc_id").mapInPandas(
        take, f"part long, doc_id {id_type}, start long, windows long, divided boolean, content binary"
    )
    compared = stage_large(
        compared.repartition("part").sortWithinPartitions("part").mapInPandas(compare, f"doc_id {id_type}, start long, stop long, digest binary"),
        "repeated_windows",
    )
    first = compared.where("digest is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    across = compared.join(first, "digest").where(F.struct("doc_id", "start") != F.col("first"))
    spans = ["doc_id", "start", "stop"]
    return alike.unionByName(compared.where("digest is null").select(spans)).unionByName(across.select(spans))


def _left_over(text: str | None, ranges: Iterable[dict] | None) -> tuple[bytes, int, int, int]:
    """The bytes of `text` outside all ranges, its size, the number of bytes removed, and that of the runs they form."""
    data, kept, at, count = (text or "").encode(), [], 0, 0
    for start, stop in sorted((r["start"], r["stop"]) for r in (ranges if ranges is not None else [])):
        if start > at or not count:
            kept.append(data[at:start])
            count += 1
        at = max(at, stop)
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data), len(data) - len(left), count


def _with_left_over(documents: DataFrame, length: int, name: str, left_over: Callable[..., Column]) -> DataFrame:
    """`documents` and a column `left_over(text, spans)`, made from each text and its repeated spans."""
    spans = repeated_spans(documents, length)
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    every = [F.col(f"d.`{c}`") for c in documents.columns]
    joined = documents.alias("d").join(spans.alias("s"), F.col("d.doc_id") == F.col("s.doc_id"), "left")
    return joined.select(*every, left_over("d.text", "s.spans").alias(name))


def remove_repeated_passages(documents: DataFrame, length: int = 100) -> DataFrame:
    """`doc_id` with `kept` (the bytes left), `n_bytes`, `n_removed` and `n_spans` for every document.

    Every byte goes that lies in a `length`-byte string which also starts earlier: in a document
    with a smaller doc_id, or earlier in the same one. Strings are judged on the input. A null text
    counts as empty. Rows that repeat a doc_id must repeat its text; they count as one document and
    are all returned alike. Rows with a null doc_id are left whole and match nothing.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_left_over, texts, spans), columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return _with_left_over(documents.select("doc_id", "text"), length, "left_over", remove).select("doc_id", "left_over.*")


def drop_repeated_passages(documents: DataFrame, length: int = 100) -> DataFrame:
    """`documents` with repeated passages cut from `text`; characters that a cut would split go as well.

    A column `n_chars`, if there is one, follows the text. No row is dropped, and other columns stay as they are.
    """

    @F.pandas_udf("string")
    def whole_characters(texts: pd.Series, spans: pd.Series) -> pd.Series:
        left = [None if text is None else _left_over(text, ranges)[0].decode("utf-8", "ignore") for text, ranges in zip(texts, spans)]
        return pd.Series(left, dtype=object)

    name = free_name(documents, "left_over")
    shortened = _with_left_over(documents, length, name, whole_characters).withColumn("text", F.col(name))
    if "n_chars" in documents.columns:
        shortened = shortened.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return shortened.select([F.col(f"`{c}`") for c in documents.columns])
