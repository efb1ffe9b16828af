"""Byte strings of texts that an earlier document already holds, found and removed.

A byte goes if some string of ``WIDTH`` bytes over it also starts in a document with a
smaller doc_id. All such strings count, at any offset, judged on the texts as given.

Each string of that width has an anchor, the smallest hash of the 16-byte grams in it, so
equal strings have equal anchors. Neighbouring strings mostly share theirs and travel as one
piece. Hashes of anchors and pieces are compared first, without texts. Equal pieces count
once: the earliest document's stands for all. Where different pieces share an anchor, they
meet with their bytes, and a run-length index of their Burrows-Wheeler transform tells, by
matching statistics, which of their strings are equal.

Pieces that a task meets in several documents leave it with the earliest one's anchor alone,
so common passages don't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.run_index import RunIndex
from clientlens.llm.tables import read
from clientlens.llm.words import hashed, mix

WIDTH = 50
GRAM = 16
#: Text bytes whose pieces share a group, and bytes of pieces in one index.
GROUP_BYTES = 8 << 20
INDEX_BYTES = 1 << 20

_BLOCK = 1 << 20
_MOST = 64  # strings in a piece
#: Keys of pieces are numbers below 0; their last bit says that an earlier document has the piece.
_SIGN = np.iinfo(np.int64).min


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on."""
    words = np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), 0, (1,))
    return mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))


def pieces(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """``text, start, strings, anchor, piece`` of the pieces of texts that lie in ``data`` between
    ``bounds``: the longest runs of strings with one anchor, cut at ``_MOST``. ``strings`` is
    their number and ``piece`` a 48-bit hash of their bytes."""
    sizes, grams = np.diff(bounds), WIDTH - GRAM + 1
    if len(data) < WIDTH:
        return {c: np.zeros(0, np.int64) for c in ("text", "start", "strings", "anchor", "piece")}
    low, size = _gram_hashes(data), 1
    while 2 * size <= grams:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    low = np.minimum(low[: len(low) - (grams - size)], low[grams - size :])
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(low)]
    first = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (text[1:] != text[:-1])]))
    end = np.minimum(np.append(first[1:], len(low)), bounds[text[first] + 1] - WIDTH + 1)
    first, end = first[end > first], end[end > first]
    parts = -(-(end - first) // _MOST)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + part * _MOST
    strings = np.minimum(_MOST, np.repeat(end, parts) - start)
    piece = (hashed(data, bounds).spans(start, start + strings + WIDTH - 1) >> np.uint64(16)).view(np.int64)
    return {"text": text[start], "start": start, "strings": strings, "anchor": low[start].view(np.int64), "piece": piece}


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column as one array, and where each begins and ends."""
    column = pc.fill_null(column, b"").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), bounds


def _blocks(bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """First text and bounds of groups of texts of about ``_BLOCK`` bytes. A longer text comes in
    blocks that overlap by all but one byte of a string."""
    at = 0
    while at < len(bounds) - 1:
        last = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _BLOCK, "right")) - 1)
        if last > at + 1 or bounds[last] - bounds[at] <= _BLOCK:
            yield at, bounds[at : last + 1]
        else:
            for start in range(int(bounds[at]), int(bounds[last]), _BLOCK):
                yield at, np.array([start, min(start + _BLOCK + WIDTH - 1, int(bounds[last]))])
        at = last


def _pieces_of(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Pieces of all texts, ``start`` counted in each text, with a ``key`` of anchor and piece."""
    parts = [{c: np.zeros(0, np.int64) for c in ("text", "start", "strings", "anchor", "piece")}]
    for first, block in _blocks(bounds):
        found = pieces(data[block[0] : block[-1]], block - block[0])
        found["text"] = found["text"] + first
        found["start"] = found["start"] + block[0] - bounds[found["text"]]
        parts.append(found)
    found = {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}
    return found | {"key": (found["anchor"] ^ found["piece"] << 16 | _SIGN) & ~1}


def _anchors(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """The different pieces of each document, packed into one row for each ``group`` of anchors:
    ``doc_id``, 32 bits of the ``anchor`` and the ``key``. If an earlier document of the batch has a
    piece, its key says so, and ``anchor`` is one of its own."""
    for batch in batches:
        found = _pieces_of(*_bytes_of(batch["data"]))
        doc_id = batch["doc_id"].to_numpy()[found["text"]]
        key, anchor = found["key"], found["anchor"].view(np.uint64)
        order = np.lexsort((doc_id, key))
        first = np.append(True, np.diff(key[order]) != 0)[: len(key)]
        new = first | np.append(True, np.diff(doc_id[order]) != 0)[: len(key)]
        later = order[new & ~first]
        anchor[later] = mix(key[later].astype(np.uint64) + doc_id[later].astype(np.uint64))
        key[later] |= 1
        group = anchor % np.uint64(groups)
        # In the order of the documents, ids that lie together compress well.
        rows = np.sort(order[new])
        rows = rows[np.argsort(group[rows], kind="stable")]
        starts = np.flatnonzero(np.append(True, np.diff(group[rows]) != 0)[: len(rows)])
        parts = [rows[a:b] for a, b in zip(starts, np.append(starts[1:], len(rows)))]
        short = (anchor >> np.uint64(32)).astype(np.uint32)
        columns = {name: pa.array([_packed(values[p]) for p in parts], pa.binary()) for name, values in (("doc_id", doc_id), ("anchor", short), ("key", key))}
        yield pa.RecordBatch.from_pydict({"group": group[rows[starts]].astype(np.int64), **columns})


def _packed(values: np.ndarray) -> bytes:
    """First bytes of all numbers, then all second ones and so on: equal bytes lie together."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(v.as_buffer(), np.uint8).reshape(size, -1).T.ravel().view(kind) for v in column])


def _repeated(group: pa.Table) -> pa.Table:
    """``doc_id, key`` of pieces that an earlier document has, which the key then says, and of
    different pieces that share an anchor over documents."""
    doc_id, anchor, key = (_unpacked(group[c], kind) for c, kind in (("doc_id", np.int64), ("anchor", np.uint32), ("key", np.int64)))
    same, alike = (np.unique(values, return_inverse=True)[1] for values in (key, anchor))
    is_copy = (key & 1 > 0) | (_extremes(same, doc_id)[0][same] < doc_id)
    (low, high), (one, other) = _extremes(alike, doc_id), _extremes(alike, key)
    named = is_copy | ((low != high) & (one != other))[alike]
    return pa.table({"doc_id": doc_id[named], "key": (key | is_copy)[named]})


def _extremes(group: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest doc_id of each group; groups are numbered from 0 without gaps."""
    groups = int(group.max(initial=-1)) + 1
    low, high = np.full(groups, np.iinfo(np.int64).max), np.full(groups, np.iinfo(np.int64).min)
    np.minimum.at(low, group, doc_id)
    np.maximum.at(high, group, doc_id)
    return low, high


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, mark, start, size, anchor, piece``: the pieces of each text that ``keys`` names, with
    their bytes. Those that an earlier document has come as joined ranges, without bytes."""
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch["keys"]))
        data, bounds = _bytes_of(batch["data"])
        found = _pieces_of(data, bounds)
        ids, marks, text, lists = batch["doc_id"].to_numpy(), batch["mark"].to_numpy(), found["text"], batch["keys"]
        keys, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        # Each text has its own keys, so they are told apart by text.
        own = lambda key, of: key.astype(np.uint64) ^ mix(of.astype(np.uint64) + np.uint64(1)) & ~np.uint64(1)
        named, keys = own(found["key"], text), own(keys, owner)
        copied, varied = np.flatnonzero(np.isin(named | np.uint64(1), keys)), np.flatnonzero(np.isin(named, keys))
        start, end, owner = found["start"][copied], found["start"][copied] + found["strings"][copied] + WIDTH - 1, text[copied]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > end[:-1]))[: len(copied)])
        last = np.append(first[1:], len(copied))[: len(first)] - 1
        yield _rows(ids, marks, owner[first], start[first], end[last] - start[first], mix(ids[owner[first]].astype(np.uint64) + start[first].astype(np.uint64)), None)
        for at in range(0, len(varied), _BLOCK // WIDTH):
            here = varied[at : at + _BLOCK // WIDTH]
            start, size = found["start"][here], found["strings"][here] + WIDTH - 1
            ends = np.cumsum(size)
            taken = data[np.repeat(bounds[text[here]] + start - (ends - size), size) + np.arange(ends[-1])]
            offsets = pa.py_buffer(np.append(0, ends).astype(np.int32).tobytes())
            piece = pa.Array.from_buffers(pa.binary(), len(size), [None, offsets, pa.py_buffer(taken.tobytes())])
            yield _rows(ids, marks, text[here], start, size, found["anchor"][here], piece)


def _rows(ids, marks, text, start, size, anchor, piece) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": ids[text], "mark": marks[text], "start": start.astype(np.int32), "size": size.astype(np.int32),
            "anchor": anchor.view(np.int64), "piece": pa.nulls(len(text), pa.binary()) if piece is None else piece,
        }
    )


def _compare(group: pa.Table) -> pa.Table:
    """``doc_id, mark, start, end`` of the parts of pieces that an earlier document has."""
    settled = group.filter(pc.is_null(group["piece"]))
    out = [(settled["doc_id"].to_numpy(), settled["mark"].to_numpy(), settled["start"].to_numpy(), settled["start"].to_numpy() + settled["size"].to_numpy())]
    live = group.filter(pc.is_valid(group["piece"])).sort_by("anchor")
    anchor, sizes = live["anchor"].to_numpy(), live["size"].to_numpy().astype(np.int64)
    at, total = 0, np.cumsum(sizes)
    while at < len(live):
        last = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + INDEX_BYTES, "right")))
        last = int(np.searchsorted(anchor, anchor[last - 1], "right"))
        out.append(_compare_some(live.slice(at, last - at)))
        at = last
    return pa.table(dict(zip(("doc_id", "mark", "start", "end"), map(np.concatenate, zip(*out)))))


def _compare_some(live: pa.Table) -> tuple[np.ndarray, ...]:
    coded = live["piece"].combine_chunks().dictionary_encode()
    same, doc_id = coded.indices.to_numpy(), live["doc_id"].to_numpy()
    data, bounds = _bytes_of(coded.dictionary)
    low, _ = _extremes(same, doc_id)
    # A string that two pieces share is in the index even without the last piece of each anchor.
    anchor = np.zeros(len(low), np.int64)
    anchor[same] = live["anchor"].to_numpy()
    order = np.lexsort((low, anchor))
    first, last = np.append(True, np.diff(anchor[order]) != 0), np.append(np.diff(anchor[order]) != 0, True)
    held = np.ones(len(low), bool)
    held[order[last & ~first]] = False
    sizes = np.diff(bounds)
    index = RunIndex(data[np.repeat(held, sizes)], np.append(0, np.cumsum(sizes[held])), WIDTH)
    string = index.match(data, bounds)
    known, owner = string >= 0, np.repeat(low, sizes)
    earliest = np.full(index.classes, np.iinfo(np.int64).max)
    np.minimum.at(earliest, string[known], owner[known])
    owner[known] = earliest[string[known]]
    # All strings of all occurrences: does an earlier document have them?
    strings = sizes[same] - WIDTH + 1
    begins = np.cumsum(strings) - strings
    row = np.repeat(np.arange(len(same)), strings)
    place = np.arange(len(row)) - begins[row]
    copied = owner[bounds[same][row] + place] < doc_id[row]
    edge = np.flatnonzero(copied & ((place == 0) | ~np.append(False, copied[:-1])))
    close = np.flatnonzero(copied & ((place == strings[row] - 1) | ~np.append(copied[1:], False)))
    start = live["start"].to_numpy()[row[edge]]
    return doc_id[row[edge]], live["mark"].to_numpy()[row[edge]], start + place[edge].astype(np.int32), start + place[close].astype(np.int32) + WIDTH


def _without(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """``spans``, the ranges of each text joined where they overlap, and ``kept``, its other bytes."""
    rows = []
    for text, a, b in zip(data, starts, ends):
        if text is None:
            rows.append((None, None))
            continue
        order = np.argsort(a, kind="stable")
        a, reach = a[order], np.maximum.accumulate(b[order])
        first = np.flatnonzero(np.append(True, a[1:] > reach[:-1]))
        low, high = a[first].tolist(), reach[np.append(first[1:], len(a)) - 1].tolist()
        kept = b"".join(text[x:y] for x, y in zip([0, *high], [*low, len(text)]))
        rows.append(([{"start": x, "end": y} for x, y in zip(low, high)], kept))
    return pd.DataFrame(rows, columns=["spans", "kept"])


def find(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, the byte ranges (end exclusive) of ``text`` to remove, and ``kept``,
    the UTF-8 bytes left.

    A null text has no bytes and a null ``kept``. Documents that share a doc_id, repeated rows
    among them, don't count as earlier than each other; rows without a doc_id take no part.
    doc_id is an integer. An empty table gives an empty result. One pass over the text lengths
    runs when called.
    """
    others = [c for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*others).alias("item"), F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("mark"), F.col("text").cast("binary").alias("data"))
    groups = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    anchors = keyed.where("doc_id is not null").select("doc_id", "data").mapInArrow(
        lambda batches: _anchors(batches, groups), "group long, doc_id binary, anchor binary, key binary"
    )
    repeated = anchors.groupBy("group").applyInArrow(_repeated, "doc_id long, key long")
    keys = repeated.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    cut = keyed.join(keys, "doc_id", "left").mapInArrow(_cut, "doc_id long, mark int, start int, size int, anchor long, piece binary")
    ranges = (
        cut.groupBy(F.pmod("anchor", F.lit(groups)).alias("group")).applyInArrow(_compare, "doc_id long, mark int, start int, end int")
        .groupBy("doc_id").agg(F.collect_list(F.struct("mark", "start", "end")).alias("ranges"))
    )
    joined = keyed.join(ranges, "doc_id", "left").withColumn("ranges", F.filter("ranges", lambda r: r["mark"] == F.col("mark")))
    without = F.pandas_udf(_without, "spans array<struct<start:int,end:int>>, kept binary")
    joined = joined.withColumn(
        "cut", without(F.when(F.size("ranges") > 0, F.col("data")), F.col("ranges.start"), F.col("ranges.end"))
    )
    text = F.col("data").cast("string")
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("item")[c].alias(c) for c in docs.columns],
        F.coalesce("cut.spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("cut.kept", "data").alias("kept"),
    )


def remove(docs: DataFrame) -> DataFrame:
    """``docs`` without the bytes that ``find`` marks, in the same rows and columns. What is left of
    a character cut in two becomes U+FFFD."""
    return find(docs).select(*[F.make_valid_utf8(F.col("kept").cast("string")).alias(c) if c == "text" else c for c in docs.columns])


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Remove copied bytes from all documents of ``folder``; sizes and the SHA-256 of what is left."""
    found = find(read(spark, folder, "documents").select("doc_id", "text"))
    size, kept = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), F.coalesce("kept", F.lit(b""))
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length(kept)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"),
    )
