"""Exact repeats across documents by enhanced suffix arrays, and their removal.

Every byte covered by a string of at least ``MIN_BYTES`` that also starts in an earlier
document (one with a smaller id) is found, over all documents.

One suffix array of the whole corpus would not fit a machine, so suffixes that can share a
long prefix are brought together first. The smallest hash among the 8-byte strings of a
50-byte window depends on the window's bytes alone (strings that a sample shows to be common
only count where there is no other, so no string gathers much of the corpus). Neighbouring windows mostly share it,
so a text falls into segments of about 70 bytes, and equal windows always lie in segments
of the same hash. Segments are dealt into buckets by that hash. Equal segments are settled
within each task before they travel, so a passage in a great many documents reaches its
bucket once per task and not once per document.

Each bucket sorts the suffixes whose first 50 bytes occur in more than one document and
scans the lengths of their common prefixes with a stack. That gives the tree of
common-prefix intervals. An interval whose suffixes all follow the same byte is part of a
longer repeat and is passed over, unless it is as long as suffixes are compared; the others
are the maximal repeats, each with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from churnlens.llm.frames import stored, table
from churnlens.llm.words import TextBlock, batch_slices, give_back, mix, text_blocks

MIN_BYTES = 50
ANCHOR_BYTES = 8
#: Suffixes are compared this far; longer repeats are found as several overlapping ones.
SUFFIX_BYTES = 128
#: Bytes of segments that one bucket should hold. It is worked through in parts, again by anchor hash.
BUCKET_BYTES = 16 << 20
BUCKET_PARTS = 16
#: Bytes of text whose equal segments are settled together before they travel.
BATCH_BYTES = 8 << 20
#: Suffixes that are sorted together; each takes SUFFIX_BYTES a few times over.
WINDOWS_AT_ONCE = 50_000
#: Strings that stand so often in a sample of so many bytes are avoided as anchors; they are told apart by slots.
COMMON_TIMES = 16
SAMPLE_BYTES = 8 << 20
COMMON_SLOTS = 1 << 22
#: Bytes of segments per byte of text, about.
SEGMENT_OVERHEAD = 3.5

#: The spans to cut are sent to the texts if they are at most these, else texts and spans are shuffled.
BROADCAST_SPANS = 1_000_000

SPANS = "doc_id long, text_key int, start int, length int, first_doc_id long"
_SEGMENT = np.dtype([("doc_id", "<i8"), ("text_key", "<i4"), ("start", "<i4"), ("length", "<i4"), ("part", "u1")])
_SPAN = np.dtype([*_SEGMENT.descr[:4], ("first_doc_id", "<i8")])
_NO_ID = np.iinfo(np.int64).max


def joined(spans: np.ndarray) -> np.ndarray:
    """Overlapping and adjacent spans of a text as one, with the first document of them all."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["text_key"], spans["doc_id"]))]
    other = (spans["doc_id"][1:] != spans["doc_id"][:-1]) | (spans["text_key"][1:] != spans["text_key"][:-1])
    text = np.concatenate(([0], np.cumsum(other))) << 32
    start, reach = text + spans["start"], np.maximum.accumulate(text + spans["start"] + spans["length"])
    heads = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1])))
    whole = spans[heads]
    whole["length"] = reach[np.append(heads[1:], len(spans)) - 1] - start[heads]
    whole["first_doc_id"] = np.minimum.reduceat(spans["first_doc_id"], heads)
    return whole


def string_slots(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``ANCHOR_BYTES``-byte string of a block, and its slot among ``COMMON_SLOTS``."""
    at = np.arange(len(block.data) - ANCHOR_BYTES + 1)
    hashes = block.hashes(at, at + ANCHOR_BYTES)
    return (hashes >> np.uint64(32)).astype(np.uint32), (hashes & np.uint64(COMMON_SLOTS - 1)).astype(np.int32)


def common_strings(keyed: DataFrame, total: int) -> np.ndarray:
    """Packed mask of the slots of strings that are common in a sample of about ``SAMPLE_BYTES`` of all texts."""
    share = min(1.0, SAMPLE_BYTES / max(total, 1))
    chosen = keyed.where(F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1 << 30)) < share * (1 << 30)).select("text")
    counts = np.zeros(COMMON_SLOTS, dtype=np.int32)
    for block in text_blocks(chosen.toArrow().column("text")):
        if len(block.data) >= ANCHOR_BYTES:
            counts += np.bincount(string_slots(block)[1], minlength=COMMON_SLOTS).astype(np.int32)
    return np.packbits(counts >= COMMON_TIMES)


def segments(block: TextBlock, common: np.ndarray, size: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into overlapping segments that hold each ``size``-byte window once: start, end, anchor hash."""
    n = len(block.data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest, slots = string_slots(block)
    lowest = lowest >> np.uint32(1) | common[slots].astype(np.uint32) << np.uint32(31)
    span, reach = 1, size - ANCHOR_BYTES + 1
    while span < reach:
        step = min(span, reach - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    whole = np.zeros(n + 1, dtype=bool)
    lengths = np.diff(block.offsets)
    change = np.zeros(len(block.data) + 1, dtype=np.int8)
    long = lengths >= size
    np.add.at(change, block.offsets[:-1][long], 1)
    np.add.at(change, block.offsets[1:][long] - size + 1, -1)
    whole[:n] = np.cumsum(change[:n], dtype=np.int8) > 0
    new = whole[:n].copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~whole[:n - 1]
    new[block.offsets[:-1][long]] = True
    starts = np.flatnonzero(new)
    last = whole[:n] & np.concatenate((new[1:] | ~whole[1:n], [True]))
    return starts, np.flatnonzero(last) + size, lowest[starts].astype(np.uint64)


def settle_equal(found: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal segments keep those of the first document; the others are repeats in full."""
    order = np.lexsort((found["doc_id"], hashes))
    ordered = hashes[order]
    heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(order) else order
    first = np.empty(len(order), dtype=np.int64)
    first[order] = np.repeat(found["doc_id"][order[heads]], np.diff(np.append(heads, len(order))))
    later = found["doc_id"] > first
    return ~later, spans_of(found[later], first[later])


def spans_of(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    spans = np.empty(len(found), dtype=_SPAN)
    for name in _SPAN.names[:-1]:
        spans[name] = found[name]
    spans["first_doc_id"] = first
    return spans


def deal_segments(n_buckets: int, common: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function from (doc_id, text_key, text) to rows of packed segments and settled spans per bucket."""

    def row(bucket: int, packed: bytes | None, spans: bytes | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([packed], pa.binary()),
                                           pa.array([spans], pa.binary())], names=["bucket", "segments", "spans"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        is_common = np.zeros(COMMON_SLOTS, dtype=bool) if common is None else np.unpackbits(common).view(bool)
        for batch in batch_slices(batches, 2, BATCH_BYTES):
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            tables, hashes, anchors, texts = [np.zeros(0, _SEGMENT)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], []
            for block in text_blocks(batch.column(2)):
                starts, ends, anchor = segments(block, is_common)
                text = np.searchsorted(block.offsets, starts, side="right") - 1
                found = np.empty(len(starts), dtype=_SEGMENT)
                found["doc_id"], found["text_key"] = ids[block.first_row + text], keys[block.first_row + text]
                found["start"], found["length"] = starts - block.offsets[text], ends - starts
                anchor = mix(anchor)
                found["part"] = anchor % np.uint64(BUCKET_PARTS)
                tables.append(found)
                hashes.append(block.hashes(starts, ends))
                anchors.append(anchor // np.uint64(BUCKET_PARTS))
                texts.append((starts, block.data))
            found = np.concatenate(tables)
            kept, spans = settle_equal(found, np.concatenate(hashes))
            bucket = (np.concatenate(anchors) % np.uint64(n_buckets)).astype(np.int32)
            data = np.concatenate([np.zeros(0, np.uint8), *[data for _, data in texts]])
            base = np.cumsum([0, *[len(data) for _, data in texts]])
            starts = np.concatenate([np.zeros(0, np.int64), *[own + b for (own, _), b in zip(texts, base, strict=False)]])
            rows = np.flatnonzero(kept)
            rows = rows[np.lexsort((found["part"][rows], bucket[rows]))]
            for own in np.split(rows, np.flatnonzero(np.diff(bucket[rows])) + 1) if len(rows) else []:
                lengths = found["length"][own].astype(np.int64)
                at = np.repeat(starts[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
                columns = [np.ascontiguousarray(found[c][own]).view(np.uint8) for c in _SEGMENT.names]
                packed = len(own).to_bytes(4, "little") + pack(np.concatenate([*columns, data[at]]).tobytes())
                yield row(bucket[own[0]], packed, None)
            if len(spans):
                yield row(int(spans["start"].sum()) % n_buckets, None, pack(spans.tobytes()))

    return deal


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The segment table and the bytes of one packed row."""
    n = int.from_bytes(packed[:4], "little")
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed[4:]), dtype=np.uint8)
    found, at = np.empty(n, dtype=_SEGMENT), 0
    for name in _SEGMENT.names:
        width = n * _SEGMENT[name].itemsize
        found[name] = raw[at:at + width].view(_SEGMENT[name])
        at += width
    return found, raw[at:]


def shared_windows(block: TextBlock, doc: np.ndarray, size: int = MIN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the ``size``-byte windows whose bytes occur in segments of different documents, and their segments.

    Equal windows come together, about ``WINDOWS_AT_ONCE`` windows at a time.
    """
    lengths = np.diff(block.offsets) - size + 1
    owner = np.repeat(np.arange(len(block), dtype=np.int32), lengths)
    at = np.arange(len(owner), dtype=np.int32) + (block.offsets[:-1] - (np.cumsum(lengths) - lengths)).astype(np.int32)[owner]
    hashes = block.hashes(at, at + size)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    del ordered
    maybe = np.zeros(1 << 22, dtype=bool)
    low = np.uint64(len(maybe) - 1)
    maybe[twice & low] = True
    some = np.flatnonzero(maybe[hashes & low])
    at, owner, hashes = at[some], owner[some], hashes[some]
    order = np.lexsort((doc[owner], hashes))
    ordered, docs = hashes[order], doc[owner[order]]
    heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(order) else order
    sizes = np.diff(np.append(heads, len(order)))
    apart = docs[heads] != docs[heads + sizes - 1] if len(order) else order.astype(bool)
    order, ends = order[np.repeat(apart, sizes)], np.cumsum(sizes[apart])
    start = 0
    while start < len(order):
        end = int(ends[min(np.searchsorted(ends, start + WINDOWS_AT_ONCE), len(ends) - 1)])
        yield at[order[start:end]].astype(np.int64), owner[order[start:end]]
        start = end


def maximal_repeats(suffixes: np.ndarray, left: np.ndarray, doc: np.ndarray, reach: np.ndarray,
                    size: int = MIN_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Scan sorted suffixes for maximal repeats: first and last suffix, length and first document.

    ``left`` is the byte before each suffix (-1: none), ``reach`` how many of its bytes count.
    """
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), suffixes.shape[1])
    common = np.minimum(common, np.minimum(reach[1:], reach[:-1])).tolist() + [0]
    left, doc = left.tolist(), doc.tolist()
    stack: list[list[int]] = []  # of open intervals: length, first suffix, byte before all (-1: several), first document
    for i, length in enumerate(common):
        low, byte, first = i, left[i], doc[i]
        while stack and stack[-1][0] > length:
            shared, low, own_byte, own_first = stack.pop()
            byte = own_byte if own_byte == byte else -1
            first = min(first, own_first)
            if byte < 0 or shared == suffixes.shape[1]:  # what follows a full-length one is known only from the next
                yield low, i, shared, first
        if length < size:
            continue
        if stack and stack[-1][0] == length:
            top = stack[-1]
            top[2] = top[2] if top[2] == byte else -1
            top[3] = min(top[3], first)
        else:
            stack.append([length, low, byte, first])


def find_in_bucket(table: pa.Table) -> pa.Table:
    """Repeated spans among the segments of one bucket."""
    spans = [np.frombuffer(zstandard.ZstdDecompressor().decompress(x.as_py()), dtype=_SPAN)
             for x in table.column("spans") if x.is_valid]
    parts: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(BUCKET_PARTS)]
    for found, data in (unpack(x.as_py()) for x in table.column("segments") if x.is_valid):
        first = np.searchsorted(found["part"], np.arange(BUCKET_PARTS + 1))
        byte = np.concatenate(([0], np.cumsum(found["length"], dtype=np.int64)))[first]
        for part, own in enumerate(parts):
            own.append((found[first[part]:first[part + 1]], data[byte[part]:byte[part + 1]]))
    while parts:
        own = parts.pop()
        if own:
            spans += find_among(*(np.concatenate(x) for x in zip(*own, strict=True)))
            give_back()
    spans = joined(np.concatenate([np.zeros(0, _SPAN), *spans]))
    return pa.table({name: pa.array(np.ascontiguousarray(spans[name])) for name in _SPAN.names})


def find_among(found: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    """Repeated spans among segments, given their table and their bytes one after the other."""
    offsets = np.concatenate(([0], np.cumsum(found["length"], dtype=np.int64)))
    kept, settled = settle_equal(found, TextBlock(0, data, offsets).hashes(offsets[:-1], offsets[1:]))
    spans = [settled]
    found, data = found[kept], data[np.repeat(kept, np.diff(offsets))]
    block = TextBlock(0, data, np.concatenate(([0], np.cumsum(found["length"], dtype=np.int64))))
    padded = np.concatenate([data, np.zeros(SUFFIX_BYTES, np.uint8)])
    for at, owner in shared_windows(block, found["doc_id"]):
        spans.append(suffix_repeats(padded, block.offsets, found, at, owner))
    return spans


def suffix_repeats(data: np.ndarray, offsets: np.ndarray, found: np.ndarray, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Repeated spans among the suffixes at some positions. All that share their first 50 bytes must be there together."""
    reach = np.minimum(offsets[owner + 1] - at, SUFFIX_BYTES)
    shortest = np.argsort(reach, kind="stable")  # suffixes that only differ in zero bytes beyond their end are sorted by where they end
    at, owner, reach = at[shortest], owner[shortest], reach[shortest]
    text = np.lib.stride_tricks.sliding_window_view(data, SUFFIX_BYTES)[at]
    text[np.arange(SUFFIX_BYTES) >= reach[:, None]] = 0
    order = np.argsort(text.view(f"S{SUFFIX_BYTES}").ravel(), kind="stable")
    at, owner, reach, doc = at[order], owner[order], reach[order], found["doc_id"][owner[order]]
    left = np.where(at > offsets[owner], data[at - 1].astype(np.int64), -1)
    start = found["start"][owner] + at - offsets[owner]
    spans = [np.zeros(0, _SPAN)]
    for low, high, length, first in maximal_repeats(text[order], left, doc, reach):
        later = low + np.flatnonzero(doc[low:high + 1] > first)
        if len(later):
            repeat = found[owner[later]]
            repeat["start"], repeat["length"] = start[later], length
            spans.append(spans_of(repeat, np.full(len(repeat), first)))
    return joined(np.concatenate(spans))


def keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The columns that name a row's text: its id (null: after all others) and a hash that tells repeated ids apart."""
    body = F.coalesce(docs[text], F.lit(""))
    return docs.select(F.coalesce(docs[doc_id].cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.hash(body).alias("text_key"),
                       body.alias("text"))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every stretch made up of repeats of at least 50 bytes outside the first document that has them.

    Columns: doc_id and text_key of the text, start and length in bytes, and first_doc_id, the
    first document that any of the stretch's repeats stands in. Stretches may overlap.
    """
    keyed = keyed_texts(docs, doc_id, text)
    total = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = int(total * SEGMENT_OVERHEAD // BUCKET_BYTES) + 1
    dealt = keyed.mapInArrow(deal_segments(n_buckets, common_strings(keyed, total)), "bucket int, segments binary, spans binary")
    return dealt.groupBy("bucket").applyInArrow(find_in_bucket, SPANS)


def merge_spans(spans: pa.Array) -> pa.Array:
    """Join the overlapping and adjacent spans (start, length) of each list."""
    merged = []
    for own in spans:
        start, length = (own.values.field(i).to_numpy() for i in (0, 1))
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate((start + length)[order])
        heads = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1])))
        ends = reach[np.append(heads[1:], len(start)) - 1]
        merged.append([{"start": int(a), "length": int(b - a)} for a, b in zip(start[heads], ends, strict=True)])
    return pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Cut disjoint byte spans (start, length) out of each text: the kept bytes and what was removed."""
    kept, removed, runs = [], [], []
    binary = texts.cast(pa.large_binary())
    for text, own in zip(binary, spans, strict=True):
        text = text.as_buffer().to_pybytes() if text.is_valid else b""
        own = own.as_py() or []
        if own:
            edges = [0, *[x for s in own for x in (s["start"], s["start"] + s["length"])], len(text)]
            text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        removed.append(sum(s["length"] for s in own))
        runs.append(len(own))
        kept.append(text)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      names=["kept", "n_removed", "n_spans"])


def whole_characters(kept: pa.Array) -> pa.Array:
    """Decode UTF-8 bytes without the characters that are incomplete."""
    return pa.array([x.as_py().decode("utf-8", "ignore") if x.is_valid else None for x in kept], pa.string())


_CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType())])


def with_repeats_cut(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``document`` with ``cut``: its text without repeats and how much went."""
    runs = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())]))
    spans = stored(repeated_spans(docs, doc_id, text).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "length")).alias("spans"))
        .select("doc_id", "text_key", F.arrow_udf(merge_spans, runs)("spans").alias("spans")), "repeats")
    n_spans = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    spans = F.broadcast(spans) if n_spans <= BROADCAST_SPANS else spans
    body = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                       F.coalesce(docs[doc_id].cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.hash(body).alias("text_key"))
    joined = rows.join(spans, ["doc_id", "text_key"], "left")
    return joined.select("document", F.arrow_udf(cut_spans, _CUT)(F.col("document")[text], F.col("spans")).alias("cut"))


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, removed bytes and runs, and the hash of the kept bytes of every document. A null text is empty."""
    cut = with_repeats_cut(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("document.doc_id", F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long").alias("n_bytes"),
                      "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from their text, other columns unchanged.

    A character that a cut leaves incomplete is dropped. A text that only repeats others
    becomes empty; untouched texts, null ones included, stay as they are.
    """
    cut = with_repeats_cut(docs, doc_id, text)
    kept = F.when(F.col("cut.n_removed") > 0, F.arrow_udf(whole_characters, T.StringType())("cut.kept"))
    return cut.select(*[F.coalesce(kept, F.col("document")[c]).alias(c) if c == text else F.col("document")[c].alias(c)
                        for c in docs.columns])
