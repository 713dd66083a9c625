"""Periodic runs: stretches of words that repeat the same phrase over and over, and their removal.

A run with period q looks the same q words on, so its start and the place one period later
begin equal passages that cannot be extended to either side: a maximal pair. Turned round, a
maximal pair whose places lie at most half the passage's length apart is a run. Enumerating
those pairs therefore finds every run whole, with nothing left to extend.

The suffixes of a text, in order, form a tree of common-prefix intervals. It is built from its
leaves up. Each node keeps the places of its passage in lists by the word to their left, and
where two nodes meet, the places of the smaller are looked up in the lists of the larger, near
them and behind other words only. Occurrences of one passage that overlap by half lie at equal
steps, and all but the first of them follow the same word, so two lists hold all partners.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from churnlens.llm.words import NOT_SPACE, TextBlock, covered, mix, owners, repeated, text_blocks, window_hashes

#: A run has at least so many words and so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: What a run shares with itself one period on: at least two periods, and MIN_WORDS less one period.
SHARED_WORDS = min(max(MIN_WORDS, MIN_PERIODS * q) - q for q in range(1, MIN_WORDS + 1))

_CHUNK = 64


def suffix_order(words: np.ndarray, shared: int) -> np.ndarray:
    """The places of all suffixes that share their first ``shared`` words with another, in order.

    ``words`` are numbers, and a number that stands once must end every text. Prefixes of
    doubled length are ranked by the ranks of their halves; only suffixes still tied are sorted again.
    """
    order = np.argsort(words, kind="stable")
    rank = np.empty(len(words), dtype=np.int64)
    tied, key, size, chosen = order, words[order].astype(np.int64), 1, np.zeros(0, dtype=np.int64)
    base = np.zeros(len(order), dtype=np.int64)
    while len(tied):
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (base[1:] != base[:-1])))
        heads = np.flatnonzero(new)
        lengths = np.diff(np.append(heads, len(tied)))
        group = np.concatenate(([True], base[1:] != base[:-1]))
        group_start = np.maximum.accumulate(np.where(group, np.arange(len(tied)), 0))
        rank[tied] = np.repeat(base[heads] + heads - group_start[heads], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        if size >= shared and not len(chosen):
            chosen = tied
        base, key = rank[tied], rank[np.minimum(tied + size, len(words) - 1)]
        again = np.lexsort((key, base))
        tied, base, key = tied[again], base[again], key[again]
        size *= 2
    return chosen[np.argsort(rank[chosen])]


def common_prefixes(words: np.ndarray, order: np.ndarray, shared: int) -> np.ndarray:
    """How many words each suffix of ``order`` shares with the one before it; 0 where fewer than ``shared``.

    A suffix and its predecessor that follow the same word share one word less than the
    suffixes one word before them, so only the others are compared word by word.
    """
    if not len(order):
        return np.zeros(0, dtype=np.int64)
    padded = np.concatenate([words, np.full(_CHUNK, -1)])
    at, before = order[1:], order[:-1]
    follows = (at > 0) & (before > 0) & (padded[at - 1] == padded[before - 1])
    length = np.zeros(len(at), dtype=np.int64)
    open_ = np.flatnonzero(~follows)
    while len(open_):
        step = (at[open_] + length[open_])[:, None] + np.arange(_CHUNK)
        other = (before[open_] + length[open_])[:, None] + np.arange(_CHUNK)
        differ = padded[np.minimum(step, len(padded) - 1)] != padded[np.minimum(other, len(padded) - 1)]
        ends = differ.any(axis=1)
        length[open_] += np.where(ends, differ.argmax(axis=1), _CHUNK)
        open_ = open_[~ends]
    by_place = np.argsort(at)
    known = np.maximum.accumulate(np.where(follows[by_place], -1, np.arange(len(at))))
    source = by_place[np.maximum(known, 0)]
    length[by_place] = length[source] - (at[by_place] - at[source])
    return np.concatenate(([0], np.where(length >= shared, length, 0)))


class Places:
    """The places of one passage: all in order, and in order by the word to their left."""

    __slots__ = ("all", "by_left")

    def __init__(self, place: int, left: int):
        self.all = [place]
        self.by_left = {left: [place]}

    def add(self, other: Places) -> None:
        for place in other.all:
            insort(self.all, place)
        for left, places in other.by_left.items():
            own = self.by_left.setdefault(left, [])
            for place in places:
                insort(own, place)


def near_pairs(few: Places, many: Places, reach: int, left: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs of a place of each node, at most ``reach`` apart and behind different words, smaller place first."""
    for word, places in few.by_left.items():
        for place in places:
            at = bisect_left(many.all, place - reach)
            for other in {left[near] for near in many.all[at:at + 2] if near <= place + reach} - {word}:
                own = many.by_left[other]
                k = bisect_left(own, place - reach)
                while k < len(own) and own[k] <= place + reach:
                    yield min(place, own[k]), max(place, own[k])
                    k += 1


def maximal_pairs(order: list[int], common: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """All maximal pairs at most half their passage apart: both places and the passage's length.

    ``common`` says how much each suffix shares with the one before; ``left`` is the word before each place.
    """
    stack: list[tuple[Places, int]] = []  # open nodes, each with what it shares with the next
    for place, shares in zip(order, [*common[1:], 0], strict=True):
        node = Places(place, left[place])
        while stack and stack[-1][1] >= shares:
            other, length = stack.pop()
            few, many = (other, node) if len(other.all) < len(node.all) else (node, other)
            for first, second in near_pairs(few, many, length // 2, left):
                yield first, second, length
            many.add(few)
            node = many
        if shares:
            stack.append((node, shares))


def runs_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a block of texts by start and period: first word (counted over the block), length and period."""
    starts, ends, first = block.spans(NOT_SPACE)
    hashes, text = block.hashes(starts, ends), owners(first)
    at, windows = window_hashes(hashes, first, SHARED_WORDS)
    again, _ = repeated(mix(windows + text[at].astype(np.uint64)))
    some = np.zeros(len(block), dtype=bool)
    some[text[at[again]]] = True
    none = np.zeros(0, dtype=np.int64)
    if not some.any():
        return none, none, none, first
    chosen = np.flatnonzero(some[text])
    own = text[chosen]
    slot = np.arange(len(chosen)) + np.concatenate(([0], np.cumsum(own[1:] != own[:-1])))
    _, numbers = np.unique(mix(hashes[chosen] + own.astype(np.uint64)), return_inverse=True)
    words = np.arange(slot[-1] + 2, dtype=np.int64) + len(chosen)  # numbers that stand once, also after each text
    words[slot] = numbers
    order = suffix_order(words, SHARED_WORDS)
    common = common_prefixes(words, order, SHARED_WORDS)
    left = np.concatenate(([-1], words[:-1]))
    found: dict[tuple[int, int], int] = {}
    for one, other, length in maximal_pairs(order.tolist(), common.tolist(), left.tolist()):
        run = (one, length + other - one)
        if run[1] >= MIN_WORDS:  # a multiple of the smallest period gives the same stretch again
            found[run] = min(found.get(run, run[1]), other - one)
    runs = np.array(sorted((start, period, length) for (start, length), period in found.items()), dtype=np.int64).reshape(-1, 3)
    return chosen[np.searchsorted(slot, runs[:, 0])], runs[:, 2], runs[:, 1], first


def without(block: TextBlock, gone: np.ndarray, first: np.ndarray) -> pa.Array:
    """The texts of a block as their words joined by one space, without the words marked in ``gone``."""
    starts, ends, _ = block.spans(NOT_SPACE)
    kept = np.flatnonzero(~gone)
    text = owners(first)[kept]
    more = np.concatenate((text[1:] == text[:-1], [False])) if len(kept) else np.zeros(0, dtype=bool)
    change = np.zeros(len(block.data) + 1, dtype=np.int8)
    change[starts[kept]] += 1
    change[ends[kept] + more] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    data = np.where(NOT_SPACE[block.data], block.data, np.uint8(0x20))[inside]
    offsets = np.concatenate(([0], np.cumsum(inside, dtype=np.int64)))[block.offsets]
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse(texts: pa.Array) -> pa.Array:
    """Runs of each text by start and period, and its words without all but the first period of each run."""
    parts = []
    for block in text_blocks(texts):
        start, length, period, first = runs_of(block)
        gone = covered(start + period, length - period, int(first[-1]))
        text = np.searchsorted(first, start, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
        counts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(block)))))
        parts.append(pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), runs), without(block, gone, first).cast(pa.string())], names=["runs", "collapsed"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("runs", _RUNS), ("collapsed", pa.string())]))


def collapsed_text(text: str | Column) -> Column:
    """Struct of a text's ``runs`` (start, length, period; in words) and its ``collapsed`` words.

    A run is a stretch of at least 24 words and three periods that repeats with its smallest
    period and cannot be extended. Words are parted by white space and joined by one space. A
    null text has no words.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    kind = T.StructType([T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    return F.arrow_udf(collapse, kind)(F.col(text) if isinstance(text, str) else text)


def most_repeated(runs: Column) -> Column:
    """Of an array of runs in order, the first with the most periods; null if there is none."""
    def more(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), more)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its runs, the most repeated one, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    written = F.transform("found.runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return docs.select("doc_id", collapsed_text("text").alias("found")).withColumn("best", most_repeated(F.col("found.runs"))).select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(written, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
