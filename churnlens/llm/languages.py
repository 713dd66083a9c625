"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with how often each byte followed them. A byte is
coded with the frequencies of the longest context the tree has, up to three bytes back; if it
never followed there, an escape is coded and the next shorter context takes over, without the
bytes already ruled out. The language that codes a whole text in the fewest bits is its
language.

The counts are frozen after training, so the bits of a byte depend only on it and the three
bytes before it. They are worked out once for every such group of four that training has seen
in any language, and a text is then scored by looking its groups up in one table. Other
groups are walked down the contexts one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from churnlens.llm.frames import table
from churnlens.llm.words import TextBlock, text_blocks

#: Bytes of context; a group of them and the next byte fits 32 bits.
ORDER = 3
#: Different texts per language that a model learns from, about: a language's tree needs no more.
TRAINING_TEXTS = 3000
UNKNOWN = "und"

_MULTIPLIER = np.uint32(0x9E3779B1)


def byte_groups(block: TextBlock) -> np.ndarray:
    """Each byte with the three before it as one number; before a text stand zero bytes. A-Z count as a-z."""
    data = block.lower().data.astype(np.uint32)
    groups = data.copy()
    for back in range(1, ORDER + 1):
        before = np.concatenate([np.zeros(back, np.uint32), data])
        for k in range(back):
            before[block.offsets[:-1] + k] = 0
        groups |= before[:len(data)] << np.uint32(8 * back)
    return groups


@dataclass
class Contexts:
    """Contexts of one length in all languages: their groups with the next byte, and the counts per language."""

    groups: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    #: Of the bytes that follow each context, their counts behind the next shorter context.
    ruled_out: np.ndarray


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in sorted keys, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """Frozen context trees of several languages, with a table of the bits of every group seen in training."""

    languages: list[str]
    levels: list[Contexts]
    slots: np.ndarray
    rows: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, languages: list[str], groups: np.ndarray, language: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """A model from how often each group of four bytes occurs in each language."""
        levels: list[Contexts] = []
        for size in range(ORDER + 1):
            short = groups & np.uint32((1 << 8 * (size + 1)) - 1)
            keys, at = np.unique(short, return_inverse=True)
            table = np.zeros((len(keys), len(languages)))
            np.add.at(table, (at, language), counts)
            contexts, heads = np.unique(keys >> np.uint32(8), return_index=True)
            shorter = np.zeros_like(table)
            if size:
                near, _ = find(levels[-1].groups, keys & np.uint32((1 << 8 * size) - 1))
                shorter = levels[-1].counts[near]
            levels.append(Contexts(keys, table, contexts, *(np.add.reduceat(x, heads, axis=0) for x in (
                table, table > 0, np.where(table > 0, shorter, 0)))))
        model = cls(languages, levels, np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros((0, 0), np.float32))
        known = levels[-1].groups
        model.bits = np.ascontiguousarray(model.code_lengths(known).T.astype(np.float32))
        model.slots, model.rows = hashed(known)
        return model

    def code_lengths(self, groups: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each group after the others, per language."""
        n = (len(groups), len(self.languages))
        bits, open_ = np.zeros(n), np.ones(n, dtype=bool)
        ruled_out, gone = np.zeros(n), np.zeros(n)
        for size in range(ORDER, -1, -1):
            level = self.levels[size]
            short = groups & np.uint32((1 << 8 * (size + 1)) - 1)
            at, there = find(level.groups, short)
            count = np.where(there[:, None], level.counts[at], 0)
            at, there = find(level.contexts, short >> np.uint32(8))
            total, distinct, below = (np.where(there[:, None], x[at], 0) for x in (level.total, level.distinct, level.ruled_out))
            left, kinds = total - ruled_out, distinct - gone  # after the bytes ruled out by the longer context
            space = np.maximum(left + kinds, 1)
            bits += np.where(open_ & (left > 0), np.log2(space / np.where(count > 0, count, np.maximum(kinds, 1))), 0)
            open_ &= count == 0
            ruled_out, gone = below, distinct
        return bits + np.where(open_, np.log2(np.maximum(256 - gone, 1)), 0)

    def rows_of(self, groups: np.ndarray) -> np.ndarray:
        """Row of each group in the table of bits, -1 if training never saw it."""
        mask, shift = len(self.slots) - 1, np.uint32(32 - (len(self.slots) - 1).bit_length())
        at = ((groups * _MULTIPLIER) >> shift).astype(np.int64)
        rows = np.where(self.slots[at] == groups, self.rows[at], -2)
        rows[self.rows[at] < 0] = -1
        open_ = np.flatnonzero(rows == -2)
        while len(open_):
            at[open_] = (at[open_] + 1) & mask
            own = self.rows[at[open_]]
            rows[open_] = np.where(own < 0, -1, np.where(self.slots[at[open_]] == groups[open_], own, -2))
            open_ = open_[rows[open_] == -2]
        return rows

    def text_bits(self, block: TextBlock) -> np.ndarray:
        """Bits of each whole text of a block per language."""
        groups = byte_groups(block)
        rows = self.rows_of(groups)
        new = np.flatnonzero(rows < 0)
        unseen, which = np.unique(groups[new], return_inverse=True)
        extra = self.code_lengths(unseen) if len(unseen) else np.zeros((1, len(self.languages)))
        full = block.offsets[:-1] < block.offsets[1:]
        out = np.zeros((len(block), len(self.languages)))
        if len(groups):
            for k, bits in enumerate(self.bits):
                own = bits[rows]
                own[new] = extra[which, k]
                out[full, k] = np.add.reduceat(own, block.offsets[:-1][full], dtype=np.float64)
        return out

    def predict(self, texts: pa.Array) -> pa.Array:
        """Struct of the language with the shortest code and its share of the probability, per text."""
        best, share = [np.zeros(0, np.int64)], [np.zeros(0)]
        for block in text_blocks(texts):
            bits = self.text_bits(block)
            bits -= bits.min(axis=1, keepdims=True)
            best.append(bits.argmin(axis=1))
            share.append(1 / np.exp2(-bits).sum(axis=1))
        names = pa.DictionaryArray.from_arrays(pa.array(np.concatenate(best), pa.int32()), pa.array(self.languages, pa.string()))
        return pa.StructArray.from_arrays([names.cast(pa.string()), pa.array(np.concatenate(share))], names=["lang", "score"])


def hashed(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash table of the keys, at most half full: the key in each slot and its place among the keys (-1: free)."""
    bits = max(int(2 * len(keys)).bit_length(), 4)
    slots, rows = np.zeros(1 << bits, np.uint32), np.full(1 << bits, -1, np.int32)
    at, open_ = ((keys * _MULTIPLIER) >> np.uint32(32 - bits)).astype(np.int64), np.arange(len(keys))
    while len(open_):
        free = open_[rows[at[open_]] < 0]
        rows[at[free]] = free
        open_ = open_[rows[at[open_]] != open_]
        at[open_] = (at[open_] + 1) & (len(slots) - 1)
    slots[rows >= 0] = keys[rows[rows >= 0]]
    return slots, rows


def count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the groups of four bytes of texts per language: (lang, text) to (lang, group, n)."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names, number = langs.dictionary, langs.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
        for block in text_blocks(batch.column(1)):
            own = np.repeat(number[block.first_row:block.first_row + len(block)], np.diff(block.offsets))
            keys, n = np.unique(own << np.uint64(32) | byte_groups(block), return_counts=True) if len(own) else (own, own)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array((keys >> np.uint64(32)).astype(np.int64))), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                 pa.array(n.astype(np.int64))], names=["lang", "group", "n"])


def train(docs: DataFrame, text: str = "text", lang: str = "lang", texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Learn from about ``texts`` different texts of each language, chosen by hash; None without any labelled byte.

    Rows without a text or a language teach nothing, and copies of a text count once.
    """
    known = docs.select(docs[lang].alias("lang"), docs[text].alias("text")).where("lang is not null and text != ''").withColumn(
        "hash", F.xxhash64("text"))
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, texts / max(sizes[name], 1)))])
    chosen = known.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).dropDuplicates(["lang", "hash"])
    counts = (chosen.select("lang", "text").mapInArrow(count_groups, "lang string, group long, n long")
              .groupBy("lang", "group").agg(F.sum("n").alias("n")).toArrow())
    if not counts.num_rows:
        return None
    number = {name: k for k, name in enumerate(languages)}
    lang_of = np.array([number[name] for name in counts.column("lang").to_pylist()])
    return LanguageModel.build(languages, counts.column("group").to_numpy().astype(np.uint32), lang_of, counts.column("n").to_numpy().astype(np.float64))


def language(model: LanguageModel | None, text: str | Column) -> Column:
    """Struct of a text's ``lang`` and ``score`` (0 to 1): ``und`` and 0 for a null text, one without a letter, or without a model."""
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    return F.when(text.rlike("\\p{L}"), F.arrow_udf(model.predict, kind)(text)).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that a model is measured on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every whole document, learnt from the documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    unseen = held_out(F.col("doc_id"))
    model = train(docs.where(~unseen).select("text", "lang"))
    found = docs.select("doc_id", unseen.alias("held_out"), language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
