"""Exact phrase and proximity search of a stated query set in a whole corpus.

The corpus is stored as an inverted index split by document: each shard lists the terms of
a few thousand documents and, per term, every position. A phrase is looked up in each shard
from its rarest term there: that term's postings, moved back by its offset in the phrase,
are the candidate starts, and each further term in order of rarity keeps only those that
its own postings allow. No posting is shuffled, and a very common word only lengthens its
own list. Queries are sent to the shards in blocks, so their number is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.llm.frames import small, stored, table
from churnlens.llm.words import ALPHANUMERIC, text_blocks

PHRASE_WORDS = 13
SHARD_BYTES = 2 << 20
#: Query terms sent to the shards at once.
QUERY_TERMS = 4_000_000

SHARD_SCHEMA = ("shard long, doc_ids binary, known_ids binary, first_word binary, terms binary, "
                "first_posting binary, postings binary")
HIT_SCHEMA = "shard long, row int, doc_id long, n_words long, hits array<struct<start:int,length:int,phrase:int>>"


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn batches of (doc_id, text) into index shards of flat binary arrays."""
    for batch in batches:
        ids = batch.column(0)
        for block in text_blocks(batch.column(1), SHARD_BYTES):
            block = block.lower()
            starts, ends, first = block.spans(ALPHANUMERIC)
            hashes = block.hashes(starts, ends)
            order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(order) else order
            own = ids.slice(block.first_row, len(block))
            arrays = [own.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64),
                      own.is_valid().to_numpy(zero_copy_only=False), first.astype(np.int64), ordered[heads],
                      np.append(heads, len(order)).astype(np.int64), order.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([0], pa.int64()), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]],
                names=["shard", "doc_ids", "known_ids", "first_word", "terms", "first_posting", "postings"])


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional index of all texts. Null texts have no terms; ids may repeat or be null."""
    shards = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(
        index_texts, SHARD_SCHEMA)
    return stored(shards.withColumn("shard", F.monotonically_increasing_id()), "positional-index")


def match(terms: np.ndarray, first_posting: np.ndarray, postings: np.ndarray, first_word: np.ndarray,
          phrases: np.ndarray, lengths: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Find phrases (rows of term hashes, the first ``lengths`` of each) in one shard.

    Returns phrase numbers and start positions. With ``slop`` each term may lie up to that
    many words from its place relative to the phrase's rarest term.
    """
    nothing = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    if not len(terms) or not len(phrases):
        return nothing
    used = np.arange(phrases.shape[1]) < lengths[:, None]
    rank = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    known = terms[rank] == phrases
    count = np.where(known, np.diff(first_posting)[rank], 0)
    able = np.flatnonzero((known | ~used).all(axis=1) & (lengths > 0))
    if not len(able):
        return nothing
    rank, count = rank[able], np.where(used[able], count[able], np.iinfo(np.int64).max)
    rarity = np.argsort(count, axis=1, kind="stable")

    # All postings as one ascending list of (term rank, position), so that one search tests many.
    listed = (np.repeat(np.arange(len(terms)), np.diff(first_posting)) << 32) | postings
    rows = np.arange(len(able))
    rarest = rarity[:, 0]
    n = count[rows, rarest]
    phrase = np.repeat(rows, n)
    nth = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
    start = postings[first_posting[rank[rows, rarest]][phrase] + nth].astype(np.int64) - rarest[phrase]
    text = np.searchsorted(first_word, start + rarest[phrase], side="right") - 1
    low, high = first_word[text], first_word[text + 1]
    fits = slice(None) if slop else (start >= low) & (start + lengths[able][phrase] <= high)
    phrase, start, low, high = phrase[fits], start[fits], low[fits], high[fits]
    for k in range(1, phrases.shape[1]):
        offset = rarity[phrase, k]
        due = k < lengths[able][phrase]
        wanted = rank[phrase, offset] << 32
        least, most = np.maximum(start + offset - slop, low), np.minimum(start + offset + slop, high - 1)
        at = np.minimum(np.searchsorted(listed, wanted | least), len(listed) - 1)
        found = ~due | ((listed[at] >= (wanted | least)) & (listed[at] <= (wanted | np.maximum(most, 0))) & (least <= most))
        phrase, start, low, high = phrase[found], start[found], low[found], high[found]
    return able[phrase], np.maximum(start, low)


def search_shards(phrases: np.ndarray, lengths: np.ndarray, owner: np.ndarray, slop: int):
    """A task function that looks the phrases up in each shard and yields a row per document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = dict(doc_ids=np.int64, known_ids=bool, first_word=np.int64, terms=np.uint64, first_posting=np.int64,
                     postings=np.int32)
        for batch in batches:
            for row in range(len(batch)):
                a = {name: np.frombuffer(batch.column(name)[row].as_buffer(), dtype=kind) for name, kind in kinds.items()}
                found, start = match(a["terms"], a["first_posting"], a["postings"], a["first_word"], phrases, lengths, slop)
                order = np.argsort(start, kind="stable")
                found, start = found[order], start[order]
                text = np.searchsorted(a["first_word"], start, side="right") - 1
                hits = pa.StructArray.from_arrays(
                    [pa.array((start - a["first_word"][text]).astype(np.int32)), pa.array(lengths[found].astype(np.int32)),
                     pa.array(owner[found].astype(np.int32))], names=["start", "length", "phrase"])
                n = len(a["doc_ids"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, batch.column("shard")[row].as_py())), pa.array(np.arange(n, dtype=np.int32)),
                     pa.array(a["doc_ids"], mask=~a["known_ids"]), pa.array(np.diff(a["first_word"])),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), hits)],
                    names=["shard", "row", "doc_id", "n_words", "hits"])

    return search


def phrase_windows(texts: list[str | None], size: int = PHRASE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct runs of ``size`` words of each text (a shorter text is one run): terms, lengths, text numbers."""
    windows, lengths, owner = [np.zeros((0, size), np.uint64)], [], []
    for block in text_blocks(pa.array(texts, pa.string())):
        block = block.lower()
        starts, ends, first = block.spans(ALPHANUMERIC)
        hashes = block.hashes(starts, ends)
        for text in range(len(block)):
            own = hashes[first[text]:first[text + 1]]
            if len(own):
                short = np.concatenate([own, np.zeros(max(size - len(own), 0), np.uint64)])
                runs = np.unique(np.lib.stride_tricks.sliding_window_view(short, size), axis=0)
                windows.append(runs)
                lengths += [min(len(own), size)] * len(runs)
                owner += [block.first_row + text] * len(runs)
    return np.concatenate(windows), np.array(lengths, dtype=np.int64), np.array(owner, dtype=np.int64)


def query_blocks(items: DataFrame) -> Iterator[tuple[list, list[str | None]]]:
    """The query set in blocks of bounded size: ids and texts."""
    ids, texts, terms = [], [], 0
    for item, text in items.toLocalIterator():
        ids.append(item)
        texts.append(text)
        terms += PHRASE_WORDS * (1 + len(text or "") // 2)
        if terms >= QUERY_TERMS:
            yield ids, texts
            ids, texts, terms = [], [], 0
    yield ids, texts


def find_items(index: DataFrame, items: DataFrame, slop: int = 0) -> DataFrame:
    """Where runs of 13 words of ``items`` (id, text) occur, with a row for every indexed document.

    Columns: shard and row (which name the document even if its id repeats), doc_id, n_words
    and ``hits``, an array of (start word, length, item id as text) in order of start.
    """
    parts = []
    for ids, texts in query_blocks(items):
        names = F.array(*[F.lit(None if i is None else str(i)) for i in ids]) if ids else F.array().cast("array<string>")
        found = index.mapInArrow(search_shards(*phrase_windows(texts), slop), HIT_SCHEMA)
        parts.append(found.withColumn("hits", F.transform("hits", lambda h: F.struct(
            h["start"].alias("start"), h["length"].alias("length"), F.get(names, h["phrase"]).alias("item")))))
    if len(parts) == 1:
        return parts[0]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.union(part)
    return merged.groupBy("shard", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))


def contamination(found: DataFrame) -> DataFrame:
    """Per document: words covered by benchmark phrases, the items they come from, and the verdict.

    A document is contaminated if at least a twentieth of its words are covered.
    """
    reach = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, h: F.struct(
            F.greatest(s["end"], h["start"] + h["length"]).alias("end"),
            (s["n"] + F.greatest(h["start"] + h["length"] - F.greatest(s["end"], h["start"]), F.lit(0))).alias("n")),
        lambda s: s["n"])
    return (found.withColumn("n_hit", reach)
            .withColumn("items", F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"]))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items, and whether it is contaminated."""
    items = table(spark, tables_dir, "benchmark").select("item_id", "text")
    found = contamination(find_items(build_index(table(spark, tables_dir, "documents")), items))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no benchmark item contaminates, with their columns unchanged.

    Contaminated texts are few, so they are told by id and hash of the text; rows that share
    both share the verdict.
    """
    keyed = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    index = build_index(keyed.select(key.alias("doc_id"), "text"))
    bad = stored(contamination(find_items(index, items)).where("contaminated").select(F.col("doc_id").alias("bad")).distinct(),
                 "contaminated")
    bad = small(bad)
    return docs.join(bad, F.xxhash64(docs[doc_id], docs[text]) == bad["bad"], "left_anti")
