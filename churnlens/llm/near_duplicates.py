"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text is the set of its distinct five-word runs. ProbMinHash lets every run arrive as a
Poisson process whose rate is its weight and keeps, per register, the run that arrived
first; two texts agree in a register with the probability Jaccard similarity of their
sets. All runs weigh the same, however often a text repeats them, as in the verification. A process stops as soon as its next arrival comes too late for all
registers, so long texts cost little more than one arrival per run.

Texts that agree in a whole band of registers are candidates. Large groups of copies must
not turn into all their pairs: equal texts are one node, and each band's texts are first only
compared with that band's first and last text. Pairs that pass are linked, linked texts
share a class, and later rounds compare what is still apart with other texts of its bands.

Bands that hold several classes after that are settled exactly by a prefix filter: with all
runs in one order, the rarest first, similar texts share a run among the first of each, so
only texts that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from churnlens.llm.frames import small, stored, table
from churnlens.llm.words import NOT_SPACE, TextBlock, mix, owners, run_hashes, text_blocks, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 4


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct five-word runs of each text: text number and hash.

    A text of one to four words is one run of all its words.
    """
    starts, ends, first = block.spans(NOT_SPACE)
    hashes = block.hashes(starts, ends)
    at, runs = window_hashes(hashes, first, SHINGLE_WORDS)
    text = owners(first)[at]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(np.diff(first) == size)
        text, runs = np.concatenate([text, short]), np.concatenate([runs, run_hashes(hashes, first[short], size)])
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.concatenate(([True], (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])))[:len(runs)]
    return text[new], runs[new]


def prob_min_hash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures of weighted sets given as parallel arrays; 0 in all registers of an empty set."""
    first_arrival = np.full(n_texts * registers, np.inf)
    signature = np.zeros(n_texts * registers, dtype=np.uint64)
    state, time = element, np.zeros(len(element))
    while len(element):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53) / weight
        slot = text * registers + (mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first_arrival, slot, time)
        won = first_arrival[slot] == time
        signature[slot[won]] = element[won]
        latest = first_arrival.reshape(n_texts, registers).max(axis=1)
        on = time < latest[text]
        text, element, weight, state, time = text[on], element[on], weight[on], state[on], time[on]
    return signature.reshape(n_texts, registers)


def band_keys(texts: pa.Array) -> pa.Array:
    """For each text one key per band of its signature; none for a text without words."""
    keys, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for block in text_blocks(texts):
        text, runs = shingles(block)
        signature = prob_min_hash(text, runs, np.ones(len(runs)), len(block), BANDS * BAND_REGISTERS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(block), 1))
        for r in range(BAND_REGISTERS):
            bands = mix(bands + signature[:, r::BAND_REGISTERS])
        full = np.bincount(text, minlength=len(block)) > 0
        keys.append(bands[full].ravel().view(np.int64))
        sizes.append(full * BANDS)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(keys)))


def shingle_sets(texts: pa.Array) -> pa.Array:
    """The distinct runs of each text as 32-bit hashes, for comparing two texts exactly but for rare collisions."""
    values, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for block in text_blocks(texts):
        text, runs = shingles(block)
        values.append((runs >> np.uint64(32)).astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(text, minlength=len(block)))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(values)))


def text_key(text: Column) -> Column:
    """Names a text by its 64-bit hash; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def connected(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component: rows (node, root) for links (a, b).

    Alternates between hanging every larger neighbour of a node, then every smaller one,
    under the smallest, until nothing moves. No node's neighbours are gathered.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node <> root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("low", "node").alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node <> root").distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        near = large.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).union(lowest)
        edges = stored(near.where("node <> root").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges
        state = now


def compared_with(bands: DataFrame, turn: int) -> DataFrame:
    """Candidate pairs (a, b) of one round: each text with two others of each of its bands.

    Which two depends on the round. Pairs that share a root already are left out.
    """
    order = F.col("node") if turn == 0 else F.xxhash64("node", F.lit(turn), *([F.col("band")] if turn > 1 else []))
    key = F.struct(order.alias("order"), F.col("node").alias("b"), F.col("root").alias("b_root"))
    ends = bands.groupBy("band").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low.b <> high.b")
    pairs = bands.join(ends, "band").select("node", "root", F.explode(F.array("low", "high")).alias("end"))
    return (pairs.where("root <> end.b_root")
            .select(F.least("node", "end.b").alias("a"), F.greatest("node", "end.b").alias("b")).distinct())


def still_apart(bands: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Candidate pairs (a, b) that hold every similar pair of different roots in bands not compared in full.

    Runs that only one root has come before all others, then the rarest. From the first run that
    two similar texts share, each must have room for all the runs they share, so that run is among
    the first of both, and more so of the smaller text.
    """
    # Of up to three texts, each was compared with each.
    mixed = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where(
        "n > 3 and low <> high")
    nodes = bands.join(mixed, "band", "left_semi").select("node", "root").distinct()
    runs = stored(nodes.join(sets, "node").select("node", "root", F.size("runs").alias("size"), F.explode("runs").alias("run")), "open-runs")
    common = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where(
        "low <> high").select("run", "n")
    from_end = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), F.desc("run")))
    room = runs.join(common, "run").select("node", "root", "size", "run", from_end.alias("room"))
    slack = 1e-6  # for rounding
    longer = stored(room.where(F.col("room") >= threshold * F.col("size") - slack), "rare-runs")
    share = threshold / (1 + threshold)
    shorter = longer.where(F.col("room") >= 2 * share * F.col("size") - slack)
    a, b = shorter.alias("a"), longer.alias("b")
    return a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.root") != F.col("b.root"))
                  & (F.struct("a.size", "a.node") < F.struct("b.size", "b.node"))
                  & (F.least("a.room", "b.room") >= share * (F.col("a.size") + F.col("b.size")) - slack)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def sets_of(nodes: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct five-word runs of each of ``nodes``, read from one document of that text."""
    chosen = stored(signed.join(nodes.distinct(), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")),
                    "chosen-texts")
    chosen = small(chosen.toDF("chosen", "chosen_id"), rows=1_000_000)
    same = (F.col("node") == F.col("chosen")) & F.col("doc_id").eqNullSafe(F.col("chosen_id"))
    kind = T.ArrayType(T.IntegerType())
    return stored(texts.join(chosen, same, "left_semi").select("node", F.arrow_udf(shingle_sets, kind)("text").alias("runs"))
                  .dropDuplicates(["node"]), "shingles")


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The candidate pairs whose five-word runs have at least the given Jaccard similarity."""
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    shared = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(
        shared >= threshold * (F.size("left") + F.size("right") - shared)).select("a", "b")


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = SIMILARITY,
                      rounds: int = 3) -> DataFrame:
    """A row per row of ``docs``: doc_id, text_key, class_id (smallest id of the class) and n_in_class.

    Equal texts share a class, texts without words included. Ids may repeat; a null id is
    never a class's id unless the class has no other.
    """
    texts = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    keyed = texts.select("doc_id", text_key(F.col("text")).alias("node"), "text")
    signed = stored(keyed.select("doc_id", "node", F.arrow_udf(band_keys, T.ArrayType(T.LongType()))("text").alias("bands")),
                    "signatures")
    bands = stored(signed.select("node", F.explode("bands").alias("band")).distinct(), "bands")
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    bands = stored(bands.join(shared, "band").select("band", "node"), "shared-bands")
    sets = sets_of(bands.select("node"), signed, keyed)
    roots = None
    for turn in range(rounds + 1):
        rooted = bands.withColumn("root", F.col("node")) if roots is None else bands.join(roots, "node", "left").select(
            "band", "node", F.coalesce("root", "node").alias("root"))
        pairs = stored(compared_with(rooted, turn) if turn < rounds else still_apart(rooted, sets, threshold), "pairs")
        if pairs.isEmpty():
            break
        found = stored(verified(pairs, sets, threshold), "similar")
        links = found if roots is None else roots.toDF("a", "b").union(found)
        roots = connected(links)
    rooted = signed.select("doc_id", "node")
    rooted = rooted.withColumn("root", F.col("node")) if roots is None else rooted.join(roots, "node", "left").select(
        "doc_id", "node", F.coalesce("root", "node").alias("root"))
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n_in_class"),
                                         F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("kept"))
    return rooted.join(classes, "root").select(
        "doc_id", F.col("node").alias("text_key"), "class_id", "n_in_class",
        (F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("node") == F.col("kept.node"))).alias("is_kept"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(table(spark, tables_dir, "documents")).drop("text_key")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate class, that with the smallest id, with its columns unchanged."""
    kept = stored(duplicate_classes(docs, doc_id, text).where("is_kept").select(
        F.col("doc_id").alias("kept_id"), "text_key").distinct(), "kept-documents")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs[doc_id].alias("row_id"),
                       text_key(docs[text]).alias("row_key"))
    return (rows.join(kept, F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_key") == F.col("text_key")), "left_semi")
            .dropDuplicates(["row_id", "row_key"]).select("document.*"))
