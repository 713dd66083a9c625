"""Quality rules judged per document and per host.

Each text is counted (words, symbols, repeated lines, repeated five-word runs) and held
against fixed rules. A host whose documents mostly break a rule is then rejected as a
whole. Small hosts say little by themselves, so each host's failure rate is shrunk
towards the rate of all hosts with a beta prior whose strength is estimated from how much
hosts differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from churnlens.llm.frames import small, stored, table
from churnlens.llm.words import NOT_SPACE, covered, mix, owners, repeated, text_blocks, window_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5
#: A host is rejected when its shrunk share of documents breaking any one rule is above this.
HOST_FAILURE_RATE = 0.5

_CODE_POINT_STARTS = (np.arange(256) & 0xC0) != 0x80
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NOT_NEWLINE = np.arange(256) != 0x0A


def count_texts(texts: pa.Array) -> pa.Array:
    """Count words, code points in words, symbols, repeated lines and repeated words of each text."""
    parts = {name: [np.zeros(0, dtype=np.int64)] for name in COUNTS}
    for block in text_blocks(texts):
        starts, ends, first = block.spans(NOT_SPACE)
        parts["n_words"].append(np.diff(first))
        parts["word_chars"].append(block.counts(NOT_SPACE & _CODE_POINT_STARTS))
        parts["n_symbols"].append(block.counts(_SYMBOLS))

        line_starts, line_ends, first_line = block.spans(_NOT_NEWLINE)
        text = owners(first_line)
        worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        text = text[worded]
        keys = mix(block.hashes(line_starts[worded], line_ends[worded]) + text.astype(np.uint64))
        parts["n_dup_lines"].append(np.bincount(text[repeated(keys)[1]], minlength=len(block)))

        at, windows = window_hashes(block.hashes(starts, ends), first, REPEAT_WINDOW)
        text = owners(first)
        again, _ = repeated(mix(windows + text[at].astype(np.uint64)))
        hit = covered(at[again], REPEAT_WINDOW, len(starts))
        parts["n_repeat_words"].append(np.bincount(text[hit], minlength=len(block)))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(parts[name]).astype(np.int64)) for name in COUNTS], names=list(COUNTS))


def text_counts(text: str | Column) -> Column:
    """Column of the counts of a text column, as a struct."""
    kind = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
    return F.arrow_udf(count_texts, kind)(F.col(text) if isinstance(text, str) else text)


def rules(counts: str = "counts") -> dict[str, Column]:
    """The rules a document can break, by name."""
    c = {name: F.col(f"{counts}.{name}") for name in COUNTS}
    return {
        "few_words": c["n_words"] < 10,
        "repeated_words": 100 * c["n_repeat_words"] > 20 * c["n_words"],
        "symbols": 10 * c["n_symbols"] > c["word_chars"],
        "repeated_lines": 10 * c["n_dup_lines"] > c["n_words"],
    }


def host_verdicts(counted: DataFrame, max_rate: float = HOST_FAILURE_RATE) -> DataFrame:
    """One row per host of ``counted`` (host, counts): documents, shrunk failure rates, ``host_kept``.

    The prior of a rule is the beta distribution with the mean and spread of the hosts'
    failure rates, by the method of moments; with one host, or hosts that do not differ, it
    weighs as much as the average host. A null host is a host of its own.
    """
    names = list(rules())
    hosts = stored(counted.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), *[F.sum(rule.cast("long")).alias(name) for name, rule in rules().items()]),
        "hosts")
    spread = [F.coalesce(F.var_samp(F.col(name) / F.col("n_docs")), F.lit(0.0)).alias(f"{name}_var") for name in names]
    total = hosts.agg(F.avg("n_docs").alias("weight"), F.sum("n_docs").alias("docs"),
                      *[F.sum(name).alias(f"{name}_sum") for name in names], *spread).first()
    rates = []
    for name in names:
        mean = (total[f"{name}_sum"] or 0) / max(total["docs"] or 0, 1)
        variance = total[f"{name}_var"] or 0.0
        weight = mean * (1 - mean) / variance - 1 if variance > 0 else total["weight"] or 1.0
        weight = max(weight, 1.0)
        rates.append(((F.col(name) + mean * weight) / (F.col("n_docs") + weight)).alias(f"{name}_rate"))
    kept = ~F.greatest(*[F.col(f"{name}_rate") for name in names], F.lit(0.0)).__gt__(max_rate)
    return hosts.select("host", "n_docs", *rates).withColumn("host_kept", kept)


def judge(counted: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to counted documents; a document stays if it and its host pass."""
    broken = rules()
    verdicts = small(hosts.select(F.col("host").alias("verdict_host"), "host_kept"))
    return (counted.join(verdicts, F.col("host").eqNullSafe(F.col("verdict_host")), "left")
            .withColumn("base_failed", broken["few_words"] | broken["repeated_words"])
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept")))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document; its ``source`` is its host. Null texts have no words."""
    docs = table(spark, tables_dir, "documents")
    counted = stored(docs.select("doc_id", F.col("source").alias("host"), text_counts("text").alias("counts")),
                     "text-counts")
    return judge(counted, host_verdicts(counted)).select("doc_id", "counts.*", "base_failed", "kept")


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged.

    Counts are cheap next to moving text, so they are made twice (for the hosts, then for
    the rows) and the text is never shuffled for them.
    """
    counted = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                          docs[host].alias("host"), text_counts(docs[text]).alias("counts"))
    hosts = host_verdicts(counted.select("host", "counts"))
    return judge(counted, hosts).where("kept").select("document.*")
