"""Removal of repeats against a plain search of every 50-byte string."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from churnlens.llm import repeats


def plain(rows):
    """Per row: bytes, removed bytes, removed runs and hash of the rest, from a table of all 50-byte strings."""
    last = float("inf")
    rows = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in rows:
        for s in range(len(b) - 49):
            first[b[s:s + 50]] = min(first.get(b[s:s + 50], last), i)
    out = []
    for i, b in rows:
        gone = [False] * len(b)
        for s in range(len(b) - 49):
            if first[b[s:s + 50]] < i:
                gone[s:s + 50] = [True] * 50
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((None if i == last else i, len(b), sum(gone), runs,
                    hashlib.sha256(bytes(c for c, g in zip(b, gone, strict=True) if not g)).hexdigest()))
    return sorted(out, key=str)


def corpus():
    """Invented texts with shared passages of many lengths, copies, periodic text and odd rows."""
    rng = random.Random(11)

    def text(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    passages = [text(n) for n in (44, 49, 50, 51, 60, 130, 400, 900)]
    rows = []
    for i in range(120):
        parts = [text(rng.randrange(0, 120)) for _ in range(rng.randrange(1, 5))]
        parts += [p[rng.randrange(0, 20):] for p in rng.sample(passages, rng.randrange(0, 4))]
        rng.shuffle(parts)
        rows.append((i * 3 % 119, "".join(parts)))
    rows += [rows[5], (400, rows[7][1]), (401, None), (402, ""), (None, passages[-1]), (None, passages[-1] + "x"), (403, "ab" * 300),
             (404, "ab" * 200), (405, "z" * 51), (406, "z" * 50), (407, "z" * 49), (3, "another text " * 20), (3, "another text " * 9)]
    return rows


def test_removal_matches_a_plain_search(spark, tmp_path, monkeypatch):
    rows = corpus()
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20_000)
    got = sorted((tuple(r) for r in repeats.repeat_report(spark, str(tmp_path)).collect()), key=str)
    assert got == plain(rows)


def test_long_repeats_within_one_segment():
    # Made-up log lines: a passage of 15 stands between different lines of the same form.
    rng, rows = random.Random(4), []

    def lines(word, n):
        return "".join(f"{word} took {rng.randrange(100, 1000)} ms\n" for _ in range(n))

    for i in range(0, 40, 2):
        word = "".join(rng.choices("abcdefgh", k=14))
        passage = lines(word, 15)
        rows += [(i + k, lines(word, 3) + passage + lines(word, 3)) for k in range(2)]
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows]), pa.array([0] * len(rows), pa.int32()), pa.array([t for _, t in rows])],
                                       names=["doc_id", "text_key", "text"])
    gone = {i: set() for i, _ in rows}
    for span in repeats.find_in_bucket(pa.Table.from_batches(repeats.deal_segments(1)(iter([batch])))).to_pylist():
        gone[span["doc_id"]].update(range(span["start"], span["start"] + span["length"]))
    assert {i: len(own) for i, own in gone.items()} == {i: removed for i, _, removed, _, _ in plain(rows)}


def test_cleaned_texts_keep_their_columns(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, spans string, start int")
    clean = repeats.remove_repeats(docs)
    assert clean.columns == docs.columns
    assert clean.count() == len(rows)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[401] is None and texts[400] == "" and texts[402] == ""
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_texts_full_of_zero_bytes(monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 40)
    common = np.packbits(np.random.default_rng(1).random(repeats.COMMON_SLOTS) < 0.5)  # any choice of common strings gives the same spans
    for seed in range(60):
        rng = random.Random(seed)
        rows = [(i, "".join(rng.choice(["\0" * rng.randrange(1, 70), "a", "b\0"]) for _ in range(rng.randrange(1, 12)))) for i in range(8)]
        batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows]), pa.array([0] * len(rows), pa.int32()), pa.array([t for _, t in rows])],
                                           names=["doc_id", "text_key", "text"])
        gone = {i: set() for i, _ in rows}
        for span in repeats.find_in_bucket(pa.Table.from_batches(repeats.deal_segments(1, common)(iter([batch])))).to_pylist():
            gone[span["doc_id"]].update(range(span["start"], span["start"] + span["length"]))
        assert {i: len(own) for i, own in gone.items()} == {i: removed for i, _, removed, _, _ in plain(rows)}, seed
