"""Phrase search and contamination against a plain search of every window."""

import hashlib
import re

from pyspark.sql import functions as F

from churnlens.llm import phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    w, hit, names = words(text), set(), set()
    for name, item in items:
        x = words(item)
        for q in [x[i:i + 13] for i in range(max(1, len(x) - 12))] if x else []:
            for i in range(len(w) - len(q) + 1):
                if w[i:i + len(q)] == q:
                    hit.update(range(i, i + len(q)))
                    names.add(str(name))
    return len(w), len(hit), sorted(names), len(hit) > 0 and 20 * len(hit) >= len(w)


def sample():
    """Made-up items and texts that hold whole items, parts of them, near misses and odd rows."""
    long = " ".join(f"Term{i % 17} x{i}" for i in range(20))
    items = [(1, long), (10, "short phrase, Here"), (2, None), (3, "..."), (4, "the the the"), (5, long + " more")]
    texts = [None, "", long, "pre " + long.upper() + " post", " ".join(long.split()[:12]), " ".join(long.split()[5:18]),
             "a short-phrase here and there", "the the the the", "short phrase", "z " * 300 + "short phrase here",
             "É the the\nthe É", long + "\n" + long, "short", "phrase here"]
    return items, texts


def test_hits_match_a_plain_search(spark):
    items, texts = sample()
    docs = spark.createDataFrame([(i % 9, t) for i, t in enumerate(texts)] + [(None, texts[2])], "doc_id int, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = phrases.contamination(phrases.find_items(phrases.build_index(docs.coalesce(2)), table))
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()]
    expected = [(i % 9, *plain(t, items)) for i, t in enumerate(texts)] + [(None, *plain(texts[2], items))]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_query_blocks_give_the_same_result(spark, monkeypatch):
    items, texts = sample()
    index = phrases.build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    table = spark.createDataFrame(items, "item_id long, text string")
    pick = [F.col("doc_id"), F.col("n_hit"), F.col("items")]
    whole = phrases.contamination(phrases.find_items(index, table)).select(*pick).collect()
    monkeypatch.setattr(phrases, "QUERY_TERMS", 10)
    assert sorted(phrases.contamination(phrases.find_items(index, table)).select(*pick).collect()) == sorted(whole)


def test_proximity_allows_moved_words(spark):
    docs = spark.createDataFrame([(1, "alpha then beta gamma"), (2, "alpha one two three four beta gamma")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "alpha beta gamma")], "item_id string, text string")
    index = phrases.build_index(docs)
    near = {r.doc_id: len(r.hits) for r in phrases.find_items(index, items, slop=1).collect()}
    exact = {r.doc_id: len(r.hits) for r in phrases.find_items(index, items).collect()}
    assert near == {1: 1, 2: 0} and exact == {1: 0, 2: 0}


def test_dropping_keeps_columns_and_clean_rows(spark):
    items, texts = sample()
    docs = spark.createDataFrame([(i, t, "b") for i, t in enumerate(texts)], "doc_id long, text string, bad string")
    kept = phrases.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if not plain(t, items)[3]}
    assert phrases.drop_contaminated(docs.limit(0), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_digest_is_of_joined_ids(spark, tmp_path):
    items, texts = sample()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r.items_sha256 for r in phrases.contamination_report(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(",".join(plain(t, items)[2]).encode()).hexdigest() for i, t in enumerate(texts)}
