"""Near-duplicate classes against all pairs of a small made-up corpus, and the signature against its law."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from churnlens.llm import near_duplicates as nd


def runs(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_classes(rows):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, t or "", runs(t)) for i, t in rows]
    for n, (i, t, a) in enumerate(sets):
        for j, u, b in sets[:n]:
            if t == u or (a | b and len(a & b) >= 0.8 * len(a | b)):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in rows}


def corpus():
    """Invented texts: groups of near copies with a few words changed, exact copies and odd rows."""
    rng, rows = random.Random(3), []
    for _ in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(60, 300))]
        for _ in range(rng.randrange(1, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 30])):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            rows.append(" ".join(copy))
    rows += [None, "", "  ", "one two", "one  two", "one two three", "a b c d e", "a b c d e f", "z " * 5000]
    return list(enumerate(rows))


def test_classes_match_all_pairs(spark):
    rows = corpus()
    got = nd.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = plain_classes(rows)
    assert {r.doc_id: r.class_id for r in got} == expected
    assert {r.doc_id for r in got if r.is_kept} == set(expected.values())


def test_similar_texts_meet_among_hundreds_of_others(spark):
    # Invented texts: all share a long passage, and only each two of them are near copies.
    rng, rows = random.Random(8), []
    passage = [f"p{i}" for i in range(150)]
    for i in range(100):
        for copy in range(2):
            rows.append(" ".join(passage + [f"both{i}_{k}" for k in range(5)] + [f"own{i}_{copy}_{k}" for k in range(16)]))
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    got = nd.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = plain_classes(rows)
    assert len(set(expected.values())) == 100
    assert {r.doc_id: r.class_id for r in got} == expected


def test_one_row_of_each_class_stays(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in rows] + [(0, rows[0][1], 0), (None, "only here", 1)],
                                 "doc_id long, text string, root int")
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, *sorted(set(plain_classes(rows).values()))]
    assert nd.keep_one_of_each(docs.limit(0)).count() == 0


def test_signature_agreement_is_the_probability_jaccard_similarity():
    rng = np.random.default_rng(5)
    elements = rng.integers(1, 1 << 60, 40).astype(np.uint64)
    a, b = rng.integers(0, 4, 40).astype(float), rng.integers(0, 4, 40).astype(float)
    both = np.flatnonzero((a > 0) & (b > 0))
    expected = sum(1 / np.maximum(a / a[d], b / b[d]).sum() for d in both)
    text = np.repeat([0, 1], 40)
    weight, element = np.concatenate([a, b]), np.concatenate([elements, elements])
    on = weight > 0
    signature = nd.prob_min_hash(text[on], element[on], weight[on], 2, 20_000)
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.02


def test_repeated_lines_do_not_hide_near_copies():
    # Invented texts that differ only in how often one line stands in them.
    line = " ".join(f"line{k}" for k in range(15))
    for i in range(30):
        own = " ".join(f"own{i}_{k}" for k in range(200))
        one, many = nd.band_keys(pa.array([f"{own} {line} {line}", f"{own} {' '.join([line] * 30)}"])).to_pylist()
        assert set(one) & set(many)


def test_components_of_a_chain(spark):
    links = spark.range(30).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in nd.connected(links).collect()} == {(i, 0) for i in range(1, 31)}
