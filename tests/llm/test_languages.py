"""Language identification: code lengths against a plain coder, and unseen texts of the tables."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from churnlens.llm import languages
from churnlens.llm.frames import table
from churnlens.llm.words import text_blocks

# Invented training texts.
TEXTS = {"a": ["the cat sat on the mat", "That hat, the bat!", "x"], "b": ["der Hund und die Katze", "die Maus", ""], "c": ["été là-bas où ça"]}


def plain_bits(training, text):
    """Bits of a text after escapes with exclusion, from counts of every context of up to three bytes."""
    follow = defaultdict(Counter)
    for one in training:
        data = b"\0" * 3 + one.lower().encode()
        for t in range(3, len(data)):
            for k in range(4):
                follow[k, data[t - k:t]][data[t]] += 1
    bits, data = 0.0, b"\0" * 3 + text.lower().encode()
    for t in range(3, len(data)):
        ruled_out = set()
        for k in range(3, -1, -1):
            left = {s: n for s, n in follow[k, data[t - k:t]].items() if s not in ruled_out}
            space = sum(left.values()) + len(left)
            if data[t] in left:
                bits -= math.log2(left[data[t]] / space)
                break
            if left:
                bits -= math.log2(len(left) / space)
            ruled_out |= set(left)
        else:
            bits += math.log2(256 - len(ruled_out))
    return bits


def trained(spark):
    rows = [(lang, text) for lang, texts in TEXTS.items() for text in texts]
    rows += [(None, "no language"), ("a", None), ("b", "die Maus")]  # the last is a copy
    return languages.train(spark.createDataFrame(rows, "lang string, text string"))


def test_code_lengths_match_a_plain_coder(spark):
    model = trained(spark)
    texts = ["the hat", "die Katze sat", "zzz é 123", "", "x", "T", "où là", "the cat sat on the mat" * 3, ""]
    (block,) = text_blocks(pa.array(texts))
    expected = [[plain_bits(TEXTS[lang], text) for lang in model.languages] for text in texts]
    np.testing.assert_allclose(model.text_bits(block), expected, rtol=1e-5)


def test_odd_texts(spark):
    rows = [("the cat", 1), (None, 2), ("", 3), ("12 !?\n", 4), ("die Katze " * 50_000, 5), ("the cat", 1)]
    docs = spark.createDataFrame(rows, "text string, lang int")
    out = docs.select("lang", languages.language(trained(spark), "text").alias("found")).collect()
    assert [r.found.lang for r in sorted(out, key=lambda r: r.lang)] == ["a", "a", "und", "und", "und", "b"]
    assert all(0 <= r.found.score <= 1 for r in out)
    assert languages.train(docs.selectExpr("text", "cast(null as string) as lang")) is None
    assert docs.select(languages.language(None, "text").alias("found")).where("found.lang = 'und'").count() == 6


@pytest.mark.parametrize(("texts", "share"), [(languages.TRAINING_TEXTS, 0.97), (40, 0.9)])
def test_unseen_documents(spark, mid_dir, texts, share, monkeypatch):
    monkeypatch.setattr(languages.train, "__defaults__", ("text", "lang", texts))
    found = languages.language_report(spark, mid_dir).where("held_out").join(table(spark, mid_dir, "documents"), "doc_id").collect()
    right = sum(r.lang == r.lang_pred for r in found) / len(found)
    assert len(found) > 100 and right >= share
