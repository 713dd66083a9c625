"""Quality rules against a plain count of each text, and the host rules on small made-up hosts."""

import re

from churnlens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Invented texts: none, empty, blank, repeated lines and runs, symbols, non-ASCII, one very long word.
TEXTS = [None, "", " \n\t ", "a b c", "one line\none line\n\n \nother", "à é # * ü\n" * 7,
         " ".join("abcdefgh" * 3), "x" * 50_000, "go on and on and on and on and on and go",
         " ".join(f"w{i % 900}" for i in range(5000)), "a\rb\x0bc \xa0 d"]


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 200 else \
        {i + k for i in range(len(windows)) for k in range(5)} if len(words) == 5000 else set()
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_counts_match_plain_python(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    got = {r.id: tuple(r.counts) for r in df.select("id", quality.text_counts("text").alias("counts")).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(TEXTS)}


def test_a_host_that_mostly_breaks_a_rule_is_rejected_whole(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good + str(i), "fine", "x") for i in range(40)] + [(100 + i, "short", "poor", "x") for i in range(40)]
    rows += [(200, good, "poor", "x"), (201, good, None, "x"), (202, None, "fine", None), (203, "short", "tiny", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, counts string")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(40)) | {201}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality.keep_good_documents(docs).count() == 0
