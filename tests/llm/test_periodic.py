"""Periodic runs against a plain search of every period."""

import random

import pyarrow as pa

from churnlens.llm import periodic


def plain(text):
    """Runs (start, length, period) and collapsed words of a text, from comparing words q apart for every q."""
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]
    n, runs, stretches = len(words), [], set()
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(24, 3 * q) and (start, end + q) not in stretches:
                stretches.add((start, end + q))
                runs.append((start, end - start + q, q))
            start = end + 1
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    """Invented texts with loops of many periods, next to each other, within each other and cut short."""
    rng, out = random.Random(5), [None, "", " \n ", "a " * 23, "a " * 24, "\ta" * 25 + "\n", "a b " * 12, "a b " * 11 + "a", "x " + "a b c " * 900]
    for alphabet in ("ab", "abc", "abcdefghé"):
        for _ in range(150):
            words = []
            while len(words) < rng.randrange(1, 200):
                phrase = [rng.choice(alphabet) for _ in range(rng.randrange(1, 14))]
                if rng.random() < 0.3:
                    phrase = phrase * rng.randrange(2, 5) + [rng.choice(alphabet)]
                words += (phrase * rng.randrange(1, 9))[:rng.randrange(1, 90)]
            out.append(rng.choice([" ", "  ", "\n", " \t"]).join(words))
    inner = ["a"] * 30 + ["b"]
    out.append(" ".join((inner * 9)[5:]))
    return out + [out[-1]]


def test_runs_match_a_plain_search():
    rows = texts()
    found = periodic.collapse(pa.array(rows, pa.string())).to_pylist()
    assert len(found) == len(rows)
    for text, row in zip(rows, found, strict=True):
        runs, collapsed = plain(text)
        assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == runs, text
        assert row["collapsed"] == collapsed
    assert periodic.collapse(pa.array([], pa.string())).to_pylist() == []


def test_long_texts_take_near_linear_time():
    words = [str(i % 997) for i in range(100_000)] + ["a"] * 100_000 + [str(i) for i in range(100_000)]
    (row,) = periodic.collapse(pa.array([" ".join(words)])).to_pylist()
    assert row["runs"] == [{"start": 0, "length": 100_000, "period": 997}, {"start": 100_000, "length": 100_000, "period": 1}]


def test_report_columns(spark):
    rows = [(1, "x " + "a b " * 20 + "c " * 60, 1), (2, None, 1), (None, "", 1), (1, "one two", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    out = periodic.run_report(docs).collect()
    looped = next(r for r in out if r.n_runs)
    assert (looped.n_runs, looped.start, looped.length, looped.period, looped.exponent_milli) == (2, 41, 60, 1, 60_000)
    assert all(r.start is None and r.exponent_milli is None and r.collapsed_sha256 for r in out if not r.n_runs)
    assert len(out) == 4 and periodic.run_report(docs.limit(0)).count() == 0
