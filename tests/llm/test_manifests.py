"""Merkle manifests against trees built one node at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from churnlens.llm import manifests


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trees(leaves):
    """Root and, per leaf, its siblings up to the root, of one tree of hex digests."""
    proofs, level = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(level) > 1:
        parents = []
        for at in range(0, len(level), 8):
            run = level[at:at + 8]
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append("".join(d for j, (d, _) in enumerate(run) if j != k))
            parents.append((sha("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        level = parents
    return level[0][0], proofs


def written(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def plain(rows):
    """{row: (leaf, subroot, root, hash of the siblings)} of rows (id, lang, text); of repeated rows the last."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((sha("".join(map(written, r))), r) for r in rows if r[1] == lang)
        own.sort(key=lambda x: (x[1][0] is not None, x[1][0] or 0))
        trees.append((own, *plain_trees([leaf for leaf, _ in own])))
    root, tops = plain_trees([subroot for _, subroot, _ in trees])
    return {r: (leaf, subroot, root, sha("".join(proof + top)))
            for (own, subroot, proofs), top in zip(trees, tops, strict=True)
            for (leaf, r), proof in zip(own, proofs, strict=True)}


def proven(spark, rows):
    frame = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5)
    frame = frame.withColumn("leaf", manifests.row_digest(F.col("id"), F.col("lang"), F.col("text"))).withColumn("tree", F.lit("kept"))
    return manifests.with_proofs(frame, "leaf", "lang", "id")


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 600, "de": 1, None: 8, "fr": 65, "": 64, "é": 2},
                                   {f"l{i}": 2 for i in range(10)}])
def test_proofs_match_plain_trees(spark, sizes):
    rows = [(i * 7 - 3, lang, f"Text {i} é") for lang, n in sizes.items() for i in range(n)]
    if len(sizes) > 3:  # odd rows: no id, no text, an empty text, a long one, a repeated row
        rows += [(None, "en", "a"), (10**6, "en", None), (10**6 + 1, None, ""), (10**6 + 2, "de", "x" * 200_000), rows[3], rows[3]]
    out = proven(spark, rows).withColumn("digest", manifests.proof_digest(F.col("proof"))).withColumn(
        "folded", manifests.folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "changed", manifests.folded_root(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert len(out) == len(rows) and {r.tree for r in out} == {"kept"}
    want = plain(rows)
    for r in out:
        leaf, subroot, root, digest = want[r.id, r.lang, r.text]
        assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, subroot, root, root)
        assert r.changed != root
        assert r.digest == digest or rows.count((r.id, r.lang, r.text)) > 1


def test_no_rows(spark):
    empty = spark.createDataFrame([], "id long, lang string, leaf string")
    assert manifests.with_proofs(empty, "leaf", "lang", "id").count() == 0
