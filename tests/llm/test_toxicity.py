"""Toxicity scores: accuracy on held-out labels and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm import toxicity


def auc(score, label):
    values, which, count = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - (count - 1) / 2)[which]
    n = label.sum()
    return (rank[label == 1].sum() - n * (n + 1) / 2) / (n * (len(label) - n))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    ranked = auc(rows.score.to_numpy(), rows.toxic.to_numpy())
    flagged = rows[rows.predicted == 1]
    # Some toxic labels have nothing in the text that tells them from others.
    assert ranked > 0.8 and flagged.toxic.mean() > 0.85 and flagged.toxic.sum() > 0.5 * rows.toxic.sum()


def test_threshold_does_not_move_with_the_number_of_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = labels.where(~toxicity.held_out(F.col("doc_id")))
    clean = docs.join(labels.where(toxicity.held_out(F.col("doc_id")) & (F.col("toxic") == 0)), "doc_id", "left_semi")
    texts = clean.select("text").toArrow().column("text").combine_chunks()
    for most in (seen.count() // 2, seen.count()):
        assert (toxicity.train(docs, seen, most).score(texts).to_numpy() >= 0.5).mean() < 0.02


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert toxicity.toxicity_report(spark, str(tmp_path)).count() == 0


def test_odd_rows_and_missing_classes(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "some words"), (4, "x" * 100_000), (4, "x" * 100_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = toxicity.toxicity_report(spark, str(tmp_path)).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
