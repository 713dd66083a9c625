"""The whole pipeline on odd rows and on a small table."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    good = [" ".join(f"{chr(97 + i)}{k * 7919 % 1000}" for k in range(80)) for i in range(6)]
    # Made-up rows: clean texts, a copy, a near copy, a benchmark item, junk and nulls.
    item = " ".join(f"item{k}" for k in range(20))
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(good)]
    rows += [(10, good[0], "en", "s", 1), (11, good[1] + " end", None, None, None), (12, item, "en", "s", 1), (13, None, "en", "s", 0),
             (None, "short", "en", "s", 5), (14, "again " * 100, "en", "s", 600)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(6))


def test_small_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert 0 < corpus_pipeline.run(spark, folder).count() < spark.read.parquet(f"{folder}/documents.parquet").count()
