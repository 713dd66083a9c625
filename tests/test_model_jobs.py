"""Whole model jobs as users call them, on the smallest tables, and the refit backtest on made-up users."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnlens.models import churn as cm
from churnlens.models.backtest import refit_backtest, validation_users
from churnlens.plans import batch_jobs, decision_jobs, model_jobs


@pytest.fixture(scope="module")
def signups(spark):
    """Made-up users over four months whose churn follows their early activity; the last month has one class."""
    x = spark.range(400).select(
        F.col("id").alias("user_id"), F.expr("add_months(date'2025-01-01', cast(id % 4 as int))").alias("signup_month"),
        (F.hash("id") % 50 + 50).cast("long").alias("txn_d14"), F.lit(2).alias("city_tier"))
    x = x.withColumns({"txn_d7": F.floor(F.col("txn_d14") / 2), "value_d7": F.lit(1.0), "value_d14": F.lit(2.0), "first_p2m_day": F.lit(3),
                       "has_first_p2m_d14": F.lit(1), "cat_diversity": F.lit(2), "p2m_ratio": F.lit(0.5)})
    late = F.col("signup_month") == dt.date(2025, 4, 1)
    return x.withColumn("churned", F.when(late, 0).otherwise((F.col("txn_d14") < 45 + F.hash("user_id", F.lit(1)) % 9).cast("int"))).checkpoint()


def test_backtest_laws(spark, signups):
    rows = refit_backtest(signups, cm.BoostedConfig(max_trees=8, first_chunk=8)).collect()
    assert [(r.signup_month.month, r.n_train, r.n_test) for r in rows] == [(2, 100, 100), (3, 200, 100), (4, 300, 100)]
    assert rows[0].auc_refit == rows[0].auc_stale > 0.8 and rows[1].auc_refit > 0.8
    assert rows[2].auc_refit is None and rows[2].auc_stale is None
    assert refit_backtest(signups.where("signup_month = '2025-01-01'")).count() == 0
    one_class = refit_backtest(signups.where("churned = 0")).collect()
    assert len(one_class) == 3 and all(r.auc_refit is None and r.auc_stale is None for r in one_class)


def test_validation_users_of_every_prefix_of_months(spark, signups):
    held = validation_users(signups).withColumn("held", F.lit(1))
    rows = signups.join(held, "user_id", "left").groupBy("signup_month", "churned").agg(F.count("*").alias("n"), F.sum("held").alias("h")).collect()
    for month in (1, 2, 3, 4):
        for churned in (0, 1):
            own = [r for r in rows if r.signup_month.month <= month and r.churned == churned]
            assert abs(sum(r.h or 0 for r in own) - 0.15 * sum(r.n for r in own)) <= 1


def test_decisions_measure_their_own_figures(spark, small_dir):
    folds = model_jobs.cross_validate(spark, small_dir).collect()
    economics = decision_jobs.campaign_economics(spark, small_dir).collect()
    assert {r.confidence for r in economics} == {"High" if folds[0].mean_auc > 0.8 else "Medium"}
    actions = decision_jobs.strategy_recommendations(spark, small_dir).collect()
    assert sorted(r["rank"] for r in actions) == [1, 2, 3, 4]
    (memo,) = decision_jobs.decision_summary(spark, small_dir).collect()
    assert memo.cv_auc == pytest.approx(folds[0].mean_auc)


def test_whole_batch_run(spark, small_dir, tmp_path):
    manifest = {r.table_name: r for r in batch_jobs.retention_batch_run(spark, small_dir, str(tmp_path)).collect()}
    n_users = spark.read.parquet(manifest["user_table"].path).count()
    assert all(manifest[name].n_rows == n_users for name in ("user_table", "scored_users", "segmented_users", "segment_export"))
    scored = spark.read.parquet(manifest["scored_users"].path)
    assert scored.where("churn_prob between 0 and 1 and churn_label = cast(churn_prob > 0.5 as int)").count() == n_users
    assert (tmp_path / "churn" / "model").exists() and (tmp_path / "churn" / "delong_test").exists()


def test_models_are_refitted_when_tables_change(spark, small_dir, tmp_path):
    for name in ("accounts", "payments", "offer_outcomes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    made = []
    for _ in range(2):
        model_jobs.shared(spark, str(tmp_path), "test", lambda: made.append(1))
    spark.read.parquet(f"{small_dir}/accounts.parquet").write.mode("append").parquet(f"{tmp_path}/accounts.parquet")
    model_jobs.shared(spark, str(tmp_path), "test", lambda: made.append(1))
    assert len(made) == 2


def test_shared_fits_notice_a_changed_table(spark, tmp_path):
    """A made-up table is replaced by one of as many rows and the same time of change."""
    for name in ("accounts", "payments", "offer_outcomes"):
        spark.range(3).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = [model_jobs.shared(spark, str(tmp_path), "made-up", object) for _ in range(2)]
    (file,) = (tmp_path / "payments.parquet").glob("*.parquet")
    time = file.stat().st_mtime_ns
    spark.range(3).withColumn("more", F.lit("value")).coalesce(1).write.parquet(f"{tmp_path}/other")
    file.write_bytes(next((tmp_path / "other").glob("*.parquet")).read_bytes())
    os.utime(file, ns=(time, time))
    assert kept[0] is kept[1] is not model_jobs.shared(spark, str(tmp_path), "made-up", object)
