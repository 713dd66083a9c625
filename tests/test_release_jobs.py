"""Jobs around newly fitted models, as users call them, on the smallest tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.models import churn as cm
from churnlens.operators import evaluation as ev
from churnlens.plans import decision_jobs, model_jobs, release_jobs
from churnlens.plans.common import labels


def test_curves_count_the_test_users(spark, small_dir, tmp_path):
    points = release_jobs.churn_test_curves(spark, small_dir, str(tmp_path)).toPandas()
    split = model_jobs.ChurnFits.of_tables(spark, small_dir).split.where("split = 'test'").toPandas()
    n_pos, n_neg = int(split.churned.sum()), int((1 - split.churned).sum())
    auc = {r.model: r.auc for r in spark.read.parquet(f"{tmp_path}/test_auc").collect()}
    for model, own in points.groupby("model"):
        own = own.sort_values("threshold", ascending=False)
        assert set(own.n_pos) == {n_pos} and set(own.n_neg) == {n_neg}
        assert own.true_pos.is_monotonic_increasing and own.false_pos.is_monotonic_increasing
        assert (own.true_pos.iloc[-1], own.false_pos.iloc[-1]) == (n_pos, n_neg)
        area = np.trapezoid(np.append(0, own.recall), np.append(0, own.fpr))
        assert area == pytest.approx(auc[model], abs=1e-4)
    assert set(points.model) == {"boosted", "logistic"}


def test_length_curve_matches_models_cut_to_each_length(spark, small_dir):
    rows = release_jobs.boosting_length_curve(spark, small_dir).toPandas().sort_values("n_trees").reset_index(drop=True)
    fits = model_jobs.ChurnFits.of_tables(spark, small_dir)
    (chosen,) = rows[rows.chosen].n_trees
    assert chosen == fits.boosted.n_trees == rows.n_trees[rows.validation_loss.idxmin()] and len(rows) in (chosen + 40, 500)
    for part, column in (("train", "train_loss"), ("validation", "validation_loss")):
        scored = cm.churn_probability(fits.boosted.model, fits.rows(part))
        own = F.when(F.col("churned") == 1, F.col("churn_prob")).otherwise(1 - F.col("churn_prob"))
        assert scored.agg(F.avg(-F.log(own))).first()[0] == pytest.approx(rows[column][chosen - 1], rel=1e-6)
    test = cm.churn_probability(fits.boosted.model, fits.rows("test")).select(F.lit(1).alias("model"), F.col("churned").alias("y"), "churn_prob")
    assert ev.auc_table(test, rounded=False).first().auc == pytest.approx(rows.test_auc[chosen - 1], abs=1e-6)


def test_audit_covers_all_labelled_users(spark, small_dir, tmp_path):
    groups = release_jobs.fresh_model_audit(spark, small_dir, str(tmp_path)).toPandas()
    n = labels(spark, small_dir).where("churned in (0, 1)").count()
    per = groups.groupby("attribute")
    assert set(per["size"].sum()) == {n} and len(per) == 3
    rates = (groups["size"] * groups.predicted_rate).groupby(groups.attribute).sum() / n
    assert rates.max() - rates.min() < 1e-4
    assert spark.read.parquet(f"{tmp_path}/verdict").count() == 1 and spark.read.parquet(f"{tmp_path}/importance").count() == 14


def test_decisions_rest_on_this_runs_figures(spark, small_dir, tmp_path):
    actions = {r["rank"]: r for r in release_jobs.retention_decision_run(spark, small_dir, out_dir=str(tmp_path)).collect()}
    keys = {1: {"n_persuadable", "gain", "cost_per_retained"}, 2: {"threshold", "audience_size", "top_feature_pct"},
            3: {"worst_tier", "worst_churn_rate", "recoverable_users"}, 4: {"cv_auc"}}
    assert {k: set(r.evidence) for k, r in actions.items()} == keys
    auc = model_jobs.cross_validate(spark, small_dir).first().mean_auc
    assert actions[4].evidence["cv_auc"] == pytest.approx(auc) and actions[1].confidence == ("High" if auc > 0.8 else "Medium")
    segments = spark.read.parquet(f"{tmp_path}/uplift/segmented_users")
    assert actions[1].evidence["n_persuadable"] == segments.where("segment = 'Persuadable'").count()
    assert actions[2].evidence["audience_size"] == decision_jobs.activation_nudge_audience(spark, small_dir).count()
    top = model_jobs.tree_importance(spark, small_dir).where("rank = 1").first()
    assert (actions[2].top_feature, actions[2].evidence["top_feature_pct"]) == (top.feature, top.split_pct)
    assert [actions[k].top_feature for k in (1, 3, 4)] == [None] * 3
    assert spark.read.parquet(f"{tmp_path}/memo").count() == 1 and spark.read.parquet(f"{tmp_path}/watch_list").count() == 5


def test_uploaded_users_are_scored(spark, small_dir, tmp_path):
    scored = release_jobs.upload_analysis_run(spark, small_dir, str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/ingest/accepted")
    assert sorted(r.user_id for r in scored.collect()) == sorted(r.user_id for r in accepted.collect())
    assert scored.where("split in ('train', 'validation', 'test') and churn_prob between 0 and 1 and churn_label = cast(churn_prob > 0.5 as int)").count() \
        == accepted.count()
    assert spark.read.parquet(f"{tmp_path}/test_auc").count() == 1


def test_uploaded_users_of_one_class_get_no_score(spark, small_dir, tmp_path):
    uploads = spark.read.parquet(f"{small_dir}/user_uploads.parquet").where("try_cast(trim(churned) as int) = 0")
    uploads.write.parquet(f"{tmp_path}/user_uploads.parquet")
    scored = release_jobs.upload_analysis_run(spark, str(tmp_path), f"{tmp_path}/out")
    assert scored.count() > 0 and scored.where("churn_prob is not null or churn_label is not null").count() == 0
