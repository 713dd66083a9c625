"""Churn and uplift model laws on the sf0.01 tables: quality bounds, CV spread,
save/reload, attributions and the logistic optimum."""

import dataclasses
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlens.models import churn as cm
from churnlens.operators import evaluation as ev
from churnlens.operators.features import labelled, model_feature_frame
from churnlens.operators.sampling import assign_folds, stratified_split
from churnlens.plans import model_jobs
from churnlens.plans.common import users
from tests.conftest import data_root

# A smaller boosting budget than the library default keeps the suite quick.
SMALL = cm.BoostedConfig(max_trees=60, first_chunk=60, patience=15)


@pytest.fixture(scope="module")
def fitted(spark):
    u = users(spark, os.path.join(data_root(), "sf0.01")).checkpoint(eager=True)
    lab = labelled(u)
    split = stratified_split(lab)
    rows = lab.join(split.select("user_id", "split"), "user_id").checkpoint(eager=True)
    fit = cm.fit_boosted_churn(rows.where("split = 'train'"), rows.where("split = 'validation'"), SMALL)
    return u, rows, fit


def test_quality_on_test_users(spark, fitted):
    u, rows, fit = fitted
    test = cm.churn_probability(fit.model, rows.where("split = 'test'")).select(
        "user_id", F.lit("boosted").alias("model"), "churn_prob", F.col("churned").alias("y"))
    assert ev.auc_table(test).first()["auc"] > 0.55
    assert ev.brier_score(test).first()["brier"] < 0.25
    assert 1 <= fit.n_trees <= SMALL.max_trees


def test_fit_without_validation_rows(spark, fitted):
    _u, rows, _fit = fitted
    train, none = rows.where("split = 'train'"), rows.where("false")
    with pytest.raises(ValueError, match="no validation rows"):
        cm.fit_boosted_churn(train, none, SMALL)
    fit = cm.fit_boosted_churn(train, none, dataclasses.replace(SMALL, unchecked_trees=3))
    assert fit.n_trees == fit.model.stages[-1].getNumTrees == 3


def test_fits_on_few_users_take_few_tasks(spark, fitted):
    _u, rows, _fit = fitted
    tracker, partitions = spark.sparkContext.statusTracker(), spark.conf.get("spark.sql.shuffle.partitions")
    before = set(tracker.getJobIdsForGroup(None))
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    try:
        dealt = rows.repartition("user_id")
        cm.fit_logistic_churn(dealt)
        cm.cross_validate(dealt, assign_folds(rows, 2), 2, SMALL, 2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    stages = [tracker.getStageInfo(s) for job in set(tracker.getJobIdsForGroup(None)) - before for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 61


def test_scores_are_probabilities_and_labels_agree(spark, fitted):
    u, _rows, fit = fitted
    s = cm.score_churn(fit.model, u)
    bad = s.where((F.col("churn_prob") < 0) | (F.col("churn_prob") > 1)
                  | (F.col("churn_label") != (F.col("churn_prob") > 0.5).cast("int"))).count()
    assert bad == 0 and s.count() == u.count()


def test_save_and_reload_scores_identically(spark, fitted):
    u, _rows, fit = fitted
    path = os.path.join(tempfile.mkdtemp(prefix="model-test-"), "model")
    fit.model.write().save(path)
    a = cm.churn_probability(fit.model, u).select("user_id", "churn_prob")
    b = cm.churn_probability(PipelineModel.load(path), u).select("user_id", F.col("churn_prob").alias("p"))
    assert a.join(b, "user_id").where(F.col("churn_prob") != F.col("p")).count() == 0


def test_cross_validation_spread(spark, fitted):
    _u, rows, _fit = fitted
    train = rows.where("split != 'test'")
    cv = cm.cross_validate(train, assign_folds(train, 5), 20, SMALL).toPandas()
    assert len(cv) == 5 and (cv["auc"] > 0.55).all() and cv["std_auc"].iloc[0] < 0.10


def test_logistic_gradient_is_zero(spark, fitted):
    _u, rows, _fit = fitted
    fit = cm.fit_logistic_churn(rows)
    base = cm.featurize(rows, cm.MODEL_FEATURES).toPandas()
    x = np.column_stack([
        (base[cm.FILLED_PREFIX + f] - fit.means[f]) / fit.stds[f] if fit.stds[f] > 0 else np.zeros(len(base))
        for f in cm.MODEL_FEATURES])
    y = base["churned"].to_numpy()
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2.0 * n1), n / (2.0 * (n - n1)))
    coef = fit.coefficients.toPandas().set_index("feature")["coefficient"]
    beta = coef[cm.MODEL_FEATURES].to_numpy()
    b = coef["(intercept)"]
    p = 1 / (1 + np.exp(-(x @ beta + b)))
    grad_beta = beta + x.T @ (w * (p - y))
    grad_b = np.sum(w * (p - y))
    assert np.max(np.abs(grad_beta)) < 1e-3 and abs(grad_b) < 1e-3
    imp = cm.linear_importance(fit.coefficients).toPandas()
    assert math.isclose(imp["importance_pct"].sum(), 100.0)


def test_uplift_models_recover_observed_effect(spark):
    from churnlens.plans.model_jobs import uplift_models
    base = os.path.join(data_root(), "sf0.01")
    u, rows, m1, m0 = uplift_models(spark, base, n_trees=30)
    exp = rows.select("user_id", "treatment", "retained")
    p1 = cm.churn_probability(m1, rows, "p1").select("user_id", "p1")
    p0 = cm.churn_probability(m0, rows, "p0").select("user_id", "p0")
    j = exp.join(p1, "user_id").join(p0, "user_id")
    r = j.agg(F.avg("p1").alias("a1"), F.avg("p0").alias("a0"),
              F.avg(F.when(F.col("treatment") == 1, F.col("retained"))).alias("t"),
              F.avg(F.when(F.col("treatment") == 0, F.col("retained"))).alias("c")).first()
    assert abs((r["a1"] - r["a0"]) - (r["t"] - r["c"])) <= 0.05


def test_fit_does_not_depend_on_partitioning(spark):
    # Over 10,000 made-up users, more than the split points are sampled from.
    x = spark.range(12_000).select(F.col("id").alias("user_id"), (F.hash("id") % 9973 / 7).alias("value_d7"),
                                   (F.hash("id", F.lit(1)) % 997).cast("double").alias("value_d14"))
    x = x.withColumn("churned", (F.col("value_d7") + F.col("value_d14") + F.hash("user_id", F.lit(2)) % 800 > 0).cast("int"))
    scores = []
    for parts in (3, 7):
        model = cm.fit_boosted_fixed(x.repartition(parts), 5, cm.BoostedConfig(rows_per_part=3000), features=["value_d7", "value_d14"])
        scores.append(cm.churn_probability(model, x).select("user_id", F.col("churn_prob").alias(f"p{parts}")))
    far = scores[0].join(scores[1], "user_id").where(F.abs(F.col("p3") - F.col("p7")) > 1e-9)
    assert far.count() == 0


def test_kept_standardization_gives_the_same_scores(spark, small_dir, tmp_path):
    got = model_jobs.standardize_features(spark, small_dir, str(tmp_path))
    kept = spark.read.parquet(str(tmp_path / "standardization"))
    again = cm.apply_standardize(model_feature_frame(labelled(users(spark, small_dir))), kept)
    assert kept.count() == 1 and got.exceptAll(again).count() == 0
    assert all(abs(v) < 1e-9 for v in got.agg(*[F.avg(f) for f in cm.MODEL_FEATURES]).first())
