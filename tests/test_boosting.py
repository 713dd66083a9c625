"""Boosted trees grown from histograms, on made-up users."""

import dataclasses
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from churnlens import session
from churnlens.models import churn as cm

FEATURES = ["value_d7", "value_d14"]


@pytest.fixture(scope="module")
def made_up(spark):
    x = spark.range(4000).select(F.col("id").alias("user_id"), (F.hash("id") % 500).cast("double").alias("value_d7"),
                                 (F.hash("id", F.lit(1)) % 300).cast("double").alias("value_d14"))
    return x.withColumn("churned", (F.col("value_d7") + F.abs("value_d14") + F.hash("user_id", F.lit(2)) % 300 > 100).cast("int")).checkpoint()


def fit(rows, cfg):
    return cm.fit_boosted_churn(rows.where("user_id % 5 > 0"), rows.where("user_id % 5 = 0"), cfg, features=FEATURES)


def test_jobs_do_not_grow_with_the_number_of_trees(spark, made_up):
    jobs = []
    for n in (5, 60):
        spark.sparkContext.setJobGroup(f"fit-{n}", "fit")
        assert len(fit(made_up, cm.BoostedConfig(max_trees=n, patience=60)).validation_loss) == n
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{n}")))
    assert abs(jobs[1] - jobs[0]) <= 10


def test_fit_stops_after_patience_rounds(made_up):
    found = fit(made_up, cm.BoostedConfig(patience=5, step_size=0.5))
    assert found.stopped_early and len(found.validation_loss) == found.n_trees + 5 == found.uncut.getNumTrees


def test_rows_in_several_parts_give_the_model_of_one(made_up):
    cfg = cm.BoostedConfig(max_trees=30)
    one, many = fit(made_up, cfg), fit(made_up, dataclasses.replace(cfg, rows_per_part=900))
    assert many.validation_loss == pytest.approx(one.validation_loss, rel=1e-9)
    library = cm._gbt(cfg, 30, "churned", "weight").fit(cm.weighted_rows(made_up.where("user_id % 5 > 0"), cfg, "churned", FEATURES, True))
    theirs = library.evaluateEachIteration(cm.weighted_rows(made_up.where("user_id % 5 = 0"), cfg, "churned", FEATURES, False))
    assert one.validation_loss[-1] == pytest.approx(theirs[-1], rel=0.02)


def test_package_is_sent_once_when_fits_start_together(monkeypatch):
    monkeypatch.setattr(session, "_SHIPPED", set())
    sent = []
    context = SimpleNamespace(applicationId="made-up", master="local[4]", addPyFile=lambda path: (time.sleep(0.2), sent.append(path)))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(session.ship_package, [SimpleNamespace(sparkContext=context)] * 4))
    assert len(sent) == 1


def test_a_hundred_thousand_users_are_fitted_in_one_task(spark):
    made_up = spark.range(130_000).select(F.col("id").alias("user_id"), (F.hash("id") % 500).cast("double").alias("value_d7"),
                                          (F.col("id") % 3 % 2).cast("int").alias("churned"), F.lit(1.0).alias("value_d14"))
    jobs = []
    for n in (1, 9):
        spark.sparkContext.setJobGroup(f"many-{n}", "fit")
        fit(made_up, cm.BoostedConfig(max_trees=n))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"many-{n}")))
    assert abs(jobs[1] - jobs[0]) <= 5


def test_scores_without_a_model_are_the_models(spark, made_up):
    found = fit(made_up, cm.BoostedConfig(patience=5, step_size=0.5))
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("scores", "scores")
    scored = found.scores(made_up, "own")
    assert not jobs.getJobIdsForGroup("scores")
    both = cm.churn_probability(found.model, scored)
    assert both.where("abs(own - churn_prob) > 1e-12 or own is null").count() == 0 and both.select("own").distinct().count() > 50
