"""Documented numeric checks of sizing, uplift, DeLong and fairness formulas."""

import math

import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation as ev
from churnlens.operators import uplift as up


def test_uplift_quadrants(spark):
    df = spark.createDataFrame([(1, 0.3, 0.8), (2, 0.8, 0.9), (3, 0.2, 0.3), (4, 0.9, 0.2), (5, 0.6, 0.6001)],
                               "user_id long, p0 double, p1 double")
    seg = {r["user_id"]: r["segment"] for r in up.uplift_segments(df).collect()}
    assert seg == {1: "Persuadable", 2: "Sure Thing", 3: "Lost Cause", 4: "Sleeping Dog", 5: "Persuadable"}


def test_targeting_roi_law(spark):
    seg = spark.createDataFrame([(i, "Persuadable" if i % 7 == 0 else "Lost Cause") for i in range(1000)],
                                "user_id long, segment string")
    scen = spark.createDataFrame([(1, "a", 20.0, None, 0.67), (2, "b", 20.0, 0.0, 0.67), (3, "c", 35.0, 2500.0, 0.5)],
                                 "scenario_id long, label string, offer_cost double, budget double, response_rate double")
    rows = {r["scenario_id"]: r for r in up.targeting_roi_table(seg, scen).collect()}
    assert rows[1]["n_offers"] == 1500 and rows[2]["n_offers"] == 0 and rows[3]["n_offers"] == 71
    # Targeting beats random offers whenever there are no more offers than users.
    assert all(r["targeted_retained"] >= r["random_retained"] for r in rows.values() if r["n_offers"] <= 1000)
    assert rows[1]["targeted_reach"] == 143 and rows[1]["random_reach"] == math.floor(1500 * 143 / 1000)


def test_delong_worked_example(spark):
    y = [1, 1, 1, 0, 0, 0, 0]
    s1 = [.9, .6, .4, .6, .3, .2, .1]
    s2 = [.7, .3, .5, .6, .5, .4, .2]
    rows = [(i, "boosted", s1[i], y[i]) for i in range(7)] + [(i, "logistic", s2[i], y[i]) for i in range(7)]
    df = spark.createDataFrame(rows, "user_id long, model string, churn_prob double, y int")
    r = ev.delong_test(df).first()
    assert (r["auc1"], r["auc2"], r["z"], r["p_value"]) == (0.875, 0.625, 1.1407, 0.253993)
    assert (r["ci_low"], r["ci_high"]) == (-0.1796, 0.6796)
    assert r["significant"] is False and r["n_rows"] == 7
    cov = {(c["model_k"], c["model_l"]): c for c in ev.delong_covariance(df).collect()}
    auc = {a["model"]: a["auc"] for a in ev.auc_table(df).collect()}
    assert round(cov[("boosted", "boosted")]["auc_k"], 4) == auc["boosted"]


def test_one_class_model_gives_null_rates(spark):
    rows = [(i, "m", i / 10.0, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "user_id long, model string, churn_prob double, y int")
    assert ev.auc_table(df).first()["auc"] is None
    pts = ev.roc_curve(df).where("point_idx > 0").collect()
    assert pts and all(p["fpr"] is None for p in pts)
    assert ev.average_precision(df).first()["average_precision"] == 1.0


def test_auc_laws(spark):
    rows = [(i, "m", (i * 37 % 11) / 10.0, int(i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "user_id long, model string, churn_prob double, y int")
    a = ev.auc_table(df, rounded=False).first()["auc"]
    flipped = ev.auc_table(df.withColumn("y", 1 - F.col("y")), rounded=False).first()["auc"]
    squashed = ev.auc_table(df.withColumn("churn_prob", F.col("churn_prob") ** 3), rounded=False).first()["auc"]
    assert math.isclose(a + flipped, 1.0) and math.isclose(a, squashed)
    mids = ev.midranks(df).agg(F.sum("midrank")).first()[0]
    assert mids == 60 * 61 / 2
