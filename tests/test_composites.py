"""The decision memo and strategy rows agree with the tables they are built from."""

import os

from pyspark.sql import functions as F

from churnlens.plans import cohort_jobs, decision_jobs
from tests.conftest import data_root


def test_decision_summary_matches_components(spark):
    base = os.path.join(data_root(), "sf0.01")
    memo = decision_jobs.decision_summary(spark, base, cv_auc=0.85, top_feature="txn_d14").first()
    gap = {r["status"]: r for r in cohort_jobs.day14_gap(spark, base).collect()}
    seg = {r["segment"]: r for r in decision_jobs.segment_summary(spark, base).collect()}
    roi = decision_jobs.targeting_roi(spark, base).where(F.col("scenario_id") == 101).first()
    assert memo["cv_auc"] == 0.85 and memo["top_feature"] == "txn_d14"
    assert memo["retained_median_txn_d14"] == gap["Retained"]["median_txn_d14"]
    assert memo["churned_median_txn_d14"] == gap["Churned"]["median_txn_d14"]
    assert memo["n_persuadable"] == seg["Persuadable"]["n_users"]
    assert memo["pct_persuadable"] == seg["Persuadable"]["pct_of_total"]
    assert (memo["targeted_retained"], memo["random_retained"], memo["gain"]) == \
        (roi["targeted_retained"], roi["random_retained"], roi["gain"])


def test_strategy_rows_match_components(spark):
    base = os.path.join(data_root(), "sf0.01")
    recs = {r["rank"]: r for r in decision_jobs.strategy_recommendations(spark, base, cv_auc=0.75).collect()}
    assert [recs[i]["action"] for i in (1, 2, 3, 4)] == ["targeted_offer", "day7_nudge", "worst_tier", "monthly_refit"]
    assert recs[1]["confidence"] == "Medium" and recs[4]["evidence"] == {"cv_auc": 0.75}
    audience = decision_jobs.activation_nudge_audience(spark, base)
    assert recs[2]["evidence"]["audience_size"] == audience.count()
    assert recs[2]["evidence"]["threshold"] == audience.first()["threshold"]
    tier = decision_jobs.tier_opportunity(spark, base).first()
    assert recs[3]["evidence"] == {"worst_tier": tier["worst_tier"], "worst_churn_rate": tier["worst_churn_rate"],
                                   "recoverable_users": tier["recoverable_users"]}
    assert set(recs[1]["evidence"]) == {"n_persuadable", "gain", "cost_per_retained"}
