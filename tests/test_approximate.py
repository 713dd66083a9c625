"""Approximate medians and quartiles are observed values within 1% of n of the
target rank."""

import math
import os

import numpy as np

from churnlens.operators import cohorts
from churnlens.operators.features import labelled
from churnlens.plans import decision_jobs
from churnlens.plans.common import users
from tests.conftest import data_root


def _within_band(values: np.ndarray, got: float, q: float) -> bool:
    v = np.sort(values)
    n = len(v)
    if got not in set(v.tolist()):
        return False
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    target = math.ceil(q * n)
    band = 0.01 * n
    return lo - band <= target <= hi + band


def test_day14_gap_approx_band(spark):
    u = users(spark, os.path.join(data_root(), "sf0.01"))
    got = {r["status"]: r for r in cohorts.day14_gap_approx(u).collect()}
    pdf = labelled(u).toPandas()
    for status, part in pdf.groupby(pdf["churned"].map({1: "Churned", 0: "Retained"})):
        for c in ("txn_d14", "value_d14", "cat_diversity"):
            assert _within_band(part[c].to_numpy(dtype=float), float(got[status][f"median_{c}"]), 0.5), (status, c)


def test_score_distribution_approx_band(spark):
    base = os.path.join(data_root(), "sf0.01")
    scored = decision_jobs.scored_users(spark, base)
    got = {r["archetype"]: r for r in cohorts.score_distribution_approx(scored).collect()}
    exact = {r["archetype"]: r for r in cohorts.score_distribution(scored).collect()}
    pdf = scored.toPandas()
    for arche, part in pdf.groupby(pdf["archetype"].fillna("<null>")):
        key = None if arche == "<null>" else arche
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _within_band(part["churn_prob"].to_numpy(), got[key][name], q), (arche, name)
        assert got[key]["n_users"] == exact[key]["n_users"] and got[key]["mean_prob"] == exact[key]["mean_prob"]
