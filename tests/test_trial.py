"""The experiment's verdicts and interim looks, and population tests, on made-up users."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import shift, trial
from churnlens.plans import decision_jobs, experiment_jobs

START = dt.datetime(2026, 1, 1, 5)
OUTCOMES = "user_id long, treatment int, retained int, assigned_at timestamp"


def experiment(kept_treated, kept_control, per_arm=100):
    """Outcome rows of two arms, assigned evenly over two weeks."""
    rows = [(arm * per_arm + i, arm, int(i * 7 % per_arm < kept), START + dt.timedelta(days=i * 14 / per_arm))
            for arm, kept in ((1, kept_treated), (0, kept_control)) for i in range(per_arm)]
    return rows + [rows[0], (998, 1, None, START), (999, None, 1, START)]


def test_verdict(spark):
    outcomes = spark.createDataFrame(experiment(60, 45), OUTCOMES)
    segments = spark.createDataFrame([(i, "Persuadable" if i < 100 else "Sleeping Dog") for i in range(200)], "user_id long, segment string")
    rows = {r.population: r for r in trial.experiment_verdict(outcomes, segments).collect()}
    assert set(rows) == {"All", "Persuadable", "Sure Thing", "Lost Cause"}
    everyone = rows["All"]
    assert (everyone.n_treated, everyone.n_control, everyone.p_value, everyone.significant) == (100, 100, 0.031686, True)
    half = 1.959963984540054 * math.sqrt(0.6 * 0.4 / 100 + 0.45 * 0.55 / 100)
    assert (everyone.lift, everyone.ci_low, everyone.ci_high) == pytest.approx((0.15, 0.15 - half, 0.15 + half))
    only_control = rows["Persuadable"]
    assert (only_control.n_treated, only_control.n_control, only_control.lift, only_control.significant) == (0, 100, None, False)
    assert rows["Lost Cause"].n_treated == 0 and rows["Lost Cause"].alpha == pytest.approx(0.05 / 3)


def test_bounds_share_out_the_error():
    assert trial.stopping_bounds([0.5, 1.0]) == pytest.approx([2.963, 1.969], abs=6e-4)
    assert trial.stopping_bounds([1.0]) == pytest.approx([1.96], abs=1e-3)
    assert trial.stopping_bounds([0.01, 1.0])[0] is None


def test_experiments_without_effect_seldom_stop():
    infos = [0.1, 0.25, 0.4, 0.42, 0.7, 0.9, 1.0]
    bounds = np.array([math.inf if b is None else b for b in trial.stopping_bounds(infos)])
    steps = np.random.default_rng(3).normal(size=(200_000, len(infos))) * np.sqrt(np.diff([0, *infos]))
    stopped = (np.abs(steps.cumsum(axis=1) / np.sqrt(infos)) >= bounds).any(axis=1).mean()
    assert stopped == pytest.approx(0.05, abs=0.003)


def test_sequential_looks(spark):
    looks = trial.sequential_test(spark.createDataFrame(experiment(80, 40), OUTCOMES)).collect()
    assert [(r.look, r.n_treated, r.n_control, r.info) for r in looks] == [(1, 50, 50, 0.5), (2, 100, 100, 1.0)]
    assert looks[1].lift == pytest.approx(0.4) and looks[1].stop_effect and looks[1].success_chance is None
    assert looks[0].success_chance > 0.9 and not looks[0].stop_futility
    flat = trial.sequential_test(spark.createDataFrame(experiment(40, 40), OUTCOMES)).collect()
    assert flat[0].stop_futility and not flat[1].stop_effect
    assert trial.sequential_test(spark.createDataFrame([], OUTCOMES)).count() == 0


def test_send_list_laws(spark, mid_dir, tmp_path):
    chosen = experiment_jobs.campaign_send_list(spark, mid_dir, str(tmp_path))
    reach = {r.scenario_id: r.targeted_reach for r in decision_jobs.targeting_roi(spark, mid_dir).collect()}
    counts = {r.scenario_id: r["count"] for r in chosen.groupBy("scenario_id").count().collect()}
    assert counts == {k: n for k, n in reach.items() if n}
    written = spark.read.csv(str(tmp_path / "send_list"), header=True, inferSchema=True)
    assert written.count() == chosen.count() and written.select("scenario_id", "user_id").exceptAll(chosen.select("scenario_id", "user_id")).count() == 0


def test_population_shift(spark):
    def people(values):
        return spark.createDataFrame([(float(v), float(v), 0.5) for v in values], "txn_d14 double, value_d14 double, p2m_ratio double")

    a, b = people(range(100)), people(range(30, 130))
    rows = {r.feature: r for r in shift.population_shift(a, b).collect()}
    assert rows["txn_d14"].ks == pytest.approx(0.3) and not rows["txn_d14"].similar
    assert (rows["p2m_ratio"].ks, rows["p2m_ratio"].p_value, rows["p2m_ratio"].similar) == (0, 1, True)
    assert shift.shift_verdict(shift.population_shift(a, b)).first().alike is False
    assert {r.feature: r.p_value for r in shift.population_shift(b, a).collect()} == {f: r.p_value for f, r in rows.items()}
    assert shift.population_shift(a, b.limit(0)).count() == 0
    tails = spark.range(1).select(*[shift.kolmogorov_tail(F.lit(x)).alias(str(x)) for x in (0.0, 0.5, 0.999999, 1.0, 2.0)]).first()
    exact = [1.0] + [2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 200)) for x in (0.5, 0.999999, 1.0, 2.0)]
    assert list(tails) == pytest.approx(exact, abs=1e-9) and round(tails[3], 2) == 0.27


def test_correlation_shift(spark):
    rng = np.random.default_rng(1)
    left, right = (rng.normal(size=(40, len(shift.CORRELATED))) for _ in range(2))
    frames = [spark.createDataFrame(x.tolist(), [*shift.CORRELATED]) for x in (left, right)]
    out = shift.correlation_shift(*frames).collect()
    expected = np.linalg.norm(np.corrcoef(left.T) - np.corrcoef(right.T))
    assert len(out) == 36 and out[0].frobenius_norm == pytest.approx(expected)


def test_drift_between_chosen_runs(spark):
    days = [dt.date(2025, m, 15) for m in (8, 9, 10)]
    rows = [(1, "boosted", days[0], 0.2), (1, "boosted", days[2], 0.6), (1, "boosted", days[2], 0.6), (2, "boosted", days[2], float("nan")),
            (3, "boosted", days[1], 0.4), (4, "boosted", days[2], 0.4), (1, "logistic", days[2], 0.9)]
    history = spark.createDataFrame(rows, "user_id long, model string, run_date date, churn_prob double")
    first = {r.user_id: r for r in shift.score_drift(history, runs=(days[0], days[2])).collect()}
    back = {r.user_id: r for r in shift.score_drift(history, runs=(days[2], days[0])).collect()}
    assert set(first) == {1, 4} and first[1].change == pytest.approx(0.4) == -back[1].change and first[1].label_changed and back[1].label_changed
    assert first[4].prob_before is None and first[4].change is None and first[4].label_changed is None
    single = shift.score_drift(history.where("model = 'logistic'"), "logistic").collect()
    assert [(r.user_id, r.prob_before, r.prob_after) for r in single] == [(1, None, 0.9)]
    summary = shift.drift_summary(shift.score_drift(history, runs=(days[0], days[2]))).first()
    assert tuple(summary) == (1, pytest.approx(0.4), 1.0)
