"""Reading the cashback experiment: guardrails, verdicts and interim looks.

Users are compared by the arm they were assigned to, whatever they did afterwards.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.expressions import finite, norm_cdf, norm_quantile, round_half_up
from churnlens.operators.payments import distinct_payments

ALPHA = 0.05
#: Segments whose lift the experiment was planned to show; each gets a third of the error rate.
PLANNED_SEGMENTS = ("Persuadable", "Sure Thing", "Lost Cause")
WEEK_MICROS = 7 * 86_400 * 1_000_000


def arm_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per user with a known arm and outcome: user_id, treatment, retained, assigned_at."""
    return (outcomes.where(F.col("treatment").isin(0, 1) & F.col("retained").isin(0, 1))
            .select("user_id", "treatment", "retained", "assigned_at").dropDuplicates(["user_id"]))


def full_weeks(start: str, end: str) -> F.Column:
    return F.floor((F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / WEEK_MICROS).cast("int")


def experiment_guardrails(outcomes: DataFrame, payments: DataFrame, limit: float = -2.0) -> DataFrame:
    """Weekly means per arm of three things the offer must not harm: value per payment, share of
    merchant payments and number of categories.

    Weeks count from each user's own assignment. Means are taken per user first, so a wallet
    with many payments weighs as much as any other. ``breach`` marks a treated mean more than
    two standard errors below that of control users."""
    arms = (outcomes.where(F.col("treatment").isin(0, 1)).select("user_id", "treatment", "assigned_at")
            .dropDuplicates(["user_id"]))
    pays = distinct_payments(payments, ["txn_id", "user_id", "txn_ts", "value", "is_p2m", "category"])
    weekly = (pays.join(arms, "user_id").where(F.col("txn_ts") >= F.col("assigned_at"))
              .groupBy("user_id", "treatment", full_weeks("assigned_at", "txn_ts").alias("week"))
              .agg(F.avg(finite("value")).alias("avg_value"), F.avg("is_p2m").alias("p2m_ratio"),
                   F.count_distinct("category").cast("double").alias("cat_diversity")))
    long = weekly.unpivot(["treatment", "week"], ["avg_value", "p2m_ratio", "cat_diversity"], "metric", "x").where("x is not null")
    treated, control = (F.when(F.col("treatment") == arm, F.col("x")) for arm in (1, 0))
    table = long.groupBy("week", "metric").agg(
        F.count(treated).alias("n_treated"), F.count(control).alias("n_control"), F.avg(treated).alias("mean_treated"),
        F.avg(control).alias("mean_control"), F.var_samp(treated).alias("v1"), F.var_samp(control).alias("v0"))
    sigma = F.when((F.col("n_treated") > 1) & (F.col("n_control") > 1),
                   F.sqrt(F.col("v1") / F.col("n_treated") + F.col("v0") / F.col("n_control")))
    z = F.when(F.col("sigma") >= 1e-9, (F.col("mean_treated") - F.col("mean_control")) / F.col("sigma"))
    return (table.withColumn("sigma", sigma).withColumn("z", z).drop("v1", "v0")
            .withColumn("breach", F.coalesce(F.col("z") < limit, F.lit(False))))


def experiment_verdict(outcomes: DataFrame, segmented: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Retention lift of the offer with its interval and significance, over all users and in each
    planned segment, where ``alpha`` is divided by their number. Empty populations stay in the table."""
    rows = arm_outcomes(outcomes).join(segmented.select("user_id", "segment"), "user_id", "left")
    counts = rows.withColumn("population", F.explode(F.array(F.lit("All"), F.col("segment")))).groupBy("population").agg(
        F.count_if(F.col("treatment") == 1).alias("n1"), F.count_if(F.col("treatment") == 0).alias("n0"),
        F.avg(F.when(F.col("treatment") == 1, F.col("retained"))).alias("b"),
        F.avg(F.when(F.col("treatment") == 0, F.col("retained"))).alias("a"))
    planned = [("All", alpha)] + [(s, alpha / len(PLANNED_SEGMENTS)) for s in PLANNED_SEGMENTS]
    plan = rows.sparkSession.createDataFrame([(p, a, norm_quantile(1 - a / 2)) for p, a in planned], "population string, alpha double, q double")
    se = F.sqrt(F.col("b") * (1 - F.col("b")) / F.greatest("n1", F.lit(1)) + F.col("a") * (1 - F.col("a")) / F.greatest("n0", F.lit(1)))
    out = F.broadcast(plan).join(counts, "population", "left").withColumns({"lift": F.col("b") - F.col("a"), "se": se})
    p = F.when(F.col("se") > 0, 2 * norm_cdf(-F.abs(F.col("lift") / F.col("se"))))
    return out.withColumn("p", p).select(
        "population", "alpha", F.coalesce("n1", F.lit(0)).alias("n_treated"), F.coalesce("n0", F.lit(0)).alias("n_control"), "lift",
        (F.col("lift") - F.col("q") * F.col("se")).alias("ci_low"), (F.col("lift") + F.col("q") * F.col("se")).alias("ci_high"),
        round_half_up("p", 6).alias("p_value"), F.coalesce(F.col("p") < F.col("alpha"), F.lit(False)).alias("significant"))


def spent_error(info: float) -> float:
    """Share of false alarms allowed up to a fraction of all users: next to none early, 5 % at the end."""
    return 4 - 4 * NormalDist().cdf(2.241403 / math.sqrt(info)) if info > 0 else 0.0


def stopping_bounds(infos: list[float]) -> list[float | None]:
    """Bound of |z| at each look so that, without an effect, a first crossing is as likely as ``spent_error`` allows.

    z times the root of the information is a sum of independent steps. Its density among the
    experiments not yet stopped is carried from look to look on a grid (Lan and DeMets, 1983).
    None where less than 1e-9 may be spent."""
    tail = np.vectorize(lambda x: 0.5 * math.erfc(x / math.sqrt(2)), otypes=[float])
    bounds, grid, mass, before = [], np.zeros(1), np.ones(1), 0.0
    for info in infos:
        step, spend = math.sqrt(info - before), spent_error(info) - spent_error(before)

        def crossing(bound: float) -> float:
            edge = bound * math.sqrt(info)
            return float(mass @ (tail((edge - grid) / step) + tail((edge + grid) / step)))

        low, high = 0.0, 10.0
        for _ in range(60 if spend >= 1e-9 else 0):
            middle = (low + high) / 2
            low, high = (middle, high) if crossing(middle) > spend else (low, middle)
        bounds.append(high if spend >= 1e-9 else None)
        # Gauss-Legendre nodes of what stays inside the bound.
        nodes, weights = np.polynomial.legendre.leggauss(400)
        inside = high * math.sqrt(info)
        density = np.exp(-((nodes[:, None] * inside - grid) / step) ** 2 / 2) @ mass / (step * math.sqrt(2 * math.pi))
        grid, mass, before = nodes * inside, weights * inside * density, info
    return bounds


def sequential_test(outcomes: DataFrame, futile: float = 0.2) -> DataFrame:
    """One row per weekly look at the experiment: may it stop, for an effect or because none will show?

    Looks follow the weeks since the first assignment in which users were assigned. Only their
    counts, a few numbers a week, are used to work out the bounds. ``success_chance`` is the
    chance to cross the last bound if the trend so far continues."""
    arms = arm_outcomes(outcomes)
    start = arms.agg(F.min("assigned_at").alias("start"))
    weeks = (arms.crossJoin(F.broadcast(start)).groupBy(full_weeks("start", "assigned_at").alias("week"), "treatment")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("retained").alias("kept")).orderBy("week").collect())
    total, looks, so_far = sum(w.n for w in weeks), [], {0: [0, 0], 1: [0, 0]}
    for k, week in enumerate(weeks):
        so_far[week.treatment][0] += week.n
        so_far[week.treatment][1] += week.kept
        if k + 1 == len(weeks) or weeks[k + 1].week != week.week:
            looks.append((so_far[1][0], so_far[0][0], so_far[1][1], so_far[0][1]))
    infos = [(n1 + n0) / total for n1, n0, _, _ in looks]
    bounds, rows = stopping_bounds(infos), []
    for look, ((n1, n0, kept1, kept0), info, bound) in enumerate(zip(looks, infos, bounds, strict=True), 1):
        lift = z = chance = None
        if n1 and n0:
            b, a = kept1 / n1, kept0 / n0
            lift, se = b - a, math.sqrt(b * (1 - b) / n1 + a * (1 - a) / n0)
            z = lift / se if se else None
        if z is not None and look < len(looks) and bounds[-1] is not None:
            chance = NormalDist().cdf((z / math.sqrt(info) - bounds[-1]) / math.sqrt(1 - info))
        rows.append((look, n1, n0, lift, z, info, bound, None not in (z, bound) and abs(z) >= bound, chance, chance is not None and chance < futile))
    return outcomes.sparkSession.createDataFrame(
        rows, "look int, n_treated long, n_control long, lift double, z double, info double, bound double, "
              "stop_effect boolean, success_chance double, stop_futility boolean")
