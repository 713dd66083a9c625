"""Campaign strategy: the tables behind the retention recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.expressions import round_half_up
from churnlens.functions.ordered import exact_quantiles
from churnlens.operators.cohorts import city_tier_breakdown, day14_gap

HIGH_CONFIDENCE_AUC = 0.80
NUDGE_SHARE = 0.6
NUDGE_FLOOR = 3
RECOVERABLE_SHARE = 0.10


def persuadable_profile(users: DataFrame, segmented: DataFrame) -> DataFrame:
    """Persuadables' median 14-day payments, early merchant-payment share and most
    common tier with its share; zeros and a null tier when there are none."""
    p = users.join(segmented.where(F.col("segment") == "Persuadable").select("user_id"),
                   "user_id", "left_semi")
    base = p.agg(F.count(F.lit(1)).alias("n_users"),
                 F.avg("has_first_p2m_d14").alias("__early"))
    med = exact_quantiles(p, [], "txn_d14", {"median_txn_d14": 0.5})
    tiers = (p.where(F.col("city_tier").isNotNull()).groupBy("city_tier")
             .agg(F.count(F.lit(1)).alias("__n"))
             .agg(F.min_by("city_tier", F.struct(-F.col("__n"), F.col("city_tier"))).alias("top_tier"),
                  F.max("__n").alias("__top_n")))
    # Global aggregates return one row even without Persuadables.
    med_one = med.agg(F.max("median_txn_d14").alias("median_txn_d14"))
    j = base.crossJoin(tiers).crossJoin(med_one)
    none = F.col("n_users") == 0
    return j.select(
        "n_users",
        F.when(none, F.lit(0.0)).otherwise(F.col("median_txn_d14")).alias("median_txn_d14"),
        F.when(none, F.lit(0.0)).otherwise(round_half_up(F.col("__early") * 100.0, 1)).alias("pct_early_p2m"),
        F.col("top_tier").cast("int").alias("top_tier"),
        F.when(none | F.col("__top_n").isNull(), F.lit(0.0))
        .otherwise(round_half_up(F.col("__top_n") * 100.0 / F.col("n_users"), 1)).alias("top_tier_pct"))


def with_scalar(df: DataFrame, name: str, value) -> DataFrame:
    """Attach a scalar given as a Python value or as a one-row frame with that column."""
    if isinstance(value, DataFrame):
        return df.crossJoin(F.broadcast(value.select(F.col(name)).limit(1)))
    return df.withColumn(name, F.lit(value))


def campaign_economics(roi: DataFrame, cv_auc) -> DataFrame:
    """Spend, cost per retained user and confidence per budget scenario.

    ``cv_auc`` is the churn model's cross-validated AUC, a number or a one-row
    frame with a ``cv_auc`` column."""
    spend = F.col("offer_cost") * F.col("targeted_reach")
    roi = with_scalar(roi, "cv_auc", cv_auc)
    return roi.select(
        "scenario_id", "targeted_reach", "targeted_retained", spend.alias("spend"),
        F.floor(spend / F.greatest(F.col("targeted_retained"), F.lit(1))).cast("double")
        .alias("cost_per_retained"),
        F.when(F.col("cv_auc") > HIGH_CONFIDENCE_AUC, "High").otherwise("Medium").alias("confidence"))


def nudge_threshold(users: DataFrame) -> DataFrame:
    """One row: max(floor(0.6 x retained users' median 14-day payments), 3)."""
    gap = day14_gap(users).where(F.col("status") == "Retained").select("median_txn_d14")
    one = gap.agg(F.max("median_txn_d14").alias("m"))
    return one.select(F.greatest(F.floor(F.col("m") * NUDGE_SHARE), F.lit(NUDGE_FLOOR))
                      .cast("long").alias("threshold"))


def activation_nudge_audience(users: DataFrame) -> DataFrame:
    """Slow starters to nudge on day 7: below the activity threshold and without a
    merchant payment before day 7 (every user of the table, labelled or not)."""
    t = nudge_threshold(users)
    return (users.crossJoin(F.broadcast(t))
            .where((F.col("txn_d7") < F.col("threshold")) & (F.col("first_p2m_day") >= 7))
            .select("user_id", "txn_d7", "first_p2m_day", "threshold"))


def tier_opportunity(users: DataFrame, tiers: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Highest- and lowest-churn tiers (ties to the lower tier) and the users a fix
    for the worst tier could recover."""
    b = city_tier_breakdown(users, rounded=False).where(F.col("city_tier").isin(list(tiers)))
    agg = b.agg(
        F.max_by("city_tier", F.struct(F.col("churn_rate"), -F.col("city_tier"))).alias("worst_tier"),
        F.max_by("churn_rate", F.struct(F.col("churn_rate"), -F.col("city_tier"))).alias("worst_churn_rate"),
        F.max_by("n_users", F.struct(F.col("churn_rate"), -F.col("city_tier"))).alias("__worst_n"),
        F.min_by("city_tier", F.struct(F.col("churn_rate"), F.col("city_tier"))).alias("best_tier"),
        F.min_by("churn_rate", F.struct(F.col("churn_rate"), F.col("city_tier"))).alias("best_churn_rate"))
    return (agg.where(F.col("worst_tier").isNotNull())
            .select(F.col("worst_tier").cast("int"), "worst_churn_rate", F.col("best_tier").cast("int"),
                    "best_churn_rate",
                    F.floor(F.col("__worst_n") * RECOVERABLE_SHARE).cast("long").alias("recoverable_users")))


def _evidence(pairs: list[tuple[str, F.Column]]) -> F.Column:
    return F.map_from_arrays(F.array(*[F.lit(k) for k, _ in pairs]),
                             F.array(*[v.cast("double") for _, v in pairs]))


def strategy_recommendations(users: DataFrame, segmented: DataFrame, scenarios: DataFrame,
                             cv_auc, scenario_id: int = 101) -> DataFrame:
    """Four ranked retention actions with evidence, confidence and effort."""
    from churnlens.operators.uplift import targeting_roi
    roi = targeting_roi(segmented, scenarios).where(F.col("scenario_id") == scenario_id)
    econ = campaign_economics(roi, cv_auc).select("scenario_id", "cost_per_retained", "confidence")
    offer = roi.join(econ, "scenario_id").select(
        F.lit(1).alias("rank"), F.lit("targeted_offer").alias("action"), "confidence",
        F.lit("Low").alias("effort"),
        _evidence([("n_persuadable", F.col("n_persuadable")), ("gain", F.col("gain")),
                   ("cost_per_retained", F.col("cost_per_retained"))]).alias("evidence"))
    aud = activation_nudge_audience(users)
    nudge = (nudge_threshold(users).crossJoin(aud.agg(F.count(F.lit(1)).alias("n")))
             .select(F.lit(2).alias("rank"), F.lit("day7_nudge").alias("action"),
                     F.lit("Medium").alias("confidence"), F.lit("Medium").alias("effort"),
                     _evidence([("threshold", F.col("threshold")), ("audience_size", F.col("n"))])
                     .alias("evidence")))
    tier = tier_opportunity(users).select(
        F.lit(3).alias("rank"), F.lit("worst_tier").alias("action"), F.lit("Medium").alias("confidence"),
        F.lit("High").alias("effort"),
        _evidence([("worst_tier", F.col("worst_tier")), ("worst_churn_rate", F.col("worst_churn_rate")),
                   ("recoverable_users", F.col("recoverable_users"))]).alias("evidence"))
    refit = with_scalar(users.sparkSession.range(1), "cv_auc", cv_auc).select(
        F.lit(4).alias("rank"), F.lit("monthly_refit").alias("action"), F.lit("High").alias("confidence"),
        F.lit("Low").alias("effort"), _evidence([("cv_auc", F.col("cv_auc"))]).alias("evidence"))
    return (offer.unionByName(nudge).unionByName(tier).unionByName(refit)
            .select(F.col("rank").cast("int"), "action", "confidence", "effort", "evidence"))


def watch_list(segment_summary: DataFrame, cv_auc, cost_per_retained: DataFrame,
               users: DataFrame) -> DataFrame:
    """The figures to track after launch: AUC, Persuadable and Sleeping Dog shares,
    cost per retained user and the early merchant-payment rate."""
    shares = segment_summary.agg(
        F.max(F.when(F.col("segment") == "Persuadable", F.col("pct_of_total"))).alias("p"),
        F.max(F.when(F.col("segment") == "Sleeping Dog", F.col("pct_of_total"))).alias("s"))
    early = users.agg(round_half_up(F.avg("has_first_p2m_d14") * 100.0, 1).alias("e"))
    j = with_scalar(shares.crossJoin(early).crossJoin(
        cost_per_retained.select(F.col("cost_per_retained").alias("c"))), "cv_auc", cv_auc)
    return j.select(F.explode(F.array(
        F.struct(F.lit("cv_auc").alias("metric"), F.col("cv_auc").cast("double").alias("value")),
        F.struct(F.lit("pct_persuadable").alias("metric"), F.col("p").cast("double").alias("value")),
        F.struct(F.lit("pct_sleeping_dog").alias("metric"), F.col("s").cast("double").alias("value")),
        F.struct(F.lit("cost_per_retained").alias("metric"), F.col("c").cast("double").alias("value")),
        F.struct(F.lit("pct_early_p2m").alias("metric"), F.col("e").cast("double").alias("value")),
    )).alias("w")).select("w.*")


def decision_summary(users: DataFrame, segmented: DataFrame, scenarios: DataFrame, cv_auc,
                     top_feature, scenario_id: int = 101) -> DataFrame:
    """One-row decision memo: users, model quality, day-14 medians, top predictor,
    Persuadables and the targeting gain for one scenario."""
    from churnlens.operators.uplift import segment_summary, targeting_roi
    n = users.agg(F.count(F.lit(1)).alias("n_users"))
    gap = day14_gap(users).agg(
        F.max(F.when(F.col("status") == "Retained", F.col("median_txn_d14"))).alias("retained_median_txn_d14"),
        F.max(F.when(F.col("status") == "Churned", F.col("median_txn_d14"))).alias("churned_median_txn_d14"))
    seg = segment_summary(segmented).agg(
        F.coalesce(F.max(F.when(F.col("segment") == "Persuadable", F.col("n_users"))), F.lit(0))
        .cast("long").alias("n_persuadable"),
        F.coalesce(F.max(F.when(F.col("segment") == "Persuadable", F.col("pct_of_total"))), F.lit(0.0))
        .alias("pct_persuadable"))
    roi = targeting_roi(segmented, scenarios).where(F.col("scenario_id") == scenario_id).agg(
        F.max("targeted_retained").alias("targeted_retained"),
        F.max("random_retained").alias("random_retained"), F.max("gain").alias("gain"))
    j = with_scalar(with_scalar(n.crossJoin(gap).crossJoin(seg).crossJoin(roi), "cv_auc", cv_auc),
                    "top_feature", top_feature)
    return (j.select("n_users", F.col("cv_auc").cast("double"), "retained_median_txn_d14",
                    "churned_median_txn_d14", F.col("top_feature").cast("string"), "n_persuadable",
                    "pct_persuadable", "targeted_retained", "random_retained", "gain"))
