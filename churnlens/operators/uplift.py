"""Uplift segments, their summary, targeting returns and experiment assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.constants import (
    DEFAULT_BUDGET, TREATED_SHARE, UPLIFT_THRESHOLD,
)
from churnlens.functions.expressions import exact_mean, round_half_up, unit_hash


def segment_of(p0, p1, threshold: float = UPLIFT_THRESHOLD) -> F.Column:
    """Persuadable if only p1 is high, Sure Thing if both, Sleeping Dog if only p0,
    Lost Cause if neither; high means strictly above ``threshold``."""
    h0, h1 = p0 > threshold, p1 > threshold
    return (F.when(h1 & ~h0, "Persuadable").when(h1 & h0, "Sure Thing")
            .when(h0, "Sleeping Dog").otherwise("Lost Cause"))


def valid_arm_prob(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def uplift_segments(uplift_scores: DataFrame, threshold: float = UPLIFT_THRESHOLD) -> DataFrame:
    """One row per scored user with both arm probabilities: uplift and segment."""
    s = (uplift_scores.where(valid_arm_prob("p0") & valid_arm_prob("p1"))
         .select("user_id", "p0", "p1").dropDuplicates(["user_id"]))
    return s.select("user_id", "p0", "p1",
                    round_half_up(F.col("p1") - F.col("p0"), 4).alias("uplift"),
                    segment_of(F.col("p0"), F.col("p1"), threshold).alias("segment"))


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Size, share and mean uplift and arm probabilities per segment, highest uplift
    first. The share's denominator is a window over the (at most four) segment rows."""
    agg = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_users"), exact_mean("uplift").alias("__u"),
        exact_mean("p0").alias("__p0"), exact_mean("p1").alias("__p1"))
    total = F.sum("n_users").over(Window.partitionBy())
    return (agg.select(
        "segment", "n_users",
        round_half_up(F.col("n_users") * 100.0 / total, 1).alias("pct_of_total"),
        round_half_up("__u", 4).alias("avg_uplift"), round_half_up("__p0", 4).alias("avg_p0"),
        round_half_up("__p1", 4).alias("avg_p1"))
        .orderBy(F.desc("avg_uplift"), "segment"))


def segment_counts(segmented: DataFrame) -> DataFrame:
    """One row: all segmented users N and Persuadables P."""
    return segmented.agg(F.count(F.lit(1)).alias("n_segmented"),
                         F.count_if(F.col("segment") == "Persuadable").alias("n_persuadable"))


def targeting_roi(segmented: DataFrame, scenarios: DataFrame,
                  default_budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Users retained per budget scenario by offering cashback to Persuadables
    against offering it to random users, and the gain of targeting.

    A null budget means ``default_budget``; a zero budget buys no offers. The offer
    cost must be positive; a scenario with a non-positive cost buys none."""
    counts = segment_counts(segmented)
    budget = F.coalesce(F.col("budget"), F.lit(default_budget))
    offers = F.when(F.col("offer_cost") > 0, F.floor(budget / F.col("offer_cost"))).otherwise(F.lit(0))
    sc = scenarios.select("scenario_id", "offer_cost", "response_rate", offers.cast("long").alias("n_offers"))
    j = sc.crossJoin(counts)
    share = F.col("n_persuadable").cast("double") / F.greatest(F.col("n_segmented"), F.lit(1))
    random_reach = F.floor(F.col("n_offers").cast("double") * share).cast("long")
    targeted_reach = F.least(F.col("n_offers"), F.col("n_persuadable")).cast("long")
    j = j.select("scenario_id", "offer_cost", "response_rate", "n_offers", "n_persuadable",
                 "n_segmented", random_reach.alias("random_reach"),
                 targeted_reach.alias("targeted_reach"))
    j = j.withColumns({
        "random_retained": F.floor(F.col("random_reach") * F.col("response_rate")).cast("long"),
        "targeted_retained": F.floor(F.col("targeted_reach") * F.col("response_rate")).cast("long"),
    })
    return j.withColumn(
        "gain", round_half_up(F.col("targeted_retained") / F.greatest(F.col("random_retained"), F.lit(1)), 1))


def targeting_roi_table(segmented: DataFrame, scenarios: DataFrame) -> DataFrame:
    return targeting_roi(segmented, scenarios).select(
        "scenario_id", "n_offers", "random_reach", "targeted_reach", "random_retained",
        "targeted_retained", "gain")


def assign_treatment(users: DataFrame, share: float = TREATED_SHARE,
                     salt: str = "offer-arm") -> DataFrame:
    """Reproducible assignment to the offer arm with probability ``share``.

    A user's arm depends only on its id and the salt, so reruns agree and users
    added later never move earlier ones."""
    return (users.select("user_id").distinct()
            .select("user_id", (unit_hash("user_id", salt) < share).cast("int").alias("treatment")))


def sample_users(users: DataFrame, k: int = 5000, salt: str = "sample") -> DataFrame:
    """Exactly min(k, users) distinct users, the same for the same ids, k and salt,
    every user equally likely, and nested in k. A top-k by salted hash: each task
    keeps its own k smallest before one merge, so the merge sees at most
    k x tasks rows."""
    ids = users.select("user_id").distinct()
    return (ids.withColumn("__h", unit_hash("user_id", salt))
            .orderBy("__h", "user_id").limit(k).select("user_id"))


def experiment_readout(outcomes: DataFrame, segmented: DataFrame) -> DataFrame:
    """Observed retention of treated and control users per uplift segment and over
    all outcome rows ('All'): checks the segmentation against the experiment."""
    o = (outcomes.where(F.col("retained").isNotNull())
         .select("user_id", "treatment", "retained").dropDuplicates(["user_id"]))
    j = o.join(segmented.select("user_id", "segment"), "user_id", "left")
    agg = j.rollup("segment").agg(
        F.grouping("segment").alias("__all"),
        F.count_if(F.col("treatment") == 1).alias("n_treated"),
        F.count_if(F.col("treatment") == 0).alias("n_control"),
        F.avg(F.when(F.col("treatment") == 1, F.col("retained"))).alias("retention_treated"),
        F.avg(F.when(F.col("treatment") == 0, F.col("retained"))).alias("retention_control"))
    return agg.select(
        F.when(F.col("__all") == 1, F.lit("All")).otherwise(F.col("segment")).alias("segment"),
        "n_treated", "n_control", "retention_treated", "retention_control",
        (F.col("retention_treated") - F.col("retention_control")).alias("observed_uplift"))
