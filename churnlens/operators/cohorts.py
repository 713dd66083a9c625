"""Cohort summaries over the user table and the payment log.

Every summary is a grouped aggregation with map-side combining; the group
dimensions (status, archetype, tier, age band, category) are small, so results
are small even when the inputs are not. Exact medians go through
:func:`churnlens.functions.ordered.exact_quantiles`, which never gathers a whole
group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.constants import DAY_CUTOFFS, TIER_LABELS
from churnlens.functions.expressions import exact_mean, round_half_up
from churnlens.functions.ordered import _join_on_keys, exact_quantiles, exact_quantiles_wide
from churnlens.operators.features import labelled


def status_col() -> F.Column:
    return F.when(F.col("churned") == 1, "Churned").otherwise("Retained")


def retention_curve(users: DataFrame, first_days: DataFrame | None = None,
                    cohort_col: str = "archetype",
                    cutoffs: list[int] | None = None) -> DataFrame:
    """Share of each cohort's users with any payment before each day cutoff.

    ``users`` must carry ``first_day`` (the user's earliest payment day, null if
    none), or ``first_days`` must supply it. The share is cumulative activation,
    so it never falls as the cutoff rises. One pass: a conditional count per
    cutoff, then an unpivot to long form (no join of users to cutoffs).
    """
    cuts = list(cutoffs or DAY_CUTOFFS)
    df = users
    if first_days is not None:
        df = users.join(first_days, "user_id", "left")
    agg = df.groupBy(cohort_col).agg(
        F.count(F.lit(1)).alias("n_users"),
        *[F.count_if(F.col("first_day") < c).alias(f"a_{c}") for c in cuts])
    stacked = agg.select(
        cohort_col, "n_users",
        F.explode(F.array(*[F.struct(F.lit(c).alias("day_cutoff"), F.col(f"a_{c}").alias("active"))
                            for c in cuts])).alias("s"))
    return stacked.select(
        cohort_col, F.col("s.day_cutoff").cast("int").alias("day_cutoff"), "n_users",
        round_half_up(F.col("s.active") * 100.0 / F.col("n_users"), 2).alias("retention_pct"))


def day14_gap(users: DataFrame) -> DataFrame:
    """Retained against churned users' first 14 days: counts, exact medians and the
    share with a merchant payment before day 14."""
    lab = labelled(users).withColumn("status", status_col())
    base = lab.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_users"),
        round_half_up(F.avg("has_first_p2m_d14") * 100.0, 1).alias("pct_with_p2m_d14"))
    meds = exact_quantiles_wide(lab, ["status"], ["txn_d14", "value_d14", "cat_diversity"],
                                {"median": 0.5})
    out = base.join(meds, "status", "left")
    return out.select("status", "n_users", "median_txn_d14", "median_value_d14",
                      "pct_with_p2m_d14", "median_cat_diversity")


def day14_gap_approx(users: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The day-14 gap with approximate medians that are observed values, for very
    large user tables (one pass, bounded memory per group)."""
    lab = labelled(users).withColumn("status", status_col())
    return lab.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.percentile_approx("txn_d14", 0.5, accuracy).cast("double").alias("median_txn_d14"),
        F.percentile_approx("value_d14", 0.5, accuracy).cast("double").alias("median_value_d14"),
        round_half_up(F.avg("has_first_p2m_d14") * 100.0, 1).alias("pct_with_p2m_d14"),
        F.percentile_approx("cat_diversity", 0.5, accuracy).cast("double")
        .alias("median_cat_diversity"))


def _group_breakdown(users: DataFrame, key: str, with_ltv: bool, rounded: bool = True) -> DataFrame:
    lab = labelled(users)
    r = (lambda c, s: round_half_up(c, s)) if rounded else (lambda c, s: c)
    aggs = [F.count(F.lit(1)).alias("n_users"),
            r(F.avg("churned"), 4).alias("churn_rate"),
            r(F.avg("txn_d14"), 2).alias("avg_txn_d14"),
            r(exact_mean("p2m_ratio"), 4).cast("double").alias("avg_p2m_ratio")]
    if with_ltv:
        aggs.append(r(exact_mean("total_value"), 2).cast("double").alias("avg_ltv"))
    return lab.groupBy(key).agg(*aggs)


def tier_label(c) -> F.Column:
    out = F.lit(None).cast("string")
    for tier, label in sorted(TIER_LABELS.items(), reverse=True):
        out = F.when(c == tier, F.lit(label)).otherwise(out)
    return out


def city_tier_breakdown(users: DataFrame, rounded: bool = True) -> DataFrame:
    """Churn rate, early activity, merchant share and lifetime value per city tier."""
    agg = _group_breakdown(users, "city_tier", with_ltv=True, rounded=rounded)
    return agg.select("city_tier", tier_label(F.col("city_tier")).alias("city_tier_label"),
                      "n_users", "churn_rate", "avg_txn_d14", "avg_p2m_ratio", "avg_ltv")


def age_group_breakdown(users: DataFrame) -> DataFrame:
    """Churn rate, early activity and merchant share per age group as stored."""
    return _group_breakdown(users, "age_group", with_ltv=False)


def population_overview(users: DataFrame, cohort_col: str = "archetype") -> DataFrame:
    """Users, payments and churn rate overall and per cohort, with each cohort's share.

    ``total_txn`` of the user table counts each user's distinct payments, and the
    user table holds log-only wallets too, so the totals cover every payment."""
    rolled = users.rollup(cohort_col).agg(
        F.grouping(cohort_col).alias("__total"),
        F.count(F.lit(1)).alias("n_users"),
        F.sum("total_txn").alias("n_payments"),
        F.avg(F.when(F.col("churned").isin(0, 1), F.col("churned"))).alias("__churn"))
    all_users = rolled.where(F.col("__total") == 1).select(F.col("n_users").alias("__all"))
    out = rolled.crossJoin(F.broadcast(all_users))
    return out.select(
        F.when(F.col("__total") == 1, "total").otherwise("archetype").alias("level"),
        F.when(F.col("__total") == 1, F.lit(None)).otherwise(F.col(cohort_col)).alias("archetype"),
        "n_users",
        F.when(F.col("__total") == 1, F.lit(100.0))
        .otherwise(round_half_up(F.col("n_users") * 100.0 / F.col("__all"), 2)).alias("share_pct"),
        F.coalesce(F.col("n_payments"), F.lit(0)).cast("bigint").alias("n_payments"),
        round_half_up("__churn", 4).alias("churn_rate"))


def churn_by_archetype(users: DataFrame, cohort_col: str = "archetype") -> DataFrame:
    """Churn rate per cohort, lowest first."""
    return (labelled(users).groupBy(cohort_col)
            .agg(F.count(F.lit(1)).alias("n_users"), F.avg("churned").alias("churn_rate"))
            .orderBy("churn_rate", F.asc_nulls_first(cohort_col)))


def activity_histogram(users: DataFrame, width: int = 2, cap: int = 30) -> DataFrame:
    """Users per churn status and bin of the 14-day payment count clipped to [0, cap]."""
    clipped = F.least(F.greatest(F.col("txn_d14"), F.lit(0)), F.lit(cap))
    return (labelled(users)
            .select(status_col().alias("status"),
                    (F.floor(clipped / width) * width).cast("int").alias("bin_start"))
            .groupBy("status", "bin_start").agg(F.count(F.lit(1)).alias("n_users")))


def early_activation_retention(users: DataFrame, min_txn: int = 8) -> DataFrame:
    """Retention of users activated in 14 days (enough payments and a merchant
    payment) against everyone else."""
    act = (F.col("txn_d14") >= min_txn) & (F.col("has_first_p2m_d14") == 1)
    return (labelled(users).select(F.coalesce(act, F.lit(False)).alias("activated"), "churned")
            .groupBy("activated")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 round_half_up(F.avg((F.col("churned") == 0).cast("int")) * 100.0, 1)
                 .alias("retention_pct")))


def score_distribution(scored_users: DataFrame, cohort_col: str = "archetype") -> DataFrame:
    """Range, exact quartiles (linear interpolation) and mean of ``churn_prob`` per
    cohort: the data behind a violin plot."""
    base = scored_users.groupBy(cohort_col).agg(
        F.count(F.lit(1)).alias("n_users"), F.min("churn_prob").alias("min_prob"),
        F.max("churn_prob").alias("max_prob"), F.avg("churn_prob").alias("mean_prob"))
    qs = exact_quantiles(scored_users, [cohort_col], "churn_prob",
                         {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return (_join_on_keys(base, qs, [cohort_col], "left")
            .select(cohort_col, "n_users", "min_prob", "q1", "median", "q3", "max_prob",
                    "mean_prob"))


def score_distribution_approx(scored_users: DataFrame, cohort_col: str = "archetype",
                              accuracy: int = 10000) -> DataFrame:
    """As :func:`score_distribution` with approximate quartiles taken from observed
    scores, in one bounded-memory pass."""
    return scored_users.groupBy(cohort_col).agg(
        F.count(F.lit(1)).alias("n_users"), F.min("churn_prob").alias("min_prob"),
        F.percentile_approx("churn_prob", 0.25, accuracy).alias("q1"),
        F.percentile_approx("churn_prob", 0.5, accuracy).alias("median"),
        F.percentile_approx("churn_prob", 0.75, accuracy).alias("q3"),
        F.max("churn_prob").alias("max_prob"), F.avg("churn_prob").alias("mean_prob"))
