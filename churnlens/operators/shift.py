"""Are two user populations alike? Distribution tests, correlations and score changes."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.expressions import round_half_up
from churnlens.functions.ordered import running_totals
from churnlens.operators.evaluation import valid_prob

SHIFT_FEATURES = ["txn_d14", "value_d14", "p2m_ratio"]
ALPHA = 0.05
#: Share of features that must be alike for two populations to count as alike.
SIMILAR_SHARE = 0.8
CORRELATED = ["txn_d7", "value_d7", "txn_d14", "value_d14", "has_first_p2m_d14", "first_p2m_day", "cat_diversity", "p2m_ratio", "churned"]


def kolmogorov_tail(x: F.Column) -> F.Column:
    """Chance that the scaled largest difference of two equal distributions exceeds ``x``.

    Two forms of the same limit: one converges fast for large values, the other for small ones."""
    large = sum((2.0 * (-1) ** (k - 1) * F.exp(-2.0 * k * k * x * x) for k in range(1, 9)), F.lit(0.0))
    near = F.greatest(x, F.lit(0.02))
    small = 1 - math.sqrt(2 * math.pi) / near * sum(
        (F.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * near * near)) for k in range(1, 9)), F.lit(0.0))
    return F.when(x >= 1, large).otherwise(small)


def population_shift(upload: DataFrame, users: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per feature between uploaded and own users.

    Both sides are counted per distinct value and the counts summed up in order, range by range,
    so neither side is ever sorted in one task. Empty if a side has no users."""
    features = features or SHIFT_FEATURES

    def values(df, n, m):
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))
        return df.select(pairs.alias("v")).select("v.*", F.lit(n).alias("n"), F.lit(m).alias("m"))

    hist = values(upload, 1, 0).unionByName(values(users, 0, 1)).groupBy("feature", "x").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    ranked = running_totals(hist, ["feature"], "x", ["n", "m"])
    totals = hist.groupBy("feature").agg(F.sum("n").alias("n_upload"), F.sum("m").alias("n_table")).where("n_upload > 0 and n_table > 0")
    gap = F.abs((F.col("n_before") + F.col("n")) / F.col("n_upload") - (F.col("m_before") + F.col("m")) / F.col("n_table"))
    tested = ranked.join(F.broadcast(totals), "feature").groupBy("feature", "n_upload", "n_table").agg(F.max(gap).alias("ks"))
    scaled = F.col("ks") * F.sqrt(F.col("n_upload") * F.col("n_table") / (F.col("n_upload") + F.col("n_table")))
    p = round_half_up(F.greatest(F.least(kolmogorov_tail(scaled), F.lit(1.0)), F.lit(0.0)), 6)
    return tested.withColumn("p_value", p).withColumn("similar", F.col("p_value") > ALPHA)


def shift_verdict(shift: DataFrame, share: float = SIMILAR_SHARE) -> DataFrame:
    """One row: features tested, those alike, and whether enough are."""
    return shift.agg(F.count(F.lit(1)).alias("n_features"), F.count_if("similar").alias("n_similar")).withColumn(
        "alike", F.col("n_similar") >= share * F.col("n_features"))


def correlations(users: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Correlation of every two columns in one pass: feature, other, correlation (0 for a constant column)."""
    pairs = list(combinations(columns or CORRELATED, 2))
    row = users.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("feature"), F.lit(b).alias("other"), F.coalesce(F.nanvl(f"c{i}", F.lit(0.0)), F.lit(0.0)).alias(
        "correlation")) for i, (a, b) in enumerate(pairs)]))
    return row.select(cells.alias("c")).select("c.*")


def correlation_shift(upload: DataFrame, users: DataFrame) -> DataFrame:
    """Both sides' correlations and the Frobenius norm of the difference of their matrices."""
    both = correlations(upload).withColumnRenamed("correlation", "upload").join(
        correlations(users).withColumnRenamed("correlation", "own"), ["feature", "other"])
    # Each pair stands twice in a matrix; its diagonal does not differ.
    norm = F.sqrt(2 * F.sum(F.pow(F.col("upload") - F.col("own"), 2)).over(Window.partitionBy()))
    return both.withColumn("frobenius_norm", norm)


def score_drift(history: DataFrame, model: str = "boosted", runs: tuple | None = None) -> DataFrame:
    """Each user's churn score in two runs of a model, by default the two latest, and how it changed."""
    own = history.where(F.col("model") == model)
    if runs is None:
        runs = tuple(r.run_date for r in own.select("run_date").distinct().orderBy(F.desc("run_date")).limit(2).collect())[::-1]
    before, after = (None, *runs)[-2:] if runs else (None, None)
    valid = own.where(valid_prob() & F.col("run_date").isin(*[r for r in (before, after) if r is not None]))
    wide = valid.groupBy("user_id").agg(*[F.max(F.when(F.col("run_date") == F.lit(run).cast("date"), F.col("churn_prob"))).alias(name)
                                          for name, run in (("prob_before", before), ("prob_after", after))])
    return wide.withColumns({"change": F.col("prob_after") - F.col("prob_before"),
                             "label_changed": (F.col("prob_after") > 0.5) != (F.col("prob_before") > 0.5)})


def drift_summary(drift: DataFrame) -> DataFrame:
    """One row for the decision to refit: users scored twice, their mean change and the share of changed labels."""
    return drift.agg(F.count("change").alias("n_users"), F.avg("change").alias("mean_change"),
                     F.avg(F.col("label_changed").cast("int")).alias("changed_share"))
