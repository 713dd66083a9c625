"""Backtest of monthly refitting: is a churn model refitted on all earlier signups better than an old one?"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.expressions import unit_hash
from churnlens.functions.ordered import running_totals
from churnlens.models import churn as cm
from churnlens.operators.evaluation import auc_table
from churnlens.session import checkpoint, scratch_path


def validation_users(users: DataFrame) -> DataFrame:
    """``user_id`` of 3 in 20 users of each class, spread evenly over the signup months.

    Places are taken in the order of the months and, within one, of a salted hash, so the users
    of the first months, however many, hold that share too."""
    month = F.months_between("signup_month", F.lit("2000-01-01").cast("date"))
    keyed = users.select("user_id", "churned", (month + unit_hash("user_id", "backtest")).alias("place"), F.lit(1).alias("one"))
    placed = running_totals(keyed, ["churned"], "place", ["one"], tie_cols=["user_id"])
    return placed.where(F.col("row_pos") * 3 % 20 >= 17).select("user_id")


def refit_backtest(users: DataFrame, cfg: cm.BoostedConfig = cm.BoostedConfig(), parallelism: int = 12) -> DataFrame:
    """One row per signup month but the earliest: AUC on its users of a model fitted on all
    earlier signups, and of the first of these models.

    ``users`` has ``user_id``, ``signup_month``, ``churned`` (0 or 1) and the model's input
    columns. The models are boosted trees stopped early on a part of the earlier users. An AUC
    is null if the fitted or the scored users have one class. Fits are many small jobs one after
    the other, so ``parallelism`` of them run side by side."""
    rows = checkpoint(users.join(validation_users(users).withColumn("held", F.lit(True)), "user_id", "left"))
    earlier = Window.orderBy("signup_month").rowsBetween(Window.unboundedPreceding, -1)
    months = (rows.groupBy("signup_month").agg(F.count(F.lit(1)).alias("n_test"), F.sum("churned").cast("long").alias("n_churned"))
              .select("signup_month", "n_test", F.sum("n_test").over(earlier).alias("n_train"),
                      F.sum("n_churned").over(earlier).alias("churned_before")).orderBy("signup_month").collect()[1:])

    def fit(month):
        if not 0 < month.churned_before < month.n_train:
            return None
        before = rows.where(F.col("signup_month") < month.signup_month)
        return cm.fit_boosted_churn(before.where("held is null"), before.where("held"), cfg)

    def scores(model, kind, chosen):
        path = scratch_path(users.sparkSession, "backtest-scores")
        model.scores(chosen).select(
            "signup_month", F.lit(kind).alias("kind"), "churn_prob", F.col("churned").alias("y")).write.parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = list(pool.map(fit, months))
    scored = [scores(model, "refit", rows.where(F.col("signup_month") == month.signup_month))
              for month, model in zip(months, models, strict=True) if model]
    if models and models[0]:
        scored.append(scores(models[0], "stale", rows.where(F.col("signup_month") >= months[0].signup_month)))
    spark = users.sparkSession
    table = spark.createDataFrame([(m.signup_month, m.n_train, m.n_test) for m in months], "signup_month date, n_train long, n_test long")
    if not scored:
        return table.select("*", F.lit(None).cast("double").alias("auc_refit"), F.lit(None).cast("double").alias("auc_stale"))
    aucs = auc_table(spark.read.parquet(*scored), ["signup_month", "kind"])
    wide = aucs.groupBy("signup_month").agg(*[F.max(F.when(F.col("kind") == kind, F.col("auc"))).alias(f"auc_{kind}")
                                              for kind in ("refit", "stale")])
    return table.join(wide, "signup_month", "left").orderBy("signup_month")
