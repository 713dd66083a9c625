"""Per-user features: the payment rollup, the user table and the model inputs.

The rollup is one ``groupBy("user_id")`` over distinct payments. Spark plans it as
a partial aggregation inside each task, so a wallet that owns a large share of the
log reaches the shuffle as one row per task, not as its raw rows. The distinct
category count is planned as a second, (user, category)-keyed partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.constants import (
    DERIVED_FEATURES, EARLY_WINDOW_DAYS, MODEL_FEATURES, NEVER_DAY,
    UNKNOWN, USER_FEATURE_COLUMNS,
)
from churnlens.functions.expressions import MONEY, money, round_half_up
from churnlens.operators.payments import distinct_payments

USER_TABLE_COLUMNS = (["user_id", "city_tier", "age_group", "archetype", "churned"]
                      + ["txn_d7", "value_d7", "txn_d14", "value_d14", "has_first_p2m_d14",
                         "first_p2m_day", "cat_diversity", "p2m_ratio", "total_txn", "total_value"])

FEATURE_TYPES = {
    "txn_d7": "bigint", "value_d7": "double", "txn_d14": "bigint", "value_d14": "double",
    "has_first_p2m_d14": "int", "first_p2m_day": "int", "cat_diversity": "bigint",
    "p2m_ratio": "double", "total_txn": "bigint", "total_value": "double",
}

# Values of a user with no payments in scope.
EMPTY_FEATURES = {
    "txn_d7": 0, "value_d7": 0.0, "txn_d14": 0, "value_d14": 0.0, "has_first_p2m_d14": 0,
    "first_p2m_day": NEVER_DAY, "cat_diversity": 0, "p2m_ratio": 0.0, "total_txn": 0,
    "total_value": 0.0,
}


def rollup_partials(in_scope=None, with_first_day: bool = False):
    """Decomposable partial aggregates of the per-user rollup over rows where
    ``in_scope`` holds. Partials of disjoint sets of payments combine by adding
    counts and sums and taking the minimum day, which is what incremental and
    streaming maintenance relies on."""
    scope = in_scope if in_scope is not None else F.lit(True)
    day, v = F.col("day"), money("value")
    p2m = F.when(scope, F.col("is_p2m"))
    aggs = [
        F.count_if(scope & (day < 7)).alias("n_d7"),
        F.sum(F.when(scope & (day < 7), v)).alias("v_d7"),
        F.count_if(scope & (day < 14)).alias("n_d14"),
        F.sum(F.when(scope & (day < 14), v)).alias("v_d14"),
        F.count_if(scope).alias("n_all"),
        F.sum(F.when(scope, v)).alias("v_all"),
        F.min(F.when(scope & (F.col("is_p2m") == 1), day)).alias("first_p2m"),
        F.sum(p2m).cast("long").alias("p2m_sum"),
        F.count(p2m).alias("p2m_n"),
    ]
    if with_first_day:
        aggs.append(F.min(F.when(scope, day)).alias("first_day"))
    return aggs


PARTIAL_COLUMNS = ["n_d7", "v_d7", "n_d14", "v_d14", "n_all", "v_all", "first_p2m", "p2m_sum", "p2m_n"]


def combine_partials(a: str, b: str) -> list:
    """Expressions adding two sets of partials held in columns prefixed ``a`` and ``b``."""
    zero = F.lit(0).cast(MONEY)
    out = []
    for c in PARTIAL_COLUMNS:
        x, y = F.col(f"{a}{c}"), F.col(f"{b}{c}")
        if c == "first_p2m":
            out.append(F.least(x, y).alias(c))
        elif c.startswith("v_"):
            out.append((F.coalesce(x, zero) + F.coalesce(y, zero)).cast(MONEY).alias(c))
        else:
            out.append((F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))).cast("long").alias(c))
    return out


def finish_rollup(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Final rollup columns from partials and ``cat_diversity``."""
    zero = F.lit(0).cast(MONEY)

    def money_out(c):
        return round_half_up(F.coalesce(F.col(c), zero), 2)

    first = F.coalesce(F.col("first_p2m"), F.lit(NEVER_DAY)).cast("int")
    ratio = F.when(F.col("p2m_n") > 0, round_half_up(F.col("p2m_sum") / F.col("p2m_n"), 4)).otherwise(F.lit(0.0))
    return df.select(
        "user_id",
        F.col("n_d7").cast("bigint").alias("txn_d7"), money_out("v_d7").alias("value_d7"),
        F.col("n_d14").cast("bigint").alias("txn_d14"), money_out("v_d14").alias("value_d14"),
        (first < EARLY_WINDOW_DAYS).cast("int").alias("has_first_p2m_d14"),
        first.alias("first_p2m_day"),
        F.coalesce(F.col("cat_diversity"), F.lit(0)).cast("bigint").alias("cat_diversity"),
        ratio.alias("p2m_ratio"),
        F.col("n_all").cast("bigint").alias("total_txn"), money_out("v_all").alias("total_value"),
        *(extra or []))


def user_features(payments: DataFrame, *, with_first_day: bool = False) -> DataFrame:
    """Roll distinct payments up to one row of early-window and whole-history
    features per user of the log."""
    pays = distinct_payments(payments, ["txn_id", "user_id", "day", "category", "value", "is_p2m"])
    agg = pays.groupBy("user_id").agg(*rollup_partials(with_first_day=with_first_day),
                                      F.count_distinct("category").alias("cat_diversity"))
    return finish_rollup(agg, ["first_day"] if with_first_day else [])


def horizon_user_features(payments: DataFrame, horizon: int = EARLY_WINDOW_DAYS) -> DataFrame:
    """The rollup computed only from payments with ``day < horizon``, keeping every
    user of the log (users with nothing before the horizon get empty features), so a
    model trained at the horizon sees no later history."""
    pays = distinct_payments(payments, ["txn_id", "user_id", "day", "category", "value", "is_p2m"])
    scope = F.col("day") < horizon
    agg = pays.groupBy("user_id").agg(*rollup_partials(scope),
                                      F.count_distinct(F.when(scope, F.col("category"))).alias("cat_diversity"))
    return finish_rollup(agg)


def with_empty_features(df: DataFrame) -> DataFrame:
    """Fill the rollup columns of users without payments with empty-history values."""
    return df.fillna({c: v for c, v in EMPTY_FEATURES.items()})


def user_table(accounts: DataFrame, payments: DataFrame, *,
               with_first_day: bool = False) -> DataFrame:
    """The user table: every user of ``accounts`` or of the log, with the account's
    profile and label as stored and the payment rollup.

    Wallets seen only in the log get tier 1, 'Unknown' cohorts and churned 0; users
    without payments get empty-history features. Both inputs are one row per user
    after aggregation, so the full outer join is a plain sort-merge join.
    """
    feats = user_features(payments, with_first_day=with_first_day)
    acc = accounts.select("user_id", "city_tier", "age_group", "archetype", "churned",
                          F.lit(True).alias("__acc"))
    joined = acc.join(feats, "user_id", "full_outer")
    has_acc = F.col("__acc").isNotNull()
    profile = [
        F.when(has_acc, F.col("city_tier")).otherwise(F.lit(1)).cast("int").alias("city_tier"),
        F.when(has_acc, F.col("age_group")).otherwise(F.lit(UNKNOWN)).alias("age_group"),
        F.when(has_acc, F.col("archetype")).otherwise(F.lit(UNKNOWN)).alias("archetype"),
        F.when(has_acc, F.col("churned")).otherwise(F.lit(0)).cast("int").alias("churned"),
    ]
    filled = [F.coalesce(F.col(c), F.lit(EMPTY_FEATURES[c])).cast(FEATURE_TYPES[c]).alias(c)
              for c in USER_FEATURE_COLUMNS]
    extra = [F.col("first_day")] if with_first_day else []
    return joined.select("user_id", *profile, *filled, *extra)


def user_profiles(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Profile and label of every user of the user table, without the rollup.

    Only ``user_id`` is read from the log, whose payments need no sorting here."""
    acc = accounts.select("user_id", F.col("city_tier").cast("int").alias("city_tier"), "age_group", "archetype",
                          F.col("churned").cast("int").alias("churned"))
    log_only = (payments.select("user_id").distinct()
                .join(acc.select("user_id"), "user_id", "left_anti")
                .select("user_id", F.lit(1).alias("city_tier"), F.lit(UNKNOWN).alias("age_group"),
                        F.lit(UNKNOWN).alias("archetype"), F.lit(0).alias("churned")))
    return acc.unionByName(log_only)


def user_labels(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """``user_id`` and ``churned`` of every user of the user table."""
    return user_profiles(accounts, payments).select("user_id", "churned")


def labelled(users: DataFrame) -> DataFrame:
    """Users whose label is 0 or 1."""
    return users.where(F.col("churned").isin(0, 1))


def payment_log_users(payments: DataFrame) -> DataFrame:
    """Users derived from a payment log alone: the rollup plus default profiles.

    ``archetype`` is the user's most frequent non-null archetype text in the log
    (ties to the smallest text), else 'Unknown'; tier 1, age 'Unknown', churned 0.
    """
    feats = user_features(payments)
    arche = (distinct_payments(payments, ["txn_id", "user_id", "archetype"])
             .where(F.col("archetype").isNotNull())
             .groupBy("user_id", "archetype").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("user_id")
             .agg(F.min_by("archetype", F.struct(-F.col("n"), F.col("archetype"))).alias("archetype")))
    return (feats.join(arche, "user_id", "left")
            .select("user_id", *USER_FEATURE_COLUMNS,
                    F.coalesce("archetype", F.lit(UNKNOWN)).alias("archetype"),
                    F.lit(UNKNOWN).alias("age_group"),
                    F.lit(1).cast("int").alias("city_tier"),
                    F.lit(0).cast("int").alias("churned")))


def early_window_sql(window_days: int = EARLY_WINDOW_DAYS,
                     log_scale: int | None = None) -> dict[str, str]:
    """SQL expressions of the five early-window features.

    The same text drives the DataFrame operator and the persisted model stage, so
    a saved model derives its inputs exactly as training did."""
    def log1p(c):
        e = f"CASE WHEN {c} > -1 THEN log1p({c}) END"
        return f"round({e}, {log_scale})" if log_scale is not None else e

    return {
        "txn_d14_per_day": f"CAST(round(txn_d14 / {float(window_days)}, 4) AS DOUBLE)",
        # Amounts are exact decimals, so the mean payment is divided as a decimal.
        "value_d14_per_txn": "CASE WHEN txn_d14 = 0 THEN 0.0D "
                             f"ELSE CAST(round(CAST(value_d14 AS {MONEY}) / txn_d14, 2) AS DOUBLE) END",
        "txn_acceleration": "CASE WHEN txn_d7 = 0 THEN 1.0D "
                            "ELSE CAST(round(txn_d14 / txn_d7, 3) AS DOUBLE) END",
        "log_value_d7": log1p("value_d7"),
        "log_value_d14": log1p("value_d14"),
    }


def early_window_features(users: DataFrame, window_days: int = EARLY_WINDOW_DAYS,
                          log_scale: int | None = None) -> DataFrame:
    """Add the five early-window ratio and log features: 14-day payments per day,
    value per payment (0 without payments), acceleration txn_d14 / txn_d7 (1 when
    txn_d7 is 0, so never below 1) and ln(1 + value) of both windows (null where
    1 + value <= 0). ``log_scale`` rounds the two logs."""
    return users.withColumns({k: F.expr(v) for k, v in early_window_sql(window_days, log_scale).items()})


def filled_feature_sql(features: list[str] | None = None, prefix: str = "") -> dict[str, str]:
    """SQL of each feature as a double with null and NaN as 0."""
    return {f"{prefix}{f}": f"coalesce(nanvl(CAST({f} AS DOUBLE), CAST(NULL AS DOUBLE)), 0.0D)"
            for f in (features or MODEL_FEATURES)}


def training_table(users: DataFrame) -> DataFrame:
    """Key, nine base features, five derived features (logs at 4 decimals) and label."""
    derived = early_window_features(users, log_scale=4)
    return derived.select(
        "user_id", "txn_d7", "value_d7", "txn_d14", "value_d14", "has_first_p2m_d14",
        "first_p2m_day", "cat_diversity", "p2m_ratio", "city_tier", *DERIVED_FEATURES, "churned")


def select_features(df: DataFrame, features: list[str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Ordered projection to model features as doubles, null and NaN as 0.

    A requested feature missing from the input is an error."""
    feats = list(features or MODEL_FEATURES)
    missing = [f for f in feats if f not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    keep = keep or []
    return df.select("user_id", *keep,
                     *[F.expr(e).alias(f) for f, e in filled_feature_sql(feats).items()])


def model_feature_frame(users: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The user table with the early-window features, projected to the 14 inputs."""
    return select_features(early_window_features(users), MODEL_FEATURES, keep=keep)


__all__ = [
    "user_features", "horizon_user_features", "user_table", "user_profiles", "user_labels", "labelled",
    "payment_log_users", "early_window_features", "training_table", "select_features",
    "model_feature_frame", "USER_TABLE_COLUMNS", "with_empty_features",
]
