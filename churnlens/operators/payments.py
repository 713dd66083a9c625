"""Operators over the raw payment log: de-duplication, merchant-flag inference,
orphan wallets and category summaries.

The log may deliver a payment more than once. Only rows equal in ``txn_id`` and
``received_at`` are guaranteed identical; a redelivery may carry different values,
so every operator takes the *first arrival* (earliest ``received_at``) of a payment
as the payment. That collapse is a ``min_by`` aggregation keyed by payment id,
which spreads evenly even when one wallet owns a large share of the log, and is
combined map-side; the per-user and per-category aggregations that follow are
also combined map-side before their own shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.constants import P2P_WORDS
from churnlens.functions.expressions import MONEY, money, round_half_up, utc_date

PAYMENT_COLUMNS = ["txn_id", "user_id", "day", "category", "value", "is_p2m", "archetype", "txn_ts"]


def first_arrival(columns: list[str]) -> F.Column:
    """The struct of ``columns`` from the copy with the earliest ``received_at``."""
    return F.min_by(F.struct(*columns), F.col("received_at"))


def distinct_payments(payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``txn_id``: the requested columns of its first arrival.

    A window keyed by payment id and ordered by arrival; Spark keeps only the first
    row of each id within every task before the shuffle."""
    cols = [c for c in (columns or PAYMENT_COLUMNS) if c != "txn_id"]
    w = Window.partitionBy("txn_id").orderBy("received_at")
    return (payments.select("txn_id", "received_at", *cols)
            .withColumn("__arrival", F.row_number().over(w))
            .where(F.col("__arrival") == 1).select("txn_id", *cols))


def payment_log_dedup(payments: DataFrame) -> DataFrame:
    """The clean payment table: one row per ``txn_id`` with the columns of its first
    arrival, the earliest ``received_at`` and ``n_copies``, the number of log rows."""
    others = [c for c in PAYMENT_COLUMNS if c != "txn_id"]
    return (payments.groupBy("txn_id")
            .agg(first_arrival(others + ["received_at"]).alias("__p"),
                 F.count(F.lit(1)).alias("n_copies"))
            .select("txn_id", *[F.col(f"__p.{c}").alias(c) for c in others + ["received_at"]],
                    "n_copies"))


def merchant_flag_from_category(category) -> F.Column:
    """0 when the lower-cased category contains a person-to-person word, else 1
    (null category gives 1)."""
    low = F.lower(category)
    hit = F.lit(False)
    for word in P2P_WORDS:
        hit = hit | F.coalesce(F.contains(low, F.lit(word)), F.lit(False))
    return F.when(hit, 0).otherwise(1).cast("int")


def infer_merchant_flag(payments: DataFrame) -> DataFrame:
    """Each distinct payment's merchant flag inferred from its category text alone."""
    return (distinct_payments(payments, ["txn_id", "category"])
            .select("txn_id", "category",
                    merchant_flag_from_category(F.col("category")).alias("is_p2m_inferred")))


def fill_merchant_flag(payments: DataFrame) -> DataFrame:
    """Add ``is_p2m`` from the category when the log has no such column."""
    if "is_p2m" in payments.columns:
        return payments
    return payments.withColumn("is_p2m", merchant_flag_from_category(F.col("category")))


def orphan_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Wallets of the log with no account row: distinct payment count, first and last
    payment time and exact total value."""
    # Roll up per wallet first (combined map-side), then anti-join one row per
    # wallet: a wallet holding much of the log never meets the join as raw rows.
    pays = distinct_payments(payments, ["txn_id", "user_id", "value", "txn_ts"])
    per_user = (pays.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_payments"),
                     F.min("txn_ts").alias("first_txn_ts"),
                     F.max("txn_ts").alias("last_txn_ts"),
                     F.coalesce(F.sum(money("value")), F.lit(0).cast(MONEY)).alias("__v")))
    return (per_user.join(accounts.select("user_id"), "user_id", "left_anti")
            .select("user_id", "n_payments", "first_txn_ts", "last_txn_ts",
                    round_half_up("__v", 2).alias("total_value")))


def category_breakdown(payments: DataFrame) -> DataFrame:
    """Per category as stored: payments, value in crore (10^7), average ticket and
    merchant share, most frequent first."""
    pays = distinct_payments(payments, ["txn_id", "category", "value", "is_p2m"])
    agg = pays.groupBy("category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(money("value")).alias("__sum"),
        F.avg(money("value")).alias("__avg"),
        F.avg("is_p2m").alias("__p2m"))
    return (agg.select(
        "category", "transaction_count",
        # Round the exact sum at 10^5 (two decimals of a crore) before scaling down.
        (F.round(F.coalesce(F.col("__sum"), F.lit(0).cast(MONEY)), -5).cast("double") / 1e7)
        .alias("total_value_crore"),
        round_half_up("__avg", 0).alias("avg_ticket"),
        round_half_up("__p2m", 3).alias("p2m_share"))
        .orderBy(F.desc("transaction_count"), F.asc_nulls_first("category")))


def category_slice(payments: DataFrame, archetypes: list[str] | None = None,
                   lo: int = 0, hi: int = 90) -> DataFrame:
    """Payment count and mean value per category for payments whose logged archetype
    is one of ``archetypes`` and whose day lies in [lo, hi)."""
    from churnlens.constants import ARCHETYPES
    chosen = list(archetypes) if archetypes is not None else list(ARCHETYPES)
    pays = (distinct_payments(payments, ["txn_id", "archetype", "day", "category", "value"])
            .where(F.col("archetype").isin(chosen) & (F.col("day") >= lo) & (F.col("day") < hi)))
    return (pays.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.avg(money("value")).cast("double").alias("avg_value"))
            .orderBy(F.desc("n_payments"), F.asc_nulls_first("category")))


def category_day_totals(payments: DataFrame) -> DataFrame:
    """Distinct payments, exact value and distinct payers per category and UTC date."""
    pays = distinct_payments(payments, ["txn_id", "user_id", "category", "value", "txn_ts"])
    return (pays.withColumn("txn_date", utc_date("txn_ts"))
            .groupBy("category", "txn_date")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.coalesce(F.sum(money("value")), F.lit(0).cast(MONEY)).alias("__v"),
                 F.count_distinct("user_id").alias("n_users"))
            .select("category", "txn_date", "n_payments",
                    round_half_up("__v", 2).alias("total_value"), "n_users"))


__all__ = [
    "distinct_payments", "payment_log_dedup", "merchant_flag_from_category",
    "infer_merchant_flag", "fill_merchant_flag", "orphan_payments", "category_breakdown",
    "category_slice", "category_day_totals",
]
