"""Daily merge of newly received payments into a persisted per-user feature table.

Each merge is keyed by its batch (the received date as a day number). It reads the
store as it stood before that batch, so re-running a batch, even after a failure
half-way through its writes, rewrites the same rows; a batch at or before the
recorded progress is skipped. Copies of payments merged earlier add nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.expressions import utc_date
from churnlens.operators.features import PARTIAL_COLUMNS, combine_partials, finish_rollup, rollup_partials
from churnlens.operators.payments import PAYMENT_COLUMNS, distinct_payments
from churnlens.session import checkpoint
from churnlens.streaming.aggregates import PARTIALS_SCHEMA
from churnlens.streaming.changelog import ChangeLog

EPOCH = date(1970, 1, 1)


def day_number(d: date) -> int:
    return (d - EPOCH).days


class UserFeatureStore:
    """Per-user partial aggregates, merged payment ids, (user, category) pairs and
    merge progress, each an append-only change log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        r = root.rstrip("/")
        self.spark = spark
        self.partials = ChangeLog(spark, f"{r}/partials", PARTIALS_SCHEMA)
        self.seen = ChangeLog(spark, f"{r}/merged_payments", "txn_id long")
        self.pairs = ChangeLog(spark, f"{r}/user_categories", "user_id long, category string")
        self.progress = ChangeLog(spark, f"{r}/progress", "merged_date date")

    def last_merged(self) -> int | None:
        return self.progress.last_batch()

    def merge(self, received: DataFrame, batch: int) -> bool:
        """Merge one batch of received payments; False if it was already merged."""
        last = self.last_merged()
        if last is not None and batch <= last:
            return False
        canon = distinct_payments(received, PAYMENT_COLUMNS)
        new = checkpoint(canon.join(self.seen.read(batch).select("txn_id"), "txn_id", "left_anti"))
        deltas = new.groupBy("user_id").agg(*rollup_partials())
        old = self.partials.latest(["user_id"], batch).join(deltas.select("user_id"), "user_id", "left_semi")
        a = deltas.select("user_id", *[F.col(c).alias(f"d_{c}") for c in PARTIAL_COLUMNS])
        b = old.select("user_id", *[F.col(c).alias(f"o_{c}") for c in PARTIAL_COLUMNS])
        merged = a.join(b, "user_id", "left").select("user_id", *combine_partials("d_", "o_"))
        pairs = (new.where(F.col("category").isNotNull()).select("user_id", "category").distinct()
                 .join(self.pairs.read(batch).select("user_id", "category"), ["user_id", "category"], "left_anti"))
        self.partials.append(merged, batch)
        self.pairs.append(pairs, batch)
        self.seen.append(new.select("txn_id"), batch)
        self.progress.append(self.spark.range(1).select(F.date_add(F.lit(EPOCH), batch).alias("merged_date")),
                             batch)
        return True

    def current(self) -> DataFrame:
        cats = (self.pairs.read().dropDuplicates(["user_id", "category"]).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("cat_diversity")))
        return finish_rollup(self.partials.latest(["user_id"]).join(cats, "user_id", "left"))


def received_batches(payments: DataFrame) -> list[date]:
    """The UTC dates on which payments were received (one value per calendar day)."""
    return [r["d"] for r in payments.select(utc_date("received_at").alias("d")).distinct().orderBy("d").collect()]


def merge_received_day(store: UserFeatureStore, payments: DataFrame, day: date) -> bool:
    return store.merge(payments.where(utc_date("received_at") == F.lit(day)), day_number(day))


def merge_received_until(store: UserFeatureStore, payments: DataFrame, day: date) -> bool:
    """Merge everything received up to and including ``day`` as one batch (an initial load)."""
    return store.merge(payments.where(utc_date("received_at") <= F.lit(day)), day_number(day))
