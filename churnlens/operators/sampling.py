"""Reproducible splits of users: train/validation/test and cross-validation folds.

Positions within each class come from a salted hash of the user id, ranked with
the bucketed running totals, so a class is never sorted in a single task and the
choice never depends on features, scores or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.expressions import unit_hash
from churnlens.functions.ordered import _join_on_keys, running_totals


def class_positions(users: DataFrame, label: str = "churned", salt: str = "split") -> DataFrame:
    """``pos`` (0-based) of each user within its class in salted-hash order, and the
    class size ``class_n``."""
    u = users.select("user_id", label).withColumns({"__h": unit_hash("user_id", salt), "__one": F.lit(1)})
    ranked = running_totals(u, [label], "__h", ["__one"], tie_cols=["user_id"])
    sizes = u.groupBy(label).agg(F.count(F.lit(1)).alias("class_n"))
    return _join_on_keys(ranked.select("user_id", label, F.col("row_pos").alias("pos")), sizes, [label])


def stratified_split(users: DataFrame, test_share: float = 0.20, validation_share: float = 0.15,
                     salt: str = "split", label: str = "churned") -> DataFrame:
    """train / validation / test per user, keeping each class's share: the test set
    holds round(class x test_share) users of each class and validation
    round(remaining x validation_share)."""
    p = class_positions(users, label, salt)
    n_test = F.floor(F.col("class_n") * test_share + 0.5)
    n_val = F.floor((F.col("class_n") - n_test) * validation_share + 0.5)
    split = (F.when(F.col("pos") < n_test, "test").when(F.col("pos") < n_test + n_val, "validation")
             .otherwise("train"))
    return p.select("user_id", F.col(label).cast("int").alias(label), split.alias("split"))


def assign_folds(users: DataFrame, k: int = 5, salt: str = "folds", label: str = "churned") -> DataFrame:
    """Stratified fold 0..k-1 per user: fold sizes per class differ by at most one."""
    p = class_positions(users, label, salt)
    return p.select("user_id", label, F.pmod(F.col("pos"), F.lit(k)).cast("int").alias("fold"))
