"""Declared schemas of the wallet tables and a parquet loader that enforces them.

Reading through a declared projection keeps column pruning and filter pushdown
at the parquet scan: operators select only what they need and Catalyst pushes
that down to ``ReadSchema`` / ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "payments": [
        ("txn_id", "bigint"), ("user_id", "bigint"), ("day", "int"), ("category", "string"),
        ("value", "double"), ("is_p2m", "int"), ("archetype", "string"),
        ("txn_ts", "timestamp"), ("received_at", "timestamp"),
    ],
    "accounts": [
        ("user_id", "bigint"), ("signup_ts", "timestamp"), ("city_tier", "int"),
        ("age_group", "string"), ("archetype", "string"), ("churned", "int"),
    ],
    "user_uploads": [(c, "string") for c in (
        "user_id", "archetype", "city_tier", "age_group", "txn_d7", "value_d7", "txn_d14",
        "value_d14", "has_first_p2m_d14", "first_p2m_day", "cat_diversity", "p2m_ratio",
        "churned", "total_txn", "total_value")],
    "model_scores": [
        ("user_id", "bigint"), ("model", "string"), ("churn_prob", "double"),
        ("scored_at", "timestamp"),
    ],
    "score_history": [
        ("user_id", "bigint"), ("model", "string"), ("run_date", "date"), ("churn_prob", "double"),
        ("scored_at", "timestamp"),
    ],
    "uplift_scores": [
        ("user_id", "bigint"), ("p0", "double"), ("p1", "double"), ("scored_at", "timestamp"),
    ],
    "offer_outcomes": [
        ("user_id", "bigint"), ("treatment", "int"), ("retained", "int"),
        ("assigned_at", "timestamp"),
    ],
    "feature_attributions": [
        ("user_id", "bigint"), ("feature", "string"), ("feature_value", "double"),
        ("shap_value", "double"), ("base_value", "double"),
    ],
    "offer_scenarios": [
        ("scenario_id", "bigint"), ("label", "string"), ("offer_cost", "double"),
        ("budget", "double"), ("response_rate", "double"),
    ],
}


def ddl(name: str) -> str:
    """Spark DDL string of a declared table schema."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a frame to the declared schema of ``name`` by column name."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and conform it to its declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return conform(spark.read.parquet(path), name)
