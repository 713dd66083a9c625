"""Shared inputs of the jobs: the user table, evaluation rows and segmented users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import features as feat
from churnlens.session import checkpoint
from churnlens.sources.tables import load


def tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, base_dir, n) for n in names]


def materialize(df: DataFrame) -> DataFrame:
    """Write a shared input once to the checkpoint folder and cut its lineage.

    Jobs fan out from the user table (several aggregates, quantiles, joins); without
    the cut each branch would recompute the payment rollup."""
    return checkpoint(df)


def users(spark: SparkSession, base_dir: str, with_first_day: bool = False,
          materialized: bool = True) -> DataFrame:
    """The user table built from ``accounts`` and ``payments``."""
    accounts, payments = tables(spark, base_dir, "accounts", "payments")
    u = feat.user_table(accounts, payments, with_first_day=with_first_day)
    return materialize(u) if materialized else u


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles and labels of the user table's users, for jobs that need no payment features."""
    accounts, payments = tables(spark, base_dir, "accounts", "payments")
    return feat.user_profiles(accounts, payments)


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    accounts, payments = tables(spark, base_dir, "accounts", "payments")
    return feat.user_labels(accounts, payments)


# Reference SQL (DuckDB dialect) of the user table, as CTEs named ``pay`` (distinct
# payments), ``feat`` (the rollup) and ``users``. Queries' reference SQL builds on it.
USER_TABLE_SQL = """
pay0 AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at) AS arrival FROM payments
),
pay AS (
  SELECT txn_id, user_id, day, category, value, is_p2m, archetype, txn_ts, received_at,
         CAST(CASE WHEN NOT isnan(value) THEN value END AS DECIMAL(38,6)) AS dval
  FROM pay0 WHERE arrival = 1
),
feat AS (
  SELECT user_id,
    count(*) FILTER (WHERE day < 7) AS txn_d7,
    CAST(round(coalesce(sum(dval) FILTER (WHERE day < 7), 0), 2) AS DOUBLE) AS value_d7,
    count(*) FILTER (WHERE day < 14) AS txn_d14,
    CAST(round(coalesce(sum(dval) FILTER (WHERE day < 14), 0), 2) AS DOUBLE) AS value_d14,
    CAST(coalesce(min(day) FILTER (WHERE is_p2m = 1), 999) AS INTEGER) AS first_p2m_day,
    count(DISTINCT category) AS cat_diversity,
    coalesce(round(CAST(avg(is_p2m) AS DECIMAL(38,10)), 4), 0)::DOUBLE AS p2m_ratio,
    count(*) AS total_txn,
    CAST(round(coalesce(sum(dval), 0), 2) AS DOUBLE) AS total_value,
    min(day) AS first_day
  FROM pay GROUP BY user_id
),
users AS (
  SELECT coalesce(a.user_id, f.user_id) AS user_id,
    CASE WHEN a.user_id IS NOT NULL THEN a.city_tier ELSE 1 END AS city_tier,
    CASE WHEN a.user_id IS NOT NULL THEN a.age_group ELSE 'Unknown' END AS age_group,
    CASE WHEN a.user_id IS NOT NULL THEN a.archetype ELSE 'Unknown' END AS archetype,
    CASE WHEN a.user_id IS NOT NULL THEN a.churned ELSE 0 END AS churned,
    coalesce(f.txn_d7, 0) AS txn_d7, coalesce(f.value_d7, 0.0) AS value_d7,
    coalesce(f.txn_d14, 0) AS txn_d14, coalesce(f.value_d14, 0.0) AS value_d14,
    CASE WHEN coalesce(f.first_p2m_day, 999) < 14 THEN 1 ELSE 0 END AS has_first_p2m_d14,
    coalesce(f.first_p2m_day, 999) AS first_p2m_day,
    coalesce(f.cat_diversity, 0) AS cat_diversity, coalesce(f.p2m_ratio, 0.0) AS p2m_ratio,
    coalesce(f.total_txn, 0) AS total_txn, coalesce(f.total_value, 0.0) AS total_value,
    f.first_day
  FROM accounts a FULL OUTER JOIN feat f ON a.user_id = f.user_id
),
labelled AS (SELECT * FROM users WHERE churned IN (0, 1))
"""

USER_TABLE_BUILD_SQL = "WITH " + USER_TABLE_SQL + """
SELECT user_id, city_tier, age_group, archetype, churned, txn_d7, value_d7, txn_d14, value_d14,
       has_first_p2m_d14, first_p2m_day, cat_diversity, p2m_ratio, total_txn, total_value
FROM users"""


def sql_round(expr: str, scale: int) -> str:
    """Reference-SQL rounding half up on the decimal value, as double."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {scale}) AS DOUBLE)"


# Reference SQL of the per-user rollup of the log alone.
USER_FEATURES_SQL = "WITH " + USER_TABLE_SQL + """
SELECT user_id, txn_d7, value_d7, txn_d14, value_d14,
       CASE WHEN first_p2m_day < 14 THEN 1 ELSE 0 END AS has_first_p2m_d14, first_p2m_day,
       cat_diversity, p2m_ratio, total_txn, total_value
FROM feat"""
