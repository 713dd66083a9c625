"""Ingest and data-quality jobs: raw user files, the payment log and stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features as feat
from churnlens.operators import payments as pay
from churnlens.operators import sampling as sm
from churnlens.operators import shift
from churnlens.operators import validation as va
from churnlens.plans.common import USER_TABLE_SQL, profiles, tables, users
from churnlens.session import checkpoint, scratch_path


def user_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    (raw,) = tables(spark, base_dir, "user_uploads")
    return va.user_validation_report(raw)


def user_upload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    (raw,) = tables(spark, base_dir, "user_uploads")
    return va.user_upload_ingest(raw)


def validate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    ms, us = tables(spark, base_dir, "model_scores", "uplift_scores")
    return va.validate_scores(ms, us)


def infer_merchant_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    (payments,) = tables(spark, base_dir, "payments")
    return pay.infer_merchant_flag(payments)


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    payments, accounts = tables(spark, base_dir, "payments", "accounts")
    return pay.orphan_payments(payments, accounts)


def payment_log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    (payments,) = tables(spark, base_dir, "payments")
    return pay.payment_log_dedup(payments)


def payment_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    (payments,) = tables(spark, base_dir, "payments")
    return feat.payment_log_users(pay.fill_merchant_flag(payments))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return sm.stratified_split(feat.labelled(profiles(spark, base_dir)))


# Reference SQL (DuckDB dialect) for the payment-log and score checks.
INFER_MERCHANT_FLAG_SQL = "WITH " + USER_TABLE_SQL + """
SELECT txn_id, category,
       CASE WHEN lower(category) LIKE '%p2p%' OR lower(category) LIKE '%transfer%'
                 OR lower(category) LIKE '%send%' OR lower(category) LIKE '%peer%' THEN 0 ELSE 1 END
       AS is_p2m_inferred
FROM pay"""

ORPHAN_PAYMENTS_SQL = "WITH " + USER_TABLE_SQL + """
SELECT user_id, count(*) AS n_payments, min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts,
       CAST(round(coalesce(sum(dval), 0), 2) AS DOUBLE) AS total_value
FROM pay WHERE user_id NOT IN (SELECT user_id FROM accounts) GROUP BY user_id"""

PAYMENT_LOG_DEDUP_SQL = """
WITH c AS (SELECT txn_id, count(*) AS n_copies FROM payments GROUP BY txn_id),
f AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at) AS arrival FROM payments)
SELECT f.txn_id, user_id, day, category, value, is_p2m, archetype, txn_ts, received_at, n_copies
FROM f JOIN c USING (txn_id) WHERE arrival = 1"""

PAYMENT_LOG_INGEST_SQL = "WITH " + USER_TABLE_SQL + """,
arch AS (SELECT user_id, arg_min(archetype, (-n, archetype)) AS archetype
         FROM (SELECT user_id, archetype, count(*) AS n FROM pay WHERE archetype IS NOT NULL GROUP BY 1, 2)
         GROUP BY user_id)
SELECT f.user_id, txn_d7, value_d7, txn_d14, value_d14,
       CASE WHEN first_p2m_day < 14 THEN 1 ELSE 0 END AS has_first_p2m_d14, first_p2m_day,
       cat_diversity, p2m_ratio, total_txn, total_value,
       coalesce(a.archetype, 'Unknown') AS archetype, 'Unknown' AS age_group, 1 AS city_tier, 0 AS churned
FROM feat f LEFT JOIN arch a USING (user_id)"""

VALIDATE_SCORES_SQL = """
WITH ms AS (SELECT DISTINCT ON (model, user_id) * FROM model_scores),
us AS (SELECT DISTINCT ON (user_id) * FROM uplift_scores),
m AS (SELECT count(*) FILTER (WHERE churn_prob IS NULL OR isnan(churn_prob) OR churn_prob < 0 OR churn_prob > 1) AS v,
             count(*) AS n FROM ms),
u AS (SELECT count(*) FILTER (WHERE p0 IS NULL OR isnan(p0) OR p0 < 0 OR p0 > 1) AS v0,
             count(*) FILTER (WHERE p1 IS NULL OR isnan(p1) OR p1 < 0 OR p1 > 1) AS v1,
             count(*) FILTER (WHERE p0 IS NULL OR isnan(p0) OR p0 < 0 OR p0 > 1
                                 OR p1 IS NULL OR isnan(p1) OR p1 < 0 OR p1 > 1) AS vs,
             count(*) AS n FROM us)
SELECT 'churn_prob_range' AS rule, 'model_scores' AS table_name, v AS n_violations, n AS n_rows FROM m
UNION ALL SELECT 'p0_range', 'uplift_scores', v0, n FROM u
UNION ALL SELECT 'p1_range', 'uplift_scores', v1, n FROM u
UNION ALL SELECT 'segment_domain', 'uplift_scores', vs, n FROM u"""

CATEGORY_DAY_TOTALS_SQL = "WITH " + USER_TABLE_SQL + """
SELECT category, CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS txn_date, count(*) AS n_payments,
       CAST(round(coalesce(sum(dval), 0), 2) AS DOUBLE) AS total_value, count(DISTINCT user_id) AS n_users
FROM pay GROUP BY 1, 2"""


def scan_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every wallet table read through its declared schema: rows and columns."""
    from churnlens.sources.tables import SCHEMAS, load
    rows = None
    for name in SCHEMAS:
        df = load(spark, base_dir, name)
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def fill_optional_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    (raw,) = tables(spark, base_dir, "user_uploads")
    filled, _warnings = va.fill_optional_columns(raw)
    return filled


def coerce_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw user file trimmed and cast by column name."""
    (raw,) = tables(spark, base_dir, "user_uploads")
    typed = va.typed_snapshot(raw)
    return typed.select(*[c for c in typed.columns if not c.startswith("__")])


def duplicate_users(spark: SparkSession, base_dir: str) -> DataFrame:
    (raw,) = tables(spark, base_dir, "user_uploads")
    return va.duplicate_users(va.typed_snapshot(raw))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    (raw,) = tables(spark, base_dir, "user_uploads")
    typed = va.typed_snapshot(raw)
    return va.null_profile(typed.select(*[c for c in typed.columns if not c.startswith("__")]))


def backfill_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed user file with totals taken from the 14-day values when every
    total is zero."""
    typed = coerce_types(spark, base_dir)
    return va.backfill_totals(typed)


def _upload_typed_sql() -> str:
    ws = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
    ints = ["user_id", "city_tier", "txn_d7", "txn_d14", "has_first_p2m_d14", "first_p2m_day", "cat_diversity",
            "churned", "total_txn"]
    floats = ["value_d7", "value_d14", "p2m_ratio", "total_value"]
    texts = ["archetype", "age_group"]
    cols = ints + floats + texts
    trimmed = ", ".join(f"nullif(trim({c}, {ws}), '') AS t_{c}" for c in cols)

    def as_int(c):
        d = f"TRY_CAST(t_{c} AS DOUBLE)"
        return (f"CASE WHEN lower(t_{c}) = 'true' THEN 1 WHEN lower(t_{c}) = 'false' THEN 0 "
                f"WHEN {d} IS NOT NULL AND isfinite({d}) AND abs({d}) < 9.2e18 THEN CAST(trunc({d}) AS BIGINT) END")
    typed = ", ".join([f"{as_int(c)} AS {c}" for c in ints] + [f"TRY_CAST(t_{c} AS DOUBLE) AS {c}" for c in floats]
                      + [f"t_{c} AS {c}" for c in texts] + [f"t_{c}" for c in ints + floats])
    return f"raw AS (SELECT {trimmed} FROM user_uploads), typed AS (SELECT {typed} FROM raw)"


UPLOAD_INT_COLUMNS = ["user_id", "city_tier", "txn_d7", "txn_d14", "has_first_p2m_d14", "first_p2m_day",
                      "cat_diversity", "churned", "total_txn"]
UPLOAD_FLOAT_COLUMNS = ["value_d7", "value_d14", "p2m_ratio", "total_value"]
UPLOAD_ALL_COLUMNS = ["user_id", "archetype", "city_tier", "age_group", "txn_d7", "value_d7", "txn_d14",
                      "value_d14", "has_first_p2m_d14", "first_p2m_day", "cat_diversity", "p2m_ratio", "churned",
                      "total_txn", "total_value"]


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in UPLOAD_FLOAT_COLUMNS else f"{c} IS NULL"


def _violation_sql() -> str:
    parts = [f"(t_{c} IS NOT NULL AND {c} IS NULL)" for c in UPLOAD_INT_COLUMNS + UPLOAD_FLOAT_COLUMNS]
    parts += ["coalesce(churned NOT IN (0, 1), true)",
              "coalesce(isnan(p2m_ratio) OR p2m_ratio < 0 OR p2m_ratio > 1, true)",
              "coalesce(city_tier NOT IN (1, 2, 3), true)", "coalesce(txn_d14 < txn_d7, false)"]
    parts += [_missing_sql(c) for c in UPLOAD_ALL_COLUMNS]
    return " OR ".join(parts)


USER_VALIDATION_REPORT_SQL = "WITH " + _upload_typed_sql() + """,
ids AS (SELECT user_id, count(*) AS n FROM typed WHERE user_id IS NOT NULL GROUP BY 1),
r AS (""" + "\nUNION ALL ".join(
    [f"SELECT 2 AS o, 'cast' AS rule, '{c}' AS \"column\", count(*) FILTER (WHERE t_{c} IS NOT NULL AND {c} IS NULL) AS n_violations FROM typed"
     for c in UPLOAD_INT_COLUMNS + UPLOAD_FLOAT_COLUMNS]
    + ["SELECT 3, 'label_binary', 'churned', count(*) FILTER (WHERE coalesce(churned NOT IN (0, 1), true)) FROM typed",
       "SELECT 4, 'ratio_range', 'p2m_ratio', count(*) FILTER (WHERE coalesce(isnan(p2m_ratio) OR p2m_ratio < 0 OR p2m_ratio > 1, true)) FROM typed",
       "SELECT 5, 'tier_domain', 'city_tier', count(*) FILTER (WHERE coalesce(city_tier NOT IN (1, 2, 3), true)) FROM typed",
       "SELECT 6, 'window_order', 'txn_d14', count(*) FILTER (WHERE coalesce(txn_d14 < txn_d7, false)) FROM typed",
       "SELECT 7, 'duplicate_key', 'user_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM ids"]
    + [f"SELECT 8, 'null', '{c}', count(*) FILTER (WHERE {_missing_sql(c)}) FROM typed" for c in UPLOAD_ALL_COLUMNS]) + """)
SELECT rule, "column", CAST(n_violations AS BIGINT) AS n_violations FROM r WHERE n_violations > 0"""

USER_UPLOAD_INGEST_SQL = "WITH " + _upload_typed_sql() + f""",
ok AS (SELECT DISTINCT {", ".join(UPLOAD_ALL_COLUMNS)} FROM typed WHERE NOT ({_violation_sql()})),
single AS (SELECT * FROM ok WHERE user_id IN (SELECT user_id FROM ok GROUP BY 1 HAVING count(*) = 1)),
flag AS (SELECT coalesce(bool_and(total_txn = 0), false) AS z FROM single)
SELECT user_id, archetype, city_tier, age_group, txn_d7, value_d7, txn_d14, value_d14, has_first_p2m_d14,
       first_p2m_day, cat_diversity, p2m_ratio, churned,
       CASE WHEN z THEN txn_d14 ELSE total_txn END AS total_txn,
       CASE WHEN z THEN value_d14 ELSE total_value END AS total_value
FROM single, flag"""


def population_shift_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Is an uploaded user file distributed like the wallet's own users? One test per early-activity feature.

    The overall verdict and both sides' correlations, with how far they differ, are written beside it."""
    (raw,) = tables(spark, base_dir, "user_uploads")
    upload, own = checkpoint(va.user_upload_ingest(raw)), users(spark, base_dir)
    root = out_dir or scratch_path(spark, "population-shift")
    tested = checkpoint(shift.population_shift(upload, own))
    shift.shift_verdict(tested).write.parquet(f"{root}/verdict")
    shift.correlation_shift(upload, own).write.parquet(f"{root}/correlations")
    return tested


# Every value of either side, with both shares of users at or below it.
POPULATION_SHIFT_CHECK_SQL = "WITH " + USER_TABLE_SQL + ", up AS (" + USER_UPLOAD_INGEST_SQL + """),
a AS (UNPIVOT (SELECT CAST(txn_d14 AS DOUBLE) AS txn_d14, value_d14, p2m_ratio FROM up) ON txn_d14, value_d14, p2m_ratio INTO NAME feature VALUE x),
b AS (UNPIVOT (SELECT CAST(txn_d14 AS DOUBLE) AS txn_d14, value_d14, p2m_ratio FROM users) ON txn_d14, value_d14, p2m_ratio INTO NAME feature VALUE x),
points AS (SELECT feature, x FROM a UNION SELECT feature, x FROM b),
shares AS (SELECT feature, x, (SELECT avg(CAST(a.x <= p.x AS INTEGER)) FROM a WHERE a.feature = p.feature) AS fa,
                  (SELECT avg(CAST(b.x <= p.x AS INTEGER)) FROM b WHERE b.feature = p.feature) AS fb FROM points p),
tested AS (SELECT feature, (SELECT count(*) FROM up) AS n_upload, (SELECT count(*) FROM users) AS n_table, max(abs(fa - fb)) AS ks FROM shares GROUP BY 1),
tail AS (SELECT *, ks * sqrt(n_upload * n_table / (n_upload + n_table)) AS l FROM tested),
p AS (SELECT feature, n_upload, n_table, ks, CASE WHEN l = 0 THEN 1.0 ELSE
        round((SELECT 2 * sum((CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END) * exp(-2 * k * k * l * l)) FROM generate_series(1, 2000) g(k)), 6) END AS p_value FROM tail)
SELECT *, p_value > 0.05 AS similar FROM p"""
