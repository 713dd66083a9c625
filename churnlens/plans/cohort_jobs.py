"""Cohort jobs over the user table and the payment log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import activity, cohorts, payments as pay
from churnlens.operators.features import labelled
from churnlens.plans.common import USER_TABLE_SQL, labels, sql_round, tables, profiles, users
from churnlens.session import scratch_path

# Reference SQL (DuckDB dialect) for the cohort jobs, used by the tests.
DAY14_GAP_SQL = "WITH " + USER_TABLE_SQL + """
SELECT CASE WHEN churned = 1 THEN 'Churned' ELSE 'Retained' END AS status,
       count(*) AS n_users,
       CAST(median(txn_d14) AS DOUBLE) AS median_txn_d14,
       CAST(median(value_d14) AS DOUBLE) AS median_value_d14,
       CAST(round(CAST(100.0 * avg(has_first_p2m_d14) AS DECIMAL(38,10)), 1) AS DOUBLE) AS pct_with_p2m_d14,
       CAST(median(cat_diversity) AS DOUBLE) AS median_cat_diversity
FROM labelled GROUP BY 1"""


def day14_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.day14_gap(users(spark, base_dir))


def day14_gap_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.day14_gap_approx(users(spark, base_dir))


def retention_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.retention_curve(users(spark, base_dir, with_first_day=True, materialized=False))


def city_tier_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.city_tier_breakdown(users(spark, base_dir, materialized=False))


def age_group_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.age_group_breakdown(users(spark, base_dir, materialized=False))


def population_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.population_overview(users(spark, base_dir))


def churn_by_archetype(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.churn_by_archetype(profiles(spark, base_dir))


def activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.activity_histogram(users(spark, base_dir, materialized=False))


def early_activation_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.early_activation_retention(users(spark, base_dir, materialized=False))


def category_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    (payments,) = tables(spark, base_dir, "payments")
    return pay.category_breakdown(payments)


def category_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    (payments,) = tables(spark, base_dir, "payments")
    return pay.category_slice(payments)


RETENTION_CURVE_SQL = "WITH " + USER_TABLE_SQL + f""",
cuts AS (SELECT unnest([14, 30, 60, 90, 180, 365]) AS day_cutoff)
SELECT u.archetype, CAST(c.day_cutoff AS INTEGER) AS day_cutoff, count(*) AS n_users,
       {sql_round("100.0 * count(*) FILTER (WHERE u.first_day < c.day_cutoff) / count(*)", 2)} AS retention_pct
FROM users u CROSS JOIN cuts c GROUP BY u.archetype, c.day_cutoff"""

CITY_TIER_BREAKDOWN_SQL = "WITH " + USER_TABLE_SQL + f"""
SELECT city_tier,
       CASE city_tier WHEN 1 THEN 'Tier 1 (Metro)' WHEN 2 THEN 'Tier 2' WHEN 3 THEN 'Tier 3' END AS city_tier_label,
       count(*) AS n_users, {sql_round("avg(churned)", 4)} AS churn_rate,
       {sql_round("avg(txn_d14)", 2)} AS avg_txn_d14, {sql_round("avg(p2m_ratio)", 4)} AS avg_p2m_ratio,
       {sql_round("avg(total_value)", 2)} AS avg_ltv
FROM labelled GROUP BY city_tier"""

AGE_GROUP_BREAKDOWN_SQL = "WITH " + USER_TABLE_SQL + f"""
SELECT age_group, count(*) AS n_users, {sql_round("avg(churned)", 4)} AS churn_rate,
       {sql_round("avg(txn_d14)", 2)} AS avg_txn_d14, {sql_round("avg(p2m_ratio)", 4)} AS avg_p2m_ratio
FROM labelled GROUP BY age_group"""

POPULATION_OVERVIEW_SQL = "WITH " + USER_TABLE_SQL + f""",
tot AS (SELECT count(*) AS n FROM users)
SELECT 'total' AS level, NULL AS archetype, count(*) AS n_users, 100.0 AS share_pct,
       (SELECT count(*) FROM pay) AS n_payments,
       {sql_round("avg(churned) FILTER (WHERE churned IN (0, 1))", 4)} AS churn_rate
FROM users
UNION ALL
SELECT 'archetype', archetype, count(*), {sql_round("100.0 * count(*) / (SELECT n FROM tot)", 2)},
       sum(total_txn), {sql_round("avg(churned) FILTER (WHERE churned IN (0, 1))", 4)}
FROM users GROUP BY archetype"""

CHURN_BY_ARCHETYPE_SQL = "WITH " + USER_TABLE_SQL + """
SELECT archetype, count(*) AS n_users, avg(churned) AS churn_rate FROM labelled GROUP BY archetype"""

ACTIVITY_HISTOGRAM_SQL = "WITH " + USER_TABLE_SQL + """
SELECT CASE WHEN churned = 1 THEN 'Churned' ELSE 'Retained' END AS status,
       CAST(2 * floor(least(greatest(txn_d14, 0), 30) / 2) AS INTEGER) AS bin_start, count(*) AS n_users
FROM labelled GROUP BY 1, 2"""

EARLY_ACTIVATION_RETENTION_SQL = "WITH " + USER_TABLE_SQL + f"""
SELECT (txn_d14 >= 8 AND has_first_p2m_d14 = 1) AS activated, count(*) AS n_users,
       {sql_round("100.0 * avg(CASE WHEN churned = 0 THEN 1 ELSE 0 END)", 1)} AS retention_pct
FROM labelled GROUP BY 1"""

CATEGORY_BREAKDOWN_SQL = "WITH " + USER_TABLE_SQL + f"""
SELECT category, count(*) AS transaction_count,
       CAST(round(coalesce(sum(dval), 0) / 10000000, 2) AS DOUBLE) AS total_value_crore,
       CAST(round(avg(dval), 0) AS DOUBLE) AS avg_ticket,
       {sql_round("avg(is_p2m)", 3)} AS p2m_share
FROM pay GROUP BY category"""

CATEGORY_SLICE_SQL = "WITH " + USER_TABLE_SQL + """
SELECT category, count(*) AS n_payments, CAST(avg(dval) AS DOUBLE) AS avg_value
FROM pay WHERE archetype IN ('Power User', 'Regular', 'Occasional', 'Dormant') AND day >= 0 AND day < 90
GROUP BY category"""


def retention_by_signup_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.retention_by_signup_month(*tables(spark, base_dir, "accounts", "payments"))


def churn_label_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.churn_label_build(*tables(spark, base_dir, "payments"))


def monthly_activity_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.monthly_activity_flow(*tables(spark, base_dir, "payments"))


_PAY_SQL = "pay AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at) AS k FROM payments) WHERE k = 1)"

RETENTION_BY_SIGNUP_MONTH_SQL = "WITH " + _PAY_SQL + """,
own AS (SELECT CAST(date_trunc('month', signup_ts) AS DATE) AS signup_month, archetype, signup_ts,
               (SELECT min(day) FROM pay WHERE pay.user_id = accounts.user_id) AS first_day FROM accounts),
both_levels AS (SELECT *, 'archetype' AS level FROM own UNION ALL SELECT * REPLACE (NULL AS archetype), 'month' FROM own)
SELECT signup_month, level, archetype, day_cutoff, count(*) AS n_users,
       CAST(round(CAST(100.0 * count(*) FILTER (first_day < day_cutoff) / count(*) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS retention_pct,
       bool_and(signup_ts + to_days(day_cutoff) <= (SELECT max(txn_ts) FROM pay)) AS complete
FROM both_levels, (SELECT unnest([14, 30, 60, 90, 180, 365]) AS day_cutoff) GROUP BY ALL"""

CHURN_LABEL_BUILD_SQL = "WITH " + _PAY_SQL + """,
own AS (SELECT user_id, max(day) FILTER (day < 365) AS last_day,
               max(day + (epoch_us((SELECT max(txn_ts) FROM pay)) - epoch_us(txn_ts)) // 86400000000) AS observed_days,
               bool_or(day >= 365 - 90 AND day < 365) AS stayed FROM pay GROUP BY user_id)
SELECT user_id, last_day, observed_days, CASE WHEN observed_days >= 365 THEN CASE WHEN stayed THEN 0 ELSE 1 END END AS churned FROM own"""

MONTHLY_ACTIVITY_FLOW_SQL = "WITH " + _PAY_SQL + """,
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month FROM pay),
spine AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM active), (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month),
firsts AS (SELECT user_id, min(month) AS first_month FROM active GROUP BY 1),
now AS (SELECT a.month, f.first_month, p.user_id IS NOT NULL AS kept FROM active a JOIN firsts f USING (user_id)
        LEFT JOIN active p ON p.user_id = a.user_id AND p.month = a.month - INTERVAL 1 MONTH),
gone AS (SELECT CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS n FROM active p
         WHERE NOT EXISTS (FROM active a WHERE a.user_id = p.user_id AND a.month = p.month + INTERVAL 1 MONTH) GROUP BY 1)
SELECT s.month, count(now.month) AS active_users, count(*) FILTER (now.month = first_month) AS new_users,
       count(*) FILTER (kept) AS kept_users, count(*) FILTER (NOT kept AND now.month > first_month) AS returned_users,
       coalesce(any_value(gone.n), 0) AS lapsed_users
FROM spine s LEFT JOIN now ON now.month = s.month LEFT JOIN gone ON gone.month = s.month GROUP BY 1"""


def dormancy_survival(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How fast archetypes go dormant; the day by which half of each have is written beside it."""
    root = out_dir or scratch_path(spark, "dormancy")
    activity.dormancy_survival(*tables(spark, base_dir, "accounts", "payments")).write.parquet(f"{root}/survival")
    survival = spark.read.parquet(f"{root}/survival")
    activity.warning_days(survival).write.parquet(f"{root}/warning_days")
    return survival


def activation_threshold_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.activation_threshold_search(labelled(labels(spark, base_dir)), *tables(spark, base_dir, "payments"))


DORMANCY_SURVIVAL_SQL = "WITH " + _PAY_SQL + """,
own AS (SELECT user_id, archetype, least(365, (epoch_us((SELECT max(txn_ts) FROM pay)) - epoch_us(signup_ts)) // 86400000000) - 90 AS lim
        FROM accounts),
days AS (SELECT user_id, 0 AS day FROM own UNION SELECT user_id, day FROM pay WHERE day > 0),
gone AS (SELECT user_id, min(day) AS day FROM days d
         WHERE NOT EXISTS (FROM days n WHERE n.user_id = d.user_id AND n.day > d.day AND n.day <= d.day + 90) GROUP BY user_id),
u AS (SELECT archetype, lim, CASE WHEN day < lim THEN day END AS day FROM own JOIN gone USING (user_id) WHERE lim > 0),
steps AS (SELECT archetype, day, count(*) AS n_dormant FROM u WHERE day IS NOT NULL GROUP BY ALL),
risk AS (SELECT s.archetype, s.day, s.n_dormant, count(*) AS at_risk FROM steps s JOIN u
         ON u.archetype IS NOT DISTINCT FROM s.archetype AND coalesce(u.day >= s.day, u.lim > s.day) GROUP BY ALL)
SELECT archetype, CAST(day AS INTEGER) AS day, at_risk, n_dormant,
       product(1 - n_dormant / at_risk) OVER (PARTITION BY archetype ORDER BY day) AS survival FROM risk"""

ACTIVATION_THRESHOLD_SEARCH_SQL = "WITH " + USER_TABLE_SQL + """,
n AS (SELECT l.user_id, l.churned, w, count(pay.user_id) AS n FROM labelled l CROSS JOIN range(1, 31) t(w)
      LEFT JOIN pay ON pay.user_id = l.user_id AND pay.day < w GROUP BY ALL),
m AS (SELECT DISTINCT w, n AS m FROM n WHERE n > 0),
c AS (SELECT m.w, m, count(*) FILTER (n >= m AND churned = 0) AS s, count(*) FILTER (n >= m AND churned = 1) AS c,
             count(*) FILTER (churned = 0) AS all_s, count(*) FILTER (churned = 1) AS all_c FROM m JOIN n USING (w) GROUP BY ALL)
SELECT CAST(w AS INTEGER) AS window_days, m AS min_txn, s + c AS n_reached, s / (s + c) AS retention_reached,
       CASE WHEN all_s + all_c > s + c THEN (all_s - s) / (all_s + all_c - s - c) END AS retention_rest, s / all_s - c / all_c AS separation
FROM c WHERE all_s > 0 AND all_c > 0
QUALIFY row_number() OVER (PARTITION BY w ORDER BY s * all_c - c * all_s DESC, m) = 1"""
