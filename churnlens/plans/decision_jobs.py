"""Decision jobs on stored scores: uplift targeting, experiment sizing, fairness,
explanations and strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import evaluation as ev
from churnlens.operators import experiment as ex
from churnlens.operators import explain as xp
from churnlens.operators import fairness as fa
from churnlens.operators import strategy as st
from churnlens.operators import uplift as up
from churnlens.operators.features import labelled
from churnlens.plans import model_jobs
from churnlens.plans.common import USER_TABLE_SQL, materialize, profiles, sql_round, tables, users
from churnlens.operators.experiment import z_sum_sq

DEFAULT_SCENARIO = 101


def segmented(spark: SparkSession, base_dir: str) -> DataFrame:
    (scores,) = tables(spark, base_dir, "uplift_scores")
    return up.uplift_segments(scores)


def boosted_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid stored score per user from the boosted model."""
    (scores,) = tables(spark, base_dir, "model_scores")
    return ev.clean_scores(scores, "boosted").select("user_id", "churn_prob")


def measured_cv_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row with ``cv_auc``: the boosted model's mean AUC over held-out folds, used when
    the caller gives no figure of an earlier run."""
    return model_jobs.cross_validate(spark, base_dir).select(F.col("mean_auc").alias("cv_auc")).limit(1)


def measured_top_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row with ``top_feature``: the feature that the boosted model splits on most."""
    return model_jobs.tree_importance(spark, base_dir).where(F.col("rank") == 1).select(F.col("feature").alias("top_feature"))


# Uplift and targeting.

def uplift_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmented(spark, base_dir)


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.segment_summary(segmented(spark, base_dir))


def targeting_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    (scen,) = tables(spark, base_dir, "offer_scenarios")
    return up.targeting_roi_table(segmented(spark, base_dir), scen)


def assign_treatment(spark: SparkSession, base_dir: str) -> DataFrame:
    (accounts,) = tables(spark, base_dir, "accounts")
    return up.assign_treatment(accounts)


def sample_users(spark: SparkSession, base_dir: str, k: int = 5000) -> DataFrame:
    return up.sample_users(profiles(spark, base_dir), k)


def experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    (outcomes,) = tables(spark, base_dir, "offer_outcomes")
    return up.experiment_readout(outcomes, segmented(spark, base_dir))


# Experiment design.

def cohort_sample_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.cohort_sample_size(profiles(spark, base_dir))


def cohort_detectable_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.cohort_detectable_effect(profiles(spark, base_dir))


def experiment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.experiment_plan(profiles(spark, base_dir))


def subgroup_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.subgroup_plan(profiles(spark, base_dir), segmented(spark, base_dir))


def power_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.power_curve(profiles(spark, base_dir))


# Fairness.

def fairness_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled users with a valid boosted score and their protected attributes."""
    u = labelled(profiles(spark, base_dir)).select(
        "user_id", F.col("churned").alias("y"), "city_tier", "age_group", "archetype")
    return materialize(u.join(boosted_scores(spark, base_dir), "user_id"))


def fairness_group_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.fairness_group_metrics(fairness_rows(spark, base_dir))


def fairness_disparity(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.fairness_disparity(fairness_rows(spark, base_dir))


def fairness_verdict(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole audit: writes the group metrics and per-attribute disparity tables
    and returns the one-row verdict."""
    from churnlens.session import scratch_path
    rows = fairness_rows(spark, base_dir)
    root = out_dir or scratch_path(spark, "fairness-audit")
    fa.fairness_group_metrics(rows).write.parquet(f"{root}/group_metrics")
    fa.fairness_disparity(rows).write.parquet(f"{root}/disparity")
    return fa.fairness_verdict(rows)


# Explanations and risk.

def shap_global_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    (attr,) = tables(spark, base_dir, "feature_attributions")
    return xp.shap_global_importance(attr)


def shap_top_drivers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    (attr,) = tables(spark, base_dir, "feature_attributions")
    return xp.shap_top_drivers(attr, n)


def shap_user_explanation(spark: SparkSession, base_dir: str, chosen: DataFrame | None = None) -> DataFrame:
    """Attributions of the chosen users; by default every user at high churn risk
    (stored boosted score above 0.7)."""
    (attr,) = tables(spark, base_dir, "feature_attributions")
    if chosen is None:
        chosen = boosted_scores(spark, base_dir).where(F.col("churn_prob") > 0.7)
    return xp.shap_user_explanation(attr, chosen)


def scored_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles(spark, base_dir).join(boosted_scores(spark, base_dir), "user_id")


def top_risk_users(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return xp.top_risk_users(scored_users(spark, base_dir), segmented(spark, base_dir), k)


def user_risk_profile(spark: SparkSession, base_dir: str, chosen: DataFrame | None = None) -> DataFrame:
    """Risk profiles of the chosen users; by default the Persuadables, the audience
    of a targeted offer."""
    seg = segmented(spark, base_dir)
    if chosen is None:
        chosen = seg.where(F.col("segment") == "Persuadable").select("user_id")
    return xp.user_risk_profile(users(spark, base_dir), boosted_scores(spark, base_dir), seg, chosen)


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    from churnlens.operators.cohorts import score_distribution as sd
    return sd(scored_users(spark, base_dir))


def score_distribution_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    from churnlens.operators.cohorts import score_distribution_approx as sda
    return sda(scored_users(spark, base_dir))


# Strategy.

def persuadable_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.persuadable_profile(users(spark, base_dir), segmented(spark, base_dir))


def campaign_economics(spark: SparkSession, base_dir: str, cv_auc=None) -> DataFrame:
    (scen,) = tables(spark, base_dir, "offer_scenarios")
    roi = up.targeting_roi(segmented(spark, base_dir), scen)
    auc = cv_auc if cv_auc is not None else measured_cv_auc(spark, base_dir)
    return st.campaign_economics(roi, auc)


def activation_nudge_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.activation_nudge_audience(users(spark, base_dir))


def tier_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.tier_opportunity(users(spark, base_dir, materialized=False))


def strategy_recommendations(spark: SparkSession, base_dir: str, cv_auc=None,
                             scenario_id: int = DEFAULT_SCENARIO, out_dir: str | None = None) -> DataFrame:
    """The four ranked actions; the figures to watch after launch are written
    beside them."""
    from churnlens.session import checkpoint, scratch_path
    (scen,) = tables(spark, base_dir, "offer_scenarios")
    auc = cv_auc if cv_auc is not None else checkpoint(measured_cv_auc(spark, base_dir))
    u, seg = users(spark, base_dir), segmented(spark, base_dir)
    root = out_dir or scratch_path(spark, "strategy")
    roi = up.targeting_roi(seg, scen).where(F.col("scenario_id") == scenario_id)
    cost = st.campaign_economics(roi, auc).select("cost_per_retained")
    st.watch_list(up.segment_summary(seg), auc, cost, u).write.parquet(f"{root}/watch_list")
    recs = st.strategy_recommendations(u, seg, scen, auc, scenario_id)
    recs.write.parquet(f"{root}/recommendations")
    return spark.read.parquet(f"{root}/recommendations")


def decision_summary(spark: SparkSession, base_dir: str, cv_auc=None, top_feature=None,
                     scenario_id: int = DEFAULT_SCENARIO) -> DataFrame:
    (scen,) = tables(spark, base_dir, "offer_scenarios")
    auc = cv_auc if cv_auc is not None else measured_cv_auc(spark, base_dir)
    top = top_feature if top_feature is not None else measured_top_feature(spark, base_dir)
    return st.decision_summary(users(spark, base_dir), segmented(spark, base_dir), scen, auc, top,
                               scenario_id)


# Reference SQL (DuckDB dialect). ``seg`` holds the segmented uplift rows.
SEGMENTS_SQL = f"""
seg AS (SELECT user_id, p0, p1, {sql_round("p1 - p0", 4)} AS uplift,
          CASE WHEN p1 > 0.6 AND p0 <= 0.6 THEN 'Persuadable' WHEN p1 > 0.6 THEN 'Sure Thing'
               WHEN p0 > 0.6 THEN 'Sleeping Dog' ELSE 'Lost Cause' END AS segment
        FROM (SELECT DISTINCT ON (user_id) * FROM uplift_scores)
        WHERE p0 IS NOT NULL AND NOT isnan(p0) AND p1 IS NOT NULL AND NOT isnan(p1))"""

UPLIFT_SEGMENTS_SQL = "WITH " + SEGMENTS_SQL + " SELECT * FROM seg"

SEGMENT_SUMMARY_SQL = "WITH " + SEGMENTS_SQL + f"""
SELECT segment, count(*) AS n_users, {sql_round("100.0 * count(*) / (SELECT count(*) FROM seg)", 1)} AS pct_of_total,
       {sql_round("avg(uplift)", 4)} AS avg_uplift, {sql_round("avg(p0)", 4)} AS avg_p0,
       {sql_round("avg(p1)", 4)} AS avg_p1
FROM seg GROUP BY segment"""

TARGETING_ROI_SQL = "WITH " + SEGMENTS_SQL + f""",
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE segment = 'Persuadable') AS p FROM seg),
s AS (SELECT scenario_id, response_rate,
             CAST(floor(coalesce(budget, 30000.0) / offer_cost) AS BIGINT) AS n_offers FROM offer_scenarios),
r AS (SELECT s.*, CAST(floor(n_offers * (CAST(p AS DOUBLE) / greatest(n, 1))) AS BIGINT) AS random_reach,
             least(n_offers, p) AS targeted_reach FROM s, c)
SELECT scenario_id, n_offers, random_reach, targeted_reach,
       CAST(floor(random_reach * response_rate) AS BIGINT) AS random_retained,
       CAST(floor(targeted_reach * response_rate) AS BIGINT) AS targeted_retained,
       {sql_round("floor(targeted_reach * response_rate) / greatest(floor(random_reach * response_rate), 1)", 1)} AS gain
FROM r"""

EXPERIMENT_READOUT_SQL = "WITH " + SEGMENTS_SQL + """,
o AS (SELECT DISTINCT ON (user_id) user_id, treatment, retained FROM offer_outcomes WHERE retained IS NOT NULL),
j AS (SELECT o.*, seg.segment FROM o LEFT JOIN seg USING (user_id)),
g AS (SELECT segment, count(*) FILTER (WHERE treatment = 1) AS n_treated,
             count(*) FILTER (WHERE treatment = 0) AS n_control,
             avg(retained) FILTER (WHERE treatment = 1) AS retention_treated,
             avg(retained) FILTER (WHERE treatment = 0) AS retention_control FROM j GROUP BY segment
      UNION ALL
      SELECT 'All', count(*) FILTER (WHERE treatment = 1), count(*) FILTER (WHERE treatment = 0),
             avg(retained) FILTER (WHERE treatment = 1), avg(retained) FILTER (WHERE treatment = 0) FROM j)
SELECT *, retention_treated - retention_control AS observed_uplift FROM g"""


def _n_per_arm_sql(a: str, effect: str, alpha: float = 0.05, power: float = 0.80) -> str:
    k = repr(z_sum_sq(alpha, power))
    b = f"least(greatest({a} + {effect}, 0.001), 0.999)"
    return (f"CASE WHEN {b} = {a} THEN 999999 ELSE CAST(greatest(ceil({k} * ({a} * (1 - {a}) + {b} * (1 - {b}))"
            f" / (({b} - {a}) * ({b} - {a}))), 10) AS BIGINT) END")


COHORT_SAMPLE_SIZE_SQL = "WITH " + USER_TABLE_SQL + f""",
c AS (SELECT archetype AS cohort, count(*) AS n_users, 1 - avg(churned) AS baseline FROM labelled GROUP BY 1)
SELECT cohort, n_users, baseline, baseline + 0.05 AS target, {_n_per_arm_sql("baseline", "0.05")} AS n_per_arm FROM c"""

EXPERIMENT_PLAN_SQL = "WITH " + USER_TABLE_SQL + f""",
b AS (SELECT 1 - avg(churned) AS baseline FROM labelled),
n AS (SELECT baseline, {_n_per_arm_sql("baseline", "0.05")} AS n_per_arm FROM b)
SELECT baseline, baseline + 0.05 AS target, n_per_arm, 2 * n_per_arm AS total,
       CAST(ceil(2 * n_per_arm / 500.0) AS BIGINT) AS days, {sql_round("2 * n_per_arm / 500.0 / 7", 1)} AS weeks FROM n"""

POWER_CURVE_SQL = "WITH " + USER_TABLE_SQL + f""",
b AS (SELECT 1 - avg(churned) AS baseline FROM labelled),
e AS (SELECT round(k * 0.005, 6) AS effect, baseline FROM b, range(2, 32) t(k))
SELECT effect, baseline, {_n_per_arm_sql("baseline", "effect")} AS n_per_arm FROM e"""

SUBGROUP_PLAN_SQL = "WITH " + USER_TABLE_SQL + "," + SEGMENTS_SQL + f""",
j AS (SELECT l.churned, s.segment FROM labelled l JOIN seg s USING (user_id)),
g AS (SELECT segment, count(*) AS n_users, count(*) / (SELECT count(*) FROM j) AS share,
             1 - avg(churned) AS baseline FROM j GROUP BY segment),
p AS (SELECT *, {_n_per_arm_sql("baseline", "0.05", 0.05 / 3)} AS n_per_arm,
             CAST(greatest(1, floor(500 * share)) AS BIGINT) AS daily FROM g
      WHERE segment IN ('Persuadable', 'Sure Thing', 'Lost Cause') AND n_users >= 10)
SELECT segment, n_users, share, baseline, n_per_arm, daily, 2 * n_per_arm AS total,
       CAST(ceil(2 * n_per_arm / daily) AS BIGINT) AS days, {sql_round("2 * n_per_arm / daily / 7", 1)} AS weeks FROM p"""

SHAP_GLOBAL_IMPORTANCE_SQL = """
WITH o AS (SELECT * FROM (VALUES ('txn_d7', 1), ('value_d7', 2), ('txn_d14', 3), ('value_d14', 4),
             ('first_p2m_day', 5), ('cat_diversity', 6), ('p2m_ratio', 7), ('city_tier', 8),
             ('has_first_p2m_d14', 9), ('txn_d14_per_day', 10), ('value_d14_per_txn', 11),
             ('txn_acceleration', 12), ('log_value_d7', 13), ('log_value_d14', 14)) t(feature, pos)),
a AS (SELECT feature, count(*) AS n_users, avg(abs(shap_value)) AS mean_abs_shap FROM feature_attributions GROUP BY 1)
SELECT a.feature, n_users, mean_abs_shap,
       CAST(row_number() OVER (ORDER BY mean_abs_shap DESC, coalesce(pos, 99), a.feature) AS INTEGER) AS rank
FROM a LEFT JOIN o USING (feature)"""

SHAP_TOP_DRIVERS_SQL = """
WITH o AS (SELECT * FROM (VALUES ('txn_d7', 1), ('value_d7', 2), ('txn_d14', 3), ('value_d14', 4),
             ('first_p2m_day', 5), ('cat_diversity', 6), ('p2m_ratio', 7), ('city_tier', 8),
             ('has_first_p2m_d14', 9), ('txn_d14_per_day', 10), ('value_d14_per_txn', 11),
             ('txn_acceleration', 12), ('log_value_d7', 13), ('log_value_d14', 14)) t(feature, pos)),
r AS (SELECT f.user_id, f.feature, f.feature_value, f.shap_value,
             row_number() OVER (PARTITION BY f.user_id ORDER BY abs(f.shap_value) DESC, coalesce(pos, 99), f.feature) AS rank
      FROM feature_attributions f LEFT JOIN o USING (feature))
SELECT user_id, CAST(rank AS INTEGER) AS rank, feature, feature_value, shap_value FROM r WHERE rank <= 10"""

BOOSTED_SQL = """
b AS (SELECT DISTINCT ON (user_id) user_id, churn_prob FROM model_scores
      WHERE model = 'boosted' AND churn_prob IS NOT NULL AND NOT isnan(churn_prob) AND churn_prob >= 0 AND churn_prob <= 1)"""

TOP_RISK_USERS_SQL = "WITH " + USER_TABLE_SQL + "," + SEGMENTS_SQL + "," + BOOSTED_SQL + """,
t AS (SELECT u.user_id, b.churn_prob, u.archetype, u.city_tier FROM users u JOIN b USING (user_id)
      ORDER BY b.churn_prob DESC, u.user_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY churn_prob DESC, user_id) AS INTEGER) AS rank, t.user_id, churn_prob,
       archetype, city_tier, seg.segment FROM t LEFT JOIN seg USING (user_id)"""

SCORE_DISTRIBUTION_SQL = "WITH " + USER_TABLE_SQL + "," + BOOSTED_SQL + """
SELECT u.archetype, count(*) AS n_users, min(churn_prob) AS min_prob,
       quantile_cont(churn_prob, 0.25) AS q1, quantile_cont(churn_prob, 0.5) AS median,
       quantile_cont(churn_prob, 0.75) AS q3, max(churn_prob) AS max_prob, avg(churn_prob) AS mean_prob
FROM users u JOIN b USING (user_id) GROUP BY u.archetype"""

TIER_OPPORTUNITY_SQL = "WITH " + USER_TABLE_SQL + """,
t AS (SELECT city_tier, count(*) AS n, avg(churned) AS rate FROM labelled WHERE city_tier IN (1, 2, 3) GROUP BY 1),
w AS (SELECT * FROM t ORDER BY rate DESC, city_tier LIMIT 1),
b AS (SELECT * FROM t ORDER BY rate, city_tier LIMIT 1)
SELECT w.city_tier AS worst_tier, w.rate AS worst_churn_rate, b.city_tier AS best_tier, b.rate AS best_churn_rate,
       CAST(floor(0.10 * w.n) AS BIGINT) AS recoverable_users FROM w, b"""

ACTIVATION_NUDGE_AUDIENCE_SQL = "WITH " + USER_TABLE_SQL + """,
m AS (SELECT median(txn_d14) AS med FROM labelled WHERE churned = 0),
t AS (SELECT CAST(greatest(coalesce(floor(0.6 * med), 3), 3) AS BIGINT) AS threshold FROM m)
SELECT user_id, txn_d7, first_p2m_day, threshold FROM users, t WHERE txn_d7 < threshold AND first_p2m_day >= 7"""

PERSUADABLE_PROFILE_SQL = "WITH " + USER_TABLE_SQL + "," + SEGMENTS_SQL + f""",
p AS (SELECT u.* FROM users u JOIN seg USING (user_id) WHERE seg.segment = 'Persuadable'),
t AS (SELECT city_tier, count(*) AS n FROM p WHERE city_tier IS NOT NULL GROUP BY 1 ORDER BY n DESC, city_tier LIMIT 1)
SELECT (SELECT count(*) FROM p) AS n_users,
       coalesce((SELECT CAST(median(txn_d14) AS DOUBLE) FROM p), 0.0) AS median_txn_d14,
       coalesce((SELECT {sql_round("100.0 * avg(has_first_p2m_d14)", 1)} FROM p), 0.0) AS pct_early_p2m,
       (SELECT city_tier FROM t) AS top_tier,
       coalesce((SELECT {sql_round("100.0 * n / (SELECT count(*) FROM p)", 1)} FROM t), 0.0) AS top_tier_pct"""

FAIRNESS_ROWS_SQL = "WITH " + USER_TABLE_SQL + "," + BOOSTED_SQL + """,
ev AS (SELECT l.user_id, l.churned AS y, b.churn_prob, CASE WHEN b.churn_prob >= 0.5 THEN 1 ELSE 0 END AS pred,
              CAST(l.city_tier AS VARCHAR) AS city_tier, l.age_group, l.archetype
       FROM labelled l JOIN b USING (user_id)),
lng AS (SELECT 'city_tier' AS attribute, city_tier AS group_value, y, churn_prob, pred FROM ev
        UNION ALL SELECT 'age_group', age_group, y, churn_prob, pred FROM ev
        UNION ALL SELECT 'archetype', archetype, y, churn_prob, pred FROM ev),
h AS (SELECT attribute, group_value, churn_prob, sum(y) AS pos, sum(1 - y) AS neg FROM lng GROUP BY 1, 2, 3),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY attribute, group_value ORDER BY churn_prob
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM h),
auc AS (SELECT attribute, group_value,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) ELSE 0.5 END AS auc
        FROM r GROUP BY 1, 2),
gm AS (SELECT attribute, group_value, count(*) AS size, avg(y) AS actual_rate, avg(pred) AS predicted_rate,
              count(*) FILTER (WHERE y = 1 AND pred = 1) / greatest(count(*) FILTER (WHERE y = 1), 1) AS tpr,
              count(*) FILTER (WHERE y = 0 AND pred = 1) / greatest(count(*) FILTER (WHERE y = 0), 1) AS fpr,
              count(*) FILTER (WHERE y = 1 AND pred = 1) / greatest(count(*) FILTER (WHERE pred = 1), 1) AS precision,
              abs(avg(churn_prob) - avg(y)) AS calibration_error
       FROM lng GROUP BY 1, 2),
g AS (SELECT gm.*, auc.auc FROM gm JOIN auc ON gm.attribute = auc.attribute
        AND gm.group_value IS NOT DISTINCT FROM auc.group_value)
"""

FAIRNESS_GROUP_METRICS_SQL = FAIRNESS_ROWS_SQL + "SELECT attribute, group_value, size, " + ", ".join(
    f"{sql_round(c, 4)} AS {c}" for c in
    ["actual_rate", "predicted_rate", "tpr", "fpr", "precision", "calibration_error", "auc"]) + " FROM g"

FAIRNESS_DISPARITY_SQL = FAIRNESS_ROWS_SQL + """,
o AS (SELECT avg(pred) AS overall FROM ev),
d AS (SELECT attribute, count(*) AS n_groups,
             CASE WHEN (SELECT overall FROM o) = 0 THEN 1.0 ELSE min(predicted_rate) / (SELECT overall FROM o) END AS impact_ratio,
             CASE WHEN count(*) FILTER (WHERE size >= 10) >= 2
                  THEN max(tpr) FILTER (WHERE size >= 10) - min(tpr) FILTER (WHERE size >= 10) ELSE 0.0 END AS tpr_gap,
             CASE WHEN count(*) FILTER (WHERE size >= 10) >= 2
                  THEN max(fpr) FILTER (WHERE size >= 10) - min(fpr) FILTER (WHERE size >= 10) ELSE 0.0 END AS fpr_gap,
             coalesce(max(calibration_error) FILTER (WHERE size >= 10), 0.0) AS cal
      FROM g GROUP BY attribute)
SELECT attribute, n_groups, """ + ", ".join(f"{sql_round(c, 4)} AS {n}" for c, n in [
    ("impact_ratio", "impact_ratio"), ("tpr_gap", "tpr_gap"), ("fpr_gap", "fpr_gap"), ("cal", "max_calibration_error")]) + """,
       list_filter([CASE WHEN impact_ratio < 0.8 THEN 'impact_ratio' END, CASE WHEN tpr_gap > 0.1 THEN 'tpr_gap' END,
                    CASE WHEN cal > 0.1 THEN 'calibration' END], lambda x: x IS NOT NULL) AS flags
FROM d"""

COHORT_DETECTABLE_EFFECT_SQL = "WITH RECURSIVE " + USER_TABLE_SQL + f""",
c AS (SELECT archetype AS cohort, count(*) AS n_users, 1 - avg(churned) AS baseline,
             CAST(floor(count(*) / 2) AS BIGINT) AS s FROM labelled GROUP BY 1),
b(cohort, n_users, baseline, s, i, lo, hi) AS (
  SELECT cohort, n_users, baseline, s, 0, 0.001::DOUBLE, 0.5::DOUBLE FROM c
  UNION ALL
  SELECT cohort, n_users, baseline, s, i + 1,
         CASE WHEN {_n_per_arm_sql("baseline", "((lo + hi) / 2)")} <= s THEN lo ELSE (lo + hi) / 2 END,
         CASE WHEN {_n_per_arm_sql("baseline", "((lo + hi) / 2)")} <= s THEN (lo + hi) / 2 ELSE hi END
  FROM b WHERE i < 50)
SELECT cohort, n_users, baseline, s AS sample_per_arm, {sql_round("(lo + hi) / 2", 4)} AS detectable_effect
FROM b WHERE i = 50"""

SHAP_USER_EXPLANATION_SQL = """
WITH o AS (SELECT * FROM (VALUES ('txn_d7', 1), ('value_d7', 2), ('txn_d14', 3), ('value_d14', 4),
             ('first_p2m_day', 5), ('cat_diversity', 6), ('p2m_ratio', 7), ('city_tier', 8),
             ('has_first_p2m_d14', 9), ('txn_d14_per_day', 10), ('value_d14_per_txn', 11),
             ('txn_acceleration', 12), ('log_value_d7', 13), ('log_value_d14', 14)) t(feature, pos)),
""" + BOOSTED_SQL.strip() + """
SELECT f.user_id, f.feature, CAST(o.pos AS INTEGER) AS feature_pos, f.feature_value, f.shap_value, f.base_value
FROM feature_attributions f LEFT JOIN o USING (feature)
WHERE f.user_id IN (SELECT user_id FROM b WHERE churn_prob > 0.7)"""

USER_RISK_PROFILE_SQL = "WITH " + USER_TABLE_SQL + "," + SEGMENTS_SQL + "," + BOOSTED_SQL + """
SELECT u.user_id, b.churn_prob,
       CASE WHEN b.churn_prob IS NULL THEN NULL WHEN b.churn_prob > 0.7 THEN 'high'
            WHEN b.churn_prob > 0.4 THEN 'medium' ELSE 'low' END AS risk_band,
       s.segment, u.archetype, u.city_tier, u.txn_d7, u.txn_d14, u.value_d14, u.first_p2m_day, u.cat_diversity,
       u.p2m_ratio
FROM users u JOIN seg s USING (user_id) LEFT JOIN b USING (user_id) WHERE s.segment = 'Persuadable'"""

_STORED_AUC_SQL = """
lab AS (SELECT user_id, churned AS y FROM labelled),
ev AS (SELECT b.churn_prob, lab.y FROM b JOIN lab USING (user_id)),
h AS (SELECT churn_prob, sum(y) AS pos, sum(1 - y) AS neg FROM ev GROUP BY 1),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY churn_prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM h),
auc AS (SELECT round(sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)), 4) AS cv_auc FROM r)"""

CAMPAIGN_ECONOMICS_SQL = "WITH " + USER_TABLE_SQL + "," + BOOSTED_SQL + "," + _STORED_AUC_SQL + "," + \
    SEGMENTS_SQL + """,
cnt AS (SELECT count(*) FILTER (WHERE segment = 'Persuadable') AS p FROM seg),
sc AS (SELECT scenario_id, response_rate, offer_cost,
              CAST(floor(coalesce(budget, 30000.0) / offer_cost) AS BIGINT) AS n_offers FROM offer_scenarios),
tr AS (SELECT sc.*, least(n_offers, p) AS targeted_reach,
              CAST(floor(least(n_offers, p) * response_rate) AS BIGINT) AS targeted_retained FROM sc, cnt)
SELECT scenario_id, targeted_reach, targeted_retained, offer_cost * targeted_reach AS spend,
       CAST(floor(offer_cost * targeted_reach / greatest(targeted_retained, 1)) AS DOUBLE) AS cost_per_retained,
       CASE WHEN (SELECT cv_auc FROM auc) > 0.8 THEN 'High' ELSE 'Medium' END AS confidence
FROM tr"""

FAIRNESS_VERDICT_SQL = FAIRNESS_DISPARITY_SQL.replace("\nSELECT attribute, n_groups, ", ",\nfl AS (SELECT attribute, n_groups, ", 1) + """),
ov AS (SELECT count(*) AS n_users, avg(y) AS rate FROM ev),
oh AS (SELECT churn_prob, sum(y) AS pos, sum(1 - y) AS neg FROM ev GROUP BY 1),
orr AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY churn_prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM oh),
oa AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN round(sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)), 4) END AS auc FROM orr)
SELECT n_users, """ + sql_round("rate", 4) + """ AS churn_rate, auc,
       CAST((SELECT coalesce(sum(len(flags)), 0) FROM fl) AS INTEGER) AS n_flags,
       (SELECT coalesce(sum(len(flags)), 0) FROM fl) = 0 AS passed,
       ['city_tier', 'age_group', 'archetype'] AS attributes
FROM ov, oa"""
