"""Evaluation jobs: ranking metrics of the stored churn scores against the labels
of the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import evaluation as ev
from churnlens.operators import shift
from churnlens.plans.common import USER_TABLE_SQL, labels, materialize, tables
from churnlens.session import checkpoint, scratch_path


def evaluation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """(model, user_id, churn_prob, y), written once: every metric branches from it."""
    (scores,) = tables(spark, base_dir, "model_scores")
    return materialize(ev.evaluation_rows(labels(spark, base_dir), scores))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.auc_table(evaluation_rows(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_curve(evaluation_rows(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.pr_curve(evaluation_rows(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.average_precision(evaluation_rows(spark, base_dir))


def brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.brier_score(evaluation_rows(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.classification_report(evaluation_rows(spark, base_dir))


def midrank(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.midranks(evaluation_rows(spark, base_dir))


def delong_covariance(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.delong_covariance(evaluation_rows(spark, base_dir))


def delong_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.delong_test(evaluation_rows(spark, base_dir))


def calibration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.calibration_curve(evaluation_rows(spark, base_dir))


def score_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Change of each user's boosted score between the two latest runs; a one-row summary is written beside it."""
    drift = checkpoint(shift.score_drift(*tables(spark, base_dir, "score_history")))
    shift.drift_summary(drift).write.parquet(f"{out_dir or scratch_path(spark, 'score-drift')}/summary")
    return drift


# Reference SQL (DuckDB dialect). ``ev`` holds the evaluation rows, ``h`` the
# per-score histogram with totals of lower scores.
EVALUATION_ROWS_SQL = "WITH " + USER_TABLE_SQL + """,
sc AS (SELECT DISTINCT ON (model, user_id) model, user_id, churn_prob FROM model_scores
       WHERE churn_prob IS NOT NULL AND NOT isnan(churn_prob) AND churn_prob >= 0 AND churn_prob <= 1),
ev AS (SELECT sc.model, sc.user_id, sc.churn_prob, u.churned AS y
       FROM sc JOIN users u ON sc.user_id = u.user_id WHERE u.churned IN (0, 1)),
h AS (SELECT model, churn_prob, sum(y) AS pos, sum(1 - y) AS neg FROM ev GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(pos) OVER w, 0) AS pb, coalesce(sum(neg) OVER w, 0) AS nb,
             coalesce(sum(pos) OVER wd, 0) AS pa, coalesce(sum(neg) OVER wd, 0) AS na
      FROM h WINDOW w AS (PARTITION BY model ORDER BY churn_prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    wd AS (PARTITION BY model ORDER BY churn_prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
t AS (SELECT model, sum(y) AS m, sum(1 - y) AS n FROM ev GROUP BY 1)
"""

ROC_AUC_SQL = EVALUATION_ROWS_SQL + """
SELECT r.model, t.m AS n_pos, t.n AS n_neg,
       CASE WHEN t.m > 0 AND t.n > 0 THEN round(sum(pos * (nb + neg / 2.0)) / (t.m * t.n), 4) END AS auc
FROM r JOIN t USING (model) GROUP BY r.model, t.m, t.n"""

BRIER_SCORE_SQL = EVALUATION_ROWS_SQL + """
SELECT model, count(*) AS n_rows, round(avg((churn_prob - y) ^ 2), 4) AS brier FROM ev GROUP BY 1"""

AVERAGE_PRECISION_SQL = EVALUATION_ROWS_SQL + """
SELECT r.model, CASE WHEN t.m > 0 THEN round(sum(pos * (pa + pos) / (pa + pos + na + neg)) / t.m, 4) END
       AS average_precision
FROM r JOIN t USING (model) GROUP BY r.model, t.m"""

PR_CURVE_SQL = EVALUATION_ROWS_SQL + """
SELECT r.model, churn_prob AS threshold, (pa + pos) / (pa + pos + na + neg) AS precision,
       CASE WHEN t.m > 0 THEN (pa + pos) / t.m END AS recall
FROM r JOIN t USING (model)
UNION ALL SELECT model, NULL, 1.0, 0.0 FROM t"""

MIDRANK_SQL = EVALUATION_ROWS_SQL + """
SELECT model, user_id, churn_prob,
       (rank() OVER (PARTITION BY model ORDER BY churn_prob)
        + count(*) OVER (PARTITION BY model, churn_prob) - 1
        + rank() OVER (PARTITION BY model ORDER BY churn_prob)) / 2.0 AS midrank
FROM ev"""

ROC_CURVE_SQL = EVALUATION_ROWS_SQL + """,
p AS (SELECT r.model, churn_prob, pos, neg, (na + neg) / t.n AS fpr, (pa + pos) / t.m AS tpr,
             row_number() OVER (PARTITION BY r.model ORDER BY churn_prob DESC) AS i,
             count(*) OVER (PARTITION BY r.model) AS k,
             lead(pos) OVER (PARTITION BY r.model ORDER BY churn_prob DESC) AS npos,
             lead(neg) OVER (PARTITION BY r.model ORDER BY churn_prob DESC) AS nneg
      FROM r JOIN t USING (model)),
kept AS (SELECT * FROM p WHERE i = 1 OR i = k OR NOT (pos = npos AND neg = nneg))
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY churn_prob DESC) AS INTEGER) AS point_idx,
       churn_prob AS threshold, fpr, tpr FROM kept
UNION ALL SELECT model, 0, NULL, 0.0, 0.0 FROM t"""

CLASSIFICATION_REPORT_SQL = EVALUATION_ROWS_SQL + """,
c AS (SELECT model,
        count(*) FILTER (WHERE churn_prob > 0.5 AND y = 1) AS tp,
        count(*) FILTER (WHERE churn_prob > 0.5 AND y = 0) AS fp,
        count(*) FILTER (WHERE churn_prob <= 0.5 AND y = 0) AS tn,
        count(*) FILTER (WHERE churn_prob <= 0.5 AND y = 1) AS fn FROM ev GROUP BY 1),
m AS (SELECT model, tn + fp AS s0, tp + fn AS s1, tp + fp + tn + fn AS n,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
        (tp + tn) / (tp + fp + tn + fn) AS acc FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
               CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM m)
SELECT model, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM f"""

DELONG_COVARIANCE_SQL = EVALUATION_ROWS_SQL + """,
both_ AS (SELECT user_id FROM ev WHERE model IN ('boosted', 'logistic') GROUP BY 1 HAVING count(DISTINCT model) = 2),
e2 AS (SELECT * FROM ev WHERE user_id IN (SELECT user_id FROM both_) AND model IN ('boosted', 'logistic')),
h2 AS (SELECT model, churn_prob, sum(y) AS pos, sum(1 - y) AS neg FROM e2 GROUP BY 1, 2),
r2 AS (SELECT *, coalesce(sum(pos) OVER w, 0) AS pb, coalesce(sum(neg) OVER w, 0) AS nb FROM h2
       WINDOW w AS (PARTITION BY model ORDER BY churn_prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
t2 AS (SELECT model, sum(y) AS m, sum(1 - y) AS n FROM e2 GROUP BY 1),
pl AS (SELECT e2.user_id, e2.model, e2.y,
              CASE WHEN e2.y = 1 THEN (nb + neg / 2.0) / t2.n ELSE 1 - (pb + pos / 2.0) / t2.m END AS v
       FROM e2 JOIN r2 USING (model, churn_prob) JOIN t2 USING (model)),
wide AS (SELECT user_id, any_value(y) AS y, max(v) FILTER (WHERE model = 'boosted') AS a,
                max(v) FILTER (WHERE model = 'logistic') AS b FROM pl GROUP BY 1),
c AS (SELECT y, count(*) AS n, avg(a) AS ma, avg(b) AS mb, var_samp(a) AS saa, var_samp(b) AS sbb,
             covar_samp(a, b) AS sab FROM wide GROUP BY y),
p AS (SELECT max(ma) FILTER (WHERE y = 1) AS auc_a, max(mb) FILTER (WHERE y = 1) AS auc_b,
             max(saa / n) FILTER (WHERE y = 1) + max(saa / n) FILTER (WHERE y = 0) AS caa,
             max(sbb / n) FILTER (WHERE y = 1) + max(sbb / n) FILTER (WHERE y = 0) AS cbb,
             max(sab / n) FILTER (WHERE y = 1) + max(sab / n) FILTER (WHERE y = 0) AS cab FROM c)
SELECT 'boosted' AS model_k, 'boosted' AS model_l, auc_a AS auc_k, auc_a AS auc_l, caa AS covariance FROM p
UNION ALL SELECT 'boosted', 'logistic', auc_a, auc_b, cab FROM p
UNION ALL SELECT 'logistic', 'boosted', auc_b, auc_a, cab FROM p
UNION ALL SELECT 'logistic', 'logistic', auc_b, auc_b, cbb FROM p"""

CALIBRATION_CURVE_SQL = EVALUATION_ROWS_SQL + """,
d AS (SELECT *, CAST((rank() OVER (PARTITION BY model ORDER BY churn_prob) - 1) * 10 // count(*) OVER (PARTITION BY model) + 1 AS INTEGER) AS decile FROM ev)
SELECT model, decile, count(*) AS n_users, min(churn_prob) AS min_prob, max(churn_prob) AS max_prob, avg(churn_prob) AS mean_prob, avg(y) AS churn_rate
FROM d GROUP BY 1, 2"""

SCORE_DRIFT_SQL = """
WITH own AS (SELECT * FROM score_history WHERE model = 'boosted'),
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS k FROM (SELECT DISTINCT run_date FROM own)),
s AS (SELECT user_id, any_value(churn_prob) FILTER (k = 2) AS prob_before, any_value(churn_prob) FILTER (k = 1) AS prob_after
      FROM own JOIN runs USING (run_date) WHERE k <= 2 AND churn_prob BETWEEN 0 AND 1 GROUP BY 1)
SELECT *, prob_after - prob_before AS change, (prob_after > 0.5) != (prob_before > 0.5) AS label_changed FROM s"""
