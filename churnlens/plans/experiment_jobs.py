"""Jobs on the observed cashback experiment and the campaign that follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import campaign, trial
from churnlens.plans.batch_jobs import CSV_OPTIONS
from churnlens.plans.common import tables
from churnlens.plans.decision_jobs import SEGMENTS_SQL, segmented
from churnlens.session import checkpoint, scratch_path


def experiment_guardrails(spark: SparkSession, base_dir: str) -> DataFrame:
    return trial.experiment_guardrails(*tables(spark, base_dir, "offer_outcomes", "payments"))


def experiment_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    (outcomes,) = tables(spark, base_dir, "offer_outcomes")
    return trial.experiment_verdict(outcomes, segmented(spark, base_dir))


def sequential_experiment_test(spark: SparkSession, base_dir: str) -> DataFrame:
    (outcomes,) = tables(spark, base_dir, "offer_outcomes")
    return trial.sequential_test(outcomes)


def campaign_send_list(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The send list of every budget scenario, also written as header CSV, one folder per scenario, for the mailing tool."""
    (scenarios,) = tables(spark, base_dir, "offer_scenarios")
    chosen = checkpoint(campaign.campaign_send_list(segmented(spark, base_dir), scenarios))
    chosen.write.options(**CSV_OPTIONS).partitionBy("scenario_id").csv(f"{out_dir or scratch_path(spark, 'campaign')}/send_list")
    return chosen


def uplift_gain_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    (outcomes,) = tables(spark, base_dir, "offer_outcomes")
    return campaign.uplift_gain_curve(outcomes, segmented(spark, base_dir))


# Reference SQL (DuckDB dialect).
EXPERIMENT_GUARDRAILS_SQL = """
WITH arms AS (SELECT DISTINCT ON (user_id) user_id, treatment, assigned_at FROM offer_outcomes WHERE treatment IN (0, 1)),
pay AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at) AS k FROM payments) WHERE k = 1),
own AS (
  SELECT user_id, treatment, CAST((epoch_us(txn_ts) - epoch_us(assigned_at)) // 604800000000 AS INTEGER) AS week,
         avg(value) FILTER (WHERE NOT isnan(value)) AS avg_value, avg(is_p2m) AS p2m_ratio,
         CAST(count(DISTINCT category) AS DOUBLE) AS cat_diversity
  FROM pay JOIN arms USING (user_id) WHERE txn_ts >= assigned_at GROUP BY ALL),
long AS (UNPIVOT own ON avg_value, p2m_ratio, cat_diversity INTO NAME metric VALUE x),
stats AS (
  SELECT week, metric, count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
         avg(x) FILTER (treatment = 1) AS mean_treated, avg(x) FILTER (treatment = 0) AS mean_control,
         sqrt(var_samp(x) FILTER (treatment = 1) / nullif(count(*) FILTER (treatment = 1), 0)
              + var_samp(x) FILTER (treatment = 0) / nullif(count(*) FILTER (treatment = 0), 0)) AS sigma
  FROM long GROUP BY ALL)
SELECT *, CASE WHEN sigma >= 1e-9 THEN (mean_treated - mean_control) / sigma END AS z, coalesce(z < -2, false) AS breach FROM stats"""

_ARMS_SQL = """arms AS (SELECT DISTINCT ON (user_id) user_id, treatment, retained FROM offer_outcomes
  WHERE treatment IN (0, 1) AND retained IN (0, 1))"""

CAMPAIGN_SEND_LIST_SQL = "WITH " + SEGMENTS_SQL + """,
ranked AS (SELECT user_id, uplift, row_number() OVER (ORDER BY uplift DESC, user_id) AS send_rank FROM seg WHERE segment = 'Persuadable')
SELECT scenario_id, send_rank, user_id, uplift, send_rank * offer_cost AS total_cost
FROM ranked JOIN offer_scenarios ON send_rank <= floor(coalesce(budget, 30000) / offer_cost)"""

UPLIFT_GAIN_CURVE_SQL = "WITH " + SEGMENTS_SQL + ", " + _ARMS_SQL + """,
scored AS (SELECT *, (rank() OVER (ORDER BY uplift DESC) - 1) * 10 // count(*) OVER () + 1 AS decile, count(*) OVER () AS total
           FROM arms JOIN seg USING (user_id)),
deciles AS (SELECT CAST(decile AS INTEGER) AS decile, count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
                   avg(uplift) AS mean_uplift, avg(retained) FILTER (treatment = 1) - avg(retained) FILTER (treatment = 0) AS observed_uplift
            FROM scored GROUP BY 1),
sums AS (SELECT d.decile, count(*) / any_value(total) AS reach,
                avg(retained) FILTER (treatment = 1) - avg(retained) FILTER (treatment = 0) AS lift
         FROM deciles d JOIN scored s ON s.decile <= d.decile GROUP BY 1)
SELECT deciles.*, reach, reach * lift AS gain,
       reach * (SELECT avg(retained) FILTER (treatment = 1) - avg(retained) FILTER (treatment = 0) FROM scored) AS random_gain
FROM deciles JOIN sums USING (decile)"""
