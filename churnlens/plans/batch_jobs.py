"""Whole jobs: the user table build, the cohort bundle, the segment export and the
end-to-end batch run. Each writes its outputs under a fresh folder of the shared
checkpoint location (or a folder the caller names) and never deletes anything."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import cohorts, payments as pay
from churnlens.operators import features as feat
from churnlens.operators import validation as va
from churnlens.operators.evaluation import clean_scores
from churnlens.operators.uplift import uplift_segments
from churnlens.plans.common import tables, users
from churnlens.session import scratch_path

log = logging.getLogger(__name__)

EXPORT_COLUMNS = [("user_id", "bigint"), ("archetype", "string"), ("city_tier", "int"), ("age_group", "string"),
                  ("txn_d14", "bigint"), ("has_first_p2m_d14", "int"), ("cat_diversity", "bigint"),
                  ("churn_prob", "double"), ("p0", "double"), ("p1", "double"), ("uplift", "double"),
                  ("segment", "string")]
# CSV options that keep text exactly as stored (no trimming). Nulls are empty cells, as a plain read expects.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "escapeQuotes": "true", "multiLine": "true", "encoding": "UTF-8"}


def _manifest(spark: SparkSession, rows: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, n_rows long, path string")


def write_table(df: DataFrame, path: str) -> tuple[int, str]:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path).count(), path


def user_table_build(spark: SparkSession, base_dir: str, out_dir: str | None = None, u: DataFrame | None = None) -> DataFrame:
    """Build the user table, or take it from ``u``, write it with its rule counts, and return it."""
    root = out_dir or scratch_path(spark, "user-table")
    u = (users(spark, base_dir) if u is None else u).select(*feat.USER_TABLE_COLUMNS)
    u.write.parquet(f"{root}/users")
    written = spark.read.parquet(f"{root}/users")
    va.user_table_checks(written).write.parquet(f"{root}/checks")
    return written


def cohort_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, u: DataFrame | None = None) -> DataFrame:
    """The cohort bundle: retention curves, day-14 gap and the category, city-tier
    and age-group breakdowns, from one snapshot of the user table (``u``, with each user's
    ``first_day``, if given). Returns a manifest of the written tables."""
    root = out_dir or scratch_path(spark, "cohort-report")
    u = users(spark, base_dir, with_first_day=True) if u is None else u
    (payments,) = tables(spark, base_dir, "payments")
    parts = {
        "retention_curve": cohorts.retention_curve(u),
        "day14_gap": cohorts.day14_gap(u),
        "category_breakdown": pay.category_breakdown(payments),
        "city_tier_breakdown": cohorts.city_tier_breakdown(u),
        "age_group_breakdown": cohorts.age_group_breakdown(u),
    }
    rows = [(name, *write_table(df, f"{root}/{name}")) for name, df in parts.items()]
    return _manifest(spark, rows)


def segmented_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users of the user table with a valid boosted score and a valid uplift row."""
    ms, us = tables(spark, base_dir, "model_scores", "uplift_scores")
    scores = clean_scores(ms, "boosted").select("user_id", "churn_prob")
    seg = uplift_segments(us)
    u = users(spark, base_dir)
    return (u.join(scores, "user_id").join(seg, "user_id")
            .select(*[F.col(c).cast(t).alias(c) for c, t in EXPORT_COLUMNS]))


def export_segments(df: DataFrame, out_root: str) -> tuple[str, DataFrame]:
    """Write a header CSV folder of the segmented users under a new folder of
    ``out_root`` (readers take the newest export) and read it back typed."""
    spark = df.sparkSession
    path = scratch_path(spark, "segments") if out_root is None else _fresh(out_root)
    df.select(*[c for c, _ in EXPORT_COLUMNS]).write.options(**CSV_OPTIONS).csv(path)
    schema = ", ".join(f"{c} {t}" for c, t in EXPORT_COLUMNS)
    # With a null text that no cell has, only bare empty cells are null and quoted ones stay empty strings.
    back = spark.read.options(**CSV_OPTIONS, nullValue="\\N").schema(schema).csv(path)
    return path, back


def _fresh(root: str) -> str:
    import time
    import uuid
    return f"{root.rstrip('/')}/export-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def segment_export(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the segmented users as header CSV and return the rows read back."""
    path, back = export_segments(segmented_users(spark, base_dir), out_root)
    log.info("segment export written to %s: %d rows", path, back.count())
    return back


def payment_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the log with its declared schema, fill a missing merchant flag, roll up
    to users with default profiles, and log counts and the defaults applied."""
    (payments,) = tables(spark, base_dir, "payments")
    if "is_p2m" not in payments.columns:
        log.warning("payment log has no is_p2m column; inferring it from category")
    out = feat.payment_log_users(pay.fill_merchant_flag(payments))
    log.warning("log-only users get defaults: churned 0, city_tier 1, age_group 'Unknown', "
                "archetype from the log or 'Unknown'")
    counts = ingest_report(spark, base_dir).first()
    log.info("payment log ingest: %d users, %d distinct payments", counts["n_users"], counts["n_payments"])
    return out


def ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of an ingest: users and distinct payments of the log."""
    (payments,) = tables(spark, base_dir, "payments")
    return payments.agg(F.count_distinct("user_id").alias("n_users"),
                        F.count_distinct("txn_id").alias("n_payments"))


def user_upload_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type and validate the raw user file; write the rule counts, the quarantined
    rows and the counts; return the accepted users."""
    (raw,) = tables(spark, base_dir, "user_uploads")
    root = out_dir or scratch_path(spark, "user-upload")
    accepted = va.user_upload_ingest(raw)
    accepted.write.parquet(f"{root}/accepted")
    accepted = spark.read.parquet(f"{root}/accepted")
    va.user_validation_report(raw).write.parquet(f"{root}/violations")
    va.quarantine(raw).write.parquet(f"{root}/quarantine")
    va.ingest_counts(raw, accepted).write.parquet(f"{root}/counts")
    return accepted


def retention_batch_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch job: user table, cohort bundle, churn training (split, CV,
    both models, evaluation, DeLong, importances, saved model, scores), per-arm
    uplift models, segments and targeting, and the segment export built from the
    fresh scores. Returns a manifest of everything written."""
    from churnlens.plans import model_jobs as mj
    root = out_dir or scratch_path(spark, "retention-run")
    rows = []
    snapshot = mj.ChurnFits.of_tables(spark, base_dir).users
    u = user_table_build(spark, base_dir, f"{root}/user_table", snapshot)
    rows.append(("user_table", u.count(), f"{root}/user_table/users"))
    rep = cohort_report(spark, base_dir, f"{root}/cohorts", snapshot)
    rows += [(r["table_name"], r["n_rows"], r["path"]) for r in rep.collect()]
    scored = mj.churn_model_training(spark, base_dir, f"{root}/churn")
    rows.append(("scored_users", scored.count(), f"{root}/churn/scored_users"))
    seg = mj.uplift_targeting_run(spark, base_dir, f"{root}/uplift")
    rows.append(("segmented_users", seg.count(), f"{root}/uplift/segmented_users"))
    fresh = (u.join(scored.select("user_id", "churn_prob"), "user_id")
             .join(seg, "user_id").select(*[F.col(c).cast(t).alias(c) for c, t in EXPORT_COLUMNS]))
    path, back = export_segments(fresh, f"{root}/export")
    rows.append(("segment_export", back.count(), path))
    return _manifest(spark, rows)
