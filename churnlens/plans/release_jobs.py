"""Jobs around the release of newly fitted models: test curves, length, audit, decisions and uploaded users."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.constants import MODEL_FEATURES
from churnlens.models import churn as cm
from churnlens.models.explain import shap_values
from churnlens.models.trees import tree_importance, tree_nodes
from churnlens.operators import cohorts, evaluation as ev, explain as xp, fairness as fa, strategy as st, uplift as up
from churnlens.operators.features import labelled
from churnlens.plans.batch_jobs import EXPORT_COLUMNS, export_segments, user_upload_ingest
from churnlens.plans.common import tables
from churnlens.plans.model_jobs import JOB_CONFIG, ChurnFits, uplift_targeting_run
from churnlens.session import checkpoint, scratch_path


def written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_test_metrics(rows: DataFrame, root: str) -> None:
    for name, metric in (("auc", ev.auc_table), ("average_precision", ev.average_precision), ("brier", ev.brier_score)):
        metric(rows).write.parquet(f"{root}/test_{name}")


def churn_test_curves(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion counts, recall, false positive rate and precision of both churn models at every score of a test user.

    The curves are written beside the test users' AUC, average precision and Brier score."""
    root = out_dir or scratch_path(spark, "test-curves")
    rows = ChurnFits.of_tables(spark, base_dir).test_scores
    true_pos, false_pos = F.col("pos_before") + F.col("pos"), F.col("neg_before") + F.col("neg")
    points = ev.ranked_histogram(rows, ["model"], descending=True).join(F.broadcast(ev.class_totals(rows)), "model").select(
        "model", F.col("churn_prob").alias("threshold"), "n_pos", "n_neg", true_pos.cast("long").alias("true_pos"), false_pos.cast("long").alias("false_pos"))
    write_test_metrics(rows, root)
    return written(points.withColumns({
        "recall": F.when(F.col("n_pos") > 0, F.col("true_pos") / F.col("n_pos")),
        "fpr": F.when(F.col("n_neg") > 0, F.col("false_pos") / F.col("n_neg")),
        "precision": F.col("true_pos") / (F.col("true_pos") + F.col("false_pos"))}), f"{root}/curves")


def running_scores(model, rows: DataFrame, n_trees: int) -> DataFrame:
    """For each row (with ``features`` and ``y``) its score after 1, 2, ... ``n_trees`` trees: y, n_trees, churn_prob (log-odds).

    Each row passes the ensemble once; the leaves that it reaches are then summed up tree by tree."""
    nodes = tree_nodes(rows.sparkSession, model).where("left < 0").toPandas().sort_values(["tree_id", "node_id"])  # bounded by the model
    values = np.zeros((n_trees, int(nodes.groupby("tree_id").size().max())))
    for tree, own in nodes[nodes.tree_id < n_trees].groupby("tree_id"):
        values[tree, :len(own)] = own.value * own.tree_weight

    def add_up(leaves: pa.Array) -> pa.Array:
        reached = leaves.flatten().to_numpy().reshape(len(leaves), -1)[:, :n_trees].astype(np.int64)
        sums = np.cumsum(values[np.arange(n_trees), reached], axis=1)
        return pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * n_trees, sums.ravel())

    leaves = model.copy().setLeafCol("leaves").transform(rows).select("y", vector_to_array("leaves").alias("leaves"))
    scores = leaves.select("y", F.posexplode(F.arrow_udf(add_up, "array<double>")("leaves")).alias("tree", "churn_prob"))
    return scores.select("y", (F.col("tree") + 1).alias("n_trees"), "churn_prob")


def boosting_length_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Losses and test AUC of the boosted churn model cut to each number of trees, up to where fitting stopped.

    One fit serves all lengths. Without validation users to stop by there is no curve."""
    f = ChurnFits.of_tables(spark, base_dir)
    fit, schema = f.boosted, "n_trees int, train_loss double, validation_loss double, chosen boolean"
    if fit.uncut is None:
        return spark.createDataFrame([], schema).select("n_trees", "train_loss", "validation_loss", F.lit(None).cast("double").alias("test_auc"), "chosen")
    length = min(len(fit.validation_loss), fit.n_trees + JOB_CONFIG.patience)
    train = fit.uncut.evaluateEachIteration(cm.weighted_rows(f.rows("train"), JOB_CONFIG, "churned", None, balanced=False))
    # The library's loss is twice the negative log-likelihood.
    losses = spark.createDataFrame([(k + 1, train[k] / 2, fit.validation_loss[k] / 2, k + 1 == fit.n_trees) for k in range(length)], schema)
    test = cm.featurize(f.rows("test")).select(F.col("churned").alias("y"), "features")
    aucs = ev.auc_table(checkpoint(running_scores(fit.uncut, test, length)), ["n_trees"], rounded=False)
    return losses.join(aucs.select("n_trees", F.col("auc").alias("test_auc")), "n_trees", "left").select(
        "n_trees", "train_loss", "validation_loss", "test_auc", "chosen")


def fresh_model_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group fairness of a newly fitted churn model on its own scores of all labelled users.

    Disparity flags, the verdict, every user's attributions and the global importances are written beside it."""
    root = out_dir or scratch_path(spark, "model-audit")
    f = ChurnFits.of_tables(spark, base_dir)
    rows = checkpoint(cm.churn_probability(f.boosted.model, labelled(f.users)).select(
        "user_id", F.col("churned").alias("y"), "city_tier", "age_group", "archetype", "churn_prob"))
    fa.fairness_disparity(rows).write.parquet(f"{root}/disparity")
    fa.fairness_verdict(rows).write.parquet(f"{root}/verdict")
    attributions = written(shap_values(f.boosted.model, f.users), f"{root}/attributions")
    xp.shap_global_importance(attributions).write.parquet(f"{root}/importance")
    return written(fa.fairness_group_metrics(rows), f"{root}/groups")


def retention_decision_run(spark: SparkSession, base_dir: str, scenario_id: int = 101, out_dir: str | None = None) -> DataFrame:
    """From tables to decisions: fit the churn and uplift models and rank the retention actions on their figures.

    The decision memo, the figures to watch and the segmented users are written beside the actions."""
    root = out_dir or scratch_path(spark, "retention-decisions")
    f = ChurnFits.of_tables(spark, base_dir)
    (scenarios,) = tables(spark, base_dir, "offer_scenarios")
    segments = uplift_targeting_run(spark, base_dir, f"{root}/uplift")
    auc = checkpoint(f.cross_validation().select(F.col("mean_auc").alias("cv_auc")).limit(1))
    importance = written(tree_importance(tree_nodes(spark, f.boosted.model), MODEL_FEATURES), f"{root}/importance")
    top = importance.where(F.col("rank") == 1).select(F.col("feature").alias("top_feature"), "split_pct")

    st.decision_summary(f.users, segments, scenarios, auc, top, scenario_id).write.parquet(f"{root}/memo")
    roi = up.targeting_roi(segments, scenarios).where(F.col("scenario_id") == scenario_id)
    cost = st.campaign_economics(roi, auc).select("cost_per_retained")
    st.watch_list(up.segment_summary(segments), auc, cost, f.users).write.parquet(f"{root}/watch_list")
    scored = cm.churn_probability(f.boosted.model, f.users).join(segments, "user_id")
    export_segments(scored.select(*[F.col(c).cast(t).alias(c) for c, t in EXPORT_COLUMNS]), f"{root}/export")

    actions = st.strategy_recommendations(f.users, segments, scenarios, auc, scenario_id).crossJoin(F.broadcast(top))
    nudge = F.col("rank") == 2
    evidence = F.when(nudge, F.map_concat("evidence", F.create_map(F.lit("top_feature_pct"), F.col("split_pct")))).otherwise(F.col("evidence"))
    return written(actions.select("rank", "action", "confidence", "effort", evidence.alias("evidence"),
                                  F.when(nudge, F.col("top_feature")).alias("top_feature")), f"{root}/actions")


def upload_analysis_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate an uploaded user file, fit a churn model on its accepted users and score them.

    Needs no payment log. Rejections, cohort tables, test metrics and importances are written beside the scores,
    which are null if the users to fit on have one class only."""
    root = out_dir or scratch_path(spark, "upload-analysis")
    accepted = user_upload_ingest(spark, base_dir, f"{root}/ingest")
    for name, table in (("day14_gap", cohorts.day14_gap), ("city_tiers", cohorts.city_tier_breakdown), ("age_groups", cohorts.age_group_breakdown)):
        table(accepted).write.parquet(f"{root}/{name}")
    f = ChurnFits(accepted)
    if f.rows("train").select("churned").distinct().count() == 2:
        scored = cm.churn_probability(f.boosted.model, accepted)
        tree_importance(tree_nodes(spark, f.boosted.model), MODEL_FEATURES).write.parquet(f"{root}/importance")
    else:
        scored = accepted.withColumn("churn_prob", F.lit(None).cast("double"))
    scored = written(scored.join(f.split.select("user_id", "split"), "user_id").select(
        "user_id", "split", "churned", "churn_prob", (F.col("churn_prob") > 0.5).cast("int").alias("churn_label")), f"{root}/scored_users")
    test = scored.where("split = 'test' and churn_prob is not null")
    write_test_metrics(test.select(F.lit("boosted").alias("model"), "user_id", F.col("churned").alias("y"), "churn_prob"), root)
    return scored
