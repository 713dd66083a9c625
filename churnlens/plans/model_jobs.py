"""Model jobs: split, fit, cross-validate, evaluate, explain, save and score the
churn models, and the per-arm uplift models.

Fitted models are kept per session and table folder, so the queries that need the
same fit (scores, importances, attributions, the saved copy) share one training run.
"""

from __future__ import annotations

import dataclasses
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.constants import BASE_NUMERIC_FEATURES, MODEL_FEATURES
from churnlens.models import churn as cm
from churnlens.models.backtest import refit_backtest
from churnlens.models.explain import shap_values as shap_long
from churnlens.models.trees import tree_importance as split_importance
from churnlens.models.trees import tree_nodes
from churnlens.operators import evaluation as ev
from churnlens.operators.features import horizon_user_features, labelled, model_feature_frame, with_empty_features
from churnlens.operators.sampling import assign_folds, stratified_split
from churnlens.operators.uplift import segment_of, segment_summary, targeting_roi_table
from churnlens.plans.common import labels, tables, users
from churnlens.session import checkpoint, scratch_path
from churnlens.functions.expressions import round_half_up, utc_date


#: Tables too small to hold validation rows out still get a model, of this many trees.
JOB_CONFIG = cm.BoostedConfig(unchecked_trees=100)


class ChurnFits:
    """The churn models of one user table. Each part is made when first asked for."""

    def __init__(self, users: DataFrame, cfg: cm.BoostedConfig = JOB_CONFIG):
        self.users, self.cfg, self._lock = users, cfg, threading.RLock()

    @classmethod
    def of_tables(cls, spark: SparkSession, base_dir: str) -> ChurnFits:
        return shared(spark, base_dir, "churn", lambda: cls(users(spark, base_dir, with_first_day=True)))

    def once(self, name: str, make: Callable[[], Any]) -> Any:
        with self._lock:
            if name not in self.__dict__:
                self.__dict__[name] = make()
            return self.__dict__[name]

    @property
    def split(self) -> DataFrame:
        """train, validation or test for each labelled user."""
        return self.once("_split", lambda: checkpoint(stratified_split(labelled(self.users))))

    def rows(self, *parts: str) -> DataFrame:
        """Labelled users of the named parts of the split."""
        chosen = self.split.where(F.col("split").isin(*parts)).select("user_id")
        return labelled(self.users).join(chosen, "user_id", "left_semi")

    @property
    def boosted(self) -> cm.BoostedFit:
        return self.once("_boosted", lambda: cm.fit_boosted_churn(self.rows("train"), self.rows("validation"), self.cfg))

    @property
    def logistic(self) -> cm.LogisticFit:
        """The logistic model of all labelled users."""
        return self.once("_logistic", lambda: cm.fit_logistic_churn(labelled(self.users)))

    @property
    def test_scores(self) -> DataFrame:
        """The test users' scores (model, user_id, y, churn_prob) from both models, neither of which has seen them."""
        def run():
            test = self.rows("test")
            models = {"boosted": self.boosted.model, "logistic": cm.fit_logistic_churn(self.rows("train", "validation")).model}
            return checkpoint(reduce(DataFrame.unionByName, [
                cm.churn_probability(model, test).select(F.lit(name).alias("model"), "user_id", F.col("churned").alias("y"), "churn_prob")
                for name, model in models.items()]))

        return self.once("_test_scores", run)

    def cross_validation(self, k: int = 5) -> DataFrame:
        """AUC per fold of the train and validation users, with the early-stopped model's number of rounds."""
        def run():
            fitting = self.rows("train", "validation")
            return checkpoint(cm.cross_validate(fitting, assign_folds(fitting, k), self.boosted.n_trees, self.cfg, k))

        return self.once(f"_folds_{k}", run)


_SHARED: dict[tuple, Any] = {}
_LOCK = threading.RLock()


def shared(spark: SparkSession, base_dir: str, name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept for the session until a file of the tables that models are fitted on changes."""
    # Without its content a binary file is a row of its listing, so the tables are not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{base_dir.rstrip('/')}/{t}.parquet" for t in ("accounts", "payments", "offer_outcomes")])
    state = files.agg(F.max("modificationTime"), F.count(F.lit(1)), F.sum("length")).first()
    key = (spark.sparkContext.applicationId, base_dir, name)
    with _LOCK:
        if key not in _SHARED or _SHARED[key][0] != state:
            _SHARED[key] = (state, make())
        return _SHARED[key][1]


def fit_boosted_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation log loss per boosting round of the early-stopped fit and whether
    the round is kept in the final model."""
    f = ChurnFits.of_tables(spark, base_dir).boosted
    rows = [(i + 1, float(v), i < f.n_trees, f.stopped_early) for i, v in enumerate(f.validation_loss)]
    return spark.createDataFrame(rows, "round int, validation_loss double, kept boolean, stopped_early boolean")


def score_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    f = ChurnFits.of_tables(spark, base_dir)
    return cm.score_churn(f.boosted.model, f.users)


def tree_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    f = ChurnFits.of_tables(spark, base_dir)
    return split_importance(tree_nodes(spark, f.boosted.model), MODEL_FEATURES)


def fit_logistic_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return ChurnFits.of_tables(spark, base_dir).logistic.coefficients


def linear_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return cm.linear_importance(ChurnFits.of_tables(spark, base_dir).logistic.coefficients)


def standardize_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features of the labelled users as z-scores. Their means and deviations are written to
    ``standardization`` under ``out_dir``, for ``apply_standardize`` on new rows."""
    x = model_feature_frame(labelled(users(spark, base_dir)))
    path = f"{out_dir or scratch_path(spark, 'standardize')}/standardization"
    cm.standardize_stats(x).write.parquet(path)
    return cm.apply_standardize(x, spark.read.parquet(path))


def cross_validate(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five-fold stratified cross-validation on the train and validation users."""
    return ChurnFits.of_tables(spark, base_dir).cross_validation(k)


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    f = ChurnFits.of_tables(spark, base_dir)
    return shap_long(f.boosted.model, f.users)


def save_model(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Save the fitted feature and model stages, reload them and compare scores:
    one row per user with both probabilities and whether they are identical."""
    f = ChurnFits.of_tables(spark, base_dir)
    target = path or scratch_path(spark, "churn-model")
    f.boosted.model.write().save(target)
    reloaded = PipelineModel.load(target)
    a = cm.churn_probability(f.boosted.model, f.users.select("user_id", *[c for c in f.users.columns if c != "user_id"]))
    b = cm.churn_probability(reloaded, f.users, "reloaded_prob").select("user_id", "reloaded_prob")
    return (a.select("user_id", "churn_prob").join(b, "user_id")
            .withColumn("identical", F.col("churn_prob") == F.col("reloaded_prob"))
            .withColumn("model_path", F.lit(target)))


def churn_model_training(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole churn training job. Splits labelled users, fits both models,
    cross-validates, evaluates on the test users, compares the models with DeLong,
    computes both importances, saves the model and writes the scored user table.
    Returns the scored user table (one row per user of the user table)."""
    f = ChurnFits.of_tables(spark, base_dir)
    root = out_dir or scratch_path(spark, "churn-training")
    scored = cm.churn_probability(f.boosted.model, f.users)
    table = (scored.join(f.split.select("user_id", "split"), "user_id", "left")
             .select("user_id", F.coalesce("split", F.lit("none")).alias("split"), "churned", "churn_prob",
                     (F.col("churn_prob") > 0.5).cast("int").alias("churn_label")))
    table.write.parquet(f"{root}/scored_users")
    table = spark.read.parquet(f"{root}/scored_users")
    rows = f.test_scores
    reports = {
        "cross_validation": cross_validate(spark, base_dir),
        "test_auc": ev.auc_table(rows),
        "test_average_precision": ev.average_precision(rows),
        "test_brier": ev.brier_score(rows),
        "test_classification_report": ev.classification_report(rows),
        "delong_test": ev.delong_test(rows),
        "tree_importance": tree_importance(spark, base_dir),
        "linear_importance": cm.linear_importance(f.logistic.coefficients),
    }
    for name, df in reports.items():
        df.write.parquet(f"{root}/{name}")
    changed = save_model(spark, base_dir, f"{root}/model").where(~F.col("identical")).count()
    if changed:
        raise RuntimeError(f"the reloaded model scores {changed} users differently")
    return table


# Uplift: one retention model per experiment arm.

UPLIFT_TREES = 200
UPLIFT_DEPTH = 4


def uplift_models(spark: SparkSession, base_dir: str, n_trees: int = UPLIFT_TREES, balanced: bool = False):
    """Fit the treated and control retention models on observed outcomes (retained
    0 or 1), eight numeric features with nulls as 0, each with at most ``n_trees``
    rounds and patience-based early stopping on a stratified validation part of its
    own arm. Both fits run concurrently."""
    u = ChurnFits.of_tables(spark, base_dir).users
    cfg = dataclasses.replace(JOB_CONFIG, max_trees=n_trees, first_chunk=min(100, n_trees), unchecked_trees=min(100, n_trees))

    def fit_arms():
        (outcomes,) = tables(spark, base_dir, "offer_outcomes")
        o = (outcomes.where(F.col("retained").isin(0, 1)).dropDuplicates(["user_id"])
             .select("user_id", "treatment", "retained"))
        rows = checkpoint(u.join(o, "user_id"))

        def fit(arm):
            arm_rows = rows.where(F.col("treatment") == arm)
            parts = stratified_split(arm_rows, test_share=0.0, validation_share=0.15, salt=f"uplift-{arm}",
                                     label="retained")
            arm_rows = checkpoint(arm_rows.join(parts.select("user_id", "split"), "user_id"))
            return cm.fit_boosted_churn(arm_rows.where(F.col("split") == "train"),
                                        arm_rows.where(F.col("split") == "validation"), cfg, label="retained",
                                        features=BASE_NUMERIC_FEATURES, balanced=balanced, depth=UPLIFT_DEPTH).model

        with ThreadPoolExecutor(max_workers=2) as pool:
            return rows, *pool.map(fit, [1, 0])

    return u, *shared(spark, base_dir, f"uplift-{n_trees}-{balanced}", fit_arms)


def uplift_targeting_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every user under both arms, segment them, summarise segments, price
    targeting per offer scenario and write the segmented user table."""
    u, _rows, m1, m0 = uplift_models(spark, base_dir)
    p1 = cm.churn_probability(m1, u, "p1").select("user_id", "p1")
    p0 = cm.churn_probability(m0, u, "p0").select("user_id", "p0")
    seg = (p0.join(p1, "user_id")
           .select("user_id", "p0", "p1", round_half_up(F.col("p1") - F.col("p0"), 4).alias("uplift"),
                   segment_of(F.col("p0"), F.col("p1")).alias("segment")))
    root = out_dir or scratch_path(spark, "uplift-run")
    seg.write.parquet(f"{root}/segmented_users")
    seg = spark.read.parquet(f"{root}/segmented_users")
    (scen,) = tables(spark, base_dir, "offer_scenarios")
    segment_summary(seg).write.parquet(f"{root}/segment_summary")
    targeting_roi_table(seg, scen).write.parquet(f"{root}/targeting_roi")
    return seg


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced row weights n / (2 x class size) of the labelled users."""
    return cm.balanced_weights(labelled(labels(spark, base_dir)))


def t_learner_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's retention probability under the offer (p1) and without it (p0)
    from the two per-arm models."""
    u, _rows, m1, m0 = uplift_models(spark, base_dir)
    p1 = cm.churn_probability(m1, u, "p1").select("user_id", "p1")
    p0 = cm.churn_probability(m0, u, "p0").select("user_id", "p0")
    return p0.join(p1, "user_id")


def monthly_refit_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each signup month, the AUC of a churn model refitted on all earlier signups and of one never refitted.

    Features are those known on day 14, so no model sees anything that came after its users' scoring day."""
    accounts, payments = tables(spark, base_dir, "accounts", "payments")
    u = labelled(accounts).withColumn("signup_month", F.trunc(utc_date("signup_ts"), "month")).join(
        horizon_user_features(payments), "user_id", "left")
    # Most of these fits are on few users and stop early.
    return refit_backtest(checkpoint(with_empty_features(u)), dataclasses.replace(JOB_CONFIG, first_chunk=50))
