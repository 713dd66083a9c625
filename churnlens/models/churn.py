"""Churn models: class-weighted boosted trees with patience-based early stopping,
a weighted L2 logistic baseline, stratified cross-validation and scoring.

Models are Spark ML pipelines whose first stages derive the features with SQL, so
a saved pipeline scores raw user-table rows exactly as training did. Boosted trees
are MLlib models grown by ``boosting``; fold fits run side by side from driver threads.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.constants import MODEL_FEATURES
from churnlens.models import boosting
from churnlens.models.boosting import patience_stop
from churnlens.operators.features import early_window_sql, filled_feature_sql
from churnlens.session import checkpoint

FILLED_PREFIX = "__f_"


@dataclass(frozen=True)
class BoostedConfig:
    """Boosted-tree settings. Depth 5 stands in for 31 leaves; features are sampled
    per node at 0.8; every row is used for every tree. The fitting rows are dealt into parts of
    about ``rows_per_part``, one per task. ``unchecked_trees`` is how many trees to fit where there
    are no validation rows to stop by; by default that is an error. ``first_chunk`` changes nothing any
    more: trees are added one by one until the fit stops."""
    max_trees: int = 500
    patience: int = 40
    step_size: float = 0.05
    max_depth: int = 5
    min_instances: int = 20
    feature_subset: str = "0.8"
    seed: int = 42
    first_chunk: int = 100
    rows_per_part: int = 500_000
    unchecked_trees: int | None = None


@dataclass(frozen=True)
class LogisticConfig:
    c: float = 1.0
    max_iter: int = 1000
    tol: float = 1e-12


def feature_stages(features: list[str] | None = None) -> list:
    """Stages that turn user-table rows into the ``features`` vector."""
    feats = list(features or MODEL_FEATURES)
    derive = ", ".join(f"{e} AS {k}" for k, e in early_window_sql().items()
                       if k in feats)
    stages = []
    if derive:
        stages.append(SQLTransformer(statement=f"SELECT *, {derive} FROM __THIS__"))
    fill = ", ".join(f"{e} AS {k}" for k, e in filled_feature_sql(feats, FILLED_PREFIX).items())
    stages.append(SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=[FILLED_PREFIX + f for f in feats], outputCol="features"))
    return stages


def featurize(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    out = df
    for stage in feature_stages(features):
        out = stage.transform(out)
    return out


def fitting_rows(df: DataFrame, cfg: BoostedConfig, label: str) -> DataFrame:
    """The columns a fit needs, written to the checkpoint folder, dealt and sorted by ``user_id``.

    Bins are laid out per part and sums are rounded, so the same rows must always lie in the same
    partitions for the same model to come out."""
    parts = max(1, math.ceil(df.count() / cfg.rows_per_part))
    return checkpoint(df.repartition(parts, "user_id").sortWithinPartitions("user_id", label)
                      .select(label, "weight", *[c for c in ("held",) if c in df.columns], "features"))


def balanced_weights(df: DataFrame, label: str = "churned", col: str = "weight") -> DataFrame:
    """Row weight n / (2 x size of the row's class) over the rows of ``df``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__class_n"))
    total = counts.agg(F.sum("__class_n").alias("__n"))
    w = counts.crossJoin(total).select(
        label, (F.col("__n") / (2.0 * F.col("__class_n"))).alias(col))
    return df.join(F.broadcast(w), label)


def _gbt(cfg: BoostedConfig, n_trees: int, label: str, weight: str | None,
         depth: int | None = None) -> GBTClassifier:
    g = GBTClassifier(labelCol=label, featuresCol="features", maxIter=n_trees, stepSize=cfg.step_size,
                      maxDepth=depth or cfg.max_depth, minInstancesPerNode=cfg.min_instances,
                      featureSubsetStrategy=cfg.feature_subset, subsamplingRate=1.0, seed=cfg.seed)
    if weight:
        g = g.setWeightCol(weight)
    return g


@dataclass
class BoostedFit:
    n_trees: int
    stopped_early: bool
    #: Empty if there were no validation rows to stop by.
    validation_loss: list[float]
    #: All trees that were grown.
    grown: boosting.Ensemble
    features: list[str] | None = None

    @cached_property
    def model(self) -> PipelineModel:
        return PipelineModel(stages=feature_stages(self.features) + [self.grown.model(SparkSession.active(), self.n_trees)])

    @cached_property
    def uncut(self) -> GBTClassificationModel | None:
        """The ensemble before it was cut to its best length, where there were validation rows to stop by."""
        return self.grown.model(SparkSession.active()) if self.validation_loss else None

    def scores(self, df: DataFrame, col: str = "churn_prob") -> DataFrame:
        """As ``churn_probability`` of the model, without making the model first."""
        rows = featurize(df, self.features).withColumn("features", vector_to_array("features"))
        return rows.select(*df.columns, self.grown.probability("features", self.n_trees).alias(col))


def weighted(rows: DataFrame, label: str, features: list[str] | None, balanced: bool) -> DataFrame:
    """Rows with their features and class-balanced or equal weights."""
    rows = featurize(rows, features)
    return balanced_weights(rows, label) if balanced else rows.withColumn("weight", F.lit(1.0))


def weighted_rows(rows: DataFrame, cfg: BoostedConfig, label: str, features: list[str] | None,
                  balanced: bool) -> DataFrame:
    """Fitting rows with their features and class-balanced or equal weights."""
    return fitting_rows(weighted(rows, label, features, balanced), cfg, label)


def grow_trees(train: DataFrame, validation: DataFrame | None, n_trees: int, cfg: BoostedConfig, label: str,
               features: list[str] | None, balanced: bool, depth: int | None) -> tuple[boosting.Ensemble, list[float]]:
    """At most ``n_trees`` boosted trees, and the mean validation loss after each."""
    columns = ["user_id", label, "weight", "features"]
    rows = weighted(train, label, features, balanced).select(*columns, F.lit(False).alias("held"))
    if validation is not None:
        rows = rows.unionByName(weighted(validation, label, features, balanced=False).select(*columns, F.lit(True).alias("held")))
    growth = boosting.Growth(n_trees, cfg.patience, cfg.step_size, depth or cfg.max_depth, cfg.min_instances, float(cfg.feature_subset), cfg.seed)
    dealt = fitting_rows(rows, cfg, label).withColumn("features", vector_to_array("features"))
    return boosting.fit(dealt, growth, _gbt(cfg, n_trees, label, "weight", depth))


def fit_boosted_churn(train: DataFrame, validation: DataFrame, cfg: BoostedConfig = BoostedConfig(),
                      label: str = "churned", features: list[str] | None = None,
                      balanced: bool = True, depth: int | None = None) -> BoostedFit:
    """Weighted boosted trees that stop after ``patience`` rounds without a lower
    (unweighted) validation log loss, capped at ``max_trees``.

    The model is then cut to its leading trees at the best length. Validation rows are never used for fitting."""
    if validation.isEmpty():
        if cfg.unchecked_trees is None:
            raise ValueError("no validation rows to stop boosting by; set unchecked_trees to fit that many trees")
        grown, _losses = grow_trees(train, None, cfg.unchecked_trees, cfg, label, features, balanced, depth)
        return BoostedFit(cfg.unchecked_trees, False, [], grown, features)
    grown, losses = grow_trees(train, validation, cfg.max_trees, cfg, label, features, balanced, depth)
    best, stopped = patience_stop(losses, cfg.patience)
    return BoostedFit(best, stopped, losses, grown, features)


def fit_boosted_fixed(train: DataFrame, n_trees: int, cfg: BoostedConfig = BoostedConfig(),
                      label: str = "churned", features: list[str] | None = None,
                      balanced: bool = True, depth: int | None = None) -> PipelineModel:
    """Boosted trees with a fixed number of rounds (no early stopping)."""
    grown, _losses = grow_trees(train, None, n_trees, cfg, label, features, balanced, depth)
    return PipelineModel(stages=feature_stages(features) + [grown.model(train.sparkSession)])


def churn_probability(model: PipelineModel, df: DataFrame, col: str = "churn_prob") -> DataFrame:
    """Add the positive-class probability and drop the model's working columns."""
    keep = df.columns
    out = model.transform(df)
    return out.select(*keep, vector_to_array("probability")[1].alias(col))


def score_churn(model: PipelineModel, users: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``churn_prob`` for every user and its label at ``prob > threshold``."""
    s = churn_probability(model, users.select("user_id", *[c for c in users.columns if c != "user_id"]))
    return s.select("user_id", "churn_prob", (F.col("churn_prob") > threshold).cast("int").alias("churn_label"))


def cross_validate(rows: DataFrame, folds: DataFrame, n_trees: int, cfg: BoostedConfig = BoostedConfig(),
                   k: int = 5, label: str = "churned", parallelism: int = 5) -> DataFrame:
    """Stratified k-fold cross-validation of the boosted model: for each fold, fit on
    the other folds (class weights from those rows) and compute the AUC on the fold.

    ``rows`` are user-table rows, ``folds`` maps ``user_id`` to ``fold``. Folds are
    fitted concurrently; the AUCs come back as a small table."""
    from churnlens.operators.evaluation import auc_table
    data = checkpoint(rows.join(folds.select("user_id", "fold"), "user_id"))

    def one(f: int) -> DataFrame:
        grown, _losses = grow_trees(data.where(F.col("fold") != f), None, n_trees, cfg, label, None, balanced=True, depth=None)
        held = BoostedFit(n_trees, False, [], grown).scores(data.where(F.col("fold") == f))
        ev = held.select(F.lit(f).alias("fold"), F.col(label).alias("y"), "churn_prob")
        # Materialise each fold's scores in the shared checkpoint folder, cutting the
        # lineage back to the fold's model.
        return checkpoint(ev)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one, range(k)))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    aucs = auc_table(scores, ["fold"], rounded=False)
    n_rows = scores.groupBy("fold").agg(F.count(F.lit(1)).alias("n_rows"))
    per = aucs.join(n_rows, "fold")
    stats = per.agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
    return (per.crossJoin(stats)
            .select(F.col("fold").cast("int"), "n_rows", F.round("auc", 4).alias("auc"), "mean_auc", "std_auc")
            .orderBy("fold"))


@dataclass
class LogisticFit:
    model: PipelineModel
    coefficients: DataFrame
    means: dict[str, float]
    stds: dict[str, float]


def standardize_stats(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row of means and population deviations of the fitting rows."""
    feats = list(features or MODEL_FEATURES)
    return df.agg(*[F.avg(f).alias(f"mean_{f}") for f in feats],
                  *[F.stddev_pop(f).alias(f"std_{f}") for f in feats])


def apply_standardize(df: DataFrame, stats: DataFrame, features: list[str] | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """(x - mean) / deviation per feature, 0 where the deviation is 0."""
    feats = list(features or MODEL_FEATURES)
    j = df.crossJoin(F.broadcast(stats))
    z = [F.when(F.col(f"std_{f}") > 0, (F.col(f) - F.col(f"mean_{f}")) / F.col(f"std_{f}"))
         .otherwise(F.lit(0.0)).alias(f) for f in feats]
    return j.select("user_id", *(keep or []), *z)


def _standardize_stage(means: dict[str, float], stds: dict[str, float], feats: list[str]) -> SQLTransformer:
    parts = []
    for f in feats:
        col = FILLED_PREFIX + f
        if stds[f] and stds[f] > 0:
            parts.append(f"({col} - ({means[f]!r})) / ({stds[f]!r}) AS __z_{f}")
        else:
            parts.append(f"0.0D AS __z_{f}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def fit_logistic_churn(train: DataFrame, cfg: LogisticConfig = LogisticConfig(), label: str = "churned",
                       features: list[str] | None = None) -> LogisticFit:
    """Class-weighted L2 logistic regression on z-scored features.

    Minimises 0.5 |beta|^2 + C sum w logloss: MLlib's objective divided by C sum(w),
    so regParam = 1 / (C sum w), without MLlib's own standardisation. The 28
    fitted means and deviations become constants of a SQL stage."""
    feats = list(features or MODEL_FEATURES)
    stages = feature_stages(feats)
    base = featurize(train, feats).drop("features")
    stats_row = standardize_stats(base.select(*[F.col(FILLED_PREFIX + f).alias(f) for f in feats]), feats).first()
    means = {f: float(stats_row[f"mean_{f}"]) for f in feats}
    stds = {f: float(stats_row[f"std_{f}"] or 0.0) for f in feats}
    zstage = _standardize_stage(means, stds, feats)
    assemble = VectorAssembler(inputCols=[f"__z_{f}" for f in feats], outputCol="features")
    data = assemble.transform(zstage.transform(base))
    # The solver reads the rows once per step: few large partitions serve it best, and cached ones would stay as many as a shuffle has.
    data = checkpoint(balanced_weights(data, label).select(label, "weight", "features")).persist()
    total_w = data.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(labelCol=label, featuresCol="features", weightCol="weight",
                            regParam=1.0 / (cfg.c * total_w), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=cfg.max_iter, tol=cfg.tol)
    model = lr.fit(data)
    data.unpersist()
    spark = train.sparkSession
    coef = [(f, float(v)) for f, v in zip(feats, model.coefficients.toArray())]
    coef.append(("(intercept)", float(model.intercept)))
    coefficients = spark.createDataFrame(coef, "feature string, coefficient double")
    pipeline = PipelineModel(stages=stages[:-1] + [zstage, assemble, model])
    return LogisticFit(pipeline, coefficients, means, stds)


def linear_importance(coefficients: DataFrame) -> DataFrame:
    """Each absolute coefficient as a percentage of their sum (intercept excluded)."""
    c = coefficients.where(F.col("feature") != "(intercept)")
    tot = c.agg(F.sum(F.abs("coefficient")).alias("__t"))
    return (c.crossJoin(tot).select(
        "feature", F.when(F.col("__t") > 0, 100.0 * F.abs("coefficient") / F.col("__t"))
        .otherwise(F.lit(0.0)).alias("importance_pct")))
