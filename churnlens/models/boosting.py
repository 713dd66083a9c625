"""Boosted regression trees for 0/1 labels, grown from histograms of binned features.

Rows lie in parts that stay where they are. For each level of a tree every part sums up its rows per
node, feature and bin, and the splits are chosen from the total, whose size depends on the tree alone.
Rows that fill one part only need no exchange, so one task grows all their trees. The result is an MLlib
model: the loss, the leaf values and the meaning of all settings are those of ``GBTClassifier``.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir, scratch_path, ship_package

#: Points by which a part describes the distribution of a feature.
SUMMARY_POINTS = 1024
#: Trees after which the rows' scores are written down, so that tasks do not carry a long lineage.
TREES_PER_CHECKPOINT = 25


@dataclass(frozen=True)
class Growth:
    """How trees are grown; ``patience`` is only heeded where there are held-out rows."""
    max_trees: int
    patience: int
    step_size: float
    depth: int
    min_instances: int
    feature_share: float
    seed: int
    bins: int = 32


def patience_stop(losses: list[float], patience: int) -> tuple[int, bool]:
    """(best length, stopped): the boosting length with the lowest validation loss
    seen before ``patience`` rounds passed without improvement."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        if i - best >= patience:
            return best + 1, True
    return best + 1, False


class Tree:
    """Node i has the children 2i + 1 and 2i + 2; rows up to ``bin`` of ``feature`` go left. Leaves have feature -1."""

    def __init__(self, depth: int):
        size = 2 ** (depth + 1) - 1
        self.feature, self.bin, self.gain = np.full(size, -1), np.zeros(size, np.int64), np.full(size, -1.0)
        self.totals = np.zeros((size, 3))  # rows, their weight and their weighted targets

    @property
    def value(self) -> np.ndarray:
        return self.totals[:, 2] / np.where(self.totals[:, 1] > 0, self.totals[:, 1], 1)

    def split(self, level: int, sums: np.ndarray, growth: Growth, number: int) -> bool:
        """Split the nodes of ``level`` where that lowers the variance; False if none is."""
        nodes = np.arange(len(sums)) + len(sums) - 1
        left = sums.cumsum(axis=2)
        total = left[:, :1, -1:]
        left = left[:, :, :-1]
        right = total - left
        if level == 0:
            self.totals[0] = total[0, 0, 0]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (left[..., 2] ** 2 / left[..., 1] + right[..., 2] ** 2 / right[..., 1] - total[..., 2] ** 2 / total[..., 1]) / total[..., 1]
        dealt = np.random.default_rng((growth.seed % 2**32, number, level)).random(sums.shape[:2]).argsort(axis=1)
        allowed = dealt < np.ceil(growth.feature_share * sums.shape[1])
        able = (np.minimum(left[..., 0], right[..., 0]) >= growth.min_instances) & allowed[..., None]
        gain = np.where(able, gain, -1).reshape(len(sums), -1)
        best = gain.argmax(axis=1)
        which = np.flatnonzero(gain.max(axis=1) > 1e-12)
        feature, place = np.divmod(best[which], sums.shape[2] - 1)
        self.feature[nodes[which]], self.bin[nodes[which]], self.gain[nodes[which]] = feature, place, gain[which, best[which]]
        self.totals[2 * nodes[which] + 1] = left[which, feature, place]
        self.totals[2 * nodes[which] + 2] = right[which, feature, place]
        return len(which) > 0


@dataclass
class Part:
    """Rows of one task: first ``n_fit`` to fit on, then held-out ones. ``label`` is -1 or 1."""
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    n_fit: int
    n_bins: int
    score: np.ndarray = field(init=False)
    target: np.ndarray = field(init=False)
    node: np.ndarray = field(init=False)
    level: int = 0

    def __post_init__(self):
        self.score, self.target = np.zeros(len(self.label)), self.label[:self.n_fit].astype(float)
        self.node = np.zeros(len(self.label), np.int64)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"node": None, "level": 0}  # parts are stored between trees, with all rows at the root

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, node=np.zeros(len(state["label"]), np.int64))

    def descend(self, tree: Tree, level: int) -> None:
        """Move each row on to its node of ``level``, or to the leaf where it ends before."""
        rows = np.arange(len(self.node))
        for _ in range(self.level, level):
            feature = tree.feature[self.node]
            right = self.bins[feature, rows] > tree.bin[self.node]
            self.node = np.where(feature >= 0, 2 * self.node + 1 + right, self.node)
        self.level = level

    def sums(self, tree: Tree, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows, weights and weighted targets per node of ``level``, feature and bin; at the root
        also the summed loss and the number of the held-out rows."""
        self.descend(tree, level)
        first = 2 ** level - 1
        own = np.flatnonzero(self.node[:self.n_fit] >= first)
        whole = len(own) == self.n_fit
        node, weight, target = (self.node[own] - first) * self.n_bins, self.weight[own], self.target[own]
        weighted, size = weight * target, (first + 1) * self.n_bins
        out = np.empty((first + 1, len(self.bins), self.n_bins, 3))
        for feature, column in enumerate(self.bins):
            cell = node + (column[:self.n_fit] if whole else column[own])
            for k, values in enumerate((None, weight, weighted)):
                out[:, feature, :, k] = np.bincount(cell, values, size).reshape(first + 1, self.n_bins)
        held = slice(self.n_fit, None if level == 0 else self.n_fit)
        loss = 2 * np.logaddexp(0, -2 * self.label[held] * self.score[held])
        return out, np.array([loss.sum(), len(loss)])

    def add(self, tree: Tree, step: float) -> Part:
        """Add a grown tree to the scores; the next one is fitted to the loss's gradient."""
        self.descend(tree, int(np.log2(len(tree.feature) + 1)) - 1)
        self.score = self.score + step * tree.value[self.node]
        label = self.label[:self.n_fit]
        self.target = 4 * label / (1 + np.exp(2 * label * self.score[:self.n_fit]))
        self.node, self.level = np.zeros_like(self.node), 0
        return self


def both(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b, strict=True))


class SpreadParts:
    """Parts in several tasks, with the same methods as one part."""

    def __init__(self, parts: RDD):
        self.parts, self.before, self.trees = parts.persist(StorageLevel.MEMORY_AND_DISK), None, 0
        self.depth = 1 if parts.getNumPartitions() <= 64 else 2

    def sums(self, tree: Tree, level: int) -> tuple[np.ndarray, np.ndarray]:
        total = self.parts.map(lambda part: part.sums(tree, level)).treeReduce(both, self.depth)
        if self.before:  # the new scores are stored now
            self.before.unpersist()
            self.before = None
        return total

    def add(self, tree: Tree, step: float) -> SpreadParts:
        self.before, self.trees = self.parts, self.trees + 1
        self.parts = self.before.map(lambda part: part.add(tree, step)).persist(StorageLevel.MEMORY_AND_DISK)
        if self.trees % TREES_PER_CHECKPOINT == 0:
            self.parts.checkpoint()
        return self


def grow(rows: Part | SpreadParts, growth: Growth) -> tuple[list[Tree], list[float]]:
    """Trees, and the mean loss of the held-out rows after each; stops by patience or at ``max_trees``."""
    trees, losses = [], []
    while True:
        tree = Tree(growth.depth)
        for level in range(growth.depth):
            sums, (loss, held) = rows.sums(tree, level)
            if level == 0 and trees:
                if held:
                    losses.append(float(loss / held))
                if len(trees) == growth.max_trees or patience_stop(losses, growth.patience)[1]:
                    return trees, losses
            if not tree.split(level, sums, growth, len(trees)):
                break
        rows = rows.add(tree, growth.step_size if trees else 1.0)
        trees.append(tree)


def columns_of(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels, weights, held-out marks and a matrix with a row per feature; rows to fit on come first."""
    found = [(b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy(zero_copy_only=False), b.column(2).to_numpy(zero_copy_only=False),
              b.column(3).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1).T) for b in batches if b.num_rows]
    if not found:
        return np.zeros(0), np.zeros(0), np.zeros(0, bool), np.zeros((0, 0))
    label, weight, held, x = (np.concatenate(c, axis=-1) for c in zip(*found, strict=True))
    order = np.argsort(held, kind="stable")
    return label[order], weight[order], held[order], x[:, order]


def summary(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per feature values and how many rows lie at each or between it and the value before."""
    out = []
    for column in x:
        values, counts = np.unique(column, return_counts=True)
        if len(values) > SUMMARY_POINTS:
            upto = counts.cumsum()
            at = np.unique(np.searchsorted(upto, np.linspace(0, upto[-1], SUMMARY_POINTS + 1)[1:]))
            values, counts = values[at], np.diff(upto[at], prepend=0)
        out.append((values, counts))
    return out


def thresholds(summaries: list[list[tuple[np.ndarray, np.ndarray]]], bins: int) -> list[np.ndarray]:
    """Per feature the points between bins of about equal size, or between all values if these are few."""
    out = []
    for parts in zip(*[s for s in summaries if s], strict=True):
        values, place = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
        upto = np.bincount(place, np.concatenate([c for _, c in parts]), len(values)).cumsum()
        at = np.arange(len(values)) if len(values) <= bins else np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, bins) / bins))
        at = at[at < len(values) - 1]
        out.append((values[at] + values[at + 1]) / 2)
    return out


def binned(columns: tuple, cuts: list[np.ndarray], bins: int) -> Part:
    label, weight, held, x = columns
    places = [np.searchsorted(cut, column) for cut, column in zip(cuts, x, strict=True)] if len(label) else [[]] * len(cuts)
    return Part(np.array(places, np.uint8), np.where(label > 0, 1, -1).astype(np.int8), weight, int((~held).sum()), bins)


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _label, _weight, held, x = columns_of(batches)
    yield pa.RecordBatch.from_pydict({"made": [pickle.dumps(summary(x[:, :int((~held).sum())]))]})


def make_part(cuts: list[np.ndarray], bins: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"made": [pickle.dumps(binned(columns_of(batches), cuts, bins))]})

    return make


def grow_here(growth: Growth) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = columns_of(batches)
        cuts = thresholds([summary(columns[3][:, :int((~columns[2]).sum())])], growth.bins)
        yield pa.RecordBatch.from_pydict({"made": [pickle.dumps((cuts, *grow(binned(columns, cuts, growth.bins), growth)))]})

    return run


@dataclass
class Ensemble:
    """Grown trees in order, from which models of any length are made."""
    trees: list[Tree]
    cuts: list[np.ndarray]
    settings: GBTClassifier

    def model(self, spark: SparkSession, n_trees: int | None = None) -> GBTClassificationModel:
        """An MLlib model of the first ``n_trees`` trees: boosting never changes earlier trees."""
        return as_model(spark, self.trees[:n_trees], self.cuts, self.settings)

    def probability(self, features: str, n_trees: int | None = None) -> Column:
        """What the model of the first ``n_trees`` trees predicts from an array of features.

        Writing and loading a model takes seconds, which models that only score a few rows once can do without."""
        trees, cuts, step = self.trees[:n_trees], self.cuts, self.settings.getStepSize()

        def predict(given: pa.Array) -> pa.Array:
            n = len(given)
            x = given.flatten().to_numpy(zero_copy_only=False).reshape(n, len(cuts)).T
            rows = binned((np.zeros(n), np.ones(n), np.ones(n, bool), x), cuts, 0)
            for i, tree in enumerate(trees):
                rows.add(tree, step if i else 1.0)
            return pa.array(1 / (1 + np.exp(-2 * rows.score)))

        return F.arrow_udf(predict, "double")(features)


def fit(rows: DataFrame, growth: Growth, settings: GBTClassifier) -> tuple[Ensemble, list[float]]:
    """Fit to the rows not ``held``; also the mean loss of the held rows after each tree.

    ``rows`` has a 0/1 label, a weight, ``held`` and an array of features, in this order. Each of its
    partitions becomes a part, so they must fit a task's memory."""
    spark = rows.sparkSession
    ship_package(spark)
    if rows.where("not held").isEmpty():
        raise ValueError("no rows to fit on")
    if rows.rdd.getNumPartitions() == 1:
        cuts, trees, losses = pickle.loads(rows.mapInArrow(grow_here(growth), "made binary").first().made)
    else:
        ensure_checkpoint_dir(spark)
        cuts = thresholds([pickle.loads(r.made) for r in rows.mapInArrow(summarise, "made binary").collect()], growth.bins)
        spread = SpreadParts(rows.mapInArrow(make_part(cuts, growth.bins), "made binary").rdd.map(lambda row: pickle.loads(row.made)))
        trees, losses = grow(spread, growth)
        spread.parts.unpersist()
    return Ensemble(trees, cuts, settings), losses


NODE_COLUMNS = {"treeID": pa.int32(), "id": pa.int32(), "prediction": pa.float64(), "count": pa.int64(), "weight": pa.float64(), "total": pa.float64(),
                "gain": pa.float64(), "left": pa.int32(), "right": pa.int32(), "feature": pa.int32(), "cut": pa.float64()}


def node_rows(number: int, tree: Tree, cuts: list[np.ndarray]) -> Iterator[tuple]:
    """A row per node, numbered so that a node's left branch comes before its right one."""
    rows = []

    def visit(node: int) -> int:
        own, feature = len(rows), int(tree.feature[node])
        rows.append(None)
        left, right = (visit(2 * node + 1), visit(2 * node + 2)) if feature >= 0 else (-1, -1)
        count, weight, total = tree.totals[node].tolist()
        rows[own] = (number, own, float(tree.value[node]), round(count), weight, total, float(tree.gain[node]), left, right, feature,
                     float(cuts[feature][tree.bin[node]]) if feature >= 0 else None)
        return own

    visit(0)
    yield from rows


def as_model(spark: SparkSession, trees: list[Tree], cuts: list[np.ndarray], settings: GBTClassifier) -> GBTClassificationModel:
    """An MLlib model of the trees, made by way of its saved form."""
    path = scratch_path(spark, "grown-trees")
    given = {p.name: v for p, v in settings.extractParamMap().items() if settings.isSet(p)} | {"maxIter": len(trees), "impurity": "variance"}
    about = {"timestamp": 0, "sparkVersion": spark.version, "defaultParamMap": {}}
    model = about | {"class": "org.apache.spark.ml.classification.GBTClassificationModel", "uid": settings.uid, "paramMap": given,
                     "numFeatures": len(cuts), "numTrees": len(trees)}
    single = about | {"class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "paramMap": {"impurity": "variance"}}
    # Arrow tables, unlike lists of rows, need no Python workers.
    spark.createDataFrame(pa.table({"value": [json.dumps(model)]})).coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(pa.table({
        "_1": pa.array(range(len(trees)), pa.int32()), "_2": [json.dumps(single | {"uid": f"{settings.uid}_{i}"}) for i in range(len(trees))],
        "_3": [float(given["stepSize"]) if i else 1.0 for i in range(len(trees))]})).coalesce(1).write.parquet(f"{path}/treesMetadata")
    columns = zip(*[row for i, tree in enumerate(trees) for row in node_rows(i, tree, cuts)], strict=True)
    nodes = spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, NODE_COLUMNS.values(), strict=True)], names=list(NODE_COLUMNS)))
    leaf = F.col("feature") < 0
    # The squares of the targets are not kept: the impurity is left open, as MLlib's -1.
    nodes.select("treeID", F.struct(
        "id", "prediction", F.lit(-1.0).alias("impurity"), F.array("weight", "total", F.lit(0.0)).alias("impurityStats"),
        F.col("count").alias("rawCount"), "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"),
        F.struct(F.col("feature").alias("featureIndex"), F.when(leaf, F.array().cast("array<double>")).otherwise(F.array("cut")).alias("leftCategoriesOrThreshold"),
                 F.lit(-1).alias("numCategories")).alias("split")).alias("nodeData")).coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)
