"""Ranking metrics of churn scores: AUC, ROC and precision-recall curves, average
precision, Brier score, the classification report, mid-ranks and the DeLong test.

All ranking metrics share one *score histogram*: positives and negatives per
(model, distinct score). Running totals over it come from
:func:`churnlens.functions.ordered.running_totals`, which cuts the score order into
buckets so that no task sees a whole model. Positives are never paired with
negatives; every metric is a sum over distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.expressions import norm_cdf, norm_quantile, round_half_up
from churnlens.functions.ordered import _join_on_keys, running_totals, tenth


def valid_prob(c: str = "churn_prob") -> F.Column:
    """A probability that is present, not NaN and within [0, 1]."""
    p = F.col(c)
    return p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1)


def clean_scores(model_scores: DataFrame, model: str | None = None) -> DataFrame:
    """Score rows with copies removed and invalid probabilities dropped.

    Copies share (model, user_id); one row is kept per pair."""
    s = model_scores
    if model is not None:
        s = s.where(F.col("model") == model)
    return (s.where(valid_prob()).select("model", "user_id", "churn_prob")
            .dropDuplicates(["model", "user_id"]))


def evaluation_rows(labels: DataFrame, model_scores: DataFrame) -> DataFrame:
    """(model, user_id, churn_prob, y) for labelled users with a valid score."""
    lab = labels.where(F.col("churned").isin(0, 1)).select("user_id", F.col("churned").alias("y"))
    return clean_scores(model_scores).join(lab, "user_id")


def score_histogram(rows: DataFrame, keys: list[str] | None = None,
                    score: str = "churn_prob", label: str = "y") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    keys = keys if keys is not None else ["model"]
    return rows.groupBy(*keys, score).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        F.sum(1 - F.col(label)).cast("long").alias("neg"))


def ranked_histogram(rows: DataFrame, keys: list[str] | None = None, *,
                     descending: bool = False, score: str = "churn_prob") -> DataFrame:
    """The score histogram with ``pos_before`` / ``neg_before``: totals over the
    scores strictly before each score in the chosen order."""
    keys = keys if keys is not None else ["model"]
    hist = score_histogram(rows, keys, score)
    return running_totals(hist, keys, score, ["pos", "neg"], descending=descending)


def class_totals(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys if keys is not None else ["model"]
    return rows.groupBy(*keys).agg(
        F.sum("y").cast("long").alias("n_pos"), F.sum(1 - F.col("y")).cast("long").alias("n_neg"))


def auc_table(rows: DataFrame, keys: list[str] | None = None, rounded: bool = True) -> DataFrame:
    """AUC per group: the share of (positive, negative) pairs ranked correctly, ties
    counting half. Null when a class is empty."""
    keys = keys if keys is not None else ["model"]
    ranked = ranked_histogram(rows, keys)
    agg = ranked.groupBy(*keys).agg(
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("__u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("__u") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*keys, "n_pos", "n_neg",
                      (round_half_up(auc, 4) if rounded else auc).alias("auc"))


def roc_curve(rows: DataFrame) -> DataFrame:
    """ROC points per model at each distinct score, descending, thinned of interior
    points whose step in equals their step out, prefixed by (0, 0)."""
    ranked = ranked_histogram(rows, ["model"], descending=True)
    tot = class_totals(rows)
    pts = _join_on_keys(ranked, tot, ["model"]).select(
        "model", F.col("churn_prob").alias("threshold"), "row_pos", "pos", "neg",
        F.when(F.col("n_neg") > 0, (F.col("neg_before") + F.col("neg")) / F.col("n_neg")).alias("fpr"),
        F.when(F.col("n_pos") > 0, (F.col("pos_before") + F.col("pos")) / F.col("n_pos")).alias("tpr"))
    last = pts.groupBy("model").agg(F.max("row_pos").alias("__last"))
    nxt = pts.select("model", (F.col("row_pos") - 1).alias("row_pos"),
                     F.col("pos").alias("__npos"), F.col("neg").alias("__nneg"))
    joined = _join_on_keys(pts.join(nxt, ["model", "row_pos"], "left"), last, ["model"])
    interior = (F.col("row_pos") > 0) & (F.col("row_pos") < F.col("__last"))
    same_step = (F.col("pos") == F.col("__npos")) & (F.col("neg") == F.col("__nneg"))
    kept = joined.where(~(interior & F.coalesce(same_step, F.lit(False))))
    kept = kept.select("model", "threshold", "fpr", "tpr", F.lit(1).alias("k"))
    numbered = running_totals(kept, ["model"], "threshold", ["k"], descending=True)
    origin = tot.select("model", F.lit(0).alias("point_idx"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    body = numbered.select("model", (F.col("row_pos") + 1).cast("int").alias("point_idx"),
                           "threshold", "fpr", "tpr")
    return origin.unionByName(body)


def pr_curve(rows: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score threshold (score >= t), plus the
    end point with precision 1 and recall 0."""
    ranked = ranked_histogram(rows, ["model"], descending=True)
    tot = class_totals(rows)
    tp = F.col("pos_before") + F.col("pos")
    pp = tp + F.col("neg_before") + F.col("neg")
    pts = _join_on_keys(ranked, tot, ["model"]).select(
        "model", F.col("churn_prob").alias("threshold"),
        (tp / pp).alias("precision"),
        F.when(F.col("n_pos") > 0, tp / F.col("n_pos")).alias("recall"))
    end = tot.select("model", F.lit(None).cast("double").alias("threshold"),
                     F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def average_precision(rows: DataFrame) -> DataFrame:
    """Sum over thresholds of the recall step times the precision at that threshold
    (not interpolated, not the trapezoid area); null when there are no positives."""
    ranked = ranked_histogram(rows, ["model"], descending=True)
    tp = F.col("pos_before") + F.col("pos")
    pp = tp + F.col("neg_before") + F.col("neg")
    agg = ranked.groupBy("model").agg(
        F.sum("pos").alias("__m"), F.sum(F.col("pos") * (tp / pp)).alias("__s"))
    ap = F.when(F.col("__m") > 0, F.col("__s") / F.col("__m"))
    return agg.select("model", round_half_up(ap, 4).alias("average_precision"))


def brier_score(rows: DataFrame) -> DataFrame:
    """Rows and mean squared error between probability and label, per model."""
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        round_half_up(F.avg(F.pow(F.col("churn_prob") - F.col("y"), 2)), 4).alias("brier"))


def calibration_curve(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Observed label rate against mean predicted probability per tenth of the rows of each group,
    ordered by score. Equal scores stay together, so tenths may differ in size or be missing."""
    keys = keys if keys is not None else ["model"]
    hist = rows.groupBy(*keys, "churn_prob").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"))
    totals = hist.groupBy(*keys).agg(F.sum("n").alias("total"))
    ranked = _join_on_keys(running_totals(hist, keys, "churn_prob", ["n"]), totals, keys)
    return ranked.groupBy(*keys, tenth("n_before", "total").alias("decile")).agg(
        F.sum("n").alias("n_users"), F.min("churn_prob").alias("min_prob"), F.max("churn_prob").alias("max_prob"),
        (F.sum(F.col("churn_prob") * F.col("n")) / F.sum("n")).alias("mean_prob"), (F.sum("pos") / F.sum("n")).alias("churn_rate"))


def classification_report(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support at ``prob > threshold``, accuracy,
    and macro and support-weighted means; 0/0 counts as 0."""
    pred = (F.col("churn_prob") > threshold).cast("int")
    c = rows.groupBy("model").agg(
        F.count_if((pred == 1) & (F.col("y") == 1)).alias("tp"),
        F.count_if((pred == 1) & (F.col("y") == 0)).alias("fp"),
        F.count_if((pred == 0) & (F.col("y") == 0)).alias("tn"),
        F.count_if((pred == 0) & (F.col("y") == 1)).alias("fn"))

    def div(a, b):
        return F.when(b != 0, a.cast("double") / b).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when((p + r) != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0, n = tp + fn, tn + fp, tp + fp + tn + fn
    metrics = c.select(
        "model", p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        n.alias("n"), div(tp + tn, n).alias("acc"))

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    P1, R1, F1, S1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    N = F.col("n")

    def wmean(a, b):
        return F.when(N != 0, (a * S0 + b * S1) / N).otherwise(F.lit(0.0))

    rows_ = F.array(
        row("0", P0, R0, F0, S0), row("1", P1, R1, F1, S1),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), N),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, N),
        row("weighted avg", wmean(P0, P1), wmean(R0, R1), wmean(F0, F1), N))
    return metrics.select("model", F.explode(rows_).alias("r")).select("model", "r.*")


def midranks(rows: DataFrame) -> DataFrame:
    """One-based mid-rank of each row's score within its model; ties share their mean."""
    ranked = ranked_histogram(rows, ["model"])
    mid = ranked.select(
        "model", "churn_prob",
        (F.col("pos_before") + F.col("neg_before")
         + (F.col("pos") + F.col("neg") + 1) / 2.0).alias("midrank"))
    return rows.join(mid, ["model", "churn_prob"]).select("model", "user_id", "churn_prob", "midrank")


def delong_placements(rows: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Per user with valid scores from both models: label and each model's placement.

    A positive's placement is the share of negatives it outranks (ties half); a
    negative's is one minus the share of positives that outrank it. These equal the
    mid-rank differences of the fast DeLong algorithm (Sun and Xu, 2014)."""
    pair = rows.where(F.col("model").isin(model_a, model_b))
    both = (pair.groupBy("user_id").agg(F.count_distinct("model").alias("__k"))
            .where(F.col("__k") == 2).select("user_id"))
    paired = pair.join(both, "user_id", "left_semi")
    ranked = ranked_histogram(paired, ["model"])
    tot = class_totals(paired)
    place = _join_on_keys(ranked, tot, ["model"]).select(
        "model", "churn_prob",
        F.when(F.col("n_neg") > 0, (F.col("neg_before") + F.col("neg") / 2.0) / F.col("n_neg"))
        .alias("v_pos"),
        F.when(F.col("n_pos") > 0, 1.0 - (F.col("pos_before") + F.col("pos") / 2.0) / F.col("n_pos"))
        .alias("v_neg"))
    per_row = paired.join(place, ["model", "churn_prob"]).select(
        "user_id", "model", "y",
        F.when(F.col("y") == 1, F.col("v_pos")).otherwise(F.col("v_neg")).alias("v"))
    return (per_row.groupBy("user_id")
            .agg(F.first("y").alias("y"),
                 F.max(F.when(F.col("model") == model_a, F.col("v"))).alias("v_a"),
                 F.max(F.when(F.col("model") == model_b, F.col("v"))).alias("v_b")))


def delong_covariance(rows: DataFrame, model_a: str = "boosted",
                      model_b: str = "logistic") -> DataFrame:
    """AUCs of two models on the same users and their DeLong covariance matrix, one
    row per ordered pair of models."""
    return _covariance_from_placements(delong_placements(rows, model_a, model_b), model_a, model_b)


def _covariance_from_placements(pl: DataFrame, model_a: str, model_b: str) -> DataFrame:
    by_class = pl.groupBy("y").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v_a").alias("m_a"), F.avg("v_b").alias("m_b"),
        F.var_samp("v_a").alias("s_aa"), F.var_samp("v_b").alias("s_bb"),
        F.covar_samp("v_a", "v_b").alias("s_ab"))
    one = by_class.agg(
        *[F.max(F.when(F.col("y") == y, F.col(c))).alias(f"{c}{y}")
          for y in (0, 1) for c in ("n", "m_a", "m_b", "s_aa", "s_bb", "s_ab")])
    # Positives' placements average to the AUC; covariances are summed over classes.
    cov = {}
    for k, name in (("aa", "s_aa"), ("bb", "s_bb"), ("ab", "s_ab")):
        cov[k] = F.col(f"{name}1") / F.col("n1") + F.col(f"{name}0") / F.col("n0")
    auc_a, auc_b = F.col("m_a1"), F.col("m_b1")
    cells = F.array(
        F.struct(F.lit(model_a).alias("model_k"), F.lit(model_a).alias("model_l"),
                 auc_a.alias("auc_k"), auc_a.alias("auc_l"), cov["aa"].alias("covariance")),
        F.struct(F.lit(model_a).alias("model_k"), F.lit(model_b).alias("model_l"),
                 auc_a.alias("auc_k"), auc_b.alias("auc_l"), cov["ab"].alias("covariance")),
        F.struct(F.lit(model_b).alias("model_k"), F.lit(model_a).alias("model_l"),
                 auc_b.alias("auc_k"), auc_a.alias("auc_l"), cov["ab"].alias("covariance")),
        F.struct(F.lit(model_b).alias("model_k"), F.lit(model_b).alias("model_l"),
                 auc_b.alias("auc_k"), auc_b.alias("auc_l"), cov["bb"].alias("covariance")))
    return one.select(F.explode(cells).alias("c")).select("c.*")


def delong_test(rows: DataFrame, model_a: str = "boosted", model_b: str = "logistic",
                alpha: float = 0.05) -> DataFrame:
    """Two-sided DeLong test of AUC(model_a) = AUC(model_b) on the same users."""
    pl = delong_placements(rows, model_a, model_b)
    cov = _covariance_from_placements(pl, model_a, model_b)
    wide = cov.agg(
        F.max(F.when(F.col("model_k") == model_a, F.col("auc_k"))).alias("auc1"),
        F.max(F.when(F.col("model_k") == model_b, F.col("auc_k"))).alias("auc2"),
        F.max(F.when((F.col("model_k") == model_a) & (F.col("model_l") == model_a),
                     F.col("covariance"))).alias("c11"),
        F.max(F.when((F.col("model_k") == model_b) & (F.col("model_l") == model_b),
                     F.col("covariance"))).alias("c22"),
        F.max(F.when((F.col("model_k") == model_a) & (F.col("model_l") == model_b),
                     F.col("covariance"))).alias("c12"))
    n_rows = pl.agg(F.count(F.lit(1)).alias("n_rows"))
    z_crit = norm_quantile(1 - alpha / 2)
    diff = F.col("auc1") - F.col("auc2")
    se = F.sqrt(F.greatest(F.col("c11") + F.col("c22") - 2 * F.col("c12"), F.lit(1e-10)))
    z = diff / se
    p = round_half_up(2 * (1 - norm_cdf(F.abs(z))), 6)
    out = wide.crossJoin(n_rows).select(
        round_half_up("auc1", 4).alias("auc1"), round_half_up("auc2", 4).alias("auc2"),
        round_half_up(diff, 4).alias("diff"), round_half_up(z, 4).alias("z"),
        p.alias("p_value"),
        round_half_up(diff - z_crit * se, 4).alias("ci_low"),
        round_half_up(diff + z_crit * se, 4).alias("ci_high"),
        (p < alpha).alias("significant"), "n_rows")
    return out
