"""Bucketed running totals and exact quantiles against brute force."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from churnlens.functions.ordered import exact_quantiles, running_totals, value_histogram


def _frame(spark):
    rng = np.random.default_rng(7)
    # One dominant group, a small one, a null group, heavy ties and a long tail.
    g = np.where(rng.random(5000) < 0.8, "big", "small").astype(object)
    g[:40] = None
    v = np.round(rng.lognormal(3, 2, 5000), 1)
    v[100:900] = 5.0
    return spark.createDataFrame(pd.DataFrame({"g": g, "v": v})), pd.DataFrame({"g": g, "v": v})


def test_running_totals_match_cumulative_sums(spark):
    df, pdf = _frame(spark)
    hist = value_histogram(df.repartition(7), ["g"], "v")
    out = running_totals(hist, ["g"], "v", ["n"], n_buckets=16).toPandas()
    for key, part in pdf.groupby(pdf["g"].fillna("<null>")):
        counts = part["v"].value_counts().sort_index()
        before = counts.cumsum() - counts
        got = out[out["g"].fillna("<null>") == key].set_index("v").sort_index()
        assert list(got.index) == list(counts.index)
        assert (got["n_before"].to_numpy() == before.to_numpy()).all()
        assert (got["row_pos"].to_numpy() == np.arange(len(counts))).all()


def test_running_totals_descending(spark):
    df, pdf = _frame(spark)
    hist = value_histogram(df, ["g"], "v")
    out = running_totals(hist, ["g"], "v", ["n"], descending=True, n_buckets=8).toPandas()
    part = pdf[pdf["g"] == "small"]["v"].value_counts().sort_index(ascending=False)
    got = out[out["g"] == "small"].set_index("v").loc[part.index]
    assert (got["n_before"].to_numpy() == (part.cumsum() - part).to_numpy()).all()


def test_exact_quantiles_match_numpy(spark):
    df, pdf = _frame(spark)
    qs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "top": 1.0, "bottom": 0.0}
    out = exact_quantiles(df.repartition(5), ["g"], "v", qs, n_buckets=32).toPandas()
    for key, part in pdf.groupby(pdf["g"].fillna("<null>")):
        row = out[out["g"].fillna("<null>") == key].iloc[0]
        for name, q in qs.items():
            assert np.isclose(row[name], np.quantile(part["v"].to_numpy(), q)), (key, name)


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(None if x is None else float(x),) for x in [3, 1, 2, 2, 10, None]], "v double")
    row = exact_quantiles(df, [], "v", {"m": 0.5}).first()
    assert row["m"] == 2.0


def test_results_do_not_depend_on_partitioning(spark):
    df, _ = _frame(spark)
    a = exact_quantiles(df.coalesce(1), ["g"], "v", {"m": 0.5}).orderBy(F.asc_nulls_first("g")).collect()
    b = exact_quantiles(df.repartition(13, "v"), ["g"], "v", {"m": 0.5}).orderBy(F.asc_nulls_first("g")).collect()
    assert a == b
