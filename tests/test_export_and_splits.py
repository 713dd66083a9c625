"""CSV export round trip, reproducible splits, assignment and samples."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from churnlens.operators import sampling as sm
from churnlens.operators import uplift as up
from churnlens.plans.batch_jobs import EXPORT_COLUMNS, export_segments


def test_export_round_trip_keeps_text_exactly(spark):
    # Made-up rows whose text needs quoting, keeps spaces, or is empty rather than null.
    rows = [
        (1, " Regular", 1, "25–34", 3, 1, 2, 0.1234, 0.5, 0.7, 0.2, "Persuadable"),
        (2, 'say "hi", ok', None, "", 0, 0, 0, 0.0, 0.61, 0.6, -0.01, "Sleeping Dog"),
        (3, None, 3, "line\nbreak", 10, 1, 5, 1.0, 0.1, 0.1, 0.0, "Lost Cause"),
    ]
    schema = ", ".join(f"{c} {t}" for c, t in EXPORT_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    root = tempfile.mkdtemp(prefix="export-test-")
    path, back = export_segments(df, root)
    assert path.startswith(root) and os.path.isdir(path)
    assert back.columns == [c for c, _ in EXPORT_COLUMNS]
    assert sorted(back.collect()) == sorted(df.collect())


def _users(spark, n=2000):
    return spark.createDataFrame([(i * 7919 + 13, int(i % 3 == 0)) for i in range(n)], "user_id long, churned int")


def test_stratified_split_sizes_and_stability(spark):
    u = _users(spark)
    a = sm.stratified_split(u).toPandas()
    for label, part in a.groupby("churned"):
        c = len(part)
        n_test = (part["split"] == "test").sum()
        n_val = (part["split"] == "validation").sum()
        assert abs(n_test - c * 0.2) <= 1
        assert abs(n_val - (c - n_test) * 0.15) <= 1
    b = sm.stratified_split(u.repartition(11).orderBy(F.rand(3))).toPandas()
    merged = a.merge(b, on="user_id")
    assert (merged["split_x"] == merged["split_y"]).all()


def test_folds_are_balanced(spark):
    f = sm.assign_folds(_users(spark), 5).toPandas()
    for _label, part in f.groupby("churned"):
        sizes = part["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5


def test_assignment_share_and_stability(spark):
    u = _users(spark, 5000)
    t = up.assign_treatment(u).toPandas()
    share = t["treatment"].mean()
    assert abs(share - 0.4) <= 4 * math.sqrt(0.24 / len(t))
    more = up.assign_treatment(u.unionByName(spark.createDataFrame([(999999999, 0)], "user_id long, churned int")))
    m = more.toPandas().merge(t, on="user_id")
    assert (m["treatment_x"] == m["treatment_y"]).all()


def test_samples_are_nested(spark):
    u = _users(spark, 3000)
    s1 = {r["user_id"] for r in up.sample_users(u, 100).collect()}
    s2 = {r["user_id"] for r in up.sample_users(u.repartition(9), 250).collect()}
    assert len(s1) == 100 and len(s2) == 250 and s1 <= s2
    assert len(up.sample_users(u, 10_000).collect()) == 3000
