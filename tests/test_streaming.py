"""Streams and daily merges equal the batch rollup, across restarts and late copies."""

import os
import tempfile

from pyspark.sql import functions as F

from churnlens.operators.features import user_features
from churnlens.operators.payments import payment_log_dedup
from churnlens.sources.tables import load
from churnlens.streaming import payments as sp
from churnlens.streaming.upsert import (
    UserFeatureStore, merge_received_day, merge_received_until, received_batches,
)
from tests.conftest import data_root


def _clean(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _sorted(df, keys):
    rows = [tuple(_clean(v) for v in r) for r in df.select(*sorted(df.columns)).collect()]
    cols = sorted(df.columns)
    idx = [cols.index(k) for k in keys]
    return sorted(rows, key=lambda r: tuple((r[i] is None, r[i]) for i in idx))


def _split_log(spark, payments, root, parts=4):
    """Write the log as arrival-ordered files: contiguous ranges of received_at."""
    secs = payments.select(F.unix_micros("received_at").alias("t"))
    cuts = secs.approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.unix_micros("received_at") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.unix_micros("received_at") <= bounds[i + 1])
        p = os.path.join(root, f"part-{i}")
        payments.where(cond).orderBy("received_at").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_daily_merges_are_idempotent(spark):
    payments = load(spark, os.path.join(data_root(), "sf0.001"), "payments")
    store = UserFeatureStore(spark, tempfile.mkdtemp(prefix="upsert-test-"))
    days = received_batches(payments)
    cut = days[len(days) // 2]
    merge_received_until(store, payments, days[len(days) // 2 - 3])
    for d in days[len(days) // 2 - 2: len(days) // 2 + 1]:
        merge_received_day(store, payments, d)
    upto = payments.where(F.to_date("received_at") <= F.lit(cut))
    assert _sorted(store.current(), ["user_id"]) == _sorted(user_features(upto), ["user_id"])
    assert merge_received_day(store, payments, cut) is False
    assert _sorted(store.current(), ["user_id"]) == _sorted(user_features(upto), ["user_id"])


def test_distinct_payers_need_no_payment_ids_in_their_state(spark, tmp_path, capsys):
    (tmp_path / "payments").mkdir()
    for once in (True, False):
        sp.clean_payment_stream(spark, str(tmp_path), once).explain(True)
        assert ("Deduplicate" in capsys.readouterr().out) == once
