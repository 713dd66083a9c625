"""Compare a Spark result with a DuckDB result over the same parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["payments", "accounts", "user_uploads", "model_scores", "uplift_scores",
          "offer_outcomes", "score_history", "feature_attributions", "offer_scenarios"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) > 0:
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    import datetime
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    return v


def _key(row, keys):
    return tuple((0, "") if _norm(row[k]) is None else (1, str(_norm(row[k]))) for k in keys)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                rel: float = 1e-9, abs_tol: float = 1e-9, columns: list[str] | None = None):
    cols = columns or list(expected.columns)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual.to_dict("records"), key=lambda r: _key(r, keys))
    e = sorted(expected.to_dict("records"), key=lambda r: _key(r, keys))
    for ra, re_ in zip(a, e):
        for c in cols:
            va, ve = _norm(ra[c]), _norm(re_[c])
            if va is None or ve is None:
                assert va is None and ve is None, f"{c}: {va!r} != {ve!r} in {re_}"
            elif isinstance(ve, (int, float)) and not isinstance(ve, bool):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), \
                    f"{c}: {va!r} != {ve!r} in {re_}"
            else:
                assert str(va) == str(ve), f"{c}: {va!r} != {ve!r} in {re_}"
