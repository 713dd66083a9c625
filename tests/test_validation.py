"""Typing and rule counting of raw user files."""

from churnlens.operators import validation as va

COLUMNS = va.UPLOAD_COLUMNS


def _raw(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


# Made-up uploaded rows with typical defects (ids, casts, flags, domains).
GOOD = ["101", "Regular", "2", "25-34", "3", "100.5", "5", "200.25", "True", "4", "3", "0.5", "0", "9", "400.0"]
ROWS = [
    GOOD,
    GOOD,                                                     # exact repeat
    [" 102 ", "Regular ", "1", "18-24", "12.0", "1", "12.9", "2", "FALSE", "999", "2", "1.5", "1", "0", "0"],
    ["103", "Dormant", "4", "50+", "seven", "1", "2", "3", "0", "20", "1", "NaN", "yes", "0", "0"],
    ["n/a", None, "3", "35-49", "5", "1", "4", "2", "1", "3", "1", "0.2", "2", "1", "1"],
    ["101", "Regular", "2", "25-34", "3", "100.5", "6", "200.25", "1", "4", "3", "0.5", "0", "9", "400.0"],
]


def test_casts(spark):
    typed = {r["user_id"]: r for r in va.typed_uploads(_raw(spark, ROWS)).collect() if r["user_id"]}
    r = typed[102]
    assert (r["txn_d7"], r["txn_d14"], r["has_first_p2m_d14"], r["archetype"]) == (12, 12, 0, "Regular")
    assert typed[103]["txn_d7"] is None and typed[103]["__bad_txn_d7"]
    assert str(typed[103]["p2m_ratio"]) == "nan"
    assert typed[101]["has_first_p2m_d14"] == 1


def test_report_counts_every_rule(spark):
    rep = {(r["rule"], r["column"]): r["n_violations"] for r in va.user_validation_report(_raw(spark, ROWS)).collect()}
    assert rep[("cast", "user_id")] == 1
    assert rep[("cast", "txn_d7")] == 1
    assert rep[("cast", "churned")] == 1
    assert rep[("label_binary", "churned")] == 2
    assert rep[("ratio_range", "p2m_ratio")] == 2
    assert rep[("tier_domain", "city_tier")] == 1
    assert rep[("window_order", "txn_d14")] == 1
    assert rep[("duplicate_key", "user_id")] == 3
    assert rep[("null", "archetype")] == 1
    assert rep[("null", "p2m_ratio")] == 1


def test_report_order_follows_rules(spark):
    rules = [r["rule"] for r in va.user_validation_report(_raw(spark, ROWS)).collect()]
    order = [va.RULES.index(r) for r in rules]
    assert order == sorted(order)


def test_ingest_rejects_conflicts_and_keeps_repeats_once(spark):
    acc = va.user_upload_ingest(_raw(spark, ROWS)).collect()
    # 101 appears on two differing accepted rows, so it is rejected; 102..104 break rules.
    assert acc == []


def test_ingest_accepts_and_backfills(spark):
    rows = [GOOD[:13] + ["0", "0"], ["7"] + GOOD[1:13] + ["0", "0"], GOOD[:13] + ["0", "0"]]
    acc = {r["user_id"]: r for r in va.user_upload_ingest(_raw(spark, rows)).collect()}
    assert set(acc) == {101, 7}
    assert acc[101]["total_txn"] == 5 and acc[101]["total_value"] == 200.25


def test_missing_column_is_reported(spark):
    raw = _raw(spark, ROWS).drop("churned")
    rep = {(r["rule"], r["column"]) for r in va.user_validation_report(raw).collect()}
    assert ("missing_column", "churned") in rep


def test_quarantine_names_first_rule(spark):
    q = {(r["user_id"], r["rejected_by"]) for r in va.quarantine(_raw(spark, ROWS)).collect()}
    assert (103, "cast") in q and (None, "cast") in q and (102, "ratio_range") in q
    assert (101, "duplicate_key") in q
