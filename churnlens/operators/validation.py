"""Typing and validation of a raw user file, and domain checks of stored scores.

Every rule is counted in one aggregation pass (a conditional count per rule and
column) instead of stopping at the first failure; strict mode raises on the
first rule that has violations, in the documented order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.evaluation import valid_prob
from churnlens.operators.uplift import segment_of

INT_COLUMNS = ["user_id", "city_tier", "txn_d7", "txn_d14", "has_first_p2m_d14", "first_p2m_day",
               "cat_diversity", "churned", "total_txn"]
FLOAT_COLUMNS = ["value_d7", "value_d14", "p2m_ratio", "total_value"]
TEXT_COLUMNS = ["archetype", "age_group"]
REQUIRED_COLUMNS = ["user_id", "archetype", "city_tier", "txn_d7", "value_d7", "txn_d14", "value_d14",
                    "has_first_p2m_d14", "first_p2m_day", "cat_diversity", "p2m_ratio", "churned"]
UPLOAD_COLUMNS = ["user_id", "archetype", "city_tier", "age_group", "txn_d7", "value_d7", "txn_d14",
                  "value_d14", "has_first_p2m_d14", "first_p2m_day", "cat_diversity", "p2m_ratio",
                  "churned", "total_txn", "total_value"]
RULES = ["missing_column", "cast", "label_binary", "ratio_range", "tier_domain", "window_order",
         "duplicate_key", "null"]
TYPES = {**{c: "bigint" for c in INT_COLUMNS}, **{c: "double" for c in FLOAT_COLUMNS},
         **{c: "string" for c in TEXT_COLUMNS}}
TYPES.update({"city_tier": "int", "has_first_p2m_d14": "int", "first_p2m_day": "int", "churned": "int"})


# Characters trimmed from both ends of a cell: ASCII white space.
WHITESPACE = " \t\n\r\f\u000b"


def trimmed(c: str) -> Column:
    """The cell without surrounding white space; an empty cell is null."""
    return F.nullif(F.btrim(F.col(c).cast("string"), F.lit(WHITESPACE)), F.lit(""))


# Cell texts read as booleans in integer columns, compared lower-cased.
BOOLEAN_TEXT = {"true": 1, "false": 0}


# Cells that count as decimal numbers; a bare cast would also take forms such as "12f" or "0x1p3".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def cast_integer(t: Column) -> Column:
    """An integer cell: integer text, a decimal truncated toward zero, or true/false
    in any case (1/0). Null when the text is none of these (NaN and infinities too)."""
    as_bool = F.lower(t).try_cast("boolean").try_cast("bigint")
    as_bool = F.when(F.lower(t).isin(*BOOLEAN_TEXT), as_bool)
    return F.coalesce(as_bool, t.try_cast("bigint"),
                      F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")).try_cast("bigint"))


def cast_float(t: Column) -> Column:
    """A decimal number; 'NaN' gives NaN."""
    return F.when(t.rlike(DECIMAL_TEXT) | (F.lower(t) == "nan"), t.try_cast("double"))


def typed_uploads(raw: DataFrame) -> DataFrame:
    """Trim and cast every present column by name; keep a ``__bad_<c>`` flag for
    non-null cells that failed their cast and the raw row as ``__raw``."""
    present = [c for c in UPLOAD_COLUMNS if c in raw.columns]
    cols, bad = [], []
    for c in present:
        t = trimmed(c)
        if c in INT_COLUMNS:
            v = cast_integer(t)
        elif c in FLOAT_COLUMNS:
            v = cast_float(t)
        else:
            v = t
        cols.append(v.cast(TYPES[c]).alias(c))
        bad.append((t.isNotNull() & v.isNull()).alias(f"__bad_{c}"))
    return raw.select(*cols, *bad)


def typed_snapshot(raw: DataFrame) -> DataFrame:
    """The typed upload written once to the shared checkpoint folder.

    Every rule reads the typed cells several times; without this cut Catalyst
    inlines the trimming and casting into each use, and the generated code grows
    with the number of rules times columns."""
    from churnlens.session import checkpoint
    return checkpoint(typed_uploads(raw))


def _is_missing(c: str) -> Column:
    col = F.col(c)
    if c in FLOAT_COLUMNS:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _rule_columns(present: list[str]) -> list[tuple[str, str, Column]]:
    """(rule, column, violation predicate) for every row-level rule."""
    out = []
    for c in present:
        if c not in TEXT_COLUMNS:
            out.append(("cast", c, F.col(f"__bad_{c}")))
    if "churned" in present:
        out.append(("label_binary", "churned", ~F.coalesce(F.col("churned").isin(0, 1), F.lit(False))))
    if "p2m_ratio" in present:
        r = F.col("p2m_ratio")
        out.append(("ratio_range", "p2m_ratio",
                    ~F.coalesce(~F.isnan(r) & (r >= 0) & (r <= 1), F.lit(False))))
    if "city_tier" in present:
        out.append(("tier_domain", "city_tier", ~F.coalesce(F.col("city_tier").isin(1, 2, 3), F.lit(False))))
    if "txn_d7" in present and "txn_d14" in present:
        out.append(("window_order", "txn_d14",
                    F.coalesce(F.col("txn_d14") < F.col("txn_d7"), F.lit(False))))
    return out


def user_validation_report(raw: DataFrame) -> DataFrame:
    """Violations of every user-table rule on the raw file, one row per (rule,
    column) with at least one violation, over all rows (repeats included)."""
    spark = raw.sparkSession
    typed = typed_snapshot(raw)
    present = [c for c in UPLOAD_COLUMNS if c in raw.columns]
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    checks = _rule_columns(present)
    dup_key = None
    if "user_id" in present:
        ids = typed.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        dup_key = ids.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                          .cast("long").alias("v")).select(
            F.lit("duplicate_key").alias("rule"), F.lit("user_id").alias("column"), F.col("v").alias("n_violations"))
    aggs = [F.count_if(pred).alias(f"{rule}|{c}") for rule, c, pred in checks]
    aggs += [F.count_if(_is_missing(c)).alias(f"null|{c}") for c in present]
    wide = typed.agg(*aggs)
    names = [f"{rule}|{c}" for rule, c, _ in checks] + [f"null|{c}" for c in present]
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n.split("|")[0]).alias("rule"), F.lit(n.split("|")[1]).alias("column"),
                 F.col(f"`{n}`").cast("long").alias("n_violations")) for n in names])).alias("r")).select("r.*")
    parts = [long]
    if dup_key is not None:
        parts.append(dup_key)
    if missing:
        parts.append(spark.createDataFrame([("missing_column", c, 1) for c in missing],
                                           "rule string, column string, n_violations bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = F.array_position(F.array(*[F.lit(r) for r in RULES]), F.col("rule"))
    return out.where(F.col("n_violations") > 0).orderBy(order, "column")


def _row_rejection(present: list[str]) -> Column:
    """The first rule a row breaks, in rule order, or null if it is accepted."""
    nulls = F.lit(False)
    for c in present:
        nulls = nulls | _is_missing(c)
    flags = [F.when(pred, F.lit(rule)) for rule, _c, pred in _rule_columns(present)]
    flags.append(F.when(nulls, F.lit("null")))
    return F.coalesce(*flags)


def quarantine(raw: DataFrame) -> DataFrame:
    """Every rejected row with the first rule it broke (duplicate keys included)."""
    typed = typed_snapshot(raw)
    present = [c for c in UPLOAD_COLUMNS if c in raw.columns]
    tagged = typed.withColumn("rejected_by", _row_rejection(present))
    accepted = tagged.where(F.col("rejected_by").isNull()).select(*present).distinct()
    conflicted = (accepted.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n"))
                  .where(F.col("__n") > 1).select("user_id"))
    dup = (tagged.where(F.col("rejected_by").isNull())
           .join(conflicted, "user_id", "left_semi").withColumn("rejected_by", F.lit("duplicate_key")))
    return tagged.where(F.col("rejected_by").isNotNull()).unionByName(dup).select(*present, "rejected_by")


def user_upload_ingest(raw: DataFrame) -> DataFrame:
    """Valid typed users of a raw user file.

    Rejects rows with any null, NaN or uncastable cell or a broken domain rule;
    identical typed rows count once; a user left on two differing accepted rows is
    rejected entirely; if every accepted ``total_txn`` is 0 the totals take the
    14-day values."""
    typed = typed_snapshot(raw)
    present = [c for c in UPLOAD_COLUMNS if c in raw.columns]
    ok = typed.where(_row_rejection(present).isNull()).select(*present).distinct()
    single = ok.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == 1)
    acc = ok.join(single.select("user_id"), "user_id", "left_semi")
    if "total_txn" in present and "total_value" in present:
        acc = backfill_totals(acc)
    return acc.select(*present)


def strict_validate(raw: DataFrame) -> None:
    """Raise ValueError on the first rule, in rule order, that any row breaks."""
    report = user_validation_report(raw).limit(1).collect()
    if report:
        r = report[0]
        raise ValueError(f"{r['rule']} violated on {r['column']}: {r['n_violations']} rows")


def ingest_counts(raw: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rows read, distinct users read and users accepted."""
    a = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    u = typed_snapshot(raw).agg(F.count_distinct("user_id").alias("users_read"))
    k = accepted.agg(F.count(F.lit(1)).alias("users_accepted"))
    return a.crossJoin(u).crossJoin(k)


def validate_scores(model_scores: DataFrame, uplift_scores: DataFrame) -> DataFrame:
    """Domain checks of stored churn probabilities and uplift arm probabilities."""
    ms = model_scores.dropDuplicates(["model", "user_id"])
    us = uplift_scores.dropDuplicates(["user_id"])

    def bad(c):
        v = F.col(c)
        return ~F.coalesce(~F.isnan(v) & (v >= 0) & (v <= 1), F.lit(False))

    m = ms.agg(F.count_if(~valid_prob()).alias("churn_prob_range"), F.count(F.lit(1)).alias("n"))
    seg_ok = segment_of(F.col("p0"), F.col("p1")).isin("Persuadable", "Sure Thing", "Lost Cause", "Sleeping Dog")
    u = us.agg(F.count_if(bad("p0")).alias("p0_range"), F.count_if(bad("p1")).alias("p1_range"),
               F.count_if(bad("p0") | bad("p1") | ~seg_ok).alias("segment_domain"),
               F.count(F.lit(1)).alias("n"))
    rows_m = m.select(F.lit("churn_prob_range").alias("rule"), F.lit("model_scores").alias("table_name"),
                      F.col("churn_prob_range").alias("n_violations"), F.col("n").alias("n_rows"))
    rows_u = u.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit("uplift_scores").alias("table_name"),
                 F.col(r).alias("n_violations"), F.col("n").alias("n_rows"))
        for r in ("p0_range", "p1_range", "segment_domain")])).alias("r")).select("r.*")
    return rows_m.unionByName(rows_u).select(
        "rule", "table_name", F.col("n_violations").cast("long"), F.col("n_rows").cast("long"))


def user_table_checks(users: DataFrame) -> DataFrame:
    """Rule counts on a typed user table: label, ratio, tier, 14-day order,
    duplicate keys and nulls, one row per (rule, column), zeros included."""
    r = F.col("p2m_ratio")
    checks = [
        ("label_binary", "churned", ~F.coalesce(F.col("churned").isin(0, 1), F.lit(False))),
        ("ratio_range", "p2m_ratio", ~F.coalesce(~F.isnan(r) & (r >= 0) & (r <= 1), F.lit(False))),
        ("tier_domain", "city_tier", ~F.coalesce(F.col("city_tier").isin(1, 2, 3), F.lit(False))),
        ("window_order", "txn_d14", F.coalesce(F.col("txn_d14") < F.col("txn_d7"), F.lit(False))),
    ]
    nulls = [("null", c, F.col(c).isNull() | (F.isnan(F.col(c)) if t in ("double", "float") else F.lit(False)))
             for c, t in users.dtypes]
    wide = users.agg(*[F.count_if(p).alias(f"{i}") for i, (_r, _c, p) in enumerate(checks + nulls)])
    names = checks + nulls
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column"), F.col(f"`{i}`").cast("long").alias("n_violations"))
        for i, (rule, c, _p) in enumerate(names)])).alias("r")).select("r.*")
    dups = (users.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_violations"))
            .select(F.lit("duplicate_key").alias("rule"), F.lit("user_id").alias("column"), "n_violations"))
    return long.unionByName(dups)


OPTIONAL_DEFAULTS = {"archetype": "Unknown", "age_group": "Unknown", "total_txn": "0", "total_value": "0"}


def fill_optional_columns(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add absent optional columns (cohorts 'Unknown', totals 0) with one warning
    each; nulls in present columns stay."""
    out, warnings = raw, []
    for c, v in OPTIONAL_DEFAULTS.items():
        if c not in raw.columns:
            out = out.withColumn(c, F.lit(v))
            warnings.append(f"{c} absent: filled with {v!r}")
    return out, warnings


def duplicate_users(typed: DataFrame) -> DataFrame:
    """User ids that occur on more than one row, with their row count."""
    return (typed.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def null_profile(typed: DataFrame) -> DataFrame:
    """Every column holding a null (or NaN in a float column), with its count."""
    cols = [c for c in typed.columns if not c.startswith("__")]
    wide = typed.agg(*[F.count_if(_is_missing(c) if c in UPLOAD_COLUMNS else F.col(c).isNull()).alias(c)
                       for c in cols])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("n_missing")) for c in cols])).alias("r"))
    return long.select("r.*").where(F.col("n_missing") > 0)


def backfill_totals(users: DataFrame) -> DataFrame:
    """If every ``total_txn`` is 0, take both totals from the 14-day values."""
    flag = users.agg(F.coalesce(F.bool_and(F.col("total_txn") == 0), F.lit(False)).alias("__all_zero"))
    return (users.crossJoin(F.broadcast(flag)).withColumns({
        "total_txn": F.when(F.col("__all_zero"), F.col("txn_d14")).otherwise(F.col("total_txn")),
        "total_value": F.when(F.col("__all_zero"), F.col("value_d14")).otherwise(F.col("total_value")),
    }).drop("__all_zero"))
