"""Header-CSV loaders for user files and payment logs.

A CSV is read with every column as text and cast by column name (an explicit CSV
schema would bind by position). An unreadable, empty or incomplete file gives an
invalid load result with errors instead of raising.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features as feat
from churnlens.operators import payments as pay
from churnlens.operators import validation as va
from churnlens.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

READ_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "multiLine": "true", "escape": "\"", "mode": "PERMISSIVE"}
REQUIRED_PAYMENT_COLUMNS = ["user_id", "day", "category", "value"]


@dataclass
class LoadResult:
    valid: bool
    users: DataFrame | None = None
    payments: DataFrame | None = None
    violations: DataFrame | None = None
    warnings: list[str] = field(default_factory=list)
    errors: list[str] = field(default_factory=list)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """All columns as text, or None when the file cannot be read."""
    try:
        return spark.read.options(**READ_OPTIONS).csv(path)
    except AnalysisException as exc:
        log.warning("cannot read %s: %s", path, exc)
        return None


def read_user_csv(spark: SparkSession, path: str, strict: bool = False) -> LoadResult:
    """Load a user file: required columns, optional-column defaults, typing, every
    validation rule counted, duplicates and conflicts rejected, totals backfilled."""
    raw = read_text_csv(spark, path)
    if raw is None or not raw.columns or raw.isEmpty():
        return LoadResult(False, errors=["file is unreadable or empty"])
    missing = [c for c in va.REQUIRED_COLUMNS if c not in raw.columns and c not in va.OPTIONAL_DEFAULTS]
    if missing:
        return LoadResult(False, errors=[f"missing required columns: {', '.join(sorted(missing))}"])
    filled, warnings = va.fill_optional_columns(raw)
    if strict:
        va.strict_validate(filled)
    users = va.user_upload_ingest(filled)
    report = va.user_validation_report(filled)
    return LoadResult(True, users=users, violations=report, warnings=warnings)


def read_payment_csv(spark: SparkSession, path: str) -> LoadResult:
    """Load a payment log: required columns, declared types by name, the merchant
    flag inferred when absent, and the users rolled up with default profiles."""
    raw = read_text_csv(spark, path)
    if raw is None or not raw.columns or raw.isEmpty():
        return LoadResult(False, errors=["file is unreadable or empty"])
    missing = [c for c in REQUIRED_PAYMENT_COLUMNS if c not in raw.columns]
    if missing:
        return LoadResult(False, errors=[f"missing required columns: {', '.join(sorted(missing))}"])
    types = dict(SCHEMAS["payments"])
    typed = raw.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in raw.columns])
    warnings = []
    if "is_p2m" not in typed.columns:
        warnings.append("is_p2m absent: inferred from category")
    typed = pay.fill_merchant_flag(typed)
    if "txn_id" not in typed.columns:
        warnings.append("no payment ids: every row counts as one payment")
        typed = typed.withColumn("txn_id", F.monotonically_increasing_id())
    if "received_at" not in typed.columns:
        typed = typed.withColumn("received_at", F.current_timestamp())
    for c in ("archetype", "txn_ts"):
        if c not in typed.columns:
            typed = typed.withColumn(c, F.lit(None).cast(types[c]))
    users = feat.payment_log_users(typed)
    warnings.append("log-only users get churned 0, city_tier 1 and 'Unknown' cohorts")
    for w in warnings:
        log.warning(w)
    return LoadResult(True, users=users, payments=typed, warnings=warnings)
