"""Reusable column expressions. All of them stay inside Spark's code generation."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal, then rounded half up and returned as double.
MONEY = "decimal(38,6)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value, or null when it is null or NaN."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def money(c: str | Column) -> Column:
    """A double amount as an exact decimal; null and NaN become null."""
    return finite(c).cast(MONEY)


def exact_mean(c: str | Column) -> Column:
    """Mean of a column of short decimals (amounts, ratios, probabilities) computed
    as a decimal, so that a mean exactly halfway rounds up as written."""
    return F.avg(finite(c).cast("decimal(38,10)"))


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half up at ``scale`` decimals and return a double.

    Spark rounds decimals half up; doubles are first taken at their shortest
    decimal representation, so 1.005 rounds to 1.01 as written.
    """
    return F.round(col_(c), scale).cast("double")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is zero or null (ANSI mode throws on /0)."""
    den = col_(den)
    return F.when(den != 0, col_(num).cast("double") / den.cast("double"))


def unit_hash(key: str | Column, salt: str) -> Column:
    """A reproducible value in [0, 1) from a key and a salt.

    It depends only on the key and the salt, never on row order or partitioning,
    so assignments made with it are stable across reruns and cluster sizes.
    """
    h = F.xxhash64(F.lit(salt), col_(key).cast("string"))
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def norm_quantile(p: float) -> float:
    """Standard normal quantile of a constant probability (folded into the plan)."""
    return NormalDist().inv_cdf(p)


def norm_cdf(x: str | Column) -> Column:
    """Standard normal distribution function as a column expression.

    Double-precision rational approximation of Hart (1968, algorithm 5666) in the
    form given by West (2005), accurate to about 1e-14.
    """
    x = col_(x).cast("double")
    ax = F.abs(x)
    expo = F.exp(-ax * ax / 2.0)
    num = F.lit(3.52624965998911e-02)
    for coef in (0.700383064443688, 6.37396220353165, 33.912866078383,
                 112.079291497871, 221.213596169931, 220.206867912376):
        num = num * ax + coef
    den = F.lit(8.83883476483184e-02)
    for coef in (1.75566716318264, 16.064177579207, 86.7807322029461,
                 296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752):
        den = den * ax + coef
    near = expo * num / den
    frac = ax + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = ax + k / frac
    far = expo / frac / 2.506628274631
    tail = F.when(ax > 37, F.lit(0.0)).when(ax < 7.07106781186547, near).otherwise(far)
    return F.when(x > 0, 1.0 - tail).otherwise(tail)


def null_safe_on(left, right, keys: list[str]) -> Column:
    """Join condition equal on every key, treating null as a value."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def utc_date(timestamp: str) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(timestamp)) / 86400).cast("int"))
