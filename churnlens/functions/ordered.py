"""Order statistics that scale: running totals and exact quantiles without a
single-partition window.

A window ordered over a whole group runs in one task. When a group holds most of
the rows (a binary label, a single model, a dominant status) that task would see
all of them. Instead the ordered values are cut into about ``n_buckets`` ranges
per group using approximate quantiles; bucket totals are tiny and are prefix-summed
per group, and each bucket is then scanned in its own task and shifted by its
bucket offset. The result is exact: bucket edges only decide which task scans a
value, never the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint

DEFAULT_BUCKETS = 256


def _cond(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _join_on_keys(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a per-group summary onto a large frame, null keys matching each other."""
    if not keys:
        return big.crossJoin(small) if how == "inner" else big.join(small, how=how)
    renamed = small.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & big[k].eqNullSafe(renamed[f"__k_{k}"])
    return big.join(renamed, cond, how).drop(*[f"__k_{k}" for k in keys])


def running_totals(df: DataFrame, keys: list[str], order_col: str, sum_cols: list[str], *,
                   descending: bool = False, n_buckets: int = DEFAULT_BUCKETS,
                   accuracy: int = 10000, tie_cols: list[str] | None = None) -> DataFrame:
    """Add, per row, the totals of ``sum_cols`` over the rows of its group that come
    strictly before it, as ``<col>_before``, plus ``row_pos`` (0-based position).

    ``df`` must have one row per (keys, order_col) value, as a histogram does, or
    ``tie_cols`` must complete the order; equal order values always share a bucket.
    """
    o = F.col(order_col).cast("double")
    base = df.withColumn("__o", -o if descending else o)
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    # Approximate edges can differ between evaluations, and two branches below use them: keep one set.
    bounds = checkpoint(base.groupBy(*keys).agg(F.percentile_approx("__o", fractions, accuracy).alias("__bounds")))
    bucketed = _join_on_keys(base, bounds, keys).withColumn(
        "__b", F.size(F.filter("__bounds", lambda b: b < F.col("__o")))).drop("__bounds")
    bucketed = bucketed.withColumn("__cnt", F.lit(1))
    totals = bucketed.groupBy(*keys, "__b").agg(
        *[F.sum(c).alias(f"__t_{c}") for c in sum_cols + ["__cnt"]])
    wb = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "__b",
        *[F.coalesce(F.sum(f"__t_{c}").over(wb), F.lit(0)).alias(f"__off_{c}")
          for c in sum_cols + ["__cnt"]])
    joined = _join_on_keys(bucketed, offsets, keys + ["__b"])
    wi = (Window.partitionBy(*keys, "__b").orderBy("__o", *(tie_cols or []))
          .rowsBetween(Window.unboundedPreceding, -1))
    out = joined.select(
        *df.columns,
        *[(F.col(f"__off_{c}") + F.coalesce(F.sum(c).over(wi), F.lit(0))).alias(f"{c}_before")
          for c in sum_cols],
        (F.col("__off___cnt") + F.coalesce(F.sum("__cnt").over(wi), F.lit(0))).cast("long")
        .alias("row_pos"))
    return out


def value_histogram(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """One row per (keys, value) with its count ``n``; null values are left out."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("n")))


def exact_quantiles(df: DataFrame, keys: list[str], value_col: str, quantiles: dict[str, float],
                    *, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position (n - 1) * q of
    the ascending values (0-based), the rule of NumPy's default and of the median as
    the mean of the two middle values. Returns one row per group with one column per
    entry of ``quantiles`` (name -> q). Null values are ignored.
    """
    hist = value_histogram(df, keys, value_col)
    ranked = running_totals(hist, keys, value_col, ["n"], n_buckets=n_buckets)
    totals = hist.groupBy(*keys).agg(F.sum("n").alias("__total"))
    targets = totals.select(
        *keys,
        *[((F.col("__total") - 1) * q).alias(f"__p_{name}") for name, q in quantiles.items()])
    cand = _join_on_keys(ranked, targets, keys)
    picks = []
    for name in quantiles:
        p = F.col(f"__p_{name}")
        lo, hi = F.floor(p), F.ceil(p)
        start, end = F.col("n_before"), F.col("n_before") + F.col("n")
        picks.append((name, lo, hi, start, end))
    hit = F.lit(False)
    for _, lo, hi, start, end in picks:
        hit = hit | ((lo >= start) & (lo < end)) | ((hi >= start) & (hi < end))
    cand = cand.where(hit)
    aggs = []
    v = F.col(value_col).cast("double")
    for name, lo, hi, start, end in picks:
        aggs.append(F.max(F.when((lo >= start) & (lo < end), v)).alias(f"__lo_{name}"))
        aggs.append(F.max(F.when((hi >= start) & (hi < end), v)).alias(f"__hi_{name}"))
        aggs.append(F.first(F.col(f"__p_{name}")).alias(f"__pp_{name}"))
    found = cand.groupBy(*keys).agg(*aggs)
    out = found.select(
        *keys,
        *[(F.col(f"__lo_{n}") + (F.col(f"__pp_{n}") - F.floor(f"__pp_{n}"))
           * (F.col(f"__hi_{n}") - F.col(f"__lo_{n}"))).alias(n) for n in quantiles])
    return out


def exact_quantiles_wide(df: DataFrame, keys: list[str], value_cols: list[str],
                         quantiles: dict[str, float], *, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles of several columns in one pass: the columns are stacked into
    long form, ranked together, and pivoted back to ``<quantile>_<column>`` columns."""
    stacked = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("__col"), F.col(c).cast("double").alias("__v"))
                            for c in value_cols])).alias("__s")
    ).select(*keys, "__s.__col", "__s.__v")
    long = exact_quantiles(stacked, keys + ["__col"], "__v", quantiles, n_buckets=n_buckets)
    aggs = [F.max(F.when(F.col("__col") == c, F.col(q))).alias(f"{q}_{c}")
            for c in value_cols for q in quantiles]
    if keys:
        return long.groupBy(*keys).agg(*aggs)
    return long.agg(*aggs)


def tenth(before: str, total: str) -> F.Column:
    """1 to 10 by the share of rows that come before; equal scores have equal shares."""
    return (F.floor(F.col(before) * 10 / F.col(total)) + 1).cast("int")
