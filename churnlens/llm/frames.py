"""Helpers shared by the text operators for frames that are read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.session import scratch_path

#: A joined side is only broadcast after its rows were counted and found to be at most these.
BROADCAST_ROWS = 100_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the session's shared scratch folder once and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored frame of narrow rows for broadcast if it is small; else Spark shuffles it."""
    return F.broadcast(df) if df.count() <= rows else df


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
