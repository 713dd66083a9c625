"""The payment log read as a stream: first-arrival de-duplication.

A payment may be delivered several times and a redelivery may differ from the
first copy, so the payment is its first arrival. The first stage is a streaming
aggregation keyed by payment id: ``min_by`` of the row by ``received_at`` and the
number of copies. Its state lives in the checkpointed state store, spread evenly by
payment id; each micro-batch emits the payments it touched (update mode), and a
payment's emitted row never changes once its first copy has been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.tables import ddl
from churnlens.streaming.changelog import ChangeLog

ARRIVAL_COLUMNS = ["txn_id", "user_id", "day", "category", "value", "is_p2m", "archetype", "txn_ts",
                   "received_at"]
DEDUP_SCHEMA = ("txn_id long, user_id long, day int, category string, value double, is_p2m int, "
                "archetype string, txn_ts timestamp, received_at timestamp, n_copies long")


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    The de-duplication state holds every payment id ever seen, because a copy may
    arrive at any time; an on-disk store keeps executor memory flat as it grows."""
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def payment_stream(spark: SparkSession, log_dir: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The payment log folder as a stream with the declared schema, files in
    arrival order."""
    reader = (spark.readStream.schema(ddl("payments")).option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(log_dir)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Per payment id: the columns of its earliest copy and the number of copies."""
    others = [c for c in ARRIVAL_COLUMNS if c != "txn_id"]
    return (stream.groupBy("txn_id")
            .agg(F.min_by(F.struct(*others), F.col("received_at")).alias("__p"),
                 F.count(F.lit(1)).alias("n_copies"))
            .select("txn_id", *[F.col(f"__p.{c}").alias(c) for c in others], "n_copies"))


def dedup_log(spark: SparkSession, out_dir: str) -> ChangeLog:
    return ChangeLog(spark, f"{out_dir.rstrip('/')}/payments", DEDUP_SCHEMA)


def run_dedup_stream(spark: SparkSession, log_dir: str, out_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the de-duplication stream; returns the streaming query."""
    use_disk_state_store(spark)
    log = dedup_log(spark, out_dir)
    src = payment_stream(spark, log_dir, file_glob, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)

    writer = (first_arrivals(src).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoints/dedup"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_payments(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated table: one row per payment, its latest emitted version."""
    return dedup_log(spark, out_dir).latest(["txn_id"]).select(*DEDUP_SCHEMA_COLUMNS)


DEDUP_SCHEMA_COLUMNS = ARRIVAL_COLUMNS + ["n_copies"]


def clean_payment_stream(spark: SparkSession, out_dir: str, once: bool = True) -> DataFrame:
    """Payments as a stream of first arrivals, read from the de-duplication log.

    A payment is emitted again when later copies arrive, always with the same
    first-arrival columns, so keeping one row per ``txn_id`` is exact. Streams that keep distinct
    values of these columns anyway need not remember every payment too: they take it with ``once=False``."""
    stream = spark.readStream.schema(DEDUP_SCHEMA + ", _batch long").parquet(f"{out_dir.rstrip('/')}/payments").drop("n_copies", "_batch")
    return stream.dropDuplicates(["txn_id"]) if once else stream
