"""Streamed interval metrics with a row for every closed bucket, so that a full outage can alert.

Each micro-batch closes all buckets up to its watermark. Those without rows get zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.timefuncs import MICROS_PER_MINUTE
from tally.streaming.metrics import DEFAULT_DELAY, as_metrics, bucket_counters, close_buckets, start_batches

COUNTERS = ("uniq_users", "likes", "views", "uniq_message_users", "messages_amount")


def store_batch(batch: DataFrame, batch_id: int, root: str, state_dir: str, delay: str, minutes: int) -> None:
    """Store the buckets that a micro-batch closes, and those without events between them and earlier ones.

    The table is written by batch id, so a repeated batch replaces itself.
    """
    closing = close_buckets(batch, batch_id, state_dir, delay, minutes)
    if not closing or closing.begin >= closing.end:
        return
    counted = bucket_counters(closing.rows, minutes, closing.n_rows).select(F.unix_micros("start").alias("start"), *COUNTERS)
    grid = batch.sparkSession.range(closing.begin, closing.end, minutes * MICROS_PER_MINUTE).withColumnRenamed("id", "start")
    filled = grid.join(counted, "start", "left").fillna(0, list(COUNTERS))
    metrics = as_metrics(filled.withColumn("start", F.timestamp_micros("start")), "start")
    metrics.repartition(1).write.mode("overwrite").parquet(f"{root}/metrics/batch_id={batch_id}")


def run_gap_filled_stream(
    spark: SparkSession, tables_dir: str, root: str, checkpoint_dir: str, delay: str = DEFAULT_DELAY, minutes: int = 15, available_now: bool = True
):
    """Start the stream; buckets go to ``<root>/metrics``, and a stopped stream goes on where it was."""
    store = lambda batch, batch_id: store_batch(batch, batch_id, root, f"{checkpoint_dir}/buckets", delay, minutes)
    return start_batches(spark, tables_dir, store, checkpoint_dir, available_now)
