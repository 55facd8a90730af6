"""Alerts on the streamed metrics.

The metrics table written by the metrics stream is itself read as a stream.
Each micro-batch of newly closed buckets is stored in a history table under
its batch id, judged against causal interquartile bands computed over the
history (so each bucket sees only earlier buckets), and its judgements and
flagged rows are stored under the same batch id. Writing by batch id makes a
replayed batch overwrite itself: no bucket is judged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.monitoring import flag_all, iqr_bands, metrics_long

METRICS_SCHEMA = (
    "bucket_start timestamp, date date, hm string, uniq_users bigint, likes bigint, views bigint, "
    "ctr double, uniq_message_users bigint, messages_amount bigint"
)
JUDGED_COLUMNS = ["metric", "bucket_start", "value", "low", "up", "is_alert"]


def judge_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, root: str, a: float = 4.0, n: int = 6
) -> None:
    """Store one micro-batch of buckets and judge them against the stored history."""
    batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{root}/history/batch_id={batch_id}"
    )
    history = spark.read.schema(METRICS_SCHEMA + ", batch_id bigint").parquet(f"{root}/history")
    # A bucket that the metrics stream wrote again after a failure belongs to the batch that had it first.
    history = history.groupBy(*(name for name in history.columns if name != "batch_id")).agg(F.min("batch_id").alias("batch_id"))
    bands = flag_all(iqr_bands(metrics_long(history.drop("batch_id", "date", "hm")), a, n, causal=True))
    new = bands.join(
        history.where(F.col("batch_id") == batch_id).select("bucket_start"), on="bucket_start", how="left_semi"
    ).select(*JUDGED_COLUMNS)
    new.write.mode("overwrite").parquet(f"{root}/judged/batch_id={batch_id}")
    judged = spark.read.parquet(f"{root}/judged/batch_id={batch_id}")
    judged.where(F.col("is_alert")).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")


def run_alert_stream(
    spark: SparkSession,
    metrics_dir: str,
    root: str,
    checkpoint_dir: str,
    a: float = 4.0,
    n: int = 6,
    available_now: bool = True,
):
    """Start the alert stream over the metrics table; results go under ``root``."""
    # Files go missing when the metrics stream repeats a batch; its new files are read instead.
    source = spark.readStream.schema(METRICS_SCHEMA + ", batch_id bigint").option("ignoreMissingFiles", True).parquet(metrics_dir)
    writer = source.writeStream.foreachBatch(
        lambda batch, batch_id: judge_batch(spark, batch, batch_id, root, a, n)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
