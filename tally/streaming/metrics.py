"""Interval metrics on streams.

The feed and the messenger are read as two streams, tagged and unioned. Each
micro-batch moves one event-time watermark: the largest time read across both
streams minus the allowed delay. Buckets that end before it are closed: they
are counted once, with an ordinary aggregation that can spill to disk, and
stored under the batch's id. Rows of buckets that are still open are kept as
files by date, and only those of the closing buckets are read again. Rows of
buckets closed by earlier batches are late and ignored. No state is held in
memory between batches, so the first batch can be a table's whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numeric import ratio
from tally.functions.timefuncs import MICROS_PER_MINUTE, bucket_start, hour_minute
from tally.sources.schemas import SCHEMAS
from tally.sources.tables import table_path

DEFAULT_DELAY = "4 days"
ROWS_SCHEMA = "time timestamp, user_id bigint, _feed boolean, _hit boolean, _view boolean"
PROGRESS_SCHEMA = "first bigint, latest bigint, closed bigint, kept bigint"
ROWS_PER_TASK = 500_000  # so few that a task counts its users in memory


def read_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table's files as a stream, with its declared schema, in file order.

    The path is given as a one-name glob so that it may be a single Parquet
    file as well as a folder of part files.
    """
    path = table_path(tables_dir, name)
    return spark.readStream.schema(SCHEMAS[name]).parquet(path[:-1] + "[" + path[-1] + "]")


def tagged_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """What the metrics need of both tables: ``_feed`` tells them apart, ``_hit`` marks likes and messages with a receiver."""
    return feed.select(
        "time",
        "user_id",
        F.lit(True).alias("_feed"),
        F.coalesce(F.col("action") == "like", F.lit(False)).alias("_hit"),
        F.coalesce(F.col("action") == "view", F.lit(False)).alias("_view"),
    ).unionByName(
        messages.select(
            "time",
            "user_id",
            F.lit(False).alias("_feed"),
            F.col("receiver_id").isNotNull().alias("_hit"),
            F.lit(False).alias("_view"),
        )
    )


def bucket_counters(rows: DataFrame, minutes: int, n_rows: int | None = None) -> DataFrame:
    """Counters of every bucket with tagged rows of either table.

    Distinct users come from two chained aggregations, so no row ever holds a bucket's set of users.
    Few users have several rows in a bucket, so aggregating before the shuffle saves little. Where the
    number of rows is known, they are dealt out first, over as many tasks as can count them without spilling.
    """
    # Only a window tells a streaming query when its buckets end; elsewhere the start alone is a much smaller key.
    width = f"{minutes} minutes"
    bucket = F.window("time", width) if rows.isStreaming else bucket_start("time", minutes)
    again = F.window(F.window_time("_bucket"), width) if rows.isStreaming else F.col("_bucket")
    keyed = rows.where(F.col("time").isNotNull()).select(bucket.alias("_bucket"), "_feed", "user_id", "_hit", "_view")
    if n_rows is not None:
        keyed = keyed.repartition(n_rows // ROWS_PER_TASK + 1, "_bucket", "user_id")
    # one row per (bucket, source, user); rows without a user form their own row
    per_user = keyed.groupBy("_bucket", "_feed", "user_id").agg(F.count_if("_hit").alias("_hits"), F.count_if("_view").alias("_views"))
    is_feed, is_msg = F.col("_feed"), ~F.col("_feed")
    counted = per_user.groupBy(again.alias("_bucket")).agg(
        F.count(F.when(is_feed, F.col("user_id"))).alias("uniq_users"),
        F.coalesce(F.sum(F.when(is_feed, F.col("_hits"))), F.lit(0)).alias("likes"),
        F.sum("_views").alias("views"),
        F.count(F.when(is_msg, F.col("user_id"))).alias("uniq_message_users"),
        F.coalesce(F.sum(F.when(is_msg, F.col("_hits"))), F.lit(0)).alias("messages_amount"),
        (F.bool_or(is_feed) & F.bool_or(is_msg)).alias("_both"),
    )
    return counted.withColumn("start", F.col("_bucket.start" if rows.isStreaming else "_bucket")).drop("_bucket")


def as_metrics(buckets: DataFrame, start: str) -> DataFrame:
    """The columns of the metrics table from counters and the column that holds their bucket's start."""
    return buckets.select(
        F.col(start).alias("bucket_start"),
        F.to_date(F.col(start)).alias("date"),
        hour_minute(F.col(start)).alias("hm"),
        F.col("uniq_users").cast("long"),
        F.col("likes").cast("long"),
        F.col("views").cast("long"),
        ratio("likes", "views").alias("ctr"),
        F.col("uniq_message_users").cast("long"),
        F.col("messages_amount").cast("long"),
    )


def bucket_metrics(rows: DataFrame, minutes: int = 15, n_rows: int | None = None) -> DataFrame:
    """Metrics of the buckets with at least one feed row and one message row."""
    return as_metrics(bucket_counters(rows, minutes, n_rows).where("_both"), "start")


def stream_bucket_metrics(
    feed: DataFrame, messages: DataFrame, delay: str = DEFAULT_DELAY, minutes: int = 15
) -> DataFrame:
    """The same metrics as one streaming query for any sink; Spark's state store then holds each open bucket's users."""
    return bucket_metrics(tagged_rows(feed, messages).withWatermark("time", delay), minutes)


class Closing(NamedTuple):
    """What a micro-batch closes: the rows of these buckets, at most how many, and the range of their starts in microseconds."""

    rows: DataFrame
    n_rows: int
    begin: int
    end: int


def _day(micros: int) -> dt.date:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date()


def close_buckets(batch: DataFrame, batch_id: int, state_dir: str, delay: str, minutes: int) -> Closing | None:
    """Take in a micro-batch of tagged rows and return the buckets that it closes, if any.

    Progress and the rows of open buckets are written to ``state_dir`` by batch id, so a repeated batch
    replaces its own and closes the same buckets again.
    """
    spark = batch.sparkSession
    progress = lambda k: spark.read.schema(PROGRESS_SCHEMA).parquet(f"{state_dir}/progress/batch_id={k}").first()
    first, latest, closed, _ = progress(batch_id - 1) if batch_id else (None, None, None, None)
    long = lambda value: F.lit(value).cast("long")
    micros = F.unix_micros("time")
    since = lambda value: F.col("time") >= F.timestamp_micros(long(value))  # a plain comparison, with which files can be skipped
    before = lambda value: F.col("time") < F.timestamp_micros(long(value))
    kept = F.lit(True) if closed is None else since(closed)

    # The first and the latest kept time, and where closed buckets end. Of a null and a value, least and greatest take the value.
    mark = F.unix_micros(F.timestamp_micros("latest") - F.expr(f"INTERVAL {delay}"))
    width = minutes * MICROS_PER_MINUTE
    reached = batch.agg(F.min(F.when(kept, micros)).alias("first"), F.max(micros).alias("latest"), F.count_if(kept).alias("kept"))
    reached = reached.select(F.least("first", long(first)).alias("first"), F.greatest("latest", long(latest)).alias("latest"), "kept")
    reached = reached.select("first", "latest", F.greatest(mark - F.pmod(mark, F.lit(width)), long(closed)).alias("closed"), "kept")
    reached.write.mode("overwrite").parquet(f"{state_dir}/progress/batch_id={batch_id}")
    begin, (first, _, end, n_rows) = closed, progress(batch_id)
    if end is None:
        return None

    is_open = batch.where(since(end)).withColumns({"day": F.to_date("time"), "batch_id": F.lit(batch_id)})
    is_open.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{state_dir}/open")
    rows = batch.where(kept & before(end))
    if begin is not None:
        if begin == end:
            return None
        # The latest row so far was in an open bucket when it came, so its date is there.
        days = ",".join(str(_day(begin) + dt.timedelta(days=k)) for k in range((_day(latest) - _day(begin)).days + 1))
        earlier = spark.read.schema(f"{ROWS_SCHEMA}, day date, batch_id bigint").option("basePath", f"{state_dir}/open").parquet(f"{state_dir}/open/day={{{days}}}")
        earlier = earlier.where((F.col("day") <= F.lit(_day(end))) & (F.col("batch_id") < batch_id) & since(begin) & before(end))
        n_rows += earlier.count()
        rows = rows.unionByName(earlier.drop("day", "batch_id"))
    first -= first % width
    return Closing(rows, n_rows, first if begin is None else max(first, begin), end)


def run_metrics_stream(
    spark: SparkSession,
    tables_dir: str,
    metrics_dir: str,
    checkpoint_dir: str,
    delay: str = DEFAULT_DELAY,
    available_now: bool = True,
):
    """Start the metrics stream, which adds closed buckets to the Parquet table ``metrics_dir``.

    Buckets are written by batch id, and the checkpoint folder holds the progress and the rows of
    open buckets. So a restarted query resumes from its last committed batch, with no lost or
    repeated buckets. With ``available_now`` the query processes what is
    there and stops; otherwise it keeps running.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        closing = close_buckets(batch, batch_id, f"{checkpoint_dir}/buckets", delay, 15)
        if closing:
            bucket_metrics(closing.rows, n_rows=closing.n_rows).repartition(1).write.mode("overwrite").parquet(f"{metrics_dir}/batch_id={batch_id}")

    return start_batches(spark, tables_dir, store, checkpoint_dir, available_now)


def start_batches(spark: SparkSession, tables_dir: str, store: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool):
    """Read both tables as streams and hand each micro-batch of tagged rows to ``store``."""
    rows = tagged_rows(*(read_stream(spark, tables_dir, name) for name in ("feed_actions", "message_actions")))
    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
