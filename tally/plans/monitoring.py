"""Metric monitoring: six app metrics per 15-minute bucket and rolling interquartile alerts.

The bands of a metric depend only on earlier buckets of that metric, so the
window partitions are the six metric series. Their length is the number of
buckets in the time span (96 a day), independent of the event volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.numeric import ratio
from tally.functions.timefuncs import as_timestamp, bucket_start, hour_minute, instant
from tally.operators.windows import latest_rows, previous_value, rolling_mean, rolling_quantile, series_window

BUCKET_MINUTES = 15
# The six monitored metrics, in the order they are reported.
METRICS = ["uniq_users", "uniq_message_users", "likes", "views", "messages_amount", "ctr"]
WIDE_COLUMNS = [
    "bucket_start",
    "date",
    "hm",
    "uniq_users",
    "likes",
    "views",
    "ctr",
    "uniq_message_users",
    "messages_amount",
]


def monitoring_window(as_of, minutes: int = BUCKET_MINUTES) -> tuple[dt.datetime, dt.datetime]:
    """[00:00 of the day before as_of's date, start of the bucket holding as_of)."""
    ts = as_timestamp(as_of)
    start = dt.datetime(ts.year, ts.month, ts.day) - dt.timedelta(days=1)
    seconds = minutes * 60
    since_midnight = (ts - dt.datetime(ts.year, ts.month, ts.day)).total_seconds()
    end = dt.datetime(ts.year, ts.month, ts.day) + dt.timedelta(seconds=(since_midnight // seconds) * seconds)
    return start, end


def _in_window(df: DataFrame, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col("time") >= instant(start))
    if end is not None:
        df = df.where(F.col("time") < instant(end))
    return df


def feed_bucket_stats(feed: DataFrame, start=None, end=None, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Per bucket: distinct feed users, exact 'like' and 'view' rows (repeats counted)."""
    return (
        _in_window(feed, start, end)
        .groupBy(bucket_start("time", minutes).alias("bucket_start"))
        .agg(
            F.count_distinct("user_id").alias("uniq_users"),
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
    )


def message_bucket_stats(messages: DataFrame, start=None, end=None, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Per bucket: distinct senders and messages with a recipient."""
    return (
        _in_window(messages, start, end)
        .groupBy(bucket_start("time", minutes).alias("bucket_start"))
        .agg(
            F.count_distinct("user_id").alias("uniq_message_users"),
            F.count("receiver_id").alias("messages_amount"),
        )
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "bucket_start",
        F.to_date("bucket_start").alias("date"),
        hour_minute("bucket_start").alias("hm"),
        F.col("uniq_users").cast("long"),
        F.col("likes").cast("long"),
        F.col("views").cast("long"),
        ratio("likes", "views").alias("ctr"),
        F.col("uniq_message_users").cast("long"),
        F.col("messages_amount").cast("long"),
    )


def bucket_metrics(
    feed: DataFrame, messages: DataFrame, start=None, end=None, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Buckets with at least one feed row and one message row (an inner join of the two aggregates)."""
    joined = feed_bucket_stats(feed, start, end, minutes).join(
        message_bucket_stats(messages, start, end, minutes), on="bucket_start", how="inner"
    )
    return _finish(joined)


def interval_metrics(feed: DataFrame, messages: DataFrame, as_of, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Closed buckets from yesterday's midnight up to the bucket holding ``as_of``."""
    start, end = monitoring_window(as_of, minutes)
    return bucket_metrics(feed, messages, start, end, minutes)


def interval_metrics_gap_filled(
    feed: DataFrame, messages: DataFrame, as_of, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Every bucket of the window, with zero counts (and null ctr) where a source has no rows.

    An outage then shows as zeros instead of silently joining the buckets on
    either side of it.
    """
    start, end = monitoring_window(as_of, minutes)
    spark = feed.sparkSession
    if end <= start:
        return _finish(
            spark.range(0).select(
                F.lit(None).cast("timestamp").alias("bucket_start"),
                *[F.lit(0).alias(c) for c in ["uniq_users", "likes", "views", "uniq_message_users", "messages_amount"]],
            )
        )
    last = end - dt.timedelta(minutes=minutes)
    buckets = spark.range(1).select(
        F.explode(
            F.sequence(
                instant(start),
                instant(last),
                F.expr(f"INTERVAL {minutes} MINUTES"),
            )
        ).alias("bucket_start")
    )
    filled = (
        buckets.join(feed_bucket_stats(feed, start, end, minutes), on="bucket_start", how="left")
        .join(message_bucket_stats(messages, start, end, minutes), on="bucket_start", how="left")
        .fillna(0, subset=["uniq_users", "likes", "views", "uniq_message_users", "messages_amount"])
    )
    return _finish(filled)


def metrics_long(wide: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """One row per (metric, bucket_start) with the metric's value as a double."""
    return wide.unpivot(
        ["bucket_start"], [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value"
    )


def iqr_bands(long: DataFrame, a: float = 4.0, n: int = 6, causal: bool = False) -> DataFrame:
    """Interquartile bands from the ``n`` previous rows of each metric, smoothed.

    up_raw = q75 + a * iqr and low_raw = q25 - a * iqr; the quartiles are null
    unless all ``n`` previous values exist. The raw bands are then averaged
    over rows i-3..i+2 (centred) or, with ``causal``, rows i-3..i, which uses
    only data available when row i closed. Position is row order: gaps in the
    buckets are not filled.
    """
    w = series_window(["metric"], "bucket_start")
    q25 = rolling_quantile("value", 0.25, w, n)
    q75 = rolling_quantile("value", 0.75, w, n)
    before, after = n // 2, (0 if causal else (n - 1) // 2)
    return (
        long.withColumn("_q25", q25)
        .withColumn("_q75", q75)
        .withColumn("_up_raw", F.col("_q75") + F.lit(a) * (F.col("_q75") - F.col("_q25")))
        .withColumn("_low_raw", F.col("_q25") - F.lit(a) * (F.col("_q75") - F.col("_q25")))
        .withColumn("low", rolling_mean("_low_raw", w, before, after))
        .withColumn("up", rolling_mean("_up_raw", w, before, after))
        .select("metric", "bucket_start", "value", "low", "up")
    )


def alert_flag() -> F.Column:
    """value strictly above up or below low; false when the value or band is null."""
    return F.coalesce((F.col("value") > F.col("up")) | (F.col("value") < F.col("low")), F.lit(False))


def flag_all(bands: DataFrame) -> DataFrame:
    return bands.withColumn("is_alert", alert_flag())


def latest_alerts(bands: DataFrame) -> DataFrame:
    """Judge the last bucket of each metric: value, previous value, change, band, flag and message."""
    w = series_window(["metric"], "bucket_start")
    with_prev = bands.withColumn("previous_value", previous_value("value", w))
    last = latest_rows(with_prev, ["metric"], "bucket_start")
    change = F.when(
        F.col("previous_value").isNotNull() & (F.col("previous_value") != 0),
        F.abs(F.lit(1.0) - F.col("value") / F.col("previous_value")),
    )
    message = F.concat_ws(
        "",
        F.lit("Metric "),
        F.col("metric"),
        F.lit(" at "),
        F.date_format("bucket_start", "yyyy-MM-dd HH:mm"),
        F.lit(": current value "),
        F.coalesce(F.format_number(F.col("value"), 2), F.lit("n/a")),
        F.lit(", change from previous "),
        F.when(F.col("change").isNotNull(), F.format_string("%.2f%%", F.col("change") * 100)).otherwise(F.lit("n/a")),
        F.when(F.col("is_alert"), F.lit(" - ALERT")).otherwise(F.lit("")),
    )
    return (
        last.withColumn("change", change)
        .withColumn("is_alert", alert_flag())
        .withColumn("message", message)
        .select("metric", "bucket_start", "value", "previous_value", "change", "low", "up", "is_alert", "message")
    )
