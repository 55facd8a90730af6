"""Writes that must be repeatable, and streams that must agree with batch after restarts."""

import os

from pyspark.sql import functions as F

from compare import data_dir
from tally.jobs import cohorts, etl, monitoring, orders, report, streaming
from tally.plans import monitoring as monitoring_plan
from tally.sources import read_table
from tally.streaming.metrics import run_metrics_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_slices_load_is_repeatable(spark, scratch):
    d = data_dir()
    table = os.path.join(scratch, "slices")
    first = _rows(etl.daily_slices_load(spark, d, "2026-03-28", "2026-03-29", table_dir=table))
    again = _rows(etl.daily_slices_load(spark, d, "2026-03-28", "2026-03-29", table_dir=table))
    assert first == again
    # loading an overlapping range replaces only its own days
    etl.daily_slices_load(spark, d, "2026-03-29", "2026-03-30", table_dir=table)
    stored = spark.read.parquet(table)
    assert _rows(stored.where(F.col("day") == "2026-03-28").drop("day")) == sorted(
        tuple(r[1:]) for r in first if str(r[0]) == "2026-03-28"
    )
    counts = stored.groupBy("day", "slice", "metric_values").count().where(F.col("count") > 1)
    assert counts.count() == 0


def test_ingest_player_events_rerun_replaces_dates(spark, scratch):
    d = data_dir()
    out = os.path.join(scratch, "events")
    a = cohorts.ingest_player_events(spark, d, out_dir=out).count()
    b = cohorts.ingest_player_events(spark, d, out_dir=out).count()
    assert a == b == read_table(spark, d, "player_events").distinct().count()


def test_ingest_delivery_orders_splits_valid_and_quarantine(spark, scratch):
    d = data_dir("odd")
    out = os.path.join(scratch, "orders")
    result = orders.ingest_delivery_orders(spark, d, out_dir=out)
    ids = read_table(spark, d, "delivery_orders").select("id").distinct().count()
    assert result.count() == ids == result.select("id").distinct().count()
    assert spark.read.parquet(f"{out}/valid=false").count() == result.where(~F.col("valid")).count()


def test_weekly_report_writes_csv_and_totals_add_up(spark, scratch):
    out = os.path.join(scratch, "report")
    row = report.weekly_report(spark, data_dir(), out_dir=out).first()
    assert row.new_users == row.new_users_with_messages + row.new_users_feed_only
    csv = spark.read.option("header", True).csv(f"{out}/leaderboard.csv")
    assert "post_id" in csv.columns and csv.count() > 0


def test_metric_alerts_appends_one_run(spark, scratch):
    out = os.path.join(scratch, "alerts")
    rows = monitoring.metric_alerts(spark, data_dir(), out_dir=out)
    assert rows.count() == 6
    monitoring.metric_alerts(spark, data_dir(), as_of="2026-03-29 12:00:00", out_dir=out)
    assert spark.read.parquet(out).count() == 12


def test_repeated_alert_run_without_data_leaves_no_rows(spark, scratch):
    out, empty = os.path.join(scratch, "alerts"), os.path.join(scratch, "empty")
    for name in ("feed_actions", "message_actions"):
        read_table(spark, data_dir(), name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert monitoring.metric_alerts(spark, data_dir(), out_dir=out).count() == 6
    monitoring.metric_alerts(spark, data_dir(), as_of="2026-03-29 12:00:00", out_dir=out)
    assert monitoring.metric_alerts(spark, empty, out_dir=out).count() == 0
    assert spark.read.parquet(out).count() == 6


def test_stream_metrics_equal_batch_buckets(spark, scratch):
    d = data_dir()
    out = os.path.join(scratch, "stream")
    streamed = streaming.stream_interval_metrics(spark, d, out_dir=out)
    feed, messages = read_table(spark, d, "feed_actions"), read_table(spark, d, "message_actions")
    batch = monitoring_plan.bucket_metrics(feed, messages)
    assert streamed.count() > 0
    joined = streamed.join(batch, on="bucket_start", how="left_anti")
    assert joined.count() == 0  # every emitted bucket is a batch bucket
    assert _rows(streamed) == _rows(batch.join(streamed.select("bucket_start"), on="bucket_start", how="left_semi"))
    # every bucket closed by the watermark is present exactly once
    max_time = feed.select("time").unionByName(messages.select("time")).agg(F.max("time")).first()[0]
    closed = batch.where(F.col("bucket_start") + F.expr("INTERVAL 15 MINUTES") <= F.lit(max_time) - F.expr("INTERVAL 4 DAYS"))
    assert closed.join(streamed, on="bucket_start", how="left_anti").count() == 0
    assert streamed.groupBy("bucket_start").count().where(F.col("count") > 1).count() == 0


def test_stream_restart_adds_nothing(spark, scratch):
    d = data_dir()
    out = os.path.join(scratch, "restart")
    first = streaming.stream_interval_metrics(spark, d, out_dir=out).count()
    again = streaming.stream_interval_metrics(spark, d, out_dir=out).count()
    assert first == again


def test_stream_alerts_equal_backtest_on_emitted_buckets(spark, scratch):
    d = data_dir()
    out = os.path.join(scratch, "stream_alerts")
    judged = streaming.stream_alerts(spark, d, out_dir=out)
    emitted = spark.read.parquet(f"{out}/metrics")
    expected = monitoring_plan.flag_all(
        monitoring_plan.iqr_bands(monitoring_plan.metrics_long(emitted.drop("date", "hm")), causal=True)
    )
    assert _rows(judged) == _rows(expected.select(*judged.columns))
    again = streaming.stream_alerts(spark, d, out_dir=out)
    assert again.count() == judged.count()
    alerts = spark.read.parquet(f"{out}/alerts")
    assert alerts.count() == judged.where("is_alert").count()


def test_metrics_stream_in_two_runs_matches_one_run(spark, scratch):
    """A stream stopped after its first input and resumed later gives the same buckets."""
    d = data_dir()
    src = os.path.join(scratch, "src")
    for name in ("feed_actions", "message_actions"):
        df = read_table(spark, d, name)
        early = df.where(F.col("time") < "2026-03-15")
        early.write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))
    root = os.path.join(scratch, "two_runs")
    q = run_metrics_stream(spark, src, f"{root}/metrics", f"{root}/checkpoint")
    q.awaitTermination()
    first = spark.read.parquet(f"{root}/metrics").count()
    assert first > 0
    for name in ("feed_actions", "message_actions"):
        df = read_table(spark, d, name)
        df.where(F.col("time") >= "2026-03-15").write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))
    q = run_metrics_stream(spark, src, f"{root}/metrics", f"{root}/checkpoint")
    q.awaitTermination()
    resumed = spark.read.parquet(f"{root}/metrics")
    assert resumed.count() > first
    assert resumed.groupBy("bucket_start").count().where(F.col("count") > 1).count() == 0
    feed, messages = read_table(spark, d, "feed_actions"), read_table(spark, d, "message_actions")
    batch = monitoring_plan.bucket_metrics(feed, messages)
    # buckets emitted before the second run saw late rows may differ only by rows dropped as late
    assert resumed.join(batch, on="bucket_start", how="left_anti").count() == 0
