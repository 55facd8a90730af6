"""Streamed metrics with every closed bucket: against batch counts, in outages, and after restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from tally.jobs import streaming
from tally.sources import SCHEMAS, read_table

T0 = dt.datetime(2026, 3, 1, 12, 5, tzinfo=dt.timezone.utc)


def _arrive(spark, root, feed=(), messages=()):
    """Store rows at hours after T0 as new files; returns nothing."""
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    rows = [(user, 1, action, at(hours), 0, 30, 1, "iOS") for hours, user, action in feed]
    spark.createDataFrame(rows, SCHEMAS["feed_actions"]).coalesce(1).write.mode("append").parquet(f"{root}/feed_actions.parquet")
    rows = [(user, 2, at(hours)) for hours, user in messages]
    spark.createDataFrame(rows, SCHEMAS["message_actions"]).coalesce(1).write.mode("append").parquet(f"{root}/message_actions.parquet")


def _hours(df):
    start = T0.replace(minute=0)
    return {(row.bucket_start.astimezone(dt.timezone.utc) - start) / dt.timedelta(hours=1): tuple(row)[3:] for row in df.collect()}


def test_outages_show_as_zeros_also_after_a_restart(spark, scratch):
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    run = lambda: streaming.stream_interval_metrics_gap_filled(spark, source, "1 hour", out)
    _arrive(spark, source, feed=[(0, 1, "view"), (0, 1, "like"), (0.5, 2, "view")], messages=[(0, 1)])
    assert run().count() == 0
    # Both tables are silent for days; then the messenger alone has a row.
    _arrive(spark, source, messages=[(50, 3)])
    table = run()
    first = _hours(table)
    assert table.count() == len(first) == 49 * 4 and min(first) == 0 and max(first) == 48.75
    assert {at: row for at, row in first.items() if any(row)} == {0: (1, 1, 1, 1.0, 1, 1), 0.5: (1, 0, 1, 0.0, 0, 0)}
    assert first[10] == (0, 0, 0, None, 0, 0)
    # A late row may be ignored, but changes nothing that was given out; a repeated run adds nothing.
    _arrive(spark, source, feed=[(1, 9, "view"), (60, 1, "view")])
    assert run().count() == 59 * 4
    again = _hours(run())
    assert len(again) == 59 * 4 and {at: row for at, row in again.items() if at in first} == first
    assert again[50] == (0, 0, 0, None, 1, 1)


def test_stream_of_both_tables_equals_batch_counts(spark, scratch):
    d = data_dir()
    found = _hours(streaming.stream_interval_metrics_gap_filled(spark, d, out_dir=scratch))
    both = _hours(streaming.stream_interval_metrics(spark, d))
    assert all(found[at] == row for at, row in both.items())
    feed, messages = (read_table(spark, d, name).select("time") for name in ("feed_actions", "message_actions"))
    first, last = feed.union(messages).agg(F.min("time"), F.max("time")).first()
    quarter = lambda time: int(time.timestamp() // 900)
    assert len(found) == quarter(last - dt.timedelta(days=4)) - quarter(first)


def test_empty_tables_give_no_rows(spark, scratch):
    _arrive(spark, f"{scratch}/source")
    assert streaming.stream_interval_metrics_gap_filled(spark, f"{scratch}/source", out_dir=f"{scratch}/out").count() == 0
