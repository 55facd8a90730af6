"""What the metrics streams keep between batches, and repeated buckets in the alert stream. All rows are made up for the tests."""

import datetime as dt
import os

from tally.jobs import streaming
from tally.streaming.alerts import METRICS_SCHEMA, judge_batch
from tally.streaming import gap_filled, metrics
from tally.streaming.gap_filled import run_gap_filled_stream
from tally.streaming.metrics import run_metrics_stream
from test_gap_filled_stream import _arrive, _hours


def test_metrics_stream_keeps_no_state_per_user(spark, scratch):
    source = os.path.join(scratch, "source")
    _arrive(spark, source, feed=[(0, 1, "view"), (9, 2, "view")], messages=[(0, 1)])
    query = run_metrics_stream(spark, source, f"{scratch}/metrics", f"{scratch}/checkpoint", "1 hour")
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert list(_hours(spark.read.parquet(f"{scratch}/metrics").drop("batch_id")).values()) == [(1, 0, 1, 0.0, 1, 1)]


def test_open_bucket_counts_users_of_several_batches_once(spark, scratch):
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    run = lambda: _hours(streaming.stream_interval_metrics(spark, source, "1 hour", out))
    _arrive(spark, source, feed=[(0, 1, "view")], messages=[(0, 1)])
    assert run() == {}
    _arrive(spark, source, feed=[(0.1, 1, "like")], messages=[(0.1, 2)])
    assert run() == {}
    _arrive(spark, source, feed=[(0.05, 5, "view")], messages=[(40, 3)])
    assert run() == {0: (2, 1, 2, 0.5, 2, 2)}


def _record_sizes(monkeypatch, module):
    """The number of rows that each closing batch of ``module``'s stream names when it deals them out."""
    sizes, counters = [], metrics.bucket_counters

    def recorded(rows, minutes, n_rows=None):
        assert n_rows is not None and n_rows >= rows.count()
        sizes.append(n_rows)
        return counters(rows, minutes, n_rows)

    monkeypatch.setattr(module, "bucket_counters", recorded)
    return sizes


def test_tasks_that_count_users_grow_with_the_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(metrics, "ROWS_PER_TASK", 2)
    sizes = _record_sizes(monkeypatch, metrics)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    run = lambda: _hours(streaming.stream_interval_metrics(spark, source, "1 hour", out))
    _arrive(spark, source, feed=[(0, user, "view") for user in (1, 2, 2, 3)], messages=[(0, 1)])
    assert run() == {}
    _arrive(spark, source, feed=[(0, 1, "like"), (9, 1, "view")])
    assert run() == {0: (3, 1, 4, 0.25, 1, 1)}
    assert sizes == [5, 2 + 5]  # with the rows that waited for the bucket's end
    rows = spark.createDataFrame([(dt.datetime(2026, 3, 1), 1, True, True, False)], metrics.ROWS_SCHEMA)
    plan = metrics.bucket_counters(rows, 15, 7)._jdf.queryExecution().executedPlan().toString()
    assert "user_id" in plan and ", 4), REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 2


def test_bucket_written_again_is_judged_once(spark, scratch):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(minutes=15 * k), start.date(), "00:00", 5, 1, 2, 0.5, 3, 4) for k in range(3)]
    for batch_id, part in enumerate((rows[:2], rows[1:])):
        judge_batch(spark, spark.createDataFrame(part, METRICS_SCHEMA), batch_id, scratch)
    judged = spark.read.parquet(f"{scratch}/judged")
    assert judged.count() == judged.select("metric", "bucket_start").distinct().count() == 3 * 6


def test_gap_filled_stream_keeps_no_state_per_user(spark, scratch):
    source = os.path.join(scratch, "source")
    _arrive(spark, source, feed=[(0, 1, "view"), (3, 2, "view")], messages=[(0, 1)])
    query = run_gap_filled_stream(spark, source, scratch, f"{scratch}/checkpoint", "1 hour")
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert len(_hours(spark.read.parquet(f"{scratch}/metrics").drop("batch_id"))) == 2 * 4


def test_gap_filled_stream_deals_out_its_rows_by_their_number(spark, scratch, monkeypatch):
    monkeypatch.setattr(metrics, "ROWS_PER_TASK", 2)
    sizes = _record_sizes(monkeypatch, gap_filled)
    source = os.path.join(scratch, "source")
    _arrive(spark, source, feed=[(0, user, "view") for user in (1, 2, 2, 3)] + [(2, 1, "view")], messages=[(0, 1)])
    found = _hours(streaming.stream_interval_metrics_gap_filled(spark, source, "1 hour", scratch))
    assert found[0] == (3, 0, 4, 0.0, 1, 1) and len(found) == 4
    assert sizes == [6]
