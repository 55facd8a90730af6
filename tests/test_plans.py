"""Plan shape: filters and column selections reach the Parquet scan, and no Python runs per row."""

from compare import data_dir
from tally.jobs import experiments, orders, report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_experiment_filters_reach_the_scan(spark):
    text = _plan(experiments.user_ctr(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(time)" in text or "PushedFilters: [IsNotNull(exp_group)" in text
    assert "GreaterThanOrEqual(time" in text
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp,exp_group:int>" in text


def test_order_kpis_read_only_needed_columns(spark):
    text = _plan(orders.median_delivery_time(spark, data_dir()))
    assert "ReadSchema: struct<id:bigint,created_at:timestamp,shipped_at:timestamp>" in text


def test_no_python_udfs_in_hot_paths(spark):
    for df in (
        experiments.welch_ttest_ctr(spark, data_dir()),
        experiments.mann_whitney_ctr(spark, data_dir()),
        report.top_posts(spark, data_dir()),
    ):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_resampling_draws_attach_group_sizes_without_a_join(spark):
    text = _plan(experiments.resample_users(spark, data_dir()))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Range (" in text


def test_age_band_tests_read_only_needed_columns(spark):
    text = _plan(experiments.ctr_tests_by_age_band(spark, data_dir()))
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp,exp_group:int,age:int>" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_stream_metrics_hold_no_per_window_user_sets(spark):
    from tally.streaming.metrics import read_stream, stream_bucket_metrics

    d = data_dir()
    df = stream_bucket_metrics(read_stream(spark, d, "feed_actions"), read_stream(spark, d, "message_actions"))
    text = df._jdf.queryExecution().analyzed().toString()
    assert "collect_set" not in text
    assert text.count("Aggregate [") >= 2
