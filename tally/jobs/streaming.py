"""Streaming jobs: closed-bucket metrics and their alerts, run until the input is consumed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tally.session import output_dir, prepare
from tally.streaming.alerts import JUDGED_COLUMNS, METRICS_SCHEMA, run_alert_stream
from tally.streaming.gap_filled import run_gap_filled_stream
from tally.streaming.metrics import DEFAULT_DELAY, run_metrics_stream

JUDGED_SCHEMA = "metric string, bucket_start timestamp, value double, low double, up double, is_alert boolean"


def _finish(query) -> None:
    """Wait until a stream has read all that is there, however long it takes; its failure is raised here."""
    query.awaitTermination()


def _closed_buckets(spark: SparkSession, metrics_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(metrics_dir).drop("batch_id")
    except AnalysisException:
        # No bucket has closed yet.
        return spark.createDataFrame([], METRICS_SCHEMA)


def stream_interval_metrics(
    spark: SparkSession, tables_dir: str, delay: str = DEFAULT_DELAY, out_dir: str | None = None
) -> DataFrame:
    """Stream both tables into the metrics table and return its closed buckets.

    Re-running with the same ``out_dir`` resumes from the checkpoint.
    """
    prepare(spark)
    root = output_dir(spark, "stream_metrics", out_dir)
    _finish(run_metrics_stream(spark, tables_dir, f"{root}/metrics", f"{root}/checkpoint", delay))
    return _closed_buckets(spark, f"{root}/metrics")


def stream_interval_metrics_gap_filled(
    spark: SparkSession, tables_dir: str, delay: str = DEFAULT_DELAY, out_dir: str | None = None
) -> DataFrame:
    """Stream both tables into a metrics table in which closed buckets without events have zeros.

    Re-running with the same ``out_dir`` resumes from the checkpoint.
    """
    prepare(spark)
    root = output_dir(spark, "stream_metrics_gap_filled", out_dir)
    _finish(run_gap_filled_stream(spark, tables_dir, root, f"{root}/checkpoint", delay))
    return _closed_buckets(spark, f"{root}/metrics")


def stream_alerts(
    spark: SparkSession,
    tables_dir: str,
    delay: str = DEFAULT_DELAY,
    a: float = 4.0,
    n: int = 6,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the metrics, then judge every newly closed bucket; return all judgements.

    Writes ``metrics``, ``history``, ``judged`` and ``alerts`` tables under
    the output folder, each stream with its own checkpoint.
    """
    prepare(spark)
    root = output_dir(spark, "stream_alerts", out_dir)
    _finish(run_metrics_stream(spark, tables_dir, f"{root}/metrics", f"{root}/metrics_checkpoint", delay))
    _finish(run_alert_stream(spark, f"{root}/metrics", root, f"{root}/alerts_checkpoint", a, n))
    try:
        return spark.read.parquet(f"{root}/judged").select(*JUDGED_COLUMNS)
    except AnalysisException:
        # No bucket has closed yet, so nothing was judged.
        return spark.createDataFrame([], JUDGED_SCHEMA)
