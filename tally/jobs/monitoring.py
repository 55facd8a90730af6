"""Monitoring jobs: interval metrics, interquartile bands and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.jobs import _sql
from tally.jobs._common import tables
from tally.plans import monitoring as plan
from tally.session import output_dir
from tally.sources import empty_partitions, overwrite_partitions

# The moment an alert run looks at: the last evening of the sample month.
AS_OF = "2026-03-30 23:00:00"


def interval_metrics(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Six app metrics per closed 15-minute bucket since yesterday's midnight."""
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    return plan.interval_metrics(feed, messages, as_of)


def interval_metrics_gap_filled(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Interval metrics with every bucket of the window present."""
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    return plan.interval_metrics_gap_filled(feed, messages, as_of)


def iqr_bands(spark: SparkSession, tables_dir: str, as_of=AS_OF, a: float = 4.0, n: int = 6) -> DataFrame:
    """Centred-smoothed interquartile bands of the six metrics over the alert window."""
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    wide = plan.interval_metrics(feed, messages, as_of)
    return plan.iqr_bands(plan.metrics_long(wide), a, n)


def metric_alerts(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, a: float = 4.0, n: int = 6, out_dir: str | None = None
) -> DataFrame:
    """Alert run: judge the latest closed bucket of each metric and store the rows under ``as_of``.

    A repeated run for the same moment replaces its own rows.
    """
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    wide = plan.interval_metrics(feed, messages, as_of)
    rows = plan.latest_alerts(plan.iqr_bands(plan.metrics_long(wide), a, n))
    path = output_dir(spark, "metric_alerts", out_dir)
    rows = rows.withColumn("as_of", F.lit(str(as_of)))
    # Partitions without new rows aren't replaced, so what a former run for this moment stored goes first.
    empty_partitions(rows, path, "as_of", [as_of])
    overwrite_partitions(rows, path, ["as_of"])
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .where(F.col("as_of") == str(as_of))
        .select("metric", "bucket_start", "value", "previous_value", "change", "low", "up", "is_alert", "message")
    )


def alert_backtest(spark: SparkSession, tables_dir: str, a: float = 4.0, n: int = 6) -> DataFrame:
    """Flag every bucket of the whole history with causal bands (only earlier data)."""
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    wide = plan.bucket_metrics(feed, messages)
    return plan.flag_all(plan.iqr_bands(plan.metrics_long(wide), a, n, causal=True))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_START, _END = (t.isoformat(sep=" ") for t in plan.monitoring_window(AS_OF))
_T = _sql.utc("time")


def _buckets_sql(where: str) -> str:
    """``wide`` CTE: buckets with both feed and message rows."""
    return f"""fb AS (SELECT time_bucket(INTERVAL 15 MINUTES, {_T}) AS bucket_start, count(DISTINCT user_id) AS uniq_users,
              count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
       FROM feed_actions {where} GROUP BY 1),
mb AS (SELECT time_bucket(INTERVAL 15 MINUTES, {_T}) AS bucket_start, count(DISTINCT user_id) AS uniq_message_users,
              count(receiver_id) AS messages_amount
       FROM message_actions {where} GROUP BY 1),
wide AS (SELECT bucket_start, CAST(bucket_start AS DATE) AS date, strftime(bucket_start, '%H:%M') AS hm,
                uniq_users, likes, views, CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr,
                uniq_message_users, messages_amount
         FROM fb JOIN mb USING (bucket_start))"""


_WINDOW = f"WHERE {_T} >= TIMESTAMP '{_START}' AND {_T} < TIMESTAMP '{_END}'"


def _bands_sql(before: int, after: int) -> str:
    """``bands`` CTE over ``wide``: a = 4, n = 6, smoothing over rows -before..+after."""
    metrics = ["uniq_users", "uniq_message_users", "likes", "views", "messages_amount", "ctr"]
    unpivot = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, bucket_start, CAST({m} AS DOUBLE) AS value FROM wide" for m in metrics
    )
    frame = "PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING"
    after_clause = f"{after} FOLLOWING" if after else "CURRENT ROW"
    smooth = f"PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN {before} PRECEDING AND {after_clause}"
    return f"""long AS ({unpivot}),
q AS (SELECT *, CASE WHEN count(value) OVER ({frame}) = 6 THEN quantile_cont(value, 0.25) OVER ({frame}) END AS q25,
             CASE WHEN count(value) OVER ({frame}) = 6 THEN quantile_cont(value, 0.75) OVER ({frame}) END AS q75 FROM long),
raw AS (SELECT *, q75 + 4 * (q75 - q25) AS up_raw, q25 - 4 * (q75 - q25) AS low_raw FROM q),
bands AS (SELECT metric, bucket_start, value, avg(low_raw) OVER ({smooth}) AS low, avg(up_raw) OVER ({smooth}) AS up
          FROM raw)"""


INTERVAL_METRICS_SQL = f"WITH {_buckets_sql(_WINDOW)} SELECT * FROM wide"
INTERVAL_METRICS_GAP_FILLED_SQL = f"""WITH {_buckets_sql(_WINDOW)},
grid AS (SELECT g AS bucket_start FROM generate_series(TIMESTAMP '{_START}', TIMESTAMP '{_END}' - INTERVAL 15 MINUTES,
                                                       INTERVAL 15 MINUTES) s(g))
SELECT bucket_start, CAST(bucket_start AS DATE) AS date, strftime(bucket_start, '%H:%M') AS hm,
       coalesce(uniq_users, 0) AS uniq_users, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
       CASE WHEN coalesce(views, 0) = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS ctr,
       coalesce(uniq_message_users, 0) AS uniq_message_users, coalesce(messages_amount, 0) AS messages_amount
FROM grid LEFT JOIN fb USING (bucket_start) LEFT JOIN mb USING (bucket_start)"""
IQR_BANDS_SQL = f"WITH {_buckets_sql(_WINDOW)}, {_bands_sql(3, 2)} SELECT * FROM bands"
ALERT_BACKTEST_SQL = f"""WITH {_buckets_sql('')}, {_bands_sql(3, 0)}
SELECT *, coalesce(value > up OR value < low, false) AS is_alert FROM bands"""

REFERENCE_SQL = {
    "interval_metrics": INTERVAL_METRICS_SQL,
    "interval_metrics_gap_filled": INTERVAL_METRICS_GAP_FILLED_SQL,
    "iqr_bands": IQR_BANDS_SQL,
    "alert_backtest": ALERT_BACKTEST_SQL,
}
