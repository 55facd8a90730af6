"""Daily ETL jobs: per-user counters and the age, gender and OS slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.timefuncs import as_date, date_lit, day_end, day_start, utc_date
from tally.jobs import _sql
from tally.jobs._common import tables
from tally.plans import etl as plan
from tally.session import output_dir
from tally.sources import empty_partitions, overwrite_partitions
from tally.sources.schemas import DAILY_SLICES

# The day of a nightly run, and a three-day backfill range.
DAY = "2026-03-29"
LOAD_START, LOAD_END = "2026-03-28", "2026-03-30"

_PROFILE = [
    "day", "user_id", "age", "gender", "os", "likes", "views",
    "messages_received", "messages_sent", "users_received", "users_sent",
]


def user_feed_daily(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.user_feed_daily(feed, day)


def user_messaging_daily(spark: SparkSession, tables_dir: str, day=DAY, how: str = "inner") -> DataFrame:
    (messages,) = tables(spark, tables_dir, "message_actions")
    return plan.user_messaging_daily(messages, day, day, how)


def _profile(spark, tables_dir, start, end) -> DataFrame:
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    return plan.user_daily_profile(
        plan.user_feed_daily(feed, start, end), plan.user_messaging_daily(messages, start, end, "inner")
    )


def user_daily_profile(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    return _profile(spark, tables_dir, day, day).select(*_PROFILE)


def slice_by_age(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    return plan.slice_by_age(_profile(spark, tables_dir, day, day))


def slice_by_gender(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    return plan.slice_by_gender(_profile(spark, tables_dir, day, day))


def slice_by_os(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    return plan.slice_by_os(_profile(spark, tables_dir, day, day))


def daily_slices_load(
    spark: SparkSession, tables_dir: str, start=LOAD_START, end=LOAD_END, table_dir: str | None = None
) -> DataFrame:
    """Build the slices of each day in [start, end] and load them into a day-partitioned table.

    Only the loaded days' partitions are replaced, so a retried or repeated
    load gives the same table and other days stay untouched. A loaded day without feed
    rows is left without rows.
    """
    slices = plan.daily_slices(_profile(spark, tables_dir, start, end))
    path = output_dir(spark, "daily_slices", table_dir)
    overwrite_partitions(slices, path, ["day"])
    (feed,) = tables(spark, tables_dir, "feed_actions")
    found = feed.where((F.col("time") >= day_start(start)) & (F.col("time") < day_end(end))).select(utc_date("time").alias("day"))
    with_rows = {row.day for row in found.distinct().collect()}
    first, last = as_date(start), as_date(end)
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    empty_partitions(slices, path, "day", [day for day in days if day not in with_rows])
    stored = spark.read.schema(DAILY_SLICES).parquet(path)
    return stored.where(F.col("day").between(date_lit(start), date_lit(end))).select(
        "day", "slice", "metric_values", *plan.COUNTERS
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_T = _sql.utc("time")
_COUNTERS = ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in plan.COUNTERS)
AGE_BAND_SQL = (
    "CASE WHEN age > 0 AND age <= 18 THEN 'до 18' WHEN age > 18 AND age <= 32 THEN '18-32' "
    "WHEN age > 32 AND age <= 40 THEN '32-45' WHEN age > 40 AND age <= 150 THEN '45+' END"
)
GENDER_LABEL_SQL = "CASE WHEN gender = 0 THEN 'М' WHEN gender = 1 THEN 'Ж' ELSE CAST(gender AS VARCHAR) END"


def _profile_sql(start: str, end: str) -> str:
    return f"""fd AS (
  SELECT CAST({_T} AS DATE) AS day, user_id, age, gender, os,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE {_T} >= TIMESTAMP '{start}' AND {_T} < TIMESTAMP '{_sql.next_day(end)}' GROUP BY ALL),
m AS (SELECT CAST({_T} AS DATE) AS day, * FROM message_actions
      WHERE {_T} >= TIMESTAMP '{start}' AND {_T} < TIMESTAMP '{_sql.next_day(end)}'),
sent AS (SELECT day, user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
         FROM m GROUP BY day, user_id),
recv AS (SELECT day, receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
         FROM m WHERE receiver_id IS NOT NULL GROUP BY day, receiver_id),
md AS (SELECT * FROM sent JOIN recv USING (day, user_id)),
profile AS (SELECT fd.day, fd.user_id, age, gender, os, likes, views, messages_received, messages_sent, users_received, users_sent
            FROM fd LEFT JOIN md ON fd.day = md.day AND fd.user_id = md.user_id)"""


def _slices_sql(start: str, end: str) -> str:
    return f"""WITH {_profile_sql(start, end)},
age_rows AS (SELECT day, {AGE_BAND_SQL} AS metric_values, {_COUNTERS} FROM profile WHERE {AGE_BAND_SQL} IS NOT NULL GROUP BY ALL),
age_cells AS (SELECT DISTINCT day, label AS metric_values FROM profile,
              (VALUES ('до 18'), ('18-32'), ('32-45'), ('45+')) l(label))
SELECT day, 'gender' AS slice, {GENDER_LABEL_SQL} AS metric_values, {_COUNTERS} FROM profile WHERE gender IS NOT NULL GROUP BY ALL
UNION ALL
SELECT c.day, 'age', c.metric_values, {', '.join(f'coalesce({c}, 0)' for c in plan.COUNTERS)}
FROM age_cells c LEFT JOIN age_rows r ON c.day = r.day AND c.metric_values = r.metric_values
UNION ALL
SELECT day, 'os', os, {_COUNTERS} FROM profile WHERE os IS NOT NULL GROUP BY ALL"""


USER_FEED_DAILY_SQL = f"WITH {_profile_sql(DAY, DAY)} SELECT * FROM fd"
USER_MESSAGING_DAILY_SQL = f"""WITH {_profile_sql(DAY, DAY)}
SELECT day, user_id, messages_sent, users_sent, messages_received, users_received FROM md"""
USER_DAILY_PROFILE_SQL = f"WITH {_profile_sql(DAY, DAY)} SELECT * FROM profile"
SLICE_BY_AGE_SQL = f"""SELECT day, metric_values, {', '.join(plan.COUNTERS)} FROM ({_slices_sql(DAY, DAY)}) WHERE slice = 'age'"""
SLICE_BY_GENDER_SQL = f"""SELECT day, metric_values, {', '.join(plan.COUNTERS)} FROM ({_slices_sql(DAY, DAY)})
WHERE slice = 'gender'"""
SLICE_BY_OS_SQL = f"""SELECT day, metric_values, {', '.join(plan.COUNTERS)} FROM ({_slices_sql(DAY, DAY)}) WHERE slice = 'os'"""
DAILY_SLICES_LOAD_SQL = _slices_sql(LOAD_START, LOAD_END)

REFERENCE_SQL = {
    "user_feed_daily": USER_FEED_DAILY_SQL,
    "user_messaging_daily": USER_MESSAGING_DAILY_SQL,
    "user_daily_profile": USER_DAILY_PROFILE_SQL,
    "slice_by_age": SLICE_BY_AGE_SQL,
    "slice_by_gender": SLICE_BY_GENDER_SQL,
    "slice_by_os": SLICE_BY_OS_SQL,
    "daily_slices_load": DAILY_SLICES_LOAD_SQL,
}
