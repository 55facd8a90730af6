"""Jobs on users' activity in the app: sessions, stored first days, and rolling audiences."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.jobs import _sql
from tally.jobs._common import tables
from tally.plans import activity as plan
from tally.session import output_dir
from tally.sources import append_table

PAUSE = dt.timedelta(minutes=30)
FIRST_DAYS = "user_id bigint, first_feed_day date, first_message_day date"
SKETCHES = "day date, users binary"


def app_sessions(spark: SparkSession, tables_dir: str, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Visits to the app: activity without a pause of more than ``pause``."""
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    return plan.app_sessions(feed, messages, pause)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that grows by appending; without rows before the first of them."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_first_days(table_dir: str, feed: DataFrame, messages: DataFrame) -> None:
    """Take arriving events into the table of first days at ``table_dir``.

    Reads the stored table but no earlier events, and appends only users and days that are news. A repeated
    load therefore adds nothing, and one that failed halfway can be run again.
    """
    known = plan.earliest_days(_stored(feed.sparkSession, table_dir, FIRST_DAYS))
    append_table(plan.earlier_days(plan.first_days(feed, messages), known), table_dir)


def user_first_days(spark: SparkSession, tables_dir: str, loads: int = 3, out_dir: str | None = None) -> DataFrame:
    """Each user's first day in the feed and in the messenger, kept in a table that takes in events as they come.

    The events arrive in ``loads`` parts, each with rows of all days.
    """
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    path = output_dir(spark, "first_days", out_dir)
    part = F.pmod(F.xxhash64("user_id", "time"), F.lit(loads))
    for load in range(loads):
        load_first_days(path, feed.where(part == load), messages.where(part == load))
    return plan.earliest_days(_stored(spark, path, FIRST_DAYS))


def load_daily_sketches(table_dir: str, feed: DataFrame) -> None:
    """Add summaries of arriving feed events to those stored at ``table_dir``; late rows count on their own day."""
    append_table(plan.daily_sketches(feed), table_dir)


def rolling_active_users(spark: SparkSession, tables_dir: str, loads: int = 3, out_dir: str | None = None) -> DataFrame:
    """Daily, weekly and monthly audience for every day, from stored daily summaries.

    The events arrive in ``loads`` parts and are read once. Repeating a load doesn't change an estimate.
    """
    (feed,) = tables(spark, tables_dir, "feed_actions")
    path = output_dir(spark, "audience_sketches", out_dir)
    part = F.pmod(F.xxhash64("user_id", "time"), F.lit(loads))
    for load in range(loads):
        load_daily_sketches(path, feed.where(part == load))
    return plan.rolling_active_users(_stored(spark, path, SKETCHES))


# ---------------------------------------------------------------- reference SQL (DuckDB)

APP_SESSIONS_SQL = f"""WITH ev AS (
  SELECT user_id, {_sql.utc('time')} AS t, action = 'like' AS l, action = 'view' AS v, false AS m FROM feed_actions
  UNION ALL SELECT user_id, {_sql.utc('time')}, false, false, receiver_id IS NOT NULL FROM message_actions),
cut AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY t)),
num AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY t) AS s FROM cut)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) FILTER (WHERE l) AS likes,
       count(*) FILTER (WHERE v) AS views, count(*) FILTER (WHERE m) AS messages
FROM num GROUP BY user_id, s"""
USER_FIRST_DAYS_SQL = f"""SELECT user_id, CAST(min(f) AS DATE) AS first_feed_day, CAST(min(m) AS DATE) AS first_message_day FROM (
  SELECT user_id, {_sql.utc('time')} AS f, NULL AS m FROM feed_actions
  UNION ALL SELECT user_id, NULL, {_sql.utc('time')} FROM message_actions) GROUP BY user_id"""

REFERENCE_SQL = {"app_sessions": APP_SESSIONS_SQL, "user_first_days": USER_FIRST_DAYS_SQL}
