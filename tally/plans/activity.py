"""What users do in the app over time: sessions, first days, and audiences from daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.timefuncs import utc_date

SKETCH_BITS = 14


def app_sessions(feed: DataFrame, messages: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's feed and messenger activity, cut wherever nothing happens for more than ``pause``.

    Events are first added up in slots as long as the pause. Two events in one slot always belong to
    one session, so only slots have to be put in order. A user has as many slots as fit into
    the time covered, however many events there are, and those are added up before the shuffle.
    """
    nothing = F.lit(None).cast("boolean")
    events = feed.select(
        "user_id", "time", (F.col("action") == "like").alias("like"), (F.col("action") == "view").alias("view"), nothing.alias("message")
    ).union(messages.select("user_id", "time", nothing, nothing, F.col("receiver_id").isNotNull()))
    micros = F.unix_micros("time")
    width = max(1, pause // dt.timedelta(microseconds=1))
    counts = ("like", "view", "message")
    slots = events.groupBy("user_id", (micros - F.pmod(micros, F.lit(width))).alias("slot")).agg(
        F.min(micros).alias("start"), F.max(micros).alias("end"), *[F.count_if(name).alias(name) for name in counts]
    )
    in_order = Window.partitionBy("user_id").orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("end").over(in_order) > width, F.lit(True))
    numbered = slots.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.timestamp_micros(F.min("start")).alias("session_start"),
        F.timestamp_micros(F.max("end")).alias("session_end"),
        F.sum("like").alias("likes"),
        F.sum("view").alias("views"),
        F.sum("message").alias("messages"),
    ).drop("session")


def first_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each user's earliest UTC date in the feed and of a sent message, among the given rows."""
    none = F.lit(None).cast("date")
    days = feed.select("user_id", utc_date("time").alias("feed"), none.alias("message"))
    days = days.union(messages.select("user_id", none, utc_date("time")))
    return days.groupBy("user_id").agg(F.min("feed").alias("first_feed_day"), F.min("message").alias("first_message_day"))


def earliest_days(table: DataFrame) -> DataFrame:
    """A stored table of first days, to which rows were added over time, with one row a user."""
    names = ("first_feed_day", "first_message_day")
    return table.groupBy("user_id").agg(*[F.min(name).alias(name) for name in names])


def earlier_days(found: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``found`` with a user or a day that ``known`` doesn't have yet."""
    joined = found.alias("found").join(known.alias("known"), "user_id", "left")
    news = F.lit(False)
    for name in ("first_feed_day", "first_message_day"):
        new, old = F.col(f"found.{name}"), F.col(f"known.{name}")
        news |= new.isNotNull() & (old.isNull() | (new < old))
    return joined.where(news).select("user_id", "found.first_feed_day", "found.first_message_day")


def daily_sketches(feed: DataFrame) -> DataFrame:
    """A mergeable summary of each UTC date's distinct users, of a few kilobytes (HyperLogLog)."""
    return feed.groupBy(utc_date("time").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users of each day, of the seven dates up to it, and of its month so far.

    Works on stored summaries, of which a day may have several. Days without one have no row.
    """
    days = sketches.groupBy("day").agg(F.hll_union_agg("users").alias("users"))

    def periods(last_day, name: str) -> DataFrame:
        """Every day's summary counts for the periods that end on the dates from it to ``last_day``."""
        spread = days.select(F.explode(F.sequence("day", last_day)).alias("day"), "users")
        return spread.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias(name))

    found = days.select("day", F.hll_sketch_estimate("users").alias("day_users"))
    return found.join(periods(F.date_add("day", 6), "week_users"), "day").join(periods(F.last_day("day"), "month_users"), "day")
