"""Weekly product report on the feed and the messenger.

A report date D covers the six dates D-5..D; rows after the end of D are
ignored everywhere. First-seen dates and monthly audiences are computed over
all history up to D before any period filter, so the period filter is never
moved below those aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.numeric import round_ratio_half_even
from tally.functions.timefuncs import as_date, day_end, day_start
from tally.operators.relational import join_by_rank, top_k, with_row


def _upto(df: DataFrame, report_day) -> DataFrame:
    return df.where(F.col("time") < day_end(report_day))


def _period(report_day) -> tuple[dt.date, dt.date]:
    d = as_date(report_day)
    return d - dt.timedelta(days=5), d


def daily_active_users(feed: DataFrame) -> DataFrame:
    """Distinct users per UTC day, whatever the action."""
    return feed.groupBy(F.to_date("time").alias("day")).agg(F.count_distinct("user_id").alias("dau"))


def approx_daily_active_users(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day (about 1% relative error).

    Each task keeps a fixed-size sketch per day instead of the set of users,
    so memory does not grow with the audience.
    """
    return feed.groupBy(F.to_date("time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("dau_approx")
    )


def monthly_active_users(feed: DataFrame) -> DataFrame:
    """Distinct users per calendar month; months of different years stay apart."""
    return feed.groupBy(
        F.year("time").cast("int").alias("year"), F.month("time").cast("int").alias("month")
    ).agg(F.count_distinct("user_id").alias("mau"))


def stickiness(feed: DataFrame, report_day) -> DataFrame:
    """DAU / MAU (two decimals, halves to even) for the dates D-5..D that have feed rows.

    MAU counts the whole calendar month up to the end of D; only the months
    the period touches are read.
    """
    first, last = _period(report_day)
    month_start = dt.date(first.year, first.month, 1)
    rows = feed.where((F.col("time") >= day_start(month_start)) & (F.col("time") < day_end(last)))
    mau = monthly_active_users(rows)
    dau = (
        rows.where(F.col("time") >= day_start(first))
        .groupBy(F.to_date("time").alias("day"))
        .agg(F.count_distinct("user_id").alias("dau"))
        .withColumn("year", F.year("day"))
        .withColumn("month", F.month("day"))
    )
    return dau.join(F.broadcast(mau), on=["year", "month"], how="inner").select(
        "day",
        F.col("dau").cast("long"),
        F.col("mau").cast("long"),
        round_ratio_half_even("dau", "mau", 2).alias("stickiness"),
    )


def _week_rows(df: DataFrame, report_day) -> DataFrame:
    """Rows after 00:00 of D-6 (strictly) and before the end of D."""
    d = as_date(report_day)
    return df.where((F.col("time") > day_start(d - dt.timedelta(days=6))) & (F.col("time") < day_end(d)))


def top_posts(feed: DataFrame, report_day, k: int = 20, order_by: str = "views") -> DataFrame:
    """The k top posts of the week having at least one like and one view.

    Ordered by ``order_by`` (views, likes or the unrounded ctr) descending, then post_id; ctr is rounded to two decimals,
    halves to even. A viral post does not skew the aggregate: it is combined
    map-side before the shuffle.
    """
    orders = {"views": F.col("views"), "likes": F.col("likes"), "ctr": F.col("likes") / F.col("views")}
    if order_by not in orders:
        raise ValueError(f"order_by must be one of {', '.join(orders)}, not {order_by!r}")
    per_post = (
        _week_rows(feed, report_day)
        .groupBy("post_id")
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .where((F.col("likes") > 0) & (F.col("views") > 0))
    )
    ranked = top_k(per_post, [orders[order_by].desc(), F.col("post_id").asc()], k)
    return ranked.select(
        "rank",
        "post_id",
        F.col("likes").cast("long"),
        F.col("views").cast("long"),
        round_ratio_half_even("likes", "views", 2).alias("ctr"),
    )


def top_senders(messages: DataFrame, report_day, k: int = 20) -> DataFrame:
    """The k users who sent the most messages with a recipient in the week."""
    per_user = _week_rows(messages, report_day).groupBy("user_id").agg(F.count("receiver_id").alias("messages"))
    ranked = top_k(per_user, [F.col("messages").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank", "user_id", F.col("messages").cast("long"))


def first_feed_days(feed: DataFrame, report_day) -> DataFrame:
    """Each user's earliest feed date over all history up to the end of D."""
    return _upto(feed, report_day).groupBy("user_id").agg(F.to_date(F.min("time")).alias("first_day"))


def _new_in_period(feed: DataFrame, report_day) -> DataFrame:
    first, last = _period(report_day)
    return first_feed_days(feed, report_day).where(F.col("first_day").between(F.lit(first), F.lit(last)))


def new_users_by_day(feed: DataFrame, report_day) -> DataFrame:
    """Users whose first feed day is each of the dates D-5..D."""
    return (
        _new_in_period(feed, report_day)
        .groupBy(F.col("first_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def _senders(messages: DataFrame, report_day) -> DataFrame:
    return _upto(messages, report_day).select("user_id").distinct()


def new_users_with_messages(feed: DataFrame, messages: DataFrame, report_day) -> DataFrame:
    """New feed users of D-5..D who sent at least one message up to the end of D (a semi join)."""
    new = _new_in_period(feed, report_day).join(_senders(messages, report_day), on="user_id", how="left_semi")
    return new.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_users_with_messages"))


def new_users_feed_only(feed: DataFrame, messages: DataFrame, report_day) -> DataFrame:
    """New feed users of D-5..D who sent no message up to the end of D (an anti join)."""
    new = _new_in_period(feed, report_day).join(_senders(messages, report_day), on="user_id", how="left_anti")
    return new.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_users_feed_only"))


def daily_activity(feed: DataFrame, messages: DataFrame, report_day, days: int = 7) -> DataFrame:
    """Message and feed rows per date, for the latest ``days`` dates that have both."""
    actions = _upto(feed, report_day).groupBy(F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("actions"))
    sent = _upto(messages, report_day).groupBy(F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    both = sent.join(actions, on="day", how="inner")
    return both.orderBy(F.col("day").desc()).limit(days).select(
        "day", F.col("messages").cast("long"), F.col("actions").cast("long")
    )


def leaderboard(posts: DataFrame, senders: DataFrame) -> DataFrame:
    """Top posts and top senders side by side by rank; sender columns null past the sender list."""
    return join_by_rank(posts, senders.select("rank", "user_id", "messages")).select(
        "rank", "post_id", "likes", "views", "ctr", "user_id", "messages"
    )


def report_summary(feed: DataFrame, messages: DataFrame, report_day, k: int = 20) -> DataFrame:
    """One row: period start, new-user totals, and the top post and top sender of the week.

    New users are split once with a left join to the sender list, so the
    with-messages and feed-only totals always add up to the new-user total.
    """
    first, _ = _period(report_day)
    flagged = _new_in_period(feed, report_day).join(
        _senders(messages, report_day).withColumn("_sent", F.lit(True)), on="user_id", how="left"
    )
    totals = flagged.agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("_sent").isNotNull()).alias("new_users_with_messages"),
        F.count_if(F.col("_sent").isNull()).alias("new_users_feed_only"),
    )
    post = top_posts(feed, report_day, 1).select(
        F.col("post_id").alias("top_post_id"), F.col("views").alias("top_post_views")
    )
    sender = top_senders(messages, report_day, 1).select(
        F.col("user_id").alias("top_sender_id"), F.col("messages").alias("top_sender_messages")
    )
    one = feed.sparkSession.range(1).select(F.lit(first).alias("period_start"))
    return (
        with_row(one, totals)
        .join(post, F.lit(True), "left")
        .join(sender, F.lit(True), "left")
        .select(
            "period_start",
            F.col("new_users").cast("long"),
            F.col("new_users_with_messages").cast("long"),
            F.col("new_users_feed_only").cast("long"),
            "top_post_id",
            "top_post_views",
            "top_sender_id",
            "top_sender_messages",
        )
    )


