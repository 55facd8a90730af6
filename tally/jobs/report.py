"""Weekly report jobs on the feed and the messenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.jobs import _sql
from tally.jobs._common import tables
from tally.plans import report as plan
from tally.session import output_dir
from tally.sources import write_csv, write_table

# Report date of a typical run: the first week of the sample month.
REPORT_DAY = "2026-03-07"


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.daily_active_users(feed)


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.monthly_active_users(feed)


def approx_daily_active_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.approx_daily_active_users(feed, rsd)


def stickiness(spark: SparkSession, tables_dir: str, report_day=REPORT_DAY) -> DataFrame:
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.stickiness(feed, report_day)


def top_posts(spark: SparkSession, tables_dir: str, report_day=REPORT_DAY, k: int = 20, order_by: str = "views") -> DataFrame:
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.top_posts(feed, report_day, k, order_by)


def top_senders(spark: SparkSession, tables_dir: str, report_day=REPORT_DAY, k: int = 20) -> DataFrame:
    (messages,) = tables(spark, tables_dir, "message_actions")
    return plan.top_senders(messages, report_day, k)


def new_users_by_day(spark: SparkSession, tables_dir: str, report_day=REPORT_DAY) -> DataFrame:
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.new_users_by_day(feed, report_day)


def new_users_with_messages(spark: SparkSession, tables_dir: str, report_day=REPORT_DAY) -> DataFrame:
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    return plan.new_users_with_messages(feed, messages, report_day)


def new_users_feed_only(spark: SparkSession, tables_dir: str, report_day=REPORT_DAY) -> DataFrame:
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    return plan.new_users_feed_only(feed, messages, report_day)


def daily_activity(spark: SparkSession, tables_dir: str, report_day=REPORT_DAY, days: int = 7) -> DataFrame:
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    return plan.daily_activity(feed, messages, report_day, days)


def report_leaderboard(
    spark: SparkSession, tables_dir: str, report_day=REPORT_DAY, k: int = 20, out_dir: str | None = None
) -> DataFrame:
    """Top posts and top senders side by side, exported as a CSV file with a header."""
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    board = plan.leaderboard(plan.top_posts(feed, report_day, k), plan.top_senders(messages, report_day, k))
    path = write_table(board, output_dir(spark, "leaderboard", out_dir))
    stored = spark.read.parquet(path)
    write_csv(stored.orderBy("rank"), f"{path}-csv")
    return stored


def weekly_report(
    spark: SparkSession, tables_dir: str, report_day=REPORT_DAY, k: int = 20, out_dir: str | None = None
) -> DataFrame:
    """The whole weekly report: leaderboard CSV, chart tables and the summary row.

    Writes ``leaderboard.csv``, ``stickiness``, ``daily_activity`` and
    ``summary`` under the output folder and returns the stored summary row.
    """
    feed, messages = tables(spark, tables_dir, "feed_actions", "message_actions")
    root = output_dir(spark, "weekly_report", out_dir)
    board = plan.leaderboard(plan.top_posts(feed, report_day, k), plan.top_senders(messages, report_day, k))
    write_csv(board.orderBy("rank"), f"{root}/leaderboard.csv")
    write_table(plan.stickiness(feed, report_day), f"{root}/stickiness")
    write_table(plan.daily_activity(feed, messages, report_day), f"{root}/daily_activity")
    write_table(plan.report_summary(feed, messages, report_day), f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_D = REPORT_DAY
_END = _sql.next_day(_D)
_FIRST = _sql.days_before(_D, 5)
_WEEK_START = _sql.days_before(_D, 6)
_T = _sql.utc("time")
_FEED = f"f AS (SELECT *, {_T} AS t FROM feed_actions WHERE {_T} < TIMESTAMP '{_END}')"
_MSG = f"m AS (SELECT *, {_T} AS t FROM message_actions WHERE {_T} < TIMESTAMP '{_END}')"
_NEW = f"""first_days AS (SELECT user_id, CAST(min(t) AS DATE) AS first_day FROM f GROUP BY user_id),
new AS (SELECT * FROM first_days WHERE first_day BETWEEN DATE '{_FIRST}' AND DATE '{_D}'),
senders AS (SELECT DISTINCT user_id FROM m)"""


def _round2(num: str, den: str) -> str:
    """num / den to two decimals, halves to even, on integer counts."""
    q = f"(({num}) * 100 // ({den}))"
    r = f"(({num}) * 100 - {q} * ({den}))"
    up = f"CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({q} + {up}) / 100.0 END"


DAILY_ACTIVE_USERS_SQL = f"SELECT CAST({_T} AS DATE) AS day, count(DISTINCT user_id) AS dau FROM feed_actions GROUP BY 1"
MONTHLY_ACTIVE_USERS_SQL = f"""SELECT CAST(year({_T}) AS INTEGER) AS year, CAST(month({_T}) AS INTEGER) AS month,
       count(DISTINCT user_id) AS mau FROM feed_actions GROUP BY 1, 2"""
STICKINESS_SQL = f"""WITH {_FEED},
mau AS (SELECT year(t) AS y, month(t) AS mo, count(DISTINCT user_id) AS mau FROM f GROUP BY 1, 2),
dau AS (SELECT CAST(t AS DATE) AS day, count(DISTINCT user_id) AS dau FROM f
        WHERE t >= TIMESTAMP '{_FIRST}' GROUP BY 1)
SELECT day, dau, mau, {_round2('dau', 'mau')} AS stickiness
FROM dau JOIN mau ON year(day) = y AND month(day) = mo"""
TOP_POSTS_SQL = f"""WITH {_FEED},
p AS (SELECT post_id, count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
      FROM f WHERE t > TIMESTAMP '{_WEEK_START}' GROUP BY post_id HAVING likes > 0 AND views > 0)
SELECT CAST(row_number() OVER (ORDER BY views DESC, post_id) AS INTEGER) AS rank, post_id, likes, views,
       {_round2('likes', 'views')} AS ctr
FROM p ORDER BY views DESC, post_id LIMIT 20"""
TOP_SENDERS_SQL = f"""WITH {_MSG},
s AS (SELECT user_id, count(receiver_id) AS messages FROM m WHERE t > TIMESTAMP '{_WEEK_START}' GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, user_id) AS INTEGER) AS rank, user_id, messages
FROM s ORDER BY messages DESC, user_id LIMIT 20"""
NEW_USERS_BY_DAY_SQL = f"""WITH {_FEED}, {_MSG}, {_NEW}
SELECT first_day AS day, count(*) AS new_users FROM new GROUP BY 1"""
NEW_USERS_WITH_MESSAGES_SQL = f"""WITH {_FEED}, {_MSG}, {_NEW}
SELECT first_day AS day, count(*) AS new_users_with_messages FROM new SEMI JOIN senders USING (user_id) GROUP BY 1"""
NEW_USERS_FEED_ONLY_SQL = f"""WITH {_FEED}, {_MSG}, {_NEW}
SELECT first_day AS day, count(*) AS new_users_feed_only FROM new ANTI JOIN senders USING (user_id) GROUP BY 1"""
DAILY_ACTIVITY_SQL = f"""WITH {_FEED}, {_MSG},
a AS (SELECT CAST(t AS DATE) AS day, count(*) AS actions FROM f GROUP BY 1),
s AS (SELECT CAST(t AS DATE) AS day, count(*) AS messages FROM m GROUP BY 1)
SELECT day, messages, actions FROM s JOIN a USING (day) ORDER BY day DESC LIMIT 7"""
REPORT_LEADERBOARD_SQL = f"""WITH posts AS ({TOP_POSTS_SQL}), senders AS ({TOP_SENDERS_SQL})
SELECT rank, post_id, likes, views, ctr, user_id, messages FROM posts LEFT JOIN senders USING (rank)"""
WEEKLY_REPORT_SQL = f"""WITH {_FEED}, {_MSG}, {_NEW},
posts AS ({TOP_POSTS_SQL}), top_senders AS ({TOP_SENDERS_SQL}),
totals AS (SELECT count(*) AS new_users,
                  count(*) FILTER (WHERE user_id IN (SELECT user_id FROM senders)) AS new_users_with_messages,
                  count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM senders)) AS new_users_feed_only FROM new)
SELECT DATE '{_FIRST}' AS period_start, new_users, new_users_with_messages, new_users_feed_only,
       (SELECT post_id FROM posts WHERE rank = 1) AS top_post_id, (SELECT views FROM posts WHERE rank = 1) AS top_post_views,
       (SELECT user_id FROM top_senders WHERE rank = 1) AS top_sender_id,
       (SELECT messages FROM top_senders WHERE rank = 1) AS top_sender_messages
FROM totals"""

REFERENCE_SQL = {
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "monthly_active_users": MONTHLY_ACTIVE_USERS_SQL,
    "stickiness": STICKINESS_SQL,
    "top_posts": TOP_POSTS_SQL,
    "top_senders": TOP_SENDERS_SQL,
    "new_users_by_day": NEW_USERS_BY_DAY_SQL,
    "new_users_with_messages": NEW_USERS_WITH_MESSAGES_SQL,
    "new_users_feed_only": NEW_USERS_FEED_ONLY_SQL,
    "daily_activity": DAILY_ACTIVITY_SQL,
    "report_leaderboard": REPORT_LEADERBOARD_SQL,
    "weekly_report": WEEKLY_REPORT_SQL,
}
