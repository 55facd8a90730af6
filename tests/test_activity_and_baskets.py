"""Sessions, first days, rolling audiences, suggestions and experiment checks on small cases worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tally.jobs import activity as jobs
from tally.plans import activity, baskets, cohorts, experiments, report
from tally.sources import SCHEMAS, read_table

T0 = dt.datetime(2026, 3, 1, 23, 50, tzinfo=dt.timezone.utc)


def _feed(spark, rows):
    """Feed rows from (user, minutes after T0, action)."""
    return spark.createDataFrame([(u, 1, action, T0 + dt.timedelta(minutes=m), 0, 30, 1, "iOS") for u, m, action in rows], SCHEMAS["feed_actions"])


def _messages(spark, rows):
    return spark.createDataFrame([(u, to, T0 + dt.timedelta(minutes=m)) for u, m, to in rows], SCHEMAS["message_actions"])


def test_sessions_end_after_more_than_the_pause(spark):
    feed = _feed(spark, [(1, 0, "view"), (1, 30, "like"), (1, 30, "like"), (1, 90.1, None), (2, 5, "Like")])
    messages = _messages(spark, [(1, 60, 7), (1, 91, None), (3, 0, 1)])
    found = {(r.user_id, (r.session_start.astimezone(dt.timezone.utc) - T0) / dt.timedelta(minutes=1)): r for r in activity.app_sessions(feed, messages).collect()}
    assert {key: (r.likes, r.views, r.messages) for key, r in found.items()} == {(1, 0): (2, 1, 1), (1, 90.1): (0, 0, 0), (2, 5): (0, 0, 0), (3, 0): (0, 0, 1)}
    assert found[1, 0].session_end - found[1, 0].session_start == dt.timedelta(minutes=60)
    assert activity.app_sessions(feed, messages, dt.timedelta(0)).where("user_id = 1").count() == 5
    assert activity.app_sessions(feed.limit(0), messages.limit(0)).count() == 0


def test_a_very_busy_user_is_added_up_before_the_shuffle(spark):
    """One user with nearly all rows: tasks send one row a slot, not one an event."""
    times = spark.range(200_000).select(F.lit(1).cast("long").alias("user_id"), F.timestamp_micros(F.col("id") * 10_000_000).alias("time"))
    feed = times.withColumn("action", F.lit("view"))
    (session,) = activity.app_sessions(feed, _messages(spark, []).select("user_id", "time", "receiver_id")).collect()
    assert session.views == 200_000
    sessions = activity.app_sessions(feed.where("pmod(unix_micros(time), 3600000000) < 60000000"), _messages(spark, []))
    assert sessions.count() == 556 and sessions.agg(F.max("views")).first()[0] == 6


def test_first_days_don_t_depend_on_the_loads(spark, scratch):
    feed, messages = _feed(spark, [(1, 0, "view"), (1, 15, "view"), (2, 20, None)]), _messages(spark, [(1, 12, None), (3, 0, 1)])
    expected = {1: ("2026-03-01", "2026-03-02"), 2: ("2026-03-02", None), 3: (None, "2026-03-01")}
    late_first, late_last = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    late = feed.where(F.col("time") < F.lit(T0 + dt.timedelta(minutes=1)))
    for path, loads in ((late_first, [late, feed]), (late_last, [feed.exceptAll(late), late, feed])):
        for load in loads:
            jobs.load_first_days(path, load, messages)
        stored = spark.read.parquet(path)
        assert {r.user_id: tuple(str(d) if d else None for d in r[1:]) for r in activity.earliest_days(stored).collect()} == expected
        before = stored.count()
        jobs.load_first_days(path, feed, messages)
        assert spark.read.parquet(path).count() == before


def test_first_days_give_the_report_s_new_users(spark):
    d = data_dir("odd")
    counts = {r.first_feed_day: r["count"] for r in jobs.user_first_days(spark, d).groupBy("first_feed_day").count().collect()}
    for row in report.new_users_by_day(read_table(spark, d, "feed_actions"), "2026-03-07").collect():
        assert counts.get(row[0], 0) == row[1]


def test_rolling_audience_is_close_to_exact_counts(spark):
    d = data_dir("sf0.1")
    days = read_table(spark, d, "feed_actions").select(F.to_date("time").alias("day"), "user_id").distinct().toPandas()
    users = days.groupby("day")["user_id"].agg(set).to_dict()
    found = jobs.rolling_active_users(spark, d).collect()
    assert {row.day for row in found} == set(users)
    errors = []
    for row in found:
        week = [users.get(row.day - dt.timedelta(days=k), set()) for k in range(7)]
        month = [users.get(row.day.replace(day=k + 1), set()) for k in range(row.day.day)]
        exact = [len(set().union(*part)) for part in (week[:1], week, month)]
        errors.append([estimate / count - 1 for estimate, count in zip(row[1:], exact)])
    assert all(abs(error) < 0.05 for row in errors for error in row)


def test_suggestions_of_the_smallest_case(spark):
    lines = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (2, 3), (3, 1), (4, 9)]
    table = spark.createDataFrame([(order, item, 0) for order, item in lines], SCHEMAS["order_items"])
    found = {(r.item_id, r["rank"]): (r.suggested_id, r.together, round(r.overlap, 4)) for r in baskets.basket_suggestions(table).collect()}
    assert found == {(1, 1): (2, 2, 0.6667), (1, 2): (3, 1, 0.3333), (2, 1): (1, 2, 0.6667), (2, 2): (3, 1, 0.5), (3, 1): (2, 1, 0.5), (3, 2): (1, 1, 0.3333)}
    assert baskets.basket_suggestions(table, 1).count() == 3


def test_adjusted_test_of_known_pairs(spark):
    pairs = [("a", 1.0, 2.0), ("a", 2.0, 3.0), ("a", 3.0, 5.0), ("b", 2.0, 4.0), ("b", 3.0, 6.0), ("b", 4.0, 6.0)]
    values = spark.createDataFrame(pairs, "arm string, x double, y double")
    rows = {row.metric: row for row in experiments.adjusted_test(values).collect()}
    assert rows["adjusted_ctr"].t == pytest.approx(-1.194702, abs=1e-6)
    plain, adjusted = (tuple(row)[1:] for row in experiments.adjusted_test(values.withColumn("x", F.lit(None).cast("double"))).collect())
    assert plain == pytest.approx(adjusted) and plain == pytest.approx(tuple(rows["ctr"])[1:])
    assert [row.p_value for row in experiments.adjusted_test(values.limit(0)).collect()] == [None, None]


def test_split_of_known_sizes(spark):
    users = [(k, group) for group, size in enumerate((90, 110, 100)) for k in range(1000 * group, 1000 * group + size)] + [(9999, 0), (9999, 2), (5, 7)]
    feed = spark.createDataFrame([(u, 1, None, T0, g, 30, 1, "iOS") for u, g in users], SCHEMAS["feed_actions"])
    rows = experiments.split_check(feed, "2026-03-01", "2026-03-01", (0, 1, 2)).orderBy("exp_group").collect()
    assert [(r.users, r.mixed_users) for r in rows] == [(90, 1), (110, 0), (100, 1)]
    assert rows[0].chi_square == pytest.approx(2) and rows[0].p_value == pytest.approx(0.367879, abs=1e-6)
    assert [tuple(r)[1:] for r in experiments.split_check(feed, "2026-04-01", "2026-04-01", (0, 1)).collect()] == [(0, 0, 0.0, None, None)] * 2
    assert experiments.split_check(feed, "2026-03-01", "2026-03-01", (1,)).first().p_value is None


def test_cohort_report_of_a_few_players(spark):
    day = 86_400
    events = [(1, 0, "install"), (1, day, "login"), (1, day + 5, "login"), (1, 2 * day, "install"), (2, 10, "install"), (2, 7 * day, "login"), (3, 3 * day, "login"), (4, 7 * day, "install")]
    events = spark.createDataFrame(events, SCHEMAS["player_events"])
    payments = spark.createDataFrame([(-5, 4, 1), (9, 2, 1), (9, 2, 1), (day, 1, 3)], "event_timestamp long, inapp_size int, player_id long")
    rows = {str(r.cohort_day): tuple(r)[1:] for r in cohorts.cohort_report(events, payments).collect()}
    assert rows == {"1970-01-01": (2, 1, 1, None, 1, 4, 2.0), "1970-01-08": (1, None, None, None, 0, 0, 0.0)}
