"""Absent groups, empty ranges, reloads, exact percentages and other machines' time zones."""

import datetime as dt
import json
import math
import os
import subprocess
import sys
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tally.functions.numeric import floor_div, truncated_percent
from tally.jobs import cohorts, etl, experiments, monitoring, orders
from tally.plans import cohorts as cohort_plan
from tally.plans import experiments as plan
from tally.plans import orders as order_plan
from tally.sources import EXACT_CSV, read_table

UNITS = "exp_group int, user_id long, likes long, views long, ctr double"

SCRIPT = """
import json, sys
from pyspark.sql import SparkSession
from tally.jobs import etl, experiments, monitoring, report
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
jobs = [etl.user_feed_daily, experiments.group_ctr, report.daily_active_users, monitoring.interval_metrics]
print("ROWS " + json.dumps([sorted(job(spark, sys.argv[1]).selectExpr("to_json(struct(*))").toPandas().iloc[:, 0]) for job in jobs]))
"""


def test_results_do_not_depend_on_the_time_zone_of_the_machine():
    found = []
    for zone in ("UTC", "America/New_York"):
        env = os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join([os.path.dirname(os.path.dirname(__file__)), *sys.path])}
        out = subprocess.run([sys.executable, "-c", SCRIPT, data_dir()], env=env, capture_output=True, text=True, check=True).stdout
        found.append(json.loads(out.rpartition("ROWS ")[2]))
    assert found[0] == found[1]
    assert all(found[0])


def test_period_filter_reaches_the_scan(spark):
    plan_text = etl.user_feed_daily(spark, data_dir())._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(time" in plan_text


def test_absent_control_group_keeps_its_rows(spark, scratch):
    units = spark.createDataFrame([(2, 1, 3, 9, 1 / 3), (2, 2, 0, 4, 0.0)], UNITS)
    rows = plan.linearized_likes(units, 1, 2).collect()
    assert len(rows) == 2 and all(row.linearized_likes is None for row in rows)
    assert plan.smoothed_ctr(units, prior_group=1).where("smoothed_ctr IS NULL").count() == 2
    report = experiments.ab_test_ctr_report(spark, data_dir(), a=77, b=2, out_dir=f"{scratch}/absent").collect()
    assert len(report) == 6 and all(row.n_a == 0 and row.p_value is None for row in report)
    assert {row.n_b > 0 for row in report if row.metric == "ctr"} == {True}
    empty = experiments.ab_test_ctr_report(spark, data_dir(), start="2020-01-01", end="2020-01-02", out_dir=f"{scratch}/empty").collect()
    assert len(empty) == 6 and all((row.n_a, row.n_b, row.statistic is None or row.statistic == 0) == (0, 0, True) for row in empty)


def test_segment_without_views_keeps_its_row(spark):
    rows = [("x", 1, 1, None), ("x", 2, 2, None), ("y", 1, 3, 0.5), ("y", 2, 4, 0.25)]
    values = spark.createDataFrame(rows, "os string, exp_group int, user_id long, ctr double")
    found = {(r.os, r.test): r for r in plan.two_tests(values, "ctr", "exp_group", 1, 2, by=["os"]).collect()}
    assert set(found) == {(os, test) for os in "xy" for test in ("welch", "mann_whitney")}
    assert all((found["x", test].n_a, found["x", test].n_b) == (0, 0) for test in ("welch", "mann_whitney"))
    assert found["y", "mann_whitney"].statistic == 1


def test_no_smoothing_gives_the_prior_to_users_without_views(spark):
    units = spark.createDataFrame([(1, 1, 1, 4, 0.25), (1, 2, 0, 0, None)], UNITS)
    assert {r.user_id: r.smoothed_ctr for r in plan.smoothed_ctr(units, alpha=0).collect()} == {1: 0.25, 2: 0.25}


def test_truncation_is_exact(spark):
    row = spark.range(1).select(
        truncated_percent(F.lit(29), F.lit(100)).alias("a"),
        truncated_percent(F.lit(999_999_999), F.lit(1_000_000_000)).alias("b"),
        floor_div(F.lit(1), F.lit(0)).alias("c"),
    ).first()
    assert tuple(row) == (29, 99, None)
    money = spark.range(1_000_000).select(F.when(F.col("id") == 0, 612.99).otherwise(613).cast("decimal(18,2)").alias("price"))
    assert money.agg(order_plan.truncated_mean("price").alias("mean")).first().mean == 612


def _events(installs: int, returned: int) -> list[tuple[int, int, str]]:
    day = 1_767_225_600
    return [(k, day, "install") for k in range(installs)] + [(k, day + 86_400, "login") for k in range(returned)]


def test_retention_percentage_and_empty_periods(spark):
    events = spark.createDataFrame(_events(100, 29), "player_id long, event_timestamp long, event_name string")
    kept = cohort_plan.retention(events, [("a", "2026-01-01", "2026-01-01")]).first()
    assert (kept.installs, kept.returned, kept.retention_pct) == (100, 29, 29)
    none = cohort_plan.retention(events, [("a", "2020-01-01", "2020-01-02"), ("b", "2020-02-01", "2020-02-02")])
    test = cohort_plan.two_proportion_ztest(none, "a", "b").first()
    assert (test.z, test.p_value) == (None, None)


def _exact_tail(N: int, K: int, n: int, k: int) -> float:
    ways = sum(math.comb(K, j) * math.comb(N - K, n - j) for j in range(k, min(n, K) + 1))
    return float(Fraction(ways, math.comb(N, n)))


def _cohorts(spark, sizes: list[tuple[int, int]]):
    """Events and payments of cohorts on successive days, each with (players, payers)."""
    players = None
    for day, (n, k) in enumerate(sizes):
        rows = spark.range(n).selectExpr(f"id + {day * 10_000_000} AS player_id", f"1767225600 + {day} * 86400 AS event_timestamp", f"id < {k} AS pays")
        players = rows if players is None else players.union(rows)
    events = players.selectExpr("player_id", "event_timestamp", "'install' AS event_name")
    return events, players.where("pays").selectExpr("player_id", "event_timestamp", "CAST(1 AS DECIMAL(18,2)) AS inapp_size")


def test_payer_probability_matches_exact_arithmetic(spark):
    sizes = [(60, 9), (40, 0), (300, 80), (200, 12), (1, 1)]
    N, K = sum(n for n, _ in sizes), sum(k for _, k in sizes)
    rows = cohort_plan.payer_overlap_probability(*_cohorts(spark, sizes)).orderBy("segment").collect()
    for row, (n, k) in zip(rows, sizes, strict=True):
        assert math.isclose(row.p_at_least, _exact_tail(N, K, n, k), rel_tol=1e-8)


def test_payer_probability_of_very_large_cohorts(spark):
    low, high, rest = cohort_plan.payer_overlap_probability(*_cohorts(spark, [(200_000, 5_000), (200_000, 20_000), (200_000, 12_500)])).orderBy("segment").collect()
    assert low.p_at_least == 1
    assert high.p_at_least < 1e-12
    assert 0.4 < rest.p_at_least < 0.6


def test_reloaded_day_without_feed_rows_is_emptied(spark, scratch):
    for name in ("feed_actions", "message_actions"):
        rows = read_table(spark, data_dir(), name)
        rows.write.parquet(f"{scratch}/full/{name}.parquet")
        rows.where("time < '2026-03-29' OR time >= '2026-03-30'").write.parquet(f"{scratch}/gap/{name}.parquet")
    days = dict(start="2026-03-28", end="2026-03-30", table_dir=f"{scratch}/slices")
    first = {r.day for r in etl.daily_slices_load(spark, f"{scratch}/full", **days).select("day").distinct().collect()}
    again = {r.day for r in etl.daily_slices_load(spark, f"{scratch}/gap", **days).select("day").distinct().collect()}
    assert first - again == {dt.date(2026, 3, 29)}


def test_slices_come_from_one_aggregate(spark):
    from tally.plans import etl as etl_plan

    counters = ", ".join(f"{c} long" for c in etl_plan.COUNTERS)
    profile = spark.createDataFrame([], f"day date, age int, gender int, os string, {counters}")
    assert etl_plan.daily_slices(profile)._jdf.queryExecution().optimizedPlan().toString().count("Generate") == 1


def test_repeated_alert_run_replaces_its_rows(spark, scratch):
    for _ in range(2):
        rows = monitoring.metric_alerts(spark, data_dir(), out_dir=scratch)
    assert rows.count() == 6


def test_event_load_writes_few_files_a_date(spark, scratch):
    cohorts.ingest_player_events(spark, data_dir(), out_dir=scratch)
    for folder in (name for name in os.listdir(scratch) if name.startswith("event_date=")):
        assert len([name for name in os.listdir(f"{scratch}/{folder}") if name.endswith(".parquet")]) == 1


@pytest.mark.parametrize(
    "column, value", [("item_total", "1.239"), ("item_total", "12345678901234567.00"), ("created_at", "12:30"), ("created_at", "soon"), ("id", "1.5"), ("rating", "3000000000"), ("total_weight", "1,5")]
)
def test_order_csv_load_refuses_values_that_don_t_fit(spark, scratch, column, value):
    table = read_table(spark, data_dir("odd"), "delivery_orders").limit(5)
    table.withColumns({name: F.col(name).cast("string") for name in table.columns}).withColumn(column, F.lit(value)).write.options(**EXACT_CSV).csv(f"{scratch}/csv")
    with pytest.raises(Exception, match="is no|not a timestamp"):
        orders.load_order_csv(spark, f"{scratch}/csv", out_dir=f"{scratch}/table")


def test_order_csv_load_finds_columns_by_name(spark, scratch):
    table = read_table(spark, data_dir("odd"), "delivery_orders").limit(50)
    text = table.withColumns({name: F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") for name, kind in table.dtypes if kind == "timestamp"})
    text.select(*sorted(table.columns, reverse=True)).write.options(**EXACT_CSV).csv(f"{scratch}/csv")
    loaded = orders.load_order_csv(spark, f"{scratch}/csv", out_dir=f"{scratch}/table")
    assert loaded.dtypes == table.dtypes and sorted(map(repr, loaded.collect())) == sorted(map(repr, table.collect()))
    with pytest.raises(ValueError, match="expected"):
        text.drop("city").write.options(**EXACT_CSV).csv(f"{scratch}/less")
        orders.load_order_csv(spark, f"{scratch}/less")


def test_order_csv_load_changes_no_value(spark, scratch):
    orders_table = read_table(spark, data_dir("odd"), "delivery_orders")
    # Made-up city names with everything that CSV treats specially.
    odd = ["", " a ", 'say "x"', "a,b", "back\\slash\\", "two\nlines", "\\N", '"', "Ёж", None]
    cities = F.array(*[F.lit(name) for name in odd])
    table = orders_table.withColumn("city", F.element_at(cities, F.pmod("id", F.lit(len(odd))).cast("int") + 1)).withColumn("platform", F.lit(None).cast("string"))
    times = [name for name, kind in table.dtypes if kind == "timestamp"]
    text = table.withColumns({name: F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") for name in times})
    text.write.options(**EXACT_CSV).csv(f"{scratch}/csv")
    loaded = orders.load_order_csv(spark, f"{scratch}/csv", out_dir=f"{scratch}/table")
    assert loaded.dtypes == table.dtypes
    assert loaded.exceptAll(table).count() == 0 and table.exceptAll(loaded).count() == 0
