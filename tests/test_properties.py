"""Properties that must hold for any input, checked on generated data."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.timefuncs import parse_timestamp
from tally.operators.relational import histogram
from tally.plans import cohorts, experiments

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
small_values = st.lists(st.integers(min_value=0, max_value=6), min_size=0, max_size=25)


def _arms(spark, a, b):
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b]
    return spark.createDataFrame(rows, "arm string, v double")


@SETTINGS
@given(a=small_values, b=small_values)
def test_rank_counts_match_brute_force(spark, a, b):
    r = experiments.mann_whitney(_arms(spark, a, b), "v", "arm", "a", "b").first()
    wins = sum(1 for x in a for y in b if x > y)
    ties = sum(1 for x in a for y in b if x == y)
    assert (r.n_a, r.n_b, r.wins, r.ties) == (len(a), len(b), wins, ties)
    back = experiments.mann_whitney(_arms(spark, a, b), "v", "arm", "b", "a").first()
    assert r.u + back.u == pytest.approx(len(a) * len(b))


@SETTINGS
@given(a=st.lists(st.floats(min_value=-5, max_value=5), min_size=2, max_size=15),
       b=st.lists(st.floats(min_value=-5, max_value=5), min_size=2, max_size=15))
def test_welch_swap_negates_t(spark, a, b):
    df = _arms(spark, a, b)
    ab = experiments.welch_test(df, "v", "arm", "a", "b").first()
    ba = experiments.welch_test(df, "v", "arm", "b", "a").first()
    if ab.t is None:
        assert ba.t is None
    else:
        assert ab.t == pytest.approx(-ba.t, abs=1e-9)
        assert 0.0 <= ab.p_value <= 1.0


@SETTINGS
@given(events=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 4), st.sampled_from(["install", "login"])), max_size=40))
def test_distinct_retention_is_a_share(spark, events):
    epoch = int(dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame(
        [(p, epoch + d * 86400 + 60, name) for p, d, name in events] or [(0, epoch, "other")],
        "player_id long, event_timestamp long, event_name string",
    )
    r = cohorts.retention(df, [("p", "2026-02-01", "2026-02-05")]).first()
    assert 0 <= r.returned <= r.installs
    if r.installs:
        assert 0.0 <= r.retention <= 1.0


@SETTINGS
@given(values=st.lists(st.floats(min_value=0, max_value=3), min_size=1, max_size=30), bins=st.integers(1, 6))
def test_histogram_counts_every_value_once(spark, values, bins):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    rows = histogram(df, "v", bins, by=["g"]).collect()
    assert len(rows) == bins
    assert sum(r["count"] for r in rows) == len(values)


def test_seeded_draws_survive_repartitioning(spark):
    units = spark.range(500).select(
        (F.col("id") % 2 + 1).cast("int").alias("exp_group"), F.col("id").alias("user_id"),
        F.lit(1).cast("long").alias("likes"), (F.col("id") % 5).alias("views"),
    ).withColumn("ctr", F.col("likes") / F.col("views"))
    one = sorted(experiments.poisson_bootstrap(units, 20, 3).collect())
    other = sorted(experiments.poisson_bootstrap(units.repartition(13), 20, 3).collect())
    assert one == other


def test_parse_timestamp_strict_and_lenient(spark):
    df = spark.createDataFrame([("2026-03-01 10:00:00",), ("not a time",)], "t string")
    lenient = [r.ts for r in df.select(parse_timestamp("t", strict=False).alias("ts")).collect()]
    assert lenient == [dt.datetime(2026, 3, 1, 10), None]
    with pytest.raises(Exception):
        df.select(parse_timestamp("t")).collect()
