"""Small hand-built inputs with known answers, including odd rows (nulls, ties, repeats)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tally.operators.relational import bin_right_closed, equal_width_bin
from tally.plans import cohorts, etl, experiments, monitoring, orders, report


def _values(spark, a, b):
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b]
    return spark.createDataFrame(rows, "arm string, v double")


def test_welch_worked_case(spark):
    r = experiments.welch_test(_values(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10, 12]), "v", "arm", "a", "b").first()
    assert (r.n_a, r.n_b) == (5, 6)
    assert r.t == pytest.approx(-2.376354, abs=1e-6)
    assert r.df == pytest.approx(6.972256, abs=1e-6)
    assert r.p_value == pytest.approx(0.049284, abs=1e-6)


def test_welch_swapping_groups_negates_t(spark):
    df = _values(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10, 12])
    ab = experiments.welch_test(df, "v", "arm", "a", "b").first()
    ba = experiments.welch_test(df, "v", "arm", "b", "a").first()
    assert ab.t == pytest.approx(-ba.t)
    assert ab.p_value == pytest.approx(ba.p_value)


def test_welch_nulls_for_small_or_constant_groups(spark):
    one = experiments.welch_test(_values(spark, [1.0], [2, 3]), "v", "arm", "a", "b").first()
    assert one.t is None and one.df is None and one.p_value is None
    flat = experiments.welch_test(_values(spark, [2, 2], [2, 2, 2]), "v", "arm", "a", "b").first()
    assert flat.t is None and flat.p_value is None
    empty = experiments.welch_test(_values(spark, [], []), "v", "arm", "a", "b").first()
    assert empty.n_a == 0 and empty.p_value is None


def test_mann_whitney_and_superiority_worked_case(spark):
    df = _values(spark, [1, 2, 2, 3, 5], [2, 3, 4, 6])
    mw = experiments.mann_whitney(df, "v", "arm", "a", "b").first()
    assert (mw.wins, mw.ties, mw.u) == (4, 3, 5.5)
    assert mw.z == pytest.approx(1.000869, abs=1e-6)
    assert mw.p_value == pytest.approx(0.316890, abs=1e-6)
    ps = experiments.prob_superiority(df, "v", "arm", "a", "b").first()
    assert (ps.wins, ps.ties, ps.pairs) == (4, 3, 20)
    assert ps.p_a_greater == pytest.approx(0.2)


def test_mann_whitney_u_sums_to_pairs(spark):
    df = _values(spark, [1, 2, 2, 3, 5, 5, 7], [2, 3, 4, 6, 5])
    ab = experiments.mann_whitney(df, "v", "arm", "a", "b").first()
    ba = experiments.mann_whitney(df, "v", "arm", "b", "a").first()
    assert ab.u + ba.u == pytest.approx(7 * 5)


def test_mann_whitney_all_tied_has_no_z(spark):
    r = experiments.mann_whitney(_values(spark, [1, 1], [1, 1, 1]), "v", "arm", "a", "b").first()
    assert r.z is None and r.p_value is None


def test_smoothed_and_linearized_worked_cases(spark):
    units = spark.createDataFrame(
        [(0, 1, 1, 10), (0, 2, 3, 10), (1, 3, 4, 10), (1, 4, 6, 10)], "exp_group int, user_id long, likes long, views long"
    ).withColumn("ctr", F.col("likes") / F.col("views"))
    lin = {r.user_id: r.linearized_likes for r in experiments.linearized_likes(units, 0, 1).collect()}
    assert lin == pytest.approx({1: -1.0, 2: 1.0, 3: 2.0, 4: 4.0})
    own = {r.user_id: r.linearized_likes for r in experiments.linearized_likes(units, 0, 1, "own").collect()}
    assert own == pytest.approx({1: -1.0, 2: 1.0, 3: -1.0, 4: 1.0})
    one = spark.createDataFrame([(0, 1, 4, 10), (0, 2, 0, 0)], "exp_group int, user_id long, likes long, views long")
    # pooled prior of group 0 is 4 / 10 = 0.4; a user with no views gets exactly the prior
    s = {r.user_id: r.smoothed_ctr for r in experiments.smoothed_ctr(one, 5.0).collect()}
    assert s[1] == pytest.approx((4 + 5 * 0.4) / 15)
    assert s[2] == pytest.approx(0.4)


def test_iqr_bands_and_alert_worked_case(spark):
    series = [10, 12, 11, 13, 12, 14, 13, 100]
    start = dt.datetime(2026, 3, 1)
    rows = [("m", start + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(series)]
    long = spark.createDataFrame(rows, "metric string, bucket_start timestamp, value double")
    bands = monitoring.iqr_bands(long).orderBy("bucket_start").collect()
    assert all(b.low is None and b.up is None for b in bands[:4])
    assert (bands[4].low, bands[4].up) == pytest.approx((5.25, 18.75))
    for b in bands[5:]:
        assert (b.low, b.up) == pytest.approx((6.625, 17.875))
    alert = monitoring.latest_alerts(monitoring.iqr_bands(long)).first()
    assert alert.is_alert and alert.change == pytest.approx(6.692308, abs=1e-6)
    for last, flagged in ((1.0, True), (17.875, False)):
        changed = long.withColumn("value", F.when(F.col("value") == 100.0, F.lit(last)).otherwise(F.col("value")))
        assert monitoring.latest_alerts(monitoring.iqr_bands(changed)).first().is_alert is flagged


def test_age_bands_are_right_closed(spark):
    ages = [0, 18, 19, 32, 33, 40, 41, 150, 151, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.band for r in df.select(bin_right_closed(F.col("age"), etl.AGE_EDGES, etl.AGE_LABELS).alias("band")).collect()]
    labels = etl.AGE_LABELS
    assert got == [None, labels[0], labels[1], labels[1], labels[2], labels[2], labels[3], labels[3], None, None]


def test_equal_width_bin_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "v double")
    got = [r.b for r in df.select(equal_width_bin(F.col("v"), F.lit(0.0), F.lit(1.0), 4).alias("b")).collect()]
    assert got == [1, 3, 4]
    flat = [r.b for r in df.select(equal_width_bin(F.col("v"), F.lit(1.0), F.lit(1.0), 4).alias("b")).collect()]
    assert flat == [1, 1, 1]


def _messages(spark, pairs):
    t = dt.datetime(2026, 3, 29, 12)
    return spark.createDataFrame([(s, r, t) for s, r in pairs], "user_id long, receiver_id long, time timestamp")


def test_user_messaging_daily_worked_case(spark):
    msgs = _messages(spark, [(1, 2), (1, 2), (2, 1), (3, 1)])
    inner = {r.user_id: r for r in etl.user_messaging_daily(msgs, "2026-03-29").collect()}
    assert set(inner) == {1, 2}
    assert (inner[1].messages_sent, inner[1].users_sent, inner[1].messages_received, inner[1].users_received) == (2, 1, 2, 2)
    assert (inner[2].messages_sent, inner[2].users_sent, inner[2].messages_received, inner[2].users_received) == (1, 1, 2, 1)
    full = {r.user_id: r for r in etl.user_messaging_daily(msgs, "2026-03-29", how="full").collect()}
    assert set(full) == {1, 2, 3} and full[3].messages_received is None


def test_message_to_oneself_counts_on_both_sides(spark):
    r = etl.user_messaging_daily(_messages(spark, [(5, 5), (5, None)]), "2026-03-29").first()
    assert (r.messages_sent, r.users_sent, r.messages_received, r.users_received) == (1, 1, 1, 1)


ORDER_SCHEMA = "id long, user_id long, state string, created_at timestamp, shipped_at timestamp, total_cost decimal(18,2)"


def test_active_customers_and_share(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, 1), (2, 2), (3, 2), (4, 3), (5, 3), (6, 3), (6, 3)]  # the last row repeats an order
    df = spark.createDataFrame([(i, u, "delivered", t, None, None) for i, u in rows], ORDER_SCHEMA)
    assert [(r.user_id, r.orders) for r in orders.active_customers(df).collect()] == [(3, 3)]
    share = orders.active_customer_share(df).first()
    assert (share.customers, share.active, share.share_pct) == (3, 1, 33)


def test_median_delivery_and_paid_share(spark):
    from decimal import Decimal

    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, 1, "delivered", t, t + dt.timedelta(seconds=1), Decimal("0")),
        (2, 1, "delivered", t, t + dt.timedelta(seconds=4), Decimal("99")),
        (3, 2, "canceled", t, None, None),
    ]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    m = orders.median_delivery_time(df.withColumn("starts_at", F.col("created_at"))).first()
    assert (m.orders_timed, m.median_seconds) == (2, 2.5)
    p = orders.paid_delivery_share(df).first()
    assert (p.paid, p.orders, p.share_pct) == (1, 3, 33)


def _events(spark, rows):
    epoch = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp()
    return spark.createDataFrame(
        [(p, int(epoch + day * 86400 + sec), name) for p, day, sec, name in rows],
        "player_id long, event_timestamp long, event_name string",
    )


def test_retention_distinct_and_literal(spark):
    ev = _events(spark, [(1, 0, 10, "install"), (2, 0, 20, "install")] + [(1, 1, s, "login") for s in (1, 2, 3)])
    periods = [("p", "2026-02-01", "2026-02-01")]
    d = cohorts.retention(ev, periods).first()
    assert (d.installs, d.returned, d.retention_pct) == (2, 1, 50)
    lit = cohorts.retention(ev, periods, distinct=False).first()
    assert (lit.installs, lit.returned, lit.retention_pct) == (2, 3, 150)


def test_two_proportion_ztest_worked_case(spark):
    ret = spark.createDataFrame([("a", 100, 40), ("b", 100, 30)], "period string, installs long, returned long")
    r = cohorts.two_proportion_ztest(ret, "a", "b").first()
    assert r.z == pytest.approx(1.482499, abs=1e-6)
    assert r.p_value == pytest.approx(0.069104, abs=1e-6)


def test_cohort_cumulative_revenue_worked_case(spark):
    from decimal import Decimal

    ev = _events(spark, [(1, 0, 5, "install"), (1, 3, 5, "install")])
    epoch = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp()
    pays = spark.createDataFrame(
        [(int(epoch + 100), Decimal("5.00"), 1), (int(epoch + 2 * 86400), Decimal("7.00"), 1), (int(epoch - 86400), Decimal("9.00"), 1)],
        "event_timestamp long, inapp_size decimal(18,2), player_id long",
    )
    rows = cohorts.cohort_cumulative_revenue(ev, pays).orderBy("day_offset").collect()
    assert [r.day_offset for r in rows] == [0, 1, 2]
    assert [float(r.cumulative_revenue) for r in rows] == [5.0, 5.0, 12.0]


def test_hypergeometric_worked_case(spark):
    # 30 installing players, 7 of them paying; a cohort of 5 holds 4 payers.
    rows = [(p, 0 if p < 5 else 1, 0, "install") for p in range(30)]
    ev = _events(spark, rows)
    payers = [0, 1, 2, 3, 10, 11, 12]
    epoch = int(dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp())
    pays = spark.createDataFrame([(epoch, 1, p) for p in payers], "event_timestamp long, inapp_size int, player_id long")
    r = cohorts.payer_overlap_probability(ev, pays).where(F.col("n") == 5).first()
    assert r.k == 4
    assert r.p_exact == pytest.approx(805 / 142506, rel=1e-9)
    assert r.p_at_least == pytest.approx(826 / 142506, rel=1e-9)


def test_round_half_even_on_exact_halves(spark):
    from tally.functions.numeric import round_ratio_half_even

    df = spark.createDataFrame([(1, 8), (3, 8), (57, 200), (1, 3), (0, 5), (1, 0)], "a long, b long")
    got = [r.x for r in df.select(round_ratio_half_even("a", "b", 2).alias("x")).collect()]
    assert got == [0.12, 0.38, 0.28, 0.33, 0.0, None]


def test_resample_draws_are_seeded_and_sized(spark):
    units = spark.createDataFrame(
        [(g, u, float(u % 7) / 7) for g in (1, 2) for u in range(g * 10, g * 10 + 13)], "exp_group int, user_id long, ctr double"
    )
    a = experiments.resample_users(units, n=17, replicates=9, seed=5)
    b = experiments.resample_users(units.repartition(7), n=17, replicates=9, seed=5)
    rows_a, rows_b = sorted(a.collect()), sorted(b.collect())
    assert rows_a == rows_b
    assert len(rows_a) == 2 * 17 * 9
    for r in rows_a:
        assert r.exp_group * 10 <= r.user_id < r.exp_group * 10 + 13


def test_poisson_bootstrap_weights_have_mean_one(spark):
    units = spark.createDataFrame([(1, u, 1, 1) for u in range(400)], "exp_group int, user_id long, likes long, views long")
    boot = experiments.poisson_bootstrap(units, replicates=50, seed=1)
    assert boot.count() == 50
    assert all(r.ctr == 1.0 for r in boot.collect())
    from tally.functions.draws import poisson_weight, unit_uniform

    w = spark.range(20000).select(poisson_weight(unit_uniform(9, F.col("id"))).alias("w"))
    stats = w.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v")).first()
    assert abs(stats.m - 1) < 0.03 and abs(stats.v - 1) < 0.05
    assert not math.isnan(stats.m)


def test_top_posts_order(spark):
    at = dt.datetime(2026, 3, 7, 12)
    counts = {1: (1, 9), 2: (4, 8), 3: (3, 4), 4: (0, 20)}  # post: likes, views
    rows = [(post, action, at) for post, (likes, views) in counts.items() for action in ["like"] * likes + ["view"] * views]
    feed = spark.createDataFrame(rows, "post_id long, action string, time timestamp")
    top = lambda **order: [row.post_id for row in report.top_posts(feed, "2026-03-07", **order).orderBy("rank").collect()]
    assert top() == top(order_by="views") == [1, 2, 3]
    assert top(order_by="likes") == [2, 3, 1]
    assert top(order_by="ctr") == [3, 2, 1]
    with pytest.raises(ValueError, match="order_by"):
        top(order_by="shares")
