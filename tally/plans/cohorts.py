"""Game cohorts: installs, day-N retention, revenue by day and by days since registration.

Events carry UTC epoch seconds; a day is the UTC date of the event. Player
activity is first reduced to one row per (player, day) with install and login
row counts, so matching an install day with a login N days later is a single
equi-join on (player, day + N) and never multiplies raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.numeric import ratio, truncated_percent
from tally.functions.stats import log_choose, normal_upper_p
from tally.functions.timefuncs import as_date, date_grid, epoch_seconds_date
from tally.operators.relational import with_row

INSTALL, LOGIN = "install", "login"


def _epoch(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def _between_days(events: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Rows whose UTC day lies in [first, last], as a range on the raw seconds (pushed to the scan)."""
    if first is not None:
        events = events.where(F.col("event_timestamp") >= F.lit(_epoch(first)))
    if last is not None:
        events = events.where(F.col("event_timestamp") < F.lit(_epoch(last + dt.timedelta(days=1))))
    return events


def player_days(events: DataFrame, first=None, last=None) -> DataFrame:
    """One row per (player_id, day): install rows and login rows that day (repeats counted)."""
    first = as_date(first) if first is not None else None
    last = as_date(last) if last is not None else None
    return (
        _between_days(events, first, last)
        .groupBy("player_id", epoch_seconds_date("event_timestamp").alias("day"))
        .agg(
            F.count_if(F.col("event_name") == INSTALL).alias("install_rows"),
            F.count_if(F.col("event_name") == LOGIN).alias("login_rows"),
        )
    )


def day_returns(days: DataFrame, offset: int = 1) -> DataFrame:
    """Per (player, install day): install rows and login rows ``offset`` days later."""
    installs = days.where(F.col("install_rows") > 0).select("player_id", "day", "install_rows")
    logins = days.where(F.col("login_rows") > 0).select(
        "player_id", F.date_sub(F.col("day"), offset).alias("day"), "login_rows"
    )
    return installs.join(logins, on=["player_id", "day"], how="left")


def daily_installs_and_returns(events: DataFrame, start, end, offset: int = 1, distinct: bool = True) -> DataFrame:
    """Per install day in [start, end] (every date present): installs and returned.

    Distinct mode counts players; literal mode counts install rows and
    (install row, login row) pairs, so it can pass 100%.
    """
    start, end = as_date(start), as_date(end)
    days = player_days(events, start, end + dt.timedelta(days=offset))
    matched = day_returns(days, offset).where(F.col("day").between(F.lit(start), F.lit(end)))
    if distinct:
        per_day = matched.groupBy("day").agg(
            F.count(F.lit(1)).alias("installs"),
            F.count_if(F.col("login_rows") > 0).alias("returned"),
        )
    else:
        per_day = matched.groupBy("day").agg(
            F.sum("install_rows").alias("installs"),
            F.sum(F.col("install_rows") * F.coalesce(F.col("login_rows"), F.lit(0))).alias("returned"),
        )
    grid = events.sparkSession.range(1).select(date_grid(start, end))
    return grid.join(per_day, on="day", how="left").select(
        "day",
        F.coalesce(F.col("installs"), F.lit(0)).cast("long").alias("installs"),
        F.coalesce(F.col("returned"), F.lit(0)).cast("long").alias("returned"),
    )


def cohort_installs(events: DataFrame, start, end, distinct: bool = True) -> DataFrame:
    """Installs on each date of [start, end], zero-filled."""
    start, end = as_date(start), as_date(end)
    rows = _between_days(events, start, end).where(F.col("event_name") == INSTALL)
    count = F.count_distinct("player_id") if distinct else F.count(F.lit(1))
    per_day = rows.groupBy(epoch_seconds_date("event_timestamp").alias("day")).agg(count.alias("installs"))
    grid = events.sparkSession.range(1).select(date_grid(start, end))
    return grid.join(per_day, on="day", how="left").select(
        "day", F.coalesce(F.col("installs"), F.lit(0)).cast("long").alias("installs")
    )


def returning_players(events: DataFrame, start, end, offset: int = 1, distinct: bool = True) -> DataFrame:
    return daily_installs_and_returns(events, start, end, offset, distinct).select("day", "returned")


def retention(
    events: DataFrame, periods: Sequence[tuple[str, str, str]], offset: int = 1, distinct: bool = True
) -> DataFrame:
    """Day-``offset`` retention pooled over each named period (name, first day, last day)."""
    spark = events.sparkSession
    parsed = [(name, as_date(a), as_date(b)) for name, a, b in periods]
    first = min(p[1] for p in parsed)
    last = max(p[2] for p in parsed)
    daily = daily_installs_and_returns(events, first, last, offset, distinct)
    table = spark.createDataFrame(parsed, "period string, first_day date, last_day date")
    pooled = (
        F.broadcast(table)
        .join(daily, F.col("day").between(F.col("first_day"), F.col("last_day")), "left")
        .groupBy("period")
        .agg(
            F.coalesce(F.sum("installs"), F.lit(0)).cast("long").alias("installs"),
            F.coalesce(F.sum("returned"), F.lit(0)).cast("long").alias("returned"),
        )
    )
    return pooled.withColumn("retention", ratio("returned", "installs")).withColumn(
        "retention_pct", truncated_percent("returned", "installs")
    )


def daily_retention(events: DataFrame, offset: int = 1) -> DataFrame:
    """Distinct day-``offset`` retention for every date with an install."""
    matched = day_returns(player_days(events), offset)
    return (
        matched.groupBy("day")
        .agg(F.count(F.lit(1)).alias("installs"), F.count_if(F.col("login_rows") > 0).alias("returned"))
        .withColumn("retention", ratio("returned", "installs"))
    )


def two_proportion_ztest(ret: DataFrame, a: str, b: str) -> DataFrame:
    """One-sided pooled z-test that period ``a`` retains better than period ``b``."""
    row = ret.agg(
        F.max(F.when(F.col("period") == a, F.col("installs"))).alias("installs_a"),
        F.max(F.when(F.col("period") == a, F.col("returned"))).alias("returned_a"),
        F.max(F.when(F.col("period") == b, F.col("installs"))).alias("installs_b"),
        F.max(F.when(F.col("period") == b, F.col("returned"))).alias("returned_b"),
    )
    ia, ib = F.col("installs_a").cast("double"), F.col("installs_b").cast("double")
    pooled = ratio(F.col("returned_a") + F.col("returned_b"), ia + ib)
    valid = (F.col("installs_a") > 0) & (F.col("installs_b") > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(
        valid,
        (F.col("retention_a") - F.col("retention_b"))
        / F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / ia + F.lit(1.0) / ib)),
    )
    return (
        row.withColumn("retention_a", ratio("returned_a", "installs_a"))
        .withColumn("retention_b", ratio("returned_b", "installs_b"))
        .withColumn("z", z)
        .withColumn("p_value", F.when(F.col("z").isNotNull(), normal_upper_p(F.col("z"))))
        .select(
            F.col("installs_a").cast("long"),
            F.col("returned_a").cast("long"),
            F.col("installs_b").cast("long"),
            F.col("returned_b").cast("long"),
            "retention_a",
            "retention_b",
            "z",
            "p_value",
        )
    )


def daily_revenue(payments: DataFrame) -> DataFrame:
    """Exact decimal revenue and payment rows per UTC day."""
    return payments.groupBy(epoch_seconds_date("event_timestamp").alias("day")).agg(
        F.sum("inapp_size").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
    )


def registrations(events: DataFrame) -> DataFrame:
    """Each installing player's registration: the UTC date of the earliest install row."""
    return (
        events.where(F.col("event_name") == INSTALL)
        .groupBy("player_id")
        .agg(epoch_seconds_date(F.min("event_timestamp")).alias("cohort_day"))
    )


def cohort_cumulative_revenue(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue and cumulative revenue per registration cohort and day offset, zero-filled.

    Payments of players without an install row and payments dated before
    registration are left out. Each cohort's running sum is a window over at
    most (span in days) rows.
    """
    reg = registrations(events)
    # One row per payer and day before the join, so a very active payer is one row, not a hot key.
    daily = payments.groupBy("player_id", epoch_seconds_date("event_timestamp").alias("_pay_day")).agg(
        F.sum("inapp_size").alias("_amount")
    )
    paid = (
        daily.join(reg, on="player_id", how="inner")
        .withColumn("day_offset", F.datediff(F.col("_pay_day"), F.col("cohort_day")))
        .where(F.col("day_offset") >= 0)
        .groupBy("cohort_day", "day_offset")
        .agg(F.sum("_amount").alias("_revenue"))
    )
    offsets = paid.groupBy("cohort_day").agg(F.max("day_offset").alias("_last")).select(
        "cohort_day", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("day_offset")
    )
    filled = offsets.join(paid, on=["cohort_day", "day_offset"], how="left").withColumn(
        "revenue", F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(28,2)")
    )
    running = Window.partitionBy("cohort_day").orderBy("day_offset").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "cohort_day",
        F.col("day_offset").cast("int"),
        "revenue",
        F.sum("revenue").over(running).cast("decimal(28,2)").alias("cumulative_revenue"),
    )


def payer_overlap_probability(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Hypergeometric chance of each registration cohort's payer count, exactly and at least.

    N installing players of whom K paid; a cohort of n players holds k payers.
    p_exact = C(K,k) C(N-K,n-k) / C(N,n) via log-gamma. p_at_least comes from the
    smaller tail, whose terms are summed from k outward, each from the previous one
    by their ratio, inside the cohort's row: the terms for k..min(n, K) above the
    mean, else 1 minus those for 0..k-1. Terms 40 standard deviations out are below any
    double's precision, so the sum stops there, at a few terms per root of the cohort's size.
    """
    reg = registrations(events)
    payers = payments.select("player_id").distinct().withColumn("_paid", F.lit(1))
    players = reg.join(payers, on="player_id", how="left")
    totals = players.agg(F.count(F.lit(1)).alias("_N"), F.count_if(F.col("_paid").isNotNull()).alias("_K"))
    seg = players.groupBy(F.col("cohort_day").alias("segment")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_paid").isNotNull()).alias("k")
    )
    seg = with_row(seg, totals)
    N, K, n, k = (F.col(c).cast("double") for c in ("_N", "_K", "n", "k"))
    mean = n * K / N
    deviation = F.sqrt(mean * (1.0 - K / N) * (N - n) / F.greatest(N - 1.0, F.lit(1.0)))
    reach = (40.0 * deviation + 40.0).cast("long")
    upper = F.col("k") >= mean
    first, last = F.greatest(F.lit(0), F.col("_K") + F.col("n") - F.col("_N")), F.least(F.col("n"), F.col("_K"))
    steps = F.least(reach, F.when(upper, last - F.col("k")).otherwise(F.col("k") - first))

    def step(total, i):
        # P(j + 1) = P(j) * (K - j)(n - j) / ((j + 1)(N - K - n + j + 1)), and the same downward
        j = F.when(upper, F.col("k") + i - 1).otherwise(F.col("k") - i).cast("double")
        up = F.when((j + 1.0) * (N - K - n + j + 1.0) != 0, (K - j) * (n - j) / ((j + 1.0) * (N - K - n + j + 1.0)))
        term = total["term"] * F.when(upper, up).otherwise(1.0 / up)
        return F.struct(term.alias("term"), (total["sum"] + term).alias("sum"))

    start = F.struct(F.col("p_exact").alias("term"), F.lit(0.0).alias("sum"))
    outward = F.when(steps > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), steps), start, step, lambda total: total["sum"])).otherwise(0.0)
    at_least = F.when(upper, F.col("p_exact") + outward).otherwise(1.0 - outward)
    exact = seg.withColumn("p_exact", F.exp(log_choose(K, k) + log_choose(N - K, n - k) - log_choose(N, n)))
    return exact.select(
        "segment",
        F.col("n").cast("long"),
        F.col("k").cast("long"),
        "p_exact",
        F.greatest(F.lit(0.0), F.least(at_least, F.lit(1.0))).alias("p_at_least"),
    )


def retention_curve(events: DataFrame, start, end, max_day: int = 30) -> DataFrame:
    """Distinct day-N retention for N = 1..max_day of each install day in [start, end].

    Each install row (player, day) expands to the ``max_day`` days after it and
    is matched on (player, day) with the player's login days, which are
    distinct per player and day: the join emits at most ``max_day`` rows per
    install row, however many days a player is active. Rows: install_day,
    day_n, installs, returned, retention; every N is present for every install
    day with installs.
    """
    start, end = as_date(start), as_date(end)
    days = player_days(events, start, end + dt.timedelta(days=max_day))
    installs = days.where(F.col("install_rows") > 0).select("player_id", F.col("day").alias("install_day"))
    installs = installs.where(F.col("install_day").between(F.lit(start), F.lit(end)))
    logins = days.where(F.col("login_rows") > 0).select("player_id", F.col("day").alias("login_day"))
    targets = installs.select(
        "player_id", "install_day", F.explode(F.sequence(F.lit(1), F.lit(max_day))).alias("day_n")
    ).withColumn("login_day", F.date_add("install_day", F.col("day_n")))
    returns = (
        targets.join(logins, on=["player_id", "login_day"], how="left_semi")
        .groupBy("install_day", "day_n")
        .agg(F.count(F.lit(1)).alias("returned"))
    )
    sizes = installs.groupBy("install_day").agg(F.count(F.lit(1)).alias("installs"))
    cells = sizes.select("install_day", "installs", F.explode(F.sequence(F.lit(1), F.lit(max_day))).alias("day_n"))
    return cells.join(returns, on=["install_day", "day_n"], how="left").select(
        "install_day",
        F.col("day_n").cast("int"),
        F.col("installs").cast("long"),
        F.coalesce(F.col("returned"), F.lit(0)).cast("long").alias("returned"),
        ratio(F.coalesce(F.col("returned"), F.lit(0)), "installs").alias("retention"),
    )


def cohort_revenue_per_player(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Cumulative revenue per registered player by days since registration (the ARPU curve).

    Rows as in ``cohort_cumulative_revenue``, with the cohort's number of
    registered players and revenue_per_player = cumulative_revenue / players.
    """
    curve = cohort_cumulative_revenue(events, payments)
    players = registrations(events).groupBy("cohort_day").agg(F.count(F.lit(1)).alias("players"))
    return curve.join(players, on="cohort_day", how="inner").select(
        "cohort_day",
        "day_offset",
        F.col("players").cast("long"),
        "cumulative_revenue",
        ratio("cumulative_revenue", "players").alias("revenue_per_player"),
    )


def cohort_report(events: DataFrame, payments: DataFrame, horizons: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Size, retention, paying players and revenue of every install-day cohort.

    A player belongs to the UTC date of the first install. One pass over the events gives each
    player's cohort and login dates, which answer every horizon; a horizon beyond the last date of the
    events isn't known yet and is null. Payments before the cohort's date don't count.
    """
    day = epoch_seconds_date("event_timestamp")
    players = (
        events.groupBy("player_id")
        .agg(
            F.min(F.when(F.col("event_name") == INSTALL, day)).alias("cohort_day"),
            F.collect_set(F.when(F.col("event_name") == LOGIN, day)).alias("_logins"),
        )
        .where(F.col("cohort_day").isNotNull())
    )
    returned = [F.array_contains("_logins", F.date_add("cohort_day", n)).alias(f"returned_{n}") for n in horizons]
    paid = payments.groupBy("player_id", day.alias("_day")).agg(F.sum("inapp_size").alias("_paid"))
    counted = F.col("_day") >= F.col("cohort_day")
    # A player has one row for each day with payments, so the player is counted on the first only.
    spent = (
        players.select("player_id", "cohort_day", *returned)
        .join(paid, "player_id", "left")
        .groupBy("player_id", "cohort_day", *[f"returned_{n}" for n in horizons])
        .agg(F.count_if(counted).alias("_payments"), F.sum(F.when(counted, F.col("_paid"))).alias("_paid"))
    )
    revenue = F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(28,2)")
    report = spent.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.count_if(f"returned_{n}").alias(f"returned_{n}") for n in horizons],
        F.count_if(F.col("_payments") > 0).alias("payers"),
        revenue.alias("revenue"),
    )
    report = with_row(report, events.agg(F.max(day).alias("_last")))
    known = {f"returned_{n}": F.when(F.date_add("cohort_day", n) <= F.col("_last"), F.col(f"returned_{n}")) for n in horizons}
    return report.withColumns(known).withColumn("revenue_per_player", ratio("revenue", "players")).drop("_last")
