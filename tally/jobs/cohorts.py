"""Game jobs: installs, retention, revenue and payer overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.timefuncs import epoch_seconds_date
from tally.jobs import _sql
from tally.jobs._common import tables
from tally.plans import cohorts as plan
from tally.session import output_dir
from tally.sources import overwrite_partitions, write_table

# Install days of a typical run, and two fortnights to compare.
START, END = "2026-02-01", "2026-02-07"
PERIODS = (("first_half", "2026-02-01", "2026-02-14"), ("second_half", "2026-02-15", "2026-02-28"))


def _events(spark, tables_dir) -> DataFrame:
    (events,) = tables(spark, tables_dir, "player_events")
    return events


def cohort_installs(spark: SparkSession, tables_dir: str, start=START, end=END, distinct: bool = True) -> DataFrame:
    return plan.cohort_installs(_events(spark, tables_dir), start, end, distinct)


def returning_players(
    spark: SparkSession, tables_dir: str, start=START, end=END, offset: int = 1, distinct: bool = True
) -> DataFrame:
    return plan.returning_players(_events(spark, tables_dir), start, end, offset, distinct)


def retention(spark: SparkSession, tables_dir: str, periods=PERIODS, distinct: bool = True) -> DataFrame:
    return plan.retention(_events(spark, tables_dir), periods, 1, distinct)


def daily_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.daily_retention(_events(spark, tables_dir))


def retention_ztest(
    spark: SparkSession, tables_dir: str, period_a=PERIODS[0], period_b=PERIODS[1], out_dir: str | None = None
) -> DataFrame:
    """Is day-1 retention of period a significantly higher than of period b?

    Writes the per-period retention rows and the test row under the output
    folder and returns the stored test row.
    """
    ret = plan.retention(_events(spark, tables_dir), [period_a, period_b])
    root = output_dir(spark, "retention_ztest", out_dir)
    write_table(ret, f"{root}/retention")
    stored = spark.read.parquet(f"{root}/retention")
    write_table(plan.two_proportion_ztest(stored, period_a[0], period_b[0]), f"{root}/test")
    return spark.read.parquet(f"{root}/test")


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    (payments,) = tables(spark, tables_dir, "payments")
    return plan.daily_revenue(payments)


def cohort_cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, payments = tables(spark, tables_dir, "player_events", "payments")
    return plan.cohort_cumulative_revenue(events, payments)


def payer_overlap_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, payments = tables(spark, tables_dir, "player_events", "payments")
    return plan.payer_overlap_probability(events, payments)


def retention_curve(spark: SparkSession, tables_dir: str, start=START, end=END, max_day: int = 30) -> DataFrame:
    return plan.retention_curve(_events(spark, tables_dir), start, end, max_day)


def cohort_revenue_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, payments = tables(spark, tables_dir, "player_events", "payments")
    return plan.cohort_revenue_per_player(events, payments)


def ingest_player_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load game events once each, with their UTC date, into a date-partitioned table.

    Only the dates present in the load are replaced, so re-running a date
    replaces it.
    """
    events = _events(spark, tables_dir).dropDuplicates(["player_id", "event_timestamp", "event_name"])
    dated = events.withColumn("event_date", epoch_seconds_date("event_timestamp"))
    path = output_dir(spark, "player_events", out_dir)
    # One task a date; adaptive execution splits the dates that are too large for one.
    overwrite_partitions(dated.hint("rebalance", F.col("event_date")), path, ["event_date"])
    return spark.read.schema(
        "player_id bigint, event_timestamp bigint, event_name string, event_date date"
    ).parquet(path)


def game_cohort_report(spark: SparkSession, tables_dir: str, horizons=(1, 7, 30), out_dir: str | None = None) -> DataFrame:
    """Size, retention, payers and revenue of every install-day cohort, as a stored table."""
    events, payments = tables(spark, tables_dir, "player_events", "payments")
    path = output_dir(spark, "game_cohorts", out_dir)
    report = plan.cohort_report(events, payments, horizons)
    return spark.read.schema(report.schema).parquet(write_table(report, path))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DAY = "CAST(to_timestamp(event_timestamp) AT TIME ZONE 'UTC' AS DATE)"
_PD = f"pd AS (SELECT player_id, {_DAY} AS day, event_name FROM player_events)"


def _daily_sql(start: str, end: str, distinct: bool = True) -> str:
    """``daily`` CTE: installs and returned (offset 1) per date of [start, end]."""
    if distinct:
        per_day = f"""inst AS (SELECT DISTINCT player_id, day FROM pd WHERE event_name = 'install'),
logins AS (SELECT DISTINCT player_id, day FROM pd WHERE event_name = 'login'),
per_day AS (SELECT i.day, count(*) AS installs, count(l.player_id) AS returned
            FROM inst i LEFT JOIN logins l ON l.player_id = i.player_id AND l.day = i.day + 1 GROUP BY i.day)"""
    else:
        per_day = """inst AS (SELECT player_id, day, count(*) AS n FROM pd WHERE event_name = 'install' GROUP BY ALL),
logins AS (SELECT player_id, day, count(*) AS n FROM pd WHERE event_name = 'login' GROUP BY ALL),
per_day AS (SELECT i.day, sum(i.n) AS installs, sum(i.n * coalesce(l.n, 0)) AS returned
            FROM inst i LEFT JOIN logins l ON l.player_id = i.player_id AND l.day = i.day + 1 GROUP BY i.day)"""
    return f"""{_PD}, {per_day},
daily AS (SELECT CAST(g.day AS DATE) AS day, CAST(coalesce(installs, 0) AS BIGINT) AS installs,
                 CAST(coalesce(returned, 0) AS BIGINT) AS returned
          FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) g(day) LEFT JOIN per_day p
          ON p.day = CAST(g.day AS DATE))"""


def _retention_sql(periods) -> str:
    first = min(p[1] for p in periods)
    last = max(p[2] for p in periods)
    values = ", ".join(f"('{n}', DATE '{a}', DATE '{b}')" for n, a, b in periods)
    return f"""{_daily_sql(first, last)},
periods AS (SELECT * FROM (VALUES {values}) p(period, first_day, last_day)),
ret AS (SELECT period, CAST(sum(installs) AS BIGINT) AS installs, CAST(sum(returned) AS BIGINT) AS returned,
               CASE WHEN sum(installs) = 0 THEN NULL ELSE CAST(sum(returned) AS DOUBLE) / sum(installs) END AS retention
        FROM periods JOIN daily ON day BETWEEN first_day AND last_day GROUP BY period)"""


COHORT_INSTALLS_SQL = f"""WITH {_PD},
per_day AS (SELECT day, count(DISTINCT player_id) AS installs FROM pd WHERE event_name = 'install' GROUP BY day)
SELECT CAST(g.day AS DATE) AS day, CAST(coalesce(installs, 0) AS BIGINT) AS installs
FROM generate_series(DATE '{START}', DATE '{END}', INTERVAL 1 DAY) g(day) LEFT JOIN per_day p ON p.day = CAST(g.day AS DATE)"""
RETURNING_PLAYERS_SQL = f"WITH {_daily_sql(START, END)} SELECT day, returned FROM daily"
RETENTION_SQL = f"""WITH {_retention_sql(PERIODS)}
SELECT period, installs, returned, retention, CAST(trunc(retention * 100) AS BIGINT) AS retention_pct FROM ret"""
DAILY_RETENTION_SQL = f"""WITH {_PD},
inst AS (SELECT DISTINCT player_id, day FROM pd WHERE event_name = 'install'),
logins AS (SELECT DISTINCT player_id, day FROM pd WHERE event_name = 'login')
SELECT i.day, count(*) AS installs, count(l.player_id) AS returned, CAST(count(l.player_id) AS DOUBLE) / count(*) AS retention
FROM inst i LEFT JOIN logins l ON l.player_id = i.player_id AND l.day = i.day + 1 GROUP BY i.day"""
RETENTION_ZTEST_SQL = f"""WITH {_retention_sql(PERIODS)},
ab AS (SELECT a.installs AS installs_a, a.returned AS returned_a, b.installs AS installs_b, b.returned AS returned_b,
              a.retention AS retention_a, b.retention AS retention_b,
              CAST(a.returned + b.returned AS DOUBLE) / (a.installs + b.installs) AS r
       FROM ret a, ret b WHERE a.period = '{PERIODS[0][0]}' AND b.period = '{PERIODS[1][0]}'),
zt AS (SELECT *, CASE WHEN installs_a > 0 AND installs_b > 0 AND r > 0 AND r < 1
                      THEN (retention_a - retention_b) / sqrt(r * (1 - r) * (1.0 / installs_a + 1.0 / installs_b)) END AS z
       FROM ab)
SELECT installs_a, returned_a, installs_b, returned_b, retention_a, retention_b, z, {_sql.normal_upper_p()} AS p_value FROM zt"""
DAILY_REVENUE_SQL = f"""SELECT {_DAY} AS day, CAST(sum(inapp_size) AS DECIMAL(28, 2)) AS revenue, count(*) AS payments
FROM payments GROUP BY 1"""
_REG = f"""reg AS (SELECT player_id, CAST(to_timestamp(min(event_timestamp)) AT TIME ZONE 'UTC' AS DATE) AS cohort_day
        FROM player_events WHERE event_name = 'install' GROUP BY player_id)"""
COHORT_CUMULATIVE_REVENUE_SQL = f"""WITH {_REG},
paid AS (SELECT cohort_day, CAST(date_diff('day', cohort_day, {_DAY}) AS INTEGER) AS day_offset, inapp_size
         FROM payments JOIN reg USING (player_id)),
agg AS (SELECT cohort_day, day_offset, sum(inapp_size) AS revenue FROM paid WHERE day_offset >= 0 GROUP BY ALL),
cells AS (SELECT cohort_day, CAST(o AS INTEGER) AS day_offset
          FROM (SELECT cohort_day, max(day_offset) AS last FROM agg GROUP BY cohort_day), range(0, last + 1) r(o))
SELECT c.cohort_day, c.day_offset, CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY c.cohort_day ORDER BY c.day_offset) AS DECIMAL(28, 2))
         AS cumulative_revenue
FROM cells c LEFT JOIN agg USING (cohort_day, day_offset)"""
# log of C(K, j) C(N - K, n - j) / C(N, n); DuckDB names are case-insensitive, so N and K are big_n, big_k.
_LOG_TERM = (
    "lgamma(big_k + 1) - lgamma({j} + 1) - lgamma(big_k - {j} + 1)"
    " + lgamma(big_n - big_k + 1) - lgamma(n - {j} + 1) - lgamma(big_n - big_k - n + {j} + 1)"
    " - lgamma(big_n + 1) + lgamma(n + 1) + lgamma(big_n - n + 1)"
)
PAYER_OVERLAP_PROBABILITY_SQL = f"""WITH {_REG},
players AS (SELECT cohort_day, player_id IN (SELECT player_id FROM payments) AS paid FROM reg),
tot AS (SELECT CAST(count(*) AS DOUBLE) AS big_n, CAST(count(*) FILTER (WHERE paid) AS DOUBLE) AS big_k FROM players),
seg AS (SELECT cohort_day AS segment, count(*) AS n, count(*) FILTER (WHERE paid) AS k FROM players GROUP BY 1)
SELECT segment, n, k, exp({_LOG_TERM.format(j='k')}) AS p_exact,
       least(1.0, (SELECT sum(exp({_LOG_TERM.format(j='j')})) FROM range(k, CAST(least(n, big_k) AS BIGINT) + 1) r(j))) AS p_at_least
FROM seg, tot"""
INGEST_PLAYER_EVENTS_SQL = f"""SELECT DISTINCT player_id, event_timestamp, event_name, {_DAY} AS event_date
FROM player_events"""

RETENTION_CURVE_SQL = f"""WITH {_PD},
inst AS (SELECT DISTINCT player_id, day AS install_day FROM pd
         WHERE event_name = 'install' AND day BETWEEN DATE '{START}' AND DATE '{END}'),
logins AS (SELECT DISTINCT player_id, day AS login_day FROM pd WHERE event_name = 'login'),
sizes AS (SELECT install_day, count(*) AS installs FROM inst GROUP BY 1),
ret AS (SELECT install_day, CAST(date_diff('day', install_day, login_day) AS INTEGER) AS day_n, count(*) AS returned
        FROM inst JOIN logins USING (player_id)
        WHERE date_diff('day', install_day, login_day) BETWEEN 1 AND 30 GROUP BY 1, 2)
SELECT s.install_day, CAST(n AS INTEGER) AS day_n, s.installs, CAST(coalesce(returned, 0) AS BIGINT) AS returned,
       CAST(coalesce(returned, 0) AS DOUBLE) / s.installs AS retention
FROM sizes s CROSS JOIN range(1, 31) r(n) LEFT JOIN ret ON ret.install_day = s.install_day AND ret.day_n = n"""
COHORT_REVENUE_PER_PLAYER_SQL = f"""WITH curve AS ({COHORT_CUMULATIVE_REVENUE_SQL}), {_REG},
sizes AS (SELECT cohort_day, count(*) AS players FROM reg GROUP BY 1)
SELECT cohort_day, day_offset, players, cumulative_revenue, CAST(cumulative_revenue AS DOUBLE) / players AS revenue_per_player
FROM curve JOIN sizes USING (cohort_day)"""

_RETURNED = ",\n       ".join(
    f"""CASE WHEN cohort_day + {n} <= (SELECT max({_DAY}) FROM player_events) THEN count(*) FILTER (WHERE EXISTS (
         FROM pd WHERE event_name = 'login' AND pd.player_id = reg.player_id AND pd.day = cohort_day + {n})) END AS returned_{n}"""
    for n in (1, 7, 30)
)
GAME_COHORT_REPORT_SQL = f"""WITH {_REG}, {_PD},
paid AS (SELECT player_id, sum(inapp_size) AS spent FROM payments JOIN reg USING (player_id) WHERE {_DAY} >= cohort_day GROUP BY 1)
SELECT cohort_day, count(*) AS players, {_RETURNED}, count(spent) AS payers,
       CAST(coalesce(sum(spent), 0) AS DECIMAL(28, 2)) AS revenue, CAST(coalesce(sum(spent), 0) AS DOUBLE) / count(*) AS revenue_per_player
FROM reg LEFT JOIN paid USING (player_id) GROUP BY cohort_day"""

REFERENCE_SQL = {
    "game_cohort_report": GAME_COHORT_REPORT_SQL,
    "retention_curve": RETENTION_CURVE_SQL,
    "cohort_revenue_per_player": COHORT_REVENUE_PER_PLAYER_SQL,
    "cohort_installs": COHORT_INSTALLS_SQL,
    "returning_players": RETURNING_PLAYERS_SQL,
    "retention": RETENTION_SQL,
    "daily_retention": DAILY_RETENTION_SQL,
    "retention_ztest": RETENTION_ZTEST_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "cohort_cumulative_revenue": COHORT_CUMULATIVE_REVENUE_SQL,
    "payer_overlap_probability": PAYER_OVERLAP_PROBABILITY_SQL,
    "ingest_player_events": INGEST_PLAYER_EVENTS_SQL,
}
