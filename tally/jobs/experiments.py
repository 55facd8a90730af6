"""Experiment jobs on the feed: per-user CTR, group rates, tests, resampling and bootstrap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numeric import ratio
from tally.functions.timefuncs import day_end, day_start
from tally.jobs import _sql
from tally.jobs.etl import AGE_BAND_SQL, GENDER_LABEL_SQL
from tally.jobs._common import tables
from tally.operators.relational import bin_right_closed, recode
from tally.plans import experiments as plan
from tally.plans.etl import AGE_EDGES, AGE_LABELS, GENDER_LABELS
from tally.session import output_dir
from tally.sources import write_table

# The experiment week and groups of a typical run.
START, END = "2026-03-24", "2026-03-30"
GROUPS = (0, 1, 2, 3, 4)
GROUP_A, GROUP_B = 1, 2
# A week before the experiment, for the A/A check of the user split.
AA_START, AA_END = "2026-03-17", "2026-03-23"
AA_GROUP_A, AA_GROUP_B = 2, 3
PAIRS = ((0, 3), (1, 2))
SEED = 20260324


def _units(spark, tables_dir, start, end, groups) -> DataFrame:
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.user_ctr(feed, start, end, groups)


def user_ctr(spark: SparkSession, tables_dir: str, start=START, end=END, groups=GROUPS) -> DataFrame:
    """Likes, views and CTR per experiment group and user."""
    return _units(spark, tables_dir, start, end, groups)


def group_ctr(spark: SparkSession, tables_dir: str, start=START, end=END, groups=GROUPS) -> DataFrame:
    """Pooled CTR per group next to the mean of user CTRs."""
    return plan.group_ctr(_units(spark, tables_dir, start, end, groups))


def smoothed_ctr(
    spark: SparkSession, tables_dir: str, start=START, end=END, groups=GROUPS, alpha: float = 5.0
) -> DataFrame:
    """User CTR shrunk toward the own group's pooled CTR."""
    units = _units(spark, tables_dir, start, end, groups)
    return plan.smoothed_ctr(units, alpha).select("exp_group", "user_id", "likes", "views", "smoothed_ctr")


def linearized_likes(
    spark: SparkSession, tables_dir: str, start=START, end=END, control=GROUP_A, treatment=GROUP_B
) -> DataFrame:
    """likes - control pooled CTR * views for users of both groups."""
    units = _units(spark, tables_dir, start, end, (control, treatment))
    return plan.linearized_likes(units, control, treatment).select(
        "exp_group", "user_id", "likes", "views", "linearized_likes"
    )


def welch_ttest_ctr(spark: SparkSession, tables_dir: str, start=START, end=END, a=GROUP_A, b=GROUP_B) -> DataFrame:
    """Welch's two-sided t-test of user CTR between two groups."""
    units = _units(spark, tables_dir, start, end, (a, b))
    return plan.welch_test(units, "ctr", "exp_group", a, b).select(
        F.col("n_a").cast("long"), F.col("n_b").cast("long"), "mean_a", "mean_b", "t", "df", "p_value"
    )


def mann_whitney_ctr(spark: SparkSession, tables_dir: str, start=START, end=END, a=GROUP_A, b=GROUP_B) -> DataFrame:
    """Mann-Whitney rank-sum test of user CTR between two groups."""
    units = _units(spark, tables_dir, start, end, (a, b))
    return plan.mann_whitney(units, "ctr", "exp_group", a, b).select("n_a", "n_b", "u", "z", "p_value")


def prob_superiority_ctr(
    spark: SparkSession, tables_dir: str, start=START, end=END, a=GROUP_A, b=GROUP_B
) -> DataFrame:
    """Exact chance that a random user of a has a strictly higher CTR than one of b."""
    units = _units(spark, tables_dir, start, end, (a, b))
    return plan.prob_superiority(units, "ctr", "exp_group", a, b)


def ctr_histogram(
    spark: SparkSession, tables_dir: str, start=START, end=END, groups=(GROUP_A, GROUP_B), bins: int = 20
) -> DataFrame:
    """User CTR counts in equal-width bins shared by the groups."""
    return plan.ctr_histogram(_units(spark, tables_dir, start, end, groups), bins)


def smoothed_ctr_tests(
    spark: SparkSession, tables_dir: str, start=START, end=END, a=GROUP_A, b=GROUP_B, alpha: float = 5.0
) -> DataFrame:
    """Welch and rank tests on smoothed user CTR."""
    units = _units(spark, tables_dir, start, end, (a, b))
    values = plan.smoothed_ctr(units, alpha)
    return plan.two_tests(values, "smoothed_ctr", "exp_group", a, b)


def linearized_ttest(spark: SparkSession, tables_dir: str, start=START, end=END, pairs=PAIRS) -> DataFrame:
    """Welch tests on user CTR and on linearized likes for each (control, treatment) pair.

    The pair list is small, so it is broadcast; each user row is matched to the
    pairs it belongs to and both metrics are tested per pair in one aggregate.
    """
    spark_pairs = spark.createDataFrame(
        [(c, t, c, "a") for c, t in pairs] + [(c, t, t, "b") for c, t in pairs],
        "control int, treatment int, exp_group int, arm string",
    )
    groups = sorted({g for pair in pairs for g in pair})
    units = _units(spark, tables_dir, start, end, groups)
    rows = units.join(F.broadcast(spark_pairs), on="exp_group", how="inner")
    base = rows.where(F.col("arm") == "a").groupBy("control", "treatment").agg(
        F.try_divide(F.sum("likes").cast("double"), F.sum("views").cast("double")).alias("_base")
    )
    rows = rows.join(F.broadcast(base), on=["control", "treatment"], how="left")
    long = rows.unpivot(
        ["control", "treatment", "arm", "user_id"],
        [
            F.col("ctr").cast("double").alias("ctr"),
            (F.col("likes") - F.col("_base") * F.col("views")).cast("double").alias("linearized_likes"),
        ],
        "metric",
        "value",
    )
    tests = plan.welch_test(long, "value", "arm", "a", "b", by=["control", "treatment", "metric"])
    cells = spark.createDataFrame(
        [(c, t, m) for c, t in pairs for m in ("ctr", "linearized_likes")], "control int, treatment int, metric string"
    )
    return cells.join(tests, on=["control", "treatment", "metric"], how="left").select(
        "control",
        "treatment",
        "metric",
        F.coalesce(F.col("n_a"), F.lit(0)).cast("long").alias("n_a"),
        F.coalesce(F.col("n_b"), F.lit(0)).cast("long").alias("n_b"),
        "mean_a",
        "mean_b",
        "t",
        "df",
        "p_value",
    )


def ab_test_ctr_report(
    spark: SparkSession,
    tables_dir: str,
    start=START,
    end=END,
    a=GROUP_A,
    b=GROUP_B,
    alpha: float = 5.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Whole A/B analysis: CTR, smoothed CTR and linearized likes, each with Welch and rank tests.

    The three per-user metrics are stacked into one long table, so each test
    runs once, grouped by metric. All six rows are there, even for a range without users.
    The result table is written and read back.
    """
    units = _units(spark, tables_dir, start, end, (a, b))
    long = plan.per_user_metrics(units, a, b, alpha)
    names = [(metric, test) for metric in ("ctr", "smoothed_ctr", "linearized_likes") for test in ("welch", "mann_whitney")]
    expected = spark.createDataFrame(names, "metric string, test string")
    tests = plan.two_tests(long, "value", "exp_group", a, b, by=["metric"])
    result = expected.join(tests, ["metric", "test"], "left").select(
        "metric",
        "test",
        F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
        "mean_a",
        "mean_b",
        "statistic",
        "p_value",
    )
    path = write_table(result, output_dir(spark, "ab_test_ctr_report", out_dir))
    return spark.read.parquet(path)


def ctr_tests_by_segment(
    spark: SparkSession, tables_dir: str, start=START, end=END, a=GROUP_A, b=GROUP_B
) -> DataFrame:
    """Welch test of user CTR between two groups within each exact os value.

    A user seen on two systems is a unit in both segments.
    """
    (feed,) = tables(spark, tables_dir, "feed_actions")
    rows = feed.where(F.col("os").isNotNull())
    units = (
        rows.where(
            (F.col("time") >= day_start(start)) & (F.col("time") < day_end(end)) & F.col("exp_group").isin(a, b)
        )
        .groupBy("os", "exp_group", "user_id")
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )
    return plan.welch_test(units, "ctr", "exp_group", a, b, by=["os"]).select(
        "os", F.col("n_a").cast("long"), F.col("n_b").cast("long"), "mean_a", "mean_b", "t", "df", "p_value"
    )


def _segment_tests(
    spark: SparkSession, tables_dir: str, segment: Column, name: str, start, end, a, b
) -> DataFrame:
    """Welch and rank tests of user CTR between groups ``a`` and ``b`` within each value of ``segment``.

    Rows whose segment is null are left out. Per-user counters come from the
    segment's own rows, so a user seen in two segments is a unit in both.
    One row per segment value and test; the statistic is t for 'welch' and
    U for 'mann_whitney'.
    """
    (feed,) = tables(spark, tables_dir, "feed_actions")
    units = (
        feed.where(
            (F.col("time") >= day_start(start)) & (F.col("time") < day_end(end)) & F.col("exp_group").isin(a, b)
        )
        .select(segment.alias(name), "exp_group", "user_id", "action")
        .where(F.col(name).isNotNull())
        .groupBy(name, "exp_group", "user_id")
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )
    return plan.two_tests(units, "ctr", "exp_group", a, b, by=[name]).select(
        name,
        "test",
        F.col("n_a").cast("long"),
        F.col("n_b").cast("long"),
        "mean_a",
        "mean_b",
        "statistic",
        "p_value",
    )


def ctr_tests_by_age_band(
    spark: SparkSession, tables_dir: str, start=START, end=END, a=GROUP_A, b=GROUP_B
) -> DataFrame:
    """Welch and rank tests of user CTR between two groups within each age band of the slice report.

    The bands are those of the daily slices; ages outside them are left out.
    A user whose stated age moved across a band edge during the period is a
    unit in both bands.
    """
    band = bin_right_closed(F.col("age"), AGE_EDGES, AGE_LABELS)
    return _segment_tests(spark, tables_dir, band, "age_band", start, end, a, b)


def ctr_tests_by_gender(
    spark: SparkSession, tables_dir: str, start=START, end=END, a=GROUP_A, b=GROUP_B
) -> DataFrame:
    """Welch and rank tests of user CTR between two groups within each gender label of the slice report.

    Genders are labelled as in the daily slices; null genders are left out.
    """
    label = F.when(F.col("gender").isNotNull(), recode(F.col("gender"), GENDER_LABELS))
    return _segment_tests(spark, tables_dir, label, "gender", start, end, a, b)


def experiment_pairwise_tests(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Welch test of user CTR for every pair of groups present in the date range."""
    (feed,) = tables(spark, tables_dir, "feed_actions")
    units = (
        feed.where((F.col("time") >= day_start(start)) & (F.col("time") < day_end(end)))
        .groupBy("exp_group", "user_id")
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )
    return plan.pairwise_welch(units, "ctr", "exp_group").select(
        F.col("group_a").cast("int"),
        F.col("group_b").cast("int"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "t",
        "df",
        "p_value",
    )


def resample_users(
    spark: SparkSession,
    tables_dir: str,
    start=AA_START,
    end=AA_END,
    groups=(AA_GROUP_A, AA_GROUP_B),
    n: int = 500,
    replicates: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Seeded draws of exactly n users with replacement per group and replicate."""
    return plan.resample_users(_units(spark, tables_dir, start, end, groups), n, replicates, seed)


def aa_test_check(
    spark: SparkSession,
    tables_dir: str,
    start=AA_START,
    end=AA_END,
    a=AA_GROUP_A,
    b=AA_GROUP_B,
    n: int = 500,
    replicates: int = 10000,
    alpha: float = 0.05,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """A/A check: share of resampled Welch tests rejecting at ``alpha``.

    One p-value per replicate is written first; the summary is read from that
    table, which also cuts the lineage of the resampling plan.
    """
    draws = plan.resample_users(_units(spark, tables_dir, start, end, (a, b)), n, replicates, seed)
    pvalues = plan.aa_pvalues(draws, a, b)
    path = write_table(pvalues, output_dir(spark, "aa_pvalues", out_dir))
    return plan.aa_false_positive_rate(spark.read.parquet(path), alpha).select(
        F.col("replicates").cast("long"), F.col("rejections").cast("long"), "share"
    )


def poisson_bootstrap_ctr(
    spark: SparkSession,
    tables_dir: str,
    start=START,
    end=END,
    groups=(GROUP_A, GROUP_B),
    replicates: int = 3000,
    seed: int = SEED,
) -> DataFrame:
    """Pooled CTR per group and bootstrap replicate under Poisson(1) user weights."""
    return plan.poisson_bootstrap(_units(spark, tables_dir, start, end, groups), replicates, seed)


def bootstrap_ctr_interval(
    spark: SparkSession,
    tables_dir: str,
    start=START,
    end=END,
    a=GROUP_A,
    b=GROUP_B,
    replicates: int = 3000,
    level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Percentile interval of the pooled-CTR difference b - a from a Poisson bootstrap."""
    boot = plan.poisson_bootstrap(_units(spark, tables_dir, start, end, (a, b)), replicates, seed)
    return plan.bootstrap_interval(boot, a, b, level).select(
        F.col("replicates").cast("long"), "mean_diff", "lower", "upper"
    )


def bucket_ctr_tests(
    spark: SparkSession,
    tables_dir: str,
    start=START,
    end=END,
    a=GROUP_A,
    b=GROUP_B,
    buckets: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Welch and rank tests on the pooled CTR of hashed user buckets of each group.

    Bucket CTRs are nearly normal even when user CTRs are not, at the price of
    fewer units. Columns: test, n_a, n_b, mean_a, mean_b, statistic, p_value
    (n counts buckets).
    """
    units = _units(spark, tables_dir, start, end, (a, b))
    return plan.two_tests(plan.bucket_ctr(units, buckets, seed), "ctr", "exp_group", a, b).select(
        "test", F.col("n_a").cast("long"), F.col("n_b").cast("long"), "mean_a", "mean_b", "statistic", "p_value"
    )


def cuped_ctr_test(
    spark: SparkSession, tables_dir: str, start=START, end=END, earlier_start=AA_START, earlier_end=AA_END, a=GROUP_A, b=GROUP_B
) -> DataFrame:
    """Tests of user CTR between two groups, plain and less what each user's earlier CTR explains."""
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.adjusted_test(plan.ctr_before_and_during(feed, start, end, earlier_start, earlier_end, a, b))


def experiment_split_check(spark: SparkSession, tables_dir: str, start=START, end=END, groups=GROUPS) -> DataFrame:
    """Are the groups equally large, and is every user in one group only?"""
    (feed,) = tables(spark, tables_dir, "feed_actions")
    return plan.split_check(feed, start, end, groups)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UNITS = _sql.user_ctr_cte(START, END, GROUPS)
_UNITS_AB = _sql.user_ctr_cte(START, END, (GROUP_A, GROUP_B))

USER_CTR_SQL = f"WITH {_UNITS} SELECT exp_group, user_id, likes, views, ctr FROM units"

GROUP_CTR_SQL = f"""WITH {_UNITS}
SELECT exp_group, count(*) AS users, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END AS global_ctr,
       avg(ctr) AS mean_user_ctr
FROM units GROUP BY exp_group"""

SMOOTHED_CTR_SQL = f"""WITH {_UNITS},
prior AS (SELECT exp_group, CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END AS p
          FROM units GROUP BY exp_group)
SELECT exp_group, user_id, likes, views, (likes + 5.0 * p) / (views + 5.0) AS smoothed_ctr
FROM units JOIN prior USING (exp_group)"""

LINEARIZED_LIKES_SQL = f"""WITH {_UNITS_AB},
base AS (SELECT CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END AS b
         FROM units WHERE exp_group = {GROUP_A})
SELECT exp_group, user_id, likes, views, likes - b * views AS linearized_likes FROM units, base"""

_MOMENTS_AB = f"""mom AS (
  SELECT count(ctr) FILTER (WHERE exp_group = {GROUP_A}) AS n_a, count(ctr) FILTER (WHERE exp_group = {GROUP_B}) AS n_b,
         avg(ctr) FILTER (WHERE exp_group = {GROUP_A}) AS mean_a, avg(ctr) FILTER (WHERE exp_group = {GROUP_B}) AS mean_b,
         var_samp(ctr) FILTER (WHERE exp_group = {GROUP_A}) AS var_a, var_samp(ctr) FILTER (WHERE exp_group = {GROUP_B}) AS var_b
  FROM units)"""

WELCH_TTEST_CTR_SQL = f"""WITH {_UNITS_AB}, {_MOMENTS_AB}, tt AS ({_sql.welch_select()})
SELECT n_a, n_b, mean_a, mean_b, t, df, {_sql.student_t_p()} AS p_value FROM tt"""


def _rank_stats_sql(values: str, a: str, b: str, key: str | None = None) -> str:
    """CTEs cnt, run, st over a ``{values}`` CTE with columns (arm, v), per ``key`` when given."""
    k = f"{key}, " if key else ""
    part = f"PARTITION BY {key} " if key else ""
    group = f" GROUP BY {key}" if key else ""
    return f"""cnt AS (SELECT {k}v, count(*) FILTER (WHERE arm = {a}) AS ca, count(*) FILTER (WHERE arm = {b}) AS cb
             FROM {values} WHERE v IS NOT NULL AND arm IN ({a}, {b}) GROUP BY {k}v),
run AS (SELECT {k}v, ca, cb,
               coalesce(sum(cb) OVER ({part}ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
        FROM cnt),
st AS (SELECT {k}CAST(coalesce(sum(ca), 0) AS BIGINT) AS n_a, CAST(coalesce(sum(cb), 0) AS BIGINT) AS n_b,
              CAST(coalesce(sum(ca * below), 0) AS BIGINT) AS wins, CAST(coalesce(sum(ca * cb), 0) AS BIGINT) AS ties,
              coalesce(sum(pow(ca + cb, 3) - (ca + cb)), 0) AS tie_term FROM run{group}),
mw AS (SELECT {k}n_a, n_b, wins, ties, wins + ties / 2.0 AS u,
              CAST(n_a AS DOUBLE) * n_b / 12.0 * (n_a + n_b + 1 - tie_term / ((n_a + n_b) * (n_a + n_b - 1.0))) AS var
       FROM st),
mwz AS (SELECT *, CASE WHEN n_a > 0 AND n_b > 0 AND n_a + n_b > 1 AND var > 0
                       THEN (abs(u - CAST(n_a AS DOUBLE) * n_b / 2) - 0.5) / sqrt(var) END AS z FROM mw)"""


_AB_VALUES = f"vals AS (SELECT exp_group AS arm, ctr AS v FROM units)"

MANN_WHITNEY_CTR_SQL = f"""WITH {_UNITS_AB}, {_AB_VALUES}, {_rank_stats_sql('vals', str(GROUP_A), str(GROUP_B))}
SELECT n_a, n_b, u, z, {_sql.normal_two_sided_p()} AS p_value FROM mwz"""

PROB_SUPERIORITY_CTR_SQL = f"""WITH {_UNITS_AB}, {_AB_VALUES}, {_rank_stats_sql('vals', str(GROUP_A), str(GROUP_B))}
SELECT wins, ties, n_a * n_b AS pairs,
       CASE WHEN n_a * n_b = 0 THEN NULL ELSE CAST(wins AS DOUBLE) / (n_a * n_b) END AS p_a_greater,
       CASE WHEN n_a * n_b = 0 THEN NULL ELSE CAST(ties AS DOUBLE) / (n_a * n_b) END AS tie_share
FROM st"""

CTR_HISTOGRAM_SQL = f"""WITH {_UNITS_AB},
v AS (SELECT exp_group, ctr FROM units WHERE ctr IS NOT NULL),
span AS (SELECT min(ctr) AS lo, max(ctr) AS hi, (max(ctr) - min(ctr)) / 20.0 AS width FROM v),
binned AS (SELECT exp_group, CASE WHEN width = 0 THEN 1 ELSE least(CAST(floor((ctr - lo) / width) AS INTEGER) + 1, 20) END AS bin
           FROM v, span),
cells AS (SELECT g.exp_group, CAST(b.bin AS INTEGER) AS bin FROM (SELECT DISTINCT exp_group FROM v) g, range(1, 21) b(bin))
SELECT c.exp_group, c.bin, lo + (c.bin - 1) * width AS lower, lo + c.bin * width AS upper,
       CAST(count(binned.bin) AS BIGINT) AS users
FROM cells c CROSS JOIN span LEFT JOIN binned ON binned.exp_group = c.exp_group AND binned.bin = c.bin
GROUP BY c.exp_group, c.bin, lo, width"""

EXPERIMENT_PAIRWISE_TESTS_SQL = f"""WITH {_sql.user_ctr_cte(START, END, ())},
g AS (SELECT exp_group, count(ctr) AS n, avg(ctr) AS mean, var_samp(ctr) AS var FROM units GROUP BY exp_group),
mom AS (SELECT a.exp_group AS group_a, b.exp_group AS group_b, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
               a.var AS var_a, b.var AS var_b FROM g a JOIN g b ON a.exp_group < b.exp_group),
tt AS ({_sql.welch_select('group_a, group_b, ')})
SELECT group_a, group_b, n_a, n_b, mean_a, mean_b, t, df, {_sql.student_t_p()} AS p_value FROM tt"""

CTR_TESTS_BY_SEGMENT_SQL = f"""WITH {_sql.user_ctr_cte(START, END, (GROUP_A, GROUP_B), 'os, ', ' AND os IS NOT NULL')},
mom AS (
  SELECT os, count(ctr) FILTER (WHERE exp_group = {GROUP_A}) AS n_a, count(ctr) FILTER (WHERE exp_group = {GROUP_B}) AS n_b,
         avg(ctr) FILTER (WHERE exp_group = {GROUP_A}) AS mean_a, avg(ctr) FILTER (WHERE exp_group = {GROUP_B}) AS mean_b,
         var_samp(ctr) FILTER (WHERE exp_group = {GROUP_A}) AS var_a, var_samp(ctr) FILTER (WHERE exp_group = {GROUP_B}) AS var_b
  FROM units GROUP BY os),
tt AS ({_sql.welch_select('os, ')})
SELECT os, n_a, n_b, mean_a, mean_b, t, df, {_sql.student_t_p()} AS p_value FROM tt"""

def _segment_tests_sql(segment: str, name: str) -> str:
    """Welch and rank tests per value of the SQL expression ``segment``, named ``name``."""
    return f"""WITH {_sql.user_ctr_cte(
    START, END, (GROUP_A, GROUP_B), f'{segment} AS {name}, ', f' AND ({segment}) IS NOT NULL')},
vals AS (SELECT {name}, exp_group AS arm, ctr AS v FROM units),
mom AS (
  SELECT {name}, count(v) FILTER (WHERE arm = {GROUP_A}) AS n_a, count(v) FILTER (WHERE arm = {GROUP_B}) AS n_b,
         avg(v) FILTER (WHERE arm = {GROUP_A}) AS mean_a, avg(v) FILTER (WHERE arm = {GROUP_B}) AS mean_b,
         var_samp(v) FILTER (WHERE arm = {GROUP_A}) AS var_a, var_samp(v) FILTER (WHERE arm = {GROUP_B}) AS var_b
  FROM vals GROUP BY {name}),
tt AS ({_sql.welch_select(f'{name}, ')}),
{_rank_stats_sql('vals', str(GROUP_A), str(GROUP_B), name)}
SELECT {name}, 'welch' AS test, n_a, n_b, mean_a, mean_b, t AS statistic, {_sql.student_t_p()} AS p_value FROM tt
UNION ALL
SELECT {name}, 'mann_whitney', mwz.n_a, mwz.n_b, tt.mean_a, tt.mean_b, u, {_sql.normal_two_sided_p()}
FROM mwz JOIN tt USING ({name})"""


CTR_TESTS_BY_AGE_BAND_SQL = _segment_tests_sql(AGE_BAND_SQL, "age_band")
CTR_TESTS_BY_GENDER_SQL = _segment_tests_sql(f"CASE WHEN gender IS NOT NULL THEN {GENDER_LABEL_SQL} END", "gender")

LINEARIZED_TTEST_SQL = f"""WITH {_sql.user_ctr_cte(START, END, sorted({g for p in PAIRS for g in p}))},
pairs AS (SELECT * FROM (VALUES {', '.join(f'({c}, {t})' for c, t in PAIRS)}) p(control, treatment)),
base AS (SELECT control, treatment,
                (SELECT CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END
                 FROM units WHERE exp_group = control) AS b FROM pairs),
vals AS (
  SELECT control, treatment, 'ctr' AS metric, exp_group = control AS is_a, ctr AS v
  FROM base JOIN units ON exp_group IN (control, treatment)
  UNION ALL
  SELECT control, treatment, 'linearized_likes', exp_group = control, likes - b * views
  FROM base JOIN units ON exp_group IN (control, treatment)),
cells AS (SELECT control, treatment, metric FROM pairs, (VALUES ('ctr'), ('linearized_likes')) m(metric)),
mom AS (
  SELECT c.control, c.treatment, c.metric,
         count(v) FILTER (WHERE is_a) AS n_a, count(v) FILTER (WHERE NOT is_a) AS n_b,
         avg(v) FILTER (WHERE is_a) AS mean_a, avg(v) FILTER (WHERE NOT is_a) AS mean_b,
         var_samp(v) FILTER (WHERE is_a) AS var_a, var_samp(v) FILTER (WHERE NOT is_a) AS var_b
  FROM cells c LEFT JOIN vals USING (control, treatment, metric) GROUP BY c.control, c.treatment, c.metric),
tt AS ({_sql.welch_select('control, treatment, metric, ')})
SELECT control, treatment, metric, n_a, n_b, mean_a, mean_b, t, df, {_sql.student_t_p()} AS p_value FROM tt"""


_SMOOTHED_VALUES = f"""prior AS (SELECT exp_group, CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END AS p
          FROM units GROUP BY exp_group),
vals AS (SELECT exp_group AS arm, (likes + 5.0 * p) / (views + 5.0) AS v FROM units JOIN prior USING (exp_group))"""

SMOOTHED_CTR_TESTS_SQL = f"""WITH {_UNITS_AB}, {_SMOOTHED_VALUES},
mom AS (
  SELECT count(v) FILTER (WHERE arm = {GROUP_A}) AS n_a, count(v) FILTER (WHERE arm = {GROUP_B}) AS n_b,
         avg(v) FILTER (WHERE arm = {GROUP_A}) AS mean_a, avg(v) FILTER (WHERE arm = {GROUP_B}) AS mean_b,
         var_samp(v) FILTER (WHERE arm = {GROUP_A}) AS var_a, var_samp(v) FILTER (WHERE arm = {GROUP_B}) AS var_b
  FROM vals),
tt AS ({_sql.welch_select()}),
{_rank_stats_sql('vals', str(GROUP_A), str(GROUP_B))}
SELECT 'welch' AS test, n_a, n_b, mean_a, mean_b, t AS statistic, {_sql.student_t_p()} AS p_value FROM tt
UNION ALL
SELECT 'mann_whitney', mwz.n_a, mwz.n_b, tt.mean_a, tt.mean_b, u, {_sql.normal_two_sided_p()} FROM mwz, tt"""

CUPED_CTR_TEST_SQL = f"""WITH {_UNITS_AB},
before AS (SELECT user_id, CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS x
           FROM feed_actions
           WHERE {_sql.utc('time')} >= TIMESTAMP '{AA_START}' AND {_sql.utc('time')} < TIMESTAMP '{_sql.next_day(AA_END)}' GROUP BY 1),
v AS (SELECT exp_group AS arm, ctr AS y, x FROM units LEFT JOIN before USING (user_id) WHERE ctr IS NOT NULL),
th AS (SELECT coalesce(CASE WHEN var_samp(x) > 0 THEN covar_samp(y, x) / var_samp(x) END, 0) AS theta, avg(x) AS mean_x FROM v WHERE x IS NOT NULL),
tested AS (SELECT 'ctr' AS metric, arm, y AS v FROM v
         UNION ALL SELECT 'adjusted_ctr', arm, coalesce(y - theta * (x - mean_x), y) FROM v, th),
mom AS (SELECT metric, count(*) FILTER (WHERE arm = {GROUP_A}) AS n_a, count(*) FILTER (WHERE arm = {GROUP_B}) AS n_b,
               avg(v) FILTER (WHERE arm = {GROUP_A}) AS mean_a, avg(v) FILTER (WHERE arm = {GROUP_B}) AS mean_b,
               var_samp(v) FILTER (WHERE arm = {GROUP_A}) AS var_a, var_samp(v) FILTER (WHERE arm = {GROUP_B}) AS var_b
        FROM tested GROUP BY metric),
tt AS ({_sql.welch_select('metric, ')})
SELECT metric, n_a, n_b, mean_a, mean_b, t, df, {_sql.student_t_p()} AS p_value FROM tt"""
# With five groups there are four degrees of freedom, for which the upper tail is exp(-x / 2) (1 + x / 2).
EXPERIMENT_SPLIT_CHECK_SQL = f"""WITH u AS (
  SELECT user_id, min(exp_group) AS g, count(DISTINCT exp_group) AS n FROM feed_actions
  WHERE {_sql.utc('time')} >= TIMESTAMP '{START}' AND {_sql.utc('time')} < TIMESTAMP '{_sql.next_day(END)}' AND exp_group BETWEEN 0 AND 4 GROUP BY 1),
m AS (SELECT exp_group, count(DISTINCT user_id) AS mixed FROM feed_actions JOIN u USING (user_id)
      WHERE n > 1 AND {_sql.utc('time')} >= TIMESTAMP '{START}' AND {_sql.utc('time')} < TIMESTAMP '{_sql.next_day(END)}' GROUP BY 1),
s AS (SELECT CAST(r.g AS INTEGER) AS exp_group, count(u.g) AS users FROM range(0, 5) r(g) LEFT JOIN u ON u.g = r.g AND n = 1 GROUP BY 1),
e AS (SELECT sum(users) / 5.0 AS expected FROM s), c AS (SELECT sum(pow(users - expected, 2) / expected) AS x FROM s, e)
SELECT exp_group, users, coalesce(mixed, 0) AS mixed_users, CAST(expected AS DOUBLE) AS expected_users, x AS chi_square, exp(-x / 2) * (1 + x / 2) AS p_value
FROM s LEFT JOIN m USING (exp_group), e, c"""

REFERENCE_SQL = {
    "cuped_ctr_test": CUPED_CTR_TEST_SQL,
    "experiment_split_check": EXPERIMENT_SPLIT_CHECK_SQL,
    "user_ctr": USER_CTR_SQL,
    "group_ctr": GROUP_CTR_SQL,
    "smoothed_ctr": SMOOTHED_CTR_SQL,
    "linearized_likes": LINEARIZED_LIKES_SQL,
    "welch_ttest_ctr": WELCH_TTEST_CTR_SQL,
    "mann_whitney_ctr": MANN_WHITNEY_CTR_SQL,
    "prob_superiority_ctr": PROB_SUPERIORITY_CTR_SQL,
    "ctr_histogram": CTR_HISTOGRAM_SQL,
    "experiment_pairwise_tests": EXPERIMENT_PAIRWISE_TESTS_SQL,
    "ctr_tests_by_segment": CTR_TESTS_BY_SEGMENT_SQL,
    "ctr_tests_by_age_band": CTR_TESTS_BY_AGE_BAND_SQL,
    "ctr_tests_by_gender": CTR_TESTS_BY_GENDER_SQL,
    "linearized_ttest": LINEARIZED_TTEST_SQL,
    "smoothed_ctr_tests": SMOOTHED_CTR_TESTS_SQL,
}
