"""A/A and A/B analysis of click-through rate (CTR = likes / views).

Everything starts from ``user_ctr``: one row per experiment group and user.
Tests reduce those rows to sufficient statistics on the executors (counts,
means, variances, or per-value counts for rank tests), so only a few rows
per test reach the p-value expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.draws import poisson_weight, uniform_index, unit_uniform
from tally.functions.numeric import ratio
from tally.functions.stats import chi_square_upper_p, normal_two_sided_p, welch_columns, welch_p
from tally.functions.timefuncs import day_end, day_start
from tally.operators.ranking import dense_index, running_total_before
from tally.operators.relational import histogram, with_row

LIKE, VIEW = "like", "view"


def user_ctr(feed: DataFrame, start, end, groups: Sequence[int]) -> DataFrame:
    """Likes, views and CTR per (exp_group, user_id) over the inclusive UTC dates start..end.

    Only the exact actions 'like' and 'view' count; other spellings and null
    actions count as neither but still make the user appear. Repeated rows
    count each time. ctr is null when views is 0.
    """
    rows = feed.where(
        (F.col("time") >= day_start(start))
        & (F.col("time") < day_end(end))
        & F.col("exp_group").isin(list(groups))
    )
    return (
        rows.groupBy("exp_group", "user_id")
        .agg(
            F.count_if(F.col("action") == LIKE).alias("likes"),
            F.count_if(F.col("action") == VIEW).alias("views"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def group_ctr(units: DataFrame) -> DataFrame:
    """Pooled CTR (sum of likes over sum of views) per group, next to the mean user CTR."""
    return units.groupBy("exp_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
        ratio(F.sum("likes"), F.sum("views")).alias("global_ctr"),
        F.avg("ctr").alias("mean_user_ctr"),
    )


def _pooled(units: DataFrame, name: str) -> DataFrame:
    return units.groupBy("exp_group").agg(ratio(F.sum("likes"), F.sum("views")).alias(name))


def _pooled_of(units: DataFrame, group: int, name: str) -> DataFrame:
    """One row with a group's pooled CTR, null when the group is absent."""
    return units.where(F.col("exp_group") == group).agg(ratio(F.sum("likes"), F.sum("views")).alias(name))


def _smoothed(alpha: float) -> F.Column:
    """Shrunk toward ``_prior``; the prior itself where there is nothing to weigh."""
    likes, views = F.col("likes") + F.lit(float(alpha)) * F.col("_prior"), F.col("views") + F.lit(float(alpha))
    return F.coalesce(F.when(F.col("_prior").isNotNull(), F.try_divide(likes, views)), F.col("_prior"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, prior_group: int | None = None) -> DataFrame:
    """(likes + alpha * prior) / (views + alpha), with prior the pooled CTR of the user's own group.

    ``prior_group`` shrinks every group toward that one group's pooled CTR
    instead. Users with 0 views get exactly the prior; null when the prior is null.
    The prior table has one row per group, so it is broadcast.
    """
    if prior_group is None:
        priors = _pooled(units, "_prior")
        joined = units.join(F.broadcast(priors), on="exp_group", how="left")
    else:
        prior = _pooled_of(units, prior_group, "_prior")
        joined = with_row(units, prior)
    return joined.withColumn("smoothed_ctr", _smoothed(alpha)).drop("_prior")


def linearized_likes(units: DataFrame, control: int, treatment: int, baseline: str = "control") -> DataFrame:
    """likes - baseline_ctr * views for the users of the control and treatment groups.

    ``baseline="control"`` uses the control group's pooled CTR for both groups
    (so the control mean is 0 and an effect shows in the treatment mean);
    ``baseline="own"`` uses each group's own pooled CTR, which centres both
    groups at 0 and hides any effect.
    """
    rows = units.where(F.col("exp_group").isin(control, treatment))
    if baseline == "own":
        base = _pooled(rows, "_base")
        joined = rows.join(F.broadcast(base), on="exp_group", how="left")
    elif baseline == "control":
        base = _pooled_of(rows, control, "_base")
        joined = with_row(rows, base)
    else:
        raise ValueError("baseline must be 'control' or 'own'")
    value = F.col("likes") - F.col("_base") * F.col("views")
    return joined.withColumn("linearized_likes", value.cast("double")).drop("_base")


# ---------------------------------------------------------------- tests


def welch_test(values: DataFrame, value: str, arm: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Welch's two-sided t-test of ``value`` between arms ``a`` and ``b`` (per ``by`` group).

    Columns: by..., n_a, n_b, mean_a, mean_b, t, df, p_value. Nulls in
    ``value`` aren't counted, but a ``by`` group that has nothing else keeps its row.
    One aggregate computes both arms' moments.
    """
    v = F.col(value).cast("double")
    rows = values.where(F.col(arm).isin(a, b))
    in_a, in_b = F.col(arm) == F.lit(a), F.col(arm) == F.lit(b)
    moments = rows.groupBy(*by).agg(
        F.count(F.when(in_a, v)).alias("n_a"),
        F.count(F.when(in_b, v)).alias("n_b"),
        F.avg(F.when(in_a, v)).alias("mean_a"),
        F.avg(F.when(in_b, v)).alias("mean_b"),
        F.var_samp(F.when(in_a, v)).alias("_var_a"),
        F.var_samp(F.when(in_b, v)).alias("_var_b"),
    )
    return with_welch(moments)


def with_welch(moments: DataFrame) -> DataFrame:
    """Add t, df and p_value to rows holding n_a, n_b, mean_a, mean_b, _var_a and _var_b."""
    cols = welch_columns(
        F.col("n_a"), F.col("mean_a"), F.col("_var_a"), F.col("n_b"), F.col("mean_b"), F.col("_var_b")
    )
    return (
        moments.withColumn("t", cols["t"])
        .withColumn("df", cols["df"])
        .withColumn("p_value", welch_p(F.col("t"), F.col("df")))
        .drop("_var_a", "_var_b")
    )


def rank_counts(values: DataFrame, value: str, arm: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group: n_a, n_b, wins (pairs with a > b), ties and the tie term sum(c^3 - c).

    The values are reduced to per-value counts per arm; the number of smaller
    b values for each value comes from a range-split running total, so no
    single task has to order a whole arm.
    """
    by = list(by)
    v = F.col(value).cast("double")
    rows = values.where(F.col(arm).isin(a, b)).select(*by, v.alias("_v"), F.col(arm))
    valued = F.col("_v").isNotNull()
    counts = rows.groupBy(*by, "_v").agg(
        F.count_if(valued & (F.col(arm) == F.lit(a))).alias("_ca"),
        F.count_if(valued & (F.col(arm) == F.lit(b))).alias("_cb"),
    )
    counts = running_total_before(counts, by, "_v", ["_cb"])
    c = (F.col("_ca") + F.col("_cb")).cast("double")
    return counts.groupBy(*by).agg(
        F.coalesce(F.sum("_ca"), F.lit(0)).cast("long").alias("n_a"),
        F.coalesce(F.sum("_cb"), F.lit(0)).cast("long").alias("n_b"),
        F.coalesce(F.sum(F.col("_ca") * F.col("_cb_before")), F.lit(0)).cast("long").alias("wins"),
        F.coalesce(F.sum(F.col("_ca") * F.col("_cb")), F.lit(0)).cast("long").alias("ties"),
        F.coalesce(F.sum(c * c * c - c), F.lit(0.0)).alias("_tie_term"),
    )


def with_mann_whitney(stats: DataFrame) -> DataFrame:
    """Add u, z and the two-sided normal-approximation p_value (continuity and tie corrected)."""
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    u = F.col("wins").cast("double") + F.col("ties").cast("double") / 2.0
    var = na * nb / 12.0 * (n + 1.0 - F.try_divide(F.col("_tie_term"), n * (n - 1.0)))
    valid = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (n > 1) & (var > 0)
    z = F.when(valid, (F.abs(u - na * nb / 2.0) - 0.5) / F.sqrt(var))
    return (
        stats.withColumn("u", u)
        .withColumn("z", z)
        .withColumn("p_value", F.when(F.col("z").isNotNull(), normal_two_sided_p(F.col("z"))))
    )


def mann_whitney(values: DataFrame, value: str, arm: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Two-sided Mann-Whitney rank-sum test: by..., n_a, n_b, wins, ties, u, z, p_value."""
    return with_mann_whitney(rank_counts(values, value, arm, a, b, by)).drop("_tie_term")


def prob_superiority(values: DataFrame, value: str, arm: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Exact P(random a value > random b value) over all n_a * n_b pairs, ties never winning."""
    stats = rank_counts(values, value, arm, a, b, by)
    pairs = F.col("n_a") * F.col("n_b")
    return stats.select(
        *by,
        "wins",
        "ties",
        pairs.cast("long").alias("pairs"),
        ratio("wins", pairs).alias("p_a_greater"),
        ratio("ties", pairs).alias("tie_share"),
    )


def two_tests(values: DataFrame, value: str, arm: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Welch and Mann-Whitney on the same values, one row per test.

    Columns: by..., test, n_a, n_b, mean_a, mean_b, statistic, p_value, where
    the statistic is t for 'welch' and u for 'mann_whitney'.
    """
    by = list(by)
    welch = welch_test(values, value, arm, a, b, by).select(
        *by,
        F.lit("welch").alias("test"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        F.col("t").alias("statistic"),
        "p_value",
    )
    rank = mann_whitney(values, value, arm, a, b, by).select(*by, "n_a", "n_b", "u", "p_value")
    means = welch.select(*by, "mean_a", "mean_b")
    if by:
        rank = rank.join(means, on=by, how="left")
    else:
        rank = with_row(rank, means)
    rank = rank.select(
        *by,
        F.lit("mann_whitney").alias("test"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        F.col("u").alias("statistic"),
        "p_value",
    )
    return welch.unionByName(rank)


def pairwise_welch(values: DataFrame, value: str, group: str) -> DataFrame:
    """Welch's test for every pair of groups group_a < group_b present in ``values``.

    Moments are computed once per group; the pairs come from a self-join of
    that small per-group table.
    """
    v = F.col(value).cast("double")
    present = values.select(group).distinct()
    moments = (
        values.where(v.isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"))
    )
    per_group = present.join(moments, on=group, how="left").select(
        F.col(group),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        "var",
    )
    a = per_group.select(
        F.col(group).alias("group_a"),
        F.col("n").alias("n_a"),
        F.col("mean").alias("mean_a"),
        F.col("var").alias("_var_a"),
    )
    b = per_group.select(
        F.col(group).alias("group_b"),
        F.col("n").alias("n_b"),
        F.col("mean").alias("mean_b"),
        F.col("var").alias("_var_b"),
    )
    pairs = a.join(F.broadcast(b), F.col("group_a") < F.col("group_b"))
    return with_welch(pairs)


# ---------------------------------------------------------------- histograms


def ctr_histogram(units: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of non-null user CTR in ``bins`` equal-width bins shared by all groups in ``units``.

    One row per group with values and per bin 1..bins, empty bins included.
    """
    return histogram(units, "ctr", bins, by=["exp_group"]).select(
        F.col("exp_group").cast("int").alias("exp_group"), "bin", "lower", "upper", F.col("count").alias("users")
    )


# ---------------------------------------------------------------- resampling


def resample_users(units: DataFrame, n: int = 500, replicates: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly ``n`` draws with replacement per group and replicate from users with a non-null ctr.

    Each group's users are numbered 0..size-1 (in parallel, see
    ``dense_index``); draw (replicate, group, d) takes the user at a hashed
    index, so the draws are uniform, independent and the same on every run
    and partitioning. Columns: replicate, exp_group, draw, user_id, ctr.
    """
    spark: SparkSession = units.sparkSession
    pop = units.where(F.col("ctr").isNotNull()).select("exp_group", "user_id", "ctr")
    indexed = dense_index(pop, ["exp_group"], "user_id")
    # (group, size) of every group as one short array: one entry per group
    sizes = indexed.groupBy("exp_group").agg(F.max("size").alias("size"))
    size_list = sizes.agg(F.collect_list(F.struct("exp_group", "size")).alias("_sizes"))
    # replicates x n draw positions from a parallel range (whose size the
    # planner knows), each expanded to the groups: the output size, set by parameters
    draws = spark.range(int(replicates) * int(n)).select(
        (F.floor(F.col("id") / n) + 1).cast("int").alias("replicate"),
        (F.pmod(F.col("id"), F.lit(n)) + 1).cast("int").alias("draw"),
        F.inline(size_list.scalar()),
    )
    draws = draws.withColumn(
        "idx", uniform_index(seed, F.col("size"), F.col("exp_group"), F.col("replicate"), F.col("draw"))
    ).drop("size")
    return draws.join(indexed.drop("size"), on=["exp_group", "idx"], how="inner").select(
        "replicate", F.col("exp_group").cast("int").alias("exp_group"), "draw", "user_id", "ctr"
    )


def aa_pvalues(draws: DataFrame, a: int, b: int) -> DataFrame:
    """One Welch p-value per replicate of two resampled groups: replicate, t, df, p_value."""
    return welch_test(draws, "ctr", "exp_group", a, b, by=["replicate"]).select("replicate", "t", "df", "p_value")


def aa_false_positive_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """replicates, rejections (p <= alpha; a null p is no rejection) and their share."""
    return pvalues.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.count_if(F.col("p_value") <= F.lit(alpha)).alias("rejections"),
    ).withColumn("share", ratio("rejections", "replicates"))


def poisson_bootstrap(units: DataFrame, replicates: int = 3000, seed: int = 0) -> DataFrame:
    """Pooled CTR of each group per replicate under independent Poisson(1) user weights.

    Each user row is expanded to one weight per replicate and immediately
    aggregated by (replicate, group), so only partial sums are shuffled.
    Columns: replicate, exp_group, ctr.
    """
    spark = units.sparkSession
    # Spread users over the shuffle partitions first: a small or coalesced input
    # would otherwise expand on very few tasks.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    users = units.select("exp_group", "user_id", "likes", "views").repartition(partitions, "user_id")
    weight = poisson_weight(unit_uniform(seed, F.col("exp_group"), F.col("user_id"), F.col("replicate")))
    expanded = users.select(
        "exp_group",
        "user_id",
        "likes",
        "views",
        F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))).alias("replicate"),
    ).withColumn("_w", weight)
    return expanded.groupBy("replicate", "exp_group").agg(
        ratio(F.sum(F.col("_w") * F.col("likes")), F.sum(F.col("_w") * F.col("views"))).alias("ctr")
    ).select(F.col("replicate").cast("int"), F.col("exp_group").cast("int"), "ctr")


def bootstrap_interval(boot: DataFrame, a: int, b: int, level: float = 0.95) -> DataFrame:
    """Percentile interval of ctr_b - ctr_a across replicates (replicates with a null side left out)."""
    per_rep = boot.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == a, F.col("ctr"))).alias("_a"),
        F.max(F.when(F.col("exp_group") == b, F.col("ctr"))).alias("_b"),
    )
    diffs = per_rep.where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).select(
        (F.col("_b") - F.col("_a")).alias("diff")
    )
    lo, hi = (1.0 - level) / 2.0, (1.0 + level) / 2.0
    return diffs.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("diff").alias("mean_diff"),
        F.percentile("diff", F.lit(lo)).alias("lower"),
        F.percentile("diff", F.lit(hi)).alias("upper"),
    )


def bucket_ctr(units: DataFrame, buckets: int = 50, seed: int = 0) -> DataFrame:
    """Pooled CTR per (exp_group, bucket), users hashed into ``buckets`` buckets by the seed."""
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("user_id")), F.lit(buckets)).cast("int")
    return (
        units.withColumn("bucket", bucket)
        .groupBy("exp_group", "bucket")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("likes").alias("likes"),
            F.sum("views").alias("views"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def per_user_metrics(units: DataFrame, control: int, treatment: int, alpha: float = 5.0) -> DataFrame:
    """Long table (metric, exp_group, user_id, value) of ctr, smoothed_ctr and linearized_likes.

    smoothed_ctr shrinks toward each group's own pooled rate; linearized_likes
    uses the control's pooled rate for both groups. Both rates come from one
    small per-group table joined by broadcast, so the user rows are read once.
    Null values stay, so that a metric without any value still shows.
    """
    rows = units.where(F.col("exp_group").isin(control, treatment))
    pooled = _pooled(rows, "_prior")
    base = _pooled_of(rows, control, "_base")
    wide = with_row(rows.join(F.broadcast(pooled), on="exp_group", how="left"), base)
    linear = F.col("likes") - F.col("_base") * F.col("views")
    return wide.unpivot(
        ["exp_group", "user_id"],
        [
            F.col("ctr").cast("double").alias("ctr"),
            _smoothed(alpha).cast("double").alias("smoothed_ctr"),
            linear.cast("double").alias("linearized_likes"),
        ],
        "metric",
        "value",
    )


# ---------------------------------------------------------------- adjustment by earlier behaviour


def ctr_before_and_during(feed: DataFrame, start, end, earlier_start, earlier_end, a: int, b: int) -> DataFrame:
    """Users of ``a`` and ``b`` with their CTR during the experiment (y) and before it (x), as arm, x, y.

    One pass over the feed counts both periods. What a user did earlier counts whatever their group was
    then; x is null without earlier views. A user seen in both groups has a row in each.
    """
    within = lambda first, last: (F.col("time") >= day_start(first)) & (F.col("time") < day_end(last))
    during, before = within(start, end), within(earlier_start, earlier_end)
    count = lambda rows, action: F.count_if(rows & (F.col("action") == action))
    arms = {"a": during & (F.col("exp_group") == a), "b": during & (F.col("exp_group") == b)}
    users = (
        feed.where((during & F.col("exp_group").isin(a, b)) | before)
        .groupBy("user_id")
        .agg(
            ratio(count(before, LIKE), count(before, VIEW)).alias("x"),
            *[ratio(count(rows, LIKE), count(rows, VIEW)).alias(f"_{arm}") for arm, rows in arms.items()],
        )
    )
    values = F.array(*[F.struct(F.lit(arm).alias("arm"), F.col(f"_{arm}").alias("y")) for arm in arms])
    return users.select("x", F.explode(values).alias("_v")).select("_v.arm", "x", "_v.y").where(F.col("y").isNotNull())


def adjusted_test(values: DataFrame) -> DataFrame:
    """Welch's tests of y between the arms 'a' and 'b', plain and less what x explains of it (CUPED).

    adjusted = y - theta * (x - mean x), with theta = covariance(x, y) / variance(x) over both arms; rows without
    x keep y. Every moment follows from one row of sums for each arm, so ``values`` is read once.
    """
    has_x, y = F.col("x").isNotNull(), F.col("y")
    paired, alone = F.when(has_x, y), F.when(~has_x, y)
    moments = []
    for arm in ("a", "b"):
        of = lambda value, arm=arm: F.when(F.col("arm") == arm, value)
        moments += [
            F.count(of(y)).alias(f"n_{arm}"), F.avg(of(y)).alias(f"mean_{arm}"), F.var_samp(of(y)).alias(f"var_{arm}"),
            F.count(of(paired)).alias(f"pairs_{arm}"), F.avg(of(F.col("x"))).alias(f"x_{arm}"), F.avg(of(paired)).alias(f"y_{arm}"),
            F.var_pop(of(F.col("x"))).alias(f"xx_{arm}"), F.var_pop(of(paired)).alias(f"yy_{arm}"),
            F.covar_pop(of(F.col("x")), of(paired)).alias(f"xy_{arm}"),
            F.count(of(alone)).alias(f"alone_{arm}"), F.avg(of(alone)).alias(f"rest_{arm}"), F.var_pop(of(alone)).alias(f"spread_{arm}"),
        ]
    row = values.agg(*moments)
    zero = F.lit(0.0)
    c = {name: F.coalesce(F.col(name), zero) for name in row.columns}
    pairs = c["pairs_a"] + c["pairs_b"]
    share = F.try_divide(c["pairs_a"] * c["pairs_b"], pairs)
    dx, dy = c["x_a"] - c["x_b"], c["y_a"] - c["y_b"]
    # Sums of squares and products about the common means, from those about each arm's own.
    squares = c["pairs_a"] * c["xx_a"] + c["pairs_b"] * c["xx_b"] + share * dx * dx
    products = c["pairs_a"] * c["xy_a"] + c["pairs_b"] * c["xy_b"] + share * dx * dy
    row = row.withColumn("theta", F.coalesce(F.when(squares > 0, products / squares), zero))
    row = row.withColumn("mean_x", F.coalesce(F.try_divide(c["pairs_a"] * c["x_a"] + c["pairs_b"] * c["x_b"], pairs), zero))
    tests = {"ctr": {}, "adjusted_ctr": {}}
    theta = F.col("theta")
    for arm in ("a", "b"):
        n, k, m = c[f"n_{arm}"], c[f"pairs_{arm}"], c[f"alone_{arm}"]
        mean = c[f"y_{arm}"] - theta * (c[f"x_{arm}"] - F.col("mean_x"))
        spread = k * F.greatest(zero, c[f"yy_{arm}"] - 2 * theta * c[f"xy_{arm}"] + theta * theta * c[f"xx_{arm}"]) + m * c[f"spread_{arm}"]
        gap = mean - c[f"rest_{arm}"]
        tests["ctr"] |= {f"mean_{arm}": F.col(f"mean_{arm}"), f"_var_{arm}": F.col(f"var_{arm}")}
        tests["adjusted_ctr"] |= {
            f"mean_{arm}": F.try_divide(k * mean + m * c[f"rest_{arm}"], n),
            f"_var_{arm}": F.when(n > 1, (spread + k * m / n * gap * gap) / (n - 1)),
        }
    names = ("mean_a", "mean_b", "_var_a", "_var_b")
    rows = [F.struct(F.lit(metric).alias("metric"), "n_a", "n_b", *[test[name].alias(name) for name in names]) for metric, test in tests.items()]
    return with_welch(row.select(F.inline(F.array(*rows))))


# ---------------------------------------------------------------- the split into groups


def split_check(feed: DataFrame, start, end, groups: Sequence[int]) -> DataFrame:
    """Users seen in each of ``groups`` alone and in several, with a chi-square test of equal sizes.

    One row per group, with or without users. The test is null when there are no users or one group only.
    """
    rows = feed.where((F.col("time") >= day_start(start)) & (F.col("time") < day_end(end)) & F.col("exp_group").isin(list(groups)))
    # A user has at most as many groups as are listed.
    users = rows.groupBy("user_id").agg(F.collect_set("exp_group").alias("_groups"))
    mixed = F.size("_groups") > 1
    sizes = users.select(F.explode("_groups").alias("exp_group"), mixed.alias("_mixed")).groupBy("exp_group")
    sizes = sizes.agg(F.count_if(~F.col("_mixed")).alias("users"), F.count_if("_mixed").alias("mixed_users"))
    listed = feed.sparkSession.createDataFrame([(group,) for group in sorted(set(groups))], "exp_group int")
    sizes = listed.join(sizes, "exp_group", "left").fillna(0, ["users", "mixed_users"])
    total, count = F.sum("users"), float(len(set(groups)))
    expected = total / count
    chi_square = F.try_divide(F.sum(F.col("users") * F.col("users")), expected) - total
    test = sizes.agg(expected.alias("expected_users"), F.when(F.lit(count > 1), chi_square).alias("chi_square"))
    return with_row(sizes, test.withColumn("p_value", chi_square_upper_p(F.col("chi_square"), F.lit(count - 1))))
