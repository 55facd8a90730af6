"""Daily ETL: per-user feed and messaging counters, sliced by age, gender and OS.

The per-user tables are keyed by (day, user), so a range of days is computed
in one pass; the three slices come from one grouping-sets aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.timefuncs import day_end, day_start
from tally.operators.relational import bin_right_closed, recode

COUNTERS = ["likes", "views", "messages_received", "messages_sent", "users_received", "users_sent"]

# Age bands of the slice report: right-closed edges and their labels as the
# report names them (the last two labels do not match their edges).
AGE_EDGES = [0, 18, 32, 40, 150]
AGE_LABELS = ["до 18", "18-32", "32-45", "45+"]
# Gender codes of the slice report: 0 is male ('М'), 1 is female ('Ж').
GENDER_LABELS = {0: "М", 1: "Ж"}


def _days(df: DataFrame, start, end) -> DataFrame:
    return df.where((F.col("time") >= day_start(start)) & (F.col("time") < day_end(end)))


def user_feed_daily(feed: DataFrame, start, end=None) -> DataFrame:
    """Likes and views per (day, user_id, age, gender, os); nulls are values of their own."""
    return (
        _days(feed, start, end or start)
        .groupBy(F.to_date("time").alias("day"), "user_id", "age", "gender", "os")
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
    )


def user_messaging_daily(messages: DataFrame, start, end=None, how: str = "inner") -> DataFrame:
    """Messages sent and received and distinct partners per (day, user).

    Sender side: messages_sent (rows with a recipient) and users_sent (distinct
    recipients). Receiver side: messages_received and users_received (distinct
    senders). ``how="inner"`` keeps users on both sides, ``"full"`` users on either.
    """
    if how not in ("inner", "full"):
        raise ValueError("how must be 'inner' or 'full'")
    rows = _days(messages, start, end or start).withColumn("day", F.to_date("time"))
    sent = rows.groupBy("day", "user_id").agg(
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )
    received = (
        rows.where(F.col("receiver_id").isNotNull())
        .groupBy("day", F.col("receiver_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("messages_received"),
            F.count_distinct(F.col("user_id")).alias("users_received"),
        )
    )
    return sent.join(received, on=["day", "user_id"], how=how).select(
        "day", "user_id", "messages_sent", "users_sent", "messages_received", "users_received"
    )


def user_daily_profile(feed_daily: DataFrame, messaging_daily: DataFrame, how: str = "left") -> DataFrame:
    """Feed rows with the user's messaging counters of the same day (null where the user has none)."""
    return feed_daily.join(messaging_daily, on=["day", "user_id"], how=how).select(
        "day",
        "user_id",
        "age",
        "gender",
        "os",
        "likes",
        "views",
        "messages_received",
        "messages_sent",
        "users_received",
        "users_sent",
    )


def _sums() -> list:
    return [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS]


def _age_grid(age_rows: DataFrame) -> DataFrame:
    """All four age bands for every day of ``age_rows``, zeros where a band is empty.

    ``age_rows`` holds the sums per (day, band) including the rows whose age
    falls in no band (band null), so its days are exactly the days with
    profile rows. One aggregate per day spreads the bands into columns
    (rows of no band match no label), and ``inline`` turns them back into
    one row per band: no grid table and no second pass.
    """
    wide = age_rows.groupBy("day").agg(
        *[
            F.sum(F.when(F.col("metric_values") == label, F.col(c))).alias(f"_{i}_{c}")
            for i, label in enumerate(AGE_LABELS)
            for c in COUNTERS
        ]
    )
    bands = F.array(
        *[
            F.struct(
                F.lit(label).alias("metric_values"),
                *[F.coalesce(F.col(f"_{i}_{c}"), F.lit(0)).cast("long").alias(c) for c in COUNTERS],
            )
            for i, label in enumerate(AGE_LABELS)
        ]
    )
    return wide.select("day", F.inline(bands))


def slice_by_age(profile: DataFrame) -> DataFrame:
    """Six counters summed per day and age band; all bands present, ages outside (0, 150] dropped."""
    band = bin_right_closed(F.col("age"), AGE_EDGES, AGE_LABELS)
    rows = profile.groupBy("day", band.alias("metric_values")).agg(*_sums())
    return _age_grid(rows)


def slice_by_gender(profile: DataFrame) -> DataFrame:
    """Six counters summed per day and gender label; null genders dropped."""
    return (
        profile.where(F.col("gender").isNotNull())
        .groupBy("day", recode(F.col("gender"), GENDER_LABELS).alias("metric_values"))
        .agg(*_sums())
    )


def slice_by_os(profile: DataFrame) -> DataFrame:
    """Six counters summed per day and exact os value; null os dropped."""
    return (
        profile.where(F.col("os").isNotNull())
        .groupBy("day", F.col("os").alias("metric_values"))
        .agg(*_sums())
    )


def daily_slices(profile: DataFrame) -> DataFrame:
    """The age, gender and OS slices of every day in ``profile``, from one aggregate.

    Columns: day, slice, metric_values and the six counters. Each profile row becomes
    one entry for its gender, one for its OS and one for every age band, with zeros in
    the bands that it isn't in, so that all bands are present. Entries are combined
    before the shuffle.
    """
    band = bin_right_closed(F.col("age"), AGE_EDGES, AGE_LABELS)

    def entry(name: str, value: F.Column, counts: F.Column | None = None) -> F.Column:
        counters = [F.col(c) if counts is None else F.when(counts, F.col(c)).otherwise(0) for c in COUNTERS]
        return F.struct(F.lit(name).alias("slice"), value.alias("metric_values"), *[c.cast("long").alias(n) for c, n in zip(counters, COUNTERS)])

    entries = [entry("gender", F.when(F.col("gender").isNotNull(), recode(F.col("gender"), GENDER_LABELS))), entry("os", F.col("os"))]
    entries += [entry("age", F.lit(label), band == label) for label in AGE_LABELS]
    rows = profile.select("day", F.inline(F.array(*entries))).where(F.col("metric_values").isNotNull())
    return rows.groupBy("day", "slice", "metric_values").agg(*_sums())
