"""Turning trees of replies into conversations: one for each chosen way from a first message to a last reply.

Message ids alone take part in the repeated self-joins. Each join doubles the distance
that it looks ahead, so a thread of a thousand replies takes ten joins, and only the
chosen ways are ever written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm._tables import stored


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """Tables of the ancestor 1, 2, 4, ... steps above each message.

    Each has a row per message: ``tree``, ``message``, ``up`` (null beyond the first
    message), and ``score`` and ``steps``, summed from the message to below ``up``.
    """
    known = messages.select("tree", F.col("message").alias("up"), F.lit(True).alias("known"))
    first = (
        messages.join(known, ["tree", "up"], "left")
        .select("tree", "message", F.when(F.col("known"), F.col("up")).alias("up"), "score", F.lit(1).cast("long").alias("steps"))
    )
    levels = [stored(first, "ancestors")]
    longest = levels[0].count()
    while levels[-1].where("up IS NOT NULL").limit(1).count():
        if 2 ** len(levels) > 2 * longest:
            raise ValueError("some messages are replies to their own replies")
        last = levels[-1]
        above = last.select(
            "tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("steps").alias("far")
        )
        further = last.where("up IS NOT NULL").join(above, ["tree", "up"]).select(
            "tree", "message", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("steps") + F.col("far")).alias("steps")
        )
        levels.append(stored(further.union(last.where("up IS NULL")), "ancestors"))
    return levels


def ranked_paths(messages: DataFrame, most: int | None = None) -> DataFrame:
    """The ways from first messages to last replies, best first, as rows of their messages.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``up`` (the message it
    answers; null or unknown for a first message) and ``score`` (null counts as 0). A
    way's score is the mean of its messages' scores; equal scores go by the id of the
    last reply. With ``most``, only that many ways of each tree are kept.

    Columns: ``tree``, ``leaf``, ``rank`` (from 1), ``path_score``, ``message`` and
    ``above`` (messages between it and the leaf, which has 0).
    """
    messages = messages.select("tree", "message", "up", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    levels = _ancestors(messages)
    answered = levels[0].select("tree", F.col("up").alias("message")).where("message IS NOT NULL")
    best_first = Window.partitionBy("tree").orderBy(F.desc("path_score"), "leaf")
    leaves = (
        levels[-1].join(answered, ["tree", "message"], "left_anti")
        .select("tree", F.col("message").alias("leaf"), (F.col("score") / F.col("steps")).alias("path_score"))
        .withColumn("rank", F.row_number().over(best_first))
    )
    if most is not None:
        leaves = leaves.where(F.col("rank") <= most)
    paths = leaves.select("*", F.col("leaf").alias("message"), F.lit(0).cast("long").alias("above"))
    for k, level in enumerate(levels[:-1]):
        higher = paths.join(level.where("up IS NOT NULL").select("tree", "message", "up"), ["tree", "message"])
        higher = higher.withColumn("message", F.col("up")).withColumn("above", F.col("above") + 2**k)
        paths = stored(paths.unionByName(higher.drop("up")), "paths")
    return paths
