"""Relational helpers that add semantics beyond a single Spark call."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, for exports whose repeated rows of a key are identical copies.

    A hash shuffle on the key; the key is unique after it, so there is no skew.
    """
    return df.dropDuplicates([key])


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per non-null value of ``col`` (map-side combined, so hot values do not skew)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a final merge
    of at most k rows per partition; the numbering window then runs on k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def join_by_rank(left: DataFrame, right: DataFrame, rank: str = "rank") -> DataFrame:
    """Left-join two numbered short lists by their position."""
    return left.join(right, on=rank, how="left")


def bin_right_closed(value: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label right-closed bins (edges[i], edges[i+1]]; values outside every bin get null."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of consecutive edges")
    v = _col(value)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def recode(value: Column | str, mapping: Mapping[object, str]) -> Column:
    """Replace coded values with labels; other non-null values keep their text."""
    v = _col(value)
    expr = None
    for code, label in mapping.items():
        cond = v == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(v.cast("string"))


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``value`` among ``bins`` equal-width bins spanning [lo, hi].

    floor((v - lo) / width) + 1, the maximum goes in the last bin, and every
    value is in bin 1 when the span is zero.
    """
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((value - lo) / width).cast("int") + 1
    return F.when(width == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def with_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Add the columns of ``row``, a table of exactly one row, to every row of ``df``.

    ``row`` is a global aggregate (totals, a pooled rate, a span, quantile
    cuts): its size does not grow with the data, so it is broadcast and
    ``df`` is neither shuffled nor multiplied. (Scalar subqueries would also
    express this, but when one-row aggregates are built from each other, as in
    ``exact_median``, their nested subqueries re-run the scans; the broadcast
    is computed once.)
    """
    return df.crossJoin(F.broadcast(row))


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts of non-null ``value`` in ``bins`` equal-width bins with edges shared by all ``by`` groups.

    One row per group with values and per bin 1..bins, empty bins included:
    by..., bin, lower, upper, count. The span is a one-row aggregate joined by
    broadcast; the cell grid has (groups x bins) rows.
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    span = vals.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    counts = (
        with_row(vals, span)
        .withColumn("bin", equal_width_bin(F.col("_v"), F.col("_lo"), F.col("_hi"), bins))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # the groups that have values; without groups, one row when there is any value
    groups = vals.select(*by).distinct() if by else vals.select(F.lit(1).alias("_any")).limit(1)
    # the output grid: every group with values, expanded to the fixed bins 1..bins
    cells = with_row(
        groups.select(*by, F.explode(F.sequence(F.lit(1), F.lit(int(bins)))).alias("bin")), span
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return cells.join(counts, on=[*by, "bin"], how="left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count"),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
