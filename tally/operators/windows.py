"""Row-position windows over ordered series (one series = one window partition).

The series here are metric time series whose length is bounded by the time
span divided by the bucket width, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(series: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*series).orderBy(order)


def rolling_quantile(value: str, q: float, w: Window, n: int) -> Column:
    """Interpolated quantile of the ``n`` previous rows; null unless all ``n`` exist and are non-null."""
    frame = w.rowsBetween(-n, -1)
    return F.when(
        F.count(F.col(value)).over(frame) == n,
        F.percentile(F.col(value), F.lit(q)).over(frame),
    )


def rolling_mean(value: str, w: Window, before: int, after: int) -> Column:
    """Mean of the non-null values in rows i-before..i+after; null when there are none."""
    return F.avg(F.col(value)).over(w.rowsBetween(-before, after))


def previous_value(value: str, w: Window, k: int = 1) -> Column:
    return F.lag(F.col(value), k).over(w)


def latest_rows(df: DataFrame, series: Sequence[str], order: str) -> DataFrame:
    """The last row of each series."""
    w = Window.partitionBy(*series).orderBy(F.col(order).desc())
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")
