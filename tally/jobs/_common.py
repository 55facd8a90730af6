"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import prepare
from tally.sources import read_table


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Prepare the session and read the named input tables with their declared schemas."""
    prepare(spark)
    return [read_table(spark, tables_dir, name) for name in names]
