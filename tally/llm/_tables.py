"""Reading text tables, and keeping intermediate tables where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import output_dir
from tally.sources.tables import table_path


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    Later steps then read files that outlive the executors which wrote them, and
    don't repeat the work behind them.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
