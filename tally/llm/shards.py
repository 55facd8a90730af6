"""Dealing a table into shuffled shards by a two-pass external shuffle.

The first pass scatters rows by seeded hashes into buckets small enough for one
worker's memory. The second puts each bucket in random order and writes it. Which shard
a row belongs to follows from its id and the number of shards alone, so adding a shard
moves rows into the new one only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm._tables import free_name, read_text_table
from tally.session import output_dir

BUCKET_BYTES = 8 << 20
ROW_BYTES = 16
BROADCAST_BUCKETS = 1_000_000


def shard_of(key: Column, shards: int, seed: int = 7) -> Column:
    """The shard, from 0, of a row with this key; a null is a key like others.

    The last number k below ``shards`` whose hash with the key is a multiple of k + 1.
    Each shard is as likely as any other, and one shard more only takes rows into itself.
    """
    numbers = F.sequence(F.lit(0), F.lit(shards - 1))
    return F.array_max(F.filter(numbers, lambda k: F.pmod(F.xxhash64(F.lit(seed), key, k), k + 1) == 0))


def row_size(text: Column) -> Column:
    """Bytes that a row counts for: its text in UTF-8 and a fixed share."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _shuffler(seed: int, bucket: str, place: str):
    def shuffle(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Fisher-Yates over one bucket, whose rows are first put in a fixed order so that a repeated task agrees."""
        rows = rows.sort_by(place)
        order = np.arange(rows.num_rows)
        draws = np.random.Generator(np.random.PCG64([seed, *(k.as_py() for k in key)])).random(rows.num_rows)
        for last in range(rows.num_rows - 1, 0, -1):
            other = int(draws[last] * (last + 1))
            order[last], order[other] = order[other], order[last]
        rows = rows.take(pa.array(order))
        return rows.set_column(rows.schema.get_field_index(place), place, pa.array(np.arange(rows.num_rows)))

    return shuffle


def write_shards(
    docs: DataFrame, shards: int, path: str | None = None, id_column: str = "doc_id", text_column: str = "text",
    seed: int = 7, bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` as shuffled shards and return them as read back.

    Below ``path`` (a new folder in the session's checkpoint folder by default) is a
    folder for each shard. The result has all columns of ``docs``, and ``shard`` and
    ``slot``, the row's place in its shard, without gaps from 0; columns of ``docs`` with these
    names get replaced. Rows that repeat an id share its shard, but not its bucket, so a
    frequent id fills no worker's memory.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    bucket, place = free_name(docs, "bucket"), free_name(docs, "place")
    total = docs.agg(F.sum(row_size(F.col(text_column)))).first()[0] or 0
    buckets = max(4, math.ceil(total / shards / bucket_bytes))
    scattered = (
        docs.withColumn("shard", shard_of(F.col(id_column), shards, seed))
        .withColumn(place, F.monotonically_increasing_id())
        .withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed), id_column, place), F.lit(buckets)).cast("int"))
    )
    shuffled = scattered.groupBy("shard", bucket).applyInArrow(_shuffler(seed, bucket, place), scattered.schema)
    path = output_dir(spark, "shards", path)
    shuffled.sortWithinPartitions("shard", bucket, place).write.partitionBy("shard").parquet(path)

    written = spark.read.schema(shuffled.schema).parquet(path)
    sizes = written.groupBy("shard", bucket).agg(F.count(F.lit(1)).alias("slot"))
    sizes = sizes.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct(bucket, "slot"))).alias("slot"))
    if shards * buckets <= BROADCAST_BUCKETS:  # else the written rows are shuffled to meet their shard's sizes
        sizes = F.broadcast(sizes)
    before = F.aggregate(F.filter("slot", lambda x: x[bucket] < F.col(bucket)), F.lit(0).cast("long"), lambda total, x: total + x["slot"])
    return written.join(sizes, "shard").withColumn("slot", before + F.col(place)).select(*docs.columns, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Where every document went, its size and checksum as read from the shards, and its shard if there were one more."""
    written = write_shards(read_text_table(spark, tables_dir, "documents").select("doc_id", "text"), shards)
    return written.select(
        "doc_id", row_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
