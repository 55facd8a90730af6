"""Packing whole documents into as few training sequences of a fixed length as can be.

Documents become token ids, documents longer than a sequence are cut, and the pieces'
lengths alone decide which pieces share a sequence. Only the count of each length, at
most as many numbers as a sequence has tokens, and the plan made from them leave the
executors; each piece then finds its own place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm._tables import free_name, read_text_table, stored
from tally.llm.packing_plan import Filling, plan_sequences
from tally.llm.word_tokens import vocabulary_path, word_tokenizer

CAPACITY = 2048
END_OF_DOCUMENT = 0


def token_pieces(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY, with_ids: bool = True
) -> DataFrame:
    """The documents' token ids, each document followed by id 0, in pieces of at most ``capacity`` ids.

    Only documents longer than that are cut; all their pieces but the last are full.
    Columns: the document's id, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers)
    and, if asked for, ``ids``. A null text counts as empty and gives one piece with
    the closing id.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    columns = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            place, piece, start, length, checksum, ids = [], [], [], [], [], []

            def rows() -> pa.RecordBatch:
                arrays = [batch.column(0).take(pa.array(place, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                arrays += [pa.array(length, pa.int64()), pa.array(checksum, pa.int64())]
                if with_ids:
                    ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))))
                return pa.RecordBatch.from_arrays(arrays, columns)

            for row, text in enumerate(batch.column(1)):
                packed = tokenizer.encode(text.as_py() or "") + end
                for number, begin in enumerate(range(0, len(packed), 4 * capacity)):
                    part = packed[begin : begin + 4 * capacity]
                    place.append(row)
                    piece.append(number)
                    start.append(begin // 4)
                    length.append(len(part) // 4)
                    checksum.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
                if len(ids) > 4000:
                    yield rows()
                    for values in (place, piece, start, length, checksum, ids):
                        values.clear()
            yield rows()

    schema = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select(id_column, text_column).mapInArrow(cut, schema).withColumnRenamed("id", id_column)


class _Places:
    """Where the n-th piece of each length goes, as arrays to search."""

    def __init__(self, plan: list[Filling], capacity: int):
        entries: list[list[tuple[int, int, int, int]]] = [[] for _ in range(capacity + 1)]
        first_sequence = 0
        for filling in plan:
            offset = 0
            for length, times in sorted(filling.pieces.items(), reverse=True):
                entries[length].append((filling.copies * times, times, first_sequence, offset))
                offset += length * times
            first_sequence += filling.copies
        self.first_entry = np.cumsum([0, *map(len, entries)])
        pieces, self.times, self.sequence, self.offset = np.array([x for of in entries for x in of] or np.empty((0, 4)), np.int64).T
        self.begin = np.cumsum(pieces) - pieces  # pieces of this and of shorter lengths that come before
        self.shorter = np.append(self.begin, 0)[np.minimum(self.first_entry, len(self.begin))]

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entry = np.searchsorted(self.begin, self.shorter[length] + number, side="right") - 1
        within = self.shorter[length] + number - self.begin[entry]
        copy, slot = np.divmod(within, self.times[entry])
        return self.sequence[entry] + copy, self.offset[entry] + slot * length


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of a sequence lie end to end from offset 0. Columns that have these two names are
    replaced, all others stay as they are.
    Pieces of one length are numbered within each stored part, and parts are shifted by
    the counts before them, so a length that most pieces share is no bottleneck.
    """
    row = free_name(pieces, "_row")
    rows = stored(pieces.drop("sequence_id", "offset").withColumn(row, F.monotonically_increasing_id()), "pieces")
    keys = rows.select(F.col(row).alias("_row"), F.shiftright(row, 33).alias("_part"), "length")
    counts = keys.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_count"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("_count")).collect():
        histogram[length] = count
    places = _Places(plan_sequences(histogram, capacity), capacity)

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "_part", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    in_part = Window.partitionBy("length", "_part").orderBy("_row")
    numbered = (
        keys.withColumn("_number", F.row_number().over(in_part) - 1)
        .join(shifts, ["length", "_part"])
        .select("_row", "length", (F.col("_number") + F.col("_before")).alias("_number"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("_number").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(sequence), pa.array(offset)], ["_row", "sequence_id", "offset"])

    placed = numbered.mapInArrow(place, "_row bigint, sequence_id bigint, offset bigint")
    return rows.join(placed.withColumnRenamed("_row", row), row).drop(row)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, with_ids: bool = True, **columns) -> DataFrame:
    """Token pieces of all documents with their sequence and their offset in it."""
    return pack_pieces(token_pieces(docs, vocabulary_path(vocabulary), with_ids=with_ids, **columns))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes, with checksums in place of the token ids."""
    return pack_documents(read_text_table(spark, tables_dir, "documents"), with_ids=False)
