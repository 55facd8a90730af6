"""Packed token rows as matrix files that a training job maps into memory.

Every task writes three files of its own below the given folder:

- ``<part>.ids``: the id matrix, row after row, as little-endian integers of ``id_bytes`` bytes each;
- ``<part>.positions``: a matrix of the same shape with each id's position in its segment, 16 bits each;
- ``<part>.segments``: an Arrow file with each row's ``segment_ends``, ``documents`` and ``starts``.

The Parquet table ``parts`` beside them lists the files of the tasks that were completed. A task that is
repeated after a lost executor writes files with new names, and what the lost one left is not listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tally.llm._tables import read_text_table
from tally.llm.token_matrix import BLOCK_ROWS, CAPACITY, id_matrix, row_packer, rows_schema
from tally.llm.word_tokens import vocabulary_path, word_tokenizer
from tally.session import output_dir

PARTS = "part string, n_rows bigint, capacity int, id_bytes int, id_type string"
SEGMENTS = ["segment_ends", "documents", "starts"]


def _writer(pack: Callable, folder: str, vocabulary: str, capacity: int, id_type: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        part = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        n_rows, id_bytes = 0, 4
        with ExitStack() as opened:
            for rows in pack(batches):
                if not n_rows:
                    id_bytes = 2 if word_tokenizer(vocabulary).tokenizer.get_vocab_size() <= 1 << 16 else 4
                    files.create_dir(root, recursive=True)
                    ids, positions, segments = (
                        opened.enter_context(files.open_output_stream(f"{root}/{part}.{name}")) for name in ("ids", "positions", "segments")
                    )
                    index = opened.enter_context(pa.ipc.new_file(segments, rows.select(SEGMENTS).schema))
                ids.write(id_matrix(rows.column("ids").to_pylist()).astype(f"<u{id_bytes}").tobytes())
                positions.write(b"".join(rows.column("positions").to_pylist()))
                index.write_batch(rows.select(SEGMENTS))
                n_rows += rows.num_rows
        if n_rows:
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "n_rows": n_rows, "capacity": capacity, "id_bytes": id_bytes, "id_type": id_type}],
                pa.schema({"part": pa.string(), "n_rows": pa.int64(), "capacity": pa.int32(), "id_bytes": pa.int32(), "id_type": pa.string()}),
            )

    return write


def write_token_files(
    docs: DataFrame, path: str | None = None, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = CAPACITY, block_rows: int = BLOCK_ROWS,
) -> str:
    """Write all documents as packed rows of token ids; returns the folder.

    The rows are those of ``token_rows``. ``path`` must be new, absolute and within reach of every executor;
    by default it is a new folder in the session's checkpoint folder. A table without documents gives no matrix files.
    """
    path = output_dir(docs.sparkSession, "token-files", path)
    vocabulary = vocabulary_path(vocabulary)
    id_type = docs.schema[id_column].dataType.simpleString()
    write = _writer(row_packer(vocabulary, capacity, block_rows), f"{path}/matrices", vocabulary, capacity, id_type)
    docs.select(id_column, text_column).mapInArrow(write, PARTS).write.parquet(f"{path}/parts")
    return path


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for part in (part for batch in batches for part in batch.to_pylist()):
            name, capacity, id_bytes = f"{root}/{part['part']}", part["capacity"], part["id_bytes"]
            with files.open_input_stream(f"{name}.ids") as ids, files.open_input_stream(f"{name}.positions") as positions:
                with files.open_input_file(f"{name}.segments") as segments, pa.ipc.open_file(segments) as index:
                    for place in range(index.num_record_batches):
                        rows = index.get_batch(place)
                        matrix = np.frombuffer(ids.read(rows.num_rows * capacity * id_bytes), f"<u{id_bytes}").astype("<u4")
                        columns = [
                            [row.tobytes() for row in values.reshape(rows.num_rows, capacity)]
                            for values in (matrix, np.frombuffer(positions.read(rows.num_rows * capacity * 2), "<u2"))
                        ]
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(column, pa.binary()) for column in columns), *rows.columns], ["ids", "positions", *SEGMENTS]
                        )

    return read


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_token_files`` has written below ``path``, with the columns of ``token_rows``.

    Without any documents, their ids count as bigint.
    """
    parts = spark.read.schema(PARTS).parquet(f"{path}/parts")
    first = parts.select("id_type").first()
    spread = parts.repartition(max(1, parts.count()))
    return spread.mapInArrow(_reader(f"{path}/matrices"), rows_schema(first.id_type if first else "bigint"))


def document_token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids, written as matrix files and read back."""
    return read_token_files(spark, write_token_files(read_text_table(spark, tables_dir, "documents")))
