"""Matrix files of packed token rows, read with numpy alone and through Spark."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from compare import data_dir
from tally.llm import token_files
from tally.llm._tables import read_text_table
from tally.llm.token_matrix import token_rows
from tally.llm.word_tokens import vocabulary_path, word_tokenizer


def test_numpy_reads_every_document_back(spark, scratch):
    docs = read_text_table(spark, data_dir("odd"), "documents").select("doc_id", "text").dropDuplicates(["doc_id"])
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    path = token_files.write_token_files(docs, f"{scratch}/tokens", capacity=256, block_rows=50)
    # What a task left behind when its executor was lost; made up for this test.
    with open(f"{path}/matrices/000000-lost.ids", "wb") as file:
        file.write(b"half a row")

    found: dict = {}
    for part in spark.read.parquet(f"{path}/parts").collect():
        name = f"{path}/matrices/{part.part}"
        ids = np.memmap(f"{name}.ids", f"<u{part.id_bytes}", "r", shape=(part.n_rows, part.capacity))
        positions = np.memmap(f"{name}.positions", "<u2", "r", shape=ids.shape)
        with pa.ipc.open_file(f"{name}.segments") as segments:
            rows = segments.read_all().to_pylist()
        assert len(rows) == len(ids)
        for row_ids, row_positions, row in zip(ids, positions, rows):
            for key, start, begin, end in zip(row["documents"], row["starts"], row["segment_ends"], row["segment_ends"][1:]):
                assert (row_positions[begin:end] == np.arange(end - begin)).all()
                found.setdefault(key, []).append((start, row_ids[begin:end].tolist()))
    tokenizer = word_tokenizer(vocabulary_path())
    for row in docs.collect():
        ids = [k for _, piece in sorted(found.pop(row.doc_id)) for k in piece]
        assert ids == [*np.frombuffer(tokenizer.encode(row.text or ""), np.uint32), 0]
    assert not found


def test_files_hold_the_packed_rows(spark, scratch):
    docs = read_text_table(spark, data_dir("odd"), "documents")
    written = token_files.read_token_files(spark, token_files.write_token_files(docs, f"{scratch}/tokens"))
    rows = token_rows(docs)
    assert written.dtypes == rows.dtypes
    digest = lambda table: sorted(map(tuple, table.select(F.md5("ids"), F.md5("positions"), F.to_json(F.struct("segment_ends", "documents", "starts"))).collect()))
    assert digest(written) == digest(rows)


def test_no_documents_give_no_matrices(spark, scratch):
    docs = spark.createDataFrame([], "doc_id string, text string")
    path = token_files.write_token_files(docs, f"{scratch}/tokens")
    assert token_files.read_token_files(spark, path).count() == 0 and not os.path.exists(f"{path}/matrices")
