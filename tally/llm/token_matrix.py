"""Documents as rows of a fixed number of token ids, ready to be read into a training batch.

Each row holds whole documents end to end, chosen by best-fit decreasing, with the places
where one document ends and the next begins. Only a document longer than a row is cut,
and its pieces say where they belong, so every document can be put together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tally.llm.word_tokens import vocabulary_path, word_tokenizer

CAPACITY = 2048
END_OF_DOCUMENT = 0
BLOCK_ROWS = 4096
BATCH_ROWS = 512


class FreeRoom:
    """Open rows by their free room: a segment tree over 0 to ``capacity`` that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room for ``length``, and that room; None if none has."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: go up until there is something on the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers; the longest pieces are placed first, each where least room stays free."""
    rows: list[list[int]] = []
    free = FreeRoom(capacity)
    for piece in np.argsort(-np.asarray(lengths, np.int64), kind="stable").tolist():
        row, room = free.take(lengths[piece]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.add(row, room - lengths[piece])
    return rows


def row_packer(path: str, capacity: int, block_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of ids and texts into batches of packed rows, at most ``BATCH_ROWS`` each; see ``token_rows``."""
    if capacity > 1 << 16:
        raise ValueError("positions have 16 bits")

    def pack(pieces: list[tuple[object, int, bytes]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        rows = best_fit_decreasing([len(ids) // 4 for _, _, ids in pieces], capacity)
        for begin in range(0, len(rows), BATCH_ROWS):
            columns: list[list] = [[], [], [], [], []]
            for row in rows[begin : begin + BATCH_ROWS]:
                lengths = [len(pieces[k][2]) // 4 for k in row]
                positions = np.concatenate([np.arange(n, dtype="<u2") for n in lengths]).tobytes()
                values = (
                    b"".join(pieces[k][2] for k in row).ljust(4 * capacity, b"\0"), positions.ljust(2 * capacity, b"\0"),
                    [0, *np.cumsum(lengths).tolist()], [pieces[k][0] for k in row], [pieces[k][1] for k in row],
                )
                for column, value in zip(columns, values):
                    column.append(value)
            kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(kind), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], NAMES)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        pieces: list[tuple[object, int, bytes]] = []
        size, kind = 0, pa.null()
        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                for begin in range(0, len(ids), 4 * capacity):
                    pieces.append((key, begin // 4, ids[begin : begin + 4 * capacity]))
                    size += len(pieces[-1][2])
                    if size >= 4 * capacity * block_rows:
                        yield from pack(pieces, kind)
                        pieces, size = [], 0
        if pieces:
            yield from pack(pieces, kind)

    return convert


def rows_schema(id_type: str) -> str:
    """Columns of packed rows for documents whose ids have this type."""
    return f"ids binary, positions binary, segment_ends array<int>, documents array<{id_type}>, starts array<bigint>"


def token_rows(
    docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = CAPACITY, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """All documents' token ids, each document followed by id 0, as rows of ``capacity`` ids.

    Columns: ``ids`` and ``positions`` (``capacity`` little-endian integers each, ids of 32
    and positions of 16 bits; positions start at 0 in every segment; the free end of a row is 0),
    ``segment_ends`` (cumulative lengths from 0, so that the last is the row's filling),
    and for each segment ``documents`` (the id) and ``starts`` (its document's ids before
    it). A null text is an empty one. Documents are packed within blocks of about
    ``block_rows`` rows as they are read, without a shuffle; a worker holds one block.
    """
    pack = row_packer(vocabulary_path(vocabulary), capacity, block_rows)
    return docs.select(id_column, text_column).mapInArrow(pack, rows_schema(docs.schema[id_column].dataType.simpleString()))


NAMES = ["ids", "positions", "segment_ends", "documents", "starts"]


def id_matrix(rows: Sequence[bytes]) -> np.ndarray:
    """Values of ``ids`` as one matrix, a row each."""
    return np.frombuffer(b"".join(rows), "<u4").reshape(len(rows), -1)

