"""How the tokens of two tokenizers correspond, counted over all documents.

Two tokens are linked where they cover the same bytes of a text. How often a document's links occur
elsewhere takes a count over the whole table, which is done in external runs:

1. Tasks link the tokens of a few million characters at a time. Each such run's pairs of ids are counted by
   documents, dealt out by a digit of the first id, and stored in order as zstd blocks.
2. A k-way heap merge goes through all runs of a digit, one first id after the other. So it has every count of
   an id together, and with them the highest.
3. Counts stream back to the runs in the order of their pairs, and from there to the runs' documents.

Only pairs and counts travel. A pair that every document holds is one entry in each run.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm._tables import read_text_table, stored
from tally.llm.token_links import Links, between, token_linker

RUN_CHARACTERS = 1 << 22
DIGITS = 256
MERGED_AT_ONCE = 256
RUNS_PER_ANSWER = 1024
_LINKS, _LINK_ENDS, _DOCUMENT = range(DIGITS, DIGITS + 3)  # parts of a run after its blocks
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _packed(*rows: np.ndarray) -> bytes:
    return zstandard.compress(np.stack(rows).astype(np.int64).tobytes(), 1)


def _unpacked(block: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(block), np.int64).reshape(rows, -1)


def _run_batches(run: int, ids: pa.Array, links: Links) -> Iterator[pa.RecordBatch]:
    """A run's blocks of counted pairs, its links, and its documents."""
    digit = (links.pairs >> 32) % DIGITS
    order = np.argsort(digit, kind="stable")
    bounds = np.searchsorted(digit[order], np.arange(DIGITS + 1))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    pairs, documents = links.pairs[order], links.documents[order]
    filled = np.flatnonzero(np.diff(bounds)).tolist()
    blocks = [_packed(pairs[begin:end], documents[begin:end], np.zeros(end - begin)) for begin, end in zip(bounds[filled], bounds[1:][filled])]
    blocks += [_packed(place[links.pair]), _packed(links.pair_ends)]

    def batch(parts: list[int], data: list[bytes], ids: pa.Array, counts: np.ndarray | None = None, digests: list[str] | None = None) -> pa.RecordBatch:
        missing = pa.nulls(len(parts), pa.int64())
        columns = [missing] * 4 if counts is None else [pa.array(column) for column in counts.T]
        digests = pa.array(digests or [None] * len(parts), pa.string())
        arrays = [pa.array([run] * len(parts), pa.int64()), pa.array(parts, pa.int32()), pa.array(data, pa.binary()), ids, *columns, digests]
        return pa.RecordBatch.from_arrays(arrays, ["run", "part", "data", "id", *_COUNTS, "groups_sha256"])

    yield batch([*filled, _LINKS, _LINK_ENDS], blocks, pa.nulls(len(blocks), ids.type))
    begins = [0, *links.ends[:-1].tolist()]
    words = [links.stretches[begin:end].tobytes() for begin, end in zip(begins, links.ends.tolist())]
    yield batch([_DOCUMENT] * len(words), words, ids, links.counts, links.digests)


def _linked_runs(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Documents (``id``, ``text``) as runs of about ``RUN_CHARACTERS`` characters; a longer text is a run of its own."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker, run = token_linker(byte_file, piece_file), TaskContext.get().partitionId() << 32
        ids: list[pa.Array] = []
        texts: list[str | None] = []
        size = 0
        for batch in batches:
            begin = 0
            for place, text in enumerate(batch.column("text").to_pylist(), 1):
                texts.append(text)
                size += len(text or "") + 1
                if size >= RUN_CHARACTERS:
                    ids.append(batch.column("id").slice(begin, place - begin))
                    yield from _run_batches(run, pa.concat_arrays(ids), linker.link(texts))
                    run, begin, size, ids, texts = run + 1, place, 0, [], []
            ids.append(batch.column("id").slice(begin))
        if texts:
            yield from _run_batches(run, pa.concat_arrays(ids), linker.link(texts))

    kind = docs.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return docs.select("id", "text").mapInArrow(link, f"run long, part int, data binary, id {kind}, {counts}, groups_sha256 string")


def _by_first_id(block: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A block's columns (pair, count) for each first id, in order."""
    counted = _unpacked(block, 3)[:2]
    first = counted[0] >> 32
    begins = np.flatnonzero(np.diff(first, prepend=-1))
    for key, begin, end in zip(first[begins].tolist(), begins, np.append(begins[1:], len(first))):
        yield key, counted[:, begin:end]


def merge_blocks(blocks: list[bytes]) -> np.ndarray:
    """Rows of pairs in order, their summed counts, and whether that is the highest count of the pair's first id."""
    found = [np.empty((3, 0), np.int64)]
    for _, parts in groupby(heapq.merge(*map(_by_first_id, blocks), key=itemgetter(0)), itemgetter(0)):
        pairs, counts = np.concatenate([part for _, part in parts], 1)
        order = np.argsort(pairs, kind="stable")
        begins = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        totals = np.add.reduceat(counts[order], begins)
        found.append(np.stack((pairs[order][begins], totals, totals == totals.max())))
    return np.concatenate(found, 1)


def _merged(blocks: DataFrame, runs: int) -> DataFrame:
    """One block for each digit, merged from some hundred runs at a time."""

    def merge(table: pa.Table) -> pa.Table:
        block = _packed(*merge_blocks(table.column("data").to_pylist()))
        return pa.table({"run": table.column("group")[:1], "part": table.column("part")[:1], "data": pa.array([block], pa.binary())})

    while True:
        groups = -(-runs // MERGED_AT_ONCE)
        group = F.pmod(F.xxhash64("run", F.lit(groups)), F.lit(groups)).alias("group")
        blocks = blocks.select(group, "part", "data").groupBy("part", "group").applyInArrow(merge, "run long, part int, data binary")
        if groups <= 1:
            return blocks
        runs = groups


def _answered(blocks: DataFrame, merged: DataFrame, runs: int) -> DataFrame:
    """For the pairs of each run's block, in their order: the count over all documents, and whether it is the highest.

    A merged block is sent along once for every ``RUNS_PER_ANSWER`` runs, and comes before them.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everything = np.empty((3, 0), np.int64)
        for batch in batches:
            kept, data = [], []
            for place, (run, block) in enumerate(zip(batch.column("run").to_pylist(), batch.column("data").to_pylist())):
                if run < 0:
                    everything = _unpacked(block, 3)
                else:
                    at = np.searchsorted(everything[0], _unpacked(block, 3)[0])
                    kept.append(place)
                    data.append(_packed(*everything[1:, at]))
            chosen = batch.select(["run", "part"]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(data, pa.binary())], ["run", "part", "data"])

    copies = -(-runs // RUNS_PER_ANSWER)
    asked = blocks.select("run", "part", "data", F.pmod(F.xxhash64("run"), F.lit(copies)).cast("int").alias("copy"))
    known = merged.select(F.lit(-1).cast("long").alias("run"), "part", "data", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    together = known.union(asked).repartition("part", "copy").sortWithinPartitions("part", "copy", "run")
    return together.mapInArrow(answer, "run long, part int, data binary")


def _document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the answers of every document's links. Each run comes in order: answers, links, documents."""
    answers: list[np.ndarray] = []
    worth = np.zeros((0, 2), np.int64)  # of each link, then of each stretch: links with the highest count, sum of counts
    for batch in batches:
        parts, data = batch.column("part").to_numpy(), batch.column("data")
        at = 0
        while at < len(parts):
            if parts[at] < _LINKS:
                answers.append(_unpacked(data[at].as_py(), 2))
                at += 1
            elif parts[at] == _LINKS:
                counts, best = np.concatenate([np.empty((2, 0), np.int64), *answers], 1)
                worth = np.stack((best, counts), 1)[_unpacked(data[at].as_py(), 1)[0]]
                answers = []
                at += 1
            elif parts[at] == _LINK_ENDS:
                worth = between(running(worth), _unpacked(data[at].as_py(), 1)[0])
                at += 1
            else:
                later = np.flatnonzero(parts[at:] != _DOCUMENT)
                end = at + int(later[0]) if len(later) else len(parts)
                words = data.slice(at, end - at).to_pylist()
                sums = between(running(worth[np.frombuffer(b"".join(words), np.int32)]), np.cumsum([len(row) // 4 for row in words]))
                rows = batch.slice(at, end - at).select(["id", *_COUNTS, "groups_sha256"])
                yield pa.RecordBatch.from_arrays([*rows.columns[:5], *map(pa.array, sums.T), rows.columns[5]], ["id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])
                at = end


def running(values: np.ndarray) -> np.ndarray:
    """Running totals of the rows, starting with 0."""
    return np.concatenate((np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, 0)))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level vocabulary (a) and of a SentencePiece vocabulary (b) match in each document.

    One row a document, with its id and

    - ``n_a``, ``n_b``: its tokens; ``n_groups``: the ranges between neighbouring places where both end a token;
    - ``n_links``: pairs of an a and a b token that share bytes;
    - ``count_sum``: over its links, the number of documents in which the same two ids are linked;
    - ``n_best``: links for which that number is the highest of their a id, ties included;
    - ``groups_sha256``: a checksum of the groups' ids; empty for a document without tokens.

    Null and empty texts, and texts that the pieces can't spell, have no tokens. Rows with equal or
    null ids are separate documents. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    table = stored(_linked_runs(docs, byte_file, piece_file), "token-runs")
    runs = max(1, table.where(F.col("part") == _LINKS).count())
    blocks = table.where(F.col("part") < _LINKS).select("run", "part", "data")
    answers = _answered(blocks, stored(_merged(blocks, runs), "token-pairs"), runs)
    together = table.where(F.col("part") >= _LINKS).unionByName(answers, allowMissingColumns=True)
    kind = docs.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in [*_COUNTS, "n_best", "count_sum"])
    sums = together.repartition("run").sortWithinPartitions("run", "part").mapInArrow(_document_sums, f"id {kind}, {counts}, groups_sha256 string")
    return sums.withColumnRenamed("id", id_column)


def document_alignment(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """The alignment of every document, for two vocabularies in the folder ``vocabularies`` (default: ``TOKENIZER_DIR``)."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    docs = read_text_table(spark, tables_dir, "documents")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
