"""Near-duplicate texts: a Jaccard self-join on word shingles through a MinHash LSH forest.

Every distinct text has a label in each of several prefix trees: a row of MinHash values.
Texts are brought together by the shortest prefix that the target recall calls for. There they
are sorted by their labels, and the search starts with the texts that share the longest prefix.
It shortens the prefix step by step, comparing only texts that no longer prefix has tied
together yet, and ends early once all are tied. Texts that hang together form a group, whose
pairs are then verified on the exact shingle sets. Copies of a text are folded into one
entry before the search, so a text repeated a million times costs one entry; a crowded node
(a tree with a prefix) or group is worked on in blocks by many tasks, which report counts and
connections rather than pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm._tables import free_name, read_text_table, stored
from tally.llm.components import connected_components
from tally.llm.shingles import hash_shingles, in_chunks, mix

LABEL = 8
MOST_TREES = 256
NODE_BLOCK = 2048
SET_BLOCK = 256


def shortest_prefix(threshold: float, trees: int, target_recall: float) -> int:
    """How far a matched prefix may have to be shortened, in values of a label.

    Pairs with a similarity of ``threshold`` share that many values in at least one tree with the
    target probability; more similar pairs are found more surely still.
    """
    for length in range(LABEL, 0, -1):
        if 1 - (1 - threshold**length) ** trees >= target_recall:
            return length
    raise ValueError(f"{trees} trees can't reach a recall of {target_recall} at a similarity of {threshold}")


def _minhash(texts: list[str | None], words: int, size: int) -> np.ndarray:
    """MinHash signatures, one row of ``size`` bytes per text; all ones without words.

    The low byte of each minimum is kept. Different minima agree in it once in 256 times,
    which adds a few candidates and loses none.
    """
    random = np.random.Generator(np.random.PCG64(11))
    factors = random.integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1)
    out = np.full((len(texts), size), 0xFF, np.uint8)
    for begin, end in in_chunks(texts, 1 << 19):
        hashes, offsets = hash_shingles(texts[begin:end], words)
        has_words = np.flatnonzero(np.diff(offsets))
        if len(has_words):
            for k in range(size):
                values = ((hashes * factors[k]) >> np.uint64(32)).astype(np.uint32)
                out[begin + has_words, k] = np.minimum.reduceat(values, offsets[has_words]).astype(np.uint8)
    return out


def _signer(words: int, trees: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            signatures = _minhash(texts, words, trees * LABEL)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("id"), pa.array([row.tobytes() for row in signatures], pa.binary())],
                ["text_key", "id", "signature"],
            )

    return sign


def _node_maker(trees: int, length: int):
    """The node of each text in each tree after ``length`` values of its label; a node's last byte is its tree."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
            labels = signatures.reshape(-1, trees, LABEL).astype(np.uint64)
            tree = np.arange(trees, dtype=np.uint64)
            node = np.broadcast_to(tree, labels.shape[:2])
            for place in range(length):
                node = mix(node * np.uint64(0x100000001B3) + labels[:, :, place])
            node = (node << np.uint64(8)) | tree
            keys = batch.column("text_key").take(pa.array(np.repeat(np.arange(len(labels)), trees)))
            yield pa.RecordBatch.from_arrays([keys, pa.array(node.view(np.int64).ravel())], ["text_key", "node"])

    return nodes


def _components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` entries the first entry that the pairs connect it with."""
    root, before = np.arange(size), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
    return root


def _in_units(judge: Callable[[pa.Table], pa.Table], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``judge`` to whole runs of rows with equal values in ``names``; the rows come sorted by them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the last run may go on in the next batch
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(name) for name in names]
            change = np.zeros(batch.num_rows - 1, bool)
            for key in keys:
                change |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            first = tuple(key[0].as_py() for key in keys)
            for begin, end in zip(cuts, cuts[1:]):
                if waiting and (begin or first != last):
                    yield from judge(pa.Table.from_batches(waiting)).to_batches()
                    waiting = []
                waiting.append(batch.slice(begin, end - begin))
            last = tuple(key[-1].as_py() for key in keys)
        if waiting:
            yield from judge(pa.Table.from_batches(waiting)).to_batches()

    return run


def _alike(signatures: np.ndarray, side: np.ndarray, across: bool, least_agreement: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, of different sides if ``across``, whose signatures agree enough."""
    for row in range(len(signatures) - 1):
        other = np.arange(row + 1, len(signatures))
        if across:
            other = other[side[other] != side[row]]
        other = other[(signatures[other] == signatures[row]).mean(1) >= least_agreement]
        if len(other):
            yield np.full(len(other), row), other


def tied_by_prefixes(signatures: np.ndarray, tree: int, shortest: int, side: np.ndarray, least_agreement: float) -> np.ndarray:
    """For each text of a node the first text that it is tied to, directly or through others.

    Texts are tied if their signatures agree enough. Sorted labels are the tree in order:
    texts that share a prefix are neighbours. Beginning with the longest prefix, the texts of each
    subtree are compared across its branches unless they are tied already, so near-copies cost one
    comparison each.
    With two sides, pairs within a side are left to the node's other blocks, but
    for those of a subtree's first text.
    """
    labels = signatures[:, tree * LABEL : (tree + 1) * LABEL]
    order = np.lexsort(labels.T[::-1])
    differ = labels[order[1:]] != labels[order[:-1]]
    shared = np.where(differ.any(1), differ.argmax(1), LABEL)
    across = side.min() != side.max()
    first = branch = np.arange(len(labels))
    for length in sorted(set(np.maximum(shared, shortest).tolist()), reverse=True):
        cuts = [0, *(np.flatnonzero(shared < length) + 1).tolist(), len(order)]
        joined = np.empty_like(branch)
        for begin, end in zip(cuts, cuts[1:]):
            subtree = order[begin:end]
            joined[subtree] = begin
            for place, text in enumerate(subtree[:-1]):
                others = subtree[place + 1 :]
                others = others[first[others] != first[text]]
                if not len(others):  # the rest is tied together
                    break
                others = others[branch[others] != branch[text]]
                if across and place:
                    others = others[side[others] != side[text]]
                others = others[(signatures[others] == signatures[text]).mean(1) >= least_agreement]
                if len(others):
                    together = np.unique(first[np.append(others, text)])
                    first = np.where(np.isin(first, together), together[0], first)
        branch = joined
    return first


def _grouper(size: int, shortest: int, least_agreement: float):
    """Ties the texts of a node that may be similar to the first of them."""

    def group(table: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, size)
        tree = table.column("node")[0].as_py() & 0xFF
        first = tied_by_prefixes(signatures, tree, shortest, table.column("side").to_numpy(), least_agreement)
        tied = np.flatnonzero(first != np.arange(len(first)))
        keys = table.column("text_key")
        return pa.table([keys.take(pa.array(tied)), keys.take(pa.array(first[tied]))], ["a", "b"])

    return group


def _linker(size: int, threshold: float, least_agreement: float):
    """Compares the shingle sets in a block: what each text is linked with, and the first text that links lead to."""

    def link(table: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, size)
        sets = [np.frombuffer(value.as_buffer(), np.int64) for value in table.column("shingles")]
        copies = table.column("copies").to_numpy()
        across = table.column("low")[0] != table.column("high")[0]
        near, left, right = np.zeros(len(sets), np.int64), [], []
        for rows, others in _alike(signatures, table.column("side").to_numpy(), across, least_agreement):
            row = rows[0]
            joined = np.concatenate([sets[k] for k in others])
            place = np.minimum(np.searchsorted(sets[row], joined), len(sets[row]) - 1)
            lengths = np.array([len(sets[k]) for k in others])
            common = np.add.reduceat(sets[row][place] == joined, np.cumsum(lengths) - lengths, dtype=np.int64)
            linked = others[common >= threshold * (len(sets[row]) + lengths - common)]
            near[row] += copies[linked].sum()
            near[linked] += copies[row]
            left.append(np.full(len(linked), row))
            right.append(linked)
        root = _components(len(sets), *(np.concatenate(x or [np.empty(0, np.int64)]) for x in (left, right)))
        some = np.flatnonzero(near)
        keys = table.column("text_key")
        return pa.table([keys.take(pa.array(some)), keys.take(pa.array(root[some])), pa.array(near[some])], ["a", "b", "near"])

    return link


def _set_maker(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text").to_pylist(), []
            for begin, end in in_chunks(texts):
                hashes, offsets = hash_shingles(texts[begin:end], words)
                found += [np.unique(hashes[a:b].view(np.int64)).tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(found, pa.binary())], ["text_key", "shingles"])

    return sets


def _in_blocks(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Split each ``key``'s rows into blocks of about ``size`` and pair every block with itself and each other one.

    Adds ``side`` (the row's block), ``low`` and ``high`` (the pair's blocks). ``rows`` has
    the columns ``text_key`` and ``members``, the number of rows with its key. Rows come
    sorted, each pair of blocks in one task.
    """
    blocks = F.ceil(F.col("members") / size).cast("int")
    sides = rows.withColumn("side", F.pmod(F.hash("text_key"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    units = sides.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other", "members")
    return units.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def _text_key(text: Column) -> Column:
    """The digest of a text; a null counts as an empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def linked_texts(
    texts: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    trees: int = 20,
    target_recall: float = 0.9995,
) -> tuple[DataFrame, DataFrame]:
    """Distinct texts, and which of them are linked: whose word shingles have a Jaccard similarity of ``threshold`` or more.

    ``texts`` has the columns ``id`` and ``text``. The first result has a row per
    distinct text: ``text_key`` (128-bit digest), ``first_id`` (smallest id) and
    ``copies``. The second has rows for each text with links: ``a`` (its key), ``near``
    (rows of ``texts`` with other texts that it is linked to; to be summed) and ``b`` (the
    key of a text that links lead to, or its own). All pairs are compared, but none is
    written out, so a thousand texts that are all alike cost a thousand rows. Texts
    without words have no links.
    """
    if trees > MOST_TREES:
        raise ValueError(f"at most {MOST_TREES} trees")
    shortest = shortest_prefix(threshold, trees, target_recall)
    size = trees * LABEL
    keyed = texts.select("id", _text_key(F.col("text")).alias("text_key"), "text")
    id_type = texts.schema["id"].dataType.simpleString()
    signed = keyed.mapInArrow(_signer(words, trees), f"text_key binary, id {id_type}, signature binary")
    distinct = stored(
        signed.groupBy("text_key").agg(
            F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")
        ),
        "distinct-texts",
    )

    searched = distinct.where(F.col("signature") != F.lit(bytes([255]) * size)).select("text_key", "signature", "copies")
    nodes = searched.mapInArrow(_node_maker(trees, shortest), "text_key binary, node bigint")
    shared = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    # Four standard errors below the threshold, so that the estimate loses no pair that counts.
    least_agreement = threshold - 4 * (threshold * (1 - threshold) / size) ** 0.5
    in_nodes = nodes.join(shared, "node").join(searched.drop("copies"), "text_key")
    ties = _in_blocks(in_nodes, "node", NODE_BLOCK).mapInArrow(
        _in_units(_grouper(size, shortest, least_agreement), ["node", "low", "high"]), "a binary, b binary"
    )
    groups = stored(connected_components(ties).withColumnsRenamed({"node": "text_key", "root": "group"}), "candidate-groups")

    # The groups grow with the corpus, so they are never broadcast.
    sets = (
        keyed.select("text_key", "text")
        .join(groups.select("text_key").hint("merge"), "text_key", "left_semi")
        .mapInArrow(_set_maker(words), "text_key binary, shingles binary")
        .groupBy("text_key")
        .agg(F.first("shingles").alias("shingles"))
    )
    members = groups.join(groups.groupBy("group").agg(F.count(F.lit(1)).alias("members")), "group")
    links = _in_blocks(members.join(searched, "text_key").join(sets, "text_key"), "group", SET_BLOCK).mapInArrow(
        _in_units(_linker(size, threshold, least_agreement), ["group", "low", "high"]), "a binary, b binary, near bigint"
    )
    return distinct.drop("signature"), stored(links, "links")


def _text_classes(texts: DataFrame, **search) -> DataFrame:
    """One row per distinct text of ``texts`` (``id``, ``text``) with its class.

    ``stays`` marks the text that stands for its class: the one with the smallest
    ``first_id``, and of several with that id the one with the smallest ``text_key``.
    Texts that have only null ids come last.
    """
    distinct, links = linked_texts(texts, **search)
    neighbours = links.groupBy(F.col("a").alias("text_key")).agg(F.sum("near").alias("near"))
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "text_key")
    placed = (
        distinct.join(neighbours, "text_key", "left")
        .join(roots, "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key"))
    )
    in_order = F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "text_key")
    classes = placed.groupBy("root").agg(F.min(in_order).alias("first"), F.sum("copies").alias("class_size"))
    return stored(
        placed.join(classes, "root").select(
            "text_key",
            "first_id",
            F.col("first.first_id").alias("class_id"),
            "class_size",
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
            (F.col("text_key") == F.col("first.text_key")).alias("stays"),
        ),
        "text-classes",
    )


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **search) -> DataFrame:
    """One row per document with the class of near-duplicates that it belongs to.

    Two documents are linked when their texts are equal or pass ``linked_texts``;
    classes are what links connect. Columns: the id, ``class_id`` (smallest id of the
    class), ``class_size`` and ``n_links`` (documents linked to this one). Null and
    empty texts are equal to each other and to nothing else. Repeated rows count as
    separate documents. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (
        texts.select("id", _text_key(F.col("text")).alias("text_key"))
        .join(_text_classes(texts, **search), "text_key")
        .select(F.col("id").alias(id_column), "class_id", "class_size", "n_links")
    )


def keep_one_per_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **search) -> DataFrame:
    """The documents without their near-duplicates: of each class, one row with the smallest id stays.

    All columns are kept. Ids may be null or shared by different texts: every class
    leaves exactly one row.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key, kept_key, kept_id = (free_name(docs, name) for name in ("text_key", "kept_key", "kept_id"))
    first = _text_classes(texts, **search).where("stays").select(F.col("text_key").alias(kept_key), F.col("first_id").alias(kept_id))
    # Joined by id too, so that the copies of one text are spread over the tasks.
    same = (F.col(key) == F.col(kept_key)) & F.col(id_column).eqNullSafe(F.col(kept_id))
    return docs.withColumn(key, _text_key(F.col(text_column))).join(first, same, "left_semi").dropDuplicates([key]).drop(key)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity of 0.8 or more."""
    return near_duplicate_classes(read_text_table(spark, tables_dir, "documents"))
