"""Conversations as training text: marked turns, and which characters a model should learn to write.

The format is reversible. Control strings that people type inside a message are escaped
by a backslash, so they never end a turn, and reading a conversation back gives every
role and text exactly as they were.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm._tables import stored
from tally.llm.reply_trees import ranked_paths

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

# What common chat templates use as control strings: a bracket, any backslashes, and one of these endings.
_ENDINGS = r"\||/?s>|/?INST\]|</?SYS>>"
_TYPED = re.compile(rf"([<\[])(\\*)({_ENDINGS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_ENDINGS})")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_SPAN = pa.struct([("begin", pa.int64()), ("end", pa.int64())])


def escape(text: str) -> str:
    """``text`` without control strings: each gets a backslash after its bracket, beside any it had."""
    return _TYPED.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation of (role, text) turns, and the begin and end of each stretch to learn from."""
    parts, learned, size = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        begin = size + len(head)
        if role == LEARNED_ROLE:
            learned.append((begin, begin + len(body)))
        parts += [head, body, END]
        size = begin + len(body) + len(END)
    return "".join(parts), learned


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [format_turns([(turn["role"], turn["text"]) for turn in turns]) for turns in batch.column("turns").to_pylist()]
        spans = pa.array([[{"begin": a, "end": b} for a, b in learned] for _, learned in found], pa.list_(_SPAN))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([text for text, _ in found], pa.string()), spans], [*batch.schema.names[:-1], "formatted", "learned"])


def format_reply_trees(messages: DataFrame, most: int | None = None) -> DataFrame:
    """One formatted conversation for each of the ``most`` best ways through each tree of replies (all, if None).

    ``messages`` has ``tree``, ``message``, ``up`` (the message it answers), ``role``,
    ``text`` and ``score``; a null role or text is empty, a null tree or message is an id
    like others, and of rows that repeat an id in a tree one stays. See ``ranked_paths``
    for how ways are scored. Columns: ``tree``, ``leaf``, ``rank``, ``path_score``,
    ``formatted`` and ``learned``, the code-point ranges of ``formatted`` that hold the
    assistant's texts. A conversation is one value, so it has to fit in memory; nothing
    else that belongs together does.
    """
    # Ids are wrapped so that null ones meet in joins.
    one_each = (
        messages.groupBy(F.struct("tree").alias("tree"), F.struct("message").alias("message"))
        .agg(F.min(F.struct("up", "role", "text", "score")).alias("row"))
        .select(
            "tree", "message", F.when(F.col("row.up").isNotNull(), F.struct(F.col("row.up").alias("message"))).alias("up"),
            F.coalesce("row.role", F.lit("")).alias("role"), F.coalesce("row.text", F.lit("")).alias("text"), "row.score",
        )
    )
    one_each = stored(one_each, "messages")
    conversations = (
        ranked_paths(one_each, most)
        .join(one_each.select("tree", "message", "role", "text"), ["tree", "message"])
        .groupBy("tree", "leaf", "rank", "path_score")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("place"), "role", "text"))).alias("turns"))
        .select("tree.tree", F.col("leaf.message").alias("leaf"), "rank", "path_score", "turns")
    )
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in conversations.schema[:-1])
    return conversations.mapInArrow(_format, f"{schema}, formatted string, learned array<struct<begin: bigint, end: bigint>>")


def as_replies(turns: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """Plain conversations as trees without branches: every row answers the one before it.

    Rows with the same place in a conversation follow each other by role and text, and
    none is dropped.
    """
    in_order = Window.partitionBy(conversation).orderBy(order, "role", "text")
    numbered = turns.select(F.col(conversation).alias("tree"), F.row_number().over(in_order).alias("message"), "role", "text")
    return numbered.select("tree", "message", (F.col("message") - 1).alias("up"), "role", "text", F.lit(0.0).alias("score"))
