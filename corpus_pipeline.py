"""Turns a table of raw documents into packed training sequences, stage by stage.

Every stage reads what its predecessor kept from a stored table, so a lost executor or a
failed stage costs that stage alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm._tables import read_text_table, stored
from tally.llm.languages import keep_known_languages
from tally.llm.ngram_join import keep_one_per_class
from tally.llm.packing import pack_documents
from tally.llm.quality import keep_good_documents


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    return keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return keep_one_per_class(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining documents, packed into sequences of 2,048."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("quality rules", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
