"""How likely each document is to be called toxic, learnt from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm._tables import read_text_table
from tally.llm.shingles import in_chunks
from tally.llm.subword_classifier import SubwordClassifier, fit

SAMPLE_TEXTS = 3000
SAMPLE_CHARACTERS = 3000


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of the documents whose labels no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    texts_per_label: int = SAMPLE_TEXTS,
) -> SubwordClassifier:
    """Fit the classifier to a bounded sample of labelled documents outside the held-out fifth.

    The sample has at most ``texts_per_label`` documents labelled 1 and as many labelled 0, chosen by a hash
    of their id, and of each a stretch of ``SAMPLE_CHARACTERS`` characters from its middle. Scores
    then follow the labels' true shares. Documents without an id, labels other than 0 and 1 and
    labels without a document count for nothing. Without labels, every score is the same.
    """
    usable = labels.where(F.col(label_column).isin(0, 1) & ~F.coalesce(held_out(id_column), F.lit(True)))
    usable = usable.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropDuplicates(["id"])
    sizes = dict(usable.groupBy("label").agg(F.count(F.lit(1))).collect())
    chosen = None
    for label in sorted(sizes):
        drawn = usable.where(F.col("label") == label).orderBy(F.xxhash64("id", F.lit("sample")), "id").limit(texts_per_label)
        chosen = drawn if chosen is None else chosen.union(drawn)
    if chosen is None:
        return fit([], [])
    middle = F.greatest(F.lit(1), ((F.char_length("text") - SAMPLE_CHARACTERS) / 2).cast("int"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # At most two samples of ids: small enough to send to every task that reads texts.
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", F.substring("text", middle, F.lit(SAMPLE_CHARACTERS)).alias("text"))
    sample = rows.groupBy("id", "label").agg(F.min("text").alias("text")).orderBy(F.xxhash64("id")).collect()
    model = fit([row.text for row in sample], [row.label for row in sample])
    if sample:
        drawn = np.bincount([row.label for row in sample], minlength=2)
        model.class_scores = model.class_scores + np.log([(sizes.get(k, 0) + 1e-3) / (drawn[k] + 1e-3) for k in (0, 1)])
    return model


def toxicity(text: Column, model: SubwordClassifier) -> Column:
    """The probability (0 to 1) that a text is toxic, from all of its words.

    Texts that are null, empty or have no words get what a text is given before it is read.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, found = batch.tolist(), [np.empty(0)]
            for begin, end in in_chunks(texts, 1 << 22):
                found.append(shared.value.probabilities(texts[begin:end])[:, 1])
            yield pd.Series(np.clip(np.concatenate(found), 0.0, 1.0))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them took no part in training."""
    docs = read_text_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_text_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
