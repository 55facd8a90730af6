"""The language of whole documents, from the languages of their words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm._tables import free_name, read_text_table
from tally.llm.language_crf import LanguageModel, bare, fit, word_probabilities
from tally.llm.shingles import in_chunks

UNKNOWN = "und"
WORDS_KEPT = 200_000
SAMPLE_TEXTS = 300
SAMPLE_CHARACTERS = 600


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def fit_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
    texts_per_language: int = SAMPLE_TEXTS,
) -> LanguageModel:
    """Fit the word labeller to a bounded sample of labelled documents outside the held-out quarter.

    The sample has about ``texts_per_language`` documents of each language, chosen by a
    hash of their id, and of each a stretch of ``SAMPLE_CHARACTERS`` characters from its
    middle: enough for some ten thousand words a language at any size of the table.
    """
    usable = docs.where(F.col(text_column).isNotNull() & F.col(label_column).isNotNull() & ~F.coalesce(held_out(id_column), F.lit(True)))
    usable = usable.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(text_column).alias("text"))
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    sizes = dict(usable.groupBy("label").agg(F.count(F.lit(1))).collect())
    wanted = F.lit(False)
    for label, size in sizes.items():
        wanted |= (F.col("label") == label) & (draw <= texts_per_language / size)
    middle = F.greatest(F.lit(1), ((F.char_length("text") - SAMPLE_CHARACTERS) / 2).cast("int"))
    sample = usable.where(wanted).select("label", F.substring("text", middle, F.lit(SAMPLE_CHARACTERS)).alias("text"))
    return fit([(row.label, row.text) for row in sample.limit(2 * texts_per_language * max(1, len(sizes))).collect()])


class _Words(dict):
    """Maps words to rows of a growing table of their scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((0, len(model.labels)), np.float32)
        self.lettered = np.zeros(0, bool)
        self.known = np.zeros(0, bool)

    def rows(self, texts: list[list[str]]) -> np.ndarray:
        if len(self) > WORDS_KEPT:
            self.clear()
            self.scores, self.lettered, self.known = self.scores[:0], self.lettered[:0], self.known[:0]
        fresh = [word for word in set().union(*texts) if word not in self]
        if fresh:
            plain = [bare(word) for word in fresh]
            self.update(zip(fresh, range(len(self), len(self) + len(fresh))))
            scores, known = self.model.emissions(plain)
            self.scores, self.known = np.concatenate((self.scores, scores)), np.concatenate((self.known, known))
            self.lettered = np.concatenate((self.lettered, np.array([bool(word) for word in plain])))
        return np.fromiter((self[word] for text in texts for word in text), np.int64, sum(map(len, texts)))


@lru_cache(1)
def _words_of(model: LanguageModel) -> _Words:
    """One table of words per process and model, which all its tasks share."""
    return _Words(model)


def _judge(texts: list[str | None], words: _Words) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The likeliest language of each text, the mean probability of its words for it, and the share of familiar words.

    That share is taken of all words and of the distinct ones, and the greater counts, so
    that one rare word repeated a thousand times doesn't make a text foreign. One more word
    counts as familiar, so that a few rare words don't make a short text foreign.
    """
    split = [(text or "").lower().split() for text in texts]
    rows = words.rows(split)
    lengths = np.array([len(text) for text in split], np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    keep = words.lettered[rows]
    rows, owner = rows[keep], owner[keep]
    counts = np.bincount(owner, minlength=len(texts))
    if not words.model.labels or not len(rows):
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    filled = np.flatnonzero(counts)
    probabilities, _ = word_probabilities(words.scores[rows], words.model.transitions, counts[filled])
    total = np.stack([np.bincount(owner, column, len(texts)) for column in probabilities.T], 1)
    score = total.max(1) / np.maximum(counts, 1)
    best = total.argmax(1)
    familiar = (np.bincount(owner, words.known[rows], len(texts)) + 1) / (counts + 1)
    owner, rows = np.divmod(np.unique(owner * len(words.known) + rows), len(words.known))
    distinct = (np.bincount(owner, words.known[rows], len(texts)) + 1) / (np.bincount(owner, minlength=len(texts)) + 1)
    familiar = np.maximum(familiar, distinct)
    return [words.model.labels[k] if n else UNKNOWN for k, n in zip(best, counts)], np.clip(score, 0.0, 1.0), familiar


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``familiar`` (both 0 to 1) for a text.

    Every word of the text counts. ``lang`` is a label of the model, or ``und`` with
    score 0 for a null and for a text without letters. ``score`` only compares the
    model's languages; ``familiar``, the share of words made of parts that the model has
    seen, is low for a text in any other language.
    """
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, familiar double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = _words_of(shared.value)
        for batch in batches:
            texts, langs, scores, shares = batch.tolist(), [], [np.empty(0)], [np.empty(0)]
            for begin, end in in_chunks(texts, 1 << 22):
                lang, score, familiar = _judge(texts[begin:end], words)
                langs += lang
                scores.append(score)
                shares.append(familiar)
            yield pd.DataFrame({"lang": langs, "score": np.concatenate(scores), "familiar": np.concatenate(shares)})

    return predict(text)


def keep_known_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang", least: float = 0.15
) -> DataFrame:
    """The rows of ``docs`` in a language that the labelled ones teach, with their columns as they were.

    A document goes if it has no letters, or if less than ``least`` of its words are made
    of parts that the labelled texts have. Of words in a learned language about half are,
    in another language about one in twenty. A table without labels keeps nothing.
    """
    guess = free_name(docs, "guess")
    judged = docs.withColumn(guess, predicted_language(F.col(text_column), fit_languages(docs, id_column, text_column, label_column)))
    return judged.where((F.col(f"{guess}.lang") != UNKNOWN) & (F.col(f"{guess}.familiar") >= least)).drop(guess)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them took no part in training."""
    docs = read_text_table(spark, tables_dir, "documents")
    guess = predicted_language(F.col("text"), fit_languages(docs))
    return docs.select("doc_id", held_out().alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score")
    )
