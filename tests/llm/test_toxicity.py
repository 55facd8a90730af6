"""The subword classifier on made-up words, and on documents that it didn't learn from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tally.llm import subword_classifier, toxicity
from tally.llm._tables import read_text_table

CALM = [a + b for a in ("ra", "to", "mi", "lu", "ke", "so") for b in ("nar", "rost", "stil", "lam", "vepo", "pora", "diru")]
RUDE = ["grubfex", "snorkwad"]  # made-up words that stand for insults


def _texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    random = np.random.Generator(np.random.PCG64(seed))
    texts, rude = [], random.integers(0, 2, count)
    for label in rude:
        words = list(random.choice(CALM, 60))
        for _ in range(2 * label):
            words.insert(int(random.integers(60)), str(random.choice(RUDE)))
        texts.append(" ".join(words))
    return texts, rude.tolist()


def test_unseen_misspellings_count_as_the_words_they_resemble():
    model = subword_classifier.fit(*_texts(1, 400))
    texts, labels = _texts(2, 200)
    assert ((model.probabilities(texts)[:, 1] >= 0.5) == labels).mean() > 0.97
    plain = texts[labels.index(0)]
    calm, rude, misspelt, shouted = model.probabilities([plain] + [f"{plain} {word} {word}" for word in ("snorkwad", "snorkwadd", "SNORKWAD!!")])[:, 1]
    assert calm < 0.5 < misspelt <= rude == shouted


def test_n_grams_depend_on_the_word_alone():
    words = ["a", "straße", "supercalifragilistic", "日本", "x" * 5000]
    buckets, begins = subword_classifier.n_grams(words)
    parts = np.split(buckets, begins[1:])
    for word, part in zip(words, parts):
        alone, _ = subword_classifier.n_grams([word])
        assert sorted(alone) == sorted(part)
        marked = len(word) + 2
        assert len(part) == 1 + sum(max(0, marked - size + 1) for size in range(subword_classifier.SHORTEST, subword_classifier.LONGEST + 1))


@pytest.fixture(scope="module")
def documents(spark):
    return read_text_table(spark, data_dir("sf0.1"), "documents")


def test_toxicity_of_held_out_documents(spark, documents):
    labels = read_text_table(spark, data_dir("sf0.1"), "labels").where("toxic IS NOT NULL")
    known = documents.join(labels.select("doc_id", "toxic"), "doc_id")
    model = toxicity.fit_toxicity(documents, labels)
    rows = known.where(toxicity.held_out()).select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    scores = [np.array([row.score for row in rows if row.toxic == label]) for label in (0, 1)]
    assert (scores[1][:, None] > scores[0][None]).mean() > 0.9
    assert (scores[0] >= 0.5).mean() < 0.05 and (scores[1] >= 0.5).mean() > 0.5


def test_odd_texts_get_a_score(spark, documents):
    labels = read_text_table(spark, data_dir("odd"), "labels")
    odd = spark.createDataFrame([(None, "a"), (1, None), (2, ""), (3, " \n"), (4, "wörd " * 50_000), (4, "!!! ???")], "doc_id long, text string")
    for model in (toxicity.fit_toxicity(odd, labels), toxicity.fit_toxicity(odd, labels.limit(0)), toxicity.fit_toxicity(documents.limit(0), labels)):
        scores = [row[0] for row in odd.select(toxicity.toxicity(F.col("text"), model)).collect()]
        assert all(0 <= score <= 1 for score in scores) and scores[1] == scores[2] == scores[3] == scores[5]
    assert odd.limit(0).select(toxicity.toxicity(F.col("text"), model)).count() == 0
