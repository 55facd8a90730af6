"""A linear classifier of texts whose words are bags of character n-grams.

Every n-gram has a vector. A word's vector is the mean of its n-grams' vectors, a text's the
mean of its words' vectors, and a softmax layer reads the text's vector; all of it is trained
together. A misspelt or inflected word shares most n-grams with words of the training texts,
and so most of their vectors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 18
DIMENSIONS = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MARKS = "\"'`.,;:!?()[]{}<>«»„“”‘’…-–—|/\\"


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case, without the punctuation around them; none for a null."""
    return [word for word in (part.strip(_MARKS) for part in (text or "").lower().split()) if word]


def n_grams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' n-grams, word after word, and where each word's begin.

    Words are read with a mark on either side. The whole marked word counts as one more
    n-gram, so even the shortest word has one.
    """
    codes = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter((len(word) + 2 for word in words), np.int64, len(words))
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(len(codes))  # characters up to the word's end
    owner = np.repeat(np.arange(len(words)), sizes)
    mixed = (codes + np.uint64(1)) * _STEP
    mixed ^= mixed >> np.uint64(29)
    running, buckets, owners = mixed.copy(), [], []
    for size in range(2, LONGEST + 1):
        running[: 1 - size] = running[: 1 - size] * _STEP + mixed[size - 1 :]
        if size >= SHORTEST:
            fits = np.flatnonzero(room >= size)
            buckets.append(running[fits])
            owners.append(owner[fits])
    buckets.append(np.add.reduceat(mixed * (room.astype(np.uint64) * _STEP | np.uint64(1)), ends - sizes) if len(words) else mixed)
    owners.append(np.arange(len(words)))
    buckets, owners = np.concatenate(buckets), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    buckets = (buckets[order] * _STEP) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.searchsorted(owners[order], np.arange(len(words)))


@dataclass(eq=False)
class SubwordClassifier:
    """What each n-gram bucket adds to the score of each class, and the classes' own scores.

    As every step up to the softmax is linear, an n-gram's vector and the softmax layer are
    multiplied once, after training.
    """

    gram_scores: np.ndarray
    class_scores: np.ndarray

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """What each word adds to the scores, before the mean over a text's words."""
        if not len(words):
            return np.empty((0, len(self.class_scores)))
        buckets, begins = n_grams(words)
        sizes = np.diff(begins, append=len(buckets))
        return np.add.reduceat(self.gram_scores[buckets], begins) / sizes[:, None]

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """Of each text, the probability of each class. A text without words gets the classes' own scores."""
        number: dict[str, int] = {}
        rows = [[number.setdefault(word, len(number)) for word in words_of(text)] for text in texts]
        sizes = np.array([len(row) for row in rows], np.int64)
        flat = np.fromiter((k for row in rows for k in row), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        scores = self.word_scores(list(number))[flat]
        total = np.stack([np.bincount(owner, column, len(texts)) for column in scores.T], 1)
        return softmax(total / np.maximum(sizes, 1)[:, None] + self.class_scores)


def softmax(scores: np.ndarray) -> np.ndarray:
    likely = np.exp(scores - scores.max(1, keepdims=True))
    return likely / likely.sum(1, keepdims=True)


class _Features:
    """The n-grams of some texts, with the weight that each has in its text's mean."""

    def __init__(self, texts: Sequence[str | None]):
        number: dict[str, int] = {}
        rows = [[number.setdefault(word, len(number)) for word in words_of(text)] for text in texts]
        sizes = np.array([len(row) for row in rows], np.int64)
        flat = np.fromiter((k for row in rows for k in row), np.int64, sizes.sum())
        pairs, counts = np.unique(np.repeat(np.arange(len(rows)), sizes) * max(1, len(number)) + flat, return_counts=True)
        self.texts, self.words = len(texts), len(number)
        self.text_of, self.word_of = np.divmod(pairs, max(1, len(number)))
        self.share = counts / sizes[self.text_of]
        buckets, self.begins = n_grams(list(number))
        self.used, self.gram_of = np.unique(buckets, return_inverse=True)
        self.sizes = np.diff(self.begins, append=len(buckets))

    def to_texts(self, gram_values: np.ndarray) -> np.ndarray:
        """Each text's mean over its words of the mean over their n-grams."""
        if not self.words:
            return np.zeros(self.texts)
        of_words = np.add.reduceat(gram_values[self.gram_of], self.begins) / self.sizes
        return np.bincount(self.text_of, self.share * of_words[self.word_of], self.texts)

    def to_grams(self, text_values: np.ndarray, power: int = 1) -> np.ndarray:
        """Of each n-gram, the sum of the values of its texts, times its weights there (or a power of them)."""
        of_words = np.bincount(self.word_of, self.share**power * text_values[self.text_of], self.words)
        return np.bincount(self.gram_of, np.repeat(of_words / np.maximum(self.sizes, 1) ** power, self.sizes), len(self.used))


def fit(texts: Sequence[str | None], classes: Sequence[int], n_classes: int = 2, steps: int = 80, seed: int = 5) -> SubwordClassifier:
    """Train the n-grams' vectors and the softmax layer together.

    Each step is scaled by how much an n-gram's weight varies between texts, so that rare and
    common ones learn alike, and shortened whenever the loss rises. Every fifth text is left out; it
    then sets how far scores are to be trusted. Without texts, all classes are equally likely.
    """
    classes = np.asarray(classes, np.int64)
    left_out = np.arange(len(texts)) % 5 == 4
    model = SubwordClassifier(np.zeros((1 << BUCKET_BITS, n_classes), np.float32), np.zeros(n_classes))
    if not len(texts):
        return model
    features = _Features([text for text, out in zip(texts, left_out) if not out])
    truth = np.eye(n_classes)[classes[~left_out]]
    spread = features.to_grams(np.ones(len(truth)), 2)[:, None]
    if len(spread):  # the more texts, the more n-grams occur by chance in those of one class; they should learn little
        spread += len(truth) / 1000 * spread.mean()
    random = np.random.Generator(np.random.PCG64(seed))
    now = np.zeros((len(spread), DIMENSIONS)), random.normal(0, 1, (DIMENSIONS, n_classes)), np.log(truth.mean(0) + 1e-3)
    best, pace, least = now, 0.01, np.inf
    for _ in range(steps):
        vectors, layer, own = now
        # Only differences between classes matter, so the first class needs no sums of its own.
        scores = np.stack([np.zeros(len(truth)), *map(features.to_texts, (vectors @ (layer[:, 1:] - layer[:, :1])).T)], 1)
        likely = softmax(scores + own)
        loss = -np.log((likely * truth).sum(1) + 1e-12).mean()
        if loss > least:
            pace /= 3
        else:
            best, least, pace = now, loss, 1.5 * pace
            missing = truth - likely
            of_grams = np.stack(list(map(features.to_grams, missing[:, 1:].T)), 1)
            of_grams = np.column_stack((-of_grams.sum(1), of_grams))
            changes = of_grams @ layer.T / spread, vectors.T @ of_grams, missing.mean(0)
        now = tuple(values + pace * change for values, change in zip(best, changes))
    vectors, layer, own = best
    model.gram_scores[features.used] = vectors @ layer
    model.class_scores = own
    if left_out.any():
        _calibrate(model, [text for text, out in zip(texts, left_out) if out], np.eye(n_classes)[classes[left_out]])
    return model


def _calibrate(model: SubwordClassifier, texts: Sequence[str | None], truth: np.ndarray, steps: int = 500) -> None:
    """Scale the model's scores, and shift the classes' own, to fit texts that it hasn't seen."""
    scores = np.log(model.probabilities(texts) + 1e-30) - model.class_scores
    scores -= scores.mean(1, keepdims=True)
    unit = scores.std() + 1e-9
    scale, own = 1.0, model.class_scores.copy()
    paces = [1e-6, np.full_like(own, 1e-6)]
    for _ in range(steps):
        missing = truth - softmax(scale / unit * scores + own)
        changes = (missing * scores).sum(1).mean() / unit - 1e-3 * scale, missing.mean(0)
        paces = [pace + change**2 for pace, change in zip(paces, changes)]
        scale, own = (values + 0.3 * change / np.sqrt(pace) for values, change, pace in zip((scale, own), changes, paces))
    model.gram_scores *= max(scale, 0) / unit
    model.class_scores = own
