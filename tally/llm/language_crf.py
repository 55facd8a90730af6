"""A linear-chain conditional random field that labels each word of a text with a language.

Words are seen by their prefixes, suffixes, character n-grams and the word lists of the
training texts; learned transitions say how often the language changes from one word
to the next. Forward-backward gives every word its probabilities in the light of the
whole text. Plain numpy, many texts at a time.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MOST_FEATURES = 60_000
LEXICON_WORDS = 500
CHAIN_WORDS = 40


def bare(word: str) -> str:
    """The word in lower case without the marks around it; empty for a word without letters, such as an emoji."""
    if word.isalpha():
        return word
    kept = "".join(c for c in word if c.isalpha() or unicodedata.category(c)[0] == "M")
    return kept if any(map(str.isalpha, kept)) else ""


def word_features(word: str, lexicons: Sequence[set[str]] = ()) -> list[str]:
    """Names of the features of a bare word; none for a word without letters."""
    if not word:
        return []
    marked = f"<{word}>"
    features = [marked[i : i + 3] for i in range(max(1, len(marked) - 2))]
    features += ["^" + word[:1], "^" + word[:3], word[-1:] + "$", word[-4:] + "$"]
    features += [f"lexicon {k}" for k, words in enumerate(lexicons) if word in words]
    return features


@dataclass(eq=False)
class LanguageModel:
    """Labels, feature weights (the row after the last feature is zero), transition weights and word lists."""

    labels: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    lexicons: list[set[str]]

    def emissions(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each bare word for each label, and whether the model knows all of the word's features."""
        flat, begin = [], []
        number, unknown = self.features.get, len(self.features)
        for word in words:
            begin.append(len(flat))
            flat += [number(feature, unknown) for feature in word_features(word, self.lexicons)] or [unknown]
        if not begin:
            return np.empty((0, len(self.labels)), np.float32), np.empty(0, bool)
        flat = np.array(flat)
        return np.add.reduceat(self.weights[flat], begin), np.logical_and.reduceat(flat != unknown, begin)


def word_probabilities(emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over texts that lie end to end in ``emissions``.

    Returns each word's label probabilities, and the expected number of each pair of
    neighbouring labels. Texts advance together, a word a step, and leave as they end.
    """
    likely = np.exp(emissions - emissions.max(1, keepdims=True))
    change = np.exp(transitions - transitions.max()).astype(likely.dtype)
    order = np.argsort(-lengths, kind="stable")
    begin, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    forward, pairs = np.empty_like(likely), np.zeros(change.shape)
    for step, n in enumerate(active):
        at = begin[:n] + step
        state = likely[at] if step == 0 else (state[:n] @ change) * likely[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    posterior = forward  # turned into the posterior from the end
    back = np.ones((len(sizes), change.shape[0]), likely.dtype)
    for step in range(len(active) - 2, -1, -1):
        n = active[step + 1]
        at = begin[:n] + step
        later = likely[at + 1] * back[:n]
        joint = forward[at].T @ (later / ((forward[at] @ change) * later).sum(1, keepdims=True))
        pairs += joint * change
        back[:n] = later @ change.T
        back[:n] /= back[:n].sum(1, keepdims=True)
        here = forward[at] * back[:n]
        posterior[at] = here / here.sum(1, keepdims=True)
    return posterior, pairs


def fit(texts: Sequence[tuple[str, str]], rounds: int = 60, seed: int = 3) -> LanguageModel:
    """Fit the field to texts that are each in one known language (label, text).

    Training chains join short stretches of different texts, so that the field also
    sees changes of language inside a text.
    """
    random = np.random.Generator(np.random.PCG64(seed))
    labels = sorted({label for label, _ in texts})
    number = {label: k for k, label in enumerate(labels)}
    counts = [Counter() for _ in labels]
    stretches = []
    for label, text in sorted(texts):
        words = [word for word in map(bare, text.lower().split()) if word]
        counts[number[label]].update(words)
        while words:
            size = int(random.integers(5, CHAIN_WORDS))
            stretches.append((number[label], words[:size]))
            words = words[size:]
    lexicons = [{word for word, n in count.most_common(LEXICON_WORDS) if n > 2} for count in counts]

    stretches = [stretches[k] for k in random.permutation(len(stretches))]
    words = [word for _, part in stretches for word in part]
    truth = np.array([label for label, part in stretches for _ in part], np.int64)
    lengths = np.full(-(-len(words) // CHAIN_WORDS), CHAIN_WORDS)
    if len(words):
        lengths[-1] = len(words) - CHAIN_WORDS * (len(lengths) - 1)
    vocabulary, word_of = np.unique(np.array(words, object).astype(str), return_inverse=True)
    named = [word_features(word, lexicons) for word in vocabulary]
    common = Counter(feature for features in named for feature in features).most_common(MOST_FEATURES)
    features = {feature: k for k, (feature, n) in enumerate(common) if n > 1 or len(vocabulary) < 1000}
    flat = np.array([features[f] for of in named for f in of if f in features], np.int64)
    owner = np.repeat(np.arange(len(named)), [sum(f in features for f in of) for of in named])

    size = len(labels)
    model = LanguageModel(labels, features, np.zeros((len(features) + 1, size), np.float32), np.zeros((size, size)), lexicons)
    if size < 2 or not len(flat):
        return model
    one = np.eye(size)
    seen = one[truth]
    same_chain = np.arange(1, len(truth)) % CHAIN_WORDS != 0
    seen_pairs = one[truth[:-1][same_chain]].T @ one[truth[1:][same_chain]]
    sums = lambda values, of, n: np.stack([np.bincount(of, values[:, k], n) for k in range(size)], 1)
    weights, transitions = np.zeros((len(features), size)), np.zeros((size, size))
    pace, pace_pairs = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(rounds):
        scores = sums(weights[flat], owner, len(named))[word_of]
        expected, pairs = word_probabilities(scores, transitions, lengths)
        gradient = sums(sums(seen - expected, word_of, len(named))[owner], flat, len(features)) - 0.05 * weights
        change = seen_pairs - pairs - 0.05 * transitions
        pace += gradient**2
        pace_pairs += change**2
        weights += 0.3 * gradient / np.sqrt(pace)
        transitions += 0.3 * change / np.sqrt(pace_pairs)
    model.weights[:-1] = weights
    model.transitions = transitions
    return model
