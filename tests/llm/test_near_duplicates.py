"""The forest that finds candidates for near-duplicates, against plain versions."""

import numpy as np
import pytest

from tally.llm import ngram_join


def _random_node(seed: int, texts: int, shortest: int) -> np.ndarray:
    """Made-up signatures of four trees: edited copies of three, which all share the shortest prefix in tree 2."""
    random = np.random.Generator(np.random.PCG64(seed))
    signatures = random.integers(0, 256, (3, 4 * ngram_join.LABEL), dtype=np.uint8)[random.integers(0, 3, texts)]
    edited = random.random(signatures.shape) < 0.2 * random.random((texts, 1))
    signatures[edited] = random.integers(0, 256, edited.sum())
    signatures[:, 2 * ngram_join.LABEL : 2 * ngram_join.LABEL + shortest] = 7
    return signatures


def _plain_ties(signatures: np.ndarray, least: float) -> list[int]:
    first = list(range(len(signatures)))
    for a in range(len(first)):
        for b in range(a):
            if (signatures[a] == signatures[b]).mean() >= least and first[a] != first[b]:
                low, high = sorted((first[a], first[b]))
                first = [low if x == high else x for x in first]
    return first


@pytest.mark.parametrize("seed", range(8))
def test_shortened_prefixes_tie_what_a_comparison_of_all_pairs_ties(seed):
    signatures = _random_node(seed, 60, 5)
    found = ngram_join.tied_by_prefixes(signatures, 2, 5, np.zeros(60, int), 0.7)
    assert found.tolist() == _plain_ties(signatures, 0.7)


@pytest.mark.parametrize("seed", range(4))
def test_blocks_of_a_node_tie_what_the_whole_node_ties(seed):
    signatures, side = _random_node(seed, 60, 5), np.arange(60) % 2
    whole = np.arange(60)
    for rows in (np.flatnonzero(side == 0), np.flatnonzero(side == 1), np.arange(60)):
        first = ngram_join.tied_by_prefixes(signatures[rows], 2, 5, side[rows], 0.7)
        for row, other in zip(rows, rows[first]):
            whole[whole == max(whole[row], whole[other])] = min(whole[row], whole[other])
    assert whole.tolist() == _plain_ties(signatures, 0.7)


def test_prefix_is_as_short_as_the_recall_needs():
    assert ngram_join.shortest_prefix(0.8, 20, 0.9995) == 5
    assert ngram_join.shortest_prefix(0.8, 20, 0.9) == 8
    with pytest.raises(ValueError, match="recall"):
        ngram_join.shortest_prefix(0.1, 5, 0.9995)


def test_pairs_at_the_threshold_meet_in_the_forest():
    """Made-up texts of 104 words, of which the second half of each pair changes some at the end: a similarity just above 0.8."""
    trees, shortest, pairs = 20, ngram_join.shortest_prefix(0.8, 20, 0.9995), 1000
    texts = []
    for pair in range(pairs):
        words = [f"a{pair}x{k}" for k in range(104)]
        texts += [" ".join(words), " ".join([*words[:93], *(f"b{pair}x{k}" for k in range(11))])]
    labels = ngram_join._minhash(texts, 5, trees * ngram_join.LABEL).reshape(pairs, 2, trees, ngram_join.LABEL)
    met = (labels[:, 0] == labels[:, 1])[:, :, :shortest].all(2).any(1)
    assert met.mean() >= 0.998
