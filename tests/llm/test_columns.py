"""Reversible formats, coders and searches, against plain versions of the same rules; no tables needed."""

import os
import tracemalloc
from array import array
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm.block_labeller import fit_labeller
from tally.llm.chat import escape, format_turns, read_turns, unescape
from tally.llm.html_blocks import text_blocks
from tally.llm.packing_plan import plan_sequences
from tally.llm.pieces import piece_coder, piece_file
from tally.llm.token_matrix import best_fit_decreasing
from tally.llm.word_tokens import vocabulary_path, word_tokenizer

CONTROL = st.lists(st.sampled_from(["<", "[", "\\", "|", "</s>", "[INST]", "[/INST]", "<|end|>", "<<SYS>>", "s>", "a", "\n", "é"]), max_size=9).map("".join)
TEXT = st.one_of(CONTROL, st.text(max_size=30))


@given(TEXT)
def test_escape_is_undone_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "<|text|>"]), TEXT), max_size=5))
def test_conversations_read_back(turns):
    text, learned = format_turns(turns)
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in learned] == [said for role, said in turns if role == "assistant"]


@pytest.fixture(scope="module")
def coder():
    return piece_coder(piece_file())


def _best_score(coder, text):
    """The likeliest segmentation's score, by looking at all starts of the last piece over the whole text."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        found = [best[begin] + coder.pieces[text[begin:end]][0] for begin in range(end) if text[begin:end] in coder.pieces]
        best.append(max([*found, best[end - 1] + coder.byte_score]))
    return best[-1]


@settings(deadline=None, max_examples=60)
@given(st.text(alphabet="theraonig▁ñ", max_size=120))
def test_streamed_search_finds_the_best_segmentation(coder, text):
    score = {k: s for s, k in coder.pieces.values()}
    whole = list(coder.segment(text))
    total, waiting = 0.0, 0
    for k in whole:
        if k in score:
            total += score[k]
        else:
            waiting += 1
    unknown = [letter for letter in text if letter not in coder.pieces]
    assert waiting == sum(len(letter.encode()) for letter in unknown)
    assert total + len(unknown) * coder.byte_score == pytest.approx(_best_score(coder, text))


@settings(deadline=None)
@given(st.text())
def test_pieces_decode_to_the_text(coder, text):
    assert coder.decode(np.frombuffer(coder.encode(text), np.int32).tolist()) == text


def test_long_word_is_coded_in_a_bounded_window(coder):
    text = "x" * 5000 + "▁  \n\n" + "ab" * 3000
    assert coder.decode(np.frombuffer(coder.encode(text), np.int32).tolist()) == text


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(alphabet="theraonig▁ñ", min_size=1, max_size=40), max_size=40))
def test_words_searched_together_get_the_ids_of_a_search_alone(coder, words):
    for word, ids in zip(words, coder.search.ids(words), strict=True):
        alone = array("i", coder.segment(word)).tobytes()
        assert ids == alone or (ids is None and set(np.frombuffer(alone, np.int32)) & set(coder.bytes))


def test_short_words_are_not_searched_for_long_pieces(coder):
    words = ["".join(letters) for letters in product("abcdefghijklmnopqrstuvwxyz", repeat=3)]
    tracemalloc.start()
    try:
        assert all(coder.search.ids(words))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 200 * 3 * len(words)


@settings(deadline=None, max_examples=60)
@given(st.text())
def test_words_give_the_ids_of_the_whole_text(text):
    tokenizer = word_tokenizer(vocabulary_path())
    whole = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.encode(text), np.uint32).tolist() == whole


@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_decreasing_equals_a_plain_search(lengths):
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [room for room in rooms if room >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 32) - length)
    rows = best_fit_decreasing(lengths, 32)
    assert sorted(32 - sum(lengths[k] for k in row) for row in rows) == sorted(rooms)
    assert sorted(k for row in rows for k in row) == list(range(len(lengths)))


@settings(deadline=None, max_examples=10)
@given(st.lists(st.integers(1, 128), max_size=300))
def test_planned_sequences_hold_every_piece(lengths):
    counts = np.bincount(lengths, minlength=129)
    plan, held = plan_sequences(counts, 128), np.zeros(129, np.int64)
    for filling in plan:
        assert sum(length * n for length, n in filling.pieces.items()) <= 128
        for length, n in filling.pieces.items():
            held[length] += n * filling.copies
    assert (held == counts).all()
    longest_first = best_fit_decreasing(lengths, 128)
    assert sum(filling.copies for filling in plan) <= max(len(longest_first) + 1, round(1.05 * len(longest_first)))


def test_labeller_uses_both_directions():
    """Each entry's label depends on the first and on the last entry of its sequence."""
    random = np.random.Generator(np.random.PCG64(2))
    lengths = random.integers(2, 8, 400)
    features = random.choice([-1.0, 1.0], (lengths.sum(), 1)).astype(np.float32)
    ends = np.cumsum(lengths)
    truth = np.repeat((features[ends - lengths, 0] > 0) & (features[ends - 1, 0] > 0), lengths)
    model = fit_labeller(features, truth, lengths, rounds=150)
    assert ((model.probabilities(features, lengths) > 0.5) == truth).mean() > 0.95


def test_blocks_of_broken_markup():
    html = "<p>One &amp; t&eacute;xt<br>two<p><b>Bold</b> <a href='x>y'>link</a><script>var t='</p>'</script><!-- <p>no -->\n<ul><li>a<li>b</ul>3 < 4"
    assert [block.text for block in text_blocks(html)] == ["One & téxt two", "Bold link", "a", "b", "3 < 4"]
    assert text_blocks("") == [] and text_blocks("<p") == []
