"""Where two tokenizers cut the same texts, for many texts at once.

Texts are read as stretches: white space and the word after it. Neither vocabulary has a token
that goes on from a word into the next stretch, so a stretch has the same tokens in every text,
and each distinct one is encoded once for all texts at hand.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor

from tally.llm.word_tokens import byte_letters

# Unicode's white space, which the byte-level split pattern calls \s.
_WHITE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A new stretch begins at a space or line end that follows a word. Other white space can share a token with the word before it.
STRETCH = re.compile(f"[{_WHITE}]+[^{_WHITE}]*(?:(?![ \n])[{_WHITE}]+[^{_WHITE}]*)*")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_AT_ONCE = 4096
_LEAD = " a"  # stands before every joined string, as the word that stretches follow


def _byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level vocabulary file of the ``tokenizers`` library, and each id's bytes.

    Its merges must be in the order of its ids, as tiktoken merges in that order.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model["added_tokens"]}
    vocabulary = model["model"]["vocab"]
    made = [vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in model["model"]["merges"]]
    if made != sorted(made):
        raise ValueError(f"{path}: the merges are not in the order of the ids")
    values = {chr(byte): byte for byte in range(256)} | {letter: byte for byte, letter in byte_letters().items()}
    texts = [b""] * (max(vocabulary.values()) + 1)
    ranks = {}
    for token, number in vocabulary.items():
        if token not in special:
            texts[number] = bytes(map(values.__getitem__, token))
            ranks[texts[number]] = number
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), texts


def _pieces(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """A SentencePiece vocabulary file, and each id's bytes."""
    model = SentencePieceProcessor(model_file=path)
    texts = []
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if re.search("[^▁]▁|.\n", piece):
            raise ValueError(f"{path}: the piece {piece!r} goes on beyond a word")
        texts.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode())
    return model, texts


@dataclass
class Links:
    """The tokens of some texts, and which of them overlap.

    ``stretches`` holds each text's stretches, text after text, and ``ends`` where each text's end.
    ``pair`` has the linked pairs of ids, those of one stretch together; ``pair_ends`` says
    where each stretch's end. ``pairs`` are the distinct pairs in order, as first id times 2^32 plus
    second id, ``documents`` the number of texts that hold each. Counts have one row a text.
    """

    stretches: np.ndarray
    ends: np.ndarray
    pair: np.ndarray
    pair_ends: np.ndarray
    pairs: np.ndarray
    documents: np.ndarray
    counts: np.ndarray
    digests: list[str]


class TokenLinker:
    """Links the tokens of a byte-level vocabulary (a) with the pieces of a SentencePiece vocabulary (b)."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.texts_a = _byte_level(byte_file)
        self.b, self.texts_b = _pieces(piece_file)
        self.sizes = [np.array(list(map(len, texts))) for texts in (self.texts_a, self.texts_b)]
        most = max(len(self.texts_a), len(self.texts_b))
        self.names = np.array([f"{number}{sign}".encode() for sign in ",|;" for number in range(most)], object)
        self.name_sizes = np.array(list(map(len, self.names)))

    def _encoded(self, stretches: Sequence[str]) -> Iterator[tuple[int, list[int], list[int]]]:
        """Ids of runs of stretches: how many stretches, and their ids on either side.

        A stretch whose pieces don't spell it out, such as one with a typed "▁", has no ids.
        """
        text = _LEAD + "".join(stretches)
        a, b = self.a.encode_ordinary(text), self.b.encode(text[1:])
        if b"".join(map(self.texts_b.__getitem__, b)) == text.encode():
            lead = [np.searchsorted(np.cumsum(sizes[ids[:4]]), len(_LEAD)) + 1 for sizes, ids in zip(self.sizes, (a, b))]
            yield len(stretches), a[lead[0] :], b[lead[1] :]
        elif len(stretches) == 1:
            yield 1, [], []
        else:
            middle = len(stretches) // 2
            yield from self._encoded(stretches[:middle])
            yield from self._encoded(stretches[middle:])

    def _tokens(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids on both sides of all stretches, each stretch's size in bytes, and whether it has tokens."""
        ids, readable, begin = ([], []), [], 0
        while begin < len(stretches):
            end = begin + 1
            # White space at the end of a text would merge with the stretch after it.
            while end < len(stretches) and end - begin < _AT_ONCE and stretches[end - 1][-1:] not in _SPACES:
                end += 1
            for count, a, b in self._encoded(stretches[begin:end]):
                ids[0].append(np.array(a, np.int64))
                ids[1].append(np.array(b, np.int64))
                readable += [bool(a)] * count
            begin = end
        readable = np.array(readable, bool)
        sizes = np.array([len(text.encode()) for text in stretches], np.int64) * readable
        return np.concatenate([np.empty(0, np.int64), *ids[0]]), np.concatenate([np.empty(0, np.int64), *ids[1]]), sizes, readable

    def link(self, texts: Sequence[str | None]) -> Links:
        """Tokens and links of texts, read with a space before them.

        A null or empty text, and one whose pieces don't spell it out, has no tokens.
        """
        number: dict[str, int] = {}
        rows = []
        for text in texts:
            parts = STRETCH.findall(f" {text}") if text else []
            for part in parts:
                if part not in number:
                    number[part] = len(number)
            rows.append(array("i", map(number.__getitem__, parts)))
        a, b, sizes, readable = self._tokens(list(number))
        rows = [row if readable[np.frombuffer(row, np.int32)].all() else array("i") for row in rows]
        stops, ends_a, ends_b = np.cumsum(sizes), np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # Two tokens overlap in one range of bytes, which ends where either of them does.
        cuts = distinct(np.concatenate((ends_a, ends_b)))
        linked = a[np.searchsorted(ends_a, cuts)] << 32 | b[np.searchsorted(ends_b, cuts)]
        pairs, pair = np.unique(linked, return_inverse=True)
        per_stretch = np.stack([np.bincount(np.searchsorted(stops, places), minlength=len(stops)) for places in (ends_a, ends_b, common, cuts)], 1)
        pair_ends = np.cumsum(per_stretch[:, 3])

        flat = np.frombuffer(b"".join(rows), np.int32)
        ends = np.cumsum([len(row) for row in rows], dtype=np.int64)
        counts = between(np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(per_stretch[flat], 0))), ends)
        written = self._written(a, b, ends_a, ends_b, common, stops)
        digests = [hashlib.sha256(b"".join(map(written.__getitem__, row))[:-1]).hexdigest() if row else "" for row in rows]
        return Links(flat, ends, pair, pair_ends, pairs, self._documents(flat, ends, pair, pair_ends, len(pairs)), counts, digests)


    @staticmethod
    def _documents(flat: np.ndarray, ends: np.ndarray, pair: np.ndarray, pair_ends: np.ndarray, n_pairs: int) -> np.ndarray:
        """How many texts hold each pair."""
        if not len(flat):
            return np.zeros(n_pairs, np.int64)
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        owner, stretch = np.divmod(distinct(owner * len(pair_ends) + flat), len(pair_ends))
        sizes = np.diff(pair_ends, prepend=0)[stretch]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        held = np.repeat(owner, sizes) * n_pairs + pair[np.repeat(pair_ends[stretch] - sizes, sizes) + within]
        return np.bincount(distinct(held) % n_pairs, minlength=n_pairs)

    def _written(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, common: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Each stretch's groups as text, such as ``b"5,7|12;9|3,4;"``."""
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        # A group's tokens of a come before those of b.
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        ids, group, side = (np.empty(len(a) + len(b), np.int64) for _ in range(3))
        ids[place_a], group[place_a], side[place_a] = a, group_a, 0
        ids[place_b], group[place_b], side[place_b] = b, group_b, 1
        sign = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=-1) != 0)
        named = ids + sign * (len(self.names) // 3)
        everything = b"".join(self.names[named].tolist())
        tokens = np.searchsorted(ends_a, stops, "right") + np.searchsorted(ends_b, stops, "right")
        at = np.concatenate(([0], np.cumsum(self.name_sizes[named])))[tokens].tolist()
        return [everything[begin:end] for begin, end in zip([0, *at], at)]


_SPACES = frozenset(chr(code) for code in range(0x3001) if re.match(f"[{_WHITE}]", chr(code)))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting whole numbers is faster here than numpy's hashing."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def between(running: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive ranges that end at ``ends``, from running totals that start with 0."""
    return np.diff(running[ends], axis=0, prepend=running[:1])


@lru_cache(1)
def token_linker(byte_file: str, piece_file: str) -> TokenLinker:
    """One linker per process and pair of files."""
    return TokenLinker(byte_file, piece_file)
