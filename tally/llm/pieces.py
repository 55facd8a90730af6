"""Encoding text with a SentencePiece vocabulary, and decoding it to exactly the same text.

The segmentation is the likeliest one, found by a Viterbi search that reads the text as a
stream: it looks back over no more than the longest piece, and gives out ids as soon as
every path that may still win runs through one boundary.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tally.llm._tables import read_text_table
from tally.llm.shingles import in_chunks, mix

DEFAULT_FILE = "piece_bpe_32k.model"
SPACE = "▁"
WORDS_KEPT = 400_000
WORDS_AT_ONCE = 20_000
MOST_AT_ONCE = 48  # characters of a word that is searched together with others


def piece_file(path: str | None = None) -> str:
    """``path``, or the vocabulary of pieces in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class PieceCoder:
    """The pieces of a vocabulary with their log-probabilities.

    A vocabulary built by merges stores ranks in place of log-probabilities; a rank r
    then counts as -ln(r + 2), the form that word frequencies follow. Characters that
    no piece covers become the vocabulary's byte pieces.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, self.bytes)):
            raise ValueError("the vocabulary has no byte pieces, so it can't hold every text")
        plain = [k for k in range(size) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        scores = {k: model.get_score(k) for k in plain}
        if all(score <= 0 and score == int(score) for score in scores.values()):
            scores = {k: -math.log(2 - score) for k, score in scores.items()}
        self.pieces = {model.id_to_piece(k): (score, k) for k, score in scores.items()}
        self.byte_score = min(scores.values()) - 10
        self.longest = max(map(len, self.pieces))
        self.letters = set().union(*self.pieces)
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.texts = [b""] * size
        for piece, (_, k) in self.pieces.items():
            self.texts[k] = piece.replace(SPACE, " ").encode()
        for value, k in enumerate(self.bytes):
            self.texts[k] = bytes([value])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.search = _WordSearch(self.pieces, self.byte_score, self.longest)

    def segment(self, text: str) -> Iterator[int]:
        """Ids of the likeliest segmentation of ``text``, in which spaces are ``SPACE``, as the stream decides them."""
        pieces, longest = self.pieces, self.longest
        done = 0  # everything before is given out; the lists start here
        best, came, chosen = [0.0], [0], [-1]
        for end in range(1, len(text) + 1):
            top, start, piece = best[end - 1 - done] + self.byte_score, end - 1, -1
            for begin in range(max(done, end - longest), end):
                found = pieces.get(text[begin:end])
                if found and best[begin - done] + found[0] > top:
                    top, start, piece = best[begin - done] + found[0], begin, found[1]
            best.append(top)
            came.append(start)
            chosen.append(piece)
            if (end - done) % (2 * longest) == 0:
                boundary = self._common_boundary(came, done, end)
                yield from self._path(text, came, chosen, done, boundary)
                best, came, chosen = (values[boundary - done :] for values in (best, came, chosen))
                done = boundary
        yield from self._path(text, came, chosen, done, len(text))

    def _common_boundary(self, came: list[int], done: int, end: int) -> int:
        """The last boundary on the paths to all positions from which a coming piece can start."""
        alive = set(range(max(done, end - self.longest + 1), end + 1))
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(came[last - done])
        return alive.pop()

    def _path(self, text: str, came: list[int], chosen: list[int], done: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > done:
            piece, start = chosen[end - done], came[end - done]
            ids += [piece] if piece >= 0 else [self.bytes[value] for value in reversed(text[start:end].encode())]
            end = start
        return ids[::-1]

    def _stretch(self, text: str) -> bytes:
        """Packed ids of a stretch with its spaces before it. A typed ``SPACE`` becomes bytes, so that it isn't read as a space."""
        parts = [part.replace(" ", SPACE) for part in text.split(SPACE)]
        typed = [self.bytes[value] for value in SPACE.encode()]
        found = list(self.segment(parts[0]))
        for part in parts[1:]:
            found += typed
            found += self.segment(part)
        return array("i", found).tobytes()

    def _learn(self, stretches: list[str]) -> None:
        """Find the ids of new stretches: short ones of known letters all at once, others one by one."""
        plain = [text.replace(" ", SPACE) for text in stretches]
        short = [len(text) <= MOST_AT_ONCE and SPACE not in stretch for stretch, text in zip(stretches, plain)]
        for begin in range(0, len(stretches), WORDS_AT_ONCE):
            chosen = [k for k in range(begin, min(begin + WORDS_AT_ONCE, len(stretches))) if short[k]]
            for k, ids in zip(chosen, self.search.ids([plain[k] for k in chosen])):
                if ids is None:
                    short[k] = False
                else:
                    self.known[stretches[k]] = ids
        for stretch, found in zip(stretches, short):
            if not found:
                self.known[stretch] = self._stretch(stretch)

    def encode(self, texts: str | Sequence[str | None]) -> bytes | list[bytes]:
        """The ids of a text, or of each text in a list, as packed 32-bit integers; none for an empty text or a null.

        Where no piece goes on beyond a word, all paths meet between words, and a word's
        ids are found once. The same holds around line ends that no piece has.
        """
        if isinstance(texts, str):
            return self.encode([texts])[0]
        if not self.words_apart:
            return [self._stretch(f" {text}") if text else b"" for text in texts]
        split = re.compile(r"\n| *[^ \n]+| +" if "\n" not in self.letters else r" *[^ ]+| +").findall
        parts = [split(f" {text}") if text else [] for text in texts]
        stretches = set().union(*parts)
        if len(self.known) + len(stretches) > WORDS_KEPT:
            self.older, self.known = self.known, {}  # what is met again moves on, rare words go
        fresh = [stretch for stretch in stretches if stretch not in self.known]
        del stretches
        self.known.update((stretch, self.older[stretch]) for stretch in fresh if stretch in self.older)
        self._learn([stretch for stretch in fresh if stretch not in self.older])
        return [b"".join(map(self.known.__getitem__, row)) for row in parts]

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


class _WordSearch:
    """The same search for many short words at once, one column of all words after the other.

    A column looks back no further than the longest piece or the words' start. Words stand in order of length, the
    longest first, so the words that reach a column are the first ones, and what belongs to a column lies side by side.
    Pieces are found by a 64-bit hash of their characters.
    """

    def __init__(self, pieces: dict[str, tuple[float, int]], byte_score: float, longest: int):
        self.byte_score, self.longest = byte_score, longest
        text = _Hashed(list(pieces))
        hashes = text.between(text.starts, text.starts + text.sizes)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two pieces have the same hash")
        self.scores, self.numbers = (np.array(values)[order] for values in zip(*pieces.values()))
        beginnings, first, counts = np.unique(self.hashes >> np.uint64(42), return_index=True, return_counts=True)
        self.first = np.full(1 << 22, -1, np.int32)  # the first piece whose hash begins like this
        self.first[beginnings] = first
        self.most_alike = int(counts.max())

    def ids(self, words: list[str]) -> Iterator[bytes | None]:
        """Packed ids of each word; None where the likeliest path needs bytes."""
        if not words:
            return
        order = np.argsort([-len(word) for word in words], kind="stable")
        text = _Hashed([words[k] for k in order])
        starts, sizes, longest, width = text.starts, text.sizes, self.longest, int(text.sizes[0])
        # For every size and character, the piece of that size that ends with the character.
        places = np.arange(sizes.sum()) - np.repeat(starts, sizes)
        reaching = np.searchsorted(-sizes, -np.arange(1, width + 1), "right")  # how many words have a first, second, ... character
        columns = np.concatenate(([0], np.cumsum(reaching)))
        slots = columns[places] + np.repeat(np.arange(len(words)), sizes)
        most = min(longest, width)
        scores = np.full((most + 1, len(places)), -np.inf)
        numbers = np.full((most + 1, len(places)), -1, np.int32)
        for size in range(1, most + 1):
            ends = np.flatnonzero(places >= size - 1) + 1
            hashes = text.between(ends - size, ends)
            found = self.first[hashes >> np.uint64(42)]
            some = np.flatnonzero(found >= 0)
            ends, hashes, found = ends[some], hashes[some], found[some]
            for _ in range(self.most_alike):
                same = self.hashes[found] == hashes
                at = slots[ends[same] - 1]
                scores[size, at], numbers[size, at] = self.scores[found[same]], self.numbers[found[same]]
                found = np.minimum(found + 1, len(self.hashes) - 1)

        best = np.full((width + 1, len(words)), -np.inf)
        best[0] = 0
        came, chosen = np.zeros((width + 1, len(words)), np.int64), np.full((width + 1, len(words)), -1, np.int32)
        for end in range(1, width + 1):
            count, column = reaching[end - 1], slice(columns[end - 1], columns[end])
            top, back, piece = best[end - 1, :count] + self.byte_score, np.ones(count, np.int64), np.full(count, -1, np.int32)
            for size in range(min(longest, end), 0, -1):
                total = best[end - size, :count] + scores[size, column]
                better = total > top
                np.copyto(top, total, where=better)
                np.copyto(back, size, where=better)
                np.copyto(piece, numbers[size, column], where=better)
            best[end, :count], came[end, :count], chosen[end, :count] = top, back, piece

        # Back from each word's end, the last id first, so that a row's ids stand at its right edge.
        path, counts = np.zeros((len(words), width), np.int32), np.zeros(len(words), np.int64)
        rows, at = np.arange(len(words)), sizes.copy()
        while len(rows):
            counts[rows] += 1
            path[rows, width - counts[rows]] = chosen[at[rows], rows]
            at[rows] -= came[at[rows], rows]
            rows = rows[at[rows] > 0]
        exact, packed = (path >= 0).all(1).tolist(), path.tobytes()
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        for row, count in zip(place.tolist(), counts[place].tolist()):
            yield packed[4 * ((row + 1) * width - count) : 4 * (row + 1) * width] if exact[row] else None


class _Hashed:
    """Words end to end, with the hash of any range of characters (a polynomial modulo 2^64)."""

    _factor = np.uint64(0x9E3779B97F4A7C15)
    _inverse = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

    def __init__(self, words: list[str]):
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.sizes = np.array([len(word) for word in words])
        self.starts = np.cumsum(self.sizes) - self.sizes
        powers, inverses = (np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(codes), base)))) for base in (self._factor, self._inverse))
        self.running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(1)) * powers[:-1])))
        self.inverses = inverses

    def between(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.running[ends] - self.running[begins]) * self.inverses[begins])


@lru_cache(1)
def piece_coder(path: str) -> PieceCoder:
    """One coder per process and file."""
    return PieceCoder(path)


def encode_pieces(text: Column, vocabulary: str) -> Column:
    """The piece ids of a text; null for a null, an empty array for an empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = piece_coder(vocabulary)
        values, found = texts.to_pylist(), []
        for begin, end in in_chunks(values, 1 << 21):
            found += [None if value is None else ids for value, ids in zip(values[begin:end], coder.encode(values[begin:end]))]
        lengths = np.array([0, *(len(ids or b"") // 4 for ids in found)])
        ids = pa.array(np.frombuffer(b"".join(ids or b"" for ids in found), np.int32))
        missing = pa.array([ids is None for ids in found], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), ids, mask=missing)

    return encode(text)


def decode_pieces(ids: Column, vocabulary: str) -> Column:
    """The text behind piece ids; null for a null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        coder = piece_coder(vocabulary)
        ids, offsets = rows.values.to_numpy(), rows.offsets.to_numpy()
        present = zip(rows.is_valid().to_pylist(), offsets, offsets[1:])
        return pa.array([coder.decode(ids[begin:end].tolist()) if valid else None for valid, begin, end in present], pa.string())

    return decode(ids)


def document_pieces(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to exactly its text."""
    path = piece_file(vocabulary)
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = docs.withColumn("ids", encode_pieces(F.col("text"), path))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), decode_pieces(F.col("ids"), path).eqNullSafe(F.col("text")).alias("exact"), "ids"
    )
