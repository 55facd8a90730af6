"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for positions below ``length``."""
    if len(_powers[0]) < length:
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(length, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_shingles(texts: Sequence[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words of each text, and where each text's hashes begin.

    Words are separated by white space. A text with fewer words has one shingle,
    all of it; a text without words (or a null) has none. The second array has one
    entry more than there are texts. Hashes depend on the characters alone, so they
    are equal in every process.
    """
    joined = [" ".join((text or "").split()).encode("utf-8", "surrogatepass") for text in texts]
    buffer = np.frombuffer(b"\n".join(joined) + b"\n", np.uint8)
    powers, inverses = _power_tables(len(buffer) + 1)
    prefix = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[buffer] * powers[: len(buffer)], out=prefix[1:])

    breaks = np.flatnonzero((buffer == 32) | (buffer == 10))
    begin = np.concatenate(([0], breaks[:-1] + 1))
    full = begin < breaks  # an empty text leaves an empty word between two line ends
    begin, end = begin[full], breaks[full]
    lengths = np.array([len(text) + 1 for text in joined], np.int64)
    owner = np.searchsorted(np.cumsum(lengths), begin, side="right")

    counts = np.bincount(owner, minlength=len(joined))
    first = np.concatenate(([0], np.cumsum(counts)))
    per_text = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
    offsets = np.concatenate(([0], np.cumsum(per_text)))
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], per_text) + np.repeat(first[:-1], per_text)
    last = np.minimum(place + words, np.repeat(first[1:], per_text)) - 1
    start = begin[place]
    return mix((prefix[end[last]] - prefix[start]) * inverses[start]), offsets


def in_chunks(texts: Sequence[str | None], characters: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``characters`` characters together; a longer text stands alone."""
    begin = size = 0
    for place, text in enumerate(texts):
        length = len(text or "")
        if size and size + length > characters:
            yield begin, place
            begin, size = place, 0
        size += length + 1
    if begin < len(texts):
        yield begin, len(texts)
