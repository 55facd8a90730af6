"""Token ids of whole texts from a vocabulary file of the ``tokenizers`` library, a word at a time.

Meant for tokenizers that lower-case, drop white space and never join characters across
it. A text's ids are then its words' ids in a row, and each worker process needs to
encode a word once.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"
WORDS_KEPT = 1_200_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + place) for place, byte in enumerate(others)}


class WordTokenizer(dict):
    """Maps words to their ids, packed as 32-bit integers; learns words when first asked."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if not word:
            return b""
        if word.islower() and max(word) < "ɐ":
            if word.isalpha():
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                return _packed([token.id for token in self.model.tokenize(letters)])
            if word[-1] in ".," and word[:-1].isalpha():
                return self[word[:-1]] + self[word[-1]]
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The packed ids of ``text``, equal to what the tokenizer gives for all of it at once."""
        lower = text.lower()
        # Lower case may be taken first only where it changes nothing else about the text.
        if "<|" not in text and "Σ" not in text and unicodedata.is_normalized("NFC", lower):
            text = lower
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per process and file."""
    return WordTokenizer(path)
