"""The main text of web pages, without what stands around it.

A page is read as the sequence of its text blocks, and a recurrent network judges every
block by its elements, its words and all other blocks. It learns from pages of the same
table. Their labels come from the plain cases, elements whose names say what they hold;
blocks put in from other pages and names taken away teach it the less plain ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm._tables import read_text_table
from tally.llm.block_labeller import BlockLabeller, fit_labeller
from tally.llm.html_blocks import Block, text_blocks

SAMPLE_PAGES = 150
STRETCH_BLOCKS = 80

# Tags and words of class names for what surrounds an article.
AROUND = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer form gdpr hidden login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promoted promotion recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Those that hold for everything inside, even an article.
ALWAYS_AROUND = frozenset("ad ads advert advertisement aside comment comments disqus footer nav replies sidebar".split())
INSIDE = frozenset("article content entry main post story".split())

_PATHS, _WORDS = 24, 24
_HINTS = 3
_WIDTH = _HINTS + 6 + _PATHS + _WORDS


@lru_cache(50_000)
def hint(path: tuple[tuple[str, ...], ...]) -> int:
    """What the elements around a block say: -1 outside the article, 1 inside, 0 nothing."""
    article = any(entry[0] in ("article", "main") for entry in path)
    if any(not ALWAYS_AROUND.isdisjoint(entry) for entry in path if entry[0] not in ("body", "html")):
        return -1
    for entry in reversed(path):
        if entry[0] in ("body", "html"):
            break
        if not AROUND.isdisjoint(entry) or (entry[0] == "header" and not article) or ("header" in entry[1:]):
            return -1
        if not INSIDE.isdisjoint(entry):
            return 1
    return 0


@lru_cache(50_000)
def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """The hint, and hashed counts of the elements' names; inner ones weigh more."""
    vector = np.zeros(_HINTS + _PATHS, np.float32)
    vector[hint(path) + 1] = 1
    for depth, entry in enumerate(reversed(path)):
        for name in entry:
            vector[_HINTS + zlib.crc32(name.encode()) % _PATHS] += 1 / (1 + depth)
    return vector


@lru_cache(500_000)
def _word_slot(word: str) -> int:
    return zlib.crc32(word.encode()) % _WORDS


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """What the network reads of each block."""
    out = np.zeros((len(blocks), _WIDTH), np.float32)
    for row, block in zip(out, blocks):
        words = block.text.split(" ")
        inner = block.path[-1][0] if block.path else ""
        row[:6] = (
            np.log1p(len(block.text)) / 5, np.log1p(len(words)) / 4, block.linked / len(block.text),
            inner == "p", inner[:1] == "h" and inner[1:].isdigit(), block.text[-1] in ".!?…:»”\"",
        )
        row[6 : 6 + _HINTS + _PATHS] = _path_vector(block.path)
        row[6 + _HINTS + _PATHS :] = np.bincount([_word_slot(word) for word in words], minlength=_WORDS) / len(words)
    return out


def _nameless(block: Block) -> Block:
    """The block as on a page whose elements say nothing."""
    inner = block.path[-1][0] if block.path else "p"
    last = inner if inner in ("p", "li", "td") or inner[1:].isdigit() else "div"
    return Block(block.text, (("html",), ("body",), ("div",), (last,)), block.linked)


def _lessons(pages: Sequence[list[Block]], seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and lengths of the pages' block sequences, each once as it is, once with blocks put in, once without names.

    Long pages are learned from in stretches of ``STRETCH_BLOCKS`` blocks, to their end.
    """
    random = np.random.Generator(np.random.PCG64(seed))
    pages = [blocks[begin : begin + STRETCH_BLOCKS] for blocks in pages for begin in range(0, len(blocks), STRETCH_BLOCKS)]
    texts = [block for blocks in pages for block in blocks]
    names = sorted(AROUND)
    features, truth, lengths = [np.zeros((0, _WIDTH), np.float32)], [np.zeros(0)], []
    for variant in range(3):
        for blocks in pages:
            blocks = list(blocks)
            for _ in range(int(random.integers(1, 4)) if variant == 1 else 0):
                where, name = int(random.integers(0, len(blocks) + 1)), names[random.integers(len(names))]
                outside = (("html",), ("body",), ("div", name), (("p",), ("div",), ("li",))[random.integers(3)])
                first = int(random.integers(len(texts)))
                blocks[where:where] = [Block(b.text, outside, b.linked) for b in texts[first : first + int(random.integers(1, 5))]]
            hints = np.array([hint(block.path) for block in blocks])
            plain = np.array([len(block.text) > 80 and 2 * block.linked < len(block.text) for block in blocks])
            if variant == 2:
                hidden = random.random(len(blocks)) < random.choice([0.3, 1.0])
                blocks = [_nameless(block) if hide else block for block, hide in zip(blocks, hidden)]
            features.append(block_features(blocks))
            truth.append(np.where(hints == 0, plain, hints > 0))
            lengths.append(len(blocks))
    return np.concatenate(features), np.concatenate(truth), np.array(lengths, np.int64)


def fit_pages(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", sample: int = SAMPLE_PAGES) -> BlockLabeller:
    """Fit the network to ``sample`` pages, chosen by a hash of their id, at any size of the table.

    Only pages with a low hash are put in order, about three times as many as the sample needs,
    so tasks don't each send a sample of their own.
    """
    chosen = pages.where(F.col(html_column).isNotNull()).select(F.xxhash64(id_column).alias("draw"), F.col(html_column).alias("html"))
    share = min(1.0, 3 * sample / max(1, chosen.count()))
    low = chosen.where(F.col("draw") <= min(2**63 - 1, int(share * 2**64) - 2**63))
    rows = low.orderBy("draw", "html").limit(sample).collect()
    return fit_labeller(*_lessons([text_blocks(row.html) for row in rows]))


def main_text(html: Column, model: BlockLabeller) -> Column:
    """The main text of a page: its blocks that belong to the article, in order, with an empty line between them.

    Nothing of a block is left out. Null, empty and textless pages give an empty text.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[str] = []
            for begin in range(0, len(batch), 256):
                pages = [text_blocks(html or "") for html in batch[begin : begin + 256].to_pylist()]
                lengths = np.array([len(blocks) for blocks in pages], np.int64)
                kept = model.probabilities(block_features([block for blocks in pages for block in blocks]), lengths) >= 0.5
                ends = np.cumsum(lengths)
                for blocks, end in zip(pages, ends):
                    chosen = kept[end - len(blocks) : end]
                    found.append("\n\n".join(block.text for block, keep in zip(blocks, chosen) if keep))
            yield pa.array(found, pa.string())

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_text_table(spark, tables_dir, "pages")
    text = main_text(F.col("html"), fit_pages(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
