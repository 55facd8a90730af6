"""Links between two tokenizers against a plain version that walks each text's tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from compare import data_dir
from tally.llm import alignment, token_links
from tally.llm._tables import read_text_table

ODD = [
    "a", "a b", "", " ", None, "  a  b  ", "a\r\nb\r\n c", "x\ty\t\tz \t", "▁a b", "a ▁", "<s> <|endoftext|> </s>", "日本語 テスト 　x", "é é ﬁ \x00 \x1c!\x1c a!\x1cb",
    "a\xa0b \xa0 c", "don't 's 're x'", "end \n", "\n\n a", " q!  w", "12 345\n678  9", "👩‍👩‍👧 🎉🎉", "word " * 300 + "x" * 3000, "a b", "a b",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts: list[str | None], files: list[str]) -> list[tuple]:
    linker = token_links.token_linker(*files)
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    rows = []
    for text in texts:
        spaced = f" {text or ''}"
        ids = tokenizer.encode(spaced, add_special_tokens=False).ids, linker.b.encode(text or "")
        parts = [[table[k] for k in side] for table, side in zip((linker.texts_a, linker.texts_b), ids)]
        if not text or any(b"".join(side) != spaced.encode() for side in parts):
            rows.append(([], (0, 0, 0), ""))
            continue
        ends = [np.cumsum(list(map(len, side))).tolist() for side in parts]
        starts = [[0, *side[:-1]] for side in ends]
        links = [(a, b) for a, x, y in zip(ids[0], starts[0], ends[0]) for b, u, v in zip(ids[1], starts[1], ends[1]) if max(x, u) < min(y, v)] if len(text) < 800 else []
        groups, begin = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(k) for k, at in zip(side, where) if begin < at <= end) for side, where in zip(ids, ends)))
            begin = end
        rows.append((links, (len(ids[0]), len(ids[1]), len(groups)), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return rows


def test_alignment_equals_a_plain_version(spark, files, monkeypatch):
    documents = read_text_table(spark, data_dir("odd"), "documents").collect()
    texts = [text for text in ODD + [row.text for row in documents] if len(text or "") < 800]
    monkeypatch.setattr(alignment, "MERGED_AT_ONCE", 2)
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, run int").repartition(7)
    plain = _plain(texts, files)
    counts = Counter(pair for links, _, _ in plain for pair in set(links))
    highest: dict[int, int] = {}
    for (a, _), count in counts.items():
        highest[a] = max(count, highest.get(a, 0))
    expected = {
        k: (*sizes, len(links), sum(counts[pair] == highest[pair[0]] for pair in links), sum(map(counts.__getitem__, links)), digest)
        for k, (links, sizes, digest) in enumerate(plain)
    }
    found = {row[0]: tuple(row[1:]) for row in alignment.align_tokens(docs, *files).collect()}
    assert found == expected


def test_long_and_odd_texts_have_the_tokens_of_the_whole_text(files):
    links = token_links.token_linker(*files).link(ODD)
    for (_, sizes, digest), counts, found in zip(_plain(ODD, files), links.counts, links.digests):
        assert (tuple(counts[:3]), found) == (sizes, digest)


def test_tables_without_tokens(spark, files):
    docs = spark.createDataFrame([(None, None), (None, ""), (1, "▁")], "doc_id long, text string")
    assert [tuple(row)[1:] for row in alignment.align_tokens(docs, *files).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
