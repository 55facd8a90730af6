"""Fingerprints of documents that add up from those of their paragraphs, in built-in column expressions only.

A paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors modulo powers of two. It therefore doesn't depend on their order, and a
paragraph can be added or taken away without the rest of the text. Documents with the
same paragraphs have the same fingerprint. The vectors are made from runs of words, so
documents that share most of their words in a row have fingerprints that lie close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3
WORDS = 16
LANES = 3

# A 64-bit word holds three lanes, 20 bits apart. A run of words adds 0 or 1 to each, so
# lanes are exact for texts of up to a million words, even if they repeat a single run.
# The two top bits stay clear, so that sums never overflow.
_WIDTH = 20
_UNITS = sum(1 << _WIDTH * k for k in range(LANES))
_WORD = (1 << 62) - 1


def _add(a: Column, b: Column) -> Column:
    return (a + b).bitwiseAND(F.lit(_WORD))


def paragraph_runs(text: Column) -> Column:
    """Hashes of all runs of three words within the paragraphs of a text; a shorter paragraph is one run.

    Paragraphs are lines. An empty line is a paragraph too.
    """
    words = F.transform(F.split(text, "\n"), lambda line: F.split(line, " "))
    runs = lambda line: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(line) - RUN, F.lit(0))), lambda i: F.xxhash64(*[F.get(line, i + k) for k in range(RUN)])
    )
    return F.flatten(F.transform(words, runs))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs; that of a null is that of an empty text.

    Entry 0 counts the runs of words. Entry 1 sums the hashes of whole paragraphs, which
    tells different documents apart. The rest are the lanes. All sums are modulo 2^62.
    """
    text = F.coalesce(text, F.lit(""))
    names = [f"w{k}" for k in range(WORDS)]

    def add_run(total: Column, run: Column) -> Column:
        parts = [F.shiftrightunsigned(run, k).bitwiseAND(F.lit(_UNITS)) for k in range(WORDS)]
        sums = [_add(total[name], part).alias(name) for name, part in zip(names, parts)]
        return F.struct((total["runs"] + 1).alias("runs"), total["exact"].alias("exact"), *sums)

    zero = F.lit(0).cast("long")
    exact = F.aggregate(F.split(text, "\n"), zero, lambda total, line: _add(total, F.xxhash64(line).bitwiseAND(F.lit(_WORD))))
    start = F.struct(zero.alias("runs"), exact.alias("exact"), *[zero.alias(name) for name in names])
    return F.aggregate(paragraph_runs(text), start, add_run, lambda total: F.array(*[total[name] for name in ["runs", "exact", *names]]))


def combine(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both documents together."""
    return F.zip_with(a, b, _add)


def without(a: Column, b: Column) -> Column:
    """The fingerprint of document ``a`` after the paragraphs of ``b``, which it has, are taken out."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(_WORD)))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints' documents are, from 0 to 1: about the share of runs of words that they have in common.

    The cosine of the lanes, each taken as its distance from the value that its document's
    number of runs leads one to expect. Unrelated documents give up to 0.3 by chance.
    """

    def lanes(of: Column) -> Column:
        size = 1 << _WIDTH

        def around(word: Column, k: int) -> Column:
            lane = F.shiftrightunsigned(word, _WIDTH * k).bitwiseAND(F.lit(size - 1))
            carried = F.floor(of[0] / size) if k else F.lit(0)  # twice what the lane below has passed on
            return (F.pmod(2 * lane - of[0] - carried + size, F.lit(2 * size)) - size).cast("double")

        return F.flatten(F.transform(F.slice(of, 3, WORDS), lambda word: F.array(*[around(word, k) for k in range(LANES)])))

    total = lambda values: F.aggregate(values, F.lit(0.0), lambda x, y: x + y)
    product = lambda x, y: total(F.zip_with(x, y, lambda u, v: u * v))
    x, y = lanes(a), lanes(b)
    cosine = F.try_divide(product(x, y), F.sqrt(product(x, x)) * F.sqrt(product(y, y)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits an entry."""
    return F.array_join(F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), "")


def with_fingerprints(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each row's whole text. Rows stay as they are; a column called ``name`` is replaced."""
    return docs.withColumn(name, fingerprint(F.col(text_column)))
