"""The text operators on small tables with odd rows: nulls, empty and repeated texts, clashing columns."""

import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tally.llm import chat, fingerprints, html_blocks, languages, ngram_join, packing, page_text, pieces, quality, shards, token_matrix
from tally.llm._tables import read_text_table

WORDS = [a + b for a in ("ra", "to", "mi", "lu", "ke", "so") for b in ("n", "r", "st", "la", "ve", "po", "di")]


def prose(seed: int, words: int = 60) -> str:
    random = np.random.Generator(np.random.PCG64(seed))
    return " ".join(random.choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; the columns after the text have names that the operators use themselves."""
    near = prose(1, 100).split()
    texts = [None, "", " \n ", "one", prose(1, 100), " ".join([*near[:-1], "new"]), prose(2), prose(2), prose(3), "wörd " * 3000, prose(4, 4000)]
    rows = [(k, text, "en", k % 3, "x") for k, text in enumerate(texts)] + [(None, prose(5), None, 1, None), (6, prose(2), "en", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, slot int, counts string")


@pytest.fixture(scope="module")
def documents(spark):
    return read_text_table(spark, data_dir("odd"), "documents")


def test_reply_tree_gives_every_branch_best_first(spark):
    rows = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "a", 1.0), ("t", 3, 1, "assistant", None, 5.0), ("t", 4, 2, "user", "b", 9.0)]
    rows += [(None, 1, 99, None, "alone", None), ("t", 4, 2, "user", "b", 9.0)]
    trees = spark.createDataFrame(rows, "tree string, message int, up int, role string, text string, score double")
    found = {(r.tree, r["rank"]): (r.leaf, chat.read_turns(r.formatted)) for r in chat.format_reply_trees(trees).collect()}
    assert found == {
        ("t", 1): (4, [("user", "q"), ("assistant", "a"), ("user", "b")]),
        ("t", 2): (3, [("user", "q"), ("assistant", "")]),
        (None, 1): (1, [("", "alone")]),
    }
    assert chat.format_reply_trees(trees, most=1).count() == 2
    assert chat.format_reply_trees(trees.limit(0)).count() == 0


def test_reply_circle_is_refused(spark):
    circle = spark.createDataFrame([("t", 1, 2, "user", "a", 0.0), ("t", 2, 1, "user", "b", 0.0)], "tree string, message int, up int, role string, text string, score double")
    with pytest.raises(ValueError, match="own replies"):
        chat.format_reply_trees(circle)


def test_long_thread_keeps_its_order(spark):
    turns = spark.range(300).select(F.lit(5).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    (row,) = chat.format_reply_trees(chat.as_replies(turns)).collect()
    assert [text for _, text in chat.read_turns(row.formatted)] == [str(k) for k in range(300)]


def test_shards_hold_every_row_once(docs, scratch):
    found = shards.write_shards(docs, 3, path=f"{scratch}/shards", bucket_bytes=2000)
    assert found.columns == ["doc_id", "text", "lang", "counts", "shard", "slot"]
    assert found.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0 and found.count() == docs.count()
    rows = found.orderBy("shard", "slot").collect()
    for _, shard in itertools.groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard]
        assert slots == list(range(len(slots)))
    assert shards.write_shards(docs.limit(0), 3).count() == 0


def test_new_shard_only_takes_rows(spark):
    grown = spark.range(20_000).select(shards.shard_of(F.col("id"), 10).alias("old"), shards.shard_of(F.col("id"), 11).alias("new"))
    assert grown.where("new != old AND new != 10").count() == 0
    sizes = [row["count"] for row in grown.groupBy("new").count().collect()]
    assert len(sizes) == 11 and max(sizes) < 1.15 * min(sizes)


def test_piece_columns_round_trip(documents):
    path = pieces.piece_file()
    coded = documents.select("text", pieces.encode_pieces(F.col("text"), path).alias("ids"))
    assert coded.where(~pieces.decode_pieces(F.col("ids"), path).eqNullSafe(F.col("text"))).count() == 0
    assert coded.where("text IS NULL AND ids IS NOT NULL").count() == 0


def test_words_searched_together_have_the_ids_of_the_stream(documents):
    coder = pieces.piece_coder(pieces.piece_file())
    texts = [row.text or "" for row in documents.limit(200).collect()] + ["", "a", "  a  b ", "▁a b", "x" * 500, "日本 🎉🎉", "é\x00"]
    for text, ids in zip(texts, coder.encode(texts)):
        if pieces.SPACE not in text:
            words = re.findall(r"\n| *[^ \n]+| +", f" {text}") if text else []
            assert np.frombuffer(ids, np.int32).tolist() == [k for word in words for k in coder.segment(word.replace(" ", pieces.SPACE))]


def test_piece_queries_without_documents(documents):
    path = pieces.piece_file()
    assert documents.limit(0).select(pieces.decode_pieces(pieces.encode_pieces(F.col("text"), path), path)).count() == 0


def test_packed_pieces_lie_end_to_end(docs):
    rows = packing.pack_documents(docs).orderBy("sequence_id", "offset").collect()
    for _, sequence in itertools.groupby(rows, lambda row: row.sequence_id):
        at = 0
        for row in sequence:
            assert (row.offset, len(row.ids)) == (at, row.length)
            assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
            at += row.length
        assert at <= packing.CAPACITY
    assert sum(row.piece == 0 for row in rows) == docs.count()
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_columns_with_the_operators_own_names_stay(spark, documents):
    lengths = spark.createDataFrame([(k % 7 + 1, k, "x", -1) for k in range(50)], "length int, _row int, _part string, offset int")
    packed = packing.pack_pieces(lengths, 10)
    assert packed.columns == ["length", "_row", "_part", "sequence_id", "offset"]
    assert sorted(row._row for row in packed.collect()) == list(range(50)) and packed.where("offset < 0 OR _part != 'x'").count() == 0
    named = documents.withColumns({name: F.lit("mine") for name in ("judged_text_lines", "judged_lines", "judged_words", "judged_text")})
    kept = quality.keep_good_documents(named)
    assert kept.dtypes == named.dtypes and kept.where("judged_text_lines != 'mine' OR judged_lines != 'mine'").count() == 0


def test_token_rows_hold_the_documents(docs):
    rows = token_matrix.token_rows(docs, block_rows=3).collect()
    matrix = token_matrix.id_matrix([row.ids for row in rows])
    found = {}
    for ids, row in zip(matrix, rows):
        positions = np.frombuffer(row.positions, "<u2")
        for key, start, begin, end in zip(row.documents, row.starts, row.segment_ends, row.segment_ends[1:]):
            assert (positions[begin:end] == np.arange(end - begin)).all()
            found.setdefault(key, []).append((start, ids[begin:end].tolist()))
        assert not ids[row.segment_ends[-1] :].any()
    from tally.llm.word_tokens import vocabulary_path, word_tokenizer

    tokenizer = word_tokenizer(vocabulary_path())
    for row in docs.where("doc_id != 6").collect():
        ids = [k for _, part in sorted(found[row.doc_id]) for k in part]
        assert ids == [*np.frombuffer(tokenizer.encode(row.text or ""), np.uint32), 0]
    assert token_matrix.token_rows(docs.limit(0)).count() == 0


def _linked(a: str | None, b: str | None) -> bool:
    if (a or "") == (b or ""):
        return True
    sets = []
    for text in (a, b):
        words = (text or "").split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    both = len(sets[0] & sets[1])
    return bool(both) and both >= 0.8 * (len(sets[0]) + len(sets[1]) - both)


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, spark):
    base = prose(9, 200).split()
    # One group of texts that are nearly all alike, in more than one block.
    variants = [(100 + k, " ".join([*base[: k % 190], f"w{k}", *base[k % 190 + 1 :]])) for k in range(300)]
    rows = [(row.doc_id, row.text) for row in docs.where("doc_id IS NOT NULL").collect()] + variants
    found = {(r.doc_id, r.n_links): r for r in ngram_join.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, (key, text) in enumerate(rows):
        links = [other for j, (other, words) in enumerate(rows) if j != k and _linked(text, words)]
        assert (key, len(links)) in found
        assert found[key, len(links)].class_id <= min([key, *links])
    assert ngram_join.keep_one_per_class(docs).columns == docs.columns
    assert ngram_join.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    texts = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (None, None), (7, prose(3)), (7, prose(4)), (7, prose(4)), (8, prose(3)), (None, prose(4))]
    kept = ngram_join.keep_one_per_class(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    expected = [(None, prose(1)), (None, prose(2)), (None, None), (7, prose(3)), (7, prose(4))]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))


def test_quality_counts_equal_plain_counts(documents):
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    for row in quality.judge_documents(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = {window: windows.count(window) for window in set(windows)} if len(set(windows)) < len(windows) else {}
        covered = {k + j for k, window in enumerate(windows) if seen.get(window, 1) > 1 for j in range(8)}
        lines = [line for line in texts[row.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_quality_filter_agrees_with_labels(spark, documents):
    labels = read_text_table(spark, data_dir("odd"), "labels").where("quality IS NOT NULL").select("doc_id", "quality")
    kept = quality.keep_good_documents(documents.withColumn("judged", F.lit(1)))
    assert kept.columns == [*documents.columns, "judged"]
    judged = labels.join(kept.select("doc_id").withColumn("kept", F.lit(1)), "doc_id", "left").fillna(0)
    good, bad = (judged.where(f"quality = {k}").agg(F.avg("kept")).first()[0] for k in (1, 0))
    assert good > 0.9 and bad < 0.1
    assert quality.keep_good_documents(documents.limit(0)).count() == 0


def test_copies_of_a_clean_text_change_no_verdict(spark, documents):
    """Some good texts repeat a few passages, to which one rule objects."""
    labels = read_text_table(spark, data_dir("odd"), "labels").where("quality = 1")
    before = {row.doc_id: row for row in quality.judge_documents(documents).join(labels, "doc_id").collect()}
    disputed = [key for key, row in before.items() if -1 in row.votes and not row.base_failed]
    assert disputed and all(before[key].kept for key in disputed)
    copied = documents.where(F.col("doc_id") == disputed[0]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("copy")
    after = quality.judge_documents(documents.union(copied)).join(labels, "doc_id").collect()
    assert len(after) == len(before) + 300
    assert all((row.kept, row.probability_good) == (before[row.doc_id].kept, before[row.doc_id].probability_good) for row in after)


def test_fingerprints_add_up(spark):
    texts = [("a b c d\ne f g", "e f g\na b c d", "a b c d", "e f g")]
    row = spark.createDataFrame(texts, "text string, turned string, first string, second string").select(
        *[fingerprints.fingerprint(F.col(name)).alias(name) for name in ("text", "turned", "first", "second")]
    )
    both = fingerprints.combine(F.col("first"), F.col("second"))
    assert row.select((both == F.col("text")) & (F.col("turned") == F.col("text")) & (fingerprints.without(F.col("text"), F.col("first")) == F.col("second"))).first()[0]


def test_fingerprints_of_edited_texts_lie_close(spark):
    rows = [(prose(k, 400), " ".join(prose(k, 400).split()[:300] + prose(k + 50, 100).split()), prose(k + 90, 400)) for k in range(20)]
    df = spark.createDataFrame([*rows, (None, "", "")], "a string, b string, c string")
    for name in "abc":
        df = fingerprints.with_fingerprints(df, name, f"{name}_print")
    near, far = (fingerprints.likeness(F.col("a_print"), F.col(name)) for name in ("b_print", "c_print"))
    *found, empty = df.select(near.alias("near"), far.alias("far")).collect()
    assert 0.6 < np.mean([row.near for row in found]) < 0.9 and np.mean([row.far for row in found]) < 0.2
    assert empty.near == 1


def test_long_text_of_one_line_is_like_its_greater_part(spark):
    line = prose(1, 36)
    df = spark.createDataFrame([("\n".join([line] * 400), "\n".join([line] * 300))], "a string, b string")
    likeness = fingerprints.likeness(*[fingerprints.fingerprint(F.col(name)) for name in "ab"])
    assert df.select(likeness).first()[0] > 0.99


def test_languages_of_held_out_documents(documents):
    model = languages.fit_languages(documents)
    guess = languages.predicted_language(F.col("text"), model)
    judged = documents.select("lang", languages.held_out().alias("held_out"), "text", guess.alias("guess"))
    known = judged.where("held_out AND lang IS NOT NULL AND text RLIKE '[a-z]{3}'")
    assert known.where("guess.lang = lang").count() > 0.95 * known.count()
    assert judged.where("text IS NULL AND guess.lang != 'und'").count() == 0
    assert languages.keep_known_languages(documents.limit(0)).count() == 0


@pytest.mark.parametrize("foreign", ["en", "de"])
def test_text_in_a_language_without_labels_goes(documents, foreign):
    unlabelled = documents.withColumn("true_lang", F.col("lang")).withColumn("lang", F.when(F.col("lang") != foreign, F.col("lang")))
    long_enough = "true_lang IS NOT NULL AND size(split(text, ' ')) >= 20 AND text RLIKE '[a-z]{3}'"
    kept = languages.keep_known_languages(unlabelled).where(long_enough).groupBy("true_lang").count().collect()
    given = {row.true_lang: row["count"] for row in documents.withColumn("true_lang", F.col("lang")).where(long_enough).groupBy("true_lang").count().collect()}
    shares = {row.true_lang: row["count"] / given[row.true_lang] for row in kept}
    assert shares.pop(foreign, 0) < 0.05
    assert len(shares) == len(given) - 1 and min(shares.values()) > 0.99


@pytest.mark.parametrize(
    "html, texts",
    [
        ('<svg class="i"/><p>Article text</p>', ["Article text"]),
        ("<div><button>Menu</div><p>Article text</p>", ["Menu", "Article text"]),
        ("<p>One <button>Click <b>me</b></button> two</p><p>Three</p>", ["One two", "Three"]),
        ("<div><select><option>A<option>B</div><p>Article</p></select><p>More</p>", ["Article", "More"]),
        ("<button><div>Label</div></button><p>x<svg><text>y</text></svg></p>", ["x"]),
        ("<p>a<script>if (a < b) '<p>'</script>b</p><noscript>No script</noscript>", ["ab"]),
        ("<button>One<p>Article</p><button>Two</button>", ["One", "Article"]),
    ],
)
def test_controls_hide_only_their_own_text(html, texts):
    assert [block.text for block in html_blocks.text_blocks(html)] == texts


def test_words_without_letters_have_no_language(spark, documents):
    model = languages.fit_languages(documents)
    marks = spark.createDataFrame([("\u2764\ufe0f \u2764\ufe0f",), ("1\ufe0f\u20e3",), ("12 % !",)], "text string")
    assert {tuple(row[0])[:2] for row in marks.select(languages.predicted_language(F.col("text"), model)).collect()} == {("und", 0.0)}


def test_main_text_leaves_out_what_is_around_it(spark):
    pages = read_text_table(spark, data_dir("odd"), "pages")
    article = "<h1>A title</h1><p>First words of the text, enough of them to be a paragraph of its own.</p><p>Second.</p>"
    # Made-up pages around the same article.
    made = [
        f"<body><nav><a href=x>Home</a></nav><article>{article}</article><footer>End</footer></body>",
        f"<body><div class='cookie-notice'>We use cookies, as this long sentence says in many words.</div><main>{article}</main><section class=comments><p>What a text, I have read all of it and liked it.</p></section></body>",
        None,
        "",
    ]
    model = page_text.fit_pages(pages)
    found = [row[0] for row in spark.createDataFrame([(html,) for html in made], "html string").select(page_text.main_text(F.col("html"), model)).collect()]
    expected = "A title\n\nFirst words of the text, enough of them to be a paragraph of its own.\n\nSecond."
    assert found == [expected, expected, "", ""]
