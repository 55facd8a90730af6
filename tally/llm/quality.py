"""Quality filtering by weak supervision, in built-in column expressions only.

Eight rules look at a text; each votes for or against it or abstains. No rule is
trusted in advance: expectation-maximisation over the corpus estimates how often each
rule objects to bad and to good texts, and the texts' posterior probability of being
good decides. One sound objection can so outweigh seven rules that have nothing
against a text, which demanding that all rules pass or counting votes can't express.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm._tables import free_name, read_text_table, stored

SPACE = r"\x20\x09-\x0D"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
WINDOW = 8

# What is expected of a rule before any text is seen: the share of good texts that it
# objects to, and how many good texts that expectation is worth.
FALSE_OBJECTIONS = 0.0005
FALSE_OBJECTIONS_WEIGHT = 1000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct", "n_short", "n_upper", "n_shouts"]


def text_counts(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add a struct column ``name`` with the counts that the rules need, over the whole text.

    Words are runs of characters other than ASCII white space; a null text has none.
    ``n_repeat_words`` counts the words inside windows of eight words that occur at
    least twice in the text. The other columns are kept.
    """
    text, words, windows, places, lines = (free_name(docs, f"{name}_{part}") for part in ("text", "words", "windows", "places", "lines"))
    has_word = F.trim(F.col(text), F.lit(SPACE_CHARACTERS)) != ""
    split_words = F.split(F.trim(F.col(text), F.lit(SPACE_CHARACTERS)), f"[{SPACE}]+")
    df = docs.withColumn(text, F.coalesce(F.col(text_column), F.lit("")))
    df = df.withColumn(words, F.when(has_word, split_words).otherwise(F.array().cast("array<string>")))

    window = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW)])
    )
    df = df.withColumn(windows, F.when(F.size(words) >= WINDOW, window).otherwise(F.array().cast("array<bigint>")))

    # Only texts in which some window repeats pay for sorting the windows.
    in_order = F.sort_array(F.transform(F.col(windows), lambda window, i: F.struct(window.alias("window"), i.alias("place"))))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    df = df.withColumn(places, F.when(repeats, in_order))
    at = lambda i: F.get(F.col(places), i)["window"]
    repeated = F.filter(
        F.col(places), lambda x, i: F.coalesce(x["window"] == at(i - 1), F.lit(False)) | F.coalesce(x["window"] == at(i + 1), F.lit(False))
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["place"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda state, place: F.struct(
            (place + WINDOW).alias("end"), (state["total"] + place + WINDOW - F.greatest(state["end"], place)).alias("total")
        ),
        lambda state: state["total"],
    )

    with_words = F.filter(F.split(F.col(text), "\n"), lambda line: F.trim(line, F.lit(SPACE_CHARACTERS)) != "")
    df = df.withColumn(lines, with_words)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(F.col(text), F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_distinct": F.size(F.array_distinct(words)),
        "n_short": F.size(F.filter(F.col(words), lambda word: F.char_length(word) <= 3)),
        "n_upper": F.regexp_count(F.col(text), F.lit(r"\p{Lu}")),
        "n_shouts": F.regexp_count(F.col(text), F.lit("!")),
    }
    df = df.withColumn(name, F.struct(*[counts[k].cast("long").alias(k) for k in COUNTS]))
    return df.select(*docs.columns, name)


def base_failed(counts: Column) -> Column:
    """Too short to judge, or mostly repetition: fewer than 20 words, or over 30 % of them in repeated windows."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def votes(counts: Column) -> Column:
    """The rules' votes on a text: 1 for it, -1 against it, 0 for an abstention."""
    per_word = lambda name: counts[name] / F.greatest(counts["n_words"], F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    duplicate_lines = counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1))
    length, upper = per_word("word_chars"), counts["n_upper"] / F.greatest(counts["word_chars"], F.lit(1))
    return F.array(
        vote(per_word("n_symbols") < 0.02, per_word("n_symbols") > 0.1),
        vote(per_word("n_repeat_words") < 0.05, per_word("n_repeat_words") > 0.2),
        vote((duplicate_lines == 0) & (counts["n_lines"] > 1), duplicate_lines > 0.5),
        vote(length.between(3.5, 7.0), (length < 2.5) | (length > 10.0)),
        vote(upper < 0.1, upper > 0.3),
        vote(per_word("n_distinct") > 0.3, per_word("n_distinct") < 0.1),
        vote(per_word("n_shouts") < 0.05, per_word("n_shouts") > 0.3),
        vote(per_word("n_short").between(0.15, 0.6), per_word("n_short") < 0.03),
    )


@dataclass(frozen=True)
class RuleModel:
    """How often each rule objects, given that it votes, to bad and to good texts; and the share of bad texts."""

    bad_share: float
    objects_to_bad: tuple[float, ...]
    objects_to_good: tuple[float, ...]

    def probability_good(self, votes: Column) -> Column:
        odds = F.log(F.lit(self.bad_share / (1 - self.bad_share)))
        for k, (bad, good) in enumerate(zip(self.objects_to_bad, self.objects_to_good, strict=True)):
            vote = votes[k]
            odds += F.when(vote < 0, F.log(F.lit(bad / good))).when(vote > 0, F.log(F.lit((1 - bad) / (1 - good)))).otherwise(0.0)
        return 1 / (1 + F.exp(odds))


# One round: the probability that each pattern of votes is of a bad text, then each rule's
# share of objections among its votes on bad and on good texts. The added constants are
# priors, which keep every share between 0 and 1 on small tables.
_ROUND = """
transform(array(transform(patterns, p -> struct(p.n AS n, p.votes AS votes,
    1 / (1 + exp(-(ln(state.share / (1 - state.share)) + aggregate(sequence(0, {last}), 0D, (total, r) -> total + CASE
        WHEN p.votes[r] < 0 THEN ln(state.bad[r] / state.good[r])
        WHEN p.votes[r] > 0 THEN ln((1 - state.bad[r]) / (1 - state.good[r])) ELSE 0D END)))) AS bad))), judged -> struct(
    (10 + aggregate(judged, 0D, (total, p) -> total + p.n * p.bad)) / (100 + aggregate(judged, 0D, (total, p) -> total + p.n)) AS share,
    transform(sequence(0, {last}), r ->
        (9 + aggregate(judged, 0D, (total, p) -> total + IF(p.votes[r] < 0, p.n * p.bad, 0D)))
        / (30 + aggregate(judged, 0D, (total, p) -> total + IF(p.votes[r] != 0, p.n * p.bad, 0D)))) AS bad,
    transform(sequence(0, {last}), r ->
        ({false_objections}D + aggregate(judged, 0D, (total, p) -> total + IF(p.votes[r] < 0, p.n * (1 - p.bad), 0D)))
        / ({weight} + aggregate(judged, 0D, (total, p) -> total + IF(p.votes[r] != 0, p.n * (1 - p.bad), 0D)))) AS good))[0]
"""


def fit_rules(voted: DataFrame, rules: int = 8, rounds: int = 40) -> RuleModel:
    """Estimate the rules' reliability from all distinct texts, without labels.

    ``voted`` has the columns ``votes`` and ``text_hash``. Copies of a text count once, so
    that a fault doesn't weigh more because one text with it was copied often.
    The rules' limits are far from ordinary prose, so few objections to good texts are
    expected (``FALSE_OBJECTIONS``). Without that prior, the estimate may call the most
    common fault normal and split off the others; enough texts overrule it.
    Texts count by their pattern of votes. There are at most 3 ^ ``rules`` patterns
    however many texts there are, so one row holds them all, and the rounds of
    expectation-maximisation run inside one expression over it. An empty table gives
    the prior.
    """
    texts = voted.select("votes", "text_hash").distinct()
    patterns = texts.groupBy("votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
    each_round = _ROUND.format(last=rules - 1, false_objections=FALSE_OBJECTIONS * FALSE_OBJECTIONS_WEIGHT, weight=FALSE_OBJECTIONS_WEIGHT)
    start = f"struct(0.1D AS share, array_repeat(0.3D, {rules}) AS bad, array_repeat({FALSE_OBJECTIONS}D, {rules}) AS good)"
    state = (
        patterns.agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
        .select(F.expr(f"aggregate(sequence(1, {rounds}), {start}, (state, round) -> {each_round})").alias("state"))
        .first()["state"]
    )
    return RuleModel(state["share"], tuple(state["bad"]), tuple(state["good"]))


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """Counts, votes and verdict of every document, a row for each.

    Columns: the id, the counts of ``text_counts``, ``votes``, ``base_failed``,
    ``probability_good`` and ``kept``. Null and empty texts fail for want of words.
    """
    judged = text_counts(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text", "counts")
    judged = stored(judged.select("id", "counts", votes(F.col("counts")).alias("votes"), F.xxhash64("text").alias("text_hash")), "text-counts")
    failed = base_failed(F.col("counts"))
    good = fit_rules(judged.where(~failed)).probability_good(F.col("votes"))
    return judged.select(
        F.col("id").alias(id_column), "counts.*", "votes", failed.alias("base_failed"),
        good.alias("probability_good"), (~failed & (good >= least)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns as they were."""
    name = free_name(docs, "judged")
    judged = F.struct(
        base_failed(F.col(name)).alias("failed"), votes(F.col(name)).alias("votes"), F.xxhash64(text_column).alias("text_hash")
    )
    # Stored first: a filter on the counts would repeat all the work behind them.
    docs = stored(text_counts(docs, text_column, name).withColumn(name, judged), "judged-documents")
    passed = docs.where(~F.col(f"{name}.failed"))
    good = fit_rules(passed.select(f"{name}.votes", f"{name}.text_hash")).probability_good(F.col(f"{name}.votes"))
    return passed.where(good >= least).drop(name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document, with the counts behind it."""
    judged = judge_documents(read_text_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability_good", "votes"
    )
