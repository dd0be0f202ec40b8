"""Keep or reject documents by quality rules that vote.

No single rule decides.  Each votes for or against a document or abstains.
How far a rule can be trusted is estimated from all documents at once: rules
that agree with the others' weighted opinion gain weight, until nothing
changes (expectation maximisation).  The votes and weights then give every
document a probability of being good text.  A few base conditions reject a
document whatever the rules say."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrow import table
from logloom.runtime import free_name, stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MIN_PROBABILITY = 0.5
ITERATIONS = 100

_GAPS = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOLS = "[#*$%&|<>]"


def let(value: Column, use) -> Column:
    """use(value), with value worked out once however often use names it."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str) -> Column:
    """How many characters of text match a pattern of one character."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeated_words(windows: Column, size: int) -> Column:
    """The words inside windows whose hash occurs twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = let(placed, lambda all_: F.filter(
        all_, lambda x, k: (F.get(all_, k - 1)["h"] == x["h"]) | (F.get(all_, k + 1)["h"] == x["h"])
    ))
    places = F.sort_array(F.transform(twice, lambda x: x["i"]))
    covered = let(places, lambda own: F.aggregate(
        F.transform(own, lambda i, k: F.least(F.lit(size), F.coalesce(F.get(own, k + 1) - i, F.lit(size)))),
        F.lit(0).cast("long"), lambda a, n: a + n,
    ))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(covered)


def text_measures(docs: DataFrame) -> DataFrame:
    """docs without text, with what the rules look at.

    n_words, word_chars (characters in words), n_symbols, n_lines (with a
    word), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words inside windows of eight words found twice or more
    in the text), n_capitals and n_loud (doubled punctuation marks).  All are
    0 for a null text."""
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c != "text"]
    cut = docs.select(
        *kept,
        F.array_remove(F.split(text, _GAPS), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("_lines"),
        _matches(text, _SYMBOLS).alias("n_symbols"),
        _matches(text, r"\p{Lu}").alias("n_capitals"),
        (F.regexp_count(text, F.lit(r"([!?#*$%&])\1"))).cast("long").alias("n_loud"),
    )
    n = F.size("_words")
    window = F.when(n >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(0), n - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW_WORDS)]),
    )).otherwise(F.array().cast("array<bigint>"))
    measured = cut.select(
        *kept, "n_symbols", "n_capitals", "n_loud",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        let(window, lambda own: _repeated_words(own, WINDOW_WORDS)).alias("n_repeat_words"),
    )
    return measured


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, F.lit(0)).when(good, F.lit(1))


def votes() -> dict[str, Column]:
    """Each rule's vote on the measures: 1 good, 0 bad, null abstains."""
    n, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    lines = F.greatest("n_lines", F.lit(1))
    return {
        "length": _vote(F.col("n_words") >= 50, F.col("n_words") < MIN_WORDS),
        "word_length": _vote((letters / n).between(3, 10), (letters / n < 2) | (letters / n > 15)),
        "symbols": _vote(F.col("n_symbols") / n < 0.02, F.col("n_symbols") / n > 0.1),
        "capitals": _vote(F.col("n_capitals") / letters < 0.1, F.col("n_capitals") / letters > 0.3),
        "loudness": _vote(F.col("n_loud") / n < 0.01, F.col("n_loud") / n > 0.05),
        "lines": _vote(F.col("n_dup_lines") * 20 < lines, F.col("n_dup_lines") * 3 > lines),
        "repetition": _vote(F.col("n_repeat_words") / n < 0.05, F.col("n_repeat_words") / n > 0.2),
    }


def _pattern() -> Column:
    """All votes as text, a character a rule; '-' abstains."""
    return F.concat(*[F.coalesce(v.cast("string"), F.lit("-")) for v in votes().values()])


def estimate(counts: dict[str, int]) -> dict[str, float]:
    """The probability of good text for each pattern of votes.

    counts: how many documents voted so.  Fits the share of good texts and,
    for good and for bad texts, how often each rule votes for and against
    them.  A vote counts by how much likelier it is in one kind of text than
    in the other; a vote for a text never speaks against it, nor the other
    way round, and abstaining says nothing."""
    n, total = len(next(iter(counts), "")), sum(counts.values())
    share = 0.8
    # Chances of a vote in good and in bad texts, by rule and vote, to begin with.
    chances = [{"1": (0.95, 0.7), "0": (0.01, 0.25)} for _ in range(n)]
    posterior: dict[str, float] = {}
    for _ in range(ITERATIONS):
        weights = [
            {"1": max(0.0, math.log(c["1"][0] / c["1"][1])), "0": min(0.0, math.log(c["0"][0] / c["0"][1])), "-": 0.0}
            for c in chances
        ]
        for pattern in counts:
            odds = math.log(share / (1 - share)) + sum(w[vote] for w, vote in zip(weights, pattern))
            posterior[pattern] = 1 / (1 + math.exp(-odds))
        # Every sum starts with one imagined document, so that no chance is 0 or 1.
        good = sum(c * posterior[p] for p, c in counts.items())
        share = (0.8 + good) / (1 + total)
        for rule in range(n):
            for vote in "10":
                own = [(posterior[p], c) for p, c in counts.items() if p[rule] == vote]
                chances[rule][vote] = (
                    (0.3 + sum(c * q for q, c in own)) / (1 + good),
                    (0.3 + sum(c * (1 - q) for q, c in own)) / (1 + total - good),
                )
    return posterior


def judged(docs: DataFrame) -> DataFrame:
    """Measures, probability and verdict of every row of docs (without text).

    Adds the columns of text_measures, base_failed (under 20 words, or over 30%
    of them repeated), probability and kept.  Columns of docs with these names
    are an error; select what identifies a row first."""
    measured = stored(text_measures(docs).withColumn("_votes", _pattern()), "measures")
    # At most three to the number of rules, whatever the number of documents.
    counts = {r["_votes"]: r["count"] for r in measured.groupBy("_votes").count().collect()}
    chances = docs.sparkSession.createDataFrame(
        list(estimate(counts).items()), "_votes string, probability double"
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    found = measured.join(F.broadcast(chances), "_votes").drop("_votes").withColumn("base_failed", failed)
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that the rules keep, all columns unchanged.

    docs must be a stored table, as rows are told apart by their place in it."""
    row = free_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    kept = judged(numbered.select(F.col(row).alias("row"), "text")).where("kept").select(F.col("row").alias(row))
    return numbered.join(kept.hint("shuffle_hash"), row, "left_semi").drop(row)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    found = judged(table(spark, folder, "documents").select("doc_id", "text"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "probability")
