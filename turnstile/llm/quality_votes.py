"""Quality of documents by weak supervision.

Each rule looks at one trait of a text and votes for good or bad, or abstains. No rule is right every time, and
nobody tells which texts are good. Expectation-maximisation finds out, from how the rules agree, how often each of
them votes which way on good and on bad texts. What a text's votes are worth together is its probability of being
good. So one harmless oddity doesn't drop a text, and several small ones can.

Texts are measured by built-in functions in one pass. The estimation only sees how often each combination of votes
occurs, which is at most 3 to the power of the number of rules, whatever the number of texts.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
ODD_MARKS = "#*$%&|<>!?=+~^_@/[]{}\\"
WINDOW_WORDS = 8  # a power of two
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_QUALITY = 0.5
STEPS = 50
#: Weight of the first guesses (see ``estimate``), as a share of all texts and as a number of texts at least.
GUESS_SHARE, GUESS_TEXTS = 0.01, 10.0

#: Per rule: when a text is bad, and when it is good, in terms of the columns of ``text_traits``. Else it abstains.
RULES = {
    "word_length": ("word_chars < 2 * n_words or word_chars > 40 * n_words",
                    "word_chars between 3 * n_words and 12 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "100 * n_symbols <= n_words"),
    "odd_marks": ("5 * n_odd_marks > n_words", "50 * n_odd_marks <= n_words"),
    "punctuation": ("100 * n_punctuation > 10 * word_chars", "100 * n_punctuation <= 6 * word_chars"),
    "repeated_lines": ("10 * n_dup_lines > 3 * n_lines", "n_dup_lines = 0 and n_lines > 1"),
    "repeated_words": ("10 * n_repeat_words > 2 * n_words", "n_repeat_words = 0"),
    "capitals": ("10 * n_capitals > 4 * word_chars", "10 * n_capitals <= word_chars"),
    "vocabulary": ("n_distinct_words * n_distinct_words < n_words", "n_distinct_words * n_distinct_words >= 4 * n_words"),
}


def _without(text: str, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_traits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts for every row's text, as longs; null counts as an empty text.

    A word is a run of characters other than blanks (space, tab, line feed, vertical tab, form feed, carriage
    return). ``word_chars`` are the characters in words, ``n_symbols`` those of SYMBOLS, ``n_capitals`` A-Z,
    ``n_punctuation`` all ASCII punctuation and ``n_odd_marks`` those of ODD_MARKS. ``n_lines`` are lines with a word, and ``n_dup_lines`` those equal to an earlier one.
    ``n_repeat_words`` are the words that stand in a sequence of WINDOW_WORDS words found at least twice.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blanks, none = F.lit(BLANKS), F.array().cast("array<string>")
    content = F.col("content")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, blanks) != "")
    parts = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
             .withColumn("content", F.btrim("text", blanks)).select(
                 "id", F.length("text").alias("n_chars"),
                 F.when(content == "", none).otherwise(F.split(content, BLANK_RUN)).alias("words"),
                 F.when(content == "", none).when(F.instr(content, "\n") > 0, lines).otherwise(F.array("text")).alias("lines"),
                 _without("text", string.ascii_lowercase + string.digits).alias("rest")))

    def count(characters: str) -> Column:  # none of them is a small letter or digit
        return F.length("rest") - F.length(_without("rest", characters))

    counts = parts.select(
        "id", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct_words"),
        (F.col("n_chars") - count(BLANKS)).alias("word_chars"), count(SYMBOLS).alias("n_symbols"),
        count(string.ascii_uppercase).alias("n_capitals"), count(string.punctuation).alias("n_punctuation"),
        count(ODD_MARKS).alias("n_odd_marks"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("windows"))

    # Columns that list elements refer to are read twice, so that Spark computes them once and not per element.
    windows, width = counts, 1
    while width < WINDOW_WORDS:  # hashes of twice as many words each time
        step = F.lit(width)
        windows = windows.withColumn("windows", F.transform("windows", lambda x, k: F.xxhash64(x, F.get("windows", k + step))))
        width *= 2
    windows = windows.withColumn("windows", F.slice("windows", 1, F.greatest(F.lit(0), F.col("n_words") - WINDOW_WORDS + 1)))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windows.withColumn("placed", F.when(repeated, F.sort_array(F.transform(
        "windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))))).drop("windows")
    same = F.filter("placed", lambda x, k: (x["window"] == F.get("placed", k - 1)["window"])
                    | (x["window"] == F.get("placed", k + 1)["window"]))
    starts = F.sort_array(F.transform(same, lambda x: x["at"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last")), lambda done, at: F.struct(
        (done["words"] + F.least(F.lit(WINDOW_WORDS), at - done["last"])).alias("words"), at.alias("last")))
    found = placed.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0))).drop("placed")
    return found.select(F.col("id").alias(id_col), *(F.col(name).cast("long").alias(name) for name in found.columns if name != "id"))


def vote(bad: str, good: str) -> Column:
    """0 for a bad text, 1 for a good one, null for neither."""
    return F.when(F.expr(bad), 0).when(F.expr(good), 1)


@dataclass(frozen=True)
class Reliability:
    """Share of good texts, and per rule the probability that its vote is "good" on bad and on good texts."""

    good: float
    votes: dict[str, tuple[float, float]]

    def quality(self) -> Column:
        """Probability that a text is good, from the columns named after the rules."""
        total = F.lit(math.log(self.good / (1 - self.good)))
        for rule, (on_bad, on_good) in self.votes.items():
            total += (F.when(F.col(rule) == 1, math.log(on_good / on_bad))
                      .when(F.col(rule) == 0, math.log((1 - on_good) / (1 - on_bad))).otherwise(0.0))
        return 1 / (1 + F.exp(-total))


def estimate(patterns: list[tuple[tuple[int | None, ...], int]], rules: list[str], steps: int = STEPS) -> Reliability:
    """Fit by expectation-maximisation to how often each combination of votes occurs.

    The first guess is that one text in ten is bad, that rules vote "good" on 99% of the good texts and on half of
    the bad ones. It keeps some weight, which decides where there are few texts or none. A rule's "good" never
    counts against a text, nor its "bad" for one.
    """
    good, votes = 0.9, {rule: (0.5, 0.99) for rule in rules}
    guess = max(GUESS_TEXTS, GUESS_SHARE * sum(count for _, count in patterns))
    for _ in range(steps):
        texts = [guess * 0.1, guess * 0.9]
        seen = {rule: [[guess * 0.1, guess * 0.05], [guess * 0.9, guess * 0.891]] for rule in rules}
        for pattern, count in patterns:
            odds = [math.log(1 - good), math.log(good)]
            for rule, choice in zip(rules, pattern):
                if choice is not None:
                    for kind in (0, 1):
                        odds[kind] += math.log(votes[rule][kind] if choice else 1 - votes[rule][kind])
            share = 1 / (1 + math.exp(min(700.0, odds[0] - odds[1])))
            for kind, weight in ((0, count * (1 - share)), (1, count * share)):
                texts[kind] += weight
                for rule, choice in zip(rules, pattern):
                    if choice is not None:
                        seen[rule][kind][0] += weight
                        seen[rule][kind][1] += weight * choice
        good = min(1 - 1e-6, max(1e-6, texts[1] / sum(texts)))
        for rule, (bad_texts, good_texts) in seen.items():
            on_bad, on_good = (min(1 - 1e-6, max(1e-6, yes / all_votes)) for all_votes, yes in (bad_texts, good_texts))
            votes[rule] = (min(on_bad, on_good), on_good)
    return Reliability(good, votes)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: Mapping[str, tuple[str, str]] = RULES, least_words: int = LEAST_WORDS,
                  most_repeated_percent: int = MOST_REPEATED_PERCENT, least_quality: float = LEAST_QUALITY) -> DataFrame:
    """One row per row of ``docs``: the counts of ``text_traits``, every rule's vote, ``quality`` and ``kept``.

    ``base_failed`` texts have fewer than ``least_words`` words, or repeat more of them than allowed; they are never
    kept, and neither are texts of a ``quality`` (0 to 1) below ``least_quality``. Null and empty texts fail.
    Repeated rows get a row each. Other columns are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = list(rules)
    traits = text_traits(docs, id_col, text_col)
    voted = traits.select("*", *(vote(*rules[name]).alias(name) for name in names)).checkpoint()
    patterns = [(tuple(row[name] for name in names), row["count"]) for row in voted.groupBy(*names).count().collect()]
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))
    return (voted.withColumn("quality", estimate(patterns, names).quality()).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_quality)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with what was counted in it, its probability of being good, and whether it is kept."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
