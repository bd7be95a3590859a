"""Word counts over free-text lines.

Words are the pieces of a line split on every single space, so case, punctuation
and empty pieces are kept. Counting is a groupBy with map-side combine, so a hot
word like 'the' is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def words(df: DataFrame, column: str = "text") -> DataFrame:
    """One row per word occurrence; NULL lines give none, '' gives one empty word."""
    return df.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))


def word_counts(df: DataFrame, column: str = "text", n: int | None = None) -> DataFrame:
    """Distinct words with their occurrences, most frequent first, then by word."""
    counts = words(df, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    out = counts.orderBy(F.desc("count"), F.asc("word"))
    return out.limit(n) if n is not None else out


WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM text_lines WHERE text IS NOT NULL) w
GROUP BY word ORDER BY count DESC, word
"""


def word_mentions(df: DataFrame, needle: str = "station", column: str = "text") -> DataFrame:
    """The number of word occurrences containing `needle` (case-sensitive)."""
    return words(df, column).agg(F.count_if(F.col("word").contains(needle)).alias("mentions"))


WORD_MENTIONS_SQL = """
SELECT count(*) FILTER (WHERE contains(word, 'station')) AS mentions
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM text_lines WHERE text IS NOT NULL) w
"""


def word_summary(df: DataFrame, column: str = "text") -> DataFrame:
    """Total and distinct words, and the most frequent word (smallest on a tie) with its count."""
    counts = words(df, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    top = F.min(F.struct((-F.col("count")).alias("neg"), F.col("word").alias("word")))
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total_words"), F.count(F.lit(1)).alias("unique_words"),
                      top.alias("_top")) \
                 .select("total_words", "unique_words", F.col("_top.word").alias("top_word"),
                         (-F.col("_top.neg")).alias("top_count"))


WORD_SUMMARY_SQL = """
WITH c AS (SELECT word, count(*) AS n
           FROM (SELECT unnest(string_split(text, ' ')) AS word FROM text_lines WHERE text IS NOT NULL) w
           GROUP BY word)
SELECT (SELECT CAST(sum(n) AS BIGINT) FROM c) AS total_words, (SELECT count(*) FROM c) AS unique_words,
       (SELECT word FROM c ORDER BY n DESC, word LIMIT 1) AS top_word,
       (SELECT max(n) FROM c) AS top_count
"""
