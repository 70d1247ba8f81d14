"""Prose lines: word frequencies, top words and line statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.aggregates import top_k
from plover.operators.text import (
    DEFAULT_STOP_WORDS,
    approx_distinct_words as approx_distinct,
    filtered_word_counts,
    line_stats,
    raw_word_counts,
    word_counts,
)
from plover.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "book_lines").select("text")


def word_counts_raw(spark: SparkSession, base: str) -> DataFrame:
    """Tokens split on single spaces, with their counts."""
    return raw_word_counts(_lines(spark, base))


def word_counts_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Upper-cased ASCII word tokens, with their counts."""
    return word_counts(_lines(spark, base))


def word_counts_sorted_filtered(spark: SparkSession, base: str, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """Normalised counts without the stop words, least frequent first."""
    return filtered_word_counts(_lines(spark, base), stop_words=stop_words)


def top_words(spark: SparkSession, base: str, k: int = 20, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent normalised non-empty words after stop words, ties by word."""
    counts = word_counts(_lines(spark, base)).where(~F.col("word").isin(list(stop_words)) & (F.col("word") != ""))
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct non-empty normalised words."""
    return approx_distinct(_lines(spark, base))


def line_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Lines, empty lines, raw tokens, words and the longest line, in one row."""
    return line_stats(_lines(spark, base))


# DuckDB's regexp split keeps trailing empty strings, so the reference SQL strips trailing
# delimiters first, exactly like the tokeniser.
WORD_COUNTS_RAW_SQL = """
WITH t AS (
  SELECT CASE WHEN text = '' THEN [''] WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END AS toks
  FROM book_lines)
SELECT w AS word, count(*) AS n FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
"""

WORD_COUNTS_NORMALIZED_SQL = """
WITH t AS (
  SELECT CASE WHEN text = '' THEN [''] WHEN regexp_replace(text, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(text, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END AS toks
  FROM book_lines)
SELECT upper(w) AS word, count(*) AS n FROM (SELECT unnest(toks) AS w FROM t) GROUP BY 1
"""

WORD_COUNTS_SORTED_FILTERED_SQL = (
    "SELECT * FROM (" + WORD_COUNTS_NORMALIZED_SQL + ") WHERE word NOT IN ('YOU', 'TO', 'THE', 'A', 'YOUR')"
)

TOP_WORDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM ("
    + WORD_COUNTS_SORTED_FILTERED_SQL
    + ") WHERE word <> '' ORDER BY n DESC, word LIMIT 20"
)

LINE_LENGTH_STATS_SQL = """
WITH raw AS (
  SELECT CASE WHEN text = '' THEN 1 WHEN regexp_replace(text, ' +$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(text, ' +$', ''), ' ')) END AS raw_n,
         CASE WHEN text = '' OR regexp_replace(text, '[^A-Za-z0-9_]+$', '') = '' THEN 0
              ELSE len(list_filter(regexp_split_to_array(regexp_replace(text, '[^A-Za-z0-9_]+$', ''),
                                                         '[^A-Za-z0-9_]+'), lambda x: x <> '')) END AS words_n,
         text
  FROM book_lines)
SELECT count(*) AS lines, count(*) FILTER (WHERE text = '') AS empty_lines, CAST(sum(raw_n) AS BIGINT) AS raw_tokens,
       CAST(sum(words_n) AS BIGINT) AS words, CAST(max(length(text)) AS INTEGER) AS longest_line
FROM raw
"""

STREAMING_WORD_COUNTS_SQL = WORD_COUNTS_NORMALIZED_SQL
