"""Word frequencies and line statistics over prose lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.tokens import space_tokens, word_tokens

# Words left out of the filtered word counts (matched on the upper-cased token).
DEFAULT_STOP_WORDS = ("YOU", "TO", "THE", "A", "YOUR")


def _count_tokens(lines: DataFrame, tokens, word: str, out: str) -> DataFrame:
    # Tokenising is per line, and the count is combined map-side, so a line of thousands of words
    # or a very common word never concentrates in one task.
    exploded = lines.select(F.explode(tokens).alias(word))
    return exploded.groupBy(word).agg(F.count(F.lit(1)).alias(out))


def raw_word_counts(lines: DataFrame, text: str = "text", word: str = "word", out: str = "n") -> DataFrame:
    """Counts of tokens split on single spaces, keeping case, punctuation and empty tokens."""
    return _count_tokens(lines, space_tokens(F.col(text)), word, out)


def word_counts(lines: DataFrame, text: str = "text", word: str = "word", out: str = "n") -> DataFrame:
    """Counts of upper-cased tokens split on runs of non-word characters (ASCII word characters)."""
    return _count_tokens(lines, word_tokens(F.col(text)), word, out)


def filtered_word_counts(
    lines: DataFrame,
    text: str = "text",
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
    word: str = "word",
    out: str = "n",
) -> DataFrame:
    """:func:`word_counts` without ``stop_words``, least frequent first, ties by word."""
    counts = word_counts(lines, text, word, out).where(~F.col(word).isin(list(stop_words)))
    return counts.orderBy(F.col(out).asc(), F.col(word).asc())


def line_stats(lines: DataFrame, text: str = "text") -> DataFrame:
    """One row: line count, empty lines, raw token total, non-empty word total, longest line.

    All five figures come from a single pass with per-line sizes, so nothing is exploded.
    """
    col = F.col(text)
    words = F.filter(word_tokens(col), lambda t: t != "")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(col == "", 1)).alias("empty_lines"),
        F.coalesce(F.sum(F.size(space_tokens(col))), F.lit(0)).cast("bigint").alias("raw_tokens"),
        F.coalesce(F.sum(F.size(words)), F.lit(0)).cast("bigint").alias("words"),
        F.max(F.char_length(col)).cast("int").alias("longest_line"),
    )


def approx_distinct_words(lines: DataFrame, text: str = "text", rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct non-empty normalised words."""
    tokens = lines.select(F.explode(word_tokens(F.col(text))).alias("w")).where(F.col("w") != "")
    return tokens.agg(F.approx_count_distinct("w", rsd).cast("bigint").alias("distinct_words"))
