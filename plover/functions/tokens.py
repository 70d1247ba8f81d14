"""Tokenisers with the splitting rules of the line-oriented text formats.

A JVM ``String.split`` drops trailing empty strings while Spark's ``split`` keeps them, so the
rules are spelt out here as column expressions that run inside whole-stage code generation:

* an empty line gives one empty token;
* otherwise trailing delimiters are removed first; a line left empty gives no token;
* the rest is split, so leading and doubled delimiters yield empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter patterns (Java regular expressions).
SINGLE_SPACE = " "
NON_WORD_RUN = r"\W+"  # ASCII: word characters are [A-Za-z0-9_]
WHITESPACE_RUN = r"\s+"  # ASCII white space: space, \t, \n, \x0B, \f, \r
DOUBLE_QUOTE = '"'



def _empty() -> Column:
    return F.array().cast("array<string>")


def split_dropping_trailing(text: Column, pattern: str) -> Column:
    """Split ``text`` on the regex ``pattern`` with the trailing-empty-token rules above."""
    # The run of delimiters at the end is only tried from its first character, so that long runs inside a
    # line take linear time.
    delimiter = f"(?:{pattern.removesuffix('+')})"
    stripped = F.regexp_replace(text, f"(?<!{delimiter}){delimiter}++\\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", _empty())
        .otherwise(F.split(stripped, pattern))
    )


def space_tokens(text: Column) -> Column:
    """Tokens split on the single space U+0020; case and punctuation kept."""
    return split_dropping_trailing(text, SINGLE_SPACE)


def word_tokens(text: Column) -> Column:
    """Upper-cased tokens split on runs of non-word characters (ASCII word characters)."""
    return F.transform(split_dropping_trailing(text, NON_WORD_RUN), lambda t: F.upper(t))


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters; leading and trailing white space add nothing."""
    trimmed = F.regexp_replace(text, r"^\s+|(?<!\s)\s++\z", "")
    return F.when(trimmed == "", _empty()).otherwise(F.split(trimmed, WHITESPACE_RUN))


def quote_pieces(text: Column) -> Column:
    """Pieces of a line split at double quotes, trailing empty pieces dropped."""
    return split_dropping_trailing(text, DOUBLE_QUOTE)


def is_integer_token(token: Column) -> Column:
    """True when ``token`` is a base-10 integer that fits in 64 bits."""
    return parse_integer_token(token).isNotNull()


def parse_integer_token(token: Column) -> Column:
    """The token as bigint when it is a base-10 integer, else null."""
    return F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("bigint"))


def jvm_trim(text: Column) -> Column:
    """Trim characters up to U+0020 at both ends (the JVM ``String.trim`` rule)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
