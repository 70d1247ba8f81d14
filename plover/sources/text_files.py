"""Readers for line-oriented text files: delimited records, names, adjacency lists and prose.

Every reader is a Spark scan (``spark.read.text`` or the CSV reader) followed by column
expressions, so files are split across tasks and parsing runs inside generated code. Parsing is
positional and strict: quotes are ordinary characters, extra fields are ignored, and a missing
field or a malformed number fails the job (ANSI casts and array indexing raise), rather than
silently producing nulls.

Readers that feed "last line wins" tables attach a ``line_order`` column - (file, block offset,
row id) - which orders the lines of a file as they appear in it, across any number of splits.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.tokens import jvm_trim, quote_pieces, split_dropping_trailing, whitespace_tokens


def read_lines(spark: SparkSession, path: str, repair_utf8: bool = False) -> DataFrame:
    """One row per line (``value``); malformed UTF-8 bytes become U+FFFD when ``repair_utf8``."""
    df = spark.read.text(path)
    if repair_utf8:
        df = df.select(F.make_valid_utf8("value").alias("value"))
    return df


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add ``line_order``: a struct that sorts the lines of each file in file order."""
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return lines.withColumn("line_order", order)


def read_lines_in_order(spark: SparkSession, path: str, repair_utf8: bool = False) -> DataFrame:
    """Lines with their ``line_order`` (see :func:`with_line_order`)."""
    df = spark.read.text(path)
    df = with_line_order(df)
    if repair_utf8:
        df = df.select(F.make_valid_utf8("value").alias("value"), "line_order")
    return df


def read_lines_skipping_header(spark: SparkSession, path: str) -> DataFrame:
    """Lines of each file without its first line (``value``).

    The CSV reader with quoting switched off and a delimiter that never occurs returns whole lines
    and drops each file's header; it also drops blank lines.
    """
    return spark.read.csv(path, schema="value string", header=True, quote="", escape="", sep="\u0001")


def split_fields(value: Column, sep: str) -> Column:
    """Fields of a line split on the literal ``sep``, trailing empty fields dropped."""
    return split_dropping_trailing(value, re.escape(sep))


def parse_fields(lines: DataFrame, sep: str, fields: Sequence[tuple[int, str, str]], value: str = "value") -> DataFrame:
    """Pick ``(position, name, type)`` fields of each line split on ``sep``.

    Positions are zero-based; a line without a requested position, or a field that does not cast,
    fails the job. Casts follow ANSI rules (``" 12"`` is accepted as 12).
    """
    parts = lines.withColumn("_fields", split_fields(F.col(value), sep))
    return parts.select(*[F.col("_fields")[pos].cast(typ).alias(name) for pos, name, typ in fields])


def read_delimited(
    spark: SparkSession, path: str, sep: str, fields: Sequence[tuple[int, str, str]], header: bool = False
) -> DataFrame:
    """Read a delimited text file by field position (see :func:`parse_fields`)."""
    lines = read_lines_skipping_header(spark, path) if header else read_lines(spark, path)
    return parse_fields(lines, sep, fields)


def read_names(spark: SparkSession, path: str, sep: str = "|", key_type: str = "bigint") -> DataFrame:
    """``(id, name, line_order)`` from ``id<sep>name...`` lines with lenient UTF-8.

    Lines with fewer than two fields are skipped; a first field that is not a number fails the job.
    """
    lines = read_lines_in_order(spark, path, repair_utf8=True)
    parts = lines.withColumn("_f", split_fields(F.col("value"), sep)).where(F.size("_f") >= 2)
    return parts.select(F.col("_f")[0].cast(key_type).alias("id"), F.col("_f")[1].alias("name"), "line_order")


def read_quoted_names(spark: SparkSession, path: str) -> DataFrame:
    """``(id, name, line_order)`` from ``ID "NAME"`` lines; the closing quote is optional.

    Lines with fewer than two quote-separated pieces (no quotes, or an empty name) are skipped.
    """
    lines = read_lines_in_order(spark, path, repair_utf8=True)
    parts = lines.withColumn("_p", quote_pieces(F.col("value"))).where(F.size("_p") >= 2)
    return parts.select(
        jvm_trim(F.col("_p")[0]).cast("bigint").alias("id"), F.col("_p")[1].alias("name"), "line_order"
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(node, neighbors)`` per adjacency line: the first white-space token and the rest.

    Empty lines are skipped; a first token that is not a number fails the job.
    """
    toks = read_lines(spark, path).select(whitespace_tokens(F.col("value")).alias("_t")).where(F.size("_t") > 0)
    return toks.select(
        F.col("_t")[0].cast("bigint").alias("node"),
        F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))).alias("neighbors"),
    )
