"""A search index of the prose: where each word stands, and how telling it is there.

The index is stored by hash bucket of the word, and sorted by word within each file. A look-up therefore
opens one bucket's files and reads only the parts of them whose range of words fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.tokens import word_tokens
from plover.plans.storage import dataset_folder, publish, read_published
from plover.sources.tables import read_table

INDEX_COLUMNS = ["word", "line_no", "n", "positions", "weight"]
SCHEMA = "word string, line_no long, n long, positions array<int>, weight double, bucket int"
# Folders that the words are dealt into.
WORD_BUCKETS = 64


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def word_places(lines: DataFrame) -> DataFrame:
    """``word, line_no, n, positions, weight``: one row for each word of each line.

    ``positions`` are the word's places among the line's non-empty tokens, from 1, and ``weight`` is
    ``n * ln(lines / lines with the word)``, so a word that stands everywhere weighs nothing.
    """
    tokens = F.filter(word_tokens(F.col("text")), lambda t: t != "")
    total = lines.count()
    holding = lines.select(F.explode(F.array_distinct(tokens)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    placed = lines.select("line_no", F.posexplode(tokens).alias("at", "word")).groupBy("word", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list((F.col("at") + 1).cast("int"))).alias("positions")
    )
    weight = F.col("n") * F.ln(F.lit(float(total)) / F.col("holding"))
    return placed.join(holding, "word").select("word", "line_no", "n", "positions", weight.alias("weight"))


def build_index(lines: DataFrame, out: str) -> str:
    """Publish the index of ``lines`` at ``out``; readers keep the old one until the new one is complete."""
    index = word_places(lines).withColumn("bucket", _bucket(F.col("word")))
    publish(index, out, partition_by=["bucket"], sort_by=["word", "line_no"])
    return out


def find_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """The index rows of one word, best lines first; case doesn't matter."""
    wanted = F.upper(F.lit(word))
    bucket = spark.range(1).select(_bucket(wanted).alias("b")).first()["b"]
    rows = read_published(spark, index, SCHEMA).where((F.col("bucket") == bucket) & (F.col("word") == wanted))
    return rows.select(*INDEX_COLUMNS).orderBy(F.desc("weight"), "line_no")


def find_phrase(spark: SparkSession, index: str, phrase: str) -> DataFrame:
    """``line_no, position``: where the words of ``phrase`` stand next to each other, in order."""
    words = [r["w"] for r in spark.range(1).select(F.explode(word_tokens(F.lit(phrase))).alias("w")).where("w != ''").collect()]
    found = None
    for offset, word in enumerate(words):
        starts = find_word(spark, index, word).select("line_no", F.explode("positions").alias("p")).select("line_no", (F.col("p") - offset).alias("position"))
        found = starts if found is None else found.join(starts, ["line_no", "position"])
    return spark.createDataFrame([], "line_no long, position int") if found is None else found.orderBy("line_no", "position")


def book_search_index(spark: SparkSession, base: str) -> DataFrame:
    """Build the index of the prose lines and return all of it."""
    out = build_index(read_table(spark, base, "book_lines"), f"{dataset_folder(spark, base)}/search_index")
    return read_published(spark, out, SCHEMA).select(*INDEX_COLUMNS)


BOOK_SEARCH_INDEX_SQL = """
WITH t AS (
  SELECT line_no, list_filter(regexp_split_to_array(upper(regexp_replace(text, '[^A-Za-z0-9_]+', ' ', 'g')), ' '), lambda x: x <> '') AS w
  FROM book_lines),
p AS (SELECT line_no, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM t),
g AS (SELECT word, line_no, count(*) AS n, list(CAST(place AS INTEGER) ORDER BY place) AS positions FROM p GROUP BY 1, 2),
d AS (SELECT word, count(*) AS d FROM g GROUP BY 1)
SELECT word, line_no, n, positions, n * ln((SELECT count(*) FROM book_lines) / d) AS weight FROM g JOIN d USING (word)
"""
