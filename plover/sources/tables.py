"""Declared schemas of the dataset's tables and a reader that applies them.

Reading with a declared schema (instead of trusting whatever a file says) keeps column types stable
across files and lets a job fail fast when an upstream writer changes a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "article_views": "user_key string, article_id bigint, viewed_at timestamp, received_at timestamp",
    "articles": "article_id bigint, headline string, section string, published_at timestamp",
    "ratings": "user_id bigint, item_id bigint, rating int, rated_at timestamp, received_at timestamp",
    "titles": "item_id bigint, line_no bigint, title string, released string, genres array<string>",
    "readings": (
        "station string, obs_date string, element string, value bigint, mflag string, qflag string, "
        "sflag string, obs_time string"
    ),
    "people": "person_id bigint, name string, age int, friends int",
    "purchases": "customer_id bigint, product_id bigint, amount decimal(12,2)",
    "graph_lines": "line_no bigint, line string",
    "node_names": "line_no bigint, line string",
    "book_lines": "line_no bigint, text string",
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder (one Parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a dataset folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream: every Parquet file that lands in it becomes new input.

    A table may be a single file or a folder of files. Both are matched with a glob so that the
    stream also picks up files that arrive later under the same name.
    """
    base = base.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The bracket glob matches the table name itself and keeps Spark from treating it as a file.
    return reader.parquet(f"{base}/{name[:-1]}[{name[-1]}].parquet")
