"""People: friend-count means, validated ingest and age-band statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.aggregates import truncated_mean
from plover.operators.validation import people_reason, split_valid
from plover.plans.storage import dataset_folder, write_table
from plover.sources.tables import read_table

PEOPLE_COLUMNS = ["person_id", "name", "age", "friends"]


def friends_mean_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Truncated mean friend count per age (null age is a group), by age."""
    return truncated_mean(read_table(spark, base, "people"), "age", "friends", "mean_friends")


def friends_mean_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Truncated mean friend count per exact name string, in code-point order."""
    return truncated_mean(read_table(spark, base, "people"), "name", "friends", "mean_friends")


def run_people_ingest(people: DataFrame, out: str) -> tuple[str, str]:
    """Write the valid distinct people to ``out/valid`` and the rest to ``out/quarantine``."""
    valid, quarantine = split_valid(people_reason(people), PEOPLE_COLUMNS)
    write_table(valid, f"{out}/valid")
    write_table(quarantine, f"{out}/quarantine")
    return f"{out}/valid", f"{out}/quarantine"


def people_ingest_validated(spark: SparkSession, base: str) -> DataFrame:
    """Ingest people (valid table plus quarantine) and return the valid table."""
    valid_path, _ = run_people_ingest(read_table(spark, base, "people"), f"{dataset_folder(spark, base)}/people")
    return spark.read.parquet(valid_path)


def valid_people(spark: SparkSession, base: str) -> DataFrame:
    valid, _ = split_valid(people_reason(read_table(spark, base, "people")), PEOPLE_COLUMNS)
    return valid


def friends_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    """Persons and friend-count statistics per ten-year age band of the valid people."""
    people = valid_people(spark, base)
    band = (F.expr("age div 10") * 10).cast("int")
    return people.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("people"),
        F.min("friends").cast("int").alias("min_friends"),
        F.max("friends").cast("int").alias("max_friends"),
        F.avg("friends").cast("double").alias("mean_friends"),
    )


FRIENDS_MEAN_BY_AGE_SQL = """
SELECT age, CAST(CASE WHEN count(friends) > 0 THEN trunc(sum(friends)::DOUBLE / count(friends)) END AS BIGINT)
       AS mean_friends
FROM people GROUP BY age
"""

FRIENDS_MEAN_BY_NAME_SQL = """
SELECT name, CAST(CASE WHEN count(friends) > 0 THEN trunc(sum(friends)::DOUBLE / count(friends)) END AS BIGINT)
       AS mean_friends
FROM people GROUP BY name
"""

PEOPLE_INGEST_VALIDATED_SQL = """
SELECT DISTINCT person_id, name, age, friends FROM people
WHERE name IS NOT NULL AND age IS NOT NULL AND friends IS NOT NULL AND age >= 0 AND friends >= 0
"""

FRIENDS_BY_AGE_BAND_SQL = """
WITH v AS (
  SELECT DISTINCT person_id, name, age, friends FROM people
  WHERE name IS NOT NULL AND age IS NOT NULL AND friends IS NOT NULL AND age >= 0 AND friends >= 0)
SELECT CAST((age // 10) * 10 AS INTEGER) AS band, count(*) AS people, min(friends) AS min_friends,
       max(friends) AS max_friends, avg(friends) AS mean_friends
FROM v GROUP BY 1
"""
