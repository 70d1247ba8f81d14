"""Arrival delays across the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.times import utc_day
from plover.sources.tables import read_table

# A row is late when it arrives more than this long after its event time.
LATE_AFTER_SECONDS = 3600


def arrival_delays(df: DataFrame, source: str, event_time: str) -> DataFrame:
    delay = F.unix_micros("received_at") - F.unix_micros(event_time)
    return df.select(F.lit(source).alias("source"), utc_day("received_at").alias("arrival_day"), delay.alias("_delay"))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows, late rows and the largest delay (whole seconds) per source table and arrival day."""
    delays = arrival_delays(read_table(spark, base, "ratings"), "ratings", "rated_at").unionByName(
        arrival_delays(read_table(spark, base, "article_views"), "article_views", "viewed_at")
    )
    return delays.groupBy("source", "arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > LATE_AFTER_SECONDS * 1_000_000, 1)).alias("late"),
        F.expr("max(_delay) div 1000000").alias("max_delay_seconds"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT 'ratings' AS source, CAST(received_at AS DATE) AS arrival_day,
         epoch_us(received_at) - epoch_us(rated_at) AS delay FROM ratings
  UNION ALL
  SELECT 'article_views', CAST(received_at AS DATE), epoch_us(received_at) - epoch_us(viewed_at) FROM article_views)
SELECT source, arrival_day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600000000) AS late,
       CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""
