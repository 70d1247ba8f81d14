"""Station readings: extremes, validated ingest, calendar summaries and the weather report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.operators import readings as ops
from plover.plans.storage import dataset_folder, write_table
from plover.sources.tables import read_table


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "readings")


def station_min_temperature(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Lowest TMIN per station in degrees (float32)."""
    return ops.min_reading(_readings(spark, base), "TMIN", "min_temp", limit)


def station_max_temperature(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Highest TMAX per station in degrees (float32)."""
    return ops.max_reading(_readings(spark, base), "TMAX", "max_temp", limit)


def station_peak_precipitation_day(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Date and amount of each station's largest PRCP reading (earliest date on ties)."""
    return ops.peak_reading(_readings(spark, base), "PRCP", limit)


def run_readings_ingest(readings: DataFrame, out: str) -> tuple[str, str]:
    """Write clean readings partitioned by year to ``out/clean`` and rejects to ``out/quarantine``."""
    clean = ops.clean_readings(readings).withColumn("year", F.year("obs_date"))
    write_table(clean, f"{out}/clean", partition_by=["year"])
    write_table(ops.rejected_readings(readings), f"{out}/quarantine")
    return f"{out}/clean", f"{out}/quarantine"


def readings_ingest_validated(spark: SparkSession, base: str) -> DataFrame:
    """Ingest readings and return the clean table."""
    clean_path, _ = run_readings_ingest(_readings(spark, base), f"{dataset_folder(spark, base)}/readings")
    return spark.read.parquet(clean_path).select("station", "obs_date", "element", "value_raw", "value", "trace")


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return ops.clean_readings(_readings(spark, base))


def station_daily_temperature_range(spark: SparkSession, base: str) -> DataFrame:
    """Per station and day with clean TMAX and TMIN: both values and their spread."""
    return ops.daily_temperature_range(_clean(spark, base))


def station_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly count, min, max and mean per station and element."""
    return ops.monthly_summary(_clean(spark, base))


def station_yearly_precipitation(spark: SparkSession, base: str) -> DataFrame:
    """Yearly precipitation total, wet days and days per station."""
    return ops.yearly_precipitation(_clean(spark, base))


def readings_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows per station and validation outcome."""
    return ops.quality_report(_readings(spark, base))


def run_weather_extremes_report(spark: SparkSession, input_base: str, out: str) -> str:
    """Whole job: ingest and quarantine, then write the quality counts and the extremes report."""
    readings = read_table(spark, input_base, "readings")
    clean_path, _ = run_readings_ingest(readings, f"{out}/ingest")
    write_table(ops.quality_report(readings), f"{out}/quality")
    clean = spark.read.parquet(clean_path)
    write_table(ops.extremes_report(clean), f"{out}/report")
    return f"{out}/report"


def weather_extremes_report(spark: SparkSession, base: str) -> DataFrame:
    """Record low, record high and wettest day per station, from the published report."""
    report = run_weather_extremes_report(spark, base, f"{dataset_folder(spark, base)}/weather_report")
    return spark.read.parquet(report)


def run_climate_indices(spark: SparkSession, input_base: str, out: str) -> str:
    """Whole job: ingest and quarantine, then write the yearly climate indices to ``out/indices``."""
    clean_path, _ = run_readings_ingest(read_table(spark, input_base, "readings"), f"{out}/ingest")
    write_table(ops.climate_indices(spark.read.parquet(clean_path)), f"{out}/indices")
    return f"{out}/indices"


def station_climate_indices(spark: SparkSession, base: str) -> DataFrame:
    """Yearly frost, heat, spells and heaviest rain of every station, from the published table."""
    return spark.read.parquet(run_climate_indices(spark, base, f"{dataset_folder(spark, base)}/climate"))


def station_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of days without a clean reading, per station and element, between its first and last.

    Each (station, element) group holds at most one clean row per calendar day, so the window
    that compares consecutive days is bounded by the length of the record, not by the data size.
    """
    days = _clean(spark, base).select("station", "element", "obs_date")
    w = Window.partitionBy("station", "element").orderBy("obs_date")
    prev = F.lag("obs_date").over(w)
    gaps = days.select("station", "element", prev.alias("_prev"), F.col("obs_date").alias("_next")).where(
        F.datediff("_next", "_prev") > 1
    )
    return gaps.select(
        "station",
        "element",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "_prev") - 1).cast("int").alias("missing_days"),
    )


_CLEAN_CTE = """
WITH c AS (
  SELECT DISTINCT station, strptime(obs_date, '%Y%m%d')::DATE AS obs_date, element, value AS value_raw,
         CASE WHEN element IN ('TMAX', 'TMIN', 'PRCP') THEN value * 0.1 ELSE value::DOUBLE END AS value,
         coalesce(mflag = 'T', false) AS trace
  FROM readings
  WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') AND value IS NOT NULL AND value <> -9999
    AND qflag IS NULL AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL)
"""

STATION_MIN_TEMPERATURE_SQL = """
SELECT station, min(CAST(value AS FLOAT) * CAST(0.1 AS FLOAT)) AS min_temp
FROM readings WHERE element = 'TMIN' AND value IS NOT NULL GROUP BY station
"""

STATION_MAX_TEMPERATURE_SQL = """
SELECT station, max(CAST(value AS FLOAT) * CAST(0.1 AS FLOAT)) AS max_temp
FROM readings WHERE element = 'TMAX' AND value IS NOT NULL GROUP BY station
"""

STATION_PEAK_PRECIPITATION_DAY_SQL = """
SELECT station, obs_date, amount FROM (
  SELECT station, obs_date, CAST(value AS FLOAT) * CAST(0.1 AS FLOAT) AS amount,
         row_number() OVER (PARTITION BY station ORDER BY CAST(value AS FLOAT) * CAST(0.1 AS FLOAT) DESC, obs_date) AS r
  FROM readings WHERE element = 'PRCP' AND value IS NOT NULL)
WHERE r = 1
"""

READINGS_INGEST_VALIDATED_SQL = _CLEAN_CTE + "SELECT * FROM c"

STATION_DAILY_TEMPERATURE_RANGE_SQL = _CLEAN_CTE + """
SELECT x.station, x.obs_date, x.value_raw * 0.1 AS tmax, n.value_raw * 0.1 AS tmin,
       (x.value_raw - n.value_raw) * 0.1 AS spread
FROM c x JOIN c n ON x.station = n.station AND x.obs_date = n.obs_date
WHERE x.element = 'TMAX' AND n.element = 'TMIN'
"""

STATION_MONTHLY_SUMMARY_SQL = _CLEAN_CTE + """
SELECT station, date_trunc('month', obs_date)::DATE AS month, element, count(*) AS n_days,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM c GROUP BY 1, 2, 3
"""

STATION_YEARLY_PRECIPITATION_SQL = _CLEAN_CTE + """
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(sum(value_raw) AS DOUBLE) * 0.1 AS total_mm,
       count(*) FILTER (WHERE value_raw > 0) AS wet_days, count(*) AS days
FROM c WHERE element = 'PRCP' GROUP BY 1, 2
"""

READINGS_QUALITY_REPORT_SQL = """
SELECT station, CASE
    WHEN element IS NULL OR element NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') THEN 'bad_element'
    WHEN value IS NULL THEN 'null_value'
    WHEN value = -9999 THEN 'missing_code'
    WHEN qflag IS NOT NULL THEN 'quality_flag'
    WHEN NOT regexp_full_match(obs_date, '[0-9]{8}') OR try_strptime(obs_date, '%Y%m%d') IS NULL THEN 'bad_date'
    ELSE 'ok' END AS reason, count(*) AS n
FROM readings GROUP BY 1, 2
"""

WEATHER_EXTREMES_REPORT_SQL = _CLEAN_CTE + """
SELECT station,
       min(value) FILTER (WHERE element = 'TMIN') AS min_tmin,
       max(value) FILTER (WHERE element = 'TMAX') AS max_tmax,
       arg_min(obs_date, (-value_raw, obs_date)) FILTER (WHERE element = 'PRCP') AS wettest_date,
       arg_min(value, (-value_raw, obs_date)) FILTER (WHERE element = 'PRCP') AS wettest_mm
FROM c WHERE element IN ('TMIN', 'TMAX', 'PRCP') GROUP BY station
"""

# Spells and five-day sums are found by looking at every day from which they could start.
STATION_CLIMATE_INDICES_SQL = _CLEAN_CTE + """,
r AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, obs_date, element, value_raw FROM c
      WHERE element IN ('TMIN', 'TMAX', 'PRCP')),
p AS (SELECT station, year, obs_date, value_raw, value_raw >= 10 AS wet FROM r WHERE element = 'PRCP'),
e AS (SELECT a.station, a.year, a.wet, a.obs_date,
             (SELECT min(b.obs_date) FROM p b WHERE b.station = a.station AND b.year = a.year AND b.wet = a.wet AND b.obs_date >= a.obs_date
                AND NOT EXISTS (SELECT 1 FROM p n WHERE n.station = a.station AND n.year = a.year AND n.wet = a.wet AND n.obs_date = b.obs_date + 1)) AS last
      FROM p a),
s AS (SELECT station, year, coalesce(max(last - obs_date + 1) FILTER (WHERE NOT wet), 0) AS dry_spell,
             coalesce(max(last - obs_date + 1) FILTER (WHERE wet), 0) AS wet_spell FROM e GROUP BY 1, 2),
f AS (SELECT station, year, max(total) * 0.1 AS max_5day_mm FROM
        (SELECT a.station, a.year, a.obs_date, sum(b.value_raw)::DOUBLE AS total
         FROM p a JOIN p b ON a.station = b.station AND a.year = b.year AND b.obs_date BETWEEN a.obs_date AND a.obs_date + 4
         GROUP BY 1, 2, 3 HAVING count(*) = 5) GROUP BY 1, 2),
t AS (SELECT station, year,
             CAST(sum(CAST(value_raw < 0 AS INTEGER)) FILTER (WHERE element = 'TMIN') AS BIGINT) AS frost_days,
             CAST(sum(CAST(value_raw > 200 AS INTEGER)) FILTER (WHERE element = 'TMIN') AS BIGINT) AS tropical_nights,
             CAST(sum(CAST(value_raw < 0 AS INTEGER)) FILTER (WHERE element = 'TMAX') AS BIGINT) AS ice_days,
             CAST(sum(CAST(value_raw > 250 AS INTEGER)) FILTER (WHERE element = 'TMAX') AS BIGINT) AS summer_days
      FROM r GROUP BY 1, 2)
SELECT station, year, frost_days, tropical_nights, ice_days, summer_days, dry_spell, wet_spell, max_5day_mm
FROM t LEFT JOIN s USING (station, year) LEFT JOIN f USING (station, year)
"""

STATION_COVERAGE_GAPS_SQL = _CLEAN_CTE + """,
o AS (SELECT station, element, obs_date, lag(obs_date) OVER (PARTITION BY station, element ORDER BY obs_date) AS prev
      FROM c)
SELECT station, element, CAST(prev + 1 AS DATE) AS gap_start, CAST(obs_date - 1 AS DATE) AS gap_end,
       CAST(obs_date - prev - 1 AS INTEGER) AS missing_days
FROM o WHERE obs_date - prev > 1
"""
