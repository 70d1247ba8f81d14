"""Station readings: per-station extremes, validation and calendar summaries.

A reading is one (station, obs_date, element, value) row; values are integers in tenths of a
degree C (TMAX, TMIN), tenths of a mm (PRCP) or mm (SNOW, SNWD).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.numeric import float32_scaled

# The element codes of a clean reading, and those stored in tenths of their unit.
ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD")
TENTHS_ELEMENTS = ("TMAX", "TMIN", "PRCP")
# The value that marks a missing measurement.
MISSING_CODE = -9999


def _element_readings(df: DataFrame, element: str) -> DataFrame:
    # Exact, case-sensitive element match; flags are not consulted.
    return df.where((F.col("element") == element) & F.col("value").isNotNull())


def min_reading(df: DataFrame, element: str = "TMIN", out: str = "min_temp", limit: int | None = None) -> DataFrame:
    """Lowest float32 reading (value x 0.1) of ``element`` per station."""
    result = (
        _element_readings(df, element)
        .groupBy("station")
        .agg(F.min(float32_scaled(F.col("value"))).alias(out))
    )
    return result.orderBy("station").limit(limit) if limit else result


def max_reading(df: DataFrame, element: str = "TMAX", out: str = "max_temp", limit: int | None = None) -> DataFrame:
    """Highest float32 reading (value x 0.1) of ``element`` per station."""
    result = (
        _element_readings(df, element)
        .groupBy("station")
        .agg(F.max(float32_scaled(F.col("value"))).alias(out))
    )
    return result.orderBy("station").limit(limit) if limit else result


def peak_reading(df: DataFrame, element: str = "PRCP", limit: int | None = None) -> DataFrame:
    """Date and float32 amount of each station's largest ``element`` reading.

    Among equal amounts the smallest ``obs_date`` text wins. ``max_by`` over the ordering key
    (amount, negated date rank) is an aggregate with a map-side combine, so a station with many
    rows never gathers its rows in one task.
    """
    amount = float32_scaled(F.col("value"))
    rows = _element_readings(df, element).select("station", "obs_date", amount.alias("amount"))
    # Greatest amount first, then smallest date: the least (-amount, obs_date) struct.
    best = F.min_by(F.struct("obs_date", "amount"), F.struct(-F.col("amount"), F.col("obs_date")))
    result = rows.groupBy("station").agg(best.alias("_b")).select(
        "station", F.col("_b.obs_date").alias("obs_date"), F.col("_b.amount").alias("amount")
    )
    return result.orderBy("station").limit(limit) if limit else result


# --------------------------------------------------------------------------------------------
# Validation


def quality_reason(df: DataFrame) -> Column:
    """First failed check of a reading, or 'ok'.

    Checked in order: bad_element, null_value, missing_code, quality_flag, bad_date.
    """
    return (
        F.when(~F.col("element").isin(*ELEMENTS) | F.col("element").isNull(), "bad_element")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("value") == MISSING_CODE, "missing_code")
        .when(F.col("qflag").isNotNull(), "quality_flag")
        .when(parse_obs_date(F.col("obs_date")).isNull(), "bad_date")
        .otherwise("ok")
    )


def parse_obs_date(text: Column) -> Column:
    """``yyyyMMdd`` text as a date; null unless it is exactly eight digits naming a real day."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def scaled_value(element: Column, value_raw: Column) -> Column:
    """Value in the element's unit as double: tenths for TMAX, TMIN and PRCP."""
    return F.when(element.isin(*TENTHS_ELEMENTS), value_raw.cast("double") * F.lit(0.1)).otherwise(
        value_raw.cast("double")
    )


def with_reason(df: DataFrame) -> DataFrame:
    """The readings with a ``reason`` column (see :func:`quality_reason`)."""
    return df.withColumn("reason", quality_reason(df))


def clean_readings(df: DataFrame) -> DataFrame:
    """Clean, de-duplicated readings: station, obs_date (date), element, value_raw, value, trace.

    Exact repeated rows collapse to one; a clean (station, obs_date, element) then occurs once.
    """
    ok = with_reason(df).where(F.col("reason") == "ok").drop("reason").dropDuplicates()
    return ok.select(
        "station",
        parse_obs_date(F.col("obs_date")).alias("obs_date"),
        "element",
        F.col("value").alias("value_raw"),
        scaled_value(F.col("element"), F.col("value")).alias("value"),
        F.coalesce(F.col("mflag") == "T", F.lit(False)).alias("trace"),
    )


def rejected_readings(df: DataFrame) -> DataFrame:
    """Every non-clean stored row, once per stored row, with its reason."""
    return with_reason(df).where(F.col("reason") != "ok")


def quality_report(df: DataFrame) -> DataFrame:
    """Rows per station and validation outcome; every stored row counts once."""
    return with_reason(df).groupBy("station", "reason").agg(F.count(F.lit(1)).alias("n"))


# --------------------------------------------------------------------------------------------
# Summaries over clean readings


def daily_temperature_range(clean: DataFrame) -> DataFrame:
    """Per station and day with both TMAX and TMIN: tmax, tmin and their spread, in degrees.

    A conditional aggregate on (station, obs_date) pairs the two elements without a self-join.
    """
    agg = clean.where(F.col("element").isin("TMAX", "TMIN")).groupBy("station", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value_raw"))).alias("tmax_raw"),
        F.max(F.when(F.col("element") == "TMIN", F.col("value_raw"))).alias("tmin_raw"),
    )
    both = agg.where(F.col("tmax_raw").isNotNull() & F.col("tmin_raw").isNotNull())
    return both.select(
        "station",
        "obs_date",
        (F.col("tmax_raw").cast("double") * 0.1).alias("tmax"),
        (F.col("tmin_raw").cast("double") * 0.1).alias("tmin"),
        ((F.col("tmax_raw") - F.col("tmin_raw")).cast("double") * 0.1).alias("spread"),
    )


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Count, min, max and mean of each element per station and calendar month."""
    return clean.groupBy("station", F.trunc("obs_date", "month").alias("month"), "element").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def yearly_precipitation(clean: DataFrame) -> DataFrame:
    """Total PRCP (integer sum of tenths, then x 0.1), wet days and days per station and year."""
    prcp = clean.where(F.col("element") == "PRCP")
    return prcp.groupBy("station", F.year("obs_date").alias("year")).agg(
        (F.sum("value_raw").cast("double") * 0.1).alias("total_mm"),
        F.count(F.when(F.col("value_raw") > 0, 1)).alias("wet_days"),
        F.count(F.lit(1)).alias("days"),
    )


def extremes_report(clean: DataFrame) -> DataFrame:
    """Per station: record low TMIN, record high TMAX and the wettest day (earliest on ties)."""
    rel = clean.where(F.col("element").isin("TMIN", "TMAX", "PRCP"))
    prcp_key = F.when(F.col("element") == "PRCP", F.struct(-F.col("value_raw"), F.col("obs_date")))
    wettest = F.min_by(
        F.when(F.col("element") == "PRCP", F.struct(F.col("obs_date"), F.col("value"))), prcp_key
    )
    agg = rel.groupBy("station").agg(
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("min_tmin"),
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("max_tmax"),
        wettest.alias("_w"),
    )
    return agg.select(
        "station",
        "min_tmin",
        "max_tmax",
        F.col("_w.obs_date").alias("wettest_date"),
        F.col("_w.value").alias("wettest_mm"),
    )


def climate_indices(clean: DataFrame) -> DataFrame:
    """Days of frost, heat and ice, longest dry and wet spells and heaviest five days, per station and year.

    Limits apply to the stored tenths. A day without a clean PRCP row ends a spell and breaks five-day sums.
    Columns are null where the year has no clean row of their element. Windows hold one year of one station.
    """
    rows = clean.where(F.col("element").isin(*TENTHS_ELEMENTS)).select("station", F.year("obs_date").alias("year"), "obs_date", "element", "value_raw")

    def days(element: str, wanted: Column) -> Column:
        return F.sum(F.when(F.col("element") == element, wanted.cast("int")))

    value = F.col("value_raw")
    counts = rows.groupBy("station", "year").agg(
        days("TMIN", value < 0).alias("frost_days"),
        days("TMIN", value > 200).alias("tropical_nights"),
        days("TMAX", value < 0).alias("ice_days"),
        days("TMAX", value > 250).alias("summer_days"),
    )

    rain = rows.where(F.col("element") == "PRCP").withColumn("wet", value >= 10)
    of_kind = Window.partitionBy("station", "year", "wet").orderBy("obs_date")
    # Days in a row keep the same distance to their number among the days of their kind.
    runs = rain.withColumn("run", F.date_sub("obs_date", F.row_number().over(of_kind)))
    runs = runs.groupBy("station", "year", "wet", "run").agg(F.count(F.lit(1)).alias("days"))
    spells = runs.groupBy("station", "year").agg(
        F.max(F.when(F.col("wet"), 0).otherwise(F.col("days"))).alias("dry_spell"),
        F.max(F.when(F.col("wet"), F.col("days")).otherwise(0)).alias("wet_spell"),
    )
    of_year = Window.partitionBy("station", "year").orderBy("obs_date")
    whole = F.datediff("obs_date", F.lag("obs_date", 4).over(of_year)) == 4
    sums = rain.select("station", "year", F.when(whole, F.sum("value_raw").over(of_year.rowsBetween(-4, 0))).alias("sum"))
    heaviest = sums.groupBy("station", "year").agg((F.max("sum").cast("double") * 0.1).alias("max_5day_mm"))

    found = counts.join(spells, ["station", "year"], "left").join(heaviest, ["station", "year"], "left")
    whole_numbers = ["frost_days", "tropical_nights", "ice_days", "summer_days", "dry_spell", "wet_spell"]
    return found.select("station", "year", *[F.col(c).cast("bigint").alias(c) for c in whole_numbers], "max_5day_mm")
