"""Reports over the joined observations.

All reports group on the city text alone unless they say otherwise, so places
that share a name in different states merge; the daily view keeps the state.
Means are exact decimal means; rounded ones round halves away from zero. Each
grouping aggregates partially before its shuffle, so a city holding a large
share of the rows sends one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import calendar, stats, units
from stratus.functions import weather_codes as codes
from stratus.operators.joins import with_region


def daily_summary(full: DataFrame) -> DataFrame:
    """Per city name and UTC day ('yyyy-MM-dd' text): rounded means, temperature extremes and row count.

    Rows with NULL measures still count; a NULL hour forms a NULL-date group.
    Sorted by city, then day.
    """
    return (
        full.groupBy("city", F.date_format("observed_at", "yyyy-MM-dd").alias("observation_date"))
        .agg(
            stats.rounded_mean("temperature").alias("avg_temperature"),
            F.min("temperature").cast("double").alias("min_temperature"),
            F.max("temperature").cast("double").alias("max_temperature"),
            stats.rounded_mean("humidity").alias("avg_humidity"),
            stats.rounded_mean("wind_speed").alias("avg_wind_speed"),
            F.count(F.lit(1)).alias("observation_count"),
        )
        .orderBy(F.asc_nulls_last("city"), F.asc_nulls_last("observation_date"))
    )


def city_comparison(full: DataFrame) -> DataFrame:
    """Per city name: rounded mean temperature, humidity and wind speed, and temperature extremes."""
    return full.groupBy("city").agg(
        stats.rounded_mean("temperature").alias("avg_temperature"),
        stats.rounded_mean("humidity").alias("avg_humidity"),
        stats.rounded_mean("wind_speed").alias("avg_wind_speed"),
        F.max("temperature").cast("double").alias("max_temperature"),
        F.min("temperature").cast("double").alias("min_temperature"),
    )


def condition_summary(full: DataFrame) -> DataFrame:
    """Rows per city name and exact description (NULL is a group), most frequent first within a city."""
    return (
        full.groupBy("city", "weather_description")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("city"), F.desc("count"), F.asc_nulls_last("weather_description"))
    )


DAILY_MEASURES = ("temperature", "feels_like", "humidity", "pressure", "wind_speed")


def avg_daily_stats(full: DataFrame, as_double: bool = True) -> DataFrame:
    """Daily view: five rounded means per city, state and UTC date.

    With ``as_double=False`` the rounded means stay decimals, so the pivots
    that average daily means stay exact.
    """
    def mean(c: str):
        m = F.round(stats.exact_mean(c), 2)
        return (m.cast("double") if as_double else m).alias(f"avg_{c}")

    return full.groupBy("city", "state", F.to_date("observed_at").alias("observed_date")).agg(
        *[mean(c) for c in DAILY_MEASURES]
    )


def city_means(full: DataFrame) -> DataFrame:
    """Unrounded mean Celsius temperature and feels-like temperature per city name."""
    return full.groupBy("city").agg(
        stats.mean_double("temperature").alias("avg_temperature"),
        stats.mean_double("feels_like").alias("avg_feels_like"),
    )


def city_month_means(full: DataFrame) -> DataFrame:
    """Mean Celsius temperature per city name and calendar month, all years pooled."""
    return (
        full.where(F.col("observed_at").isNotNull())
        .groupBy("city", F.month("observed_at").alias("month_number"))
        .agg(stats.mean_double("temperature").alias("avg_temperature"))
        .select(
            "city",
            F.date_format(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1)), "MMMM").alias("month"),
            F.col("month_number").cast("int"),
            "avg_temperature",
        )
    )


def region_means(full: DataFrame, city_region: DataFrame) -> DataFrame:
    """Mean Fahrenheit temperature per region, warmest first; fails on a city without a region."""
    return (
        with_region(full.select("city", "temperature"), city_region)
        .groupBy("region")
        .agg(stats.mean_double(units.fahrenheit("temperature")).alias("avg_temperature_f"))
        .orderBy(F.desc_nulls_last("avg_temperature_f"), F.asc_nulls_last("region"))
    )


def season_means(full: DataFrame) -> DataFrame:
    """Mean Fahrenheit temperature per meteorological season, warmest first."""
    return (
        full.where(F.col("observed_at").isNotNull())
        .groupBy(calendar.meteorological_season("observed_at").alias("season"))
        .agg(stats.mean_double(units.fahrenheit("temperature")).alias("avg_temperature_f"))
        .orderBy(F.desc_nulls_last("avg_temperature_f"), F.asc_nulls_last("season"))
    )


def value_counts(df: DataFrame, column: str, descending: bool = True) -> DataFrame:
    """Rows per value of ``column`` (NULL is a value), most first, ties by value with NULL last."""
    order = F.desc("count") if descending else F.asc("count")
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(order, F.asc_nulls_last(column))


def city_counts(full: DataFrame) -> DataFrame:
    """Rows per city name, most first."""
    return value_counts(full, "city")


def description_counts(full: DataFrame) -> DataFrame:
    """Rows per exact weather description, NULL included, most first."""
    return value_counts(full, "weather_description")


def unmapped_codes(full: DataFrame) -> DataFrame:
    """Codes of rows that have a code but no description, with how often, most first."""
    return (
        full.where(F.col("weather_description").isNull() & F.col("weather_code").isNotNull())
        .groupBy("weather_code")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("weather_code"))
    )


def description_repair_audit(full: DataFrame, patch: dict[int, str] | None = None) -> DataFrame:
    """Missing descriptions per code before and after filling them from ``patch``."""
    missing = full.where(F.col("weather_description").isNull() & F.col("weather_code").isNotNull())
    repaired = codes.backfill("weather_description", "weather_code", patch)
    return (
        missing.groupBy("weather_code")
        .agg(
            F.count(F.lit(1)).alias("missing_before"),
            F.count_if(repaired.isNull()).alias("missing_after"),
        )
        .orderBy(F.desc("missing_before"), F.asc("weather_code"))
    )


def season_counts(daily: DataFrame) -> DataFrame:
    """City-days of the daily view per astronomical season ('unknown' for a NULL date)."""
    return daily.groupBy(calendar.astronomical_season("observed_date").alias("season")).agg(
        F.count(F.lit(1)).alias("city_days")
    )
