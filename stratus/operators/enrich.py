"""Row-wise enrichment: units, calendar fields, seasons and the analysis frame.

These are projections only, so they pipeline into the scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import calendar, units
from stratus.operators.joins import with_region


def fahrenheit_columns(observations: DataFrame) -> DataFrame:
    """Add exact Fahrenheit ``temperature_f`` and ``feels_like_f`` beside the Celsius values."""
    return observations.select(
        "id",
        "location_id",
        "observed_at",
        "temperature",
        units.fahrenheit("temperature").cast("double").alias("temperature_f"),
        "feels_like",
        units.fahrenheit("feels_like").cast("double").alias("feels_like_f"),
    )


def calendar_columns(observations: DataFrame) -> DataFrame:
    """UTC date, date text, year, month name, year-month and month-day of each observation."""
    fields = calendar.calendar_fields("observed_at")
    return observations.select("id", "observed_at", *[c.alias(name) for name, c in fields.items()])


def category_order(observations: DataFrame) -> DataFrame:
    """Month name and meteorological season with their display ordinals."""
    month = calendar.month_name("observed_at")
    season = calendar.meteorological_season("observed_at")
    return observations.select(
        "id",
        "observed_at",
        month.alias("month_name"),
        F.month("observed_at").cast("int").alias("month_order"),
        season.alias("season"),
        calendar.ordinal(season, calendar.SEASONS).alias("season_order"),
    )


def meteorological_season(observations: DataFrame) -> DataFrame:
    """Meteorological season of each observation by whole UTC months."""
    return observations.select("id", "observed_at", calendar.meteorological_season("observed_at").alias("season"))


def astronomical_season(daily: DataFrame) -> DataFrame:
    """Astronomical season of each city-day of the daily view."""
    return daily.select(
        "city", "state", "observed_date", calendar.astronomical_season("observed_date").alias("season")
    )


def season_year_label(daily: DataFrame) -> DataFrame:
    """Season-and-calendar-year label of each city-day, such as 'Winter 2024'."""
    return daily.select(
        "city", "state", "observed_date", calendar.season_year_label("observed_date").alias("season_year")
    )


def enriched_observations(full: DataFrame, city_region: DataFrame) -> DataFrame:
    """The analysis frame: joined rows with calendar fields, Fahrenheit values, region and season."""
    slim = full.select(
        F.col("weather_observation_id").alias("id_wea"),
        "location_id",
        "city",
        "state",
        "observed_at",
        "temperature",
        "feels_like",
    )
    return with_region(slim, city_region).select(
        "id_wea",
        "location_id",
        "city",
        "state",
        "observed_at",
        "temperature",
        "feels_like",
        F.date_format("observed_at", "yyyy-MM-dd").alias("observed_date"),
        F.year("observed_at").alias("year"),
        calendar.month_name("observed_at").alias("month"),
        units.fahrenheit("temperature").cast("double").alias("temperature_f"),
        units.fahrenheit("feels_like").cast("double").alias("feels_like_f"),
        "region",
        calendar.meteorological_season("observed_at").alias("season"),
    )
