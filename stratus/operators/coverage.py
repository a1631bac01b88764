"""Completeness and deduplication of the hourly fact table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import calendar

YEARS = (2023, 2024, 2025)


def location_years(locations: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Every location paired with each year (a generator per row, not a join)."""
    return locations.select("*", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"))


def hourly_coverage(locations: DataFrame, observations: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Expected hours, hours present, hours missing and surplus rows per location and year.

    Rows are first reduced to one per location-hour with its multiplicity, so
    a location holding a large share of the rows is spread over many hours
    before the per-year aggregate.
    """
    # The plain range lets the scan skip row groups; the years inside it are then picked exactly.
    begin, end = (F.lit(f"{year}-01-01 00:00:00").cast("timestamp") for year in (min(years), max(years) + 1))
    in_range = (F.col("observed_at") >= begin) & (F.col("observed_at") < end)
    per_hour = (
        observations.where(in_range & F.year("observed_at").isin(*[int(y) for y in years]))
        .groupBy("location_id", "observed_at")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_year = per_hour.groupBy("location_id", F.year("observed_at").alias("year")).agg(
        F.count(F.lit(1)).alias("present_hours"), F.sum("_rows").alias("_rows")
    )
    plan = location_years(locations.select(F.col("id").alias("location_id"), "city", "state"), years)
    expected = (calendar.days_in_year("year") * 24).cast("bigint")
    return plan.join(per_year, ["location_id", "year"], "left").select(
        "location_id",
        F.col("year").cast("int").alias("year"),
        "city",
        "state",
        expected.alias("expected_hours"),
        F.coalesce("present_hours", F.lit(0)).cast("bigint").alias("present_hours"),
        (expected - F.coalesce("present_hours", F.lit(0))).cast("bigint").alias("missing_hours"),
        (F.coalesce("_rows", F.lit(0)) - F.coalesce("present_hours", F.lit(0))).cast("bigint").alias("extra_rows"),
    )


def latest_per_hour(observations: DataFrame, *within: str) -> DataFrame:
    """One row per location-hour: the latest load, ties to the smallest id.

    Few rows repeat, so combining before the shuffle would save nothing: rows are
    shuffled once, by location and hour, and sorted once. Given columns to stay
    ``within``, it is one row per location-hour for each of their values; rows
    already partitioned by location and these columns are not shuffled again.
    """
    return _first_of(observations.where(F.col("observed_at").isNotNull()), "location_id", *within, "observed_at")


def _first_of(rows: DataFrame, *key: str | Column) -> DataFrame:
    """The row of each key that was loaded last, ties to the smallest id."""
    order = Window.partitionBy(*key).orderBy(F.desc("created_at"), "id")
    return rows.withColumn("_before", F.lag(F.lit(True)).over(order)).where("_before IS NULL").drop("_before")


def latest_per_day(forecasts: DataFrame) -> DataFrame:
    """One forecast per location and forecast date: the latest load, ties to the smallest id.

    The forecast table is declared unique on ``(location_id, forecast_date)``;
    this restores that key after repeated loads. Values are kept as loaded.
    A row with a NULL key part repeats nothing (as under a UNIQUE constraint),
    so it is grouped by its own ``id`` and kept.
    """
    null_key = F.col("location_id").isNull() | F.col("forecast_date").isNull()
    return _first_of(forecasts, "location_id", "forecast_date", F.when(null_key, F.col("id")))


def forecast_coverage(locations: DataFrame, forecasts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Forecast days expected, present, missing and repeated per location from ``first`` to ``last``.

    A day counts once however many rows it has, and also if its measures are
    NULL. Rows are combined per day before they meet the locations.
    """
    expected = F.lit((last - first).days + 1).cast("bigint")
    days = (
        forecasts.where(F.col("forecast_date").between(F.lit(first), F.lit(last)))
        .groupBy("location_id", "forecast_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("_days"), F.count_if(F.col("_rows") > 1).alias("_repeated"))
    )
    places = locations.select(F.col("id").alias("location_id"), "city", "state")
    present = F.coalesce("_days", F.lit(0)).cast("bigint")
    return places.join(days, "location_id", "left").select(
        "location_id",
        "city",
        "state",
        expected.alias("expected_days"),
        present.alias("present_days"),
        (expected - present).alias("missing_days"),
        F.coalesce("_repeated", F.lit(0)).cast("bigint").alias("repeated_days"),
    )
