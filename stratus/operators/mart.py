"""Tables that dashboards and charts read: one cleaned row per location and day, and series without short gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import calendar, stats
from stratus.functions import weather_codes as codes
from stratus.operators import coverage
from stratus.operators.joins import with_region

HOUR = 3_600_000_000
#: Stretch of a location's time that one task works on; any length above twice the longest gap gives the same result.
STRETCH = 30 * 24 * HOUR


def daily_mart(observations: DataFrame, locations: DataFrame, city_region: DataFrame) -> DataFrame:
    """One row per stored location and UTC day: place, season, rounded means, extremes and main condition.

    Repeated hours count once, by their latest load. The main condition is the
    one with most hours, ties by name; it comes from weather codes alone, so
    spellings of stored descriptions don't matter. The query fails on a city
    without a region. Days are combined before they meet the locations.
    """
    needed = ("id", "location_id", "observed_at", *schemas.MEASURE_COLUMNS, "weather_code", "created_at")
    condition = codes.decode("weather_code", codes.WEATHER_CODE_DESCRIPTIONS | codes.DESCRIPTION_PATCH)
    days = (
        coverage.latest_per_hour(observations.select(*needed))
        .groupBy("location_id", F.to_date("observed_at").alias("observed_date"))
        .agg(
            *[stats.rounded_mean(c).alias(f"avg_{c}") for c in schemas.MEASURE_COLUMNS],
            F.min("temperature").cast("double").alias("min_temperature"),
            F.max("temperature").cast("double").alias("max_temperature"),
            F.mode(condition, deterministic=True).alias("main_condition"),
            F.count(F.lit(1)).alias("hour_count"),
        )
    )
    places = locations.select(F.col("id").alias("location_id"), "city", "state")
    return with_region(days.join(places, "location_id"), city_region).select(
        "location_id",
        "observed_date",
        "city",
        "state",
        "region",
        calendar.astronomical_season("observed_date").alias("season"),
        "avg_temperature",
        "min_temperature",
        "max_temperature",
        "avg_feels_like",
        "avg_humidity",
        "avg_pressure",
        "avg_wind_speed",
        "main_condition",
        "hour_count",
    )


def _between(before: Column, after: Column, at: Column) -> Column:
    """The value at ``at`` on the line between two (at, value) points, rounded to six places."""
    micros = lambda span: span.cast("decimal(11,0)")
    weighted = before["value"] * micros(after["at"] - at) + after["value"] * micros(at - before["at"])
    return F.round(weighted / micros(after["at"] - before["at"]), 6).cast(schemas.MEASURE)


def gap_filled_series(observations: DataFrame, most_hours: int = 6) -> DataFrame:
    """Every location's hours with short gaps in each measure filled along a straight line.

    A value is filled, at a row without one or at a full hour without a row, if
    the nearest known values before and after it are at most ``most_hours``
    apart. Hours without a row appear only if something was filled.

    A location's time is worked on in stretches, with the rows near an edge in
    both, so a location with very many hours spreads over tasks. Repeated hours
    are dropped within a stretch too, so rows are shuffled and sorted once.
    """
    reach = most_hours * HOUR
    at, stretch = F.unix_micros("observed_at"), lambda micros: F.floor(micros / F.lit(STRETCH))
    near = F.array_distinct(F.array(*[stretch(at + shift) for shift in (-reach, 0, reach)]))
    rows = observations.select(
        "id", "location_id", at.alias("observed_at"), *schemas.MEASURE_COLUMNS, "created_at", F.explode(near).alias("_stretch")
    )
    rows = coverage.latest_per_hour(rows.repartition("location_id", "_stretch"), "_stretch")
    rows = rows.drop("id", "created_at").withColumnRenamed("observed_at", "_at")

    order = Window.partitionBy("location_id", "_stretch").orderBy("_at")
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col("_at").alias("at"), F.col(c).alias("value")))
    sides = {}
    for c in schemas.MEASURE_COLUMNS:
        sides[f"_before_{c}"] = F.last(known(c), ignorenulls=True).over(order.rangeBetween(-reach, 0))
        sides[f"_after_{c}"] = F.first(known(c), ignorenulls=True).over(order.rangeBetween(1, reach))
    following = F.lead("_at").over(order)
    rows = rows.withColumns({**sides, "_next": following})

    # Full hours before the next row; a longer way to it cannot be bridged.
    first = (F.floor(F.col("_at") / F.lit(HOUR)) + 1) * HOUR
    close = (F.col("_next") - F.col("_at") <= reach) & (first < F.col("_next"))
    absent = F.when(close, F.sequence(first, F.col("_next") - 1, F.lit(HOUR).cast("long"))).otherwise(F.array().cast("array<long>"))
    rows = rows.withColumn("_hour", F.explode(F.concat(F.array("_at"), absent))).where(stretch(F.col("_hour")) == F.col("_stretch"))

    stored = F.col("_hour") == F.col("_at")
    values, filled = [], F.lit(0)
    for c in schemas.MEASURE_COLUMNS:
        before, after = F.col(f"_before_{c}"), F.col(f"_after_{c}")
        fits = ~(stored & F.col(c).isNotNull()) & (after["at"] - before["at"] <= reach)
        fits = F.coalesce(fits, F.lit(False))
        values.append(F.when(fits, _between(before, after, F.col("_hour"))).when(stored, F.col(c)).alias(c))
        filled = filled + fits.cast("int")
    found = rows.select(
        "location_id", F.timestamp_micros("_hour").alias("observed_at"), *values, filled.alias("filled_count"), stored.alias("_stored")
    )
    return found.where("_stored OR filled_count > 0").drop("_stored")
