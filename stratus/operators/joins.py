"""Joins of observations with their locations and regions.

The location table is a dimension that grows with the number of places, so no
join here forces a broadcast of it: Catalyst broadcasts it when its size
estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a
sort-merge join, which adaptive execution may still turn into a broadcast or
split for a hot location. The city-to-region lookup is treated the same way;
being small, it is always broadcast in practice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FULL_TABLE_COLUMNS = (
    "weather_observation_id",
    "location_id",
    "observed_at",
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "weather_description",
    "weather_code",
    "raw_json",
    "weather_observation_created_at",
    "city",
    "state",
    "country",
    "latitude",
    "longitude",
    "location_created_at",
)

MERGED_COLUMNS = (
    "id_loc",
    "city",
    "state",
    "country",
    "latitude",
    "longitude",
    "created_at_loc",
    "id_wea",
    "location_id",
    "observed_at",
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "weather_description",
    "weather_code",
    "raw_json",
    "created_at_wea",
)


def full_table(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Each observation with its location's attributes (inner join on location id).

    Observations with an unknown location drop out; repeated rows stay. The
    observation's id and load time and the location's load time are renamed so
    that all 18 columns have distinct names.
    """
    o = observations.alias("o")
    loc = locations.alias("l")
    joined = o.join(loc, F.col("o.location_id") == F.col("l.id"), "inner")
    return joined.select(
        F.col("o.id").alias("weather_observation_id"),
        F.col("o.location_id"),
        F.col("o.observed_at"),
        F.col("o.temperature"),
        F.col("o.feels_like"),
        F.col("o.humidity"),
        F.col("o.pressure"),
        F.col("o.wind_speed"),
        F.col("o.weather_description"),
        F.col("o.weather_code"),
        F.col("o.raw_json"),
        F.col("o.created_at").alias("weather_observation_created_at"),
        F.col("l.city"),
        F.col("l.state"),
        F.col("l.country"),
        F.col("l.latitude"),
        F.col("l.longitude"),
        F.col("l.created_at").alias("location_created_at"),
    )


def merge_with_suffixes(locations: DataFrame, observations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Location-first join keeping all 19 columns; clashing names get ``_loc`` and ``_wea``.

    ``carry`` names extra observation columns passed through after the 19.
    """
    loc = locations.alias("l")
    o = observations.alias("o")
    joined = loc.join(o, F.col("l.id") == F.col("o.location_id"), "inner")
    return joined.select(
        F.col("l.id").alias("id_loc"),
        F.col("l.city"),
        F.col("l.state"),
        F.col("l.country"),
        F.col("l.latitude"),
        F.col("l.longitude"),
        F.col("l.created_at").alias("created_at_loc"),
        F.col("o.id").alias("id_wea"),
        F.col("o.location_id"),
        F.col("o.observed_at"),
        F.col("o.temperature"),
        F.col("o.feels_like"),
        F.col("o.humidity"),
        F.col("o.pressure"),
        F.col("o.wind_speed"),
        F.col("o.weather_description"),
        F.col("o.weather_code"),
        F.col("o.raw_json"),
        F.col("o.created_at").alias("created_at_wea"),
        *[F.col(f"o.{c}") for c in carry],
    )


def with_region(df: DataFrame, city_region: DataFrame, city_col: str = "city") -> DataFrame:
    """Attach ``region`` by exact city text; the query fails on a city without one.

    The lookup has one row per city name, far under the broadcast threshold, so
    Catalyst's size estimate broadcasts it and the fact side never shuffles; no
    hint forces that, so an unexpectedly large lookup falls back to a shuffle
    join instead of exhausting executor memory. A row whose city has no region
    raises an error naming that city when the query runs.
    """
    lookup = city_region.select(F.col("city").alias("_region_city"), F.col("region").alias("_region"))
    joined = df.join(lookup, F.col(city_col) == F.col("_region_city"), "left")
    told = F.concat(F.lit("city has no region: "), F.coalesce(F.col(city_col), F.lit("NULL")))
    # The check is a filter: unlike a column, it also runs if the region is not read.
    found = F.when(F.col("_region_city").isNull(), F.raise_error(told).cast("boolean")).otherwise(F.lit(True))
    return joined.where(found).withColumn("region", F.col("_region")).drop("_region_city", "_region")


def region_enrich(full: DataFrame, city_region: DataFrame) -> DataFrame:
    """Region of each joined observation, failing on any city without one."""
    return with_region(full, city_region).select(
        "weather_observation_id", "location_id", "observed_at", "city", "state", "region"
    )
