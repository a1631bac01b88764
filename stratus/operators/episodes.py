"""Unbroken spells of one weather condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import weather_codes as codes
from stratus.operators import coverage


def _joined(spells: DataFrame, *key: str) -> DataFrame:
    """Neighbouring spells of one condition, an hour apart, as one; spells meet within ``key`` only."""
    order = Window.partitionBy(*key).orderBy("started_at")
    follows = F.lag("ended_at").over(order) + F.expr("INTERVAL 1 HOUR") == F.col("started_at")
    same = F.lag("condition").over(order).eqNullSafe(F.col("condition"))
    marked = spells.withColumn("_new", F.when(follows & same, 0).otherwise(1))
    marked = marked.withColumn("_spell", F.sum("_new").over(order))
    return marked.groupBy(*key, "_spell").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min("condition").alias("condition"),
        F.sum("hours").alias("hours"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    ).drop("_spell")


def weather_episodes(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Every longest run of hours with one condition per location, with its extremes.

    The condition comes from the weather code. A missing hour, an hour without a
    condition or a row between full hours ends a run. Hours are first joined
    within a month, and the few spells that are left across months, so a location
    with very many hours spreads over tasks.
    """
    rows = coverage.latest_per_hour(
        observations.select("id", "location_id", "observed_at", "temperature", "wind_speed", "weather_code", "created_at")
    )
    hours = rows.select(
        "location_id",
        F.trunc("observed_at", "month").alias("_month"),
        F.col("observed_at").alias("started_at"),
        F.col("observed_at").alias("ended_at"),
        codes.decode("weather_code", codes.WEATHER_CODE_DESCRIPTIONS | codes.DESCRIPTION_PATCH).alias("condition"),
        F.lit(1).cast("bigint").alias("hours"),
        F.col("temperature").alias("min_temperature"),
        F.col("temperature").alias("max_temperature"),
        F.col("wind_speed").alias("max_wind_speed"),
    )
    spells = _joined(_joined(hours, "location_id", "_month").drop("_month"), "location_id").where("condition IS NOT NULL")
    places = locations.select(F.col("id").alias("location_id"), "city", "state")
    return spells.join(places, "location_id", "left").select(
        "location_id", "started_at", "ended_at", "city", "state", "condition", "hours", "min_temperature", "max_temperature", "max_wind_speed"
    )
