"""Climate comparisons from daily extremes: indices per year and forecasts against what is usual.

Hours are reduced to one row per location and day before anything else, so a
location with many rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import stats
from stratus.operators import coverage

FROST_BELOW, SUMMER_ABOVE, TROPICAL_ABOVE = 0, 25, 20


def daily_extremes(observations: DataFrame) -> DataFrame:
    """(location_id, day, low, high) for every UTC day with a temperature, after deduplicating hours."""
    hours = coverage.latest_per_hour(observations.select("id", "location_id", "observed_at", "temperature", "created_at"))
    return (
        hours.where(F.col("temperature").isNotNull())
        .groupBy("location_id", F.to_date("observed_at").alias("day"))
        .agg(F.min("temperature").alias("low"), F.max("temperature").alias("high"))
    )


def _longest_run(days: Column) -> Column:
    """Length of the longest run of consecutive dates in an ascending array."""
    state = F.struct(F.lit(None).cast("date").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(s: Column, day: Column) -> Column:
        run = F.when(F.date_add(s["last"], 1) == day, s["run"] + 1).otherwise(1)
        return F.struct(day.alias("last"), run.alias("run"), F.greatest(s["best"], run).alias("best"))

    return F.aggregate(days, state, step, lambda s: s["best"]).cast("bigint")


def climate_indices(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Frost days, summer days, tropical nights and the longest frost and summer runs per location and UTC year.

    A date without temperatures ends a run, and so does the end of the year.
    Only stored locations count.
    """
    frost, summer = F.col("low") < FROST_BELOW, F.col("high") > SUMMER_ABOVE
    listed = lambda fits: F.sort_array(F.collect_list(F.when(fits, F.col("day"))))
    years = daily_extremes(observations).groupBy("location_id", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("day_count"),
        F.count_if(frost).alias("frost_days"),
        F.count_if(summer).alias("summer_days"),
        F.count_if(F.col("low") > TROPICAL_ABOVE).alias("tropical_nights"),
        listed(frost).alias("_frost"),
        listed(summer).alias("_summer"),
    )
    places = locations.select(F.col("id").alias("location_id"), "city", "state")
    return years.join(places, "location_id").select(
        "location_id",
        "year",
        "city",
        "state",
        "day_count",
        "frost_days",
        "summer_days",
        "tropical_nights",
        _longest_run(F.col("_frost")).alias("longest_frost_run"),
        _longest_run(F.col("_summer")).alias("longest_summer_run"),
    )


def forecast_vs_normal(forecasts: DataFrame, observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Each forecast day's low and high next to the location's mean daily low and high of that calendar month.

    Of repeated forecasts the latest load counts. Normals pool all years, each
    day once, and are rounded to two places before departures are taken; without
    history they are NULL. Forecasts of unknown locations stay.
    """
    normal = lambda c: F.round(stats.exact_mean(c), 2).cast("decimal(12,6)")
    months = daily_extremes(observations).groupBy("location_id", F.month("day").alias("_month")).agg(
        F.count(F.lit(1)).alias("_days"), normal("low").alias("normal_min"), normal("high").alias("normal_max")
    )
    places = locations.select(F.col("id").alias("location_id"), "city", "state")
    days = coverage.latest_per_day(forecasts).withColumn("_month", F.month("forecast_date"))
    departure = lambda value, usual: (F.col(value) - F.col(usual)).cast("decimal(12,6)")
    return days.join(places, "location_id", "left").join(months, ["location_id", "_month"], "left").select(
        "location_id",
        "forecast_date",
        "city",
        "state",
        "temp_min",
        "temp_max",
        F.coalesce("_days", F.lit(0)).cast("bigint").alias("normal_days"),
        "normal_min",
        "normal_max",
        departure("temp_min", "normal_min").alias("min_departure"),
        departure("temp_max", "normal_max").alias("max_departure"),
    )
