"""Watching a growing fact table: what later loads changed, what looks wrong, and what a load left out.

All three work on one row per location-hour and report by location id, so places
of one name stay apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import stats
from stratus.operators import coverage

HOUR = ["location_id", "observed_at"]


def _per_measure(*fields: tuple[str, str]) -> Column:
    """One row per measure from columns named ``<prefix>_<measure>``; ``fields`` are (prefix, name of the output column)."""
    rows = [
        F.struct(F.lit(measure).alias("measure"), *[F.col(f"{prefix}_{measure}").alias(name) for prefix, name in fields])
        for measure in schemas.MEASURE_COLUMNS
    ]
    return F.inline(F.array(*rows))


def restated_days(observations: DataFrame, locations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily means that differ between the rows loaded before ``as_of`` and all rows.

    Each hour counts with its latest load in either state. Means are exact,
    rounded to two places; a day or measure without values then or now has a NULL
    there. Both states come from one ordering of each hour's loads.
    """
    needed = observations.where(F.col("observed_at").isNotNull()).select("id", *HOUR, *schemas.MEASURE_COLUMNS, "created_at")
    loads = Window.partitionBy(*HOUR).orderBy(F.desc("created_at"), "id")
    early = F.col("created_at") < F.lit(as_of)
    loaded = needed.withColumns({"_after": F.lag(F.lit(False), 1, True).over(loads), "_early": early})
    loaded = loaded.withColumn("_before", F.col("_early") & ~F.lag("_early", 1, False).over(loads)).where("_before OR _after")

    mean = lambda state, c: F.round(stats.exact_mean(F.when(F.col(state), F.col(c))), 2).cast(schemas.MEASURE).alias(f"{state}_{c}")
    days = loaded.groupBy("location_id", F.to_date("observed_at").alias("observed_date")).agg(
        *[mean(state, c) for state in ("_before", "_after") for c in schemas.MEASURE_COLUMNS]
    )
    days = days.select("location_id", "observed_date", _per_measure(("_before", "mean_before"), ("_after", "mean_after")))
    changed = days.where(~F.col("mean_before").eqNullSafe(F.col("mean_after")))
    places = locations.select(F.col("id").alias("location_id"), "city", "state")
    change = (F.col("mean_after") - F.col("mean_before")).cast(schemas.MEASURE)
    return changed.join(places, "location_id", "left").select(
        "location_id", "observed_date", "measure", "city", "state", "mean_before", "mean_after", change.alias("change")
    )


def suspect_readings(observations: DataFrame, reach: int = 3) -> DataFrame:
    """Readings further outside the quartiles of their location and calendar month than ``reach`` times their distance.

    Quartiles interpolate linearly. They are computed on millionths, where
    quarters are exact in a double, so a reading equal to a limit is never listed.
    """
    hours = coverage.latest_per_hour(observations.select("id", *HOUR, *schemas.MEASURE_COLUMNS, "created_at"))
    hours = hours.select(*HOUR, F.month("observed_at").alias("_month"), *schemas.MEASURE_COLUMNS)

    def usual(c: str) -> Column:
        millionths = (F.col(c) * 1_000_000).cast("bigint")
        quarters = F.transform(F.percentile(millionths, F.array(F.lit(0.25), F.lit(0.75))), lambda q: q.cast("decimal(15,2)"))
        return F.struct(quarters.alias("quartiles"), F.count(c).alias("n")).alias(f"_usual_{c}")

    def judged(c: str) -> Column:
        low, high = F.col(f"_usual_{c}.quartiles")[0], F.col(f"_usual_{c}.quartiles")[1]
        limit = lambda q, side: ((q + side * reach * (high - low)) / 1_000_000).cast("decimal(16,8)")
        return F.struct(
            F.lit(c).alias("measure"),
            F.col(c).alias("value"),
            limit(low, -1).alias("lower_limit"),
            limit(high, 1).alias("upper_limit"),
            F.col(f"_usual_{c}.n").alias("group_count"),
        )

    months = hours.groupBy("location_id", "_month").agg(*[usual(c) for c in schemas.MEASURE_COLUMNS])
    readings = hours.join(months, ["location_id", "_month"]).select(*HOUR, F.inline(F.array(*map(judged, schemas.MEASURE_COLUMNS))))
    return readings.where("value < lower_limit OR value > upper_limit")


COMPARED = (*schemas.MEASURE_COLUMNS, "weather_code")


def load_reconciliation(sent: DataFrame, observations: DataFrame) -> DataFrame:
    """Per location, UTC year and column, how many ``sent`` hours are stored with the same value, with another, or not at all.

    ``sent`` has one row per location-hour; of repeated stored hours the latest
    load counts. Stored hours that were not sent are left out.
    """
    stored = coverage.latest_per_hour(observations.select("id", *HOUR, *COMPARED, "created_at"))
    stored = stored.select(*HOUR, F.struct(*COMPARED).alias("_stored"))
    both = sent.select(*HOUR, *COMPARED).join(stored, HOUR, "left")
    same = lambda c: F.col("_stored").isNotNull() & F.col(c).eqNullSafe(F.col("_stored")[c])
    years = both.groupBy("location_id", F.year("observed_at").alias("year")).agg(
        F.count("*").alias("sent_hours"),
        F.count_if(F.col("_stored").isNull()).alias("missing_hours"),
        *[F.count_if(same(c)).alias(f"_equal_{c}") for c in COMPARED],
    )
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_equal_{c}").alias("equal_hours")) for c in COMPARED])
    return years.select("location_id", "year", "sent_hours", "missing_hours", F.inline(columns)).select(
        "location_id",
        "year",
        "column_name",
        "sent_hours",
        "missing_hours",
        "equal_hours",
        (F.col("sent_hours") - F.col("missing_hours") - F.col("equal_hours")).alias("differing_hours"),
    )
