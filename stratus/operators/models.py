"""Models trained on the stored observations: groups of similar climates and the temperature of the next day.

Hours are reduced to one row per location, or per location and day, before
anything is trained. That small table is stored once, since training reads it
repeatedly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import stats
from stratus.operators import coverage
from stratus.session import stored

PROFILE = ["mean_temperature", "sd_temperature", "mean_humidity", "mean_wind_speed"]
#: Centres that move less than this, in standard deviations, are at rest.
REST = 1e-7
#: Days over which the weight of an earlier temperature falls to a third, one feature each.
FADING_DAYS = (1, 3, 10)
LONGEST_GAP = 30


def climate_profiles(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean and deviation of temperature, mean humidity and mean wind speed of each stored location that has all three."""
    needed = observations.select("id", "location_id", "observed_at", "temperature", "humidity", "wind_speed", "created_at")
    profiles = coverage.latest_per_hour(needed).groupBy("location_id").agg(
        stats.mean_double("temperature").alias("mean_temperature"),
        F.stddev_pop(F.col("temperature").cast("double")).alias("sd_temperature"),
        stats.mean_double("humidity").alias("mean_humidity"),
        stats.mean_double("wind_speed").alias("mean_wind_speed"),
    )
    places = locations.select(F.col("id").alias("location_id"), "city", "state")
    return places.join(profiles.dropna(), "location_id")


def _standardised(profiles: DataFrame) -> DataFrame:
    """``profiles`` with an array ``point``: each measure minus its mean, by its deviation; 0 where all are equal."""
    totals = profiles.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in PROFILE for f in (F.avg, F.stddev_pop)]).first()
    scaled = lambda c, mean, deviation: (F.col(c) - mean) / deviation if deviation else F.lit(0.0)
    return profiles.withColumn("point", F.array(*[scaled(c, totals[f"avg_{c}"], totals[f"stddev_pop_{c}"]) for c in PROFILE]))


def _first_centres(rows: DataFrame, k: int, n_starts: int) -> np.ndarray:
    """``k`` different points for each start: every next one drawn by its squared distance from those before.

    A draw is a race: each row gets an exponential time with its squared distance
    as the rate, taken from the hash of its id, and the earliest row wins.
    """
    random = np.random.default_rng(0)
    centres = np.empty((n_starts, 0, len(PROFILE)))

    def race(batches):
        for batch in batches:
            points, keys = np.stack(batch["point"]), batch["key"].to_numpy().astype(np.uint64)
            for start, factor in enumerate(factors):
                chance = ((keys * factor >> np.uint64(11)) + 0.5) / 2.0**53
                gaps = ((points[:, None] - centres[start]) ** 2).sum(2).min(1, initial=np.inf)
                rates = np.where(np.isinf(gaps), 1.0, gaps)
                times = np.divide(-np.log(chance), rates, out=np.full(len(rates), np.inf), where=rates > 0)
                first = times.argmin()
                yield pd.DataFrame({"start": [start], "time": [times[first]], "point": [points[first]]})

    for _ in range(k):
        factors = random.integers(2**63, size=n_starts, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        times = rows.select("point", F.xxhash64("location_id").alias("key")).mapInPandas(race, "start int, time double, point array<double>")
        winners = times.groupBy("start").agg(F.min_by("point", "time").alias("point")).orderBy("start").collect()
        centres = np.concatenate([centres, np.array([[row.point] for row in winners])], axis=1)
    return centres


def _rested_centres(rows: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centres of the best start, after all starts have moved to the means of their groups until they rest."""
    n_starts, k, n_measures = centres.shape
    sums = [f"sum_{n}" for n in range(n_measures)]

    def assign(batches):
        for batch in batches:
            points = np.stack(batch["point"])
            for start in range(n_starts):
                gaps = ((points[:, None] - centres[start]) ** 2).sum(2)
                nearest = gaps.argmin(1)
                count = lambda weights: np.bincount(nearest, weights, k)
                parts = {name: count(points[:, n]) for n, name in enumerate(sums)}
                yield pd.DataFrame({"start": start, "group": range(k), "size": count(None), "cost": count(gaps.min(1)), **parts})

    schema = f"start int, group int, size long, cost double, {', '.join(f'{name} double' for name in sums)}"
    while True:
        parts = rows.select("point").mapInPandas(assign, schema).groupBy("start", "group")
        totals = parts.agg(*[F.sum(c).alias(c) for c in ("size", "cost", *sums)]).orderBy("start", "group").toPandas()
        sizes = totals["size"].to_numpy().reshape(n_starts, k, 1)
        means = totals[sums].to_numpy().reshape(centres.shape) / np.maximum(sizes, 1)
        # Rounded, as sums over partitions differ in the last digits from run to run.
        moved = np.where(sizes > 0, means.round(10), centres)
        if np.abs(moved - centres).max() < REST:
            costs = totals["cost"].to_numpy().reshape(n_starts, k).sum(1).round(8)
            # A start that leaves a group empty loses to one that fills all.
            return centres[np.lexsort((costs, (sizes == 0).sum((1, 2))))[0]]
        centres = moved


def climate_groups(observations: DataFrame, locations: DataFrame, k: int = 8, n_starts: int = 64) -> DataFrame:
    """Each stored location's climate profile and the group of similar profiles (1 to ``k``) it belongs to.

    Groups come from k-means on standardised profiles: the best of ``n_starts``
    starts, all moved together, so each step is one pass over the profiles. With
    at most ``k`` different profiles each one is a group. Locations without a
    temperature, humidity or wind speed are left out. A rerun gives the same groups.
    """
    profiles = stored(climate_profiles(observations, locations), "climate-profiles")
    columns = ["location_id", "city", "state", *PROFILE, "group_id"]
    distinct = sorted(profiles.select(PROFILE).distinct().limit(k + 1).collect())
    if len(distinct) <= k:
        schema = ", ".join(f"{c} double" for c in PROFILE) + ", group_id int"
        groups = profiles.sparkSession.createDataFrame([(*profile, n) for n, profile in enumerate(distinct, 1)], schema)
        return profiles.join(F.broadcast(groups), PROFILE).select(columns)

    rows = _standardised(profiles)
    centres = _rested_centres(rows, _first_centres(rows, k, n_starts))
    gap = lambda centre: sum((F.col("point")[n] - float(x)) ** 2 for n, x in enumerate(centre))
    nearest = F.array_min(F.array(*[F.struct(gap(centre), F.lit(n)) for n, centre in enumerate(centres, 1)]))
    return rows.withColumn("group_id", nearest["col2"]).select(columns)


def _day_features(days: DataFrame) -> DataFrame:
    """What is known of a location before each of its days: ``_usual``, the mean of all earlier days, and ``features``.

    Features are the departures of the last two days and of recent means from
    the usual value, the former fading with the days since, and the season. A
    location's first day has no ``_last`` and no departures.
    """
    earlier = Window.partitionBy("location_id").orderBy("observed_date")
    mean = lambda n: F.avg("actual_temperature").over(earlier.rowsBetween(-n if n else Window.unboundedPreceding, -1))
    known = {"_usual": mean(0), "_mean_7": mean(7), "_mean_30": mean(30)}
    for name, n in (("_last", 1), ("_second", 2)):
        known[name] = F.lag("actual_temperature", n).over(earlier)
        known[f"{name}_gap"] = F.least(F.datediff("observed_date", F.lag("observed_date", n).over(earlier)), F.lit(LONGEST_GAP))

    departure = lambda c: F.col(c) - F.col("_usual")
    faded = lambda c, days: departure(c) * F.exp(-F.col(f"{c}_gap") / days)
    season = F.dayofyear("observed_date") * (2 * math.pi / 365.25)
    features = [departure("_mean_7"), departure("_mean_30"), F.sin(season), F.cos(season)]
    features += [faded(c, days) for c in ("_last", "_second") for days in FADING_DAYS]
    named = {f"_x{n}": F.coalesce(x, F.lit(0.0)) for n, x in enumerate(features)}
    rows = days.withColumns(known).withColumns(named)
    rows = VectorAssembler(inputCols=list(named), outputCol="features").transform(rows)
    return rows.select("location_id", "observed_date", "actual_temperature", "_last", "_usual", "features")


def daily_temperature_forecast(
    observations: DataFrame, trained_on: tuple[int, ...] = (2023, 2024), scored_on: int = 2025
) -> DataFrame:
    """Mean temperature of each location's days of one year, predicted from the days before, next to the actual one.

    A ridge regression learns from all days of the years ``trained_on`` how far a
    day lies from the mean of its location's earlier days. ``naive_temperature``
    repeats the latest earlier day. Days without any earlier day are left out.
    Without training days the naive value is the prediction.
    """
    hours = coverage.latest_per_hour(observations.select("id", "location_id", "observed_at", "temperature", "created_at"))
    days = hours.where(F.col("temperature").isNotNull()).groupBy("location_id", F.to_date("observed_at").alias("observed_date"))
    rows = stored(_day_features(days.agg(stats.mean_double("temperature").alias("actual_temperature"))), "daily-temperatures")

    year = F.year("observed_date")
    training = rows.where(year.isin(*trained_on))
    overall = training.agg(F.avg("actual_temperature")).first()[0]
    scored = rows.where((year == scored_on) & F.col("_last").isNotNull())
    result = lambda scored, predicted: scored.select(
        "location_id", "observed_date", "actual_temperature", F.col("_last").alias("naive_temperature"), predicted.alias("predicted_temperature")
    )
    if overall is None:
        return result(scored, F.col("_last"))
    usual: Column = F.coalesce("_usual", F.lit(overall))
    learner = LinearRegression(labelCol="_departure", predictionCol="_predicted", regParam=0.1, solver="normal")
    model = learner.fit(training.withColumn("_departure", F.col("actual_temperature") - usual))
    # Rounded, as sums over partitions differ in the last digits from run to run.
    return result(model.transform(scored), F.round(usual + F.col("_predicted"), 6))
