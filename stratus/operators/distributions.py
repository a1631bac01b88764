"""The tables behind the charts: histogram, kernel density, interval curve and series.

Histogram and density first reduce each city to its distinct values with their
number of rows and keep that table; temperatures hold one decimal place, so it
stays small however many rows a city has. Bounds, bins and densities are all
derived from it, so the facts are read once.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import stats
from stratus.session import shared_dir


def state_temperatures(full: DataFrame, state: str) -> DataFrame:
    """City and non-NULL temperature of the rows of one state (exact match; NULL never matches)."""
    return full.where((F.col("state") == F.lit(state)) & F.col("temperature").isNotNull()).select("city", "temperature")


def _weighted(values: DataFrame) -> DataFrame:
    """(city, temperature, weight): each distinct value with its number of rows, checkpointed."""
    shared_dir(values.sparkSession)
    return values.groupBy("city", "temperature").agg(F.count(F.lit(1)).alias("weight")).checkpoint()


def temperature_histogram(values: DataFrame, width: float = 8) -> DataFrame:
    """Per-city counts in shared bins of ``width`` from the overall minimum, zero counts included.

    There are ``max(1, ceil((hi - lo) / width))`` bins; bin i covers
    ``[lo + i*width, lo + (i+1)*width)`` and the last also holds ``hi``.
    Bin numbers are computed in decimal, so values on an edge land exactly.
    """
    values = _weighted(values)
    w = F.lit(Decimal(str(width)))
    bounds = values.agg(F.min("temperature").alias("lo"), F.max("temperature").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    n_bins = F.greatest(F.lit(1), F.ceil((hi - lo) / w).cast("int"))
    binned = values.select("city", "weight", F.least(F.floor((F.col("temperature") - lo) / w).cast("int"), n_bins - 1).alias("bin"))
    counts = binned.groupBy("city", "bin").agg(F.sum("weight").alias("count"))
    grid = values.select("city").distinct().select("city", F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin"))
    return grid.join(counts, ["city", "bin"], "left").select(
        "city",
        F.col("bin").cast("int").alias("bin"),
        (lo + F.col("bin") * w).cast("double").alias("bin_start"),
        (lo + (F.col("bin") + 1) * w).cast("double").alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def temperature_density(values: DataFrame, points: int = 200, width: float = 8) -> DataFrame:
    """Gaussian kernel density per city on a shared grid, also scaled to histogram counts.

    Bandwidth is Scott's rule ``s * n^(-1/5)`` per city; cities with fewer than
    two values or no spread give no rows. ``scaled_count = density * n * width``.
    """
    weighted = _weighted(values).select("city", F.col("temperature").cast("double").alias("v"), "weight")
    bounds = weighted.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    means = weighted.groupBy("city").agg(F.sum("weight").alias("n"), (F.sum(F.col("weight") * F.col("v")) / F.sum("weight")).alias("mean"))
    squares = F.sum(F.col("weight") * F.pow(F.col("v") - F.col("mean"), 2))
    per_city = (
        weighted.join(means.where("n >= 2"), "city")
        .groupBy("city", "n")
        .agg(F.count(F.lit(1)).alias("distinct"), F.sqrt(squares / (F.col("n") - 1)).alias("s"))
        .where("distinct > 1")
        .select("city", "n", (F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).alias("h"))
    )
    step = (hi - lo) / F.lit(points - 1)
    gridded = weighted.join(per_city, "city").select(
        "city", "v", "weight", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    x = lo + F.col("point") * step
    kernel = F.exp(-F.pow((x - F.col("v")) / F.col("h"), 2) / 2)
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    density = gridded.groupBy("city", "point").agg(
        F.sum(F.col("weight") * kernel / norm).alias("density"),
        F.first("n").alias("n"),
    )
    return density.select(
        "city",
        F.col("point").cast("int").alias("point"),
        (lo + F.col("point") * step).cast("double").alias("x"),
        "density",
        (F.col("density") * F.col("n") * F.lit(float(width))).alias("scaled_count"),
    )


def feels_like_curve(full: DataFrame, z: float = 1.96) -> DataFrame:
    """Mean feels-like per city and temperature value with a normal-approximation interval."""
    rows = full.where(F.col("temperature").isNotNull() & F.col("feels_like").isNotNull())
    g = rows.groupBy("city", "temperature").agg(
        F.count(F.lit(1)).alias("n"),
        stats.mean_double("feels_like").alias("mean_feels_like"),
        F.stddev_samp(F.col("feels_like").cast("double")).alias("_sd"),
    )
    half = F.when(F.col("n") > 1, F.lit(z) * F.col("_sd") / F.sqrt(F.col("n")))
    return g.select(
        "city",
        F.col("temperature").cast("double").alias("temperature"),
        "n",
        "mean_feels_like",
        (F.col("mean_feels_like") - half).alias("ci_low"),
        (F.col("mean_feels_like") + half).alias("ci_high"),
    )


def temperature_series(full: DataFrame) -> DataFrame:
    """Mean temperature per city name and hour, in time order."""
    rows = full.where(F.col("observed_at").isNotNull() & F.col("temperature").isNotNull())
    return (
        rows.groupBy("city", "observed_at")
        .agg(stats.mean_double("temperature").alias("avg_temperature"))
        .orderBy("city", "observed_at")
    )
