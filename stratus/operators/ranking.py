"""Top-k reports, previews and random samples.

Each limit sits directly on an ordering, so Spark plans a
``TakeOrderedAndProject``: every task keeps only its best ``k`` rows and one
final step merges them; the data is never fully sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import stats, units


def city_fahrenheit_means(full: DataFrame) -> DataFrame:
    """Unrounded mean Fahrenheit temperature per city name."""
    return full.groupBy("city").agg(stats.mean_double(units.fahrenheit("temperature")).alias("avg_temperature_f"))


def extreme_cities(full: DataFrame, k: int = 5, hottest: bool = True) -> DataFrame:
    """The ``k`` city names with the highest (or lowest) mean Fahrenheit temperature.

    Cities without temperatures sort after all others; ties go to the city
    name. ``rank`` numbers the rows 1 to k.
    """
    measure = F.desc_nulls_last("avg_temperature_f") if hottest else F.asc_nulls_last("avg_temperature_f")
    order = [measure, F.asc_nulls_last("city")]
    top = city_fahrenheit_means(full).orderBy(*order).limit(int(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "city", "avg_temperature_f")


PREVIEW_ORDER = ("observed_at", "location_id", "weather_observation_id", "weather_observation_created_at")


def preview_rows(full: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the wide view by hour (NULL last), location, id and load time."""
    return full.orderBy(*[F.asc_nulls_last(c) for c in PREVIEW_ORDER]).limit(int(n))


DRAW = "_draw"


def with_draw(df: DataFrame, seed: int = 42) -> DataFrame:
    """Give every row a key from its file, its place in the file and the seed.

    ``df`` must be read straight from files. Keys do not depend on how files are
    split or in which order rows arrive, so a seed always draws the same rows.
    """
    return df.withColumn(DRAW, F.xxhash64(F.lit(int(seed)), "_metadata.file_path", "_metadata.row_index"))


def take_drawn(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``min(n, rows)`` rows with the smallest keys from :func:`with_draw`.

    Keys are independent per row, so this is a uniform sample without
    replacement by row position: repeated rows can each be drawn.
    """
    return df.orderBy(DRAW).limit(int(n)).drop(DRAW)


def sample_rows(df: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of a frame read straight from files, drawn uniformly."""
    return take_drawn(with_draw(df, seed), n)
