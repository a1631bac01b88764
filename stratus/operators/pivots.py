"""Mean pivots: a label column spread into one column per listed value.

Pivot values are always passed explicitly, so the output schema is fixed and no
extra job runs to discover them. Cells are exact decimal means; callers cast
to double for output. Hourly pivots average hours; the pivots built on the
daily view average its rounded daily means, so each day weighs the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import calendar, stats, units
from stratus.operators.joins import with_region

YEARS = (2023, 2024, 2025)


def mean_pivot(
    df: DataFrame, index: str, label: Column, value: str, values: Sequence[object], names: Sequence[str]
) -> DataFrame:
    """One row per ``index`` value, one decimal-mean column per pivot value, named by ``names``."""
    pivoted = (
        df.withColumn("_label", label)
        .groupBy(index)
        .pivot("_label", list(values))
        .agg(stats.exact_mean(value))
    )
    return pivoted.select(index, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])


def as_double(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Cast every column except ``exclude`` to double."""
    return df.select(*[F.col(c) if c in exclude else F.col(c).cast("double").alias(c) for c in df.columns])


def _hourly_fahrenheit(full: DataFrame) -> DataFrame:
    return full.where(F.col("observed_at").isNotNull() & F.col("temperature").isNotNull()).withColumn(
        "temperature_f", units.fahrenheit("temperature")
    )


def season_pivot(full: DataFrame, index: str = "city") -> DataFrame:
    """Mean Fahrenheit temperature per ``index`` and meteorological season (Fall, Winter, Spring, Summer)."""
    rows = _hourly_fahrenheit(full)
    return mean_pivot(
        rows, index, calendar.meteorological_season("observed_at"), "temperature_f", calendar.SEASONS, calendar.SEASONS
    )


def region_season_pivot(full: DataFrame, city_region: DataFrame) -> DataFrame:
    """Mean Fahrenheit temperature per region and meteorological season."""
    hours = full.where(F.col("observed_at").isNotNull()).select("city", "observed_at", "temperature")
    # Hours without a temperature stay until the cities are checked; means skip them.
    rows = with_region(hours, city_region).withColumn("temperature_f", units.fahrenheit("temperature"))
    season = calendar.meteorological_season("observed_at")
    pivot = mean_pivot(rows, "region", season, "temperature_f", calendar.SEASONS, calendar.SEASONS)
    return pivot.where(F.coalesce(*calendar.SEASONS).isNotNull())


# Seasonal changes in calendar order of the meteorological seasons.
SWINGS = (
    ("fall_to_winter", "Fall", "Winter"),
    ("winter_to_spring", "Winter", "Spring"),
    ("spring_to_summer", "Spring", "Summer"),
    ("summer_to_fall", "Summer", "Fall"),
)


def seasonal_swings(season_means: DataFrame, scale: int = 2) -> DataFrame:
    """Season means and the change from each season to the next, rounded with halves to even.

    Changes are taken from the unrounded decimal means, then every value is
    rounded, so rounding never compounds.
    """
    changes = [(F.col(later) - F.col(earlier)).alias(name) for name, earlier, later in SWINGS]
    wide = season_means.select("city", *calendar.SEASONS, *changes)
    return wide.select(
        "city", *[F.bround(F.col(c), scale).cast("double").alias(c) for c in wide.columns if c != "city"]
    )


def month_pivot(full: DataFrame, months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """Mean Celsius temperature per city name and calendar month, years pooled.

    Only cities with a non-NULL temperature get a row; a listed month without
    data is a NULL cell, so every listed month is a column.
    """
    rows = full.where(F.col("observed_at").isNotNull() & F.col("temperature").isNotNull())
    names = [calendar.MONTHS[m - 1] for m in months]
    return mean_pivot(rows, "city", F.month("observed_at"), "temperature", list(months), names)


def daily_rows(daily: DataFrame) -> DataFrame:
    """Daily-view rows usable for the daily-mean pivots."""
    return daily.where(F.col("observed_date").isNotNull() & F.col("avg_temperature").isNotNull())


def year_month_pivot(daily: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Mean of rounded daily mean temperatures per city name and month, one column ``ym_YYYY_MM`` per month."""
    values = [f"{y:04d}-{m:02d}" for y in years for m in range(1, 13)]
    names = [f"ym_{y:04d}_{m:02d}" for y in years for m in range(1, 13)]
    return mean_pivot(
        daily_rows(daily), "city", F.date_format("observed_date", "yyyy-MM"), "avg_temperature", values, names
    )


def season_year_labels(years: Sequence[int]) -> tuple[list[str], list[str]]:
    """Labels such as 'Winter 2024' in calendar order and their column names such as ``winter_2024``."""
    labels = [f"{s.capitalize()} {y}" for y in years for s in calendar.ASTRONOMICAL_SEASONS]
    names = [f"{s}_{y}" for y in years for s in calendar.ASTRONOMICAL_SEASONS]
    return labels, names


def season_year_pivot(daily: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Mean of rounded daily mean temperatures per city name and astronomical season-year label."""
    labels, names = season_year_labels(years)
    return mean_pivot(
        daily_rows(daily), "city", calendar.season_year_label("observed_date"), "avg_temperature", labels, names
    )


def season_slice(daily: DataFrame, season: str, years: Sequence[int] = YEARS) -> DataFrame:
    """The season-year columns of one astronomical season, chosen case-insensitively."""
    key = (season or "").lower()
    if key not in calendar.ASTRONOMICAL_SEASONS:
        raise ValueError(f"unknown season {season!r}; expected one of {', '.join(calendar.ASTRONOMICAL_SEASONS)}")
    pivot = season_year_pivot(daily, years)
    return pivot.select("city", *[f"{key}_{y}" for y in years])


def year_slice(daily: DataFrame, year: int, years: Sequence[int] = YEARS) -> DataFrame:
    """The four season-year columns of one year of the season-year table.

    The year must equal a label's year exactly. A year the table does not
    cover gives its four columns all NULL, with every city kept.
    """
    year = int(year)
    if year in years:
        return season_year_pivot(daily, (year,))
    _, names = season_year_labels((year,))
    cities = daily_rows(daily).select("city").distinct()
    return cities.select("city", *[F.lit(None).cast("decimal(38,18)").alias(n) for n in names])


def city_year_lookup(daily: DataFrame, city: str, year: int) -> DataFrame:
    """One city's four seasonal mean temperatures for one year, one row per season label.

    The query fails when the city has no row in the season-year table. It is a
    single global aggregate over the city's days, so no join or Spark-driver round
    trip is needed to detect that.
    """
    labels, _ = season_year_labels((int(year),))
    rows = daily_rows(daily).where(F.col("city") == F.lit(city))
    label = calendar.season_year_label("observed_date")
    agg = rows.agg(
        F.count(F.lit(1)).alias("_days"),
        *[stats.exact_mean(F.when(label == lab, F.col("avg_temperature"))).alias(f"_m{i}") for i, lab in enumerate(labels)],
    )
    checked = agg.withColumn(
        "_days",
        F.when(F.col("_days") == 0, F.raise_error(F.lit(f"city has no row: {city}"))).otherwise(F.col("_days")),
    )
    cells = F.array(
        *[F.struct(F.lit(lab).alias("season_year"), F.col(f"_m{i}").cast("double").alias("avg_temperature")) for i, lab in enumerate(labels)]
    )
    return checked.where(F.col("_days") > 0).select(F.inline(cells))
