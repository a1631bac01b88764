"""Analysis jobs over the stored observation and location tables.

Each job reads the tables it needs from ``data_dir`` and returns the result
with the column names and types of its report. Views that other jobs or SQL
users build on (``full_table``, ``avg_daily_stats``) are also registered as
temporary views under those names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import calendar
from stratus.operators import climate, coverage, distributions, enrich, episodes, joins, mart, models, monitoring, pivots, profile, quality, ranking, reports
from stratus.session import use_utc
from stratus.sources import tables


def joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide view of observations with location attributes."""
    use_utc(spark)
    return joins.full_table(tables.observations(spark, data_dir), tables.locations(spark, data_dir))


def daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily view: rounded means per city, state and UTC date."""
    return reports.avg_daily_stats(joined(spark, data_dir))


# --- views -----------------------------------------------------------------


def table_scan(spark: SparkSession, data_dir: str, name: str = "weather_observation") -> DataFrame:
    """One stored table, whole, with its declared schema."""
    use_utc(spark)
    return tables.read_table(spark, data_dir, name)


def full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide view of each observation with its location, registered as ``full_table``."""
    df = joined(spark, data_dir)
    df.createOrReplaceTempView("full_table")
    return df


def merge_with_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-first join keeping all 19 columns with suffixed clashing names."""
    use_utc(spark)
    return joins.merge_with_suffixes(tables.locations(spark, data_dir), tables.observations(spark, data_dir))


def avg_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily view, registered as ``avg_daily_stats``."""
    df = daily_view(spark, data_dir)
    df.createOrReplaceTempView("avg_daily_stats")
    return df


def region_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each joined observation; fails on a city without one."""
    return joins.region_enrich(joined(spark, data_dir), tables.city_regions(spark, data_dir))


# --- reports ---------------------------------------------------------------


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary per city name and UTC day."""
    return reports.daily_summary(joined(spark, data_dir))


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded means and temperature extremes per city name."""
    return reports.city_comparison(joined(spark, data_dir))


def condition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per city name and weather description."""
    return reports.condition_summary(joined(spark, data_dir))


def city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean temperature and feels-like temperature per city name."""
    return reports.city_means(joined(spark, data_dir))


def city_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per city name and calendar month, years pooled."""
    return reports.city_month_means(joined(spark, data_dir))


def region_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Fahrenheit temperature per region, warmest first."""
    return reports.region_means(joined(spark, data_dir), tables.city_regions(spark, data_dir))


def season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Fahrenheit temperature per meteorological season, warmest first."""
    return reports.season_means(joined(spark, data_dir))


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per city name, most first."""
    return reports.city_counts(joined(spark, data_dir))


def description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per weather description, NULL included."""
    return reports.description_counts(joined(spark, data_dir))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather codes that carry no description, and how often."""
    return reports.unmapped_codes(joined(spark, data_dir))


def description_repair_audit(spark: SparkSession, data_dir: str, patch: dict[int, str] | None = None) -> DataFrame:
    """Missing descriptions per code before and after the description patch."""
    return reports.description_repair_audit(joined(spark, data_dir), patch)


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-days per astronomical season in the daily view."""
    return reports.season_counts(daily_view(spark, data_dir))


# --- enrichment ------------------------------------------------------------


def fahrenheit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with Fahrenheit temperature and feels-like columns."""
    use_utc(spark)
    return enrich.fahrenheit_columns(tables.observations(spark, data_dir))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar fields of every observation."""
    use_utc(spark)
    return enrich.calendar_columns(tables.observations(spark, data_dir))


def category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and meteorological season of every observation with display ordinals."""
    use_utc(spark)
    return enrich.category_order(tables.observations(spark, data_dir))


def meteorological_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meteorological season of every observation."""
    use_utc(spark)
    return enrich.meteorological_season(tables.observations(spark, data_dir))


def astronomical_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Astronomical season of every city-day of the daily view."""
    return enrich.astronomical_season(daily_view(spark, data_dir))


def season_year_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-and-calendar-year label of every city-day of the daily view."""
    return enrich.season_year_label(daily_view(spark, data_dir))


def enriched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis frame with calendar fields, Fahrenheit values, region and season."""
    return enrich.enriched_observations(joined(spark, data_dir), tables.city_regions(spark, data_dir))


# --- pivots ----------------------------------------------------------------


def region_season_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Fahrenheit temperature per region and meteorological season."""
    wide = pivots.region_season_pivot(joined(spark, data_dir), tables.city_regions(spark, data_dir))
    return pivots.as_double(wide, exclude=("region",))


def city_season_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Fahrenheit temperature per city name and meteorological season."""
    return pivots.as_double(pivots.season_pivot(joined(spark, data_dir)), exclude=("city",))


def seasonal_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal means per city and the change from each season to the next, rounded half to even."""
    return pivots.seasonal_swings(pivots.season_pivot(joined(spark, data_dir)))


def city_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Celsius temperature per city name and calendar month, years pooled."""
    return pivots.as_double(pivots.month_pivot(joined(spark, data_dir)), exclude=("city",))


def month_reindex(spark: SparkSession, data_dir: str, months: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """The city-by-month table restricted to the given months (January to April), every city kept."""
    wide = pivots.month_pivot(joined(spark, data_dir))
    names = [calendar.MONTHS[m - 1] for m in months]
    return pivots.as_double(wide.select("city", *names), exclude=("city",))


def city_year_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city name, the mean of rounded daily mean temperatures for each month of 2023-2025."""
    daily = reports.avg_daily_stats(joined(spark, data_dir), as_double=False)
    return pivots.as_double(pivots.year_month_pivot(daily), exclude=("city",))


def city_season_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city name, the mean of rounded daily mean temperatures per astronomical season-year."""
    daily = reports.avg_daily_stats(joined(spark, data_dir), as_double=False)
    return pivots.as_double(pivots.season_year_pivot(daily), exclude=("city",))


def season_slice(spark: SparkSession, data_dir: str, season: str = "winter") -> DataFrame:
    """One astronomical season's season-year columns, season chosen case-insensitively."""
    daily = reports.avg_daily_stats(joined(spark, data_dir), as_double=False)
    return pivots.as_double(pivots.season_slice(daily, season), exclude=("city",))


def year_slice(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """One year's four season-year columns."""
    daily = reports.avg_daily_stats(joined(spark, data_dir), as_double=False)
    return pivots.as_double(pivots.year_slice(daily, year), exclude=("city",))


def city_year_lookup(spark: SparkSession, data_dir: str, city: str = "Quillbrook Junction", year: int = 2024) -> DataFrame:
    """One city's four seasonal mean temperatures for one year; fails if the city has no days."""
    daily = reports.avg_daily_stats(joined(spark, data_dir), as_double=False)
    return pivots.city_year_lookup(daily, city, year)


# --- rankings and samples --------------------------------------------------


def hottest_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k city names with the highest mean Fahrenheit temperature."""
    return ranking.extreme_cities(joined(spark, data_dir), k, hottest=True)


def coldest_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k city names with the lowest mean Fahrenheit temperature."""
    return ranking.extreme_cities(joined(spark, data_dir), k, hottest=False)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n rows of the wide view in a stable order."""
    return ranking.preview_rows(joined(spark, data_dir), n)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly n rows of the location-first joined frame drawn at random with a seed.

    Keys are drawn on the observation scan, before the join can shuffle rows.
    """
    use_utc(spark)
    keyed = ranking.with_draw(tables.observations(spark, data_dir), seed)
    merged = joins.merge_with_suffixes(tables.locations(spark, data_dir), keyed, carry=(ranking.DRAW,))
    return ranking.take_drawn(merged, n)


def state_filter(spark: SparkSession, data_dir: str, state: str = "WA") -> DataFrame:
    """The wide view's rows for one state (exact match)."""
    return joined(spark, data_dir).where(F.col("state") == F.lit(state))


# --- profiles --------------------------------------------------------------

DESCRIBED_COLUMNS = ("temperature", "feels_like", "humidity", "pressure", "wind_speed", "weather_code", "latitude", "longitude")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city names, first and last hour, rows and columns of the joined data."""
    return profile.dataset_overview(merge_with_suffixes(spark, data_dir))


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cities and locations with exact span and row count."""
    return profile.approx_dataset_overview(merge_with_suffixes(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the location-first joined frame."""
    return profile.null_counts(merge_with_suffixes(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-NULL count of every column of the joined frame."""
    return profile.schema_profile(merge_with_suffixes(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the wide view are NULL in every row and so are dropped."""
    return profile.empty_column_report(joined(spark, data_dir))


def describe_column(spark: SparkSession, data_dir: str, state: str = "WA", column: str = "temperature") -> DataFrame:
    """Summary statistics of one state's values of one column, exact quartiles."""
    return profile.describe(state_filter(spark, data_dir, state), column)


def approx_describe_column(spark: SparkSession, data_dir: str, state: str = "WA", column: str = "temperature") -> DataFrame:
    """Summary statistics of one state's values with approximate quartiles."""
    return profile.describe(state_filter(spark, data_dir, state), column, exact=False)


def temperature_profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature summary statistics for every state at once."""
    return profile.describe_by(joined(spark, data_dir), "state", "temperature")


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the wide view."""
    return profile.describe_table(joined(spark, data_dir), DESCRIBED_COLUMNS)


# --- chart tables ----------------------------------------------------------


def temperature_histogram(spark: SparkSession, data_dir: str, state: str = "WA", width: float = 8) -> DataFrame:
    """Per-city temperature histogram of one state in shared bins."""
    values = distributions.state_temperatures(joined(spark, data_dir), state)
    return distributions.temperature_histogram(values, width)


def temperature_density(spark: SparkSession, data_dir: str, state: str = "WA") -> DataFrame:
    """Per-city Gaussian kernel density of one state's temperatures on a shared grid."""
    values = distributions.state_temperatures(joined(spark, data_dir), state)
    return distributions.temperature_density(values)


def feels_like_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feels-like temperature per city name and temperature with a 95% interval."""
    return distributions.feels_like_curve(joined(spark, data_dir))


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per city name and hour in time order."""
    return distributions.temperature_series(joined(spark, data_dir))


# --- completeness and contracts --------------------------------------------


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected, present and missing hours and surplus rows per location and year."""
    use_utc(spark)
    return coverage.hourly_coverage(tables.locations(spark, data_dir), tables.observations(spark, data_dir))


def observation_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per location-hour, keeping the latest load."""
    use_utc(spark)
    return coverage.latest_per_hour(tables.observations(spark, data_dir))


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location's hourly measures with gaps of up to six hours filled."""
    use_utc(spark)
    return mart.gap_filled_series(tables.observations(spark, data_dir))


def forecast_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forecast per location and forecast date, keeping the latest load."""
    use_utc(spark)
    return coverage.latest_per_day(tables.forecasts(spark, data_dir))


def _contract_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {
        "weather_location": tables.locations(spark, data_dir),
        "weather_observation": tables.observations(spark, data_dir),
        "daily_forecasts": tables.forecasts(spark, data_dir),
    }


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each required column of the location, observation and forecast tables."""
    return quality.not_null_violations(_contract_tables(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated primary and natural keys of the location, observation and forecast tables."""
    return quality.unique_violations(_contract_tables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and forecasts whose location is not stored."""
    t = _contract_tables(spark, data_dir)
    return quality.orphan_rows(
        {"weather_observation": t["weather_observation"], "daily_forecasts": t["daily_forecasts"]},
        t["weather_location"],
    )


FORECAST_WINDOW = (dt.date(2026, 1, 1), dt.date(2026, 3, 31))


def forecast_coverage(spark: SparkSession, data_dir: str, window: tuple[dt.date, dt.date] = FORECAST_WINDOW) -> DataFrame:
    """Forecast days present, missing and repeated per location over the declared forecast window."""
    use_utc(spark)
    return coverage.forecast_coverage(tables.locations(spark, data_dir), tables.forecasts(spark, data_dir), *window)


def climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost days, summer days, tropical nights and longest runs per location and year."""
    use_utc(spark)
    return climate.climate_indices(tables.observations(spark, data_dir), tables.locations(spark, data_dir))


def forecast_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each forecast day lies from the location's usual low and high for that calendar month."""
    use_utc(spark)
    return climate.forecast_vs_normal(
        tables.forecasts(spark, data_dir), tables.observations(spark, data_dir), tables.locations(spark, data_dir)
    )


def restated_days(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Daily means that changed because hours were loaded at ``as_of`` or later."""
    use_utc(spark)
    return monitoring.restated_days(tables.observations(spark, data_dir), tables.locations(spark, data_dir), as_of)


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings far outside what their location usually has in that calendar month."""
    use_utc(spark)
    return monitoring.suspect_readings(tables.observations(spark, data_dir))


def weather_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken spell of one weather condition per location."""
    use_utc(spark)
    return episodes.weather_episodes(tables.observations(spark, data_dir), tables.locations(spark, data_dir))


def climate_groups(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Stored locations grouped by how their weather behaves, with their climate profiles."""
    use_utc(spark)
    return models.climate_groups(tables.observations(spark, data_dir), tables.locations(spark, data_dir), k)


def daily_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature of each day of 2025 per location, predicted from the days before it."""
    use_utc(spark)
    return models.daily_temperature_forecast(tables.observations(spark, data_dir))
