"""Read stored tables with their declared schemas.

A table lives at ``{data_dir}/{name}.parquet`` (a file or a folder of files).
The declared schema means no inference job runs, and Catalyst prunes columns
and pushes filters into the Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_location")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_observation")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_forecasts")


def location_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_seed")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_response")


def staged_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_csv_line")


def city_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_region")
