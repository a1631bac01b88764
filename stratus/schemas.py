"""Declared schemas of the stored tables and the saved service answers.

Every read declares its schema, so a file with drifted types fails at the scan
instead of producing quietly different results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

COORD = T.DecimalType(9, 6)
MEASURE = T.DecimalType(12, 6)

LOCATION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", COORD),
        T.StructField("longitude", COORD),
        T.StructField("created_at", T.TimestampType()),
    ]
)

OBSERVATION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("temperature", MEASURE),
        T.StructField("feels_like", MEASURE),
        T.StructField("humidity", MEASURE),
        T.StructField("pressure", MEASURE),
        T.StructField("wind_speed", MEASURE),
        T.StructField("weather_description", T.StringType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

FORECAST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("temp_min", MEASURE),
        T.StructField("temp_max", MEASURE),
        T.StructField("precipitation_probability", MEASURE),
        T.StructField("weather_description", T.StringType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LOCATION_SEED = T.StructType(
    [
        T.StructField("seed_order", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", COORD),
        T.StructField("longitude", COORD),
    ]
)

API_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("latitude", COORD),
        T.StructField("longitude", COORD),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

STAGED_CSV_LINE = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CITY_REGION = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "weather_location": LOCATION,
    "weather_observation": OBSERVATION,
    "daily_forecasts": FORECAST,
    "location_seed": LOCATION_SEED,
    "api_response": API_RESPONSE,
    "staged_csv_line": STAGED_CSV_LINE,
    "city_region": CITY_REGION,
}

# Column order of a staged CSV file: the weather code comes before the
# description, unlike in the fact table, so files are always read by name.
STAGED_CSV_COLUMNS = (
    "id",
    "location_id",
    "observed_at",
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "weather_code",
    "weather_description",
)

# One row per location and UTC day, as dashboards read it.
DAILY_WEATHER = (
    "location_id string, observed_date date, city string, state string, region string, season string, "
    "avg_temperature double, min_temperature double, max_temperature double, avg_feels_like double, avg_humidity double, "
    "avg_pressure double, avg_wind_speed double, main_condition string, hour_count bigint"
)

MEASURE_COLUMNS = ("temperature", "feels_like", "humidity", "pressure", "wind_speed")
