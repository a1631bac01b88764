"""Streaming daily summary and condition counts.

The observation stream is joined to the location table (a static side, re-read
each micro-batch) and aggregated with Spark's state store. There is no
watermark: a row for an old hour still updates its day, so nothing is dropped
for lateness, and the state holds one small row per city-day (or per
city-description), not the observations.

After each micro-batch the whole report (complete output mode) replaces the one
written before. A batch that is replayed after a restart writes the same report
again. Means are finished from exact decimal sums and counts on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import joins


def _join(observations: DataFrame, locations: DataFrame) -> DataFrame:
    return joins.full_table(observations, locations)


def daily_state(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Streaming per city name and UTC day: exact sums, counts and extremes."""
    full = _join(observations, locations)
    return full.groupBy("city", F.date_format("observed_at", "yyyy-MM-dd").alias("observation_date")).agg(
        F.sum("temperature").alias("t_sum"),
        F.count("temperature").alias("t_n"),
        F.min("temperature").alias("t_min"),
        F.max("temperature").alias("t_max"),
        F.sum("humidity").alias("h_sum"),
        F.count("humidity").alias("h_n"),
        F.sum("wind_speed").alias("w_sum"),
        F.count("wind_speed").alias("w_n"),
        F.count(F.lit(1)).alias("rows"),
    )


def condition_state(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Streaming rows per city name and exact weather description."""
    return _join(observations, locations).groupBy("city", "weather_description").agg(F.count(F.lit(1)).alias("count"))


def start(state: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate that keeps its whole result in the table at ``out_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _rounded(sum_col: str, n_col: str):
    return F.round(F.try_divide(F.col(sum_col), F.col(n_col)), 2).cast("double")


def daily_summary_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current daily summary: rounded means, extremes and row counts per city name and day."""
    state = spark.read.parquet(out_dir)
    return state.select(
        "city",
        "observation_date",
        _rounded("t_sum", "t_n").alias("avg_temperature"),
        F.col("t_min").cast("double").alias("min_temperature"),
        F.col("t_max").cast("double").alias("max_temperature"),
        _rounded("h_sum", "h_n").alias("avg_humidity"),
        _rounded("w_sum", "w_n").alias("avg_wind_speed"),
        F.col("rows").cast("bigint").alias("observation_count"),
    ).orderBy(F.asc_nulls_last("city"), F.asc_nulls_last("observation_date"))


def condition_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current rows per city name and weather description, most frequent first within a city."""
    state = spark.read.parquet(out_dir)
    return state.select("city", "weather_description", F.col("count").cast("bigint")).orderBy(
        F.asc_nulls_last("city"), F.desc("count"), F.asc_nulls_last("weather_description")
    )
