"""Streaming readers over landing folders of Parquet files.

Files are taken oldest first, a bounded number per micro-batch, with the
declared schema, so each batch has a predictable size and no schema inference
runs on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas


def parquet_stream(spark: SparkSession, folder: str, schema_name: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame of the Parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(schemas.TABLES[schema_name])
        .option("maxFilesPerTrigger", int(files_per_batch))
        .parquet(folder)
    )


def observation_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Loaded observations as they land."""
    return parquet_stream(spark, folder, "weather_observation", files_per_batch)


def response_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Saved service answers as they land."""
    return parquet_stream(spark, folder, "api_response", files_per_batch)
