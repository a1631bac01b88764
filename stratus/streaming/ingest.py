"""Streaming ingestion of saved service answers into the hourly fact table.

Each micro-batch of answers is classified against the location table; unusable
answers go to ``quarantine/batch_id=<n>`` with their reason, and the usable
ones are flattened into hours, reduced to one row per location-hour and
written to ``hours/batch_id=<n>``. Both writes overwrite their batch folder, so
a batch replayed after a restart neither loses nor repeats hours.

The fact table is the winner of every location-hour across all batches: the
answer fetched last, ties to the larger response id, wherever it arrived in
the stream. Keeping the per-batch winners rather than Spark state means the
state never has to hold the fact table, and ``max_by`` picks the winner with
map-side combining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.sources import payloads
from stratus.session import run_time

HOUR = ["location_id", "observed_at"]


def start(
    responses: DataFrame,
    locations: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    clock=run_time,
) -> StreamingQuery:
    """Run the ingestion stream, writing per-batch hour winners and quarantined answers under ``out_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written_at: dt.datetime = clock()
        classified = payloads.classify(batch, locations).drop("body", "_body").persist()
        classified.where(F.col("reason").isNotNull()).select(
            "response_id", "request_id", "location_id", "fetched_at", "http_status", "reason"
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        hours = payloads.latest_hours(payloads.usable_hours(classified))
        hours.withColumn("created_at", F.lit(written_at).cast("timestamp")).write.mode("overwrite").parquet(
            f"{out_dir}/hours/batch_id={batch_id}"
        )
        classified.unpersist()

    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def fact_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current fact table: for every location-hour the row of the answer fetched last."""
    hours = spark.read.parquet(f"{out_dir}/hours")
    values = F.struct(*[c for c in hours.columns if c not in (*HOUR, "batch_id")])
    latest = hours.groupBy(*HOUR).agg(F.max_by(values, F.struct("fetched_at", "response_id")).alias("_latest"))
    latest = latest.select(*HOUR, "_latest.*").withColumnRenamed("created_at", "_written_at")
    return payloads.to_fact_rows(latest, F.col("_written_at"))


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every answer set aside so far, with its reason."""
    return spark.read.parquet(f"{out_dir}/quarantine")
