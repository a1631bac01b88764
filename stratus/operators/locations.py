"""Upsert of the location dimension from a seed list, keyed by exact coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import keys

KEY = ("latitude", "longitude")
ATTRIBUTES = ("city", "state", "country")


def latest_seed(seed: DataFrame) -> DataFrame:
    """One seed row per coordinate pair: the one with the largest ``seed_order``."""
    return (
        seed.groupBy(*KEY)
        .agg(F.max_by(F.struct(*ATTRIBUTES), "seed_order").alias("_w"))
        .select(*KEY, *[F.col(f"_w.{a}").alias(a) for a in ATTRIBUTES])
    )


def upsert_locations(existing: DataFrame, seed: DataFrame, loaded_at: Column) -> DataFrame:
    """The new location table after applying ``seed`` to ``existing``.

    A stored coordinate pair keeps its id and load time and takes the seed's
    city, state and country exactly as given, a NULL state included (the seed
    row's presence decides, not ``coalesce``). A new pair gets an id derived
    from its coordinates and ``loaded_at``. Stored locations absent from the
    seed stay unchanged; nothing is deleted. Applying the same seed again
    changes nothing.
    """
    s = latest_seed(seed).withColumn("_seeded", F.lit(True)).alias("s")
    e = existing.withColumn("_stored", F.lit(True)).alias("e")
    cond = (F.col("e.latitude") == F.col("s.latitude")) & (F.col("e.longitude") == F.col("s.longitude"))
    j = e.join(s, cond, "full")
    seeded = F.col("s._seeded").isNotNull()
    lat = F.coalesce(F.col("e.latitude"), F.col("s.latitude"))
    lon = F.coalesce(F.col("e.longitude"), F.col("s.longitude"))
    return j.select(
        F.coalesce(F.col("e.id"), keys.location_id(lat, lon)).alias("id"),
        *[F.when(seeded, F.col(f"s.{a}")).otherwise(F.col(f"e.{a}")).alias(a) for a in ATTRIBUTES],
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.when(F.col("e._stored").isNotNull(), F.col("e.created_at")).otherwise(loaded_at.cast("timestamp")).alias(
            "created_at"
        ),
    )
