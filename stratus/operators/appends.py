"""Which of several files can be appended to the fact table, one after another.

A file is refused if one of its ids or location-hours is taken: by the table, by
an accepted file before it, or twice within itself. So a file's fate depends on
the fates of the files before it, but only of those that share a key with it.
Files are decided in rounds over these shared keys alone: a file that comes
first at each of its keys is accepted, which refuses all others at these keys,
which may let later files come first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import stored

FILE = ["folder", "file_name"]
HOUR = ["location_id", "observed_at"]


def _keys(rows: DataFrame, *carry: str) -> DataFrame:
    """Two keys per row: its id and its location-hour."""
    hour = F.concat(F.lit("hour "), F.unix_micros("observed_at").cast("string"), F.lit(" "), "location_id")
    keys = F.array_compact(F.array(F.concat(F.lit("id "), "id"), hour))
    return rows.select(*carry, F.explode(keys).alias("key"))


def _taken(rows: DataFrame, observations: DataFrame) -> DataFrame:
    """The keys of ``rows`` that the table has; only matching rows of the table are turned into keys."""
    ids = observations.select("id").join(rows.select("id").distinct(), "id", "left_semi")
    hours = observations.select(*HOUR).join(rows.select(*HOUR).distinct(), HOUR, "left_semi")
    return _keys(ids.unionByName(hours, allowMissingColumns=True)).distinct()


def first_come(claims: DataFrame) -> DataFrame:
    """The files of ``claims`` (folder, file_name, key) that find a key taken by an accepted file before them."""
    file = F.struct(*FILE)
    contested = claims.groupBy("key").agg(F.min(file).alias("first"), F.max(file).alias("last")).where("first < last")
    undecided = stored(claims.join(contested.select("key"), "key"), "contested-keys")
    refused = []
    while not undecided.isEmpty():
        first = undecided.groupBy("key").agg(F.min(file).alias("first"))
        leads = undecided.join(first, "key").groupBy(*FILE).agg(F.bool_and(file == F.col("first")).alias("accepted"))
        accepted = stored(leads.where("accepted"), "accepted-files")
        taken = undecided.join(accepted, FILE, "left_semi").select("key")
        beaten = undecided.join(accepted, FILE, "left_anti").join(taken, "key", "left_semi").select(*FILE).distinct()
        refused.append(stored(beaten, "refused-files"))
        decided = accepted.select(*FILE).unionByName(refused[-1])
        undecided = stored(undecided.join(decided, FILE, "left_anti"), "contested-keys")
    return reduce(DataFrame.unionByName, refused) if refused else undecided.select(*FILE)


def refused_files(rows: DataFrame, observations: DataFrame) -> DataFrame:
    """(folder, file_name, reason) of the files among ``rows`` that cannot be appended to ``observations``.

    ``rows`` are the typed rows of valid files with ``folder`` and ``file_name``.
    Files count in this order; names compare by code point.
    """
    claims = stored(_keys(rows, *FILE).groupBy(*FILE, "key").agg(F.count("*").alias("n")), "staged-keys")
    repeated = claims.where("n > 1").select(*FILE, F.lit("repeated_key").alias("reason"))
    known = claims.join(_taken(rows, observations), "key", "left_semi").select(*FILE, F.lit("stored_key").alias("reason"))
    alone = stored(repeated.unionByName(known).groupBy(*FILE).agg(F.min("reason").alias("reason")), "refused-files")
    later = first_come(claims.drop("n").join(alone, FILE, "left_anti"))
    return alone.unionByName(later.withColumn("reason", F.lit("key_of_earlier_file")))
