"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served from the
start again when it ends, up to ``MOST_ROUNDS`` times. Each time a document is
served it gets a virtual finish time: the words its source has served by then,
divided by the source's target. A document counts as served when half of its
words are. Sorting by finish time interleaves the sources at their target
rates; the mix is what comes before the total budget is used up, at a time near 1.

Running totals are taken per source and slice of the shuffled order, and the end
of the mix is found inside one slice of time, so one source may hold any share of
the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import unused
from .storage import stored

MOST_ROUNDS = 3
SLICE_ROWS = 100_000


def n_words(text: Column) -> Column:
    """Words between white space; null for null texts."""
    return F.size(F.array_remove(F.split(text.cast("string"), "[\\x20\\x09-\\x0D]+"), "")).cast("long")


def targets(sources: DataFrame, budget: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words to take from each.

    The budget is shared by weight. No target exceeds ``MOST_ROUNDS`` times the
    source's size; what a source cannot take is shared among the others by
    weight. Shares are found by raising the common rate until the targets add
    up; each step brings two sums to the Spark driver.
    """
    room = MOST_ROUNDS * F.col("source_size")
    rate = 0.0
    while True:
        full = room <= rate * F.col("weight")
        taken, open_weight = sources.agg(
            F.sum(F.when(full, room)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        new = max(0.0, budget - (taken or 0)) / open_weight
        if new <= rate:
            break
        rate = new
    return sources.withColumn("target", F.least(room.cast("double"), rate * F.col("weight")))


def queued(docs: DataFrame, weights: DataFrame, share: float = 1.0, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, rounds, taken, times) for every document.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``source``; ``weights`` has
    one row per source (null is a source too) with a positive ``weight``. The
    budget is ``share`` of all words. ``times`` are the finish times at which the
    mix takes the document, ``rounds`` how many they are, ``taken`` its words times that. Null texts have size
    0; documents without words are never taken. Reruns with one ``seed`` agree.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = stored(
        docs.select("doc_id", "source", F.coalesce(n_words(F.col("text")), F.lit(0).cast("long")).alias("size"), order.alias("order")),
        "sizes",
    )
    slices = rows.count() // SLICE_ROWS + 1
    part = F.floor((F.shiftrightunsigned("order", 33) / float(1 << 31)) * slices)
    rows = rows.withColumn("part", part)

    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "part-sizes")
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    same = sources["source"].eqNullSafe(weights["source"])
    sources = stored(sources.join(weights, same).select(sources["source"], "source_size", "weight"), "source-sizes")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    shares = targets(sources, budget)

    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    same = parts["source"].eqNullSafe(shares["source"])
    parts = parts.join(shares, same).select(
        parts["source"].alias("_source"), F.col("part").alias("_part"), "before", "source_size", "target"
    )
    upto = Window.partitionBy("source", "part").orderBy("order", "doc_id")
    rows = rows.withColumn("served", F.sum("size").over(upto))
    rows = rows.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))

    half = F.col("before") + F.col("served") - F.col("size") / 2
    times = F.array(*[(half + n * F.col("source_size")) / F.col("target") for n in range(MOST_ROUNDS)])
    # What starts after its source's target is used up is never part of the mix.
    begun = F.filter(times, lambda t: t * F.col("target") < F.col("target") + F.col("size") / 2)
    times = F.when((F.col("size") > 0) & (F.col("target") > 0), begun).otherwise(F.array().cast("array<double>"))
    rows = stored(rows.select("doc_id", "size", "source_size", "target", times.alias("times")), "finish-times")

    end = _end_of_mix(rows.select("size", F.explode("times").alias("time")), budget)
    rows = rows.withColumn("times", F.filter("times", lambda t: t <= end))
    rounds = F.size("times")
    return rows.select(
        "doc_id", "size", "source_size", "target", rounds.alias("rounds"), (rounds * F.col("size")).alias("taken"), "times"
    )


def _end_of_mix(served: DataFrame, budget: float) -> float:
    """The finish time of the last document within the budget, of all (size, time) in order of time.

    Equal spans of time hold about equally many words, so only the rows of the
    span in which the budget ends are sorted.
    """
    spans = served.count() // SLICE_ROWS + 1
    served = served.withColumn("span", F.floor(F.least("time", F.lit(2.0)) * spans))
    totals = served.groupBy("span").agg(F.sum("size").alias("total"))
    upto = F.sum("total").over(Window.orderBy("span"))
    last = totals.withColumn("before", upto - F.col("total")).where(F.col("before") <= budget).orderBy(F.desc("span")).first()
    if last is None:
        return 0.0
    total = F.lit(last.before) + F.sum("size").over(Window.partitionBy("span").orderBy("time"))
    rows = served.where(F.col("span") == last.span).select("time", (total - F.col("size") / 2).alias("half"))
    return rows.where(F.col("half") <= budget).agg(F.max("time")).first()[0] or last.span / spans


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.0, seed: int = 0) -> DataFrame:
    """The documents of the mix in training order, with their ``finish`` time.

    Output partitions are ranges of finish time, each sorted; reading the files
    in order gives the mix. A document taken more than once is one row each
    time. If ``docs`` has a column ``finish``, the time is in ``_finish``.
    """
    finish, key = unused(docs, "finish"), unused(docs, "mixed_id")
    plan = queued(docs, weights, share, seed).select(F.col("doc_id").alias(key), F.explode("times").alias(finish))
    rows = docs.join(plan, F.col("doc_id") == F.col(key)).drop(key)
    return rows.repartitionByRange(finish, "doc_id").sortWithinPartitions(finish, "doc_id")


def repeating_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources by name, null last.

    Sources are numbered per range of names, so there may be any number of them.
    """
    ranged = docs.select("source").distinct().repartitionByRange(F.asc_nulls_last("source"))
    ranged = stored(ranged.select("source", F.spark_partition_id().alias("part")), "sources")
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = ranged.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))) - 1 + F.col("before")
    dealt = F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int"))
    return ranged.join(parts, "part").select("source", dealt.cast("double").alias("weight"))
