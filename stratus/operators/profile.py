"""Profiles of a frame: size and span, missing values, schema, and summary statistics.

Per-column profiles are computed in one wide aggregate (one pass, one partial
buffer per task) and only the small result is turned into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import stats
from stratus.session import shared_dir


def _rows(agg: DataFrame, structs: list) -> DataFrame:
    """Turn a one-row aggregate into rows, one struct per output row."""
    return agg.select(F.inline(F.array(*structs)))


def dataset_overview(merged: DataFrame) -> DataFrame:
    """Distinct city names, first and last hour, row and column counts."""
    return merged.agg(
        F.count_distinct("city").alias("distinct_cities"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(merged.columns)).cast("bigint").alias("column_count"),
    )


def approx_dataset_overview(merged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct cities and locations (HyperLogLog++), exact span and row count."""
    return merged.agg(
        F.approx_count_distinct("city", rsd).cast("bigint").alias("approx_distinct_cities"),
        F.approx_count_distinct("location_id", rsd).cast("bigint").alias("approx_distinct_locations"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.count(F.lit(1)).alias("row_count"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column, in frame order, with the 1-based position."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return _rows(
        agg,
        [
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(cols)
        ],
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Name, position, type name and non-NULL count of every column, with the row total."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    return _rows(
        agg,
        [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("non_null_count"),
                F.col("_total").alias("total_rows"),
            )
            for i, f in enumerate(fields)
        ],
    )


def empty_column_report(df: DataFrame) -> DataFrame:
    """Non-NULL rows per column and whether it is kept (it has at least one value)."""
    cols = df.columns
    agg = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(cols)])
    return _rows(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("non_null_rows"),
                (F.col(f"_n{i}") > 0).alias("kept"),
            )
            for i, c in enumerate(cols)
        ],
    )


def drop_empty_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The empty-column report and the frame without its all-NULL columns.

    Deciding which columns to drop needs the report's values, so this runs
    one aggregate and brings back one small row per column.
    """
    report = empty_column_report(df)
    dropped = [r["column_name"] for r in report.where(~F.col("kept")).collect()]
    return report, df.drop(*dropped)


def describe(df: DataFrame, column: str, exact: bool = True) -> DataFrame:
    """count, mean, std, min, quartiles and max of one column's non-NULL values."""
    return df.agg(*stats.describe_aggs(column, exact=exact))


def describe_by(df: DataFrame, group: str, column: str, exact: bool = True) -> DataFrame:
    """The same statistics per value of ``group`` (NULL is a group)."""
    return df.groupBy(group).agg(*stats.describe_aggs(column, exact=exact))


STAT_NAMES = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
#: Slices of a column's value range; a task sorts the distinct values of one slice.
SLICES = 10_000


def describe_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The statistics of several numeric columns, one row per column, from a single pass over ``df``.

    Each column is first reduced to its distinct values with their counts.
    Quartiles are then found by rank: running totals over slices of the value
    range lead to the slice that holds a rank, and only its values are ordered.
    So columns with very many values, such as coordinates, need no large task.
    Values have up to twelve digits before the point and six after it.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cells = df.select(*[F.col(c).cast("decimal(18,6)").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
    counts = cells.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    total = F.sum("n")
    whole = counts.groupBy("column_name").agg(
        total.alias("count"),
        (F.sum(F.col("value") * F.col("n")).cast("double") / total).alias("mean"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"),
    )
    value = F.col("value").cast("double")
    place = F.coalesce(F.try_divide(value - F.col("min"), F.col("max") - F.col("min")), F.lit(0.0))
    rows = counts.join(F.broadcast(whole), "column_name").withColumn("slice", F.floor(place * SLICES))
    squares = rows.groupBy("column_name").agg(F.sum(F.col("n") * F.pow(value - F.col("mean"), 2)).alias("squares"))

    slices = rows.groupBy("column_name", "slice", "count").agg(total.alias("in_slice"))
    upto = F.sum("in_slice").over(Window.partitionBy("column_name").orderBy("slice"))
    slices = slices.withColumn("before", upto - F.col("in_slice"))
    # Each quartile lies between two neighbouring ranks, counted from 0.
    steps = [F.lit(q) * (F.col("count") - 1) for q in stats.QUARTILES]
    ranks = F.array(*[F.least(F.floor(s) + k, F.col("count") - 1) for s in steps for k in (0, 1)])
    ranks = F.transform(ranks, lambda rank, k: F.struct(k.alias("k"), rank.alias("rank")))
    wanted = slices.select("column_name", "slice", "before", F.explode(ranks).alias("want"), "in_slice")
    wanted = wanted.where("want.rank >= before AND want.rank < before + in_slice")

    inside = Window.partitionBy("column_name", "slice").orderBy("value")
    ordered = rows.join(wanted.select("column_name", "slice").distinct(), ["column_name", "slice"], "left_semi")
    ordered = ordered.select("column_name", "slice", value.alias("v"), "n", F.sum("n").over(inside).alias("upto"))
    found = wanted.join(ordered, ["column_name", "slice"]).where(
        "want.rank - before >= upto - n AND want.rank - before < upto"
    )
    found = found.groupBy("column_name").agg(F.map_from_entries(F.collect_list(F.struct("want.k", "v"))).alias("at"))

    quartiles = []
    for i, (step, name) in enumerate(zip(steps, ("p25", "p50", "p75"))):
        low, high = F.col("at")[2 * i], F.col("at")[2 * i + 1]
        quartiles.append((low + (high - low) * (step - F.floor(step))).alias(name))
    std = F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("std")
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    joined = names.join(whole, "column_name", "left").join(squares, "column_name", "left").join(found, "column_name", "left")
    return joined.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", std, "min", *quartiles, "max"
    )
