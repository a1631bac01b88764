"""Staged CSV files: read them as lines, validate whole files and type their rows.

A staged file holds one location-year with the header
``id,location_id,observed_at,temperature,feels_like,humidity,pressure,wind_speed,weather_code,weather_description``.
Files are handled as tables of ``(folder, file_name, line_number, line)``, so
validation is an ordinary per-file aggregate and a file is accepted or set
aside whole. Codes written as ``3.0`` (as a float-typed export writes them)
read as 3; ``3.5`` makes the file invalid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus import schemas

HEADER = ",".join(schemas.STAGED_CSV_COLUMNS)
FIELD_COUNT = len(schemas.STAGED_CSV_COLUMNS)
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0+)?$"

# Reasons a staged file is set aside, in the order they are tested per line.
REASONS = (
    "bad_header",
    "field_count",
    "missing_id",
    "bad_observed_at",
    "bad_measure",
    "bad_weather_code",
    "unknown_location",
)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every ``*.csv`` file directly in ``folder``, numbered from 1 (the header).

    Files are read by line and may be split over tasks; a line's number follows
    from where its split starts and its place in it. A folder without CSV files
    gives no rows.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "false").text(folder)
    lines = lines.select(
        F.lit(folder).alias("folder"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    )
    number = F.row_number().over(Window.partitionBy("file_name").orderBy("_start", "_place"))
    return lines.select("folder", "file_name", number.cast("bigint").alias("line_number"), "line")


def _field(i: int) -> Column:
    """A field of a split line; NULL if the line is too short, as lines of invalid files may be read before they are left out."""
    return F.get(F.col("_fields"), F.lit(i))


def _blank_or(c: Column, pattern: str, fits: Column) -> Column:
    """Empty, or text of the pattern whose value passes ``fits``, so typing the file cannot overflow."""
    return (c == "") | (c.rlike(pattern) & fits)


def _fits_measure(c: Column) -> Column:
    return c.try_cast("decimal(12,6)").isNotNull()


def _fits_code(c: Column) -> Column:
    whole = c.try_cast("decimal(20,6)")
    return whole.isNotNull() & whole.between(-2147483648, 2147483647)


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after the header) with their fields split on commas, empty fields kept."""
    return lines.where(F.col("line_number") > 1).withColumn("_fields", F.split(F.col("line"), ",", -1))


def line_reason() -> Column:
    """Why a split data line is invalid, ignoring its location; NULL when it is valid."""
    idx = {name: i for i, name in enumerate(schemas.STAGED_CSV_COLUMNS)}
    measures_ok = F.lit(True)
    for m in schemas.MEASURE_COLUMNS:
        measures_ok = measures_ok & _blank_or(_field(idx[m]), DECIMAL_TEXT, _fits_measure(_field(idx[m])))
    ts = F.try_to_timestamp(_field(idx["observed_at"]), F.lit(TIME_FORMAT))
    return (
        F.when(F.size("_fields") != FIELD_COUNT, F.lit("field_count"))
        .when(_field(idx["id"]) == "", F.lit("missing_id"))
        .when(ts.isNull(), F.lit("bad_observed_at"))
        .when(~measures_ok, F.lit("bad_measure"))
        .when(
            ~_blank_or(_field(idx["weather_code"]), WHOLE_TEXT, _fits_code(_field(idx["weather_code"]))),
            F.lit("bad_weather_code"),
        )
    )


def file_report(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per file: ``valid``, the first ``reason`` that applies and the count of data lines.

    The header is checked first; otherwise the reason is that of the first
    invalid data line in line order. A line that is both malformed and of an
    unknown location reports its format problem.

    The lines are read once. They are combined per file and location id before
    they meet the location table, which leaves a handful of rows per file.
    """
    is_data = F.col("line_number") > 1
    location = F.get("_fields", F.lit(schemas.STAGED_CSV_COLUMNS.index("location_id")))
    told = lambda number, rank, reason: F.struct(number.alias("line"), F.lit(rank).alias("rank"), reason.alias("reason"))
    rows = lines.withColumn("_fields", F.split("line", ",", -1)).select(
        "folder",
        "file_name",
        F.when(is_data, location).alias("_loc"),
        F.when(is_data, F.col("line_number")).alias("_number"),
        F.when(is_data, line_reason()).alias("_reason"),
        (~is_data & (F.col("line") == HEADER)).alias("_header"),
    )
    parts = rows.groupBy("folder", "file_name", "_loc").agg(
        F.count("_number").alias("_lines"),
        F.min("_number").alias("_first"),
        F.min(F.when(F.col("_reason").isNotNull(), told(F.col("_number"), 0, F.col("_reason")))).alias("_bad"),
        F.bool_or("_header").alias("_header"),
    )
    known = locations.select(F.col("id").alias("_known")).distinct()
    parts = parts.join(known, F.col("_loc") == F.col("_known"), "left")
    unknown = F.when(F.col("_known").isNull() & F.col("_first").isNotNull(), told(F.col("_first"), 1, F.lit("unknown_location")))
    files = parts.groupBy("folder", "file_name").agg(
        F.bool_or("_header").alias("_header"), F.min(F.least("_bad", unknown)).alias("_bad"), F.sum("_lines").alias("data_lines")
    )
    reason = F.when(~F.col("_header"), F.lit("bad_header")).otherwise(F.col("_bad.reason"))
    return files.select("folder", "file_name", reason.isNull().alias("valid"), reason.alias("reason"), "data_lines")


def typed_rows(lines: DataFrame, loaded_at: Column, carry: Sequence[str] = ()) -> DataFrame:
    """Fact-table rows of data lines, after the columns to ``carry``: typed by name, empty text as NULL, texts kept as written."""
    idx = {name: i for i, name in enumerate(schemas.STAGED_CSV_COLUMNS)}

    def text(name: str) -> Column:
        v = _field(idx[name])
        return F.when(v != "", v)

    code = text("weather_code").cast("decimal(20,6)").cast("int")
    return split_lines(lines).select(
        *carry,
        text("id").alias("id"),
        text("location_id").alias("location_id"),
        F.try_to_timestamp(_field(idx["observed_at"]), F.lit(TIME_FORMAT)).alias("observed_at"),
        *[text(m).cast(schemas.MEASURE).alias(m) for m in schemas.MEASURE_COLUMNS],
        text("weather_description").alias("weather_description"),
        code.alias("weather_code"),
        F.lit(None).cast("string").alias("raw_json"),
        loaded_at.cast("timestamp").alias("created_at"),
    )


def stored_conflicts(lines: DataFrame, observations: DataFrame) -> DataFrame:
    """Data lines whose id or location-hour the fact table already has, each once.

    Fields are found by the names in the file's own header, so files that would
    be set aside for other reasons are looked at too. Absent, empty and
    unreadable fields are NULL and match nothing.
    """
    headers = lines.where(F.col("line_number") == 1).select("folder", "file_name", F.split("line", ",", -1).alias("_names"))
    data = split_lines(lines).join(headers, ["folder", "file_name"])

    def named(name: str) -> Column:
        place = F.nullif(F.array_position("_names", F.lit(name)), F.lit(0))
        return F.nullif(F.get("_fields", (place - 1).cast("int")), F.lit(""))

    at = F.try_to_timestamp(named("observed_at"), F.lit(TIME_FORMAT))
    rows = data.select(
        "folder", "file_name", "line_number", named("id").alias("id"), named("location_id").alias("location_id"), at.alias("observed_at")
    )
    ids = observations.select("id").join(rows.select("id").distinct(), "id", "left_semi").distinct()
    hour = ["location_id", "observed_at"]
    hours = observations.select(*hour).join(rows.select(*hour).distinct(), hour, "left_semi").distinct()
    found = rows.join(ids.withColumn("_id", F.lit(True)), "id", "left").join(hours.withColumn("_hour", F.lit(True)), hour, "left")
    found = found.select(
        *rows.columns, F.coalesce("_id", F.lit(False)).alias("id_stored"), F.coalesce("_hour", F.lit(False)).alias("hour_stored")
    )
    return found.where("id_stored OR hour_stored")
