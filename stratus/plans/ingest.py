"""Ingestion jobs: locations, saved answers, staged CSV files and exports.

Pipeline functions take DataFrames and target paths; the ``(spark, data_dir)``
jobs below read the stored tables from ``data_dir``, write their outputs into
a new run folder under the shared folder (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import appends, coverage, joins, locations as loc_ops, mart, monitoring, quality
from stratus.session import run_dir, run_time, shared_dir, stored, use_utc
from stratus.sinks import csv_export, tables as sink
from stratus import schemas
from stratus.functions import keys
from stratus.functions import weather_codes as codes
from stratus.sources import api, payloads, staged_csv, tables


def _now(at: dt.datetime | None) -> Column:
    return F.lit(at or run_time()).cast("timestamp")


# --- pipelines over DataFrames ---------------------------------------------


def upsert_locations(existing: DataFrame, seed: DataFrame, target: str, at: dt.datetime | None = None) -> DataFrame:
    """Apply the seed to the stored locations, check the result and write it to ``target``.

    Returns the written table read back.
    """
    spark = existing.sparkSession
    new_table = loc_ops.upsert_locations(existing, seed, _now(at))
    quality.check_location_table(new_table)
    sink.write_location_table(new_table, target)
    return sink.read_location_table(spark, target)


@dataclass
class IngestResult:
    """Paths written by an ingestion run and the rows of its fact table."""

    locations_path: str
    facts_path: str
    quarantine_path: str
    fact_rows: int


def ingest_responses(
    seed: DataFrame,
    stored_locations: DataFrame,
    responses: DataFrame,
    out_dir: str,
    at: dt.datetime | None = None,
    allow_empty: bool = False,
    facts_path: str | None = None,
) -> IngestResult:
    """Turn saved answers into the hourly fact table.

    1. Upsert the seed into the location table and write it.
    2. Classify every answer; set aside unusable ones with their reason.
    3. Flatten usable answers into hours; for a location-hour given by several
       answers the one fetched last wins (ties to the larger response id).
    4. Derive ids from location and hour, decode descriptions, stamp the load time.
    5. Check the candidate and only then replace the fact table.

    A rerun on the same input gives the same rows and ids.
    """
    spark = responses.sparkSession
    sink.prepare_writes(spark)
    when = at or run_time()
    locations_path = f"{out_dir}/weather_location"
    quarantine_path = f"{out_dir}/quarantine"
    facts_path = facts_path or f"{out_dir}/weather_observation"
    new_locations = upsert_locations(stored_locations, seed, locations_path, when)
    classified = payloads.stored_classified(responses, new_locations)
    classified.where(F.col("reason").isNotNull()).select(
        "response_id", "request_id", "location_id", "start_date", "end_date", "attempt", "fetched_at", "http_status", "reason"
    ).write.mode("overwrite").parquet(quarantine_path)
    facts = payloads.to_fact_rows(payloads.latest_hours(payloads.usable_hours(classified)), _now(when))
    rows = sink.publish_fact_table(facts, new_locations, facts_path, allow_empty=allow_empty)
    return IngestResult(locations_path, facts_path, quarantine_path, rows)


def merge_responses(
    observations: DataFrame,
    responses: DataFrame,
    stored_locations: DataFrame,
    out_dir: str,
    at: dt.datetime | None = None,
    facts_path: str | None = None,
) -> DataFrame:
    """Merge saved answers into the stored facts and replace the fact table with the result.

    Stored hours are first reduced to one row each. An hour that an answer gives
    keeps its stored id and takes everything else from the answer, NULLs
    included; other stored hours stay as they are. Unusable answers are set aside
    with their reason. Merging the same answers again changes only load times.
    """
    spark = responses.sparkSession
    sink.prepare_writes(spark)
    classified = payloads.stored_classified(responses, stored_locations)
    classified.where(F.col("reason").isNotNull()).select("response_id", "request_id", "location_id", "fetched_at", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    new = payloads.to_fact_rows(payloads.latest_hours(payloads.usable_hours(classified)), _now(at))
    names = schemas.OBSERVATION.fieldNames()
    key = ["location_id", "observed_at"]
    old_side = coverage.latest_per_hour(observations).select(*key, F.struct(*names).alias("_old"))
    both = old_side.join(new.select(*key, F.struct(*names).alias("_new")), key, "full_outer")
    revised = lambda name: F.when(F.col("_new").isNotNull(), F.col(f"_new.{name}")).otherwise(F.col(f"_old.{name}")).alias(name)
    merged = both.select(F.coalesce("_old.id", "_new.id").alias("id"), *[revised(name) for name in names if name != "id"])
    facts_path = facts_path or f"{out_dir}/weather_observation"
    sink.write_fact_table(merged.select(*names), facts_path)
    return sink.read_fact_table(spark, facts_path)


def sent_hours(responses: DataFrame, stored_locations: DataFrame) -> DataFrame:
    """One row per location-hour of the usable answers, the answer fetched last."""
    return payloads.latest_hours(payloads.usable_hours(payloads.classify(responses, stored_locations)))


@dataclass
class ReloadResult:
    """Outcome of rebuilding the fact table from staged files."""

    facts_path: str
    rejected_path: str
    fact_rows: int


class EmptyFolder(RuntimeError):
    """Raised when a folder holds no staged files and an empty reload was not asked for."""


def reload_staged(
    lines: DataFrame,
    stored_locations: DataFrame,
    out_dir: str,
    at: dt.datetime | None = None,
    allow_empty: bool = False,
    facts_path: str | None = None,
) -> ReloadResult:
    """Rebuild the fact table from every staged file in ``lines``; invalid files are set aside whole.

    Files are validated first and listed with their reason. The table is then
    replaced as a whole with the rows of the valid files, typed by name with
    nothing deduplicated. A folder without files is refused unless
    ``allow_empty``. Rerunning after a stop rebuilds the same table.
    """
    sink.prepare_writes(lines.sparkSession)
    facts_path = facts_path or f"{out_dir}/weather_observation"
    rejected_path = f"{out_dir}/rejected_files"
    report = stored(staged_csv.file_report(lines, stored_locations), "staged-files")
    if report.isEmpty() and not allow_empty:
        raise EmptyFolder("no staged files to load")
    report.where(~F.col("valid")).write.mode("overwrite").parquet(rejected_path)
    valid = report.where(F.col("valid")).select("folder", "file_name")
    rows = staged_csv.typed_rows(lines.join(valid, ["folder", "file_name"], "left_semi"), _now(at))
    n_rows = sink.publish_checked(rows, facts_path, quality.check_required, allow_empty=True)
    return ReloadResult(facts_path, rejected_path, n_rows)


class AppendRefused(RuntimeError):
    """Raised when a staged file cannot be appended; the table is left unchanged."""


def append_staged_file(
    lines: DataFrame,
    observations: DataFrame,
    stored_locations: DataFrame,
    target: str,
    at: dt.datetime | None = None,
) -> int:
    """Append one staged file's rows to the fact table at ``target``, all or nothing.

    ``lines`` holds the lines of exactly one file. The append is refused, with
    nothing written, when the file is absent or invalid, when an id or a
    location-hour repeats within it, or when one is already in
    ``observations``. Returns the number of rows appended.
    """
    spark = lines.sparkSession
    sink.prepare_writes(spark)
    shared_dir(spark)
    report = staged_csv.file_report(lines, stored_locations).limit(2).collect()
    if not report:
        raise AppendRefused("staged file not found")
    if len(report) > 1:
        raise AppendRefused("expected the lines of one file, got several")
    if not report[0]["valid"]:
        raise AppendRefused(f"staged file {report[0]['file_name']} is invalid: {report[0]['reason']}")
    new_rows = staged_csv.typed_rows(lines, _now(at)).checkpoint(eager=True)
    inside = quality.unique_violations(
        {"weather_observation": new_rows}, {"weather_observation": quality.UNIQUE_KEYS["weather_observation"]}
    )
    quality.require_none(inside, "key repeated within the file")
    existing_ids = observations.select(F.col("id").alias("_id"))
    # Only the file's own locations can clash on an hour; narrowing to them first
    # lets the scan skip row groups and keeps the hour join small.
    file_locations = new_rows.select(F.col("location_id").alias("_loc")).distinct()
    existing_hours = observations.select(F.col("location_id").alias("_loc"), F.col("observed_at").alias("_at")).join(
        file_locations, "_loc", "left_semi"
    )
    clash_id = new_rows.join(existing_ids, new_rows["id"] == existing_ids["_id"], "left_semi").select(
        F.lit("id").alias("key"), F.col("id").alias("value")
    )
    clash_hour = new_rows.join(
        existing_hours,
        (new_rows["location_id"] == existing_hours["_loc"]) & (new_rows["observed_at"] == existing_hours["_at"]),
        "left_semi",
    ).select(F.lit("location_id,observed_at").alias("key"), F.concat_ws("|", "location_id", F.col("observed_at").cast("string")).alias("value"))
    quality.require_none(clash_id.unionByName(clash_hour), "key already in the fact table")
    sink.write_fact_table(new_rows, target, mode="append")
    return new_rows.count()


def append_staged_files(
    lines: DataFrame, stored_locations: DataFrame, facts_path: str, out_dir: str, at: dt.datetime | None = None
) -> DataFrame:
    """Append staged files to the fact table at ``facts_path``, in order of folder and file name, each all or nothing.

    A file is refused, and changes nothing, if it is invalid or if an id or a
    location-hour repeats within it or is in the table by then, from earlier
    files too. Every file is validated before any is written, and all accepted
    rows are written at once. Appending the same files again is refused.

    Returns (folder, file_name, appended, reason) per file, also written to
    ``out_dir/appended_files``.
    """
    spark = lines.sparkSession
    sink.prepare_writes(spark)
    file = ["folder", "file_name"]
    report = stored(staged_csv.file_report(lines, stored_locations), "staged-files")
    valid = report.where("valid").select(*file)
    rows = stored(staged_csv.typed_rows(lines.join(valid, file, "left_semi"), _now(at), carry=file), "staged-rows")
    refused = appends.refused_files(rows, sink.read_fact_table(spark, facts_path))
    report = report.select(*file, F.col("reason").alias("_invalid")).join(refused, file, "left")
    report = report.select(*file, F.coalesce("_invalid", "reason").alias("reason"))
    report = report.select(*file, F.col("reason").isNull().alias("appended"), "reason")
    report.write.parquet(f"{out_dir}/appended_files")
    report = spark.read.schema(report.schema).parquet(f"{out_dir}/appended_files")
    accepted = rows.join(report.where("appended"), file, "left_semi").select(*schemas.OBSERVATION.fieldNames())
    sink.write_fact_table(accepted, facts_path, mode="append")
    return report


def export_city_years(full: DataFrame, target: str) -> DataFrame:
    """Write CSV slices per city slug and year to ``target`` and return them read back."""
    spark = full.sparkSession
    sink.prepare_writes(spark)
    csv_export.write_slices(csv_export.export_rows(full), target)
    return csv_export.read_slices(spark, target)


def plan_refetch(stored_locations: DataFrame, responses: DataFrame, years: tuple[int, ...] = coverage.YEARS) -> DataFrame:
    """Location-years without a usable saved answer, with how many answers were saved for them."""
    windows = payloads.window_years(payloads.classify(responses))
    pairs = coverage.location_years(stored_locations.select(F.col("id").alias("location_id")), years).select(
        "location_id",
        F.col("year").cast("int").alias("year"),
        F.make_date("year", F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date("year", F.lit(12), F.lit(31)).alias("end_date"),
    )
    joined = pairs.join(windows, ["location_id", "start_date", "end_date"], "left")
    return joined.where(~F.coalesce(F.col("covered"), F.lit(False))).select(
        "location_id", "year", "start_date", "end_date", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")
    )


def refetch_missing(
    stored_locations: DataFrame, responses: DataFrame, transport: api.Transport, target: str, **options
) -> DataFrame:
    """Fetch again only the location-years without a usable saved answer, appending the answers to ``target``.

    The request plan is narrowed to the pairs :func:`plan_refetch` lists, so a
    rerun after a partial failure asks the service only for what is missing.
    Returns every answer saved at ``target``.
    """
    missing = plan_refetch(stored_locations, responses).select("location_id", "start_date")
    plan = api.request_plan(stored_locations).join(missing, ["location_id", "start_date"], "left_semi")
    return api.fetch_and_save(plan, transport, target, **options)


# --- jobs over a folder of tables ------------------------------------------


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved answers that cannot be loaded, with the first reason that applies."""
    use_utc(spark)
    return payloads.rejected(tables.api_responses(spark, data_dir), tables.locations(spark, data_dir))


def hourly_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per hour of every saved answer with status 200 and a parsable body."""
    use_utc(spark)
    return payloads.hourly_flatten(tables.api_responses(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-years of 2023-2025 that lack a usable saved answer."""
    use_utc(spark)
    return plan_refetch(tables.locations(spark, data_dir), tables.api_responses(spark, data_dir))


def location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table after applying the seed, written to a new run folder."""
    use_utc(spark)
    target = f"{run_dir(spark, 'location_upsert')}/weather_location"
    return upsert_locations(tables.locations(spark, data_dir), tables.location_seed(spark, data_dir), target)


def ingest_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table built from the saved answers, written to a new run folder and read back."""
    use_utc(spark)
    out = run_dir(spark, "ingest_weather_history")
    result = ingest_responses(
        tables.location_seed(spark, data_dir),
        tables.locations(spark, data_dir),
        tables.api_responses(spark, data_dir),
        out,
    )
    return sink.read_fact_table(spark, result.facts_path)


def _first(lines: DataFrame, column: str) -> str | None:
    row = lines.agg(F.min(column).alias("v")).first()
    return None if row is None else row["v"]


def reload_from_staged_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The fact table rebuilt from one staged folder (default: the first by name), read back."""
    use_utc(spark)
    lines = tables.staged_csv_lines(spark, data_dir)
    folder = folder if folder is not None else _first(lines, "folder")
    out = run_dir(spark, "reload_from_staged_csv")
    result = reload_staged(lines.where(F.col("folder") == F.lit(folder)), tables.locations(spark, data_dir), out)
    return sink.read_fact_table(spark, result.facts_path)


def csv_file_append(spark: SparkSession, data_dir: str, folder: str | None = None, file_name: str | None = None) -> DataFrame:
    """The fact table with one staged file appended (default: the first file by name).

    The stored table is left untouched: the appended rows are written to a new
    run folder, and the result is the stored rows followed by that folder's
    rows, which is what the table holds once the folder's files join it.
    """
    use_utc(spark)
    lines = tables.staged_csv_lines(spark, data_dir)
    folder = folder if folder is not None else _first(lines, "folder")
    in_folder = lines.where(F.col("folder") == F.lit(folder))
    file_name = file_name if file_name is not None else _first(in_folder, "file_name")
    one_file = in_folder.where(F.col("file_name") == F.lit(file_name))
    observations = tables.observations(spark, data_dir)
    target = f"{run_dir(spark, 'csv_file_append')}/weather_observation"
    append_staged_file(one_file, observations, tables.locations(spark, data_dir), target)
    return observations.unionByName(sink.read_fact_table(spark, target))


def csv_export_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table exported as CSV slices per city slug and year, read back."""
    use_utc(spark)
    full = joins.full_table(tables.observations(spark, data_dir), tables.locations(spark, data_dir))
    return export_city_years(full, f"{run_dir(spark, 'csv_export_by_city_year')}/csv")


def description_backfill(spark: SparkSession, data_dir: str, patch: dict[int, str] | None = None) -> DataFrame:
    """The observation table with missing descriptions filled from the patch, written to a new folder."""
    use_utc(spark)
    target = f"{run_dir(spark, 'description_backfill')}/weather_observation"
    sink.prepare_writes(spark)
    sink.write_fact_table(quality.description_backfill(tables.observations(spark, data_dir), patch), target)
    return sink.read_fact_table(spark, target)


def location_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed list of locations to upsert, in input order."""
    use_utc(spark)
    return tables.location_seed(spark, data_dir).orderBy("seed_order")


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per stored location and year 2023-2025, with the year's first and last day."""
    use_utc(spark)
    return api.request_plan(tables.locations(spark, data_dir))


def observation_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours of every loadable saved answer in the staging-file layout, fields renamed to table columns."""
    use_utc(spark)
    classified = payloads.classify(tables.api_responses(spark, data_dir), tables.locations(spark, data_dir))
    return payloads.staging_rows(payloads.usable_hours(classified))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id each loaded hour gets: UUID text determined by its location and hour."""
    use_utc(spark)
    classified = payloads.classify(tables.api_responses(spark, data_dir), tables.locations(spark, data_dir))
    hours = payloads.usable_hours(classified).select("location_id", "observed_at").distinct()
    return hours.select(keys.observation_id("location_id", "observed_at").alias("id"), "location_id", "observed_at")


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours of every loadable saved answer typed to the fact table; omitted columns are NULL.

    ``created_at`` takes the run time, as the table's default does. Re-fetches
    all count. :func:`payload_validation` lists the answers that cannot be loaded.
    """
    use_utc(spark)
    classified = payloads.classify(tables.api_responses(spark, data_dir), tables.locations(spark, data_dir))
    return quality.conform(payloads.usable_hours(classified), schemas.OBSERVATION, _now(None))


def weather_code_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation's weather code with the description the code map gives (NULL when unmapped)."""
    use_utc(spark)
    obs = tables.observations(spark, data_dir)
    return obs.select("id", "weather_code", codes.decode("weather_code").alias("decoded_description"))


def partition_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export slice name of every stored location."""
    use_utc(spark)
    loc = tables.locations(spark, data_dir)
    return loc.select(F.col("id").alias("location_id"), "city", "state", keys.city_slug("city", "state").alias("slug"))


def staged_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines whose id or location-hour is already stored, so that an append would be refused."""
    use_utc(spark)
    return staged_csv.stored_conflicts(tables.staged_csv_lines(spark, data_dir), tables.observations(spark, data_dir))


def fact_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored facts with all saved answers merged in, written to a new run folder and read back."""
    use_utc(spark)
    return merge_responses(
        tables.observations(spark, data_dir),
        tables.api_responses(spark, data_dir),
        tables.locations(spark, data_dir),
        run_dir(spark, "fact_table_merge"),
    )


def dashboard_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table that dashboards read, written to a new run folder and read back."""
    use_utc(spark)
    days = mart.daily_mart(
        tables.observations(spark, data_dir), tables.locations(spark, data_dir), tables.city_regions(spark, data_dir)
    )
    target = f"{run_dir(spark, 'dashboard_daily_mart')}/daily_weather"
    sink.write_daily_table(days, target)
    return sink.read_daily_table(spark, target)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the hours of the saved answers reached the fact table, per location, year and column."""
    use_utc(spark)
    sent = sent_hours(tables.api_responses(spark, data_dir), tables.locations(spark, data_dir))
    return monitoring.load_reconciliation(sent, tables.observations(spark, data_dir))
