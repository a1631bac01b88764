"""Table contracts as checks: required values, unique keys and known locations.

Plain Parquet enforces no constraint, so each rule is a query that returns its
violations, and writers refuse to publish a table while a check returns rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import weather_codes as codes

# Columns that may never be NULL, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "weather_location": ("id", "city", "country", "latitude", "longitude"),
    "weather_observation": ("id", "location_id", "observed_at"),
    "daily_forecasts": ("id", "location_id", "forecast_date"),
}

# Primary and natural keys, per table.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "weather_location": (("id",), ("latitude", "longitude")),
    "weather_observation": (("id",), ("location_id", "observed_at")),
    "daily_forecasts": (("id",), ("location_id", "forecast_date")),
}


class ContractViolation(RuntimeError):
    """Raised when a table would be written while a check reports violations."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_violations(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """NULL count of every required column, one row per table and column, zeros included."""
    frames = []
    for table, cols in required.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        rows = F.array(
            *[
                F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                for i, c in enumerate(cols)
            ]
        )
        frames.append(agg.select(F.inline(rows)))
    return _union(frames)


def key_text(df: DataFrame, cols: Sequence[str]) -> Column:
    """A key's values as text joined by '|': timestamps 'yyyy-MM-dd HH:mm:ss', dates 'yyyy-MM-dd'."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in cols:
        t = types[c]
        if isinstance(t, T.TimestampType):
            parts.append(F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss"))
        elif isinstance(t, T.DateType):
            parts.append(F.date_format(F.col(c), "yyyy-MM-dd"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def repeated_keys(df: DataFrame, table: str, key_list: Sequence[Sequence[str]]) -> DataFrame:
    """Values of each key in ``key_list`` held by two or more rows; keys with a NULL part are ignored.

    All keys of a table are counted in one grouping-sets aggregate, so the
    table is scanned and shuffled once however many keys it has;
    ``grouping_id()`` tells the keys apart.
    """
    cols: list[str] = []
    for key in key_list:
        cols.extend(c for c in key if c not in cols)
    counted = df.groupingSets([list(k) for k in key_list], *cols).agg(
        F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_set")
    )
    key_name = key_value = wanted = None
    for key in key_list:
        set_id = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in key)
        here = F.col("_set") == set_id
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key], here)
        wanted = complete if wanted is None else wanted | complete
        key_name = (F.when if key_name is None else key_name.when)(here, F.lit(",".join(key)))
        key_value = (F.when if key_value is None else key_value.when)(here, key_text(df, key))
    return counted.where(wanted & (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"),
        key_name.alias("key_name"),
        key_value.alias("key_value"),
        "row_count",
    )


def unique_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[Sequence[str]]] = UNIQUE_KEYS
) -> DataFrame:
    """Every repeated primary or natural key value of every table."""
    return _union([repeated_keys(tables[t], t, key_list) for t, key_list in keys.items()])


def orphan_rows(facts: Mapping[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Rows of each fact table whose ``location_id`` is not a stored location id."""
    known = locations.select(F.col("id").alias("_known_id"))
    frames = [
        df.join(known, df["location_id"] == known["_known_id"], "left_anti").select(
            F.lit(name).alias("table_name"), "id", "location_id"
        )
        for name, df in facts.items()
    ]
    return _union(frames)


def require_none(violations: DataFrame, what: str, count_col: str | None = None) -> None:
    """Raise :class:`ContractViolation` when ``violations`` has a row (with a positive ``count_col``)."""
    rows = violations.where(F.col(count_col) > 0) if count_col else violations
    found = rows.limit(5).collect()
    if found:
        shown = "; ".join(", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in found)
        raise ContractViolation(f"{what}: {shown}")


def _labelled(df: DataFrame, check: str, detail) -> DataFrame:
    return df.select(F.lit(check).alias("check"), detail.cast("string").alias("detail"))


def table_violations(
    table: str, df: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Every contract violation of one table as ``(check, detail)`` rows, in one frame.

    Combining the checks lets a writer test them all with a single job.
    """
    nulls = not_null_violations({table: df}, {table: REQUIRED_COLUMNS[table]}).where(F.col("null_rows") > 0)
    parts = [
        _labelled(nulls, "required value missing", F.concat_ws(" ", "column_name", F.lit("NULL in"), "null_rows", F.lit("rows")))
    ]
    repeats = unique_violations({table: df}, {table: UNIQUE_KEYS[table]})
    parts.append(_labelled(repeats, "key repeated", F.concat_ws(" ", "key_name", "key_value")))
    if locations is not None:
        orphans = orphan_rows({table: df}, locations)
        parts.append(_labelled(orphans, "unknown location", F.concat_ws(" ", "id", "location_id")))
    return _union(parts)


def _require_clean(violations: DataFrame) -> None:
    found = violations.limit(5).collect()
    if found:
        raise ContractViolation("; ".join(f"{r['check']}: {r['detail']}" for r in found))


def check_fact_table(facts: DataFrame, locations: DataFrame) -> None:
    """Refuse a fact table with a NULL key, a repeated key or an unknown location."""
    _require_clean(table_violations("weather_observation", facts, locations))


def check_required(facts: DataFrame) -> None:
    """Refuse a fact table with a NULL in a required column."""
    table = "weather_observation"
    require_none(not_null_violations({table: facts}, {table: REQUIRED_COLUMNS[table]}), "required value missing", "null_rows")


def check_location_table(locations: DataFrame) -> None:
    """Refuse a location table with a NULL required value or a repeated id or coordinate pair."""
    _require_clean(table_violations("weather_location", locations))


def conform(df: DataFrame, schema: T.StructType, loaded_at: Column) -> DataFrame:
    """Type rows to a stored table's schema, matching columns by name.

    Columns the rows lack are NULL, extra columns are dropped, and a missing
    or NULL ``created_at`` takes ``loaded_at``, as the table's default does.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType) if field.name in present else F.lit(None).cast(field.dataType)
        if field.name == "created_at":
            value = F.coalesce(value, loaded_at.cast(field.dataType))
        cols.append(value.alias(field.name))
    return df.select(*cols)


def description_backfill(observations: DataFrame, patch: dict[int, str] | None = None) -> DataFrame:
    """Fill NULL descriptions from the code patch; every other value is unchanged."""
    return observations.withColumn(
        "weather_description", codes.backfill("weather_description", "weather_code", patch)
    )
