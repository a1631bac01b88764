"""The daily table for dashboards and gap filling on hand-made hours."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import mart, profile
from stratus.sources import tables

LOADED = dt.datetime(2026, 1, 1)
START = dt.datetime(2024, 1, 30, 22)


def _hours(spark, rows):
    """Observations from (location, hours after START, temperature, weather code)."""
    filled = []
    for n, (place, hours, temperature, code) in enumerate(rows):
        row = dict.fromkeys(schemas.OBSERVATION.fieldNames()) | {"id": str(n), "location_id": place, "created_at": LOADED}
        value = None if temperature is None else Decimal(str(temperature))
        filled.append(row | {"observed_at": START + dt.timedelta(hours=hours), "temperature": value, "weather_code": code})
    return spark.createDataFrame([tuple(row.values()) for row in filled], schemas.OBSERVATION)


def _filled(spark, rows):
    found = mart.gap_filled_series(_hours(spark, rows)).collect()
    hours = lambda r: (r.observed_at - START).total_seconds() / 3600
    return sorted((r.location_id, hours(r), r.temperature and float(r.temperature), r.filled_count) for r in found)


def test_gaps_are_filled_along_a_line(spark):
    rows = [("a", 0, 1, 0), ("a", 2, None, 0), ("a", 3, 2, 0), ("b", 1, 9, 0)]
    assert _filled(spark, rows) == [
        ("a", 0, 1, 0), ("a", 1, 1.333333, 1), ("a", 2, 1.666667, 1), ("a", 3, 2, 0), ("b", 1, 9, 0),
    ]


def test_only_gaps_of_six_hours_are_filled(spark):
    assert len(_filled(spark, [("a", 0, 0, 0), ("a", 6, 6, 0)])) == 7
    assert _filled(spark, [("a", 0, 0, 0), ("a", 4, None, 0), ("a", 7, 7, 0)]) == [("a", 0, 0, 0), ("a", 4, None, 0), ("a", 7, 7, 0)]
    assert _filled(spark, [("a", 0, None, 0), ("a", 2, 5, 0), ("a", 3, None, 0)]) == [("a", 0, None, 0), ("a", 2, 5, 0), ("a", 3, None, 0)]


def test_rows_off_the_full_hour_are_filled_and_used(spark):
    assert _filled(spark, [("a", 0.5, 0, 0), ("a", 1.5, None, 0), ("a", 2.5, 2, 0)]) == [
        ("a", 0.5, 0, 0), ("a", 1, 0.5, 1), ("a", 1.5, 1, 1), ("a", 2, 1.5, 1), ("a", 2.5, 2, 0),
    ]


def test_filling_does_not_depend_on_how_time_is_cut(spark, monkeypatch):
    rows = [("a", h, None if h % 5 == 2 else h * h % 17, 0) for h in range(0, 90) if h % 7 not in (3, 4)]
    whole = _filled(spark, rows)
    monkeypatch.setattr(mart, "STRETCH", 13 * mart.HOUR)
    assert _filled(spark, rows) == whole
    assert len(whole) == 90


def test_repeated_hours_count_once_by_their_latest_load_in_every_stretch(spark, monkeypatch):
    monkeypatch.setattr(mart, "STRETCH", 13 * mart.HOUR)
    late, hours = LOADED + dt.timedelta(days=1), range(0, 41, 4)
    revised = _hours(spark, [("a", h, h, 0) for h in hours]).withColumn("created_at", F.lit(late))
    first = _hours(spark, [("a", h, 99, 0) for h in hours] + [("b", 1, None, 0)])
    no_time = first.withColumn("observed_at", F.lit(None).cast("timestamp"))
    found = mart.gap_filled_series(first.union(revised).union(revised).union(no_time)).orderBy("location_id", "observed_at").collect()
    assert [(r.location_id, r.temperature, r.filled_count) for r in found] == [
        *[("a", h, int(h % 4 > 0)) for h in range(41)], ("b", None, 0),
    ]


def test_gap_filling_shuffles_and_sorts_rows_once(spark, tiny_dir):
    plan = mart.gap_filled_series(tables.observations(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1


def test_days_have_their_main_condition_and_place(spark):
    rows = [("a", 0, 1.005, 95), ("a", 1, None, 0), ("a", 2, 5, None), ("a", 3, 6, 63), ("a", 4, 7, 61), ("a", 5, 7, 0), ("x", 0, 1, 0)]
    places = spark.createDataFrame([("a", "A", None)], "id string, city string, state string")
    regions = spark.createDataFrame([("A", "North")], "city string, region string")
    found = mart.daily_mart(_hours(spark, rows), places, regions)
    chosen = found.select("observed_date", "region", "season", "avg_temperature", "max_temperature", "avg_humidity", "main_condition", "hour_count")
    assert sorted(map(tuple, chosen.collect())) == [
        (dt.date(2024, 1, 30), "North", "winter", 1.01, 1.005, None, "Clear", 2),
        (dt.date(2024, 1, 31), "North", "winter", 6.25, 7.0, None, "Rain", 4),
    ]
    with pytest.raises(PySparkException, match="city has no region: A"):
        mart.daily_mart(_hours(spark, rows), places, regions.where("false")).count()


def test_table_statistics_of_repeated_single_and_absent_values(spark):
    rows = [(1, Decimal(5), None), (1, None, None), (2, None, None), (10, None, None)]
    df = spark.createDataFrame(rows, "a int, b decimal(9,6), c int")
    found = [tuple(r) for r in profile.describe_table(df, ["a", "b", "c"]).orderBy("column_name").collect()]
    assert found[0] == ("a", 4, 3.5, pytest.approx(4.358898943540674), 1.0, 1.0, 1.5, 4.0, 10.0)
    assert found[1:] == [("b", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0), ("c", 0, *[None] * 7)]
