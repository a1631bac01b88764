"""Restated days, suspect readings, episodes and reconciliation on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stratus import schemas
from stratus.operators import episodes, monitoring
from stratus.plans import ingest
from stratus.sources import tables

UTC = dt.timezone.utc
LOADED, LATER = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 2, 1, tzinfo=UTC)


def _row(key, place, at, temperature=None, code=None, loaded=LOADED, wind=None):
    number = lambda value: None if value is None else Decimal(str(value))
    at = None if at is None else dt.datetime.fromisoformat(at).replace(tzinfo=UTC)
    return (key, place, at, number(temperature), None, None, None, number(wind), None, code, None, loaded)


def _table(spark, rows):
    return spark.createDataFrame(rows, schemas.OBSERVATION)


@pytest.fixture(scope="module")
def locations(spark):
    return spark.createDataFrame([("a", "Portland", "OR", "USA", Decimal(1), Decimal(2), LOADED)], schemas.LOCATION)


def test_restated_days(spark, locations):
    rows = [
        _row("1", "a", "2024-01-01 00:00", 1),
        _row("1", "a", "2024-01-01 00:00", 1),
        _row("2", "a", "2024-01-01 01:00", 2),
        _row("3", "a", "2024-01-01 01:00", 2.01, loaded=LATER),
        # The same mean again, though an hour was revised.
        _row("4", "a", "2024-01-02 00:00", 5),
        _row("5", "a", "2024-01-02 00:00", 5, loaded=LATER),
        _row("6", "a", "2024-01-03 00:00", 7),
        _row("7", "a", "2024-01-03 00:00", None, loaded=LATER),
        _row("8", "x", "2024-01-04 00:00", -3, loaded=LATER),
        _row("9", "a", None, 9, loaded=LATER),
    ]
    found = monitoring.restated_days(_table(spark, rows), locations, dt.datetime(2026, 1, 10, tzinfo=UTC))
    number = lambda text: None if text is None else Decimal(text)
    assert {tuple(r) for r in found.collect()} == {
        ("a", dt.date(2024, 1, 1), "temperature", "Portland", "OR", number("1.5"), number("1.51"), number("0.01")),
        ("a", dt.date(2024, 1, 3), "temperature", "Portland", "OR", number("7"), None, None),
        ("x", dt.date(2024, 1, 4), "temperature", None, None, None, number("-3"), None),
    }
    assert monitoring.restated_days(_table(spark, rows), locations, dt.datetime(2027, 1, 1, tzinfo=UTC)).isEmpty()


def test_suspect_readings_lie_beyond_the_limits(spark):
    # Quartiles 1.25 and 2.75 of 0, 1, 2, 3, so limits -3.25 and 7.25 before the outer values are added.
    usual = [_row(f"u{n}", "a", f"2024-01-0{n + 1} 00:00", value) for n, value in enumerate([1, 1, 2, 2, 2, 3, 3])]
    # With seven to nine values the quartiles stay 1 to 3 and the limits -2.5 to 6.5 or wider.
    rows = usual + [_row("far", "a", "2025-01-09 00:00", 9), _row("other", "a", "2024-02-01 00:00", 99), _row("alone", "b", "2024-01-01 00:00", 5)]
    found = monitoring.suspect_readings(_table(spark, rows)).collect()
    assert [(r.location_id, r.observed_at, r.measure, r.value, r.group_count) for r in found] == [
        ("a", dt.datetime(2025, 1, 9), "temperature", Decimal(9), 8)
    ]
    # Sorted: 1 1 2 2 2 3 3 9; quartiles at 1.75 and 3.
    assert (found[0].lower_limit, found[0].upper_limit) == (Decimal("-2"), Decimal("6.75"))
    on_limit = usual + [_row("edge", "a", "2025-01-09 00:00", 6.75)]
    assert monitoring.suspect_readings(_table(spark, on_limit)).isEmpty()


def test_episodes_end_with_gaps_and_other_conditions(spark, locations):
    rows = [
        # Over the end of a month, with two codes of one condition.
        _row("1", "a", "2024-01-31 22:00", 1, 61, wind=5),
        _row("2", "a", "2024-01-31 23:00", None, 63),
        _row("3", "a", "2024-02-01 00:00", -4, 65, wind=2),
        _row("4", "a", "2024-02-01 01:00", 0, 99),
        _row("5", "a", "2024-02-01 02:00", 0, 61),
        _row("6", "a", "2024-02-01 04:00", 0, 61),
        # A row between full hours comes between the hours around it.
        _row("7", "a", "2024-02-01 04:30", 0, 61),
        _row("8", "a", "2024-02-01 05:00", 0, 61),
        _row("9", "x", "2024-02-01 05:00", None, 95),
        _row("10", "x", "2024-02-01 06:00", None, None),
    ]
    found = episodes.weather_episodes(_table(spark, rows), locations).collect()
    at = lambda text: dt.datetime.fromisoformat(f"2024-{text}")
    assert {(r.location_id, r.started_at, r.ended_at, r.condition, r.hours) for r in found} == {
        ("a", at("01-31 22:00"), at("02-01 00:00"), "Rain", 3),
        ("a", at("02-01 02:00"), at("02-01 02:00"), "Rain", 1),
        ("a", at("02-01 04:00"), at("02-01 04:00"), "Rain", 1),
        ("a", at("02-01 04:30"), at("02-01 04:30"), "Rain", 1),
        ("a", at("02-01 05:00"), at("02-01 05:00"), "Rain", 1),
        ("x", at("02-01 05:00"), at("02-01 05:00"), "Thunderstorm", 1),
    }
    longest = max(found, key=lambda r: r.hours)
    assert (longest.min_temperature, longest.max_temperature, longest.max_wind_speed, longest.city) == (-4, 1, 5, "Portland")


def test_reconciliation_counts_equal_other_and_missing_hours(spark):
    sent = [_row("s1", "a", "2024-01-01 00:00", 1, 3), _row("s2", "a", "2024-01-01 01:00", None, 3), _row("s3", "a", "2024-01-01 02:00", 1, 3)]
    stored = [
        _row("1", "a", "2024-01-01 00:00", 5, 3),
        _row("2", "a", "2024-01-01 00:00", 1, 0, loaded=LATER),
        _row("3", "a", "2024-01-01 01:00", None, 3),
        _row("4", "a", "2024-01-01 09:00", 1, 3),
    ]
    found = {r.column_name: tuple(r)[3:] for r in monitoring.load_reconciliation(_table(spark, sent), _table(spark, stored)).collect()}
    assert found == {
        "temperature": (3, 1, 2, 0),
        "weather_code": (3, 1, 1, 1),
        **{name: (3, 1, 2, 0) for name in ("feels_like", "humidity", "pressure", "wind_speed")},
    }


def test_merged_facts_hold_every_sent_hour(spark, tiny_dir):
    merged = ingest.fact_table_merge(spark, tiny_dir)
    sent = ingest.sent_hours(tables.api_responses(spark, tiny_dir), tables.locations(spark, tiny_dir))
    found = monitoring.load_reconciliation(sent, merged).collect()
    assert found and all(r.equal_hours == r.sent_hours for r in found)
