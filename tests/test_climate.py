"""Climate indices and forecast departures on hand-made days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stratus.operators import climate

PLACES = "id string, city string, state string"
HOURS = "id string, location_id string, observed_at timestamp, temperature decimal(12,6), created_at timestamp"
LOADED = dt.datetime(2026, 1, 1)


def _hours(spark, days):
    """Two hours per (location, day, low, high)."""
    rows = []
    for place, day, low, high in days:
        for hour, value in ((3, low), (15, high)):
            at = dt.datetime.fromisoformat(f"{day}T{hour:02}:00")
            rows.append((f"{place}{at}", place, at, None if value is None else Decimal(str(value)), LOADED))
    return spark.createDataFrame(rows, HOURS)


def test_runs_end_at_gaps_and_at_the_end_of_the_year(spark):
    days = [("a", f"2023-12-{d}", -1, 2) for d in (28, 30, 31)] + [("a", "2024-01-01", -5, -1), ("a", "2024-01-02", None, None)]
    days += [("a", "2024-01-03", -1, 0), ("a", "2024-07-01", 21, 26), ("a", "2024-07-02", 20, 30), ("a", "2024-07-03", 0, 25)]
    days += [("gone", "2024-01-01", 1, 2)]
    found = climate.climate_indices(_hours(spark, days), spark.createDataFrame([("a", "A", "WA"), ("b", "B", None)], PLACES))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 2023, "A", "WA", 3, 3, 0, 0, 2, 0),
        ("a", 2024, "A", "WA", 5, 2, 2, 1, 1, 2),
    ]


def test_departures_from_rounded_monthly_normals(spark):
    hours = _hours(spark, [("a", "2023-01-01", 1, 5), ("a", "2024-01-09", 2, 6), ("a", "2024-01-10", 2, 8), ("a", "2024-02-01", 50, 60)])
    day = dt.date(2026, 1, 5)
    forecasts = spark.createDataFrame(
        [
            ("1", "a", day, Decimal(9), Decimal(9), dt.datetime(2025, 1, 1)),
            ("2", "a", day, Decimal(1), None, LOADED),
            ("3", "x", day, Decimal(1), Decimal(2), LOADED),
        ],
        "id string, location_id string, forecast_date date, temp_min decimal(12,6), temp_max decimal(12,6), created_at timestamp",
    )
    found = climate.forecast_vs_normal(forecasts, hours, spark.createDataFrame([("a", "A", "WA")], PLACES))
    rows = {r.location_id: tuple(r)[2:] for r in found.collect()}
    number = lambda text: Decimal(text)
    assert rows == {
        "a": ("A", "WA", 1, None, 3, number("1.67"), number("6.33"), number("-0.67"), None),
        "x": (None, None, 1, 2, 0, None, None, None, None),
    }
