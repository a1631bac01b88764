"""Climate groups and next-day temperatures: laws of the groups, and what a prediction may depend on."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from stratus.operators import models
from stratus.sources import tables

PLACES = "id string, city string, state string"
HOURS = (
    "id string, location_id string, observed_at timestamp, temperature decimal(12,6), humidity decimal(12,6),"
    " wind_speed decimal(12,6), created_at timestamp"
)
LOADED = dt.datetime(2026, 1, 1)


def _hours(spark, rows):
    """One row per (location, time, temperature, humidity, wind speed)."""
    number = lambda value: None if value is None else Decimal(str(value))
    return spark.createDataFrame(
        [(f"{n}", place, at, *map(number, measures), LOADED) for n, (place, at, *measures) in enumerate(rows)], HOURS
    )


def _climates(spark, profiles):
    """Locations with two hours each, whose temperatures lie ``spread`` around their mean."""
    rows = []
    for n, (temperature, spread, humidity, wind) in enumerate(profiles):
        rows.append((f"p{n:03}", dt.datetime(2024, 1, 1, 3), temperature - spread, humidity, None))
        rows.append((f"p{n:03}", dt.datetime(2024, 1, 1, 4), temperature + spread, None, wind))
    places = spark.createDataFrame([(f"p{n:03}", "A", None) for n in range(len(profiles))] + [("unseen", "B", "WA")], PLACES)
    return _hours(spark, rows), places


def test_groups_rest_and_come_near_the_best(spark):
    rng = random.Random(3)
    profiles = [(rng.randrange(-20, 30), rng.randrange(9), rng.randrange(20, 90), rng.randrange(30)) for _ in range(60)]
    hours, places = _climates(spark, profiles + profiles[:20])
    found = models.climate_groups(hours, places, 5).orderBy("location_id").collect()
    assert [tuple(r)[3:7] for r in found] == profiles + profiles[:20]
    assert found == models.climate_groups(hours.repartition(3), places, 5).orderBy("location_id").collect()

    points = np.array(profiles + profiles[:20], float)
    points = (points - points.mean(0)) / points.std(0)
    groups = np.array([r.group_id for r in found]) - 1
    assert set(groups) == set(range(5))
    gaps = lambda centres: np.linalg.norm(points[:, None] - centres, axis=2)
    to_centre = gaps(np.array([points[groups == n].mean(0) for n in range(5)]))
    own = to_centre[np.arange(len(points)), groups]
    assert (own <= to_centre.min(1) + 1e-6).all()

    costs = []
    for _ in range(300):
        centres = points[rng.sample(range(60), 5)]
        for _ in range(50):
            nearest = gaps(centres).argmin(1)
            centres = np.array([points[nearest == n].mean(0) if (nearest == n).any() else centres[n] for n in range(5)])
        costs.append((gaps(centres).min(1) ** 2).sum())
    assert (own**2).sum() <= 1.1 * min(costs)


def test_few_profiles_are_a_group_each(spark):
    profiles = [(1, 0, 50, 9), (2, 0, 50, 9), (1, 0, 50, 9), (3, 0, 50, 9)]
    hours, places = _climates(spark, profiles)
    for k, n_groups in ((8, 3), (3, 3), (2, 2), (1, 1)):
        groups = {r.location_id: r.group_id for r in models.climate_groups(hours, places, k).collect()}
        assert len(groups) == 4 and set(groups.values()) == set(range(1, n_groups + 1)) and groups["p000"] == groups["p002"]
    assert models.climate_groups(hours.where("wind_speed IS NULL"), places).count() == 0


def test_predictions_use_earlier_days_only(spark, small_dir):
    observations = tables.observations(spark, small_dir)
    day = dt.date(2025, 6, 1)
    rows = {(r.location_id, r.observed_date): r for r in models.daily_temperature_forecast(observations).collect()}
    error = lambda c: sum(abs(r[c] - r.actual_temperature) for r in rows.values())
    assert error("predicted_temperature") <= 0.9 * error("naive_temperature")

    other = F.when(F.col("observed_at") >= F.lit(day), -F.col("temperature")).otherwise(F.col("temperature"))
    changed = models.daily_temperature_forecast(observations.withColumn("temperature", other.cast("decimal(12,6)"))).collect()
    assert len(changed) == len(rows)
    first = {place: min(d for p, d in rows if p == place and d >= day) for place, d in rows if d >= day}
    same = lambda r: r.predicted_temperature == rows[r.location_id, r.observed_date].predicted_temperature
    assert all(same(r) for r in changed if r.observed_date <= first.get(r.location_id, day))
    assert not all(map(same, changed))


def test_forecast_without_training_days_repeats_the_last_day(spark):
    days = [("a", "2022-05-01", 3), ("a", "2025-01-01", 5), ("a", "2025-03-01", None), ("a", "2025-04-01", 8), ("b", "2025-01-01", 1)]
    hours = _hours(spark, [(place, dt.datetime.fromisoformat(day), value, None, None) for place, day, value in days])
    found = models.daily_temperature_forecast(hours).collect()
    assert sorted(tuple(r) for r in found) == [
        ("a", dt.date(2025, 1, 1), 5.0, 3.0, 3.0),
        ("a", dt.date(2025, 4, 1), 8.0, 5.0, 5.0),
    ]
    trained = models.daily_temperature_forecast(hours, trained_on=(2022,)).collect()
    assert len(trained) == 2 and all(r.predicted_temperature is not None for r in trained)
