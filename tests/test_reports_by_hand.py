"""Reports over a made-up folder of tables against sums kept by plain Python."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from stratus import schemas
from stratus.plans import analysis

UTC = dt.timezone.utc
LOADED = dt.datetime(2026, 1, 1, tzinfo=UTC)
PLACES = [
    ("L1", "Portland", "OR"),
    ("L2", "Portland", "ME"),
    ("L3", "Yakima", "WA"),
    ("L4", "Ames", None),
    ("L5", "Dry Town", "WA"),
    ("L6", "Quiet Town", "wa"),
]
REGIONS = {"Portland": "Coast", "Yakima": "West", "Ames": "Plains", "Dry Town": "Desert", "Quiet Town": "Coast"}
SEASONS = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring", 6: "Summer", 7: "Summer", 8: "Summer"}


def _made_up() -> list[tuple]:
    rng = random.Random(11)
    days = ["2023-01-31", "2024-02-29", "2024-03-19", "2024-03-20", "2024-06-20", "2024-06-21", "2024-09-21", "2024-09-22", "2024-12-20", "2024-12-21"]
    rows = []
    for n in range(500):
        place = rng.choice(["L1", "L2", "L3", "L4", "L5", "unknown"])
        at = dt.datetime.fromisoformat(rng.choice(days)).replace(hour=rng.randrange(24), tzinfo=UTC)
        value = None if rng.random() < 0.1 or place == "L5" else Decimal(rng.randrange(-300, 400)) / 10
        feels = None if value is None or rng.random() < 0.2 else value - 1
        text = rng.choice(["Rain", "rain", "Rain ", "Clear", None])
        rows.append((f"id{n:03d}", place, None if n % 50 == 0 else at, value, feels, None, None, None, text, 0, None, LOADED))
    return rows + rows[:25]


ROWS = _made_up()


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = tempfile.mkdtemp(prefix="stratus-hand-")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    places = [(key, city, state, "USA", Decimal(n), Decimal(n), LOADED) for n, (key, city, state) in enumerate(PLACES)]
    spark.createDataFrame(ROWS, schemas.OBSERVATION).write.parquet(f"{path}/weather_observation.parquet")
    spark.createDataFrame(places, schemas.LOCATION).write.parquet(f"{path}/weather_location.parquet")
    spark.createDataFrame(list(REGIONS.items()), schemas.TABLES["city_region"]).write.parquet(f"{path}/city_region.parquet")
    return path


def _joined() -> list[tuple]:
    """(city, state, hour, temperature, feels-like temperature, description, id) of the rows with a stored location."""
    places = {key: (city, state) for key, city, state in PLACES}
    return [(*places[r[1]], r[2], r[3], r[4], r[8], r[0]) for r in ROWS if r[1] in places]


def _season(at: dt.datetime) -> str:
    return SEASONS.get(at.month, "Fall")


def _fahrenheit(value: Decimal) -> Fraction:
    return Fraction(value) * 9 / 5 + 32


def _means(groups) -> dict:
    """Mean per key of (key, value) pairs, None where no value is known."""
    values = defaultdict(list)
    for key, value in groups:
        values[key] += [] if value is None else [Fraction(value)]
    return {key: sum(found) / len(found) if found else None for key, found in values.items()}


def _close(found: dict, expected: dict) -> None:
    known = lambda values: {key: None if value is None else pytest.approx(float(value), abs=1e-9) for key, value in values.items()}
    assert found == known(expected)


def test_city_means(spark, folder):
    found = analysis.city_means(spark, folder).collect()
    _close({r.city: r.avg_temperature for r in found}, _means((r[0], r[3]) for r in _joined()))
    _close({r.city: r.avg_feels_like for r in found}, _means((r[0], r[4]) for r in _joined()))


def test_region_and_season_means_warmest_first(spark, folder):
    fahrenheit = lambda r: None if r[3] is None else _fahrenheit(r[3])
    for found, expected in (
        (analysis.region_means(spark, folder), _means((REGIONS[r[0]], fahrenheit(r)) for r in _joined())),
        (analysis.season_means(spark, folder), _means((_season(r[2]), fahrenheit(r)) for r in _joined() if r[2])),
    ):
        rows = [tuple(r) for r in found.collect()]
        _close(dict(rows), expected)
        assert rows == sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))


def test_counts_by_city_and_description(spark, folder):
    for found, place in ((analysis.city_counts(spark, folder), 0), (analysis.description_counts(spark, folder), 5)):
        counts = Counter(r[place] for r in _joined())
        expected = sorted(counts.items(), key=lambda item: (-item[1], item[0] is None, item[0] or ""))
        assert [tuple(r) for r in found.collect()] == expected


def test_season_counts_change_on_the_fixed_days(spark, folder):
    def season(day: dt.date | None) -> str:
        if day is None:
            return "unknown"
        at = (day.month, day.day)
        return "winter" if at < (3, 20) or at >= (12, 21) else "spring" if at < (6, 21) else "summer" if at < (9, 22) else "fall"

    days = {(r[0], r[1], r[2] and r[2].date()) for r in _joined()}
    assert {r.season: r.city_days for r in analysis.season_counts(spark, folder).collect()} == Counter(season(day) for *_, day in days)


def test_region_season_pivot(spark, folder):
    known = [(REGIONS[r[0]], _season(r[2]), _fahrenheit(r[3])) for r in _joined() if r[2] and r[3] is not None]
    expected = _means(((region, season), value) for region, season, value in known)
    found = {r.region: r for r in analysis.region_season_pivot(spark, folder).collect()}
    assert set(found) == {region for region, *_ in known}
    names = ("Fall", "Winter", "Spring", "Summer")
    _close(
        {(region, name): row[name] for region, row in found.items() for name in names},
        {(region, name): expected.get((region, name)) for region in found for name in names},
    )


def test_seasonal_swings_are_rounded_after_subtracting(spark, folder):
    means = _means(((r[0], _season(r[2])), _fahrenheit(r[3])) for r in _joined() if r[2] and r[3] is not None)
    found = analysis.seasonal_swings(spark, folder).collect()
    assert {r.city for r in found} == {city for city, _ in means}
    swings = {"fall_to_winter": ("Fall", "Winter"), "winter_to_spring": ("Winter", "Spring"), "spring_to_summer": ("Spring", "Summer"), "summer_to_fall": ("Summer", "Fall")}
    for row in found:
        for name, (one, other) in swings.items():
            before, after = means.get((row.city, one)), means.get((row.city, other))
            assert row[name] == (None if None in (before, after) else float(round(after - before, 2)))
            assert row[one] == (None if before is None else float(round(before, 2)))


def test_months_of_every_city(spark, folder):
    known = [(r[0], r[2].month, r[3]) for r in _joined() if r[2] and r[3] is not None]
    expected = _means(((city, month), value) for city, month, value in known)
    found = analysis.month_reindex(spark, folder)
    assert found.columns == ["city", "January", "February", "March", "April"]
    rows = {r.city: tuple(r)[1:] for r in found.collect()}
    assert set(rows) == {r[0] for r in _joined() if r[3] is not None}
    _close(
        {(city, month): value for city, values in rows.items() for month, value in enumerate(values, 1)},
        {(city, month): expected.get((city, month)) for city in rows for month in range(1, 5)},
    )


def test_rows_of_one_state_and_first_rows(spark, folder):
    state = analysis.state_filter(spark, folder)
    assert sorted(r.weather_observation_id for r in state.collect()) == sorted(r[6] for r in _joined() if r[1] == "WA")
    assert len(state.columns) == 18 and analysis.state_filter(spark, folder, "nowhere").isEmpty()
    places = {key for key, *_ in PLACES}
    order = sorted((r for r in ROWS if r[1] in places), key=lambda r: (r[2] is None, r[2] or LOADED, r[1], r[0]))
    assert [r.weather_observation_id for r in analysis.preview_rows(spark, folder, 7).collect()] == [r[0] for r in order[:7]]
