"""Operators on a skewed fact table, checked against plain-Python versions.

The observations are made up for the test: one location holds a third of all
rows, many hours are loaded several times (identical copies and revisions with
a later load time), and some rows have NULL hours or measures.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stratus import schemas
from stratus.operators import coverage, joins, reports

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    locations = [(f"L{i}", f"City{i % 5}", "WA" if i % 2 else "OR", "USA", Decimal(i), Decimal(i), BASE) for i in range(12)]
    rows = []
    n = 0
    for i in range(9000):
        loc = "L0" if i % 3 == 0 else f"L{rng.randrange(1, 13)}"
        hour = None if i % 997 == 0 else BASE + dt.timedelta(hours=rng.randrange(0, 24 * 40))
        temp = None if i % 13 == 0 else Decimal(rng.randrange(-300, 400)) / 10
        row = [f"id{n}", loc, hour, temp, None, Decimal(rng.randrange(0, 100)), None, Decimal(rng.randrange(0, 300)) / 10,
               None, 0, None, BASE + dt.timedelta(days=1)]
        rows.append(tuple(row))
        n += 1
        if i % 4 == 0:
            rows.append(tuple(row))
        if i % 5 == 0 and hour is not None:
            revised = list(row)
            revised[0] = f"id{n}"
            revised[3] = None if temp is None else temp + 1
            revised[11] = BASE + dt.timedelta(days=2)
            rows.append(tuple(revised))
            n += 1
    loc_df = spark.createDataFrame(locations, schemas.LOCATION)
    obs_df = spark.createDataFrame(rows, schemas.OBSERVATION).repartition(6)
    return locations, rows, loc_df, obs_df


def test_hot_location_holds_a_third(skewed):
    _, rows, _, _ = skewed
    share = sum(1 for r in rows if r[1] == "L0") / len(rows)
    assert 0.3 < share < 0.4


def _round(total: Decimal, count: int):
    if count == 0:
        return None
    return float((total / count).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_daily_summary_under_skew(skewed):
    locations, rows, loc_df, obs_df = skewed
    city = {l[0]: l[1] for l in locations}
    groups = defaultdict(lambda: {"t": [], "h": [], "w": [], "n": 0})
    for r in rows:
        if r[1] not in city:
            continue
        key = (city[r[1]], None if r[2] is None else r[2].strftime("%Y-%m-%d"))
        g = groups[key]
        g["n"] += 1
        for name, v in (("t", r[3]), ("h", r[5]), ("w", r[7])):
            if v is not None:
                g[name].append(v)
    expected = {
        k: (
            _round(sum(g["t"], Decimal(0)), len(g["t"])),
            None if not g["t"] else float(min(g["t"])),
            None if not g["t"] else float(max(g["t"])),
            _round(sum(g["h"], Decimal(0)), len(g["h"])),
            _round(sum(g["w"], Decimal(0)), len(g["w"])),
            g["n"],
        )
        for k, g in groups.items()
    }
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.daily_summary(joins.full_table(obs_df, loc_df)).collect()}
    assert got == expected


def test_dedupe_and_coverage_under_skew(skewed):
    locations, rows, loc_df, obs_df = skewed
    latest = {}
    for r in rows:
        if r[2] is None:
            continue
        key = (r[1], r[2])
        if key not in latest or (r[11] > latest[key][11]) or (r[11] == latest[key][11] and r[0] < latest[key][0]):
            latest[key] = r
    got = {(r.location_id, r.observed_at.replace(tzinfo=UTC)): r.id for r in coverage.latest_per_hour(obs_df).collect()}
    assert got == {k: v[0] for k, v in latest.items()}

    per_year = defaultdict(lambda: [set(), 0])
    for r in rows:
        if r[2] is not None:
            per_year[(r[1], r[2].year)][0].add(r[2])
            per_year[(r[1], r[2].year)][1] += 1
    cov = {(r.location_id, r.year): r for r in coverage.hourly_coverage(loc_df, obs_df).collect()}
    assert len(cov) == len(locations) * 3
    for (loc, year), r in cov.items():
        hours, total = per_year.get((loc, year), [set(), 0])
        assert r.present_hours == len(hours) and r.extra_rows == total - len(hours)
        assert r.missing_hours == (8784 if year == 2024 else 8760) - len(hours)


def test_forecast_dedupe_under_skew(spark):
    # Made-up forecasts: one location holds a third of the rows, a fifth of the
    # rows are reloads of an earlier forecast with a later or equal load time,
    # and some reloads carry min and max inverted.
    rng = random.Random(11)
    start = dt.date(2026, 1, 1)
    rows = []
    for i in range(6000):
        loc = "L0" if i % 3 == 0 else f"L{rng.randrange(1, 13)}"
        day = start + dt.timedelta(days=rng.randrange(0, 90))
        low = Decimal(rng.randrange(-200, 100)) / 10
        high = low + Decimal(rng.randrange(0, 150)) / 10
        loaded = BASE + dt.timedelta(days=rng.randrange(0, 3))
        rows.append((f"f{i:05d}", loc, day, low, high, None, None, 0, None, loaded))
        if i % 5 == 0:
            later = loaded + dt.timedelta(hours=rng.randrange(0, 2))
            rows.append((f"g{i:05d}", loc, day, high, low, None, None, 0, None, later))
    latest = {}
    for r in rows:
        key = (r[1], r[2])
        if key not in latest or r[9] > latest[key][9] or (r[9] == latest[key][9] and r[0] < latest[key][0]):
            latest[key] = r
    df = spark.createDataFrame(rows, schemas.FORECAST)
    got = {(r.location_id, r.forecast_date): (r.id, r.temp_min, r.temp_max) for r in coverage.latest_per_day(df).collect()}
    assert got == {k: (v[0], v[3], v[4]) for k, v in latest.items()}
