"""Hand-sized cases for the reports, seasons, units, pivots and statistics.

All locations and observations here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import calendar, units
from stratus.operators import coverage, distributions, enrich, joins, pivots, profile, quality, ranking, reports

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def dec(x):
    return None if x is None else Decimal(str(x))


@pytest.fixture(scope="module")
def locations(spark):
    rows = [
        ("L1", "Portland", "OR", "USA", dec("45.5"), dec("-122.6"), ts("2026-01-01 00:00")),
        ("L2", "Portland", "ME", "USA", dec("43.6"), dec("-70.2"), ts("2026-01-01 00:00")),
        ("L3", "Bothell", "WA", "USA", dec("47.7"), dec("-122.2"), ts("2026-01-01 00:00")),
        ("L4", "Boise", "ID", "USA", dec("43.6"), dec("-116.2"), ts("2026-01-01 00:00")),
    ]
    return spark.createDataFrame(rows, schemas.LOCATION)


def obs_row(i, loc, at, temp, hum, wind, code, desc=None, feels=None):
    return (
        f"o{i}",
        loc,
        None if at is None else ts(at),
        dec(temp),
        dec(feels),
        dec(hum),
        None,
        dec(wind),
        desc,
        code,
        None,
        ts("2026-01-02 00:00"),
    )


@pytest.fixture(scope="module")
def observations(spark):
    rows = [
        obs_row(1, "L1", "2024-01-01 00:00", 0.1, 80, 10, 0, "Clear"),
        obs_row(2, "L1", "2024-01-01 01:00", 0.1, 81, 10, 3, "Partly cloudy"),
        obs_row(3, "L1", "2024-01-01 02:00", 0.1, 82, 12, 3, "Partly cloudy"),
        obs_row(4, "L2", "2024-01-01 23:00", 0.2, 83, 13, 95, None),
        obs_row(5, "L3", "2024-01-01 23:00", -5.0, 70, 4, 71, "Snow"),
        obs_row(6, "L3", "2024-01-02 00:00", None, 72, 6, 71, "Snow"),
    ]
    return spark.createDataFrame(rows, schemas.OBSERVATION)


@pytest.fixture(scope="module")
def full(observations, locations):
    return joins.full_table(observations, locations)


def test_daily_summary_merges_same_names_and_rounds_half_up(full):
    got = [tuple(r) for r in reports.daily_summary(full).collect()]
    assert got == [
        ("Bothell", "2024-01-01", -5.0, -5.0, -5.0, 70.0, 4.0, 1),
        ("Bothell", "2024-01-02", None, None, None, 72.0, 6.0, 1),
        ("Portland", "2024-01-01", 0.13, 0.1, 0.2, 81.5, 11.25, 4),
    ]


def test_city_comparison_and_conditions(full):
    assert reports.city_comparison(full).count() == 2
    got = [tuple(r) for r in reports.condition_summary(full).collect()]
    assert got == [
        ("Bothell", "Snow", 2),
        ("Portland", "Partly cloudy", 2),
        ("Portland", "Clear", 1),
        ("Portland", None, 1),
    ]


def test_daily_view_keeps_states_apart(full):
    assert reports.avg_daily_stats(full).count() == 4


def test_unmapped_codes_and_repair(full):
    assert [tuple(r) for r in reports.unmapped_codes(full).collect()] == [(95, 1)]
    repaired = quality.description_backfill(full.select(*[c for c in full.columns]))
    assert reports.unmapped_codes(repaired).count() == 0
    assert [tuple(r) for r in reports.description_repair_audit(full).collect()] == [(95, 1, 0)]


def test_description_backfill_leaves_other_values(spark):
    rows = [
        obs_row(1, "L1", "2024-01-01 00:00", 1, 1, 1, 95, None),
        obs_row(2, "L1", "2024-01-01 01:00", 1, 1, 1, 95, "thunderstorm "),
        obs_row(3, "L1", "2024-01-01 02:00", 1, 1, 1, 99, None),
        obs_row(4, "L1", "2024-01-01 03:00", 1, 1, 1, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.OBSERVATION)
    got = {r["id"]: r["weather_description"] for r in quality.description_backfill(df).collect()}
    assert got == {"o1": "Thunderstorm", "o2": "thunderstorm ", "o3": None, "o4": None}


SEASON_CASES = [
    ("2024-02-29", "Winter", "winter", "Winter 2024"),
    ("2024-03-19", "Spring", "winter", "Winter 2024"),
    ("2024-03-20", "Spring", "spring", "Spring 2024"),
    ("2024-06-20", "Summer", "spring", "Spring 2024"),
    ("2024-06-21", "Summer", "summer", "Summer 2024"),
    ("2024-09-21", "Fall", "summer", "Summer 2024"),
    ("2024-09-22", "Fall", "fall", "Fall 2024"),
    ("2024-12-20", "Winter", "fall", "Fall 2024"),
    ("2024-12-21", "Winter", "winter", "Winter 2024"),
    ("2025-01-01", "Winter", "winter", "Winter 2025"),
]


def test_season_boundaries(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, *_ in SEASON_CASES] + [(None,)], "d date")
    got = df.select(
        "d",
        calendar.meteorological_season(F.col("d").cast("timestamp")).alias("met"),
        calendar.astronomical_season("d").alias("astro"),
        calendar.season_year_label("d").alias("label"),
    ).collect()
    table = {r["d"]: (r["met"], r["astro"], r["label"]) for r in got}
    for d, met, astro, label in SEASON_CASES:
        assert table[dt.date.fromisoformat(d)] == (met, astro, label), d
    assert table[None] == (None, "unknown", None)


def test_calendar_fields(spark):
    df = spark.createDataFrame([("a", ts("2024-02-29 23:00"))], "id string, observed_at timestamp")
    r = enrich.calendar_columns(df).first()
    assert (r.observed_date, r.observation_date, r.year, r.month_name, r.year_month, r.month_day) == (
        dt.date(2024, 2, 29),
        "2024-02-29",
        2024,
        "February",
        "2024-02",
        "02-29",
    )


def test_category_order(spark):
    df = spark.createDataFrame([("a", ts("2024-10-05 00:00")), ("b", None)], "id string, observed_at timestamp")
    got = {r.id: (r.month_name, r.month_order, r.season, r.season_order) for r in enrich.category_order(df).collect()}
    assert got == {"a": ("October", 10, "Fall", 1), "b": (None, None, None, None)}


def test_fahrenheit_is_exact(spark):
    df = spark.createDataFrame([(dec(x),) for x in (-40, 0, 100)] + [(None,)], "c decimal(12,6)")
    got = [r[0] for r in df.select(units.fahrenheit("c").cast("double")).collect()]
    assert got == [-40.0, 32.0, 212.0, None]


def test_region_lookup_fails_on_unknown_city(spark, full):
    lookup = spark.createDataFrame([("Portland", "Northwest")], schemas.CITY_REGION)
    with pytest.raises(Exception, match="city has no region: Bothell"):
        joins.region_enrich(full, lookup).collect()


def test_daily_pivot_weighs_each_day_once(spark):
    # One day of three zero hours and one day of a single 10: the month mean is 5, not 2.5.
    rows = [obs_row(i, "L1", f"2024-01-01 0{i}:00", 0, 1, 1, 0) for i in range(3)]
    rows.append(obs_row(9, "L1", "2024-01-02 00:00", 10, 1, 1, 0))
    locs = spark.createDataFrame([("L1", "Portland", "OR", "USA", dec(1), dec(1), None)], schemas.LOCATION)
    full = joins.full_table(spark.createDataFrame(rows, schemas.OBSERVATION), locs)
    daily = reports.avg_daily_stats(full, as_double=False)
    got = pivots.year_month_pivot(daily).first()
    assert float(got["ym_2024_01"]) == 5.0
    assert got["ym_2024_02"] is None


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(dec(x),) for x in (1, 2, 3, 10)] + [(None,)], "v decimal(12,6)")
    r = profile.describe(df, "v").first()
    assert r["count"] == 4 and r["mean"] == 4.0
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (1.0, 1.75, 2.5, 4.75, 10.0)


def test_describe_empty_and_single(spark):
    empty = spark.createDataFrame([(None,)], "v decimal(12,6)")
    r = profile.describe(empty, "v").first()
    assert r["count"] == 0 and r["mean"] is None and r["std"] is None and r["p50"] is None
    one = spark.createDataFrame([(dec(3),)], "v decimal(12,6)")
    assert profile.describe(one, "v").first()["std"] is None


def test_approx_quartiles_are_input_values_within_rank_error(spark):
    values = list(range(1, 1001))
    df = spark.createDataFrame([(dec(v),) for v in values], "v decimal(12,6)")
    r = profile.describe(df, "v", exact=False).first()
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert r[name] in values
        assert abs(values.index(r[name]) + 1 - q * len(values)) <= 0.01 * len(values)


def test_histogram_edges(spark):
    df = spark.createDataFrame([("A", dec(x)) for x in (0, 7.9, 8, 16)], "city string, temperature decimal(12,6)")
    got = [(r.bin, r.bin_start, r.bin_end, r["count"]) for r in distributions.temperature_histogram(df, 8).orderBy("bin").collect()]
    assert got == [(0, 0.0, 8.0, 2), (1, 8.0, 16.0, 2)]


def test_histogram_zero_fills_and_sums(spark):
    df = spark.createDataFrame(
        [("A", dec(x)) for x in (0, 1, 30)] + [("B", dec(12))], "city string, temperature decimal(12,6)"
    )
    hist = distributions.temperature_histogram(df, 8).collect()
    assert len(hist) == 2 * 4
    totals = {}
    for r in hist:
        totals[r.city] = totals.get(r.city, 0) + r["count"]
    assert totals == {"A": 3, "B": 1}


def test_density_matches_direct_sum(spark):
    import math

    vals = {"A": [1.0, 2.0, 2.0, 4.5], "B": [3.0, 3.0], "C": [7.0, 9.0, 10.0]}
    df = spark.createDataFrame(
        [(c, dec(v)) for c, vs in vals.items() for v in vs], "city string, temperature decimal(12,6)"
    )
    got = {(r.city, r.point): r for r in distributions.temperature_density(df).collect()}
    assert {c for c, _ in got} == {"A", "C"}
    lo, hi = 1.0, 10.0
    for city in ("A", "C"):
        xs = vals[city]
        n = len(xs)
        mean = sum(xs) / n
        s = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
        h = s * n ** (-0.2)
        for j in (0, 57, 199):
            x = lo + j * (hi - lo) / 199
            dens = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in xs) / (n * h * math.sqrt(2 * math.pi))
            r = got[(city, j)]
            assert r.x == pytest.approx(x)
            assert r.density == pytest.approx(dens, rel=1e-9)
            assert r.scaled_count == pytest.approx(dens * n * 8, rel=1e-9)


def test_feels_like_interval(spark, locations):
    rows = [
        obs_row(1, "L1", "2024-01-01 00:00", 5, 1, 1, 0, feels=4),
        obs_row(2, "L1", "2024-01-01 01:00", 5, 1, 1, 0, feels=6),
        obs_row(3, "L1", "2024-01-01 02:00", 7, 1, 1, 0, feels=7),
        obs_row(4, "L1", "2024-01-01 03:00", 7, 1, 1, 0, feels=None),
    ]
    full = joins.full_table(spark.createDataFrame(rows, schemas.OBSERVATION), locations)
    got = {r.temperature: r for r in distributions.feels_like_curve(full).collect()}
    assert set(got) == {5.0, 7.0}
    five = got[5.0]
    assert (five.n, five.mean_feels_like) == (2, 5.0)
    half = 1.96 * 2 ** 0.5 / 2 ** 0.5
    assert five.ci_low == pytest.approx(5 - half) and five.ci_high == pytest.approx(5 + half)
    assert got[7.0].n == 1 and got[7.0].ci_low is None and got[7.0].ci_high is None


def test_top_k_orders_missing_last(spark):
    rows = [obs_row(1, "L1", "2024-01-01 00:00", 10, 1, 1, 0), obs_row(2, "L2", "2024-01-01 00:00", None, 1, 1, 0)]
    locs = spark.createDataFrame(
        [("L1", "Alpha", "OR", "USA", dec(1), dec(1), None), ("L2", "Beta", "OR", "USA", dec(2), dec(2), None)],
        schemas.LOCATION,
    )
    full = joins.full_table(spark.createDataFrame(rows, schemas.OBSERVATION), locs)
    hot = [tuple(r) for r in ranking.extreme_cities(full, 5, hottest=True).collect()]
    cold = [tuple(r) for r in ranking.extreme_cities(full, 5, hottest=False).collect()]
    assert hot == [(1, "Alpha", 50.0), (2, "Beta", None)]
    assert cold == [(1, "Alpha", 50.0), (2, "Beta", None)]


def _from_files(df):
    folder = f"{tempfile.mkdtemp()}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def test_sample_does_not_depend_on_file_splits(spark):
    folder = f"{tempfile.mkdtemp()}/rows"
    spark.range(200_000).coalesce(1).write.option("parquet.block.size", 64_000).parquet(folder)
    drawn, parts = [], []
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = spark.read.parquet(folder)
        parts.append(rows.rdd.getNumPartitions())
        drawn.append({r.id for r in ranking.sample_rows(rows, 10, seed=3).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert parts[0] < parts[1] and drawn[0] == drawn[1] and len(drawn[0]) == 10


def test_forecast_coverage_counts_days_once(spark):
    day = lambda n: dt.date(2026, 1, n)
    places = spark.createDataFrame([("a", "A", "WA"), ("b", "B", None)], "id string, city string, state string")
    rows = [("a", day(1)), ("a", day(1)), ("a", day(3)), ("a", day(9)), ("x", day(1))]
    found = coverage.forecast_coverage(places, spark.createDataFrame(rows, "location_id string, forecast_date date"), day(1), day(4))
    assert sorted(tuple(r) for r in found.collect()) == [("a", "A", "WA", 4, 2, 2, 1), ("b", "B", None, 4, 0, 4, 0)]


@pytest.mark.parametrize("read", [lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("state").collect()])
def test_a_city_without_region_fails_however_it_is_read(spark, read):
    full = spark.createDataFrame([("Here", "WA"), ("Nowhere", "WA")], "city string, state string")
    regions = spark.createDataFrame([("Here", "West")], "city string, region string")
    with pytest.raises(Exception, match="city has no region: Nowhere"):
        read(joins.with_region(full, regions))


def test_sample_rows_is_exact_size_and_repeatable(spark, locations, observations):
    keyed = ranking.with_draw(_from_files(observations), seed=7)
    merged = joins.merge_with_suffixes(locations, keyed, carry=(ranking.DRAW,))
    a = ranking.take_drawn(merged, 3).collect()
    b = ranking.take_drawn(merged, 3).collect()
    assert len(a) == 3 and sorted(a) == sorted(b)
    assert ranking.take_drawn(merged, 100).count() == 6


def test_sample_rows_draws_repeated_rows_independently(spark):
    # Two identical rows and one other: a uniform draw of one row picks a copy about two times in three.
    df = _from_files(spark.createDataFrame([(1,), (1,), (2,)], "v int").coalesce(1))
    picks = [ranking.sample_rows(df, 1, seed=s).first()["v"] for s in range(60)]
    share = picks.count(1) / len(picks)
    assert 0.45 < share < 0.9


def test_schema_profile_and_null_counts(full):
    prof = {r.column_name: r for r in profile.schema_profile(full).collect()}
    assert prof["latitude"].data_type == "decimal(9,6)" and prof["temperature"].data_type == "decimal(12,6)"
    assert prof["pressure"].non_null_count == 0 and prof["city"].total_rows == 6
    nulls = {r.column_name: (r.position, r.null_count) for r in profile.null_counts(full).collect()}
    assert nulls["temperature"] == (4, 1)


def test_drop_empty_columns(full):
    report, dropped = profile.drop_empty_columns(full)
    gone = {r.column_name for r in report.collect() if not r.kept}
    assert gone == {"feels_like", "pressure", "raw_json"}
    assert "pressure" not in dropped.columns and "temperature" in dropped.columns


def test_year_slice_outside_the_table_is_null(spark, full):
    daily = reports.avg_daily_stats(full, as_double=False)
    inside = pivots.year_slice(daily, 2024).collect()
    outside = pivots.year_slice(daily, 2031).collect()
    assert sorted(r.city for r in inside) == sorted(r.city for r in outside) == ["Bothell", "Portland"]
    assert all(v is None for r in outside for v in list(r)[1:])
    assert pivots.year_slice(daily, 2031).columns == ["city", "winter_2031", "spring_2031", "summer_2031", "fall_2031"]


def test_season_slice_rejects_unknown_season(full):
    daily = reports.avg_daily_stats(full, as_double=False)
    assert pivots.season_slice(daily, "WINTER").columns == ["city", "winter_2023", "winter_2024", "winter_2025"]
    with pytest.raises(ValueError):
        pivots.season_slice(daily, "monsoon")


def test_city_year_lookup_fails_for_unknown_city(full):
    daily = reports.avg_daily_stats(full, as_double=False)
    got = [tuple(r) for r in pivots.city_year_lookup(daily, "Portland", 2024).collect()]
    assert [g[0] for g in got] == ["Winter 2024", "Spring 2024", "Summer 2024", "Fall 2024"]
    assert got[0][1] == pytest.approx(0.15) and got[1][1] is None
    with pytest.raises(Exception, match="city has no row: Nowhere"):
        pivots.city_year_lookup(daily, "Nowhere", 2024).collect()


def test_approx_overview_is_close_to_exact(spark):
    from stratus.sources import tables
    rows = [(f"c{i % 700}", f"l{i % 1500}", ts("2024-01-01 00:00") + dt.timedelta(hours=i % 5000)) for i in range(20000)]
    df = spark.createDataFrame(rows, "city string, location_id string, observed_at timestamp")
    approx = profile.approx_dataset_overview(df).first()
    assert abs(approx.approx_distinct_cities - 700) <= 0.05 * 700
    assert abs(approx.approx_distinct_locations - 1500) <= 0.05 * 1500
    assert approx.row_count == 20000 and approx.first_observed_at == dt.datetime(2024, 1, 1)
    assert tables.table_path("/x/", "weather_location") == "/x/weather_location.parquet"


def test_conform_types_by_name_and_defaults_load_time(spark):
    df = spark.createDataFrame(
        [("L1", "2024-01-01 00:00:00", "3", None, "extra")],
        "location_id string, observed_at string, weather_code string, created_at timestamp, junk string",
    )
    row = quality.conform(df, schemas.OBSERVATION, F.lit(ts("2026-01-02 00:00"))).first()
    assert row.asDict() == {
        "id": None,
        "location_id": "L1",
        "observed_at": dt.datetime(2024, 1, 1),
        "temperature": None,
        "feels_like": None,
        "humidity": None,
        "pressure": None,
        "wind_speed": None,
        "weather_description": None,
        "weather_code": 3,
        "raw_json": None,
        "created_at": dt.datetime(2026, 1, 2),
    }


def test_latest_forecast_per_day(spark):
    from stratus.operators import coverage

    day = dt.date(2026, 1, 2)
    rows = [
        # repeated key: the later load wins
        ("f1", "L1", day, dec(1.0), dec(5.0), dec(10), "Clear", 0, None, ts("2026-01-05T09:00:00")),
        ("f2", "L1", day, dec(6.0), dec(2.0), dec(20), None, 3, "{}", ts("2026-01-17T06:00:00")),
        # equal load times: the smallest id wins
        ("f4", "L2", day, dec(0.0), dec(1.0), None, "Fog", 45, None, ts("2026-01-05T09:00:00")),
        ("f3", "L2", day, dec(0.5), dec(1.5), None, "Fog", 45, None, ts("2026-01-05T09:00:00")),
        # a NULL key part repeats nothing: both rows stay
        ("f5", None, day, None, None, None, None, None, None, ts("2026-01-05T09:00:00")),
        ("f6", None, day, None, None, None, None, None, None, ts("2026-01-06T09:00:00")),
        # a lone row is kept as it is
        ("f7", "L1", dt.date(2026, 1, 3), dec(2.0), dec(3.0), dec(0), "Clear", 0, None, ts("2026-01-05T09:00:00")),
    ]
    df = spark.createDataFrame(rows, schemas.FORECAST)
    got = coverage.latest_per_day(df)
    assert got.columns == df.columns
    out = {r.id: r for r in got.collect()}
    assert sorted(out) == ["f2", "f3", "f5", "f6", "f7"]
    # values are kept as loaded, an inverted min and max included
    assert (out["f2"].temp_min, out["f2"].temp_max) == (dec(6.0), dec(2.0))
