"""Ingestion: saved answers, location upserts, staged CSV files, exports and the fetch loop.

Every answer body, seed row and staged file here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import joins, quality
from stratus.plans import ingest
from stratus.sources import api, staged_csv

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 2, 9, 0, tzinfo=UTC)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="stratus-test-")


def body(n=3, drop=(), ragged=False, start="2024-02-29T21:00", temp_nulls=()):
    first = dt.datetime.fromisoformat(start)
    hourly = {
        "time": [(first + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M") for i in range(n)],
        "temperature_2m": [None if i in temp_nulls else 10.5 + i for i in range(n)],
        "apparent_temperature": [9.5 + i for i in range(n)],
        "relative_humidity_2m": [80] * n,
        "surface_pressure": [1012.3] * n,
        "wind_speed_10m": [5.1] * n,
        "weather_code": [95, 3, 0][:n] + [0] * max(0, n - 3),
    }
    if ragged:
        hourly["wind_speed_10m"] = hourly["wind_speed_10m"][:-1]
    for key in drop:
        hourly.pop(key)
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": hourly})


def response(rid, loc="L1", status=200, text=None, fetched=T0, req=1):
    return (rid, req, loc, Decimal("1.0"), Decimal("2.0"), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 1, fetched, status, text)


@pytest.fixture(scope="module")
def locations(spark):
    rows = [
        ("L1", "Portland", "OR", "USA", Decimal("1.000000"), Decimal("2.000000"), T0),
        ("L2", "Bothell", None, "USA", Decimal("3.000000"), Decimal("4.000000"), T0),
    ]
    return spark.createDataFrame(rows, schemas.LOCATION)


def test_conformed_hours_leave_out_answers_that_cannot_be_loaded(spark, locations):
    rows = [
        response(1, text=body(drop=("surface_pressure",))),
        response(2, text=body(drop=("weather_code",))),
        response(3, text=body(ragged=True)),
        response(4, loc="L2", text=body(n=2)),
        response(5, loc="L2", text=body(n=1)),
        response(6, loc="L9", text=body()),
    ]
    folder = fresh_dir()
    spark.createDataFrame(rows, schemas.API_RESPONSE).write.parquet(f"{folder}/api_response.parquet")
    locations.write.parquet(f"{folder}/weather_location.parquet")
    table = ingest.conform_table(spark, folder)
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in schemas.OBSERVATION]
    got = table.orderBy("location_id", "observed_at").collect()
    assert [(r.location_id, r.observed_at.hour, r.weather_code) for r in got] == [
        ("L1", 21, 95),
        ("L1", 22, 3),
        ("L1", 23, 0),
        ("L2", 21, 95),
        ("L2", 21, 95),
        ("L2", 22, 3),
    ]
    assert [r.pressure for r in got] == [None] * 3 + [Decimal("1012.3")] * 3
    assert all(r.id is None and r.created_at is not None for r in got)


def test_location_upsert(spark, locations):
    seed_rows = [
        (1, "Portland ", None, "USA", Decimal("1.0"), Decimal("2.0")),
        (5, "Newtown", "WA", "USA", Decimal("7.0"), Decimal("8.0")),
        (9, "Newer Town", "OR", "USA", Decimal("7.0"), Decimal("8.0")),
    ]
    seed = spark.createDataFrame(seed_rows, schemas.LOCATION_SEED)
    first = ingest.upsert_locations(locations, seed, f"{fresh_dir()}/loc", at=T0 + dt.timedelta(days=1))
    got = {(r.latitude, r.longitude): r for r in first.collect()}
    assert len(got) == 3
    kept = got[(Decimal("1.000000"), Decimal("2.000000"))]
    assert (kept.id, kept.city, kept.state, kept.created_at) == ("L1", "Portland ", None, dt.datetime(2026, 1, 2, 9))
    assert got[(Decimal("3.000000"), Decimal("4.000000"))].city == "Bothell"
    new = got[(Decimal("7.000000"), Decimal("8.000000"))]
    assert new.city == "Newer Town" and len(new.id) == 36 and new.created_at == dt.datetime(2026, 1, 3, 9)
    second = ingest.upsert_locations(first, seed, f"{fresh_dir()}/loc", at=T0 + dt.timedelta(days=5))
    assert sorted(second.collect()) == sorted(first.collect())


HEADER = staged_csv.HEADER


def lines_of(folder, name, rows):
    return [(folder, name, i + 1, text) for i, text in enumerate(rows)]


def line(i, loc="L1", code="3.0", hum="81.0", at=None, desc="Partly cloudy"):
    at = at or f"2024-01-01T{i:02d}:00"
    return f"id-{i},{loc},{at},1.5,0.5,{hum},1012.0,3.2,{code},{desc}"


@pytest.fixture(scope="module")
def staged(spark):
    rows = []
    rows += lines_of("f", "good_a.csv", [HEADER, line(0), line(1, code="", desc=""), line(2, desc="Rain ")])
    rows += lines_of("f", "bad_code.csv", [HEADER, line(3), line(4, code="3.5")])
    rows += lines_of("f", "no_pressure.csv", [HEADER.replace(",pressure", ""), "id-5,L1,2024-01-01T05:00,1,1,1,1,0,Clear"])
    rows += lines_of("f", "cut.csv", [HEADER, line(6), "id-7,L1,2024-01-01T07:00,1.5"])
    rows += lines_of("f", "orphan.csv", [HEADER, line(8, loc="L9")])
    rows += lines_of("f", "bad_time.csv", [HEADER, line(9, at="2024-02-30T01:00")])
    rows += lines_of("g", "other.csv", [HEADER, line(10)])
    return spark.createDataFrame(rows, schemas.STAGED_CSV_LINE)


def test_staged_file_report(staged, locations):
    report = {r.file_name: (r.valid, r.reason, r.data_lines) for r in staged_csv.file_report(staged, locations).collect()}
    assert report == {
        "good_a.csv": (True, None, 3),
        "bad_code.csv": (False, "bad_weather_code", 2),
        "no_pressure.csv": (False, "bad_header", 1),
        "cut.csv": (False, "field_count", 2),
        "orphan.csv": (False, "unknown_location", 1),
        "bad_time.csv": (False, "bad_observed_at", 1),
        "other.csv": (True, None, 1),
    }


def test_reload_refuses_empty_folder(spark, staged, locations):
    nothing = staged.where(F.col("folder") == "missing")
    with pytest.raises(ingest.EmptyFolder):
        ingest.reload_staged(nothing, locations, fresh_dir(), at=T0)


def test_csv_export_round_trip(spark, locations):
    rows = [
        ("a", "L1", dt.datetime(2024, 1, 1, 5, tzinfo=UTC), Decimal("1.5"), None, None, None, None, "Rain ", 61, None, T0),
        ("b", "L2", dt.datetime(2023, 6, 1, 5, tzinfo=UTC), None, None, None, None, None, None, None, None, T0),
        ("c", "L2", None, None, None, None, None, None, None, None, None, T0),
    ]
    full = joins.full_table(spark.createDataFrame(rows, schemas.OBSERVATION), locations)
    target = f"{fresh_dir()}/csv"
    back = {r.id: r for r in ingest.export_city_years(full, target).collect()}
    assert set(back) == {"a", "b"}
    assert (back["a"].slug, back["a"].year, back["a"].weather_description) == ("portland_or", 2024, "Rain ")
    assert (back["b"].slug, back["b"].year, back["b"].weather_code) == ("bothell", 2023, None)
    slice_dir = f"{target}/slug=portland_or/year=2024"
    text = "".join(open(os.path.join(slice_dir, f)).read() for f in os.listdir(slice_dir) if f.endswith(".csv"))
    assert text.splitlines()[0] == HEADER
    assert text.splitlines()[1].startswith("a,L1,2024-01-01T05:00,1.500000,,")


def test_refetch_plan(spark, locations):
    answers = spark.createDataFrame(
        [response(1, text=body()), response(2, loc="L2", status=None), response(3, loc="L2", status=500, text="{}")],
        schemas.API_RESPONSE,
    )
    plan = {(r.location_id, r.year): r.attempts for r in ingest.plan_refetch(locations, answers).collect()}
    assert plan == {("L1", 2023): 0, ("L1", 2025): 0, ("L2", 2023): 0, ("L2", 2024): 2, ("L2", 2025): 0}


class FakeService:
    """A made-up service that times out a set number of times, then answers."""

    def __init__(self, timeouts: int, status: int = 200):
        self.timeouts = timeouts
        self.status = status
        self.calls = 0
        self.per_request: dict[tuple, int] = {}

    def __call__(self, lat, lon, start, end):
        self.calls += 1
        key = (lat, lon, start, end)
        self.per_request[key] = self.per_request.get(key, 0) + 1
        if self.per_request[key] <= self.timeouts:
            raise TimeoutError("made-up timeout")
        return self.status, "{}"


def test_fetch_retries_only_timeouts():
    waits = []
    service = FakeService(timeouts=2)
    got = api.fetch_one(service, 1.0, 2.0, "2024-01-01", "2024-12-31", sleep=waits.append)
    assert service.calls == 3 and waits == [5.0, 10.0]
    assert [(a.attempt, a.http_status) for a in got] == [(1, None), (2, None), (3, 200)]

    waits.clear()
    always = FakeService(timeouts=9)
    got = api.fetch_one(always, 1.0, 2.0, "2024-01-01", "2024-12-31", sleep=waits.append)
    assert always.calls == 3 and [a.http_status for a in got] == [None, None, None]

    failing = FakeService(timeouts=0, status=500)
    got = api.fetch_one(failing, 1.0, 2.0, "2024-01-01", "2024-12-31", sleep=waits.append)
    assert failing.calls == 1 and [a.http_status for a in got] == [500]


def test_fetch_runs_on_executors(spark, locations):
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    plan = api.request_plan(locations)
    saved = api.fetch_and_save(plan, FakeService(timeouts=1), f"{fresh_dir()}/answers", partitions=2, sleep=lambda s: None)
    rows = saved.collect()
    per_request = {}
    for r in rows:
        per_request.setdefault(r.request_id, []).append((r.attempt, r.http_status))
    assert len(per_request) == 6
    for attempts in per_request.values():
        assert sorted(attempts) == [(1, None), (2, 200)]
    assert len({r.response_id for r in rows}) == len(rows)


def test_read_folder_numbers_lines_of_real_files(spark, locations):
    folder = fresh_dir()
    good = "\n".join([HEADER, line(0), line(1, code="3.5")]) + "\n"
    other = "\r\n".join([HEADER, line(2)])
    with open(f"{folder}/b_2024.csv", "w", encoding="utf-8") as f:
        f.write(good)
    with open(f"{folder}/a_2024.csv", "w", encoding="utf-8") as f:
        f.write(other)
    with open(f"{folder}/notes.txt", "w", encoding="utf-8") as f:
        f.write("not a staged file\n")
    lines = staged_csv.read_folder(spark, folder)
    got = sorted((r.file_name, r.line_number, r.line) for r in lines.collect())
    assert [g[:2] for g in got] == [("a_2024.csv", 1), ("a_2024.csv", 2), ("b_2024.csv", 1), ("b_2024.csv", 2), ("b_2024.csv", 3)]
    assert got[1][2] == line(2)
    report = {r.file_name: r.reason for r in staged_csv.file_report(lines, locations).collect()}
    assert report == {"a_2024.csv": None, "b_2024.csv": "bad_weather_code"}


def test_read_folder_without_files_is_empty(spark):
    assert staged_csv.read_folder(spark, fresh_dir()).count() == 0


def test_read_folder_keeps_file_names_as_written(spark):
    folder = fresh_dir()
    with open(f"{folder}/coeur_d'alène_id_2024.csv", "w", encoding="utf-8") as f:
        f.write(HEADER + "\n")
    assert [r.file_name for r in staged_csv.read_folder(spark, folder).collect()] == ["coeur_d'alène_id_2024.csv"]


def test_first_invalid_line_decides_the_reason(spark, locations):
    rows = []
    rows += lines_of("h", "unknown_first.csv", [HEADER, line(0), line(1, loc="L9"), line(2, code="x")])
    rows += lines_of("h", "bad_first.csv", [HEADER, line(3, code="x"), line(4, loc="L9")])
    rows += lines_of("h", "both_on_one_line.csv", [HEADER, line(5, loc="L9", code="x")])
    df = spark.createDataFrame(rows, schemas.STAGED_CSV_LINE)
    report = {r.file_name: r.reason for r in staged_csv.file_report(df, locations).collect()}
    assert report == {
        "unknown_first.csv": "unknown_location",
        "bad_first.csv": "bad_weather_code",
        "both_on_one_line.csv": "bad_weather_code",
    }


def test_append_job_on_a_made_up_table_folder(spark, locations, staged):
    data_dir = fresh_dir()
    facts = staged_csv.typed_rows(staged.where(F.col("file_name") == "good_a.csv"), F.lit(T0))
    facts.write.parquet(f"{data_dir}/weather_observation.parquet")
    locations.write.parquet(f"{data_dir}/weather_location.parquet")
    staged.where(F.col("file_name").isin("good_a.csv", "other.csv")).write.parquet(f"{data_dir}/staged_csv_line.parquet")
    result = ingest.csv_file_append(spark, data_dir, folder="g", file_name="other.csv")
    assert sorted(r.id for r in result.collect()) == ["id-0", "id-1", "id-10", "id-2"]
    with pytest.raises(quality.ContractViolation):
        ingest.csv_file_append(spark, data_dir, folder="f", file_name="good_a.csv")


def test_short_lines_of_invalid_files_do_not_stop_the_rows_of_valid_ones(spark, locations):
    lines = lines_of("f", "good.csv", [HEADER, line(0), line(1, loc="L2")]) + lines_of("f", "cut.csv", [HEADER, line(2), "id-3"])
    df = spark.createDataFrame(lines, schemas.STAGED_CSV_LINE)
    valid = staged_csv.file_report(df, locations).where("valid")
    rows = staged_csv.typed_rows(df.join(valid, ["folder", "file_name"], "left_semi"), F.lit(T0))
    assert [r.id for r in rows.where("location_id = 'L1'").collect()] == ["id-0"]


def test_refetch_asks_only_for_missing_years(spark, locations):
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    answers = spark.createDataFrame(
        [response(1, text=body()), response(2, loc="L2", status=None), response(3, loc="L2", status=500, text="{}")],
        schemas.API_RESPONSE,
    )
    target = f"{fresh_dir()}/answers"
    saved = ingest.refetch_missing(locations, answers, FakeService(timeouts=0), target, partitions=2, sleep=lambda s: None)
    asked = sorted((r.location_id, r.start_date.year) for r in saved.collect())
    assert asked == [("L1", 2023), ("L1", 2025), ("L2", 2023), ("L2", 2024), ("L2", 2025)]


def test_lines_of_a_split_file_are_numbered_in_order(spark):
    folder = fresh_dir()
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, "long.csv").write_text("".join(f"line {n}\n" for n in range(1, 20_001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    lines = staged_csv.read_folder(spark, folder)
    found = lines.collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == 20_000 and all(r.line == f"line {r.line_number}" for r in found)


def test_staged_lines_that_are_stored_already(spark):
    lines = [
        "observed_at,id,location_id",
        "2024-01-01T00:00,stored,elsewhere",
        "2024-01-01T01:00,new,a",
        "2024-01-01T02:00,new2,a",
        ",,a",
    ]
    staged = spark.createDataFrame([("f", "x.csv", n, line) for n, line in enumerate(lines, 1)], "folder string, file_name string, line_number long, line string")
    stored = spark.sql("SELECT 'stored' id, 'a' location_id, TIMESTAMP '2024-01-01 01:00:00' observed_at UNION ALL SELECT '', 'a', NULL")
    found = staged_csv.stored_conflicts(staged, stored.unionByName(stored)).collect()
    assert sorted((r.line_number, r.id_stored, r.hour_stored) for r in found) == [(2, True, False), (3, False, True)]


class _Silence(io.BytesIO):
    def readline(self, size=-1):
        raise TimeoutError("timed out")


class _Socket:
    """Stands in for a connection; it answers with fixed bytes or times out."""

    def __init__(self, answer: bytes | None):
        self.answer, self.sent, self.timeouts = answer, b"", []

    def settimeout(self, seconds):
        self.timeouts.append(seconds)

    def sendall(self, data):
        self.sent += data

    def makefile(self, mode):
        return _Silence() if self.answer is None else io.BytesIO(self.answer)

    def setsockopt(self, *options):
        pass

    def close(self):
        pass


def test_http_transport_sends_the_request_and_keeps_both_timeouts(monkeypatch):
    transport = api.HttpTransport("http://weather.example/history", connect_timeout=3, read_timeout=50)
    answers = {200: b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\n{}", 500: b"HTTP/1.1 500 Error\r\nContent-Length: 3\r\n\r\nbad"}
    for status, text in ((200, "{}"), (500, "bad")):
        connection, waits = _Socket(answers[status]), []
        monkeypatch.setattr("socket.create_connection", lambda address, timeout, source: waits.append(timeout) or connection)
        assert transport(47.6, -122.3, "2024-01-01", "2024-12-31") == (status, text)
        assert waits == [3] and connection.timeouts == [50]
        assert b"latitude=47.6&longitude=-122.3&start_date=2024-01-01" in connection.sent
    monkeypatch.setattr("socket.create_connection", lambda *args: _Socket(None))
    with pytest.raises(TimeoutError):
        transport(47.6, -122.3, "2024-01-01", "2024-12-31")


def test_merge_revises_known_hours_and_keeps_the_rest(spark, locations):
    first, second = dt.datetime(2024, 2, 29, 21, tzinfo=UTC), dt.datetime(2024, 3, 5, tzinfo=UTC)
    row = lambda i, place, at: (i, place, at, Decimal(99), None, None, None, None, "old", 1, "{}", T0)
    stored = spark.createDataFrame([row("known", "L1", first), row("other", "gone", second)], schemas.OBSERVATION)
    answers = spark.createDataFrame([response(1, text=body()), response(2, status=500, text="{}")], schemas.API_RESPONSE)
    later = T0 + dt.timedelta(days=1)
    merged = ingest.merge_responses(stored, answers, locations, fresh_dir(), at=later)
    found = {(r.location_id, r.observed_at): r for r in merged.collect()}
    assert len(found) == merged.count() == 4
    kept = next(r for r in found.values() if r.id == "other")
    known = next(r for r in found.values() if r.id == "known")
    assert kept.temperature == 99 and kept.raw_json == "{}" and kept.created_at.replace(tzinfo=None) == T0.replace(tzinfo=None)
    assert known.temperature != 99 and known.raw_json is None and known.weather_description != "old"
    again = ingest.merge_responses(merged, answers, locations, fresh_dir(), at=later + dt.timedelta(days=1))
    assert merged.drop("created_at").exceptAll(again.drop("created_at")).isEmpty() and again.count() == 4
