"""Loading jobs against plain-Python versions of the same rules, on the stored tables.

The Python versions read the tables with pyarrow and apply the rules row by
row, so they share no code with the Spark jobs beyond the code map.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from stratus.functions.weather_codes import WEATHER_CODE_DESCRIPTIONS
from stratus.plans import ingest
from stratus.sources import tables


def rows_of(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def usable_answers(data_dir: str, known: set[str]) -> list[dict]:
    keep = []
    for r in rows_of(data_dir, "api_response"):
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except json.JSONDecodeError:
            continue
        hourly = body.get("hourly")
        if not isinstance(hourly, dict) or not isinstance(hourly.get("time"), list):
            continue
        if not isinstance(hourly.get("weather_code"), list):
            continue
        lengths = {len(v) for k, v in hourly.items() if isinstance(v, list)}
        if len(lengths) > 1 or r["location_id"] not in known:
            continue
        keep.append((r, hourly))
    return keep


def expected_facts(data_dir: str, known: set[str]) -> dict[tuple, tuple]:
    winners: dict[tuple, tuple] = {}
    fields = ["temperature_2m", "apparent_temperature", "relative_humidity_2m", "surface_pressure", "wind_speed_10m"]
    for r, hourly in usable_answers(data_dir, known):
        for i, t in enumerate(hourly["time"]):
            hour = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M")
            measures = tuple(
                None if f not in hourly or hourly[f][i] is None else Decimal(str(hourly[f][i])).quantize(Decimal("0.000001"))
                for f in fields
            )
            code = hourly["weather_code"][i]
            rank = (r["fetched_at"], r["response_id"])
            key = (r["location_id"], hour)
            if key not in winners or rank > winners[key][0]:
                winners[key] = (rank, measures + (code, WEATHER_CODE_DESCRIPTIONS.get(code)))
    return {k: v[1] for k, v in winners.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_version(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    upserted = ingest.location_upsert(spark, data_dir)
    known = {r.id for r in upserted.collect()}
    facts = ingest.ingest_weather_history(spark, data_dir).collect()
    got = {
        (r.location_id, r.observed_at): (
            r.temperature,
            r.feels_like,
            r.humidity,
            r.pressure,
            r.wind_speed,
            r.weather_code,
            r.weather_description,
        )
        for r in facts
    }
    assert len(got) == len(facts)
    assert got == expected_facts(data_dir, known)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_python_version(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    stored = {(r["latitude"], r["longitude"]): r for r in rows_of(data_dir, "weather_location")}
    winners: dict[tuple, dict] = {}
    for s in rows_of(data_dir, "location_seed"):
        key = (s["latitude"], s["longitude"])
        if key not in winners or s["seed_order"] > winners[key]["seed_order"]:
            winners[key] = s
    got = {(r.latitude, r.longitude): r for r in ingest.location_upsert(spark, data_dir).collect()}
    assert set(got) == set(stored) | set(winners)
    for key, row in got.items():
        seed = winners.get(key)
        if key in stored:
            assert row.id == stored[key]["id"]
            assert row.created_at == stored[key]["created_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        else:
            assert len(row.id) == 36 and row.id not in {s["id"] for s in stored.values()}
        source = seed if seed is not None else stored[key]
        assert (row.city, row.state, row.country) == (source["city"], source["state"], source["country"])


def _reload_path(spark, data_dir):
    lines = tables.staged_csv_lines(spark, data_dir)
    folder = lines.agg(F.min("folder")).first()[0]
    result = ingest.reload_staged(
        lines.where(F.col("folder") == folder), tables.locations(spark, data_dir), tempfile.mkdtemp(prefix="stratus-reload-")
    )
    return result.facts_path
