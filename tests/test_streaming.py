"""Streaming jobs end where the batch jobs end, across a stop and restart.

The arriving files are made up for the tests: observations (and answers) are
written into a landing folder in two halves, and the stream is stopped after
the first half and restarted from its checkpoint for the second.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

from stratus import schemas
from stratus.operators import joins, reports
from stratus.streaming import reports as stream_reports
from stratus.streaming import sources as stream_sources

from compare import rows_equal

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def obs(i, loc, at, temp, desc, loaded):
    return (
        f"o{i}",
        loc,
        None if at is None else ts(at),
        None if temp is None else Decimal(str(temp)),
        None,
        Decimal("50"),
        None,
        Decimal("3.3"),
        desc,
        0,
        None,
        ts(loaded),
    )


FIRST = [
    obs(1, "L1", "2024-01-01 00:00", 1.25, "Clear", "2026-01-01 00:00"),
    obs(2, "L1", "2024-01-01 01:00", 1.0, "Clear", "2026-01-01 00:00"),
    obs(3, "L2", "2024-01-01 00:00", -2.0, None, "2026-01-01 00:00"),
    obs(4, "L9", "2024-01-01 00:00", 9.0, "Rain", "2026-01-01 00:00"),
]
SECOND = [
    obs(5, "L1", "2024-01-01 02:00", 1.0, "Clear ", "2026-01-05 00:00"),
    obs(1, "L1", "2024-01-01 00:00", 1.25, "Clear", "2026-01-01 00:00"),
    obs(6, "L2", "2023-03-01 00:00", None, "Rain", "2026-03-01 00:00"),
    obs(7, "L2", None, 4.0, "Rain", "2026-03-01 00:00"),
]


def _locations(spark):
    rows = [
        ("L1", "Portland", "OR", "USA", Decimal("1"), Decimal("1"), None),
        ("L2", "Portland", "ME", "USA", Decimal("2"), Decimal("2"), None),
    ]
    return spark.createDataFrame(rows, schemas.LOCATION)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_reports_match_batch_after_restart(spark):
    base = tempfile.mkdtemp(prefix="stratus-stream-")
    landing = f"{base}/landing"
    locations = _locations(spark)
    outputs = {
        "daily": (stream_reports.daily_state, f"{base}/daily", f"{base}/daily_cp"),
        "conditions": (stream_reports.condition_state, f"{base}/cond", f"{base}/cond_cp"),
    }
    for half in (FIRST, SECOND):
        _land(spark, half, schemas.OBSERVATION, landing)
        for state_of, out, checkpoint in outputs.values():
            stream = stream_sources.observation_stream(spark, landing)
            stream_reports.start(state_of(stream, locations), out, checkpoint).awaitTermination()
    everything = spark.createDataFrame(FIRST + SECOND, schemas.OBSERVATION)
    full = joins.full_table(everything, locations)
    daily = stream_reports.daily_summary_result(spark, outputs["daily"][1]).collect()
    ok, diff = rows_equal(daily, reports.daily_summary(full).collect(), ordered=True)
    assert ok, diff
    conditions = stream_reports.condition_counts_result(spark, outputs["conditions"][1]).collect()
    ok, diff = rows_equal(conditions, reports.condition_summary(full).collect(), ordered=True)
    assert ok, diff
    late = {r.observation_date: r for r in daily}
    assert late["2023-03-01"].observation_count == 1 and late[None].observation_count == 1


def _answer(rid, loc, fetched, temps):
    hourly = {
        "time": [f"2024-01-01T{h:02d}:00" for h in range(len(temps))],
        "temperature_2m": temps,
        "weather_code": [3] * len(temps),
    }
    return (rid, 1, loc, Decimal("1"), Decimal("1"), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 1, ts(fetched), 200, json.dumps({"hourly": hourly}))
