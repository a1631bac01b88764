"""Fetch hourly history from the remote weather service on the executors.

The request plan (one row per location-year) is spread over a fixed number of
partitions, which caps how many requests run at once, and each partition
fetches its requests with ``mapInPandas``. Every attempt becomes one saved
answer row, so the job's output is an append-only log that later jobs
classify and load; nothing is parsed here.

Only timeouts are retried: up to ``max_attempts`` attempts, waiting 5 s and
then 10 s between them. An HTTP error is saved as it is and not retried. A
timed-out attempt is saved with NULL status and body. Because Spark may rerun
a task, the answers must be written out (see :func:`fetch_and_save`) before
anything else reads them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import socket
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import coverage

# Hourly variables requested from the service, in request order.
HOURLY_VARIABLES = (
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "wind_speed_10m",
    "weather_code",
    "surface_pressure",
)


class RequestTimeout(TimeoutError):
    """Raised by the HTTP transport when a request times out.

    Any transport signals a timeout by raising the built-in ``TimeoutError``
    (of which this is a subclass), so transports defined elsewhere need no
    import of this module.
    """


# A transport answers one request: (latitude, longitude, start, end) -> (status, body),
# and raises TimeoutError when the request times out.
Transport = Callable[[float, float, str, str], tuple[int, str]]


def _opener(connect_timeout: float, read_timeout: float) -> urllib.request.OpenerDirector:
    """An opener that waits ``connect_timeout`` seconds for a connection, then ``read_timeout`` for each read."""

    def timed(kind: type[http.client.HTTPConnection]) -> type[http.client.HTTPConnection]:
        class Timed(kind):
            def connect(self) -> None:
                self.timeout = connect_timeout
                super().connect()
                self.sock.settimeout(read_timeout)

        return Timed

    class Plain(urllib.request.HTTPHandler):
        def http_open(self, request: urllib.request.Request) -> http.client.HTTPResponse:
            return self.do_open(timed(http.client.HTTPConnection), request)

    class Secure(urllib.request.HTTPSHandler):
        def https_open(self, request: urllib.request.Request) -> http.client.HTTPResponse:
            return self.do_open(timed(http.client.HTTPSConnection), request)

    return urllib.request.build_opener(Plain, Secure)


@dataclass(frozen=True)
class HttpTransport:
    """GET ``{base_url}`` with the coordinates, the date range and the hourly variables."""

    base_url: str
    connect_timeout: float = 10.0
    read_timeout: float = 120.0

    def __call__(self, latitude: float, longitude: float, start: str, end: str) -> tuple[int, str]:
        query = urllib.parse.urlencode(
            {
                "latitude": latitude,
                "longitude": longitude,
                "start_date": start,
                "end_date": end,
                "hourly": ",".join(HOURLY_VARIABLES),
            }
        )
        url = f"{self.base_url}?{query}"
        try:
            with _opener(self.connect_timeout, self.read_timeout).open(url) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")
        except (TimeoutError, socket.timeout) as error:
            raise RequestTimeout(str(error)) from error
        except urllib.error.URLError as error:
            if isinstance(error.reason, (TimeoutError, socket.timeout)):
                raise RequestTimeout(str(error)) from error
            raise


@dataclass(frozen=True)
class Attempt:
    attempt: int
    fetched_at: dt.datetime
    http_status: int | None
    body: str | None


def fetch_one(
    transport: Transport,
    latitude: float,
    longitude: float,
    start: str,
    end: str,
    max_attempts: int = 3,
    waits: Sequence[float] = (5.0, 10.0),
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
) -> list[Attempt]:
    """Request one location-year, retrying only timeouts; returns every attempt made."""
    attempts: list[Attempt] = []
    for n in range(1, max_attempts + 1):
        at = clock()
        try:
            status, body = transport(latitude, longitude, start, end)
        except TimeoutError:
            attempts.append(Attempt(n, at, None, None))
            if n < max_attempts:
                sleep(waits[min(n - 1, len(waits) - 1)])
            continue
        attempts.append(Attempt(n, at, status, body))
        break
    return attempts


def request_plan(locations: DataFrame, years: Sequence[int] = coverage.YEARS) -> DataFrame:
    """One request per stored location and year, covering 1 January to 31 December."""
    pairs = coverage.location_years(locations.select(F.col("id").alias("location_id"), "latitude", "longitude"), years)
    return pairs.select(
        F.xxhash64("location_id", "year").alias("request_id"),
        "location_id",
        "latitude",
        "longitude",
        F.make_date("year", F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date("year", F.lit(12), F.lit(31)).alias("end_date"),
    )


def _response_id(run_id: str, request_id: int, attempt: int) -> int:
    digest = hashlib.blake2b(f"{run_id}|{request_id}|{attempt}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def fetch(
    plan: DataFrame,
    transport: Transport,
    partitions: int = 8,
    max_attempts: int = 3,
    waits: Sequence[float] = (5.0, 10.0),
    sleep: Callable[[float], None] = time.sleep,
    run_id: str | None = None,
) -> DataFrame:
    """Saved-answer rows for every request of ``plan``, fetched by ``partitions`` concurrent tasks."""
    run = run_id or dt.datetime.now(dt.timezone.utc).isoformat()
    schema = schemas.API_RESPONSE
    # Ship this module's code with the task, so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fetch_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                rows = []
                start = pd.Timestamp(r.start_date).strftime("%Y-%m-%d")
                end = pd.Timestamp(r.end_date).strftime("%Y-%m-%d")
                for a in fetch_one(
                    transport, float(r.latitude), float(r.longitude), start, end, max_attempts, waits, sleep
                ):
                    rows.append(
                        {
                            "response_id": _response_id(run, int(r.request_id), a.attempt),
                            "request_id": int(r.request_id),
                            "location_id": r.location_id,
                            "latitude": r.latitude,
                            "longitude": r.longitude,
                            "start_date": r.start_date,
                            "end_date": r.end_date,
                            "attempt": a.attempt,
                            "fetched_at": pd.Timestamp(a.fetched_at),
                            "http_status": a.http_status,
                            "body": a.body,
                        }
                    )
                # One request at a time, so a task holds the answers of one location-year.
                out = pd.DataFrame(rows, columns=schema.fieldNames())
                out["http_status"] = out["http_status"].astype("Int32")
                out["attempt"] = out["attempt"].astype("int32")
                yield out

    return plan.repartition(int(partitions)).mapInPandas(fetch_partition, schema)


def fetch_and_save(plan: DataFrame, transport: Transport, target: str, **options) -> DataFrame:
    """Fetch every request of ``plan``, append the answers to ``target`` and return them read back.

    Writing first means a recomputed task can never yield a second, different
    set of answers to a later step of the same run.
    """
    spark = plan.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    fetch(plan, transport, **options).write.mode("append").parquet(target)
    return spark.read.schema(schemas.API_RESPONSE).parquet(target)
