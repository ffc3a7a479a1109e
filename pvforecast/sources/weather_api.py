"""Fetching weather forecasts from the weather web service.

Requests are spread over `concurrency` Spark tasks with `mapInPandas`; each
task requests its stations one by one with bounded retries and returns one
row per attempt (status, body or error). Responses are meant to be written to
a payload table before parsing, so that a re-evaluated plan never spends the
request quota twice.

Recorded responses can take the place of the service, to replay a day or to
work without a network. Each station then meets its own recordings in a task.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvforecast.config import MARKET_UTC_OFFSET_HOURS, WEATHER_ELEMENTS
from pvforecast.schemas import WEATHER_PAYLOADS

# A transport takes (gtp, url) and returns (status, body, error).
Transport = Callable[[str, str], tuple[int, str | None, str | None]]

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("gtp", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

RETRYABLE = frozenset({429, 500, 502, 503, 504})


def request_text(lat: str, lng: str, date_beg: str, date_end: str, elements=WEATHER_ELEMENTS) -> str:
    """What is asked for one station: metric units, hourly, named elements only. It holds no access key."""
    return f"{lat},{lng}/{date_beg}/{date_end}?unitGroup=metric&include=fcst%2Chours&elements={','.join(elements)}"


def request_url(base: str, request: str, api_key: str) -> str:
    """The address of a request at the service's timeline endpoint `base`, from configuration."""
    return f"{base}/{request}&" + urllib.parse.urlencode({"key": api_key, "contentType": "json"})


class HttpTransport:
    """Plain HTTPS with certificate checks and a timeout; picklable for executors."""

    def __init__(self, timeout: float = 60.0):
        self.timeout = timeout

    def __call__(self, gtp: str, url: str):
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", "replace") if exc.fp else None
            return exc.code, body, f"{exc.code} {exc.reason}"
        except Exception as exc:
            return 0, None, f"{type(exc).__name__}: {exc}"


def market_now() -> datetime:
    """The present moment in market time, whatever the executor's own clock zone."""
    now = datetime.now(timezone.utc) + timedelta(hours=MARKET_UTC_OFFSET_HOURS)
    return now.replace(microsecond=0, tzinfo=None)


def request_station(gtp: str, url: str, transport: Transport, api_key: str = "", max_attempts: int | None = None,
                    backoff: float = 0.0) -> Iterator[tuple]:
    """(gtp, attempt, time, status, body, error) of each request until one is answered for good."""
    attempt = 0
    while attempt != max_attempts:
        attempt += 1
        status, body, error = transport(gtp, url)
        if api_key and error:
            error = error.replace(api_key, "***")
        yield gtp, attempt, market_now(), status, body, error
        if status == 200 or status not in RETRYABLE and not 500 <= status < 600 and status != 0:
            return
        if attempt != max_attempts and backoff:
            time.sleep(backoff * attempt)


def _fetch_partition(transport: Transport, base: str, date_beg: str, date_end: str, api_key: str,
                     max_attempts: int, backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for gtp, lat, lng in zip(batch["gtp"], batch["lat"], batch["lng"]):
                url = request_url(base, request_text(lat, lng, date_beg, date_end), api_key)
                yield pd.DataFrame(request_station(gtp, url, transport, api_key, max_attempts, backoff), columns=ATTEMPT_SCHEMA.names)
    return run


def replay_weather(stations: DataFrame, recorded: DataFrame, date_beg: str, date_end: str) -> DataFrame:
    """One row per request attempt, answered by the station's `recorded` payloads in the order they were fetched.

    A transient failure is requested again while recordings remain. A station
    without recordings, or without both coordinates, has no row. Bodies travel
    between executors only.
    """
    def answer(key: tuple, asked: pa.Table, answers: pa.Table) -> pa.Table:
        order = answers.sort_by([("fetched_at", "ascending"), ("payload_id", "ascending")])
        used = 0
        if len(asked) and len(order):
            left = iter(order.select(["status", "body", "error"]).to_pylist())
            place = asked.to_pylist()[0]
            url = request_text(place["lat"], place["lng"], date_beg, date_end)
            used = sum(1 for _ in request_station(place["gtp"], url, lambda *_: tuple(next(left).values()), max_attempts=len(order)))
        return order.slice(0, used)

    known = stations.where("lat is not null and lng is not null").select("gtp", "lat", "lng")
    payloads = recorded.select(WEATHER_PAYLOADS.names)
    return known.groupBy("gtp").cogroup(payloads.groupBy("gtp")).applyInArrow(answer, WEATHER_PAYLOADS)


def fetch_weather(
    stations: DataFrame,
    date_beg: str,
    date_end: str,
    base_url: str,
    transport: Transport | None = None,
    api_key: str = "",
    max_attempts: int = 3,
    backoff: float = 1.0,
    concurrency: int = 4,
) -> DataFrame:
    """One row per request attempt for every station (gtp, lat, lng with decimal points).

    `concurrency` bounds the number of parallel requesters. Transient failures
    (429, 5xx, network errors) are retried up to `max_attempts`; other statuses
    are final. The API key never reaches the output.
    """
    fn = _fetch_partition(transport or HttpTransport(), base_url, date_beg, date_end, api_key, max_attempts, backoff)
    attempts = stations.select("gtp", "lat", "lng").repartition(concurrency, "gtp").mapInPandas(fn, ATTEMPT_SCHEMA)
    return attempts.withColumn(
        "payload_id", F.xxhash64("gtp", "fetched_at", "attempt")
    ).select("payload_id", "gtp", "fetched_at", "status", "body", "error")
