"""Jobs that request weather: the fetch alone, and the fetch with the ingest that follows it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.config import DEFAULT_AS_OF, FORECAST_FIRST_DAY, FORECAST_LAST_DAY
from pvforecast.operators.ingest import ingest_exactly_once
from pvforecast.plans.archive import quarantine_payloads
from pvforecast.plans.common import table
from pvforecast.plans.weather import fetch_list
from pvforecast.schemas import WEATHER_PAYLOADS
from pvforecast.sources.sinks import append_table, read_parquet_if_exists
from pvforecast.sources.weather_api import replay_weather, request_text
from pvforecast.sources.workspace import checkpoint_root, workspace

# Takes the stations and the first and last day; returns payload rows, one for each attempt.
Fetch = Callable[[DataFrame, str, str], DataFrame]


def requested_days(as_of: str) -> tuple[str, str]:
    """First and last local day whose weather a run requests."""
    day = date.fromisoformat(as_of[:10])
    return tuple(str(day + timedelta(days=k)) for k in (FORECAST_FIRST_DAY, FORECAST_LAST_DAY))


def fetch_missing(stations: DataFrame, fetch: Fetch, as_of: str, path: str) -> DataFrame:
    """Request the stations that have no stored response yet, store the responses at `path`, and return all stored ones.

    A task stores all attempts of a station together. So whatever a stopped fetch
    has stored is not requested again.
    """
    spark = stations.sparkSession
    stored = read_parquet_if_exists(spark, path, WEATHER_PAYLOADS)
    missing = stations.join(stored.select("gtp").distinct(), "gtp", "left_anti").checkpoint()
    append_table(fetch(missing, *requested_days(as_of)), path)
    return spark.read.schema(WEATHER_PAYLOADS).parquet(path)


def _recorded(spark: SparkSession, data_dir: str) -> Fetch:
    payloads = table(spark, data_dir, "weather_payloads")
    return lambda stations, first, last: replay_weather(stations, payloads, first, last)


def fetch_weather(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, run_dir: str | None = None,
                  fetch: Fetch | None = None) -> DataFrame:
    """Request the weather of every listed station and store each response or error.

    `fetch` calls the web service (see `sources.weather_api.fetch_weather`). Without
    it, the recorded responses in `weather_payloads` answer, which replays a day.
    """
    checkpoint_root(spark)
    path = f"{run_dir or workspace(spark, 'fetch_weather', fresh=True)}/responses"
    return fetch_missing(fetch_list(spark, data_dir), fetch or _recorded(spark, data_dir), as_of, path)


def fetch_and_ingest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, run_dir: str | None = None,
                     fetch: Fetch | None = None) -> DataFrame:
    """Request every listed station's weather, store the responses and append their hours to the archive.

    One row per station: its request, the number of requests made, the last status
    and the archive rows gained. Only a station's last response is ingested;
    unusable ones go to quarantine. A restart with the same `run_dir` requests only
    what is not stored yet and appends nothing twice.
    """
    run_dir = run_dir or workspace(spark, "fetch_and_ingest", fresh=True)
    stations = fetch_list(spark, data_dir)
    responses = fetch_weather(spark, data_dir, as_of, run_dir, fetch)
    summary = responses.groupBy("gtp").agg(
        F.count(F.lit(1)).alias("requests"), F.max(F.struct("fetched_at", "payload_id", "status")).alias("last"))
    last = responses.join(summary.select(F.col("last.payload_id").alias("payload_id")), "payload_id", "left_semi")
    quarantine_payloads(last, f"{run_dir}/payload_quarantine")
    ledger = ingest_exactly_once(spark, last, f"{run_dir}/weather_vintages", f"{run_dir}/ingest_ledger", as_of)
    gained = ledger.groupBy("gtp").agg(F.sum("rows_appended").alias("rows_appended"))
    request = F.concat(F.col("lat"), F.lit(","), F.col("lng"), F.lit(request_text("", "", *requested_days(as_of))[1:]))
    none = F.lit(0).cast("bigint")
    return stations.join(summary, "gtp", "left").join(gained, "gtp", "left").select(
        "gtp", request.alias("request"), F.coalesce("requests", none).alias("requests"), F.col("last.status").alias("status"),
        F.coalesce("rows_appended", none).alias("rows_appended"))
