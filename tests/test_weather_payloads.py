"""Response parsing, quarantine, coverage and the fetch operator, on made-up responses."""

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from pvforecast.operators.weather import fetch_failures, ingest_rows, payload_hour_coverage, payload_quarantine
from pvforecast.schemas import WEATHER_PAYLOADS
from pvforecast.sources.weather_api import fetch_weather

RUN = "2024-01-27 09:00:00"

# The made-up transport below runs on executors, which cannot import this test file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def body(tz, days=3, hours=24, **extra):
    # made up for the test: a weather response with `days` days of `hours` hours
    doc = {"tzoffset": tz, "days": [
        {"datetime": f"2024-01-{28 + d}", "sunrise": "07:00:00", "sunset": "17:00:00",
         "hours": [{"datetime": f"{h:02d}:00:00", "temp": 1.0, "solarradiation": 10.0 * h,
                    "solarenergy": " " if h == 1 else 0.5, "preciptype": [] if h == 2 else None,
                    "conditions": None if h == 3 else "Clear", **extra} for h in range(hours)]}
        for d in range(days)]}
    return json.dumps(doc)


def payloads(spark, rows):
    return spark.createDataFrame(
        [(i, g, F_ts, s, b, e) for i, (g, F_ts, s, b, e) in enumerate(rows)], WEATHER_PAYLOADS)


def test_reasons_and_rows(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 27, 7, 0)
    # made up for the test: good responses in three time zones, then a throttled, a blank, a truncated,
    # a day-less and an empty response
    rows = [
        ("GVIE0001", t, 200, body(2.0), None),
        ("GVIE0002", t, 200, body(5.0), None),
        ("GVIE0003", t, 200, body(5.5), None),
        ("GKZ00001", t, 429, '{"errorCode": 429}', "429 Too Many Requests"),
        ("GKZ00002", t, 200, "   ", None),
        ("GKZ00003", t, 200, body(3.0)[:500], None),
        ("GKZ00004", t, 200, '{"tzoffset": 3, "days": []}', None),
        ("GKZ00005", t, 200, None, None),
    ]
    df = payloads(spark, rows)
    reasons = {r["gtp"]: r["reason"] for r in payload_quarantine(df).collect()}
    assert reasons == {"GKZ00001": "status", "GKZ00002": "empty", "GKZ00003": "unparsable",
                       "GKZ00004": "no_days", "GKZ00005": "empty"}
    out = ingest_rows(df, RUN)
    counts = {r["gtp"]: r["count"] for r in out.groupBy("gtp").count().collect()}
    # local midnight of D+1 shifted to market time: +2 -> 72 rows, +5 -> 70, +5.5 -> 69 (02:30 dropped)
    assert counts == {"GVIE0001": 72, "GVIE0002": 70, "GVIE0003": 69}
    one = out.where((F.col("gtp") == "GVIE0001") & (F.hour("datetime").isin(1, 2, 3))).orderBy("datetime").collect()
    assert [r["solarenergy"] for r in one[:3]] == [0.0, 0.5, 0.5]
    assert [r["preciptype"] for r in one[:3]] == ["None", "None", "None"]
    assert [r["conditions"] for r in one[:3]] == ["Clear", "Clear", "0"]
    cov = {r["gtp"]: (r["days"], r["hours"], r["complete"]) for r in payload_hour_coverage(df).collect()}
    assert cov["GVIE0001"] == (3, 72, True)
    failures = {r["gtp"]: r["last_status"] for r in fetch_failures(df).collect()}
    assert set(failures) == {"GKZ00001", "GKZ00002", "GKZ00003", "GKZ00004", "GKZ00005"}


class FlakyTransport:
    """Made up for the test: the second station always fails, the third succeeds on retry."""

    def __init__(self):
        self.calls = {}

    def __call__(self, gtp, url):
        n = self.calls[gtp] = self.calls.get(gtp, 0) + 1
        if gtp == "B":
            return 503, None, "503 Service Unavailable"
        if gtp == "C" and n == 1:
            return 429, None, "429 Too Many Requests"
        return 200, body(3.0), None


def test_fetch_retries_are_bounded(spark):
    stations = spark.createDataFrame([("A", "1.0", "2.0"), ("B", "3.0", "4.0"), ("C", "5.0", "6.0")],
                                     "gtp string, lat string, lng string")
    # "secret" is a made-up key; it must not show up in any stored row
    got = fetch_weather(stations, "2024-01-28", "2024-01-30", "test://timeline", transport=FlakyTransport(),
                        api_key="secret", max_attempts=3, backoff=0.0, concurrency=3).collect()
    by = {}
    for r in got:
        by.setdefault(r["gtp"], []).append(r["status"])
    assert by == {"A": [200], "B": [503, 503, 503], "C": [429, 200]}
    assert all("secret" not in (r["error"] or "") for r in got)
