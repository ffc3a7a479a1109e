"""Weather responses and the versioned weather archive.

A response body is parsed once with a declared schema and flattened with two
`explode`s - narrow operations, so ingest never shuffles. The archive is keyed
by station and market hour, with one row per download (vintage); readers take
the latest vintage per key with a ranked window, which Catalyst turns into a
partial top-1 before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvforecast.config import ARCHIVE_COLUMNS, DEFAULT_AS_OF, FORECAST_FIRST_DAY, HISTORY_DAYS, MEASURES
from pvforecast.functions.columns import (
    clean_solarenergy,
    day_start,
    family,
    flatten_preciptype,
    local_timestamp,
    to_market_time,
    ts,
)
from pvforecast.schemas import PAYLOAD_BODY_DDL

USABLE, STATUS, EMPTY, UNPARSABLE, NO_DAYS = None, "status", "empty", "unparsable", "no_days"


# --- payloads -------------------------------------------------------------------


def parse_weather(payloads: DataFrame) -> DataFrame:
    """Add `doc` (the body parsed with the declared schema) and `reason` (null when usable).

    The reason is the first that applies: `status` (not HTTP 200), `empty`
    (null or blank body), `unparsable` (not valid JSON), `no_days` (no or an
    empty `days` array).
    """
    body = F.col("body")
    doc = F.from_json(body, PAYLOAD_BODY_DDL)
    valid_json = F.try_parse_json(body).isNotNull()
    reason = (
        F.when(F.col("status") != 200, F.lit(STATUS))
        .when(body.isNull() | (F.btrim(body, F.lit(" \t\r\n")) == ""), F.lit(EMPTY))
        .when(~valid_json, F.lit(UNPARSABLE))
        .when(F.coalesce(F.size(F.col("doc.days")), F.lit(-1)) <= 0, F.lit(NO_DAYS))
    )
    return payloads.withColumn("doc", F.when(F.col("status") == 200, doc)).withColumn("reason", reason)


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads the ingest can use, with their parsed `doc`."""
    return parse_weather(payloads).where(F.col("reason").isNull()).drop("reason")


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads the ingest cannot use, with the reason."""
    return (
        parse_weather(payloads)
        .where(F.col("reason").isNotNull())
        .select("payload_id", "gtp", "status", "reason")
    )


def explode_hours(parsed: DataFrame) -> DataFrame:
    """One row per hour entry, carrying the payload's keys, tzoffset and the day's fields."""
    days = parsed.select(
        "payload_id", "gtp", "fetched_at", F.col("doc.tzoffset").alias("tzoffset"),
        F.explode("doc.days").alias("day"),
    )
    return days.select(
        "payload_id", "gtp", "fetched_at", "tzoffset",
        F.col("day.datetime").alias("day_date"),
        F.col("day.sunrise").alias("sunrise"),
        F.col("day.sunset").alias("sunset"),
        F.explode("day.hours").alias("h"),
    )


def _filled(col: Column, text: bool = False) -> Column:
    return F.coalesce(col, F.lit("0") if text else F.lit(0.0))


def weather_rows(hours: DataFrame, market_offset: float = 3.0) -> DataFrame:
    """Hour entries -> the 25 archive columns (plus `payload_id`), cleaned.

    preciptype: elements joined by commas, null or empty -> `None`;
    solarenergy: blank or null -> 0.0; any other null number -> 0, null text -> `0`.
    """
    local = local_timestamp("day_date", "h.datetime")
    offset = _filled(F.col("tzoffset"))
    cols = {
        "gtp": F.col("gtp"),
        "datetime": local,
        "tzoffset": offset,
        "datetime_msc": to_market_time(local, offset, market_offset),
        "loadtime": F.col("fetched_at"),
        "sunrise": _filled(F.col("sunrise"), text=True),
        "sunset": _filled(F.col("sunset"), text=True),
        "preciptype": flatten_preciptype("h.preciptype"),
        "conditions": _filled(F.col("h.conditions"), text=True),
        "solarenergy": clean_solarenergy("h.solarenergy"),
    }
    for m in MEASURES:
        cols.setdefault(m, _filled(F.col(f"h.{m}")))
    return hours.select("payload_id", *[cols[c].alias(c) for c in ARCHIVE_COLUMNS])


def fill_missing_weather(df: DataFrame) -> DataFrame:
    """Archive rows with null measures set to 0 and null text to the text `0`."""
    text = [c for c in ("sunrise", "sunset", "preciptype", "conditions") if c in df.columns]
    numbers = [c for c in ("tzoffset", *MEASURES) if c in df.columns]
    return df.fillna(0.0, subset=numbers).fillna("0", subset=text)


def trim_before_horizon(df: DataFrame, run_date: str, first_day: int = FORECAST_FIRST_DAY) -> DataFrame:
    """Drop hours that the shift to market time moved before D+first_day 00:00."""
    return df.where(F.col("datetime_msc") >= day_start(run_date, first_day))


def ingest_rows(payloads: DataFrame, run_date: str, with_payload_id: bool = False) -> DataFrame:
    """Raw responses of a run -> archive rows in market time, from D+1 00:00 onwards."""
    rows = trim_before_horizon(weather_rows(explode_hours(usable_payloads(payloads))), run_date)
    return rows if with_payload_id else rows.drop("payload_id")


def payload_hour_coverage(payloads: DataFrame) -> DataFrame:
    """Days and hours each usable response covers, and whether it has all 3 x 24 hours."""
    parsed = usable_payloads(payloads)
    days = parsed.select("payload_id", "gtp", F.size("doc.days").alias("days"), F.explode("doc.days").alias("d"))
    hours = days.select(
        "payload_id", "gtp", "days",
        F.explode_outer("d.hours").alias("h"),
        F.col("d.datetime").alias("day_date"),
    ).withColumn("local", local_timestamp("day_date", "h.datetime"))
    return (
        hours.groupBy("payload_id", "gtp", "days")
        .agg(
            F.count("h").cast("int").alias("hours"),
            F.min("local").alias("first_local"),
            F.max("local").alias("last_local"),
        )
        .select(
            "payload_id", "gtp", F.col("days").cast("int").alias("days"), "hours", "first_local", "last_local",
            ((F.col("hours") == 72) & (F.col("days") == 3)).alias("complete"),
        )
    )


def fetch_failures(payloads: DataFrame) -> DataFrame:
    """Requested stations without any usable response, with their attempt count and last error."""
    parsed = parse_weather(payloads).select("gtp", "payload_id", "fetched_at", "status", "error", "reason")
    last = F.max_by(F.struct("status", "error"), F.struct("fetched_at", "payload_id"))
    return (
        parsed.groupBy("gtp")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("reason").isNull()).alias("_usable"),
            last.alias("_last"),
        )
        .where(F.col("_usable") == 0)
        .select("gtp", "attempts", F.col("_last.status").alias("last_status"), F.col("_last.error").alias("last_error"))
    )


# --- archive ----------------------------------------------------------------------


def archive_window(df: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    """Archive rows a replay at `as_of` can see: loaded from D-days 00:00 up to `as_of`."""
    lt = F.col("loadtime")
    return df.where((lt >= day_start(as_of, -days)) & (lt <= ts(as_of)))


def latest_vintage(
    df: DataFrame, keys=("gtp", "datetime_msc"), order: str = "loadtime",
) -> DataFrame:
    """Keep the row with the greatest `order` per key, whole.

    Ties between different rows are broken by a hash of the entire row, so the
    choice does not depend on partitioning or input order; identical rows are
    interchangeable.
    """
    cols = df.columns
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc(), F.xxhash64(*cols).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*cols)


def latest_vintage_as_of(
    df: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS, columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """The latest vintage of every station-hour as a replay at `as_of` would see it.

    With `columns`, only those columns (plus the keys and load time) are kept
    before ranking, so the archive scan reads no other column.
    """
    rows = archive_window(df, as_of, days)
    if columns is not None:
        keep = ["gtp", "datetime_msc", "loadtime"] + [c for c in columns if c not in ("gtp", "datetime_msc", "loadtime")]
        rows = rows.select(*keep)
    return latest_vintage(rows)


def compact_archive(df: DataFrame) -> DataFrame:
    """Each distinct archive row once (nulls equal to nulls)."""
    return df.select(*ARCHIVE_COLUMNS).dropDuplicates()


def retain_archive(df: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    """Archive rows loaded on or after D-days 00:00, later loads included, repeats kept."""
    return df.where(F.col("loadtime") >= day_start(as_of, -days)).select(*ARCHIVE_COLUMNS)


def load_audit(df: DataFrame) -> DataFrame:
    """Rows and stations each load date added to the archive."""
    return df.groupBy(F.to_date("loadtime").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("gtp").alias("stations"),
        F.min("loadtime").alias("first_load"),
        F.max("loadtime").alias("last_load"),
    )


def late_vintages(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows loaded after `as_of` (wrong clock) or after the hour they forecast."""
    kind = (
        F.when(F.col("loadtime") > ts(as_of), F.lit("after_as_of"))
        .when(F.col("loadtime") > F.col("datetime_msc"), F.lit("after_valid_time"))
    )
    return (
        df.select("gtp", "datetime_msc", "loadtime", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("gtp", "datetime_msc", "loadtime", "kind")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def vintage_counts(df: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    """How many station-hours have 1, 2, 3... distinct downloads."""
    per_key = (
        archive_window(df, as_of, days)
        .groupBy("gtp", "datetime_msc")
        .agg(F.size(F.collect_set("loadtime")).cast("long").alias("vintages"))
    )
    return per_key.groupBy("vintages").agg(F.count(F.lit(1)).alias("station_hours"))


def vintage_revision(df: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    """Change of radiation and cloud cover between the first and last download of a station-hour."""
    rows = archive_window(df, as_of, days)
    row_hash = F.xxhash64(*ARCHIVE_COLUMNS)
    first = F.min_by(F.struct("solarradiation", "cloudcover"), F.struct("loadtime", row_hash))
    last = F.max_by(F.struct("solarradiation", "cloudcover"), F.struct("loadtime", row_hash))
    return (
        rows.groupBy("gtp", "datetime_msc")
        .agg(
            F.size(F.collect_set("loadtime")).cast("long").alias("vintages"),
            F.min("loadtime").alias("first_load"),
            F.max("loadtime").alias("last_load"),
            first.alias("_f"),
            last.alias("_l"),
        )
        .where(F.col("vintages") >= 2)
        .select(
            "gtp", "datetime_msc", "vintages", "first_load", "last_load",
            F.col("_f.solarradiation").alias("radiation_first"),
            F.col("_l.solarradiation").alias("radiation_last"),
            F.col("_f.cloudcover").alias("cloud_first"),
            F.col("_l.cloudcover").alias("cloud_last"),
            (F.col("_l.solarradiation") - F.col("_f.solarradiation")).alias("radiation_change"),
        )
    )


def missing_downloads(df: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    """Days without any download for a station, from its first download to the day before D."""
    loads = archive_window(df, as_of, days).select("gtp", F.to_date("loadtime").alias("d")).distinct()
    last_day = F.date_add(ts(as_of).cast("date"), -1)
    spans = loads.groupBy("gtp").agg(F.min("d").alias("first_day"))
    calendar = spans.where(F.col("first_day") <= last_day).select(
        "gtp", F.explode(F.sequence(F.col("first_day"), last_day)).alias("missing_date")
    )
    return calendar.join(loads.withColumnRenamed("d", "missing_date"), ["gtp", "missing_date"], "left_anti")


def normalize_condition(col: Column | str) -> Column:
    """Outer blanks removed, inner runs of blanks made one, lower case; null or empty -> `unknown`."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.regexp_replace(F.trim(c), " +", " "))
    return F.when(text.isNull() | (text == ""), F.lit("unknown")).otherwise(text)


CONDITION_COLUMNS = ("conditions",)
SUMMARY_COLUMNS = ("temp", "precip", "cloudcover", "solarenergy")


def conditions_frequency(latest: DataFrame) -> DataFrame:
    """Forecast hours per station family and normalised condition."""
    return latest.groupBy(family("gtp").alias("family"), normalize_condition("conditions").alias("condition")).agg(
        F.count(F.lit(1)).alias("hours")
    )


def weather_daily_summary(latest: DataFrame) -> DataFrame:
    """Daily temperature, precipitation, cloud and solar energy per station."""
    return latest.groupBy("gtp", F.to_date("datetime_msc").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("temp").alias("mean_temp"),
        F.sum("precip").alias("total_precip"),
        F.avg("cloudcover").alias("mean_cloud"),
        F.sum("solarenergy").alias("total_solarenergy"),
    )
