"""Training, scoring and feature sets.

Both sets are lazy plans over one de-duplicated weather archive. The large
joins (weather to actuals) are equi-joins on station and hour that shuffle on
their keys; the station registry is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvforecast.config import (
    CAP_DAYS,
    DEFAULT_AS_OF,
    FEATURE_MEASURES,
    FORECAST_FIRST_DAY,
    FORECAST_LAST_DAY,
    HISTORY_DAYS,
    MEASURES,
)
from pvforecast.functions.columns import day_start, encode_station, is_forecast_family, scale_capacity, ts
from pvforecast.operators.joins import broadcast_if_small
from pvforecast.operators.weather import latest_vintage_as_of

SERIES_COLUMNS = ("gtp", "tzoffset", "datetime_msc")
TEXT_COLUMNS = ("preciptype", "conditions")


def forecast_capacity(stations: DataFrame) -> DataFrame:
    """Capacity in kW of the stations of forecast families: gtp, def_power."""
    return stations.where(is_forecast_family("gtp")).select("gtp", scale_capacity("def_power").alias("def_power"))


def calendar_features(df: DataFrame, time: str = "datetime_msc") -> DataFrame:
    """Hour of day and month of the market-time stamp."""
    return df.withColumn("hour", F.hour(time).cast("int")).withColumn("month", F.month(time).cast("int"))


def attach_capacity(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join capacity (kW); stations outside the forecast families get null."""
    return df.join(broadcast_if_small(forecast_capacity(stations)), "gtp", "left")


def scoring_window(df: DataFrame, as_of: str, first_day: int = FORECAST_FIRST_DAY, last_day: int = FORECAST_LAST_DAY) -> DataFrame:
    """Hours from D+first_day 00:00 to D+last_day 00:00, both included (49 hours by default)."""
    return df.where(F.col("datetime_msc").between(day_start(as_of, first_day), day_start(as_of, last_day)))


def history_window(df: DataFrame, as_of: str) -> DataFrame:
    """Hours up to `as_of`."""
    return df.where(F.col("datetime_msc") <= ts(as_of))


def training_set(
    stations: DataFrame, weather: DataFrame, actuals: DataFrame,
    as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS,
) -> DataFrame:
    """Latest weather of each past station-hour, with capacity and the metered label."""
    latest = latest_vintage_as_of(history_window(weather, as_of), as_of, days,
                                  columns=("tzoffset", *MEASURES, *TEXT_COLUMNS))
    labels = actuals.where(F.col("fact").isNotNull()).select(
        "gtp", F.col("dt").alias("datetime_msc"), "fact"
    )
    joined = calendar_features(latest.join(labels, ["gtp", "datetime_msc"], "inner"))
    return attach_capacity(joined, stations).select(
        *SERIES_COLUMNS, *MEASURES, *TEXT_COLUMNS, "hour", "month", "def_power", "fact"
    )


def scoring_set(
    stations: DataFrame, weather: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS,
) -> DataFrame:
    """Latest weather of every station-hour of the forecast window, with capacity."""
    latest = latest_vintage_as_of(scoring_window(weather, as_of), as_of, days,
                                  columns=("tzoffset", "sunrise", "sunset", *MEASURES, *TEXT_COLUMNS))
    return attach_capacity(calendar_features(latest), stations).select(
        *SERIES_COLUMNS, "loadtime", "sunrise", "sunset", *MEASURES, *TEXT_COLUMNS,
        "hour", "month", "def_power",
    )


def drop_zero_labels(df: DataFrame) -> DataFrame:
    """Rows fit for training: fact neither 0 nor null (negatives stay)."""
    return df.where(F.col("fact").isNotNull() & (F.col("fact") != 0))


def select_features(df: DataFrame) -> DataFrame:
    """Keys, the encoded station and the model's numeric features, in model order."""
    return df.select(
        "gtp", "datetime_msc", encode_station("gtp").alias("station_code"),
        *FEATURE_MEASURES, "hour", "month", "def_power",
    )


def feature_matrix(training: DataFrame) -> DataFrame:
    """Training rows as model features plus `label`."""
    return drop_zero_labels(training).select(
        "gtp", "datetime_msc", encode_station("gtp").alias("station_code"),
        *FEATURE_MEASURES, "hour", "month", "def_power", F.col("fact").alias("label"),
    )


def cap_labels(features: DataFrame) -> DataFrame:
    """Feature rows whose label is at most the station's capacity, where that is known.

    No station can produce more. Readings above are meter errors, some thousands of
    times too large, and squared errors would make a model learn little else.
    """
    return features.withColumn("label", F.least("label", "def_power"))


def hourly_caps(training: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = CAP_DAYS) -> DataFrame:
    """Recent peak output per station and hour of day over training rows, zeros included."""
    return (
        training.where(F.col("datetime_msc") >= day_start(as_of, -days))
        .groupBy("gtp", "hour")
        .agg(F.max("fact").alias("cap"))
    )


def stations_without_history(scoring: DataFrame, training: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = CAP_DAYS) -> DataFrame:
    """Scored stations with no training row in the cap window; their forecasts are capped by capacity."""
    recent = training.where(F.col("datetime_msc") >= day_start(as_of, -days)).select("gtp").distinct()
    last = training.groupBy("gtp").agg(F.max("datetime_msc").alias("last_actual"))
    scored = scoring.groupBy("gtp").agg(F.max("def_power").alias("def_power"), F.count(F.lit(1)).alias("scored_hours"))
    return (
        scored.join(recent, "gtp", "left_anti")
        .join(last, "gtp", "left")
        .select("gtp", "def_power", "scored_hours", "last_actual")
    )


def training_coverage(latest: DataFrame, actuals: DataFrame, training: DataFrame, as_of: str = DEFAULT_AS_OF,
                      days: int = CAP_DAYS) -> DataFrame:
    """Per station, over the cap window up to `as_of`: hours with weather, with actuals and with both.

    Shows why a station has few training rows: missing downloads, missing
    meter data, or actuals stamped off the hour so they never meet the weather.
    """
    lo, hi = day_start(as_of, -days), ts(as_of)
    weather_hours = (latest.where(F.col("datetime_msc").between(lo, hi))
                     .groupBy("gtp").agg(F.count(F.lit(1)).alias("weather_hours")))
    actual_hours = (actuals.where(F.col("fact").isNotNull() & F.col("dt").between(lo, hi))
                    .groupBy("gtp").agg(F.count(F.lit(1)).alias("actual_hours")))
    training_hours = (training.where(F.col("datetime_msc").between(lo, hi))
                      .groupBy("gtp").agg(F.count(F.lit(1)).alias("training_hours")))
    zero = F.lit(0).cast("long")
    return (
        weather_hours.join(actual_hours, "gtp", "full").join(training_hours, "gtp", "full")
        .select("gtp", *[F.coalesce(c, zero).alias(c) for c in ("weather_hours", "actual_hours", "training_hours")])
    )
