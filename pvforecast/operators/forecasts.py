"""Stored generation forecasts: current rows, revisions and accuracy against actuals.

Errors are plain aggregates (sum, sum of squares) that Spark combines map-side,
so every accuracy report is one shuffle of partial sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvforecast.config import MODEL_ID, OTHER_SOURCE
from pvforecast.functions.columns import hour_floor
from pvforecast.operators.joins import broadcast_if_small

FORECAST_KEYS = ("gtp", "dt", "id_foreca")


def _rank_latest(df: DataFrame, keys=FORECAST_KEYS) -> Column:
    """Newest run first; among rows of one run the greatest value, nulls last."""
    w = Window.partitionBy(*keys).orderBy(F.col("load_time").desc(), F.col("value").desc_nulls_last())
    return F.row_number().over(w)


def current_forecasts(df: DataFrame) -> DataFrame:
    """One current row per (gtp, dt, id_foreca): the latest run wins; `runs` counts all rows."""
    runs = F.count(F.lit(1)).over(Window.partitionBy(*FORECAST_KEYS))
    return (
        df.withColumn("_rank", _rank_latest(df))
        .withColumn("runs", runs)
        .where(F.col("_rank") == 1)
        .select(*FORECAST_KEYS, "load_time", "value", "runs")
    )


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of forecast rows into current rows (both with `runs`).

    Merging is associative and order-free: the latest run wins by the same rule
    as `current_forecasts`, and run counts add up.
    """
    both = current.unionByName(batch)
    total = F.sum("runs").over(Window.partitionBy(*FORECAST_KEYS))
    return (
        both.withColumn("_rank", _rank_latest(both))
        .withColumn("_runs", total)
        .where(F.col("_rank") == 1)
        .select(*FORECAST_KEYS, "load_time", "value", F.col("_runs").alias("runs"))
    )


def forecast_revision(df: DataFrame) -> DataFrame:
    """First and last run of each forecast key with at least two distinct runs."""
    first = F.min_by("value", F.struct(F.col("load_time"), -F.coalesce(F.col("value"), F.lit(float("-inf")))))
    last = F.max_by("value", F.struct(F.col("load_time"), F.coalesce(F.col("value"), F.lit(float("-inf")))))
    return (
        df.groupBy(*FORECAST_KEYS)
        .agg(F.count_distinct("load_time").alias("runs"), first.alias("first_value"), last.alias("last_value"))
        .where(F.col("runs") >= 2)
        .withColumn("change", F.col("last_value") - F.col("first_value"))
    )


def _error_aggs(with_n: bool = True, wape: bool = False) -> list[Column]:
    err = F.col("value") - F.col("fact")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    ]
    if wape:
        aggs.append((F.sum(F.abs(err)) / F.when(F.sum("fact") > 0, F.sum("fact"))).alias("wape"))
    return aggs


def forecast_pairs(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Forecast rows with a value joined to actuals with a fact on (gtp, dt)."""
    return forecasts.where(F.col("value").isNotNull()).join(
        actuals.where(F.col("fact").isNotNull()).select("gtp", "dt", "fact"), ["gtp", "dt"], "inner"
    )


def accuracy_by_station(current: DataFrame, actuals: DataFrame, model_id: str = MODEL_ID) -> DataFrame:
    pairs = forecast_pairs(current.where(F.col("id_foreca") == model_id), actuals)
    return pairs.groupBy("gtp").agg(*_error_aggs(wape=True))


def accuracy_by_lead(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Errors per source and lead day (days from the run date to the forecast date)."""
    pairs = forecast_pairs(forecasts, actuals)
    lead = F.datediff(F.to_date("dt"), F.to_date("load_time")).cast("int")
    return pairs.groupBy("id_foreca", lead.alias("lead_day")).agg(*_error_aggs())


def bias_by_hour(current: DataFrame, actuals: DataFrame, model_id: str = MODEL_ID) -> DataFrame:
    pairs = forecast_pairs(current.where(F.col("id_foreca") == model_id), actuals)
    return pairs.groupBy(F.hour("dt").cast("int").alias("hour")).agg(*_error_aggs())


def source_comparison(current: DataFrame, all_forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Errors per source over the station-hours that every source and an actual cover."""
    # One scalar: how many sources exist at all (a tiny distinct over one column).
    k = all_forecasts.select("id_foreca").distinct().count()
    pairs = forecast_pairs(current, actuals)
    covered = (
        pairs.groupBy("gtp", "dt")
        .agg(F.count_distinct("id_foreca").alias("_sources"))
        .where(F.col("_sources") == F.lit(k))
        .select("gtp", "dt")
    )
    return pairs.join(covered, ["gtp", "dt"], "left_semi").groupBy("id_foreca").agg(*_error_aggs())


def station_hours(actuals: DataFrame, weather: DataFrame, current: DataFrame, stations: DataFrame) -> DataFrame:
    """Metered output, latest weather, both forecasts and capacity of every station-hour that any of them has.

    The inputs hold one row per station and time (and source), so they are laid
    over each other by one aggregate instead of a chain of outer joins.
    """
    measures = ("temp", "cloudcover", "solarradiation")
    of_source = [F.when(F.col("id_foreca") == source, F.col("value")).alias(name)
                 for source, name in ((MODEL_ID, "forecast"), (OTHER_SOURCE, "other_forecast"))]
    parts = (
        actuals.select("gtp", hour_floor("dt").alias("dt"), "fact"),
        weather.select("gtp", F.col("datetime_msc").alias("dt"), F.col("loadtime").alias("weather_loadtime"), *measures),
        current.where(F.col("id_foreca").isin(MODEL_ID, OTHER_SOURCE)).select("gtp", "dt", *of_source),
    )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    values = ("fact", "weather_loadtime", *measures, "forecast", "other_forecast")
    capacity = stations.groupBy("gtp").agg(F.max(F.col("def_power") * 1000).alias("capacity_kw"))
    return rows.groupBy("gtp", "dt").agg(*(F.max(c).alias(c) for c in values)).join(
        broadcast_if_small(capacity), "gtp", "left").select("gtp", "dt", *values, "capacity_kw")
