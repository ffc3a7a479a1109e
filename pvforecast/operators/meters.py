"""Meter readings: station mapping, hourly actuals and reading-quality checks.

`point_mains` is by far the largest table, and one meter can hold a large share
of it. Every operator here therefore either aggregates with map-side partial
aggregation before its shuffle (so a hot meter collapses to one row per task) or
keys its shuffle on the meter *and* its time, so no single task receives a whole
meter's history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvforecast.config import (
    ACTIVE_ENERGY_PARAM,
    DEFAULT_AS_OF,
    EXCLUDED_METER_STATIONS,
    GENERATION_POINT_PATTERN,
    HISTORY_DAYS,
)
from pvforecast.functions.columns import (
    extract_station_code,
    hour_floor,
    is_forecast_family,
    round_actuals,
    ts,
)
from pvforecast.operators.joins import broadcast_if_small, join_derived
from pvforecast.sources.tables import lookback_start

# Readings that one task of the gap detection groups and sorts, at about 200 bytes each.
TASK_READINGS = 2_000_000


def filter_generation_points(
    points: DataFrame,
    pattern: str = GENERATION_POINT_PATTERN,
    excluded: tuple[str, ...] = EXCLUDED_METER_STATIONS,
) -> DataFrame:
    """Generation points: name LIKE `pattern` (case-sensitive) and naming no excluded station."""
    name = F.col("PointName")
    keep = reduce(lambda a, b: a & b, [~name.contains(code) for code in excluded], name.like(pattern))
    return points.where(keep)


def generation_point_map(
    points: DataFrame,
    params: DataFrame,
    param_id: int = ACTIVE_ENERGY_PARAM,
    pattern: str = GENERATION_POINT_PATTERN,
    excluded: tuple[str, ...] = EXCLUDED_METER_STATIONS,
) -> DataFrame:
    """One row per active-energy parameter of a generation point: ID_PP, ID_Point, gtp."""
    gen = filter_generation_points(points, pattern, excluded).select(
        "ID_Point", extract_station_code("PointName").alias("gtp")
    )
    return (
        params.where(F.col("ID_Param") == param_id)
        .select("ID_PP", "ID_Point")
        .join(gen, "ID_Point", "inner")
        .select("ID_PP", "ID_Point", "gtp")
    )


def join_meter_tables(points: DataFrame, params: DataFrame, readings: DataFrame, **kw) -> DataFrame:
    """Readings of generation parameters with their station code: gtp, DT, Val.

    The parameter map has one row per metering parameter, so it is broadcast
    (after a size check) and the readings are never shuffled for this join.
    """
    pmap = broadcast_if_small(generation_point_map(points, params, **kw).select("ID_PP", "gtp"))
    return readings.join(pmap, "ID_PP", "inner").select("gtp", "DT", "Val")


def meter_hours(readings: DataFrame) -> DataFrame:
    """Readings summed per parameter and clock hour: ID_PP, DT (earliest) and Val.

    Minimum and sum combine, so stations can be rolled up from these few rows
    and a meter with very many readings is one row an hour in every later join.
    """
    return (
        readings.groupBy("ID_PP", hour_floor("DT").alias("_hour"))
        .agg(F.min("DT").alias("DT"), F.sum("Val").alias("Val"))
        .drop("_hour")
    )


def hourly_actuals(readings: DataFrame) -> DataFrame:
    """Per station and clock hour: dt = earliest reading time, fact = rounded sum of values.

    `readings` has gtp, DT, Val. The hour is stamped with its earliest reading,
    not floored, so an hour without a reading at :00 keeps its odd stamp.
    Sums skip nulls (null when all are null), round to a multiple of 100 with
    halves to even, and a rounded zero is never negative.
    """
    return (
        readings.groupBy("gtp", hour_floor("DT").alias("_hour"))
        .agg(F.min("DT").alias("dt"), F.sum("Val").alias("_sum"))
        .select("gtp", "dt", round_actuals("_sum").alias("fact"))
    )


def build_actuals(
    points: DataFrame,
    params: DataFrame,
    readings: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Meter tables -> hourly labels (gtp, dt, fact) from midnight `days` before D onwards."""
    recent = readings.where(F.col("DT") >= lookback_start(as_of, days))
    return hourly_actuals(join_meter_tables(points, params, meter_hours(recent)))


# --- mapping checks -------------------------------------------------------------


def meter_point_map(points: DataFrame, params: DataFrame, stations: DataFrame) -> DataFrame:
    """Every generation parameter with its station code and whether the registry has it."""
    known = broadcast_if_small(
        stations.select("gtp").distinct().withColumn("in_registry", F.lit(True))
    )
    return (
        generation_point_map(points, params)
        .join(known, "gtp", "left")
        .select("ID_PP", "ID_Point", "gtp", F.coalesce("in_registry", F.lit(False)).alias("in_registry"))
    )


def stations_without_meters(
    stations: DataFrame, points: DataFrame, params: DataFrame,
    excluded: tuple[str, ...] = EXCLUDED_METER_STATIONS,
) -> DataFrame:
    """Forecast stations that no generation meter feeds, and whether they were left out on purpose."""
    fed = generation_point_map(points, params).select("gtp").distinct()
    return (
        stations.where(is_forecast_family("gtp"))
        .join(fed, "gtp", "left_anti")
        .select("gtp", "def_power", F.col("gtp").isin(list(excluded)).alias("excluded"))
    )


# --- reading-quality checks -----------------------------------------------------


def meter_duplicates(readings: DataFrame) -> DataFrame:
    """Readings sent more than once: one row per repeated (ID_PP, DT, Val), nulls equal."""
    return (
        readings.groupBy("ID_PP", "DT", "Val")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def meter_corrections(readings: DataFrame) -> DataFrame:
    """Intervals reported with at least two different non-null values."""
    return (
        readings.groupBy("ID_PP", "DT")
        .agg(
            F.size(F.collect_set(F.col("Val") + F.lit(0.0))).cast("long").alias("n_values"),
            F.min("Val").alias("min_val"),
            F.max("Val").alias("max_val"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("n_values") >= 2)
    )


def meter_gaps(readings: DataFrame, min_gap_hours: float = 2.0, task_readings: int = TASK_READINGS) -> DataFrame:
    """Gaps longer than `min_gap_hours` between consecutive distinct reading times of a meter.

    A meter's series is cut into days: consecutive times within a day are
    compared inside (meter, day) partitions, and the last time of each day is
    compared with the first time of the meter's previous reporting day on a small
    one-row-per-meter-day table. No task ever holds a whole meter's history, so
    a meter sending a third of all readings is handled like any other. The days
    are dealt to so many tasks that each gets about `task_readings` readings at
    most, however many there are.
    """
    tasks = -(-readings.count() // task_readings)
    usual = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    times = (
        readings.where(F.col("DT").isNotNull())
        .select("ID_PP", "DT", F.to_date("DT").alias("day"))
        .repartition(*([tasks] if tasks > usual else []), "ID_PP", "day")
        .groupBy("ID_PP", "day", "DT")
        .count()
        .drop("count")
    )
    in_day = Window.partitionBy("ID_PP", "day").orderBy("DT")
    within = times.select(
        "ID_PP", F.lag("DT").over(in_day).alias("gap_start"), F.col("DT").alias("gap_end")
    )
    days = times.groupBy("ID_PP", "day").agg(F.min("DT").alias("first_dt"), F.max("DT").alias("last_dt"))
    by_day = Window.partitionBy("ID_PP").orderBy("day")
    across = days.select(
        "ID_PP", F.lag("last_dt").over(by_day).alias("gap_start"), F.col("first_dt").alias("gap_end")
    )
    gaps = within.unionByName(across).where(F.col("gap_start").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) / F.lit(3.6e9)
    return (
        gaps.select("ID_PP", "gap_start", "gap_end", hours.alias("gap_hours"))
        .where(F.col("gap_hours") > min_gap_hours)
    )


def stale_meters(params: DataFrame, readings: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Parameters whose newest reading is older than `hours` before `as_of`, or that never read."""
    last = readings.groupBy("ID_PP").agg(F.max("DT").alias("last_dt"))
    cutoff = ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    return (
        params.join(last, "ID_PP", "left")
        .where(F.col("last_dt").isNull() | (F.col("last_dt") < cutoff))
        .select("ID_PP", "ID_Point", "ID_Param", "last_dt")
    )


def orphan_readings(readings: DataFrame, params: DataFrame) -> DataFrame:
    """Readings of parameters missing from the parameter table, summarised per parameter."""
    per_pp = readings.groupBy("ID_PP").agg(
        F.count(F.lit(1)).alias("readings"), F.min("DT").alias("first_dt"), F.max("DT").alias("last_dt")
    )
    return per_pp.join(params.select("ID_PP"), "ID_PP", "left_anti")


def negative_generation(points: DataFrame, params: DataFrame, readings: DataFrame) -> DataFrame:
    """Negative readings of generation parameters: the plants' own night-time consumption."""
    pmap = broadcast_if_small(generation_point_map(points, params).select("ID_PP", "gtp"))
    per_pp = readings.where(F.col("Val") < 0).groupBy("ID_PP").agg(
        F.count(F.lit(1)).alias("n_negative"),
        F.sum("Val").alias("sum_negative"),
        F.min("Val").alias("min_val"),
    )
    return per_pp.join(pmap, "ID_PP", "inner").select("ID_PP", "gtp", "n_negative", "sum_negative", "min_val")


def heavy_meters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Parameters holding at least `min_share` of all readings, with their exact counts.

    Counting is exact and cheap: the per-parameter count is partially
    aggregated in every task before the shuffle, so the shuffle carries one row
    per parameter and task, however hot a parameter is. The total is one
    scalar (a row count Parquet answers from file metadata), so no task ever
    sees all parameters together.
    """
    total = readings.count()
    per_pp = readings.groupBy("ID_PP").agg(F.count(F.lit(1)).alias("rows"))
    return per_pp.where(F.col("rows") >= F.lit(min_share * total))


def distinct_points_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings per day (exact) and distinct reporting parameters (HyperLogLog++ estimate)."""
    return readings.groupBy(F.to_date("DT").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("ID_PP", rsd).alias("points"),
    )


def meter_spikes(readings: DataFrame, factor: float = 100.0, accuracy: int = 10000) -> DataFrame:
    """Readings more than `factor` times their meter's typical (median positive) value.

    The per-meter median is a percentile sketch aggregated map-side, so a hot
    meter costs one sketch per task. The one-row-per-meter result is
    materialised once and joined back to the readings by broadcast, or by a
    salted join when there are too many meters to broadcast.
    """
    positive = readings.where(F.col("Val") > 0)
    typical = positive.groupBy("ID_PP").agg(F.percentile_approx("Val", 0.5, accuracy).alias("typical"))
    return (
        join_derived(positive, typical, ["ID_PP"], "inner")
        .where(F.col("Val") > F.lit(factor) * F.col("typical"))
        .select("ID_PP", "DT", "Val", "typical", (F.col("Val") / F.col("typical")).alias("ratio"))
    )


def clean_labels(
    points: DataFrame,
    params: DataFrame,
    readings: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    days: int = HISTORY_DAYS,
    factor: float = 20.0,
) -> DataFrame:
    """Hourly labels with resent, corrected and spiking readings resolved: fact beside clean_fact.

    Readings of one parameter and moment are one interval, worth its greatest
    value that is no spike: one above `factor` times the parameter's median
    positive value. An hour in which an interval has nothing but spikes has no
    clean label. `repeats`, `corrections` and `spikes` count the intervals
    concerned. The exact median holds one entry for each distinct reading of a
    parameter within `days`, which its measuring interval bounds.
    """
    recent = readings.where(F.col("DT") >= lookback_start(as_of, days))
    values = recent.groupBy("ID_PP", "DT", "Val").agg(F.count(F.lit(1)).alias("n"))
    typical = values.where(F.col("Val") > 0).groupBy("ID_PP").agg(F.percentile("Val", F.lit(0.5)).alias("typical"))
    spike = F.coalesce(F.col("Val") > F.lit(factor) * F.col("typical"), F.lit(False))
    sound = F.when(~spike, F.col("Val"))
    intervals = join_derived(values, typical, ["ID_PP"], "left").groupBy("ID_PP", "DT").agg(
        F.sum(F.col("Val") * F.col("n")).alias("total"),
        F.max(sound).alias("worth"),
        F.max(F.when(F.col("Val").isNotNull(), F.col("n"))).alias("sent"),
        (F.min(sound) < F.max(sound)).alias("corrected"),
        F.max(spike).alias("spiked"),
    )
    # A parameter listed twice feeds its station twice, as in the hourly actuals.
    pmap = generation_point_map(points, params).groupBy("ID_PP", "gtp").agg(F.count(F.lit(1)).alias("copies"))
    return (
        intervals.join(broadcast_if_small(pmap), "ID_PP")
        .groupBy("gtp", hour_floor("DT").alias("_hour"))
        .agg(
            F.min("DT").alias("dt"),
            F.sum(F.col("total") * F.col("copies")).alias("_total"),
            F.sum("worth").alias("_worth"),
            F.count_if(F.col("spiked") & F.col("worth").isNull()).alias("_lost"),
            F.count_if(F.col("sent") * F.col("copies") > 1).alias("repeats"),
            F.count_if("corrected").alias("corrections"),
            F.count_if("spiked").alias("spikes"),
        )
        .select("gtp", "dt", round_actuals("_total").alias("fact"),
                F.when(F.col("_lost") == 0, round_actuals("_worth")).alias("clean_fact"),
                "repeats", "corrections", "spikes")
    )
