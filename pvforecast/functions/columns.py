"""Column expressions used across the workflow.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvforecast.config import (
    ACTUALS_ROUND_SCALE,
    CAPACITY_SCALE,
    FORECAST_FAMILIES,
    MARKET_UTC_OFFSET_HOURS,
    STATION_CODE_DIGITS,
    UPLIFT_FACTOR,
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- time -------------------------------------------------------------------


def ts(value: str) -> Column:
    """A naive (zone-free) timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def day_start(as_of: str, days: int = 0) -> Column:
    """Midnight of the date of `as_of`, shifted by `days`, as a naive timestamp."""
    return F.date_add(ts(as_of).cast("date"), days).cast("timestamp_ntz")


def hour_floor(col: Column | str) -> Column:
    """The clock hour of a naive timestamp, independent of the session time zone."""
    c = _c(col)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def local_timestamp(day: Column | str, time: Column | str) -> Column:
    """Join a `yyyy-MM-dd` date text and an `HH:mm:ss` time text into a naive timestamp."""
    return F.try_to_timestamp(
        F.concat_ws(" ", _c(day), _c(time)), F.lit("yyyy-MM-dd HH:mm:ss")
    ).cast("timestamp_ntz")


def to_market_time(
    local: Column | str, tzoffset: Column | str, market_offset: float = MARKET_UTC_OFFSET_HOURS
) -> Column:
    """Shift a station-local time to market time: local - (tzoffset - market) hours.

    Fractional offsets (half-hour zones) are kept to the second.
    """
    seconds = ((_c(tzoffset) - F.lit(market_offset)) * F.lit(3600)).cast("decimal(18,6)")
    return _c(local) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


# --- weather cleaning ---------------------------------------------------------


def flatten_preciptype(arr: Column | str) -> Column:
    """`["rain","snow"]` -> `rain,snow`; a null or empty list -> the text `None`."""
    joined = F.array_join(_c(arr), ",")
    return F.when(joined.isNull() | (joined == ""), F.lit("None")).otherwise(joined)


def clean_solarenergy(col: Column | str) -> Column:
    """Solar energy sent as text: blank or null -> 0.0, else its number."""
    parsed = F.trim(_c(col).cast("string")).try_cast("double")
    return F.coalesce(F.when(F.isnan(parsed), None).otherwise(parsed), F.lit(0.0))


def normalize_coordinate(col: Column | str) -> Column:
    """Replace every decimal comma by a point; nothing else changes."""
    return F.translate(_c(col).cast("string"), ",", ".")


def parse_coordinate(col: Column | str, limit: float) -> Column:
    """A coordinate text read as a number, null when unreadable or beyond +-limit."""
    value = F.trim(normalize_coordinate(col)).try_cast("double")
    ok = value.between(-limit, limit) & ~F.isnan(value)
    return F.when(ok, value)


# --- stations and meters -----------------------------------------------------


def is_forecast_family(gtp: Column | str, families=FORECAST_FAMILIES) -> Column:
    """True when the code contains any forecast family, literally and case-sensitively."""
    return reduce(lambda a, b: a | b, [_c(gtp).contains(f) for f in families])


def extract_station_code(name: Column | str) -> Column:
    """The 8 characters before the last one of a point name with trailing blanks removed.

    `Генерация СЭС A {GVIE0123}  ` -> `GVIE0123`.
    """
    trimmed = F.rtrim(_c(name))
    start = F.length(trimmed) - F.lit(8)
    return F.when(start >= 1, trimmed.substr(start, F.lit(8)))


def family(gtp: Column | str) -> Column:
    """The family of a station: the first four characters of its code."""
    return F.substring(_c(gtp), 1, 4)


def round_actuals(col: Column | str, scale: int = ACTUALS_ROUND_SCALE) -> Column:
    """Round to a multiple of 10**-scale with halves to even; zero is never negative.

    Rounding to six decimals first removes the noise of floating-point sums, so
    a half is a half in whatever order its parts were added.
    """
    return F.bround(F.round(_c(col), 6), scale) + F.lit(0.0)


def scale_capacity(col: Column | str, factor: float = CAPACITY_SCALE) -> Column:
    """Installed capacity in MW -> kW."""
    return _c(col) * F.lit(factor)


def encode_station(gtp: Column | str, digits=STATION_CODE_DIGITS) -> Column:
    """Replace family prefixes by digits, in order, and read the result as an integer.

    `GVIE0123` -> 10123, `GKZV0004` -> 40004, `GKZ00002` -> 200002; an unknown
    prefix gives null.
    """
    out = _c(gtp)
    for prefix, digit in digits:
        out = F.replace(out, F.lit(prefix), F.lit(digit))
    return out.try_cast("int")


# --- forecast post-processing ---------------------------------------------------


def stand_in_prediction(radiation: Column | str = "solarradiation") -> Column:
    """A model-free prediction from forecast radiation, used to check post-processing."""
    return F.coalesce(_c(radiation), F.lit(0.0)) * F.lit(100.0) - F.lit(1000.0)


def apply_uplift(col: Column | str, factor: float = UPLIFT_FACTOR) -> Column:
    return _c(col) * F.lit(factor)


def clamp_forecast(v: Column | str, cap: Column | str, capacity: Column | str) -> Column:
    """Row-wise minimum of prediction, cap and capacity, then negatives -> 0."""
    return F.greatest(F.least(_c(v), _c(cap), _c(capacity)), F.lit(0.0))


def mark_false_zeros(v: Column | str, cap: Column | str) -> Column:
    """A zero where the station has produced at this hour becomes a gap."""
    return F.when((_c(v) == 0) & (_c(cap) > 0), F.lit(None).cast("double")).otherwise(_c(v))


def final_cap(v: Column | str, cap: Column | str) -> Column:
    """Minimum with the cap, skipping nulls: a gap left unfilled takes the cap."""
    return F.least(_c(v), _c(cap))
