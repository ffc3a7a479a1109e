"""Declared schemas of every table the workflow reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

from pvforecast.config import ARCHIVE_COLUMNS, MEASURES

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATIONS = _struct(("gtp", _S), ("lat", _S), ("lng", _S), ("def_power", _D))
POINTS = _struct(("ID_Point", _L), ("PointName", _S))
POINT_PARAMS = _struct(("ID_PP", _L), ("ID_Point", _L), ("ID_Param", _I))
POINT_MAINS = _struct(("ID_PP", _L), ("DT", _TS), ("Val", _D))
ACTUALS = _struct(("gtp", _S), ("dt", _TS), ("fact", _D))
GENERATION_FORECAST = _struct(
    ("gtp", _S), ("dt", _TS), ("id_foreca", _S), ("load_time", _TS), ("value", _D)
)
WEATHER_PAYLOADS = _struct(
    ("payload_id", _L), ("gtp", _S), ("fetched_at", _TS), ("status", _I),
    ("body", _S), ("error", _S),
)

_ARCHIVE_TYPES = {
    "gtp": _S, "datetime": _TS, "tzoffset": _D, "datetime_msc": _TS, "loadtime": _TS,
    "sunrise": _S, "sunset": _S, "preciptype": _S, "conditions": _S,
    **{m: _D for m in MEASURES},
}
WEATHER_VINTAGES = _struct(*((c, _ARCHIVE_TYPES[c]) for c in ARCHIVE_COLUMNS))

TABLE_SCHEMAS = {
    "stations": STATIONS,
    "points": POINTS,
    "point_params": POINT_PARAMS,
    "point_mains": POINT_MAINS,
    "weather_vintages": WEATHER_VINTAGES,
    "weather_payloads": WEATHER_PAYLOADS,
    "generation_forecast": GENERATION_FORECAST,
}

# Body of a weather-service response. `solarenergy` is read as text because the
# service sometimes sends a blank string; every other measure is numeric.
_HOUR_FIELDS = ", ".join(
    ["datetime: string"]
    + [f"{m}: {'string' if m == 'solarenergy' else 'double'}" for m in MEASURES if m != "severerisk"]
    + ["severerisk: double", "preciptype: array<string>", "conditions: string"]
)
PAYLOAD_BODY_DDL = (
    "tzoffset double, "
    "days array<struct<datetime: string, sunrise: string, sunset: string, "
    f"hours: array<struct<{_HOUR_FIELDS}>>>>"
)
