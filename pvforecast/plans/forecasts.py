"""Jobs over stored generation forecasts: current rows, revisions and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvforecast.config import DEFAULT_AS_OF
from pvforecast.operators import forecasts as ops
from pvforecast.operators.weather import latest_vintage_as_of
from pvforecast.plans.common import actuals, table
from pvforecast.plans.sql import CURRENT_FORECASTS_SQL, HOURLY_ACTUALS_SQL, LATEST_VINTAGE_SQL

_A = f"({HOURLY_ACTUALS_SQL})"
_C = f"({CURRENT_FORECASTS_SQL})"


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "generation_forecast")


def forecast_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each stored forecast between its first and last run."""
    return ops.forecast_revision(_forecasts(spark, data_dir))


FORECAST_REVISION_SQL = """
SELECT gtp, dt, id_foreca, count(DISTINCT load_time) AS runs,
       arg_min_null(value, (load_time, -coalesce(value, '-inf'::DOUBLE))) AS first_value,
       arg_max_null(value, (load_time, coalesce(value, '-inf'::DOUBLE))) AS last_value,
       arg_max_null(value, (load_time, coalesce(value, '-inf'::DOUBLE)))
         - arg_min_null(value, (load_time, -coalesce(value, '-inf'::DOUBLE))) AS change
FROM generation_forecast GROUP BY gtp, dt, id_foreca HAVING count(DISTINCT load_time) >= 2
"""


def forecast_accuracy_by_station(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Errors of the station model's current forecasts per station."""
    return ops.accuracy_by_station(ops.current_forecasts(_forecasts(spark, data_dir)), actuals(spark, data_dir, as_of))


_ERRS = """count(*) AS n, avg(abs(c.value - a.fact)) AS mae, sqrt(avg((c.value - a.fact) ^ 2)) AS rmse,
       avg(c.value - a.fact) AS bias"""

FORECAST_ACCURACY_BY_STATION_SQL = f"""
SELECT c.gtp, {_ERRS},
       sum(abs(c.value - a.fact)) / CASE WHEN sum(a.fact) > 0 THEN sum(a.fact) END AS wape
FROM {_C} c JOIN {_A} a ON a.gtp = c.gtp AND a.dt = c.dt
WHERE c.id_foreca = '18' AND c.value IS NOT NULL AND a.fact IS NOT NULL GROUP BY c.gtp
"""


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Errors of every stored run by source and lead day."""
    return ops.accuracy_by_lead(_forecasts(spark, data_dir), actuals(spark, data_dir, as_of))


FORECAST_ACCURACY_BY_LEAD_SQL = f"""
SELECT c.id_foreca, CAST(date_diff('day', CAST(c.load_time AS DATE), CAST(c.dt AS DATE)) AS INTEGER) AS lead_day,
       {_ERRS}
FROM generation_forecast c JOIN {_A} a ON a.gtp = c.gtp AND a.dt = c.dt
WHERE c.value IS NOT NULL AND a.fact IS NOT NULL GROUP BY 1, 2
"""


def forecast_bias_by_hour(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Over- or under-forecasting of the station model by hour of day."""
    return ops.bias_by_hour(ops.current_forecasts(_forecasts(spark, data_dir)), actuals(spark, data_dir, as_of))


FORECAST_BIAS_BY_HOUR_SQL = f"""
SELECT CAST(hour(c.dt) AS INTEGER) AS hour, {_ERRS}
FROM {_C} c JOIN {_A} a ON a.gtp = c.gtp AND a.dt = c.dt
WHERE c.id_foreca = '18' AND c.value IS NOT NULL AND a.fact IS NOT NULL GROUP BY 1
"""


def forecast_source_comparison(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Errors per source on the station-hours every source covers."""
    fc = _forecasts(spark, data_dir)
    return ops.source_comparison(ops.current_forecasts(fc), fc, actuals(spark, data_dir, as_of))


FORECAST_SOURCE_COMPARISON_SQL = f"""
WITH p AS (
  SELECT c.gtp, c.dt, c.id_foreca, c.value, a.fact FROM {_C} c JOIN {_A} a ON a.gtp = c.gtp AND a.dt = c.dt
  WHERE c.value IS NOT NULL AND a.fact IS NOT NULL
), k AS (
  SELECT gtp, dt FROM p GROUP BY gtp, dt
  HAVING count(DISTINCT id_foreca) = (SELECT count(DISTINCT id_foreca) FROM generation_forecast)
)
SELECT c.id_foreca, count(*) AS n, avg(abs(c.value - c.fact)) AS mae, sqrt(avg((c.value - c.fact) ^ 2)) AS rmse,
       avg(c.value - c.fact) AS bias
FROM p c JOIN k USING (gtp, dt) GROUP BY c.id_foreca
"""


def station_hour_history(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One analysis table of each station's hours: output, weather, both forecasts and capacity side by side."""
    weather = latest_vintage_as_of(table(spark, data_dir, "weather_vintages"), as_of,
                                   columns=("temp", "cloudcover", "solarradiation"))
    return ops.station_hours(actuals(spark, data_dir, as_of), weather,
                             ops.current_forecasts(_forecasts(spark, data_dir)), table(spark, data_dir, "stations"))


STATION_HOUR_HISTORY_SQL = f"""
WITH a AS (SELECT gtp, date_trunc('hour', dt) AS dt, fact FROM {_A}),
w AS (SELECT gtp, datetime_msc AS dt, loadtime, temp, cloudcover, solarradiation FROM ({LATEST_VINTAGE_SQL})),
f AS (SELECT gtp, dt, value FROM {_C} WHERE id_foreca = '18'),
o AS (SELECT gtp, dt, value FROM {_C} WHERE id_foreca = '7'),
k AS (SELECT gtp, dt FROM a UNION SELECT gtp, dt FROM w UNION SELECT gtp, dt FROM f UNION SELECT gtp, dt FROM o)
SELECT k.gtp, k.dt, a.fact, w.loadtime AS weather_loadtime, w.temp, w.cloudcover, w.solarradiation,
       f.value AS forecast, o.value AS other_forecast, s.def_power * 1000 AS capacity_kw
FROM k
LEFT JOIN a ON a.gtp IS NOT DISTINCT FROM k.gtp AND a.dt IS NOT DISTINCT FROM k.dt
LEFT JOIN w ON w.gtp IS NOT DISTINCT FROM k.gtp AND w.dt IS NOT DISTINCT FROM k.dt
LEFT JOIN f ON f.gtp IS NOT DISTINCT FROM k.gtp AND f.dt IS NOT DISTINCT FROM k.dt
LEFT JOIN o ON o.gtp IS NOT DISTINCT FROM k.gtp AND o.dt IS NOT DISTINCT FROM k.dt
LEFT JOIN stations s ON s.gtp = k.gtp
"""
