"""Shared pieces of the SQL statements kept beside each job.

Each job module carries a plain-SQL statement of what it computes (DuckDB
dialect, tables as views under their own names). The statements serve as
independent checks of the DataFrame plans; these helpers spell the shared
literals once.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pvforecast.config import DEFAULT_AS_OF, EXCLUDED_METER_STATIONS

AS_OF = DEFAULT_AS_OF
_D = datetime.fromisoformat(DEFAULT_AS_OF).date()


def as_of_sql() -> str:
    return f"TIMESTAMP '{AS_OF}'"


def day_sql(offset: int) -> str:
    """Midnight of D + offset days."""
    return f"TIMESTAMP '{_D + timedelta(days=offset)} 00:00:00'"


def date_sql(offset: int) -> str:
    d: date = _D + timedelta(days=offset)
    return f"DATE '{d}'"


_NOT_EXCLUDED = "\n    AND ".join(f"p.PointName NOT LIKE '%{c}%'" for c in EXCLUDED_METER_STATIONS)

GENERATION_POINTS_SQL = f"""
  SELECT pp.ID_PP, pp.ID_Point,
         CASE WHEN length(rtrim(p.PointName)) - 8 >= 1
              THEN substr(rtrim(p.PointName), length(rtrim(p.PointName)) - 8, 8) END AS gtp
  FROM point_params pp JOIN points p ON pp.ID_Point = p.ID_Point
  WHERE pp.ID_Param = 153 AND p.PointName LIKE 'Генерация%{{G%'
    AND {_NOT_EXCLUDED}
"""

HOURLY_ACTUALS_SQL = f"""
  SELECT g.gtp, min(m.DT) AS dt, round_even(round(sum(m.Val), 6), -2) + 0.0 AS fact
  FROM point_mains m JOIN ({GENERATION_POINTS_SQL}) g ON m.ID_PP = g.ID_PP
  WHERE m.DT >= {day_sql(-365)}
  GROUP BY g.gtp, date_trunc('hour', m.DT)
"""

FORECAST_CAPACITY_SQL = """
  SELECT gtp, def_power * 1000.0 AS def_power FROM stations
  WHERE contains(gtp, 'GVIE') OR contains(gtp, 'GKZ0') OR contains(gtp, 'GROZ')
"""

ARCHIVE_COLS = (
    "gtp, datetime, tzoffset, datetime_msc, loadtime, sunrise, sunset, temp, dew, humidity, precip, "
    "precipprob, preciptype, snow, snowdepth, windgust, windspeed, pressure, cloudcover, visibility, "
    "solarradiation, solarenergy, uvindex, severerisk, conditions"
)
MEASURE_COLS = (
    "temp, dew, humidity, precip, precipprob, snow, snowdepth, windgust, windspeed, pressure, "
    "cloudcover, visibility, solarradiation, solarenergy, uvindex, severerisk"
)

LATEST_VINTAGE_SQL = f"""
  SELECT {ARCHIVE_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY gtp, datetime_msc ORDER BY loadtime DESC,
                                 hash({ARCHIVE_COLS}) DESC) AS rn
    FROM weather_vintages
    WHERE loadtime >= {day_sql(-365)} AND loadtime <= {as_of_sql()}
  ) WHERE rn = 1
"""

TRAINING_SET_SQL = f"""
  SELECT w.gtp, w.tzoffset, w.datetime_msc, {', '.join('w.' + c.strip() for c in MEASURE_COLS.split(','))},
         w.preciptype, w.conditions, CAST(hour(w.datetime_msc) AS INTEGER) AS hour,
         CAST(month(w.datetime_msc) AS INTEGER) AS month, c.def_power, a.fact
  FROM ({LATEST_VINTAGE_SQL}) w
  JOIN ({HOURLY_ACTUALS_SQL}) a ON a.gtp = w.gtp AND a.dt = w.datetime_msc
  LEFT JOIN ({FORECAST_CAPACITY_SQL}) c ON c.gtp = w.gtp
  WHERE w.datetime_msc <= {as_of_sql()} AND a.fact IS NOT NULL
"""

SCORING_SET_SQL = f"""
  SELECT w.gtp, w.tzoffset, w.datetime_msc, w.loadtime, w.sunrise, w.sunset,
         {', '.join('w.' + c.strip() for c in MEASURE_COLS.split(','))},
         w.preciptype, w.conditions, CAST(hour(w.datetime_msc) AS INTEGER) AS hour,
         CAST(month(w.datetime_msc) AS INTEGER) AS month, c.def_power
  FROM ({LATEST_VINTAGE_SQL}) w
  LEFT JOIN ({FORECAST_CAPACITY_SQL}) c ON c.gtp = w.gtp
  WHERE w.datetime_msc BETWEEN {day_sql(1)} AND {day_sql(3)}
"""

CURRENT_FORECASTS_SQL = """
  SELECT gtp, dt, id_foreca, load_time, value, runs FROM (
    SELECT *, row_number() OVER (PARTITION BY gtp, dt, id_foreca
                                 ORDER BY load_time DESC, value DESC NULLS LAST) AS rn,
              count(*) OVER (PARTITION BY gtp, dt, id_foreca) AS runs
    FROM generation_forecast
  ) WHERE rn = 1
"""
