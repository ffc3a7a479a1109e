"""Jobs over the meter tables: hourly actuals, point mapping and reading quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvforecast.config import DEFAULT_AS_OF
from pvforecast.operators import meters as ops
from pvforecast.plans.common import actuals, table
from pvforecast.plans.sql import GENERATION_POINTS_SQL, HOURLY_ACTUALS_SQL, as_of_sql, day_sql


def build_actuals(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly metered output per station: the model's label."""
    return actuals(spark, data_dir, as_of)


BUILD_ACTUALS_SQL = f"SELECT * FROM ({HOURLY_ACTUALS_SQL})"


def meter_point_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation metering parameters with their station code and registry membership."""
    return ops.meter_point_map(
        table(spark, data_dir, "points"), table(spark, data_dir, "point_params"), table(spark, data_dir, "stations")
    )


METER_POINT_MAP_SQL = f"""
SELECT g.ID_PP, g.ID_Point, g.gtp, g.gtp IN (SELECT gtp FROM stations) AS in_registry
FROM ({GENERATION_POINTS_SQL}) g
"""


def stations_without_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast stations that no generation meter feeds."""
    return ops.stations_without_meters(
        table(spark, data_dir, "stations"), table(spark, data_dir, "points"), table(spark, data_dir, "point_params")
    )


STATIONS_WITHOUT_METERS_SQL = f"""
SELECT s.gtp, s.def_power,
       s.gtp IN ('GVIE0001','GVIE0012','GVIE0416','GVIE0167','GVIE0007','GVIE0987','GVIE0988',
                 'GVIE0989','GVIE0991','GVIE0994','GVIE1372') AS excluded
FROM stations s
WHERE (contains(s.gtp, 'GVIE') OR contains(s.gtp, 'GKZ0') OR contains(s.gtp, 'GROZ'))
  AND NOT EXISTS (SELECT 1 FROM ({GENERATION_POINTS_SQL}) g WHERE g.gtp = s.gtp)
"""


def meter_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the collector sent more than once."""
    return ops.meter_duplicates(table(spark, data_dir, "point_mains"))


METER_DUPLICATES_SQL = """
SELECT ID_PP, DT, Val, count(*) AS copies FROM point_mains GROUP BY ID_PP, DT, Val HAVING count(*) > 1
"""


def meter_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals reported with conflicting values."""
    return ops.meter_corrections(table(spark, data_dir, "point_mains"))


METER_CORRECTIONS_SQL = """
SELECT ID_PP, DT, count(DISTINCT Val) AS n_values, min(Val) AS min_val, max(Val) AS max_val, count(*) AS rows
FROM point_mains GROUP BY ID_PP, DT HAVING count(DISTINCT Val) >= 2
"""


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps over two hours in each meter's reading series."""
    return ops.meter_gaps(table(spark, data_dir, "point_mains"))


METER_GAPS_SQL = """
SELECT ID_PP, gap_start, gap_end, gap_hours FROM (
  SELECT ID_PP, lag(DT) OVER (PARTITION BY ID_PP ORDER BY DT) AS gap_start, DT AS gap_end,
         epoch_us(DT - lag(DT) OVER (PARTITION BY ID_PP ORDER BY DT)) / 3.6e9 AS gap_hours
  FROM (SELECT DISTINCT ID_PP, DT FROM point_mains WHERE DT IS NOT NULL)
) WHERE gap_hours > 2
"""


def stale_meters(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Parameters without a reading in the day before the run moment."""
    return ops.stale_meters(table(spark, data_dir, "point_params"), table(spark, data_dir, "point_mains"), as_of)


STALE_METERS_SQL = f"""
SELECT pp.ID_PP, pp.ID_Point, pp.ID_Param, l.last_dt
FROM point_params pp LEFT JOIN (SELECT ID_PP, max(DT) AS last_dt FROM point_mains GROUP BY ID_PP) l
  ON l.ID_PP = pp.ID_PP
WHERE l.last_dt IS NULL OR l.last_dt < {as_of_sql()} - INTERVAL 24 HOUR
"""


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of unknown parameters."""
    return ops.orphan_readings(table(spark, data_dir, "point_mains"), table(spark, data_dir, "point_params"))


ORPHAN_READINGS_SQL = """
SELECT ID_PP, count(*) AS readings, min(DT) AS first_dt, max(DT) AS last_dt
FROM point_mains WHERE ID_PP NOT IN (SELECT ID_PP FROM point_params) GROUP BY ID_PP
"""


def negative_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative readings of generation parameters per parameter."""
    return ops.negative_generation(
        table(spark, data_dir, "points"), table(spark, data_dir, "point_params"),
        table(spark, data_dir, "point_mains", raw=True),
    )


NEGATIVE_GENERATION_SQL = f"""
SELECT m.ID_PP, g.gtp, count(*) AS n_negative, sum(m.Val) AS sum_negative, min(m.Val) AS min_val
FROM point_mains m JOIN ({GENERATION_POINTS_SQL}) g ON g.ID_PP = m.ID_PP
WHERE m.Val < 0 GROUP BY m.ID_PP, g.gtp
"""


def heavy_meters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters producing at least 1% of all readings."""
    return ops.heavy_meters(table(spark, data_dir, "point_mains"))


def distinct_points_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and (estimated) distinct reporting parameters per day."""
    return ops.distinct_points_per_day(table(spark, data_dir, "point_mains"))


def meter_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far above their meter's usual level: corrupt spikes to clean before training."""
    return ops.meter_spikes(table(spark, data_dir, "point_mains"))


HEAVY_METERS_APPROX_SQL = """
SELECT ID_PP, count(*) AS rows FROM point_mains GROUP BY ID_PP
HAVING count(*) >= 0.01 * (SELECT count(*) FROM point_mains)
"""


def label_cleaning(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly labels before and after resolving resends, corrections and spikes, with the number of each."""
    return ops.clean_labels(table(spark, data_dir, "points"), table(spark, data_dir, "point_params"),
                            table(spark, data_dir, "point_mains"), as_of)


LABEL_CLEANING_SQL = f"""
WITH r AS (
  SELECT g.gtp, m.ID_PP, m.DT, CASE WHEN isnan(m.Val) THEN NULL ELSE m.Val END AS v
  FROM point_mains m JOIN ({GENERATION_POINTS_SQL}) g ON g.ID_PP = m.ID_PP WHERE m.DT >= {day_sql(-365)}
), t AS (
  SELECT ID_PP, median(v) AS typical FROM (SELECT DISTINCT ID_PP, DT, v FROM r WHERE v > 0) GROUP BY ID_PP
), s AS (
  SELECT r.*, coalesce(v > 20 * typical, false) AS spike,
         count(v) OVER (PARTITION BY gtp, r.ID_PP, DT, v) AS n
  FROM r LEFT JOIN t ON t.ID_PP = r.ID_PP
), i AS (
  SELECT gtp, ID_PP, DT, sum(v) AS total, max(v) FILTER (NOT spike) AS worth, max(n) > 1 AS repeated,
         count(DISTINCT v) FILTER (NOT spike) > 1 AS corrected, bool_or(spike) AS spiked
  FROM s GROUP BY gtp, ID_PP, DT
)
SELECT gtp, min(DT) AS dt, round_even(round(sum(total), 6), -2) + 0.0 AS fact,
       CASE WHEN NOT bool_or(spiked AND worth IS NULL) THEN round_even(round(sum(worth), 6), -2) + 0.0 END AS clean_fact,
       count(*) FILTER (repeated) AS repeats, count(*) FILTER (corrected) AS corrections, count(*) FILTER (spiked) AS spikes
FROM i GROUP BY gtp, date_trunc('hour', DT)
"""
