"""Shared inputs of the job plans: table readers and the derived datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.config import DEFAULT_AS_OF, HISTORY_DAYS
from pvforecast.operators import datasets, meters
from pvforecast.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str, raw: bool = False) -> DataFrame:
    return read_table(spark, data_dir, name, raw)


def actuals(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS,
            replay: bool = False) -> DataFrame:
    """Hourly metered output per station over `days` days from the meter tables in `data_dir`.

    A `replay` leaves out readings that came after `as_of`, as if they were not there yet.
    """
    readings = table(spark, data_dir, "point_mains")
    return meters.build_actuals(
        table(spark, data_dir, "points"),
        table(spark, data_dir, "point_params"),
        readings.where(F.col("DT") <= F.lit(as_of).cast("timestamp_ntz")) if replay else readings,
        as_of,
        days,
    )


def training(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, weather: DataFrame | None = None,
             days: int = HISTORY_DAYS, replay: bool = False) -> DataFrame:
    """Training rows with metered output of the last `days` days; see `actuals` for `replay`."""
    return datasets.training_set(
        table(spark, data_dir, "stations"),
        weather if weather is not None else table(spark, data_dir, "weather_vintages"),
        actuals(spark, data_dir, as_of, days, replay),
        as_of,
    )


def scoring(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, weather: DataFrame | None = None) -> DataFrame:
    return datasets.scoring_set(
        table(spark, data_dir, "stations"),
        weather if weather is not None else table(spark, data_dir, "weather_vintages"),
        as_of,
    )
