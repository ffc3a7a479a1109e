"""Reading the workflow's tables.

Tables are Parquet datasets named after the table inside a data folder, or a
JDBC table. Reads declare their schema, so no job is spent on inference and a
missing column fails at once. Column selection and filters applied afterwards
reach the Parquet scan (`ReadSchema`, `PushedFilters`).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvforecast.functions.columns import day_start
from pvforecast.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes null, so every aggregate and clamp skips it as missing.

    Spark orders NaN above every number (`greatest(NaN, 0)` is NaN), whereas
    the workflow treats NaN as a missing value.
    """
    cols = [
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, raw: bool = False) -> DataFrame:
    """Read one of the workflow's tables from `data_dir` with its declared schema.

    NaN reads as null, except with `raw`, for jobs that write rows back unchanged
    or whose filters must reach the scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return df if raw else nan_as_null(df)


def scan_table(
    spark: SparkSession, source: str, name: str, columns: Iterable[str] | None = None,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read named columns of a table from a Parquet folder or, with `jdbc_options`, a database.

    `source` is the data folder for Parquet, or the JDBC URL.
    """
    if jdbc_options is not None:
        df = (
            spark.read.format("jdbc")
            .option("url", source)
            .option("dbtable", name)
            .option("preferTimestampNTZ", "true")
            .options(**jdbc_options)
            .load()
        )
    else:
        df = read_table(spark, source, name)
    return df.select(*columns) if columns else df


def time_ranges(first: datetime, last: datetime, partitions: int) -> list[str]:
    """Conditions on DT that cut the readings from `first` to `last` into equal spans, without gap or overlap."""
    cuts = [f"'{(first + (last - first) * k / partitions).replace(microsecond=0)}'" for k in range(1, partitions)]
    if not cuts:
        return ["1 = 1"]
    return [f"DT < {cuts[0]} OR DT IS NULL", *(f"DT >= {a} AND DT < {b}" for a, b in pairwise(cuts)), f"DT >= {cuts[-1]}"]


def scan_meter_readings(
    spark: SparkSession, url: str, table: str = "PointMains", partitions: int = 64,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read meter readings from a database in `partitions` parallel scans.

    The scans divide the time that the table spans, so that a meter with very
    many readings is spread over all of them.
    """
    properties = {"preferTimestampNTZ": "true", **(options or {})}
    span = spark.read.jdbc(url, f"(SELECT MIN(DT) AS a, MAX(DT) AS b FROM {table}) span", properties=properties).first()
    ranges = ["1 = 1"] if span["a"] is None else time_ranges(span["a"], span["b"], partitions)
    return spark.read.jdbc(url, table, predicates=ranges, properties=properties).select(
        "ID_PP", F.col("DT").cast("timestamp_ntz").alias("DT"), F.col("Val").cast("double").alias("Val"))


def lookback_start(as_of: str, days: int) -> Column:
    """Midnight `days` days before the date of `as_of`."""
    return day_start(as_of, -days)


def scan_lookback(df: DataFrame, time_col: str, as_of: str, days: int = 365) -> DataFrame:
    """Keep rows from midnight `days` days before the date of `as_of` onwards."""
    return df.where(F.col(time_col) >= lookback_start(as_of, days))
