"""Streaming jobs run to completion over what has arrived (trigger `availableNow`).

Each call uses a fresh folder under the shared checkpoint folder; running the
same job again with the same `out_dir` resumes from its checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvforecast.config import DEFAULT_AS_OF
from pvforecast.sources.workspace import workspace
from pvforecast.streaming import jobs


def streaming_hourly_actuals(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly actuals kept current from the meter-reading stream."""
    return jobs.stream_hourly_actuals(spark, data_dir, workspace(spark, "stream_actuals", fresh=True), as_of)


def streaming_latest_vintage(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest forecast vintage per station-hour kept current from the archive stream."""
    return jobs.stream_latest_vintage(spark, data_dir, workspace(spark, "stream_latest", fresh=True), as_of)


def streaming_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running archive rows and stations per load date."""
    return jobs.stream_load_audit(spark, data_dir, workspace(spark, "stream_audit", fresh=True))


def streaming_weather_ingest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Archive rows appended as weather responses land."""
    return jobs.stream_weather_ingest(spark, data_dir, workspace(spark, "stream_ingest", fresh=True), as_of)
