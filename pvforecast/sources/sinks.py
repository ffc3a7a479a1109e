"""Writing tables: appends with a load report, and replacement by versions.

Writes never delete: appends add files, and a replacement adds a new version
folder that readers resolve to the newest. A lost executor or a stopped job
therefore never leaves a table without its previous contents.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """What a write added: rows and distinct stations."""

    table: str
    rows: int
    stations: int


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_parquet_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at `path`, or an empty frame of `schema` when there is none yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def load_report(df: DataFrame, table: str, key: str = "gtp") -> LoadReport:
    """Count rows and distinct stations of `df` in one aggregate."""
    row = df.agg(F.count(F.lit(1)).alias("r"), F.count_distinct(key).alias("s")).first()
    report = LoadReport(table, int(row["r"]), int(row["s"]))
    log.info("wrote %s rows for %s stations to %s", report.rows, report.stations, table)
    return report


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), key: str = "gtp",
                 batch_size: int | None = None, report: bool = True) -> LoadReport | None:
    """Append `df` to the Parquet table at `path` and report rows and stations written.

    The rows are persisted for the duration of the write so that the report
    counts exactly what was written without recomputing the input.
    `batch_size` caps rows per output file.
    """
    staged = df.persist() if report else df
    try:
        writer = staged.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if batch_size:
            writer = writer.option("maxRecordsPerFile", batch_size)
        writer.parquet(path)
        return load_report(staged, path, key) if report else None
    finally:
        if report:
            staged.unpersist()


VERSION = "version"
COMPLETE = "complete"
COMPLETE_SCHEMA = "name string, batch string"


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), batch: str | None = None) -> str:
    """Write `df` as a new version of the table at `root` and return the version's folder.

    Nothing is deleted: a version is a new folder `root/version=<time>-<id>`,
    and readers take the newest complete one (`read_latest`). Old versions stay
    until an operator removes them, so a replacement computed from the current
    version never destroys its own input, and a stopped write leaves the
    current version in place. `batch` names what the version merged into the one
    before (see `has_batch`); it is recorded in the same step that makes the version count.
    """
    name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{VERSION}={name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    complete = df.sparkSession.createDataFrame([(name, batch)], COMPLETE_SCHEMA)
    complete.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{COMPLETE}")
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version of the table at `root`, or None.

    A version counts once its name is recorded, after all of its files are in
    place. Only these names are read, never the versions' files.
    """
    root = root.rstrip("/")
    name = read_parquet_if_exists(spark, f"{root}/{COMPLETE}", COMPLETE_SCHEMA).agg(F.max("name")).first()[0]
    return f"{root}/{VERSION}={name}" if name else None


def has_batch(spark: SparkSession, root: str, batch: str) -> bool:
    """True when a complete version of the table at `root` has merged the batch of this name."""
    return not read_parquet_if_exists(spark, f"{root.rstrip('/')}/{COMPLETE}", COMPLETE_SCHEMA).where(F.col("batch") == batch).isEmpty()


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest version of the table at `root` (None when it has none)."""
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def replace_table(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), batch: str | None = None) -> str:
    """Replace the table at `root` with `df` by writing a new version; returns its folder."""
    return write_version(df, root, partition_by, batch)
