"""The weather archive stored station by station, in time order.

The archive is one bucketed table. All rows of a station lie in one bucket,
sorted by time, and an append adds files to the buckets without touching the old
ones. Spark knows the layout, so ranking, grouping and joining by station read
the archive without a shuffle. A download adds at most 72 rows to a station, so
no station outgrows the others.

Rows become visible when their append is complete: each carries the mark of its
attempt, and readers take the attempts that the log names. An append that was
stopped can simply be run again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.config import ARCHIVE_COLUMNS
from pvforecast.schemas import WEATHER_VINTAGES
from pvforecast.sources.sinks import read_parquet_if_exists

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8

_LAYOUT = "buckets int"
_LOG = "load string, attempt string"


def buckets_for(rows: int) -> int:
    """Buckets for an archive expected to reach `rows` rows."""
    return max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET))


@contextmanager
def joins_by_station(spark: SparkSession) -> Iterator[None]:
    """Let joins on station and hour keep a grouping by station alone, for actions run inside.

    Spark otherwise shuffles both sides again, by both keys. The setting changes
    plans, never results.
    """
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


class StationArchive:
    """The archive kept in the shared folder `root`.

    The number of buckets is fixed when the archive is first opened; later
    values of `buckets` have no effect.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = MIN_BUCKETS) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        layout = read_parquet_if_exists(spark, f"{self.root}/layout", _LAYOUT).agg(F.min("buckets")).first()[0]
        if layout is None:
            spark.createDataFrame([(buckets,)], _LAYOUT).coalesce(1).write.parquet(f"{self.root}/layout")
        self.buckets = layout or buckets
        self.name = f"station_archive_{hashlib.sha1(self.root.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in WEATHER_VINTAGES)
        location = f"{self.root}/rows".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {_LOG}) USING parquet "
                  f"CLUSTERED BY (gtp) SORTED BY (gtp, datetime_msc) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def loads(self) -> dict[str, str]:
        """The attempt that completed each load. Of two complete attempts at one load, the same one always counts."""
        log = read_parquet_if_exists(self.spark, f"{self.root}/loads", _LOG)
        return {r["load"]: r["attempt"] for r in log.groupBy("load").agg(F.min("attempt").alias("attempt")).collect()}  # one row a load

    def append(self, rows: DataFrame, load: str) -> None:
        """Add archive rows under the name `load`; a load that is already complete changes nothing."""
        if load in self.loads():
            return
        attempt = uuid.uuid4().hex
        marked = rows.select(*ARCHIVE_COLUMNS, F.lit(load).alias("load"), F.lit(attempt).alias("attempt"))
        marked.repartition(self.buckets, "gtp").write.insertInto(self.name)  # one file a bucket
        self.spark.createDataFrame([(load, attempt)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    def read(self, with_load: bool = False) -> DataFrame:
        """The 25 archive columns of all complete loads and, if asked for, the `load` each row came with."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name).where(F.col("attempt").isin(list(self.loads().values())))
        return rows.select(*ARCHIVE_COLUMNS, *(["load"] if with_load else []))
