"""Structured Streaming versions of the archive and actuals jobs.

Each job reads its table as a file stream, keeps its running state in the
state store under a checkpoint folder, and writes results so that a restart
from the checkpoint neither loses nor repeats a row:

* Aggregates run in update mode. `foreachBatch` appends each micro-batch's
  updated keys to a changelog table, tagged with the batch id. A batch
  replayed after a failure appends the same rows again under the same id; the
  current table is the newest changelog row per key, so the copies collapse.
* The ingest is stateless and uses Spark's Parquet file sink, whose commit log
  makes each micro-batch's files appear exactly once.

Late rows are never dropped: no watermark is set, because a reading arriving
any time later must still change its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvforecast.config import ARCHIVE_COLUMNS, DEFAULT_AS_OF, HISTORY_DAYS
from pvforecast.functions.columns import hour_floor, round_actuals
from pvforecast.operators.joins import broadcast_if_small
from pvforecast.operators.meters import generation_point_map
from pvforecast.operators.weather import archive_window, ingest_rows, payload_quarantine
from pvforecast.schemas import TABLE_SCHEMAS
from pvforecast.sources.sinks import read_latest, write_version
from pvforecast.sources.tables import lookback_start, nan_as_null, read_table, table_path

BATCH_COLUMN = "batch_id"
SNAPSHOT_SUFFIX = "_snapshot"


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table of `data_dir` as a file stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A file stream takes a single file only by a pattern; this one matches the table's own path and no other.
    path = table_path(data_dir, name)
    return nan_as_null(reader.parquet(f"{path[:-1]}[{path[-1]}]"))


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    return write


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk (not on the JVM heap) unless a store is configured.

    The aggregates here have no watermark, so their state grows with the
    number of keys; RocksDB keeps it off-heap and checkpoints it incrementally.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_update_stream(agg: DataFrame, changelog_path: str, checkpoint: str, available_now: bool = True):
    """Start an update-mode aggregate that appends its changed keys per batch to a changelog."""
    use_rocksdb_state(agg.sparkSession)
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_writer(changelog_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _current_rows(spark: SparkSession, changelog_path: str, keys: tuple[str, ...]) -> DataFrame:
    """Newest row per key, with its batch id: the latest snapshot plus the batches after it."""
    log = spark.read.parquet(changelog_path)
    snapshot = read_latest(spark, changelog_path + SNAPSHOT_SUFFIX)
    if snapshot is not None:
        folded_up_to = snapshot.agg(F.max(BATCH_COLUMN)).first()[0]
        log = log.where(F.col(BATCH_COLUMN) > F.lit(folded_up_to)).unionByName(snapshot)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def read_current(spark: SparkSession, changelog_path: str, keys: tuple[str, ...]) -> DataFrame:
    """The newest changelog row per key."""
    return _current_rows(spark, changelog_path, keys).drop(BATCH_COLUMN)


def fold_changelog(spark: SparkSession, changelog_path: str, keys: tuple[str, ...]) -> str:
    """Write the current rows as a snapshot version, so readers skip the batches it covers.

    Readers then read the newest snapshot and only the changelog batches after
    it (pruned by the batch-id partition). Nothing is deleted; old batches and
    snapshots can be removed by an operator once a newer snapshot exists.
    """
    return write_version(_current_rows(spark, changelog_path, keys), changelog_path + SNAPSHOT_SUFFIX)


# --- hourly actuals ----------------------------------------------------------------


def hourly_actuals_updates(readings: DataFrame, points: DataFrame, params: DataFrame,
                           as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    """Streaming rollup state: per station and clock hour, earliest reading time and raw sum."""
    pmap = broadcast_if_small(generation_point_map(points, params).select("ID_PP", "gtp"))
    return (
        readings.where(F.col("DT") >= lookback_start(as_of, days))
        .join(pmap, "ID_PP", "inner")
        .groupBy("gtp", hour_floor("DT").alias("hour_start"))
        .agg(F.min("DT").alias("dt"), F.sum("Val").alias("raw_sum"))
    )


def stream_hourly_actuals(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Keep hourly actuals current from the readings stream; returns the current table."""
    updates = hourly_actuals_updates(
        read_stream(spark, data_dir, "point_mains", files_per_trigger),
        read_table(spark, data_dir, "points"), read_table(spark, data_dir, "point_params"), as_of,
    )
    run_update_stream(updates, f"{out_dir}/changelog", f"{out_dir}/checkpoint")
    return current_hourly_actuals(spark, out_dir)


def current_hourly_actuals(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = read_current(spark, f"{out_dir}/changelog", ("gtp", "hour_start"))
    return cur.select("gtp", "dt", round_actuals("raw_sum").alias("fact"))


# --- latest vintage ----------------------------------------------------------------


def latest_vintage_updates(archive: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    """Streaming state: per station-hour, the archive row with the greatest load time.

    Rows loaded after `as_of` never enter the state, and an older row arriving
    late loses to the newer one already held. Ties go to the greater row hash.
    """
    cols = list(ARCHIVE_COLUMNS)
    ranked = F.struct(F.col("loadtime"), F.xxhash64(*cols).alias("_h"), F.struct(*cols).alias("row"))
    return (
        archive_window(archive, as_of, days)
        .groupBy("gtp", "datetime_msc")
        .agg(F.max(ranked).alias("_best"))
        .select("gtp", "datetime_msc", F.col("_best.row").alias("row"))
    )


def stream_latest_vintage(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF,
                          files_per_trigger: int | None = None) -> DataFrame:
    updates = latest_vintage_updates(read_stream(spark, data_dir, "weather_vintages", files_per_trigger), as_of)
    run_update_stream(updates, f"{out_dir}/changelog", f"{out_dir}/checkpoint")
    cur = read_current(spark, f"{out_dir}/changelog", ("gtp", "datetime_msc"))
    return cur.select(*[F.col(f"row.{c}").alias(c) for c in ARCHIVE_COLUMNS])


# --- load audit --------------------------------------------------------------------


def load_audit_updates(archive: DataFrame) -> DataFrame:
    """Streaming state per load date and station; stations are counted when the state is read."""
    return archive.groupBy(F.to_date("loadtime").alias("load_date"), "gtp").agg(
        F.count(F.lit(1)).alias("rows"), F.min("loadtime").alias("first_load"), F.max("loadtime").alias("last_load")
    )


def stream_load_audit(spark: SparkSession, data_dir: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    updates = load_audit_updates(read_stream(spark, data_dir, "weather_vintages", files_per_trigger))
    run_update_stream(updates, f"{out_dir}/changelog", f"{out_dir}/checkpoint")
    cur = read_current(spark, f"{out_dir}/changelog", ("load_date", "gtp"))
    return cur.groupBy("load_date").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("gtp").alias("stations"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


# --- weather ingest ----------------------------------------------------------------


def stream_weather_ingest(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Append archive rows and quarantine entries as payloads land; exactly once per payload."""
    payloads = read_stream(spark, data_dir, "weather_payloads", files_per_trigger)
    queries = [
        ingest_rows(payloads, as_of).writeStream.format("parquet")
        .option("path", f"{out_dir}/weather_vintages")
        .option("checkpointLocation", f"{out_dir}/checkpoint_ingest")
        .trigger(availableNow=True).start(),
        payload_quarantine(payloads).writeStream.format("parquet")
        .option("path", f"{out_dir}/payload_quarantine")
        .option("checkpointLocation", f"{out_dir}/checkpoint_quarantine")
        .trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(TABLE_SCHEMAS["weather_vintages"]).parquet(f"{out_dir}/weather_vintages")


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("gtp", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("reason", T.StringType()),
])
