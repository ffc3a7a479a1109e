"""Exact deduplication of documents that arrive as a stream.

The stream keeps one state row per digest on disk and never expires it: how many
documents have the text, the largest doc_id, and where that document is stored.
Documents that arrive together are summed up before they reach the state, so a
text with very many copies costs one row per task. A digest match is a hint
only: the full bytes are compared with the text that is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.llm.common import DOCUMENT_SCHEMA, ascii_lower, keep, read_corpus
from pvforecast.sources.tables import table_path
from pvforecast.sources.workspace import workspace

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Copies of one text that are compared in the same task. Larger groups are divided, and the kept text goes to each part.
COPIES_TOGETHER = 100

_KEPT_SCHEMA = "digest string, copies bigint, keep_id bigint, file string, row bigint"


def normalised(text: Column) -> Column:
    """A text as it is compared: null as empty, A-Z lower-cased."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def full_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def with_digest(documents: DataFrame, digest=full_digest) -> DataFrame:
    """doc_id, the normalised text's digest, and the place of each document in its table."""
    return documents.select("doc_id", digest(normalised(F.col("text"))).alias("digest"),
                            F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def kept_documents(stream: DataFrame, path: str, digest=full_digest) -> DataFrame:
    """Run `stream` to its present end and return the kept document of every digest seen so far.

    `path` holds the stream's state and results. Calling again with the same
    `path` continues where the last run stopped and reads new files only. Each
    batch appends the digests it changed; the row with most copies is the newest.
    """
    spark = stream.sparkSession
    previous = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    place = F.max(F.struct("doc_id", "file", "row"))
    state = with_digest(stream, digest).groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), place.alias("kept"))

    def append(changed: DataFrame, batch: int) -> None:
        changed.select("digest", "copies", "kept.*").withColumnRenamed("doc_id", "keep_id").write.mode(
            "overwrite").parquet(f"{path}/changes/batch={batch}")

    try:
        query = (state.writeStream.outputMode("update").foreachBatch(append).trigger(availableNow=True)
                 .option("checkpointLocation", f"{path}/state").start())
        query.awaitTermination()
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    changes = spark.read.schema(f"{_KEPT_SCHEMA}, batch int").parquet(f"{path}/changes")
    newest = changes.groupBy("digest").agg(F.max(F.struct("copies", "keep_id", "file", "row")).alias("kept"))
    return newest.select("digest", "kept.*")


def resolve_copies(documents: DataFrame, kept: DataFrame, digest=full_digest) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    Each document whose digest has several copies is compared byte by byte with
    the kept text, found by its place in the table. Should different texts share
    a digest, those groups are formed again from the texts themselves.
    """
    found = keep(with_digest(documents, digest).join(kept.withColumnsRenamed({"file": "kept_file", "row": "kept_row"}),
                                                     "digest"), "digests")
    hits = found.where("copies > 1").withColumn("parts", F.ceil(F.col("copies") / COPIES_TOGETHER))
    text = documents.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
                            normalised(F.col("text")).alias("text"))
    copies = text.join(hits.select("file", "row", "digest", "kept_file", "kept_row", F.pmod(
        F.xxhash64("file", "row"), "parts").alias("part")), ["file", "row"])
    originals = text.toDF("kept_file", "kept_row", "original").join(
        hits.select("kept_file", "kept_row", "parts").distinct(), ["kept_file", "kept_row"]).select(
        "kept_file", "kept_row", "original", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    clashing = keep(copies.join(originals, ["kept_file", "kept_row", "part"]).where("text != original")
                    .select("digest").distinct(), "clashing-digests")
    result = found.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                          ((F.col("file") == F.col("kept_file")) & (F.col("row") == F.col("kept_row"))).alias("kept"),
                          F.col("digest"), "file", "row")
    if not clashing.isEmpty():
        again = text.join(found.join(clashing, "digest").select("doc_id", "digest", "file", "row"), ["file", "row"])
        best = again.groupBy("text").agg(F.count(F.lit(1)).alias("group_size"),
                                         F.max(F.struct("doc_id", "file", "row")).alias("best"))
        apart = again.join(best, "text").select(
            "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
            ((F.col("file") == F.col("best.file")) & (F.col("row") == F.col("best.row"))).alias("kept"),
            "digest", "file", "row")
        result = result.join(clashing, "digest", "left_anti").select(apart.columns).union(apart)
    if digest is full_digest:
        return result.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
    return result.join(text, ["file", "row"]).select(
        "doc_id", "keep_id", "group_size", "kept", F.sha2("text", 256).alias("text_sha256"))


def stream_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table as a stream of files, late ones with old time stamps included.

    The one-letter class makes Spark accept a single file too.
    """
    return spark.readStream.schema(DOCUMENT_SCHEMA).option("maxFileAge", "36500d").parquet(table_path(data_dir, "documents")[:-1] + "[t]")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of all with the same text.

    Null texts count as empty, and only A-Z and a-z are alike. Of equal texts the
    largest doc_id stays; of repeated rows with one doc_id, exactly one row does.
    """
    kept = kept_documents(stream_documents(spark, data_dir), workspace(spark, "corpus/exact-copies", fresh=True))
    return resolve_copies(read_corpus(spark, data_dir, "documents"), keep(kept, "kept"))
