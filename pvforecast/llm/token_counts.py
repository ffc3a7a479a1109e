"""Token counts of the documents in flat token files that have no index.

A token file is one long sequence of token numbers in which a separator ends
each document. It is read in blocks that start anywhere. Each block is searched
for separators by itself, and a prefix scan over the blocks' short summaries
finds where documents that cross block boundaries began.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvforecast.llm.common import keep

CHUNK_BLOCKS = 1024
RANGE_BYTES = 4 << 20
MAX_TASKS = 10_000


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", uri))


def read_token_files(spark: SparkSession, folder: str, token_type: str = "<u2", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The flat token files of `folder` in byte ranges: file, block and the raw bytes `tokens`.

    Ranges of one file are read by different tasks, so every executor must reach
    `folder`. Only whole tokens are read: an incomplete last one is left out. Empty
    files have no rows.
    """
    size = np.dtype(token_type).itemsize
    step = max(1, range_bytes // size) * size
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), (F.col("length") - F.col("length") % size).alias("size"))
    ranges = files.where("size > 0").select("file", "size", F.explode(F.sequence(F.lit(0), F.expr(f"(size - 1) div {step}"))).alias("block"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                where, path = file_system(row["file"])
                with where.open_input_file(path) as source:
                    source.seek(row["block"] * step)
                    tokens = source.read(min(step, row["size"] - row["block"] * step))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["block"]], pa.int64()), pa.array([tokens], pa.binary())],
                    ["file", "block", "tokens"])

    # A stated number keeps Spark from merging the ranges, which are short rows but long reads.
    tasks = max(1, min(ranges.count(), MAX_TASKS))
    return ranges.repartition(tasks, "file", "block").mapInArrow(read, "file string, block bigint, tokens binary")


def scan_separators(blocks: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """Per block: its number of tokens and the places of its separators."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(x or b"", token_type) for x in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array([len(t) for t in tokens], pa.int64()),
                 pa.array([np.flatnonzero(t == separator) for t in tokens], pa.list_(pa.int64()))],
                ["file", "block", "n_tokens", "ends"])

    return blocks.select("file", F.col("block").cast("bigint"), "tokens").mapInArrow(
        scan, "file string, block bigint, n_tokens bigint, ends array<bigint>")


def _scan_prefixes(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Tokens, separators and the last separator's place before each row of its group."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    rows = rows.withColumn("first", first)
    return rows.withColumns({
        "documents_before": F.coalesce(F.sum("n_ends").over(before), F.lit(0)),
        "last_end": F.max(F.col("first") + F.col("last")).over(before)})


def token_counts(blocks: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """Every document of the token files: file, document (from 0), first_token and n_tokens.

    `blocks` has file, block (in the file's order) and the raw bytes `tokens`.
    The separator is not counted, so two in a row enclose a document of no tokens.
    Tokens after the last separator are a document too. Null and empty blocks add
    nothing. The scan runs over chunks of blocks first, so one very large file is
    no single task's work.
    """
    scanned = keep(scan_separators(blocks.where("file is not null and block is not null"), separator, token_type), "separators")
    rows = scanned.select("*", F.floor(F.col("block") / CHUNK_BLOCKS).alias("chunk"),
                          F.size("ends").alias("n_ends"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    inner = _scan_prefixes(rows, ["file", "chunk"], "block")
    chunks = inner.groupBy("file", "chunk").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_ends").alias("n_ends"),
        F.max(F.col("first") + F.col("last")).alias("last"))
    outer = _scan_prefixes(chunks, ["file"], "chunk").select(
        "file", "chunk", F.col("first").alias("chunk_first"), F.col("documents_before").alias("chunk_documents"),
        F.col("last_end").alias("chunk_end"))
    placed = inner.join(outer, ["file", "chunk"]).select(
        "file", (F.col("chunk_documents") + F.col("documents_before")).alias("documents"),
        (F.coalesce(F.col("chunk_first") + F.col("last_end"), "chunk_end", F.lit(-1)) + 1).alias("open"),
        F.transform("ends", lambda p: p + F.col("chunk_first") + F.col("first")).alias("ends"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda p: p + 1))
    found = placed.select("file", "documents", F.posexplode(F.arrays_zip(
        F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))).alias("k", "of")).select(
        "file", (F.col("documents") + F.col("k")).alias("document"), F.col("of.start").alias("first_token"),
        (F.col("of.end") - F.col("of.start")).alias("n_tokens"))
    files = chunks.join(outer, ["file", "chunk"]).groupBy("file").agg(
        F.sum("n_ends").alias("document"), F.coalesce(F.max(F.col("chunk_first") + F.col("last")) + 1, F.lit(0)).alias("first_token"),
        F.sum("n_tokens").alias("all_tokens"))
    tail = files.where("all_tokens > first_token").select(
        "file", "document", "first_token", (F.col("all_tokens") - F.col("first_token")).alias("n_tokens"))
    return found.union(tail)
