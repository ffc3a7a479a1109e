"""Finding benchmark items inside documents by a size-partitioned MinHash containment search.

An item counts as found when a document holds at least the given share of its
word shingles. Items are short and documents may be very long, so comparing
whole signatures would miss them. Instead each item is represented by its
smallest shingle hashes, as many as its size class needs so that no document
holding enough of the item can lack all of them. Documents are scanned once for
these few hashes, and every hit is verified on the full shingle sets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.llm.common import read_corpus
from pvforecast.llm.hashing import column_shingles

MIN_PERCENT = 75
BLOCK_BYTES = 16 << 20


def sketch_length(size: int, min_percent: int = MIN_PERCENT) -> int:
    """How many of the smallest hashes of a set of `size` a container of `min_percent` of it cannot all lack."""
    return size - -(-size * min_percent // 100) + 1


class ItemIndex:
    """Shingles of one block of benchmark items, searchable by their sketches."""

    def __init__(self, texts: pa.Array, min_percent: int) -> None:
        sets = list(column_shingles(texts))
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.min_percent = min_percent
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]
        self.sketch = np.unique(np.concatenate(
            [s[:sketch_length(len(s), min_percent)] for s in sets if len(s)] + [np.zeros(0, np.uint64)]))

    def found_in(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items that a document's sorted shingle set holds, with the number of shingles in common."""
        if not len(self.sketch) or not len(shingles):
            return
        at = np.searchsorted(shingles, self.sketch)
        if not (shingles[np.minimum(at, len(shingles) - 1)] == self.sketch).any():
            return
        at = np.searchsorted(shingles, self.hashes)
        common = Counter(self.owner[shingles[np.minimum(at, len(shingles) - 1)] == self.hashes].tolist())
        for item, shared in sorted(common.items()):
            if shared * 100 >= self.sizes[item] * self.min_percent:
                yield item, shared


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Benchmark items in blocks of about `block_bytes` of text, so that each can be sent to every task."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id, n_shingles of the item, n_shared.

    Documents are never shuffled or collected; a benchmark too large for one block
    is matched block by block, each against all documents. Empty texts match
    nothing. Texts under five words are one shingle, so such an item is found only
    in a document of the same words. Repeated rows on either side give repeated pairs.
    """
    schema = "doc_id bigint, item_id bigint, n_shingles bigint, n_shared bigint"
    found = documents.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        ids = block["item_id"].to_pylist()
        texts = pa.chunked_array(block["text"]).combine_chunks()

        def scan(batches: Iterable[pa.RecordBatch], ids: list[int | None] = ids,
                 texts: pa.Array = texts) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, min_percent)
            for batch in batches:
                hits = [(row, ids[item], int(index.sizes[item]), shared)
                        for row, shingles in enumerate(column_shingles(batch.column("text")))
                        for item, shared in index.found_in(shingles)]
                rows, items, sizes, shared = zip(*hits, strict=True) if hits else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                     *(pa.array(x, pa.int64()) for x in (items, sizes, shared))],
                    ["doc_id", "item_id", "n_shingles", "n_shared"])

        found = found.union(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, schema))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds at least three quarters of a benchmark item, with the item."""
    return find_benchmark_items(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
