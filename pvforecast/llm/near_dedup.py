"""Near-duplicate documents by MinHash signatures, banding, exact confirmation and connected components.

Documents with equal shingle sets are one class from the start, so copies
cost nothing further. Classes whose signatures agree in a whole band share a
bucket. A bucket is never expanded into all its pairs: one leading member is
compared with the others, and confirmed links join components. The leader then
leaves its bucket. Members of buckets that still hold several components meet
again in buckets of rare shingles, where those outside the main component are
compared with whatever they could still be linked to. So every link is either
found or already implied by others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvforecast.llm.common import keep, read_corpus
from pvforecast.llm.components import connected_components
from pvforecast.llm.hashing import column_shingles, mix

MIN_PERCENT = 75
BANDS = 32
ROWS = 4
SIGNATURE_MARGIN = 0.17

_MINIMA = BANDS * ROWS
_FACTORS, _SHIFTS = (np.random.default_rng(s).integers(0, 1 << 32, _MINIMA, dtype=np.uint32) for s in (17, 19))
_FACTORS |= np.uint32(1)
_PIECE = 1 << 10
_PARITY_BITS = 9
_PARITY_WORDS = (1 << _PARITY_BITS) // 64


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima of universal hash functions over one shingle set."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(folded), _PIECE):
        hashed = folded[start:start + _PIECE] * _FACTORS[:, None] + _SHIFTS[:, None]
        least = np.minimum(least, hashed.min(axis=1))
    return least


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of the bins, as 64-bit words.

    Shingles that two sets share cancel out, so their parities differ in at most
    as many bins as there are shingles that only one of them has.
    """
    bins = np.bincount((shingles >> np.uint64(64 - _PARITY_BITS)).astype(np.int64), minlength=1 << _PARITY_BITS)
    return np.packbits((bins & 1).astype(np.uint8)).view(np.int64)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """Per document: set size, a digest of the set, the band hashes, one byte of each minimum, and bin parities."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            sizes, digests, bands, marks, parity, last = [], [], [], [], [], {}
            for shingles in column_shingles(batch.column("text")):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None), bands.append(None), marks.append(None), parity.append(None)
                    continue
                digest = (int(shingles.sum()) << 64 | int(mix(shingles).sum())).to_bytes(16, "big")
                if digest not in last:
                    minima = signature(shingles)
                    parts = np.zeros(BANDS, np.uint64)
                    for row in minima.reshape(BANDS, ROWS).T.astype(np.uint64):
                        parts = mix(parts + band + row)
                    last[digest] = (parts.view(np.int64), mix(minima.astype(np.uint64)).astype(np.uint8).tobytes(),
                                    parities(shingles))
                digests.append(digest), bands.append(last[digest][0]), marks.append(last[digest][1])
                parity.append(last[digest][2])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary()), pa.array(parity, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands", "marks", "parity"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, marks binary, parity array<bigint>")


def confirm_links(pairs: DataFrame, marks: DataFrame, texts: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs (a, b) whose full shingle sets overlap enough.

    Set sizes and signatures are compared first. Pairs whose estimate lies over
    four standard errors below the limit go without reading their texts.
    """
    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _MINIMA)
                           for c in ("marks_a", "marks_b"))
            near = (left == right).mean(axis=1) >= min_percent / 100 - SIGNATURE_MARGIN
            sizes = np.stack([batch.column(c).to_numpy() for c in ("size_a", "size_b")])
            near &= 100 * sizes.min(axis=0) >= min_percent * sizes.max(axis=0)
            yield batch.filter(pa.array(near)).select(["a", "b"])

    def overlap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(column_shingles(batch.column("text_a")), column_shingles(batch.column("text_b")), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= min_percent * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    def side(table: DataFrame, end: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(end),
                            *(F.col(c).alias(f"{c}_{end}") for c in table.columns if c != "doc_id"))

    near = keep(pairs.join(side(marks, "a"), "a").join(side(marks, "b"), "b").mapInArrow(
        alike, "a bigint, b bigint"), "alike")
    return near.join(side(texts, "a"), "a").join(side(texts, "b"), "b").mapInArrow(overlap, "a bigint, b bigint")


def _bucket_members(classes: DataFrame) -> DataFrame:
    """Rows (bucket, doc_id) of the buckets that hold at least two classes."""
    members = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return members.join(shared.select("bucket"), "bucket")


def _rare_shingle_members(texts: DataFrame, min_percent: int) -> DataFrame:
    """Rows (bucket, doc_id, size, common, rank) where the buckets are rare shingles.

    With shingles ordered from rare to frequent, two sets that overlap enough
    share one among the first of each: a set cannot lack that many and still
    reach the limit. Edited copies differ by shingles of their own, which fill
    these places, so copies edited too much no longer meet. `common` counts the
    shingles that occur in any other text at all. It bounds every overlap, and
    members that cannot reach the limit with even the smallest set of their
    bucket leave it. `rank` is the shingle's place in that order.
    """
    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id"), column_shingles(batch.column("text")), strict=True):
                n = np.full(len(found), len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), doc_id.as_py())), pa.array(n), pa.array(found.view(np.int64))],
                    ["doc_id", "size", "bucket"])

    rows = keep(texts.mapInArrow(shingles, "doc_id bigint, size bigint, bucket bigint"), "shingles")
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    document = Window.partitionBy("doc_id")
    ranked = rows.join(shared, "bucket").select(
        "bucket", "doc_id", "size", F.count(F.lit(1)).over(document).alias("common"),
        F.row_number().over(document.orderBy("documents", "bucket")).alias("rank"))
    first = F.expr(f"size - ceil(size * {min_percent} / 100) + 1")
    members = ranked.where(F.col("rank") <= first - (F.col("size") - F.col("common")))
    smallest = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return members.join(smallest, "bucket").where(
        100 * F.col("common") >= min_percent * (F.col("size") + F.col("smallest") - F.col("common"))).drop("smallest")


def _apart(members: DataFrame, found: DataFrame | None, links: DataFrame | None) -> DataFrame:
    """Members of the buckets that still hold several components, with component and number of links."""
    if found is None:
        placed = members.withColumns({"component": F.col("doc_id"), "degree": F.lit(0)})
    else:
        degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
            F.count(F.lit(1)).alias("degree"))
        known = found.join(degrees, "node", "left").withColumnRenamed("node", "doc_id")
        placed = members.join(known, "doc_id", "left").withColumns(
            {"component": F.coalesce("component", "doc_id"), "degree": F.coalesce("degree", F.lit(0))})
    several = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return keep(placed.join(several.select("bucket"), "bucket"), "apart")


def _leaders(placed: DataFrame) -> DataFrame:
    """The member with most links in each bucket: bucket, leader and its component `led`."""
    return placed.groupBy("bucket").agg(
        F.max(F.struct("degree", (-F.col("doc_id")).alias("order"), "component")).alias("best")).select(
        "bucket", (-F.col("best.order")).alias("leader"), F.col("best.component").alias("led"))


def _can_reach(min_percent: int) -> Column:
    """Whether two members that meet in a rare shingle can overlap enough, by two bounds that are never too low.

    In the rarest shingle they share, all others they share come later in both.
    The bins that differ in parity count shingles that only one of them has.
    """
    later = F.least(F.col("common") - F.col("rank"), F.col("led_common") - F.col("led_rank")) + 1
    both = F.col("size") + F.col("led_size")
    single = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("led_parity")[k])) for k in range(_PARITY_WORDS)), F.lit(0))
    return (100 * later >= min_percent * (both - later)) & (100 * (both - single) >= min_percent * (both + single))


def link_components(classes: DataFrame, documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Components of the classes linked to others: `node` and its smallest connected `component`."""
    members = keep(_bucket_members(classes), "bucket-members")
    involved = members.select("doc_id").distinct()
    marks = keep(classes.select("doc_id", "marks", F.col("n_shingles").alias("size")).join(involved, "doc_id"), "marks")
    texts = keep(documents.select("doc_id", "text").join(involved, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    links = found = None

    def confirm(pairs: DataFrame) -> None:
        nonlocal links, found
        confirmed = keep(confirm_links(pairs.distinct(), marks, texts, min_percent), "confirmed")
        if links is None or not confirmed.isEmpty():
            links = confirmed if links is None else links.union(confirmed)
            found = keep(connected_components(confirmed if found is None else confirmed.union(found)), "components")

    pair = F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")
    placed = _apart(members, found, links)
    leaders = keep(_leaders(placed), "leaders")
    confirm(placed.join(leaders, "bucket").where("component != led").select(*pair))
    members = placed.join(leaders.select("bucket", F.col("leader").alias("doc_id")), ["bucket", "doc_id"],
                          "left_anti").select("bucket", "doc_id")
    still = _apart(members, found, links).select("doc_id").distinct()
    rare = _rare_shingle_members(texts.join(still, "doc_id"), min_percent).join(classes.select("doc_id", "parity"), "doc_id")
    placed = _apart(rare, found, links)
    strays = placed.join(_leaders(placed).select("bucket", "led"), "bucket").where("component != led").select(
        "bucket", F.col("doc_id").alias("leader"), *(F.col(c).alias(f"led_{c}") for c in (
            "component", "size", "common", "rank", "parity")))
    confirm(placed.join(strays, "bucket").where(
        (F.col("component") != F.col("led_component")) & _can_reach(min_percent)).select(*pair))
    return found


def near_duplicates(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and whether it is the one kept.

    Documents are linked when their sets of five-word shingles overlap by at least
    `min_percent` of their union. A component's smallest doc_id is kept. Texts
    without words are linked with nothing. A row without doc_id is linked with
    nothing, has no component and is kept. Repeated rows of one doc_id are one
    document.
    """
    sketches = keep(sketch_documents(documents), "sketches")
    classes = sketches.where("doc_id is not null and digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"))
    classes = keep(classes, "classes")
    heads = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    found = link_components(heads, documents, min_percent)
    classes = classes.join(found, F.col("class_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "class_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))
