"""Exact search for the largest inner products, in buckets of vectors of similar length.

An inner product is the product of both lengths and a cosine. In a bucket whose
vectors are at most so long, a query can therefore demand a least cosine before
it looks at any vector. If that is over 1 the bucket is passed over. If it is
high, single coordinates already tell most vectors apart; if it is low, only
their lengths do. What is left is verified by whole products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvforecast.llm.common import keep, read_corpus
from pvforecast.llm.vectors import as_matrix, integer_vectors

SCALE = 256
NEIGHBOURS = 5
BUCKET_ROWS = 4096
SEED_ROWS = 1024
QUERY_BLOCK_BYTES = 16 << 20

# From this cosine on, the feasible range of a coordinate is short enough to be worth a look.
COORDINATE_COSINE = 0.5
_FOCUS = 3
_SLACK = 1e-9
_PAIR = "query_id bigint, vec_id bigint, score bigint"


def exact_numbers(*matrices: np.ndarray) -> list[np.ndarray]:
    """The integer matrices as doubles if all their products stay exact in doubles, else unchanged."""
    largest = max((float(np.abs(m).max(initial=0)) for m in matrices), default=0.0)
    exact = all(largest**2 * m.shape[1] < 2.0**53 for m in matrices)
    return [m.astype(float) for m in matrices] if exact else list(matrices)


class Bucket:
    """Vectors of similar length, longest first, with each coordinate of their directions sorted."""

    def __init__(self, ids: np.ndarray, x: np.ndarray) -> None:
        lengths = np.sqrt((x.astype(float) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.x, self.lengths = ids[order], x[order], lengths[order]
        directions = self.x / np.maximum(self.lengths, 1e-300)[:, None]
        self.places = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.places, axis=0)

    def candidates(self, q: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Vectors whose product with `q` may reach `least`."""
        if least <= 0 or length == 0:
            return slice(None) if least <= 0 else slice(0)
        shortest = least / length * (1 - _SLACK)
        cosine = shortest / max(self.lengths[0], 1e-300)
        if cosine > 1:
            return slice(0)
        enough = int(np.searchsorted(-self.lengths, -shortest, "right"))
        if cosine < COORDINATE_COSINE:
            return slice(enough)
        best = slice(enough)
        angle = np.arccos(cosine)
        for f in np.argpartition(-np.abs(q), min(_FOCUS, len(q)) - 1)[:_FOCUS]:
            own = np.arccos(np.clip(q[f] / length, -1, 1))
            low = np.cos(min(np.pi, own + angle)) - _SLACK
            high = np.cos(max(0.0, own - angle)) + _SLACK
            a, b = np.searchsorted(self.sorted[:, f], [low, high])
            if b - a < enough // 2:
                best, enough = self.places[a:b, f], 2 * (b - a)
        return best


def best_products(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, ties to smaller ids."""
    if len(scores) > count:
        limit = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= limit)
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))


def search_buckets(buckets: Iterable[Bucket], query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
                   count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and scores of its `count` best vectors that reach `least`, in any of the buckets."""
    lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    least = least.copy()
    for bucket in buckets:
        x, q = exact_numbers(bucket.x, queries)
        for k in range(len(q)):
            rows = bucket.candidates(q[k], lengths[k], least[k])
            ids, scores = bucket.ids[rows], (x[rows] @ q[k])
            good = (scores >= least[k]) & (ids != query_ids[k])
            if good.any():
                ids, scores = (np.concatenate(p) for p in zip(found[k], (ids[good], scores[good].astype(np.int64)), strict=True))
                top = best_products(ids, scores, count)
                found[k] = ids[top], scores[top]
                if len(top) == count:
                    least[k] = max(least[k], scores[top[-1]])
    yield from found


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Bucket]:
    for batch in batches:
        for start in range(0, batch.num_rows, BUCKET_ROWS):
            part = batch.slice(start, BUCKET_ROWS)
            yield Bucket(part.column("vec_id").to_numpy(zero_copy_only=False), as_matrix(part.column("x")))


def _first_limits(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Queries with `least`, their `count`-th best product among the longest vectors: no better one can score less."""
    longest = vectors.orderBy(F.desc("length"), "vec_id").limit(SEED_ROWS).select("vec_id", "x").toArrow().combine_chunks()
    ids = longest["vec_id"].to_numpy()
    seeds = as_matrix(longest["x"].combine_chunks())

    def limits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("vec_id").to_numpy(zero_copy_only=False)
                s, q = exact_numbers(seeds, as_matrix(batch.column("x")))
                scores = np.where(own[:, None] == ids, -np.inf, (q @ s.T).astype(float))
                least = np.partition(scores, -count)[:, -count] if len(ids) >= count else np.full(len(own), -np.inf)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], ["vec_id", "x", "least"])

    return queries.select("vec_id", "x").mapInArrow(limits, "vec_id bigint, x array<bigint>, least double")


def largest_products(vectors: DataFrame, is_query, count: int = NEIGHBOURS) -> DataFrame:
    """Each query's `count` largest inner products with other vectors: query_id, rank, vec_id, score.

    `vectors` has vec_id and an integer vector x; rows for which `is_query` holds
    are the queries. Ties go to the smaller vec_id. A vec_id names one vector:
    repeated rows count once, and should different vectors share it, the greatest
    stands for it. Rows without vec_id take no part. Queries are sent to the tasks in
    blocks of bounded size, and every block meets all vectors.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double")))
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.max("x").alias("x")).withColumn("length", length)
    rows = keep(rows.repartitionByRange(F.desc("length"), F.xxhash64("vec_id")).sortWithinPartitions(F.desc("length")), "by-length")
    queries = keep(_first_limits(rows, rows.where(is_query), count), "queries")
    size = queries.agg(F.sum(F.size("x") * 8)).first()[0] or 0
    blocks = -(-size // QUERY_BLOCK_BYTES)
    found = spark.createDataFrame([], _PAIR)
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id", "x"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not asked.num_rows:
            continue
        ids, least = asked["vec_id"].to_numpy(), asked["least"].to_numpy()
        x = as_matrix(asked["x"].combine_chunks())

        def search(batches: Iterable[pa.RecordBatch], ids=ids, x=x, least=least) -> Iterator[pa.RecordBatch]:
            best = list(search_buckets(_buckets(batches), ids, x, least, count))
            sizes = [len(i) for i, _ in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, sizes)), *(pa.array(np.concatenate(c)) for c in zip(*best, strict=True))],
                ["query_id", "vec_id", "score"])

        found = found.union(rows.select("vec_id", "x").mapInArrow(search, _PAIR))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    vectors = integer_vectors(read_corpus(spark, data_dir, "embeddings"), SCALE)
    return largest_products(vectors, F.col("vec_id") % 50 == 0)
