"""Exact ranked search for the documents that match short texts best, by ball trees over sparse term vectors.

A document's vector holds the weight of each of its terms, and its score for an
item is the sum over the item's terms. Documents are grouped into balls, each
with a centre and a radius, and balls into larger ones. No document of a ball can
score more than the centre does plus a share of the radius, nor more than the
largest weights of the ball's documents together. So the search opens the most
promising ball first, and stops when no other can reach the documents already
found. Scores are whole numbers, computed exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvforecast.llm.common import keep, read_corpus
from pvforecast.llm.hashing import LETTERS_AND_DIGITS, text_slices, words_of
from pvforecast.llm.nearest import best_products

RESULTS = 10
ITEM_BLOCK_BYTES = 256 << 10
LEAF_DOCUMENTS = 128
TREE_CELLS = 2_000_000

_FOUND = "item bigint, item_id bigint, doc_id bigint, score bigint"


def distinct_terms(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct term hashes. A term is a run of letters and digits, A-Z read as a-z."""
    found = []
    for _, data, offsets in text_slices(texts):
        words = words_of(data, offsets, LETTERS_AND_DIGITS)
        found += [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return found


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: its number of terms `n`, and which terms of the sorted `vocabulary` it holds how often."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets, LETTERS_AND_DIGITS)
                n = np.diff(words.first)
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == words.hashes
                text = np.repeat(np.arange(len(n)), n)[known]
                cells, times = np.unique((text << 32) | at[known], return_counts=True)
                ends = pa.array(np.searchsorted(cells >> 32, np.arange(len(n) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(n)), pa.array(n.astype(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array((cells & 0xFFFFFFFF).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["doc_id", "n", "terms", "times"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n bigint, terms array<int>, times array<int>")


def term_weights(counted: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """Weight of each vocabulary term by its rarity, the number of documents with terms, and all their terms."""
    row = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, terms = int(row[0]), int(row[1] or 0)
    holders = np.zeros(size, np.int64)
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[held["term"].to_numpy()] = held["count"].to_numpy()
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64), documents, terms


class Ball:
    """Documents `rows` of a sparse matrix: a leaf, or two smaller balls."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray, size: int) -> None:
        n = len(ids)
        self.centre = np.bincount(term, value, size) / n
        squares = np.bincount(row, value**2, n)
        inner = self.centre @ self.centre
        distances = squares - 2 * np.bincount(row, value * self.centre[term], n) + inner
        # Rounding errors of the sums above must never make the ball too small.
        self.radius = float(np.sqrt(np.maximum(distances + 1e-12 * (squares + inner), 0).max()))
        self.parts: list[Ball] = []
        if n <= LEAF_DOCUMENTS or self.radius == 0:
            self.ids, self.row, self.term, self.value = ids, row, term, value
            self.largest = np.zeros(size)
            np.maximum.at(self.largest, term, value)
            return
        far = np.zeros(size)
        for _ in range(2):  # the document farthest from the centre, then the one farthest from that
            pole = int(distances.argmax())
            other, far = far, np.zeros(size)
            far[term[row == pole]] = value[row == pole]
            distances = squares - 2 * np.bincount(row, value * far[term], n)
        side = np.zeros(n, bool)
        side[np.argsort(np.bincount(row, value * (far - other)[term], n), kind="stable")[n // 2:]] = True
        for half in (side, ~side):
            mine = half[row]
            self.parts.append(Ball(ids[half], (np.cumsum(half) - 1)[row[mine]], term[mine], value[mine], size))
        self.largest = np.maximum(*(part.largest for part in self.parts))

    def all(self) -> Iterator[Ball]:
        yield self
        for part in self.parts:
            yield from part.all()


def search_ball(ball: Ball, items: list[np.ndarray], size: int, found: list[tuple[np.ndarray, np.ndarray]], count: int) -> int:
    """Improve the `count` best documents `found` for each item; returns how many leaves were opened.

    An item is an array of term numbers. Its length in the space of documents is
    the root of their number.
    """
    balls = {id(b): k for k, b in enumerate(ball.all())}
    centres, largest = (np.stack([getattr(b, name) for b in ball.all()]) for name in ("centre", "largest"))
    radii = np.array([b.radius for b in ball.all()])
    opened = 0
    for k, terms in enumerate(items):
        if not len(terms):
            continue
        bounds = np.minimum(centres[:, terms].sum(axis=1) + np.sqrt(len(terms)) * radii, largest[:, terms].sum(axis=1))
        bounds = bounds * (1 + 1e-9) + 1e-3
        asked = np.zeros(size)
        asked[terms] = 1
        ids, scores = found[k]
        queue = [(-bounds[0], 0, ball)]
        while queue:
            bound, _, best = heapq.heappop(queue)
            if -bound < (scores[-1] if len(scores) == count else 1):
                break
            for part in best.parts:
                heapq.heappush(queue, (-bounds[balls[id(part)]], balls[id(part)], part))
            if not best.parts:
                opened += 1
                # Doubles hold these sums exactly: they stay far below 2**53.
                got = np.bincount(best.row, best.value * asked[best.term], len(best.ids)).astype(np.int64)
                good = got >= (scores[-1] if len(scores) == count else 1)
                ids, scores = np.concatenate([ids, best.ids[good]]), np.concatenate([scores, got[good]])
                top = best_products(ids, scores, count)
                ids, scores = ids[top], scores[top]
        found[k] = ids, scores
    return opened


def _balls(batches: Iterable[pa.RecordBatch], weights: np.ndarray, documents: int, terms: int) -> Iterator[Ball]:
    """Trees over the documents of each batch, or over parts of it if their vectors are long."""
    for batch in batches:
        ends = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + TREE_CELLS, "right")) - 1)
            part = batch.slice(start, stop - start)
            n = part.column("n").to_numpy().astype(object)  # the products below can exceed 64 bits
            length = (10 + 90 * n * documents // max(terms, 1)).astype(np.int64)
            row = np.repeat(np.arange(len(n)), np.diff(ends[start:stop + 1]))
            term, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
            yield Ball(part.column("doc_id").to_numpy(), row, term, value.astype(float), len(weights))
            start = stop


def best_matches(documents: DataFrame, items: DataFrame, count: int = RESULTS) -> DataFrame:
    """Each item's `count` best documents with a score above 0: item_id, rank, doc_id, score.

    Rare terms weigh more, further occurrences of a term add less and less, and
    long documents need more of them. Statistics cover all documents. Equal scores
    go by ascending doc_id. Documents without doc_id take no part, and a null or
    empty text matches nothing. Repeated documents are ranked one by one. Repeated
    items count once; different texts with one item_id are ranked apart. Items are
    sent to the tasks in blocks of bounded size, and every block meets all documents.
    """
    documents = documents.where("doc_id is not null")
    asked = items.where("text is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES)
    found = documents.sparkSession.createDataFrame([], _FOUND)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        sets = distinct_terms(pa.concat_arrays(part["text"].chunks)) if part.num_rows else []
        vocabulary = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]))
        if not len(vocabulary):
            continue
        terms_of = [np.searchsorted(vocabulary, s) for s in sets]
        counted = keep(term_counts(documents, vocabulary), "term-counts")
        weights, n_documents, n_terms = term_weights(counted, len(vocabulary))
        numbers, names = pa.array(np.arange(len(sets)) + (block << 32)), pa.concat_arrays(part["item_id"].chunks)

        def search(batches: Iterable[pa.RecordBatch], terms_of=terms_of, weights=weights, n_documents=n_documents,
                   n_terms=n_terms, numbers=numbers, names=names) -> Iterator[pa.RecordBatch]:
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(terms_of)
            for ball in _balls(batches, weights, n_documents, n_terms):
                search_ball(ball, terms_of, len(weights), best, count)
            row = pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]))
            yield pa.RecordBatch.from_arrays(
                [numbers.take(row), names.take(row), *(pa.array(np.concatenate(c)) for c in zip(*best, strict=True))],
                ["item", "item_id", "doc_id", "score"])

        found = found.union(counted.where(F.size("terms") > 0).select("doc_id", "n", "terms", "times").mapInArrow(search, _FOUND))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_matches(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
