"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: every weight has its own learning rate,
and the L1 term keeps weights without evidence at exactly zero. What remains is
a short list of weights, small enough to travel to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.llm.common import read_corpus, remainder_of_id
from pvforecast.llm.hashing import LETTERS_AND_DIGITS, Words, text_slices, words_of

FEATURE_BITS = 20
SAMPLE_ROWS = 8_000
SAMPLE_TEXT_BYTES = 65_536
MIN_TEXTS = 4
THRESHOLD = 0.7

_SKIPS = (1, 2, 3)
_SALTS = np.random.default_rng(11).integers(1, 1 << 63, len(_SKIPS), dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights by feature number, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers with the text each belongs to: single words, pairs, and pairs that skip one or two words."""
    shift = np.uint64(64 - FEATURE_BITS)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    yield text, (words.hashes >> shift).astype(np.int64)
    for gap, salt in zip(_SKIPS, _SALTS, strict=True):
        same = text[:-gap] == text[gap:]
        pair = (words.hashes[:-gap] * salt + words.hashes[gap:]) * np.uint64(0x9E3779B97F4A7C15)
        yield text[:-gap][same], (pair[same] >> shift).astype(np.int64)


def fit_ftrl(rows: Iterable[tuple[np.ndarray, int]], epochs: int = 10, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 20.0, l2: float = 0.0) -> SparseModel:
    """Fit on (distinct feature numbers, label) rows, in the order given.

    The default settings had the lowest log loss in a four-fold cross-validation
    among the rows for learning.
    """
    rows = list(rows)
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)
    bias = 1 << FEATURE_BITS

    def weights(at: np.ndarray) -> np.ndarray:
        strength = np.where(at == bias, 0.0, l1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - strength, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs if rows else 0):
        for features, label in rows:
            at = np.append(features, bias)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    found = np.flatnonzero(np.abs(z[:bias]) > l1)
    return SparseModel(found, weights(found).astype(np.float32), float(weights(np.array([bias]))[0]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 sample_text_bytes: int = SAMPLE_TEXT_BYTES) -> SparseModel | None:
    """Fit on at most `sample_rows` labelled documents of at most `sample_text_bytes` each.

    The sample is a fixed pseudo-random choice among `labels` with a toxic mark,
    so these two limits bound what reaches the driver. Features in fewer than
    `MIN_TEXTS` sampled texts are left out: they could only be learnt by heart.
    Without labelled texts of both kinds there is no model.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    texts = (documents.select("doc_id", "text").where(F.octet_length("text") <= sample_text_bytes)
             .join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("text").alias("text")))
    sample = distinct_features(texts).toArrow()
    marks = sample["toxic"].to_numpy()
    if len(set(marks.tolist())) < 2:
        return None
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    rows, seen = [], np.zeros(1 << FEATURE_BITS, np.int32)
    for chunk in sample["features"].chunks:
        rows += np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])
    for features in rows:
        seen[features] += 1
    for k, features in enumerate(rows):
        rows[k] = features[seen[features] >= MIN_TEXTS]
    del sample, chunk, features
    return fit_ftrl([(rows[k], int(marks[k])) for k in order[np.random.default_rng(3).permutation(len(order))]])


def distinct_features(texts: DataFrame) -> DataFrame:
    """doc_id, toxic and the sorted distinct feature numbers of each text."""
    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                text, features = (np.concatenate(x) for x in zip(
                    *ngram_features(words_of(data, offsets, LETTERS_AND_DIGITS)), strict=True))
                distinct = np.unique((text << FEATURE_BITS) | features)
                ends = pa.array(np.searchsorted(distinct >> FEATURE_BITS, np.arange(len(offsets))), pa.int32())
                numbers = pa.array((distinct & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
                rows = [batch.column(c).slice(first, len(offsets) - 1) for c in ("doc_id", "toxic")]
                yield pa.RecordBatch.from_arrays([*rows, pa.ListArray.from_arrays(ends, numbers)], ["doc_id", "toxic", "features"])

    return texts.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"), "text").mapInArrow(
        featurise, "doc_id bigint, toxic int, features array<int>")


def _scores(column: pa.Array, model: SparseModel | None, weights: np.ndarray) -> np.ndarray:
    """Probabilities of a text column; each feature counts once per text."""
    if model is None:
        return np.zeros(len(column))
    total = np.full(len(column), model.bias)
    for first, data, offsets in text_slices(column):
        hits = []
        for text, features in ngram_features(words_of(data, offsets, LETTERS_AND_DIGITS)):
            hit = weights[features] != 0
            hits.append((text[hit] << FEATURE_BITS) | features[hit])
        distinct = np.unique(np.concatenate(hits))
        np.add.at(total, first + (distinct >> FEATURE_BITS), weights[distinct & ((1 << FEATURE_BITS) - 1)])
    return 1 / (1 + np.exp(-np.clip(total, -700, 700)))


def _dense(model: SparseModel | None) -> np.ndarray:
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if model is not None:
        weights[model.features] = model.weights
    return weights


def score_toxicity(documents: DataFrame, model: SparseModel | None) -> DataFrame:
    """Each document's doc_id and `score`, the probability that it is toxic.

    A null or empty text gets the score of a text without any evidence; without a
    model every score is 0.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _dense(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_scores(batch.column("text"), model, weights))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def drop_toxic(documents: DataFrame, model: SparseModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """`documents` without those that score `threshold` or more; nothing is shuffled."""
    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _dense(model)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), model, weights) < threshold))

    return documents.mapInArrow(clean, documents.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of them, chosen by identifier, never serves for learning."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = remainder_of_id(F.col("doc_id"), 3) == 1
    model = fit_toxicity(documents, read_corpus(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
