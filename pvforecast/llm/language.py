"""Language identification by averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its byte n-grams. Embeddings and output
layer are trained together by stochastic gradient descent. For scoring the two
are multiplied once into a table of one score per n-gram and language. A
temperature fitted on texts set aside makes the scores read as probabilities,
and texts below a calibrated limit are marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvforecast.llm.common import read_corpus, remainder_of_id
from pvforecast.llm.hashing import text_slices

BUCKET_BITS = 14
DIMENSIONS = 16
ROWS_PER_LANGUAGE = 800
SAMPLE_ROWS = 8_000
SAMPLE_TEXT_BYTES = 32_768
MAX_ERROR = 0.01
UNDETERMINED = "und"

_CODES = np.arange(256)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, np.where(
    (_CODES >= 128) | ((_CODES >= 97) & (_CODES <= 122)), _CODES, 32)).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Score per n-gram bucket and language, the languages, the temperature and the limit of acceptance."""

    table: np.ndarray
    languages: list[str]
    temperature: float
    limit: float


def subword_buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the 3- and 4-byte n-grams that start at each byte; blanks stand for all but letters."""
    b = np.concatenate([[np.uint32(32)], _LOWER[data], np.full(3, 32, np.uint32)]).astype(np.uint32)
    three = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16)
    shift = np.uint32(32 - BUCKET_BITS)
    for grams, factor in ((three, 0x9E3779B1), (three | b[3:] << np.uint32(24), 0x85EBCA6B)):
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(factor)
        yield (grams[:len(data)] ^ (grams[:len(data)] >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> shift


def mean_counts(column: pa.Array) -> np.ndarray:
    """Share of each bucket among a text's n-grams, one row per text."""
    rows = np.zeros((len(column), 1 << BUCKET_BITS), np.float32)
    for first, data, offsets in text_slices(column):
        for buckets in subword_buckets(data):
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                rows[first + k] += np.bincount(buckets[a:b], minlength=1 << BUCKET_BITS)
    return rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(texts: pa.Array, labels: np.ndarray, languages: list[str], epochs: int = 12, rate: float = 20.0,
          batch: int = 32) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts, temperature and limit on the rest."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(labels))
    aside = order[:len(order) // 5]
    order = order[len(order) // 5:]
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in np.array_split(rng.permutation(order), max(1, len(order) // batch)):
            x = mean_counts(texts.take(pa.array(at)))
            hidden = x @ embeddings
            error = _softmax(hidden @ output)
            error[np.arange(len(at)), labels[at]] -= 1
            error /= len(at)
            used = np.flatnonzero(x.any(axis=0))
            embeddings[used] -= step * (x[:, used].T @ (error @ output.T))
            output -= step * (hidden.T @ error)
    table = embeddings @ output
    if not len(aside):
        return LanguageModel(table, languages, 1.0, 0.0)
    scores = np.concatenate([mean_counts(texts.take(pa.array(a))) @ table for a in np.array_split(aside, len(aside) // 64 + 1)])
    truth = labels[aside]

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = float(min(np.geomspace(0.05, 10, 60), key=loss))
    sure = _softmax(scores / temperature)
    best = np.argsort(-sure.max(axis=1))
    errors = np.cumsum(sure[best].argmax(axis=1) != truth[best]) / np.arange(1, len(best) + 1)
    accepted = np.flatnonzero(errors <= MAX_ERROR)
    limit = float(sure.max(axis=1)[best[accepted[-1]]]) if len(accepted) else 1.0
    return LanguageModel(table, languages, temperature, min(limit, 0.9))


def fit_languages(documents: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, sample_rows: int = SAMPLE_ROWS,
                  sample_text_bytes: int = SAMPLE_TEXT_BYTES) -> LanguageModel | None:
    """Fit on a fixed pseudo-random sample of documents with a language.

    At most `rows_per_language` texts of each language, `sample_rows` in all and
    `sample_text_bytes` each reach the driver. Without any there is no model.
    """
    ranked = documents.where("lang is not null and doc_id is not null and text rlike '\\\\p{L}'").where(
        F.octet_length("text") <= sample_text_bytes).select(
        "doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")).alias("rank"))
    chosen = ranked.where(F.col("rank") <= rows_per_language).orderBy("rank", "lang").limit(sample_rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "rank").toArrow()
    if not sample.num_rows:
        return None
    languages = sorted(set(sample["lang"].to_pylist()))
    labels = np.searchsorted(languages, sample["lang"].to_pylist())
    return train(pa.concat_arrays(sample["text"].chunks), labels, languages)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per document: doc_id, lang_pred, score and whether the score is high enough to accept.

    A text that is null or has no letter is `und` with score 0, as is every text
    when there is no model.
    """
    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column("text")) if model else ():
                total = np.zeros((len(offsets) - 1, len(model.languages)))
                for buckets in subword_buckets(data):
                    for k in range(len(model.languages)):
                        running = np.concatenate([[0.0], np.cumsum(model.table[:, k][buckets], dtype=np.float64)])
                        total[:, k] += running[offsets[1:]] - running[offsets[:-1]]
                sure = _softmax(total / np.maximum(2 * np.diff(offsets), 1)[:, None] / model.temperature)
                for k in np.flatnonzero(letters[first:first + len(sure)]):
                    names[first + k], scores[first + k] = model.languages[sure[k].argmax()], sure[k].max()
            accepted = (scores >= model.limit) & (scores > 0) if model else scores > 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores),
                                              pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(
        F.expr("text rlike '\\\\p{L}'"), F.lit(False)).alias("letters")).mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of them, chosen by identifier, never serves for learning."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = remainder_of_id(F.col("doc_id"), 4) == 2
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
