"""Mixing the sources of a corpus to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are). The exponent is bisected until the
mixture reaches an entropy or a repetition limit. The weights then become passes
over permuted blocks of documents: whole passes, and a last one that ends where
the source's budget does. A block is a fixed share of a source by hash, so a
source with a third of all documents is spread like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvforecast.llm.common import keep, read_corpus

MAX_REPEATS = 2.0
BLOCKS = 1024

_SECTIONS = 32
_JOBS = 4


def count_tokens(text: Column) -> Column:
    """About how many tokens a text has: a quarter of its bytes, so that scripts without spaces get their share too.

    It is at least 1, so that every document has a place in the mixture.
    """
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("bigint")


def mixture_measures(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy and largest repetition of the mixture at each exponent, from one pass over the shares."""
    power = [F.pow("share", F.lit(e)) for e in exponents]
    row = shares.agg(F.min("share"), F.max("share"), *map(F.sum, power),
                     *(F.sum(p * F.log("share")) for p in power)).first()
    if row[0] is None:
        return [(0.0, 1.0)] * len(exponents)
    sums, logs = row[2:2 + len(exponents)], row[2 + len(exponents):]
    return [(math.log(z) - e * s / z, (row[1] / row[0]) ** (1 - e))
            for e, z, s in zip(exponents, sums, logs, strict=True)]


def solve_exponent(shares: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> float:
    """The smallest exponent that keeps both limits.

    Repetition and entropy fall as the exponent grows. With `target_entropy` (in
    nats) the mixture gets that entropy, unless `max_repeats` allows only less.
    Each job halves the bracket several times over by measuring many exponents.
    """
    low, high = 0.0, 1.0
    for _ in range(_JOBS):
        grid = [low + (high - low) * k / _SECTIONS for k in range(_SECTIONS + 1)]
        fits = [repeats <= max_repeats * (1 + 1e-12) and (target_entropy is None or entropy <= target_entropy)
                for entropy, repeats in mixture_measures(shares, grid)]
        first = fits.index(True) if True in fits else _SECTIONS
        low, high = grid[max(0, first - 1)], grid[first]
    return high


def _fraction(*values: Column) -> Column:
    """A repeatable pseudo-random number from 0 to 1."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mix_sources(documents: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """`documents` repeated to the target weights, with `copy` (from 1) and `position`.

    Every document comes at least once: the least repeated source is read exactly
    once, the others up to `max_repeats` times. Reading in order of `position`
    (0 to 1) mixes all sources evenly and visits each pass in another order. Each
    source gets its budget to within one document. Null and empty sources are one
    source, and a null text counts as one token. Columns of `documents` named copy
    or position are replaced.
    """
    columns = documents.drop("copy", "position").columns
    work = documents.select(
        F.struct(*columns).alias("document"), F.coalesce("source", F.lit("")).alias("of"),
        count_tokens(F.col("text")).alias("tokens"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).alias("block"),
        _fraction(F.col("doc_id"), F.col("text"), F.lit(1)).alias("draw"))
    blocks = keep(work.groupBy("of", "block").agg(F.sum("tokens").alias("block_tokens")), "mixture-blocks")
    sources = blocks.groupBy("of").agg(F.sum("block_tokens").alias("source_tokens"))
    total = sources.agg(F.sum("source_tokens").alias("all_tokens"))
    shares = keep(sources.join(F.broadcast(total)).select(
        "of", "source_tokens", (F.col("source_tokens") / F.col("all_tokens")).alias("share")), "source-shares")
    exponent = solve_exponent(shares, target_entropy, max_repeats)
    largest = shares.agg(F.max("share")).first()[0] or 1.0
    repeats = F.pow(F.lit(largest) / F.col("share"), F.lit(1 - exponent))
    budgets = shares.select("of", repeats.alias("repeats"), F.floor(repeats).alias("passes"),
                            ((repeats - F.floor(repeats)) * F.col("source_tokens")).alias("rest"))
    order = Window.partitionBy("of").orderBy("turn", "block")
    placed = blocks.join(budgets, "of").withColumn(
        "turn", _fraction(F.col("of"), F.col("block"), F.col("passes") + 1)).select(
        "of", "block", "repeats", "passes",
        (F.col("rest") - F.sum("block_tokens").over(order) + F.col("block_tokens")).alias("room"))
    inside = Window.partitionBy("of", "block").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    last = (F.coalesce(F.sum("tokens").over(inside), F.lit(0)) < F.col("room")).cast("int")
    copies = work.join(placed, ["of", "block"]).withColumn("copies", F.col("passes") + last)
    copy = copies.select("document", "of", "block", "draw", "repeats", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    turn = _fraction(F.col("of"), F.col("block"), F.col("copy").cast("bigint"))
    return copy.select(
        "document.*", "copy",
        F.least(((F.col("copy") - 1 + turn) + F.col("draw") * 1e-9) / F.col("repeats"), F.lit(1.0)).alias("position"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading list of a mixture in which small sources are repeated up to the limit."""
    mixed = mix_sources(read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "copy", "position")
