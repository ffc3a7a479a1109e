"""Dropping lines that many documents share, decided without moving any text.

Each document sends only the hashes of its lines. Partial sums shrink every
repeated line to a few rows before the hashes are range-partitioned and sorted
by document, so the first row of each hash names the document that keeps the
line. What returns to a document is a compressed bitmap of the lines it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvforecast.llm.common import ascii_lower, keep, read_corpus

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3

_BLANKS = " \t\n\x0b\x0c\r"
_SLICES = 64
_WORD = 64


def line_hashes(documents: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Position and key hash of every line whose key has at least `min_chars` characters.

    A line's key is the line without blanks at its ends and with A-Z lower-cased.
    Two 64-bit hashes stand for it, so different lines do not meet. The second
    starts from a constant: one that went on from the first would add nothing.
    """
    lines = documents.where("doc_id is not null").select(
        "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    stripped = lines.select("doc_id", "position", F.btrim("line", F.lit(_BLANKS)).alias("line")).where(
        F.char_length("line") >= min_chars)
    key = stripped.select("doc_id", "position", ascii_lower(F.col("line")).alias("key"))
    return key.select("doc_id", "position", F.xxhash64("key").alias("hash"),
                      F.xxhash64(F.lit(1), "key").alias("check"))


def shared_lines(hashes: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Lines found in at least `min_documents` documents, with the largest doc_id that holds each.

    Counting per slice of documents first leaves at most `_SLICES` rows of a line,
    however many documents hold it.
    """
    part = hashes.groupBy("hash", "check", "doc_id").agg(F.lit(1).alias("one"))
    part = part.groupBy("hash", "check", F.pmod(F.xxhash64("doc_id"), F.lit(_SLICES)).alias("slice")).agg(
        F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("holder"))
    line = Window.partitionBy("hash", "check")
    ranked = part.repartitionByRange("hash", "check").select(
        "hash", "check", "holder", F.row_number().over(line.orderBy(F.desc("holder"))).alias("rank"),
        F.sum("documents").over(line).alias("documents"))
    return ranked.where((F.col("rank") == 1) & (F.col("documents") >= min_documents)).select(
        "hash", "check", "holder")


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_LINE_CHARS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines each document keeps: doc_id and `keeps`, a sparse bitmap.

    `keeps` lists (word, bits) for each 64 lines of which some go; bit i of word w
    is line 64 w + i. Words that are not listed keep all their lines, and
    documents that keep everything have no row.
    """
    hashes = line_hashes(documents, min_chars)
    dropped = (hashes.join(shared_lines(hashes, min_documents), ["hash", "check"])
               .where(F.col("doc_id") != F.col("holder")))
    bit = F.expr(f"shiftleft(1L, position % {_WORD})")
    words = dropped.groupBy("doc_id", F.expr(f"position div {_WORD}").cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keeps"))


def dropped_positions(keeps: Column) -> Column:
    """Positions of the lines that a bitmap drops."""
    return F.flatten(F.transform(keeps, lambda w: F.filter(
        F.sequence(w.word * _WORD, w.word * _WORD + _WORD - 1),
        lambda p: F.getbit(w.bits, p % _WORD) == 0)))


def drop_shared_lines(documents: DataFrame, min_chars: int = MIN_LINE_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`documents` with shared lines removed from `text`, plus `n_lines` and `n_dropped`.

    A line shared by at least `min_documents` documents stays only in the one with
    the largest doc_id, there as often as it occurs. A null or empty text is one
    empty line and comes back empty. Rows without a doc_id keep all their lines;
    repeated rows of one doc_id count as one document. Columns of `documents` with
    the names of the added ones are replaced.
    """
    documents = documents.drop("n_lines", "n_dropped", "keeps")
    bitmaps = keep(keep_bitmaps(documents, min_chars, min_documents), "line-bitmaps")
    lines = documents.withColumn("text", F.split(F.coalesce("text", F.lit("")), "\n", -1))
    joined = lines.join(bitmaps.hint("merge"), "doc_id", "left")
    gone = F.coalesce(dropped_positions(F.col("keeps")), F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("text") - 1), gone)
    lines_kept = F.when(F.col("keeps").isNull(), F.col("text")).otherwise(
        F.transform(kept, lambda p: F.get(F.col("text"), p)))
    return joined.select(
        *[F.array_join(lines_kept, "\n").alias("text") if c == "text" else F.col(c) for c in documents.columns],
        F.size("text").cast("bigint").alias("n_lines"), F.size(gone).cast("bigint").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many go because other documents hold them, and a digest of what stays."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
