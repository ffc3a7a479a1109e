"""Prepares a document table for training: drops what must not be learnt and mixes the rest.

Each stage takes the documents that the one before it kept. All stages but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.llm.common import keep, read_corpus
from pvforecast.llm.decontamination import find_benchmark_items
from pvforecast.llm.line_dedup import drop_shared_lines
from pvforecast.llm.mixing import mix_sources
from pvforecast.llm.near_dedup import near_duplicates
from pvforecast.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    Null and empty texts stay, and so does every one of repeated rows.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that others hold too. A null text becomes an empty one."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, and all others.

    Of repeated rows with one doc_id, one stays. Documents without words or
    without doc_id are nobody's duplicates.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    repeated = keep(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    single = docs.join(repeated.union(copies), "doc_id", "left_anti")
    first = docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return single.select(docs.columns).union(first.select(docs.columns))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none."""
    leaks = find_benchmark_items(docs, read_corpus(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The reading list of the training run: documents with copy number and position.

    Every document comes at least once. Null and empty sources are one source.
    """
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`, each from the stored result of the one before."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
