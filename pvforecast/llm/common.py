"""Reading corpus tables, keeping intermediate ones, and ASCII lower-casing as a Spark column."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.sources.tables import table_path
from pvforecast.sources.workspace import workspace

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    Later steps then start from stored rows: they neither repeat the work nor
    depend on executors that may be lost.
    """
    path = workspace(df.sparkSession, f"corpus/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII text takes Spark's faster `lower`."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def remainder_of_id(doc_id: Column, divisor: int) -> Column:
    """A repeatable share of the documents: crc32 of the identifier's text, modulo `divisor`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor
