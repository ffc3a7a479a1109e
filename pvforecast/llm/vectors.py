"""Integer vectors of an embeddings table, and sums over matrix cells that Spark adds up."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvforecast.llm.common import keep


def integer_vectors(embeddings: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """Rows (vec_id, x) with x = floor(scale * component) + offset, stored.

    Vectors that are null or empty, or hold a null, NaN or infinite component,
    take no part. Nor do vectors of another length than most have (the longer
    one if two are equally common).
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = keep(embeddings.where(usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset).alias("x")), "vectors")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(2).collect()
    return rows.where(F.size("x") == sizes[0]["size"]) if len(sizes) > 1 else rows


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all lists of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def summed_cells(rows: DataFrame, cells, kind: str) -> np.ndarray:
    """Sum of `cells(matrix)` over all batches of the column x, as a flat array of `kind` (bigint or double).

    Each task adds up its own batches, and Spark adds up the tasks cell by cell,
    so only one number for each cell reaches the driver.
    """
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = cells(as_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    summed = rows.select("x").mapInArrow(partial, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return summed.orderBy("cell").toArrow()["value"].to_numpy()
