"""Regression quality as plain aggregates, computed in one distributed pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, r2 = 1 - SSE/SST (null when SST is 0 or n is 0), rmse and mae."""
    err = F.col(label) - F.col(prediction)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    r2 = F.when((F.col("n") > 0) & (F.col("_sst") > 0), F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return agg.select("n", r2.alias("r2"), "rmse", "mae")


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """RMSE as a number (one small aggregate)."""
    err = F.col(label) - F.col(prediction)
    return df.agg(F.sqrt(F.avg(err * err)).alias("r")).first()["r"]
