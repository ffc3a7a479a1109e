"""Where jobs keep the tables they write.

Tables written by the workflow (the extended archive, the current-forecast
table, ledgers, streaming checkpoints) live under the cluster's shared
checkpoint folder, named by the `spark.checkpoint.dir` setting, so that every
executor sees them and they survive the loss of any one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; fails when none is configured."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for checkpoints "
            "and written tables"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for the tables of one job under the shared checkpoint folder.

    With `fresh`, the folder gets a unique suffix so that a run starts from empty.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{checkpoint_root(spark)}/pvforecast/{name}{suffix}"
