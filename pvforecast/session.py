"""Session settings sized for the data the jobs read.

Spark cannot guess a good shuffle width or split size; these settings follow
from the input size so that every shuffle partition and every scan split fits
comfortably in executor memory without spilling.
"""

from __future__ import annotations

import math

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int, checkpoint_dir: str,
                     shuffled_share: float = 0.05) -> dict[str, str]:
    """Settings for a cluster with `total_cores` reading about `input_bytes` of Parquet.

    `checkpoint_dir` must be shared storage (HDFS, object store) that all
    executors see; written tables and streaming checkpoints go under it.
    `shuffled_share` is the part of the input that column pruning and partial
    aggregation leave for a shuffle; the shuffle width follows from it.
    """
    shuffle = max(total_cores * 2, math.ceil(input_bytes * shuffled_share / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
    }
