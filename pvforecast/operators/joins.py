"""Join helpers.

Dimension tables (stations, metering points) are tiny next to the readings and
the archive, so they are broadcast to skip a shuffle of the large side - but only
after their size is checked. Above the limit the join is left to Catalyst and
AQE, which pick a shuffled join.

Only base dimensions are counted as they are: counting a table derived from
the large inputs would run its whole plan twice. Small derived tables
(hour-of-day caps, per-meter statistics) go through `join_derived`, which
materialises them once before deciding between a broadcast and a salted join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have to be broadcast. A few million narrow rows stay
# well under the default 8 GB broadcast limit and executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast join for `df` when it has at most `max_rows` rows.

    The count runs one small job over the dimension. Larger inputs are returned
    unhinted, so the join shuffles both sides instead of overloading executors.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_derived(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
    salts: int = 32,
) -> DataFrame:
    """Join `big` to a small table derived from the large inputs (per-key statistics, caps).

    The small side is materialised once with a reliable checkpoint, so its
    plan never runs twice, and counted. Under `max_rows` it is broadcast. Over
    it, the join is salted: every big row gets one of `salts` buckets from a
    hash of its content and the small side is copied into every bucket, so a
    key holding a third of all rows is spread over `salts` tasks.
    """
    small = small.checkpoint(eager=True)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return big.withColumn("_salt", bucket).join(salted_small, [*on, "_salt"], how).drop("_salt")
