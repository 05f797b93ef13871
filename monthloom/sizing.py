"""Size-based broadcast hints. Estimating the size does not trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BELOW_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small file-backed DataFrame; leave larger ones to be shuffled.

    Intended for lookup tables and file listings, where broadcasting avoids shuffling a fact-sized
    table. These grow with the data, hence the size check. Above the threshold, adaptive query
    execution splits the join's skewed partitions.
    """
    return F.broadcast(df) if _estimated_bytes(df) < BROADCAST_BELOW_BYTES else df


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
