"""Skew-tolerant deduplication helpers that separate first occurrences from their duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000
MAX_HOT_VALUES = 1_000


def collapse_hot_duplicates(
    df: DataFrame, key_column: str, share: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Collapse duplicates on hot keys and add ``copies``, the input row count per output row.

    Grouping by all columns would shuffle every row, so hot keys are first detected on
    ``key_column``, which must be equal across duplicates. A key is hot if it occurs more than
    ``share`` times and is among the ``MAX_HOT_VALUES`` most frequent. Only rows with hot keys are
    aggregated before the shuffle. All other rows pass through with ``copies = 1``.
    """
    key_hash = F.xxhash64(key_column)
    counts = df.groupBy(key_hash.alias("value")).count().filter(F.col("count") > share)
    is_hot = key_hash.isin(
        [row.value for row in counts.orderBy(F.desc("count")).take(MAX_HOT_VALUES)]
    )
    collapsed = df.filter(is_hot).groupBy(*df.columns).agg(F.expr("count(*) AS copies"))
    return df.filter(~is_hot).selectExpr("*", "1L AS copies").union(collapsed)


def mark_first_occurrences(
    df: DataFrame, identity: Sequence[str], preference: Sequence[Column]
) -> DataFrame:
    """Add ``is_first_copy``, flagging the first row per ``identity`` key in ``preference`` order.

    ``df`` must have a ``copies`` column. The first occurrence gets ``copies = 1``, and its
    remaining copies are split into a separate row.
    """
    row_number = F.row_number().over(Window.partitionBy(*identity).orderBy(*preference))
    split_expr = """
        stack(2, true, bigint(place = 1), false, delivered - bigint(place = 1))
        AS (is_first_copy, copies)"""
    ranked = df.withColumn("place", row_number).withColumnRenamed("copies", "delivered")
    return (
        ranked.selectExpr("*", split_expr)
        .filter("copies > 0")
        .drop("place", "delivered")
    )


def repeat_rows(df: DataFrame, share: int = COPIES_PER_CHUNK) -> DataFrame:
    """Explode each row into ``copies`` rows and drop that column.

    To avoid skewed task output, rows with multiple copies are first split into chunks of at most
    ``share`` copies and repartitioned across all cores. ``df`` is scanned twice and should be
    materialized.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    exploded = (
        df.filter("copies > 1")
        .withColumn("dealt", F.expr(f"explode(sequence(0L, copies - 1, {share}L))"))
        .withColumn("copies", F.expr(f"least(copies - dealt, {share})"))
        .drop("dealt")
        .repartition(num_partitions)
        .withColumn("copies", F.expr("explode(array_repeat(1L, int(copies)))"))
    )
    return df.filter("copies = 1").unionByName(exploded).drop("copies")
