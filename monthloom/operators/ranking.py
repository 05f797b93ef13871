"""Ranking and top-N selection without sorting a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthloom.sources.scratch import checkpoint


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(f"{rank_column} <= {n}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "place").drop("place")


def mode_per_group(
    counts_df: DataFrame, key: str, value_column: str, count_column: str
) -> DataFrame:
    """Return each key's most frequent value, given one count per key and value.

    Null is treated as a value. Ties go to the smallest value, with nulls last.
    """
    mode_sql = f"min_by({value_column}, (-{count_column}, isnull({value_column}), {value_column})) AS {value_column}"
    return counts_df.groupBy(key).agg(F.expr(mode_sql))


def range_partition(
    df: DataFrame, order_by: Sequence[Column | str], rows_per_partition: int
) -> DataFrame:
    """Count the rows and range-partition them, with at least one partition per ``rows_per_partition``.

    If the session's shuffle partitions suffice, the number is left unset so AQE coalesces small ones.
    """
    num_partitions = math.ceil(df.count() / rows_per_partition)
    if num_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(*order_by)
    return df.repartitionByRange(num_partitions, *order_by)


def with_ordered_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str
) -> DataFrame:
    """Add unique ids that increase in sort order, with gaps. A checkpoint keeps them stable."""
    return checkpoint(
        df.orderBy(*order_by).withColumn(id_column, F.monotonically_increasing_id())
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Add a global row number, starting at 1, in the given sort order.

    An unpartitioned window would sort all rows in one task. Here the sort is distributed, and
    only the per-partition row counts go to a single task to compute each partition's offset.
    """
    id_columns = {
        "part": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(id_columns))
    sizes_df = sorted_df.groupBy("part").agg(
        F.expr("count(*) AS size"), F.expr("max(row_id) AS last")
    )
    offsets_df = sizes_df.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - last AS shift"
    )
    ranked_df = sorted_df.join(offsets_df, "part").withColumn(
        rank_column, F.expr("row_id + shift")
    )
    return ranked_df.select(rank_column, *df.columns)
