"""Skew-resistant joins and running totals that stay distributed when one key holds most rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthloom.llm.texts import prepare_workers
from monthloom.session import create_literal_df
from monthloom.sources.scratch import materialize

HOT_GROUPS = 4096
BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since results cannot refer to them."""
    return docs.filter(F.col("doc_id").isNotNull())


def pack_row() -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Unpack the ``pack_row`` struct and add ``extra_columns``, replacing same-named columns."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in extra_columns.items()}
    return rows.select(*columns.values())


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Broadcast a narrow DataFrame of up to ``BROADCAST_ROWS`` rows; leave larger ones to shuffle.

    Uses the row count because ids compress so well that file size understates the in-memory size.
    """
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def join_groups(members: DataFrame, groups: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join materialized ``members`` to ``groups``, which must have one row per join key.

    Hot groups, whose ``group_size`` exceeds ``1 / HOT_GROUPS`` of the total, are broadcast to avoid
    shuffling their members. There are at most ``HOT_GROUPS`` of them. The rest use a shuffle join.
    """
    groups, key = materialize(groups), list(key)
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    is_hot = F.col("group_size") > max(1, total // HOT_GROUPS)
    hot_groups = F.broadcast(groups.filter(is_hot))
    shuffle_joined = members.join(hot_groups, key, "left_anti").join(
        groups.filter(~is_hot), key
    )
    return members.join(hot_groups, key).unionByName(shuffle_joined)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return one row for each ``doc_id`` that is not in ``excluded``.

    For duplicate ids, keep the row whose text sorts last. Only those rows are aggregated, so all
    other texts avoid a shuffle as long as the list of ids is small enough to broadcast.
    """
    docs = drop_null_doc_ids(docs)
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    drop_flags = excluded.select("doc_id", F.lit(True).alias("goes"))
    drop_flags = drop_flags.unionByName(
        duplicate_ids.select("doc_id", F.lit(False).alias("goes"))
    )
    drop_flags = broadcast_if_small(
        materialize(drop_flags.groupBy("doc_id").agg(F.max("goes").alias("goes")))
    )
    unique_docs = docs.join(drop_flags, "doc_id", "left_anti")
    duplicate_docs = docs.join(drop_flags.filter("NOT goes"), "doc_id", "left_semi")
    max_row = F.max_by(pack_row(), F.struct("text", F.to_json(pack_row())))
    deduplicated = duplicate_docs.groupBy("doc_id").agg(max_row.alias("row"))
    return unique_docs.union(deduplicated.select("row.*")).select(
        *map(_quote_identifier, docs.columns)
    )


def with_running_totals(materialized_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank`` and ``offset``: the count and total ``size`` of all preceding rows.

    Each range partition is summed by its own task. Only per-partition totals are collected.
    """
    spark = materialized_df.sparkSession
    prepare_workers(spark)
    partitioned = materialized_df.repartitionByRange(*order).sortWithinPartitions(
        *order
    )
    schema = (
        StructType([*materialized_df.schema]).add("rank", "long").add("offset", "long")
    )
    local_totals = partitioned.mapInArrow(
        _add_partition_running_totals, schema
    ).withColumn("range", F.spark_partition_id())
    local_totals = materialize(local_totals)
    offsets, row_count, size = [], 0, 0
    for total in sorted(
        local_totals.groupBy("range").agg(F.count("*"), F.sum("size")).collect()
    ):
        offsets.append((total[0], row_count, size))
        row_count = row_count + total[1]
        size = size + total[2]
    offsets_df = create_literal_df(
        spark, offsets, "range int, rows_before long, size_before long"
    )
    return local_totals.join(F.broadcast(offsets_df), "range").select(
        *materialized_df.columns,
        (F.col("rank") + F.col("rows_before")).alias("rank"),
        (F.col("offset") + F.col("size_before")).alias("offset"),
    )


def _add_partition_running_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_count = total_size = 0
    for batch in batches:
        sizes = batch["size"].to_numpy().astype(np.int64)
        ranked = batch.append_column(
            "rank", pa.array(row_count + np.arange(len(sizes)))
        )
        yield ranked.append_column(
            "offset", pa.array(total_size + np.cumsum(sizes) - sizes)
        )
        row_count = row_count + len(sizes)
        total_size = total_size + int(sizes.sum())


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
