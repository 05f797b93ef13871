"""Exactly-once micro-batch writes to tables.

On restart, Spark replays the unfinished batch with the same batch id. Each table records its last
batch id in the same commit as the rows, and skips batches that are already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthloom.operators.counts import sum_by_keys
from monthloom.operators.incremental import collect_distinct_periods
from monthloom.sources.scratch import materialize, temporary_folder
from monthloom.sources.table import StagedWrite, Table


def create_table_writer(
    stream_df: DataFrame, table: Table, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer that calls ``write_batch`` for each uncommitted batch.

    ``write_batch`` must commit to ``table`` as its last step. The checkpoint is stored in the
    table's folder, so the two are always moved or deleted together.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not _is_batch_committed(table, batch_id):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(write_if_uncommitted)
    return writer.option("checkpointLocation", f"{table.folder}/_stream")


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the writer with an ``availableNow`` trigger and block until it finishes."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_once(table: Table, data: DataFrame | StagedWrite, batch_id: int) -> None:
    """Append a batch idempotently, skipping it if a previous attempt already committed it."""
    if not _is_batch_committed(table, batch_id):
        table.append(data, last_batch=batch_id)


def upsert_counts_once(
    table: Table,
    counts_df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Idempotently upsert a batch's counts by ``time_col`` and ``keys``, adding to existing counts.

    Only the month partitions present in the batch are read and rewritten. Range partitioning by
    time also keeps the output files few and sorted.
    """
    if _is_batch_committed(table, batch_id):
        return
    month_col = table.period_column
    with temporary_folder(table.spark, "batch-counts") as folder:
        df = materialize(
            counts_df.withColumn(month_col, F.trunc(time_col, "month")),
            f"{folder}/rows",
        )
        months = collect_distinct_periods(df, month_col)
        if table.exists():
            df = df.unionByName(table.read(months))
        merged_df = sum_by_keys(
            [month_col, time_col, *keys], df.repartitionByRange(time_col, *keys)
        )
        sorted_df = merged_df.sortWithinPartitions(month_col, time_col).select(
            df.columns
        )
        table.replace_periods(sorted_df, months, last_batch=batch_id)


def _is_batch_committed(table: Table, batch_id: int) -> bool:
    return table.properties().get("last_batch", -1) >= batch_id
