"""Plain partitioned Parquet tables whose writes are staged, validated and then committed.

Spark's built-in overwrite deletes the old files before the new ones can be validated, and cannot
truncate a partition. New rows are therefore written to a staging directory and then moved in::

    <warehouse>/<table>/source_period=2025-01-01/part-....parquet    readable by any tool
    <warehouse>/_work/<table>/<change>/new                           staged rows
    <warehouse>/_work/<table>/<change>/old                           the rows they replaced

During a commit, a marker file in the table directory records the pending moves. A job that fails
before writing the marker leaves the table unchanged; after that, the next access completes the
commit. Rows from earlier runs are archived, never deleted. Only one job may use a table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from threading import RLock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthloom.session import overridden
from monthloom.sources.filesystem import Location
from monthloom.sources.inputs import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

_STATE, _MARKER = "_state.json", "_swap.json"

# Open files per task: covers five years of monthly partitions, for accepted and rejected rows.
MAX_OPEN_FILES = 128
# Each open file buffers one compressed row group.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def in_periods(column: str, periods: Collection[date | str]) -> Column:
    """Build a ``column IN periods`` predicate, using literals to enable partition pruning."""
    literals = ", ".join(f"DATE'{period}'" for period in sorted(periods))
    return F.expr(f"{column} IN ({literals})" if periods else "false")


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write, stored in ``subfolder`` of the work directory for ``change``."""

    change: str
    schema: StructType
    subfolder: str = "new"


class Table:
    """A table in ``folder``, partitioned by the date column ``period_column`` if one is given.

    Every write accepts keyword ``properties``, which are committed with the rows. Jobs use them to
    track progress. A DataFrame read from a table is valid until its partitions are modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_column: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.period_column = period_column
        self._format = file_format
        self._lock = RLock()
        self._last_read: tuple[str, DataFrame] | None = None
        # Paths written by this instance, which it can therefore safely clean up.
        self._own_changes: dict[str, Location] = {}
        self._own_entries: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write, even an empty one, has been committed."""
        return bool(self._state())

    def properties(self) -> dict[str, Any]:
        """Return the latest committed value of every table property."""
        return self._state().get("properties", {})

    def revisions(self) -> dict[str, str]:
        """Map every period ever written or truncated to the ID of its latest change."""
        return self._state().get("revisions", {})

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``periods`` without listing other partitions' files."""
        with self._lock:
            state = self._state()
            if not state:
                raise FileNotFoundError(f"no table has been stored in {self.folder}")
            if periods is not None:
                return self.read_files(self._partitions(periods))
            if self._last_read is None or self._last_read[0] != state["change"]:
                schema = StructType.fromJson(state["schema"])
                self._last_read = (
                    state["change"],
                    self._load(self._root, [""], schema),
                )
            return self._last_read[1]

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the given files or partition directories, relative to the table root."""
        return self._load(
            self._root, paths, StructType.fromJson(self._state()["schema"])
        )

    def files_holding(self, keys_df: DataFrame, periods: Collection[date]) -> list[str]:
        """List the files in ``periods`` that contain a row matching a key in ``keys_df``."""
        if not self._partitions(periods):
            return []
        file_path = F.format_string(
            f"{self.period_column}=%s/%s",
            F.col(self.period_column).cast("string"),
            F.col("_metadata.file_name"),
        )
        existing_df = self.read(periods).select(
            *keys_df.columns, file_path.alias("file")
        )
        matched_df = (
            existing_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file")
            .distinct()
        )
        return [row.file for row in matched_df.collect()]

    def overwrite(self, rows: DataFrame | StagedWrite, **properties: Any) -> None:
        """Replace all rows."""
        staged = self.stage(rows)
        periods = self.revisions()
        self._swap(staged, _list_data_entries(self._root), periods, properties)

    def append(self, rows: DataFrame | StagedWrite, **properties: Any) -> None:
        """Append rows to the table."""
        self._swap(self.stage(rows), [], [], properties)

    def replace_periods(
        self,
        rows: DataFrame | StagedWrite,
        periods: Collection[date],
        **properties: Any,
    ) -> None:
        """Overwrite the partitions for ``periods``, truncating any with no data in ``rows``."""
        staged = self.stage(rows)
        if unexpected_periods := sorted(
            self._periods_of(staged) - set(map(str, periods))
        ):
            raise ValueError(
                f"rows of {unexpected_periods} lie outside the periods to be replaced"
            )
        self._swap(staged, self._partitions(periods), periods, properties)

    def replace_files(
        self,
        rows: DataFrame,
        files: Collection[str],
        periods: Collection[date],
        **properties: Any,
    ) -> None:
        """Replace ``files`` with ``rows``. The given ``periods`` are always marked as changed."""
        self._swap(self.stage(rows), files, periods, properties)

    def stage(self, rows: DataFrame | StagedWrite, *partition_by: str) -> StagedWrite:
        """Write rows to a staging directory so they can be validated before being committed.

        Concurrent writers send each row directly to its partition's file. By default Spark would
        first sort a task's whole input, uncompressed; here it sorts only the rows that remain once
        ``MAX_OPEN_FILES`` is reached.
        """
        if isinstance(rows, StagedWrite):
            return rows
        change_dir = self._work.new_subfolder("change")
        self._own_changes[change_dir.name] = change_dir
        partition_columns = [*partition_by, *filter(None, [self.period_column])] or None
        is_csv = self._format == "csv"
        options = (
            CSV_WRITE_OPTIONS if is_csv else {"parquet.block.size": ROW_GROUP_BYTES}
        )
        with overridden(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            MAX_OPEN_FILES,
        ):
            rows.write.save(
                f"{change_dir.uri}/new",
                self._format,
                partitionBy=partition_columns,
                **options,
            )
        return StagedWrite(change_dir.name, rows.schema)

    def stage_accepted(
        self, rows: DataFrame, rejection_count_column: str
    ) -> tuple[StagedWrite, DataFrame]:
        """Stage the rows with a rejection count of 0 and return the rejected rows separately.

        A single write produces both outputs. The accepted rows omit ``rejection_count_column``.
        The rejected rows are readable until the staged write is committed.
        """
        change_id = self.stage(rows, rejection_count_column).change
        rejected_df = self.read_draft(StagedWrite(change_id, rows.schema)).filter(
            f"{rejection_count_column} > 0"
        )
        return (
            StagedWrite(
                change_id,
                rows.drop(rejection_count_column).schema,
                f"new/{rejection_count_column}=0",
            ),
            rejected_df,
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read the staged rows. The result is valid until they are committed."""
        staging_dir = self._staged(staged)
        return self._load(
            staging_dir, [""] if staging_dir.exists() else [], staged.schema
        )

    def unused_folders(self) -> list[str]:
        """List archive and abandoned staging directories, which a retention job may delete."""
        self._state()
        return [(self._work / name).uri for name in sorted(self._work.names())]

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.folder)

    @cached_property
    def _work(self) -> Location:
        parent, _, name = self._root.uri.rpartition("/")
        return Location(self.spark, f"{parent}/_work/{name}")

    def _staged(self, staged: StagedWrite) -> Location:
        return self._work / f"{staged.change}/{staged.subfolder}"

    def _periods_of(self, staged: StagedWrite) -> set[str]:
        partition_names = (
            _list_data_entries(self._staged(staged)) if self.period_column else []
        )
        return {name.partition("=")[2] for name in partition_names}

    def _partitions(self, periods: Collection[date]) -> list[str]:
        partition_names = {f"{self.period_column}={period}" for period in periods}
        return (
            sorted(partition_names.intersection(self._root.names()))
            if self.exists()
            else []
        )

    def _load(
        self, base_dir: Location, paths: Collection[str], schema: StructType
    ) -> DataFrame:
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        options = {"basePath": base_dir.uri} | (
            CSV_READ_OPTIONS if self._format == "csv" else {}
        )
        uris = [f"{base_dir.uri}/{path}" for path in paths]
        df = self.spark.read.load(uris, self._format, schema, **options)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _state(self) -> dict[str, Any]:
        with self._lock:
            if (self._root / _MARKER).exists():
                self._finish_swap(**json.loads((self._root / _MARKER).read_text()))
            state_file = self._root / _STATE
            return json.loads(state_file.read_text()) if state_file.exists() else {}

    def _swap(
        self,
        staged: StagedWrite,
        leaving: Collection[str],
        periods: Collection,
        properties: dict,
    ) -> None:
        with self._lock:
            old_state = self._state()
            changed_periods = {*map(str, periods), *self._periods_of(staged)}
            state = {
                "change": staged.change,
                "schema": staged.schema.jsonValue(),
                "revisions": old_state.get("revisions", {})
                | dict.fromkeys(changed_periods, staged.change),
                "properties": old_state.get("properties", {}) | properties,
            }
            leaving = [*leaving, _STATE] if old_state else [*leaving]
            pending_commit = {
                "state": state,
                "subfolder": staged.subfolder,
                "leaving": leaving,
            }
            self._root.create_file(_MARKER, json.dumps(pending_commit))
            added_entries = self._finish_swap(**pending_commit)

            owns_all_replaced = self._own_entries.issuperset(leaving)
            self._own_entries.difference_update(leaving)
            if change_dir := self._own_changes.pop(staged.change, None):
                self._own_entries.update(added_entries, [_STATE])
                if owns_all_replaced:
                    change_dir.remove()

    def _finish_swap(
        self, state: dict, subfolder: str, leaving: Collection[str]
    ) -> list[str]:
        """Complete any pending moves recorded in the commit marker."""
        change_dir = self._work / state["change"]
        for parent in {f"old/{path}".rpartition("/")[0] for path in leaving}:
            (change_dir / parent).make()
        for path in leaving:
            (self._root / path).move_to(change_dir / f"old/{path}")
        added_entries = _move_entries(change_dir / subfolder, self._root)
        if not (self._root / _STATE).exists():
            self._root.create_file(_STATE, json.dumps(state))
        (self._root / _MARKER).move_to(change_dir.make() / _MARKER)
        return added_entries


def _list_data_entries(folder: Location) -> list[str]:
    """List data files and partition directories, skipping hidden entries as Spark does."""
    return [
        name
        for name in folder.names()
        if "=" in name or not name.startswith(("_", "."))
    ]


def _move_entries(source: Location, target: Location) -> list[str]:
    """Move all data, merging partition directories, and return the names new to ``target``."""
    added_entries = []
    for name in _list_data_entries(source):
        if (source / name).move_to(target / name):
            added_entries.append(name)
        elif "=" in name:
            _move_entries(source / name, target / name)
    return added_entries
