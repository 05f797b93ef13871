"""Balanced corpus sharding that minimizes the size of the largest shard.

Groups of rows that must share a shard are sorted by key and given cumulative offsets. A binary
search finds the smallest capacity at which all groups fit when shards are filled in order. The
group index stays in a distributed table, and the search reads only the pages near its split points.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthloom.llm.frames import unpack_rows, pack_row, with_running_totals
from monthloom.llm.texts import apply_arrow_udf, utf8_bytes
from monthloom.sources.scratch import materialize

PAGE_SIZE = 1 << 22
GROUPS_PER_PAGE = 2048
PAGES_PER_READ = 128
CACHED_PAGES = 1024


class _GroupBoundary(NamedTuple):
    """A boundary between two groups, given by the cumulative size and row count before it."""

    offset: int
    rank: int


def text_size() -> Column:
    """Return a document's UTF-8 byte length plus one separator byte. Null text has size 1."""
    return F.octet_length(utf8_bytes()).cast("long") + 1


def text_group_key() -> Column:
    """Return a hash key that groups identical texts and orders the corpus pseudorandomly.

    Null and empty texts share a key.
    """
    return F.unhex(F.sha2(utf8_bytes(), 256))


def assign_shards(
    rows: DataFrame,
    shards: int,
    group_key: Column,
    size: Column,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is the gapless position within the shard.

    Rows are ordered by ``group_key`` and ``doc_id``, nulls first; duplicate rows each get a slot. A
    null or non-positive size counts as 1. Numbering is spread across tasks even when one group
    fills a shard. With fewer groups than shards, some shards are empty, and empty input produces
    empty output. Existing ``shard`` and ``slot`` columns are overwritten. All other columns are
    carried through the shuffle, so pass only those needed.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    packed = rows.select(
        group_key.alias("key"),
        "doc_id",
        F.greatest(size, F.lit(1)).alias("size"),
        pack_row(),
    )
    ordered = with_running_totals(materialize(packed), ["key", "doc_id"])
    group_index = _PagedGroupIndex(ordered, shards, page_size)
    starts = group_index.even_starts(group_index.smallest_capacity())
    locate = partial(_ranks_to_shard_slots, np.array([start.rank for start in starts]))
    placement = apply_arrow_udf(
        rows.sparkSession, locate, "shard int, slot long", F.col("rank")
    )
    return unpack_rows(ordered, shard=placement["shard"], slot=placement["slot"])


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write documents to new Parquet partitions ``shard=N``, balanced by byte size.

    Identical texts share a shard. A large shard is written by multiple tasks, with each file sorted
    by ``slot``.
    """
    sharded = assign_shards(docs, shards, text_group_key(), text_size())
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


class _PagedGroupIndex:
    """An index of group offsets that caches at most ``CACHED_PAGES`` pages on the driver.

    A page spans ``GROUPS_PER_PAGE`` times the mean group size, regardless of the size unit, and is
    capped at ``page_size`` units.
    """

    def __init__(self, ordered: DataFrame, shards: int, page_size: int) -> None:
        groups = ordered.groupBy("key").agg(
            F.min("offset").alias("start"),
            F.min("rank").alias("start_rank"),
            F.max(F.col("offset") + F.col("size")).alias("stop"),
            (F.max("rank") + 1).alias("stop_rank"),
        )
        self._groups = materialize(groups.drop("key").orderBy("start"))
        stats = self._groups.selectExpr(
            "count(*)", "max(stop)", "max(stop_rank)", "max(stop - start)"
        ).first()
        n_groups, total_size, n_rows, self._largest = (value or 0 for value in stats)
        self._end = _GroupBoundary(total_size, n_rows)
        self._shards = shards
        self._page_size = min(
            page_size, GROUPS_PER_PAGE * total_size // max(n_groups, 1)
        )
        self._pages: dict[int, np.ndarray] = {}

    def smallest_capacity(self) -> int:
        """Return the minimum shard capacity that fits all groups in order without splitting any."""
        mean = -(-self._end.offset // self._shards)
        low = max(mean, self._largest)
        high = mean + self._largest
        if self._fits(low):
            return low
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self._fits(middle) else (middle, high)
        return high

    def even_starts(self, capacity: int) -> list[_GroupBoundary]:
        """Return each shard's start boundary, as close to an even split as ``capacity`` allows.

        Filling each shard greedily would leave all the unused capacity in the last shards.
        """
        earliest = [self._end]
        for _ in range(self._shards - 1):
            earliest.append(self._around(earliest[-1].offset - capacity, -capacity)[1])
        starts = [_GroupBoundary(0, 0)]
        for remaining_shards in range(self._shards, 1, -1):
            start = starts[-1].offset
            target_size = -(-(self._end.offset - start) // remaining_shards)
            before, after = self._around(start + target_size, target_size)
            after_is_closer = 2 * (start + target_size) > before.offset + after.offset
            nearest = after if after_is_closer or before.offset == start else before
            latest = self._around(start + capacity, capacity)[0]
            starts.append(min(max(nearest, earliest[remaining_shards - 1]), latest))
        return starts

    def _fits(self, capacity: int) -> bool:
        offset = 0
        for _ in range(self._shards):
            offset = self._around(offset + capacity, capacity)[0].offset
        return offset == self._end.offset

    def _around(
        self, offset: int, stride: int
    ) -> tuple[_GroupBoundary, _GroupBoundary]:
        """Return the nearest group boundaries at or before and at or after ``offset``."""
        if not 0 < offset < self._end.offset:
            boundary = self._end if offset > 0 else _GroupBoundary(0, 0)
            return boundary, boundary
        if offset // self._page_size not in self._pages:
            self._read_ahead(offset, stride)
        page = self._pages[offset // self._page_size]
        group = page[np.searchsorted(page[:, 0], offset, "right") - 1].tolist()
        before = _GroupBoundary(*group[:2])
        after = _GroupBoundary(*group[2:])
        return before, before if before.offset == offset else after

    def _read_ahead(self, offset: int, stride: int) -> None:
        """Load the page at ``offset`` and prefetch those likely to hold the next split points."""
        if len(self._pages) > CACHED_PAGES - PAGES_PER_READ:
            self._pages.clear()
        offsets = (offset + step * stride for step in range(PAGES_PER_READ))
        page_ids = {
            pos // self._page_size for pos in offsets if 0 < pos < self._end.offset
        }
        uncached_ids = page_ids - self._pages.keys()
        spans = {
            n: (n * self._page_size, (n + 1) * self._page_size) for n in uncached_ids
        }
        predicate = " OR ".join(
            f"stop > {low} AND start < {high}" for low, high in spans.values()
        )
        table = self._groups.filter(predicate).toArrow().sort_by("start")
        groups = np.column_stack([column.to_numpy() for column in table.columns])
        for page_id, (low, high) in spans.items():
            self._pages[page_id] = groups[(groups[:, 2] > low) & (groups[:, 0] < high)]


def _ranks_to_shard_slots(start_ranks: np.ndarray, ranks: pa.Array) -> pa.StructArray:
    """Map each rank to its shard and slot, given the rank of each shard's first row."""
    ranks = ranks.to_numpy()
    shards = (np.searchsorted(start_ranks, ranks, "right") - 1).astype(np.int32)
    return pa.StructArray.from_arrays(
        [shards, ranks - start_ranks[shards]], ["shard", "slot"]
    )
