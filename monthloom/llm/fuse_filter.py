"""Static membership filters for 64-bit digests: about ten bits per digest, no false negatives.

These are the binary fuse filters of Graf and Lemire (2022). A digest hashes to one cell in each of
three adjacent segments of a byte table, filled so that the three cells XOR to the digest's top
byte. The false positive rate is 1/256. A large set is split into shards; each is built by one
task and stored as one row, and Spark probes the rows without calling Python.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.llm.texts import prepare_workers
from monthloom.sizing import broadcast_if_small

DIGESTS_PER_SHARD = 1 << 16
FILTER_SCHEMA = "shard long, seed long, segment_length long, cells array<tinyint>"

# The five primes of XXH64.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def build_filters(materialized_df: DataFrame) -> DataFrame:
    """Build a filter over the ``digest`` column, returning one row per non-empty shard."""
    spark = materialized_df.sparkSession
    prepare_workers(spark)
    min_shards = math.ceil(materialized_df.count() / DIGESTS_PER_SHARD)
    num_shards = F.lit(max(min_shards, spark.sparkContext.defaultParallelism)).cast(
        "long"
    )
    sharded = materialized_df.select(
        "digest", F.pmod("digest", num_shards).alias("shard")
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(_build_shard, FILTER_SCHEMA)
        .withColumn("shards", num_shards)
    )


def probe_filters(rows: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the rows whose ``digest`` may be present in the materialized ``filters``."""
    layout = filters.select("shards").first()
    shard_matches = F.pmod("digest", F.lit(layout.shards if layout else 1)) == F.col(
        "shard"
    )
    cells = F.col("cells")
    length = F.col("segment_length")
    hashed = F.xxhash64(F.col("digest").bitwiseXOR(F.col("seed")))
    first = F.shiftright(
        F.shiftrightunsigned(hashed, 33) * (F.size(cells) - 2 * length), 31
    )
    second = (first + length).bitwiseXOR(hashed.bitwiseAND(length - 1))
    third = (first + 2 * length).bitwiseXOR(
        F.shiftright(hashed, 16).bitwiseAND(length - 1)
    )
    a, b, c = (F.get(cells, index.cast("int")) for index in (first, second, third))
    fingerprint_matches = a.bitwiseXOR(b).bitwiseXOR(c) == F.shiftright("digest", 56)
    return rows.join(
        broadcast_if_small(filters), shard_matches & fingerprint_matches, "left_semi"
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    digests = np.unique(rows["digest"].to_numpy())
    count = max(len(digests), 2)
    length = 1 << int(math.log(count, 3.33) + 2.25)
    size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(count))
    num_segments = max(math.ceil(count * size_factor / length), 3)
    for seed in itertools.count():
        # Peeling occasionally fails, so retry with a new seed and grow the table every few seeds.
        size = (num_segments + seed // 4) * length
        cell_indices = _compute_cell_indices(digests ^ seed, length, size)
        if (rounds := _peel(cell_indices, size)) is not None:
            break
    cells = np.zeros(size, np.int8)
    for digest_indices, singleton_cells in reversed(rounds):
        other_cells_xor = np.bitwise_xor.reduce(
            cells[cell_indices[digest_indices]], axis=1
        )
        cells[singleton_cells] = (digests[digest_indices] >> 56).astype(
            np.int8
        ) ^ other_cells_xor
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "seed": [seed],
            "segment_length": [length],
            "cells": pa.array([cells], pa.list_(pa.int8())),
        }
    )


def _compute_cell_indices(
    seeded_digests: np.ndarray, length: int, size: int
) -> np.ndarray:
    """Compute the three cell indices of each digest, exactly as ``probe_filters`` does."""
    hashed = _xxhash64(seeded_digests.view(np.uint64))
    first = (hashed >> 33) * (size - 2 * length) >> 31
    second = (first + length) ^ (hashed & (length - 1))
    third = (first + 2 * length) ^ (hashed >> 16 & (length - 1))
    return np.column_stack([first, second, third]).astype(np.int64)


def _peel(
    cell_indices: np.ndarray, size: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Repeatedly remove digests with an unshared cell; return the rounds, or None if any remain."""
    degrees = np.bincount(cell_indices.ravel(), minlength=size)
    index_sums = np.zeros(size, np.int64)
    np.add.at(index_sums, cell_indices.ravel(), np.arange(len(cell_indices)).repeat(3))
    rounds = []
    singleton_cells = np.flatnonzero(degrees == 1)
    while len(singleton_cells):
        digest_indices, first_positions = np.unique(
            index_sums[singleton_cells], return_index=True
        )
        rounds.append((digest_indices, singleton_cells[first_positions]))
        affected_cells = cell_indices[digest_indices].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(index_sums, affected_cells, digest_indices.repeat(3))
        singleton_cells = affected_cells[degrees[affected_cells] == 1]
    return None if degrees.any() else rounds


def _xxhash64(values: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of each long: XXH64 of its eight bytes with seed 42."""
    lane = values * _P2
    state = (_P5 + 42 + 8) ^ (lane << 31 | lane >> 33) * _P1
    state = (state << 27 | state >> 37) * _P1 + _P4
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32
