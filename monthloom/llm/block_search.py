"""Exact top-k inner product search that prunes blocks that cannot improve the result.

Implements the block-max pruning of Mallia, Suel and Tonellotto (2024), storing block minima as well
as maxima because terms can be negative. The index orders vectors so that similar ones are adjacent,
then splits them into blocks. A query visits blocks in descending order of upper bound, scores each
using its forward index, and stops once the bound drops below its k-th best score.

Both the index and the query set can be arbitrarily large. They are cogrouped into tiles of one
index segment and one query batch, so no task holds more than about ``tile_values`` vector
components from either side.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthloom.llm.texts import prepare_workers
from monthloom.sources.scratch import materialize

TILE_VALUES = 1 << 21
BLOCK_ROWS = 32

_MAX_BOUNDS_PER_BATCH = 1 << 21
_BLOCK_SCHEMA = "segment long, vec_ids array<long>, forward array<long>, maxima array<long>, minima array<long>"
_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class BlockIndex:
    """Index with one row per block, in ``segments`` partitions, of vectors padded to ``width``."""

    blocks: DataFrame
    segments: int
    width: int


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(x * scale)`` and materialize ``vec_id`` and ``terms``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep the lexicographically largest vector. Other columns are ignored.
    """
    all_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & all_finite)
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.max(terms).alias("terms")))


def build_index(
    vectors: DataFrame, block_rows: int = BLOCK_ROWS, tile_values: int = TILE_VALUES
) -> BlockIndex:
    """Build a block index from the output of ``quantize``. Shorter vectors are zero-padded."""
    spark = vectors.sparkSession
    prepare_workers(spark)
    num_rows, width = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("terms")), F.lit(1))
    ).first()
    num_segments = max(
        math.ceil(num_rows * width / tile_values), spark.sparkContext.defaultParallelism
    )
    segmented_df = vectors.select(
        _hash_partition_id(num_segments).alias("segment"), "vec_id", "terms"
    )
    blocks = segmented_df.groupBy("segment").applyInArrow(
        lambda segment: _split_into_blocks(segment, width, block_rows), _BLOCK_SCHEMA
    )
    return BlockIndex(blocks, num_segments, width)


def search(
    index: BlockIndex, queries: DataFrame, k: int, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k``, excluding self-matches.

    ``queries`` must come from ``quantize``. Ties are broken by the smaller id. A query returns
    fewer than ``k`` rows if there are too few candidates, and none if the index is empty. Scores
    must fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_batches = max(math.ceil(queries.count() * index.width / tile_values), 1)
    replicated_queries = queries.select(
        _explode_partition_ids(index.segments).alias("segment"),
        _hash_partition_id(num_batches).alias("batch"),
        F.col("vec_id").alias("query_id"),
        F.slice("terms", 1, index.width).alias("weights"),
    )
    replicated_blocks = index.blocks.withColumn(
        "batch", _explode_partition_ids(num_batches)
    )
    tiles = replicated_blocks.groupBy("segment", "batch").cogroup(
        replicated_queries.groupBy("segment", "batch")
    )
    search_tile = partial(_search_tile, width=index.width, k=k)
    candidates = tiles.applyInArrow(
        lambda blocks, batch: search_tile(blocks, batch),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class Segment:
    """The index blocks of one tile. ``visits`` counts the (query, block) pairs that were scored."""

    def __init__(self, blocks: pa.Table, width: int, largest_query_norm: float) -> None:
        maxima = _to_padded_matrix(blocks["maxima"], width)
        minima = _to_padded_matrix(blocks["minima"], width)
        score_bound = largest_query_norm * max(
            float(maxima.max()), -float(minima.min())
        )
        if score_bound >= 2**63:
            raise OverflowError(
                "scores would not fit in 64 bits; quantize with a smaller scale"
            )
        # Multiplication is much faster in float64, and exact as long as all sums stay below 2^53.
        self._type = np.float64 if score_bound < 2**53 else np.int64
        self._maxima, self._minima = maxima.T.astype(self._type), minima.T.astype(
            self._type
        )
        self._ids = [ids.values.to_numpy() for ids in blocks["vec_ids"]]
        self._first_ids = np.array([ids.min() for ids in self._ids])
        self._forward = [
            terms.values.to_numpy().reshape(-1, width).T.astype(self._type)
            for terms in blocks["forward"]
        ]
        self.visits = 0

    def top(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top ``k`` matches.

        Queries traverse their own block orderings in lockstep, in rounds that double in size, so
        queries that need the same block in a round can score it with one matrix multiplication.
        """
        weights = weights.astype(self._type)
        bounds = weights.clip(min=0) @ self._maxima + weights.clip(max=0) @ self._minima
        bounds = bounds.astype(np.int64)
        block_order = np.argsort(-bounds, axis=1)
        top_k = _TopK(len(query_ids), k)
        for round_idx in range(block_order.shape[1].bit_length()):
            blocks = block_order[:, 2**round_idx - 1 : 2 ** (round_idx + 1) - 1]
            is_candidate = (
                np.take_along_axis(bounds, blocks, axis=1) >= top_k.scores[:, -1:]
            )
            query_rows = np.nonzero(is_candidate)[0]
            blocks = blocks[is_candidate]
            if not len(blocks):
                break
            sort_idx = np.argsort(blocks)
            unique_blocks, offsets = np.unique(blocks[sort_idx], return_index=True)
            for block, rows in zip(
                unique_blocks, np.split(query_rows[sort_idx], offsets[1:])
            ):
                rows = rows[
                    top_k.is_beaten(
                        rows, bounds[rows, block, None], self._first_ids[block]
                    )
                ]
                scores = (weights[rows] @ self._forward[block]).astype(np.int64)
                scores[query_ids[rows, None] == self._ids[block]] = _NO_SCORE
                top_k.admit(rows, scores, self._ids[block])
                self.visits += len(rows)
        has_score = top_k.scores != _NO_SCORE
        return [
            query_ids[np.nonzero(has_score)[0]],
            top_k.ids[has_score],
            top_k.scores[has_score],
        ]


class _TopK:
    """Running top-k scores and vector ids for each query, in descending score order."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.full((queries, k), _NO_SCORE)
        self.ids = np.full((queries, k), _NO_ID)

    def is_beaten(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[rows, -1:]
        kth_ids = self.ids[rows, -1:]
        return ((scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)).any(
            axis=1
        )

    def admit(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        needs_update = self.is_beaten(rows, scores, ids)
        if needs_update.any():
            rows = rows[needs_update]
            scores = scores[needs_update]
            ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
            scores = np.hstack([self.scores[rows], scores])
            top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
            self.scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
            self.ids[rows] = np.take_along_axis(ids, top_indices, axis=1)


def _search_tile(blocks: pa.Table, batch: pa.Table, width: int, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(blocks) and len(batch):
        query_ids = batch["query_id"].to_numpy()
        weights = _to_padded_matrix(batch["weights"], width)
        segment = Segment(
            blocks, width, np.abs(weights.astype(float)).sum(axis=1).max()
        )
        chunk_size = max(_MAX_BOUNDS_PER_BATCH // len(blocks), 1)
        for start in range(0, len(batch), chunk_size):
            chunk = slice(start, start + chunk_size)
            results.append(segment.top(query_ids[chunk], weights[chunk], k))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _split_into_blocks(segment: pa.Table, width: int, block_rows: int) -> pa.Table:
    """Repeatedly bisect the vectors on their highest-variance dimension to keep bounds tight."""
    segment = segment.sort_by("vec_id")
    ids = segment["vec_id"].to_numpy()
    terms = _to_padded_matrix(segment["terms"], width)
    blocks, stack = [], [np.arange(len(ids))]
    while stack:
        rows = stack.pop()
        if len(rows) <= block_rows:
            blocks.append(rows)
            continue
        split_dim = terms[rows].var(axis=0).argmax()
        rows = rows[np.argsort(terms[rows, split_dim], kind="stable")]
        split_idx = math.ceil(len(rows) / block_rows) // 2 * block_rows
        stack += [rows[split_idx:], rows[:split_idx]]
    return pa.table(
        {
            "segment": segment["segment"][: len(blocks)],
            "vec_ids": [ids[rows] for rows in blocks],
            "forward": [terms[rows].ravel() for rows in blocks],
            "maxima": [terms[rows].max(axis=0) for rows in blocks],
            "minima": [terms[rows].min(axis=0) for rows in blocks],
        }
    )


def _to_padded_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a zero-padded matrix with one row per list."""
    lists = lists.combine_chunks()
    matrix = np.zeros((len(lists), width), np.int64)
    has_value = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    matrix[has_value] = lists.flatten().to_numpy()
    return matrix


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1).cast("long"))
    )
