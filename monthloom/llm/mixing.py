"""Weighted source mixing into unbiased, shuffled shards without a global shuffle.

Each source's documents are ordered by a seeded hash, repeated for as many epochs as its target
requires, and split into blocks of equal word count. This gives an exact block quota per source. A
binary tree allocates the quotas to shards: each node samples its left subtree's share from a
multivariate hypergeometric distribution, as if all blocks had been shuffled together. Nodes are
seeded by their position in the tree, so each task computes its own shards' blocks independently.

Documents are never split, so a source misses its target by at most half its longest document. A
null source is treated as a regular source. Null, empty and blank texts have size 0 and are never
sampled; other texts may have any length. Rows with the same ``doc_id`` and source count as one
document with their total size and are sampled together. Rows with a null ``doc_id`` are excluded,
other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthloom.llm.frames import (
    broadcast_if_small,
    drop_null_doc_ids,
    unpack_rows,
    pack_row,
    with_running_totals,
)
from monthloom.llm.texts import text_or_empty
from monthloom.session import create_literal_df
from monthloom.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# NumPy's hypergeometric sampler requires a population of fewer than a billion items.
_MAX_BLOCKS = 900_000_000

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    """Sampling and shard layout settings for a mix."""

    # Target word count of the mix, as a multiple of the corpus word count.
    volume: float = 1.0
    # Maximum number of times a document may appear.
    max_epochs: int = 1
    seed: int = 0
    block_words: int = 2048
    shard_words: int = 1 << 22
    min_shards: int = 8
    # Per-source totals are collected and broadcast, so exceeding this limit raises an error.
    max_sources: int = 100_000


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    ``documents`` holds every document with its size and source target. ``places`` holds the shard
    and position of each sampled copy.
    """

    documents: DataFrame
    places: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return each document's sampled word count (``taken``), ``copies`` and first placement."""
        usage_stats = self.places.groupBy("rank").agg(
            F.sum("size").alias("taken"),
            F.count("*").alias("copies"),
            F.min(F.struct("shard", "position")).alias("first"),
        )
        return self.documents.join(usage_stats, "rank", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(copies, 0) AS copies",
            "first.shard AS first_shard",
            "first.position AS first_position",
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Repeat ``docs`` per sampled copy, partitioned by ``shard`` and sorted by ``position``."""
        by_doc = self.places.groupBy(F.struct("doc_id", "source").alias("document"))
        placements = by_doc.agg(
            F.collect_list(F.struct("shard", "position")).alias("places")
        )
        join_key = F.struct("doc_id", F.col("source").cast("string").alias("source"))
        sampled = docs.select(join_key.alias("document"), pack_row()).join(
            broadcast_if_small(materialize(placements)), "document"
        )
        copies = sampled.select("row", F.inline("places"))
        partitioned = copies.repartitionById(self.shards, F.col("shard").cast("int"))
        ordered = partitioned.sortWithinPartitions("shard", "position")
        return unpack_rows(ordered, shard=F.col("shard"), position=F.col("position"))


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample a weighted mix of ``docs``, deterministic for a seed regardless of partitioning.

    ``weights`` maps sources to weights, with missing sources defaulting to zero. It may also be a
    function that takes the sources in code-point order, null last, and returns their weights.
    """
    spark = docs.sparkSession
    seed = F.lit(settings.seed)
    source = F.col("source").cast("string")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    doc_sizes = (
        drop_null_doc_ids(docs)
        .groupBy("doc_id", source.alias("source"))
        .agg(F.sum(word_count).alias("size"))
    )
    doc_sizes = materialize(doc_sizes)
    sources, sizes = _collect_source_sizes(doc_sizes, settings.max_sources)
    mix_weights = (
        weights(sources) if callable(weights) else [weights.get(s, 0) for s in sources]
    )
    targets = compute_capped_targets(
        sizes, mix_weights, settings.volume, settings.max_epochs
    )
    plan = create_literal_df(
        spark,
        list(
            zip(
                sources, range(len(sizes)), accumulate(sizes, initial=0), sizes, targets
            )
        ),
        "name string, number int, source_start long, source_size long, target double",
    )
    joined = doc_sizes.join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    joined = joined.withColumn("lot", F.xxhash64(seed, "doc_id"))
    documents = with_running_totals(joined, ["number", "lot", "doc_id"])

    block_words = max(settings.block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    shards = max(settings.min_shards, math.ceil(sum(targets) / settings.shard_words))
    block_assignments = spark.range(shards).mapInArrow(
        partial(_sample_blocks, quotas, shards, settings.seed),
        "number long, block long, shard long",
    )
    copies = (
        documents.withColumn(
            "epoch", F.expr(f"explode(sequence(0, {settings.max_epochs - 1}))")
        )
        .withColumn("start", F.expr("epoch * source_size + offset - source_start"))
        .filter("size > 0 AND start + size / 2 < target")
        .withColumn("block", F.expr(f"start DIV {block_words}"))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("lot", "epoch"), "rank", "epoch"
    )
    position = (F.row_number().over(shard_window) - 1).alias("position")
    sampled = copies.join(block_assignments, ["number", "block"])
    placements = sampled.select("rank", "doc_id", "source", "size", "shard", position)
    return Mix(documents, placements, shards)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[float]:
    """Allocate a budget of ``volume * sum(sizes)`` words across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed.
    """
    if len(weights) != len(sizes) or min([volume, max_epochs - 1, *weights]) < 0:
        raise ValueError(
            "a mix needs a weight per source, an epoch, and no negative amounts"
        )
    weights = [Fraction(weight) for weight in weights]
    budget = Fraction(volume) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [0.0] * len(sizes)
    active_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        target = min(
            budget * weights[source] / remaining_weight, max_epochs * sizes[source]
        )
        targets[source] = float(target)
        budget = budget - target
        remaining_weight = remaining_weight - weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the allocation tree and return a shard's per-source block offsets and quotas.

    An offset is the number of that source's blocks allocated to earlier shards.
    """
    low, high, total = 0, shards, int(quotas.sum())
    offsets = np.zeros_like(quotas)
    while high - low > 1 and quotas.any():
        middle = (low + high) // 2
        n_left = total * middle // shards - total * low // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            quotas, n_left
        )
        if shard < middle:
            high, quotas = middle, left
        else:
            low = middle
            quotas = quotas - left
            offsets = offsets + left
    return offsets, quotas


def _sample_blocks(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the block assignments for each shard id in ``batches``.

    Each source's blocks are permuted using a stride coprime to its quota.
    """
    counts = np.maximum(quotas, 1)
    strides, shifts = np.random.default_rng(seed).integers(
        counts, size=(2, len(counts))
    )
    while (not_coprime := np.gcd(strides, counts) != 1).any():
        strides += not_coprime
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, shard_quotas = compute_shard_quotas(quotas, shard, shards, seed)
            source = np.arange(len(shard_quotas)).repeat(shard_quotas)
            idx = (
                np.arange(len(source))
                + (offsets - shard_quotas.cumsum() + shard_quotas)[source]
            )
            block = (idx * strides[source] + shifts[source]) % counts[source]
            columns = [source, block, np.full_like(block, shard)]
            yield pa.record_batch(columns, ["number", "block", "shard"])


def _collect_source_sizes(
    doc_sizes: DataFrame, max_sources: int
) -> tuple[list[str | None], list[int]]:
    totals = dict(doc_sizes.groupBy("source").agg(F.sum("size")).take(max_sources + 1))
    if len(totals) > max_sources:
        raise ValueError(
            f"there are over {max_sources} sources; group them or raise max_sources"
        )
    sources = sorted(totals, key=lambda source: (source is None, source))
    return sources, [totals[source] for source in sources]
