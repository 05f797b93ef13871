"""Near-duplicate clustering with SimHash fingerprints and Golay-code blocking keys.

Documents with the same fingerprint are collapsed into one node before matching. Nodes are joined on
their fuzzy keys, each candidate pair's Hamming distance is verified, and the resulting edges are
grouped into connected components. Fingerprint matching has no false negatives or false positives.

Null, empty and blank texts have fingerprint zero and are matched like any other. Text length is
unlimited. Duplicate rows count as one document, rows with a null ``doc_id`` are skipped, other
columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from monthloom.llm import golay
from monthloom.llm.frames import (
    broadcast_if_small,
    join_groups,
    drop_null_doc_ids,
    exclude_documents,
)
from monthloom.llm.texts import apply_arrow_udf, pieces, utf8_bytes
from monthloom.operators.components import with_connected_components
from monthloom.sources.scratch import materialize

HASH_SEED = 42
BUCKET_LIMIT = 256


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the 64-bit SimHash of a text as a signed integer.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lower-cased
    and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """
    bit_counts, shingle_count, words = np.zeros(64, np.int64), 0, []
    for chunk in pieces(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    if words and not shingle_count:
        bits = xxh64_intdigest(b" ".join(words), HASH_SEED).to_bytes(8, "little")
    else:
        bits = np.packbits(2 * bit_counts > shingle_count).tobytes()
    return int.from_bytes(bits, "little", signed=True)


def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the cluster.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(t, shingle_words) for t in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = apply_arrow_udf(
        docs.sparkSession, fingerprint_batch, "long", utf8_bytes()
    )
    return cluster_fingerprints(
        drop_null_doc_ids(docs).withColumn("fingerprint", fingerprint), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    clusters = find_near_copies(docs, shingle_words, max_distance)
    keep_flags = clusters.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS kept")
    )
    return exclude_documents(docs, keep_flags.filter("NOT kept"))


def cluster_fingerprints(
    df: DataFrame, max_distance: int = 2, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Add ``component_id`` to each distinct pair of ``doc_id`` and 64-bit ``fingerprint``.

    Hot keys, shared by more than ``bucket_limit`` fingerprints, are replaced with finer-grained
    join keys that find the same edges, so the limit affects performance but never the result.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys find all links up to {golay.MAX_DISTANCE} bits only"
        )
    members = materialize(df.select("doc_id", "fingerprint").distinct())
    nodes = members.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("id"), F.count("*").alias("group_size")
    )
    keys = apply_arrow_udf(
        df.sparkSession, golay.fuzzy_keys, "array<long>", F.col("fingerprint")
    )
    nodes = materialize(nodes.withColumn("keys", keys))
    buckets = (
        _build_bounded_buckets(nodes, bucket_limit)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    edges = buckets.mapInArrow(
        partial(_join_buckets, max_distance), "one long, other long"
    )
    components = with_connected_components(nodes.drop("keys"), edges).drop("id")
    return join_groups(members, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", F.col("component").alias("component_id")
    )


def _build_bounded_buckets(nodes: DataFrame, bucket_limit: int) -> DataFrame:
    """Return ``key, fingerprint, id`` in size-bounded buckets, where near-duplicates share a key.

    Two differing bits affect at most two of the sixteen hex digits. Hot keys are replaced with keys
    that mask each pair of digits in turn, which limits a bucket to 256 fingerprints.
    """
    keyed = nodes.select(F.explode("keys").alias("key"), "fingerprint", "id")
    hot_keys = (
        keyed.groupBy("key").count().filter(F.col("count") > bucket_limit).select("key")
    )
    hot_keys = broadcast_if_small(materialize(hot_keys))
    digit_pairs = combinations(range(0, 64, 4), 2)
    masks = ", ".join(
        f"shiftleft(15L, {a}) | shiftleft(15L, {b})" for a, b in digit_pairs
    )
    hot_nodes = keyed.join(hot_keys, "key", "left_semi").drop("key").distinct()
    rekeyed = hot_nodes.selectExpr(f"explode(array({masks})) AS blank", "*").selectExpr(
        "xxhash64(blank, fingerprint | blank) AS key", "fingerprint", "id"
    )
    return keyed.join(hot_keys, "key", "left_anti").unionByName(rekeyed)


def _join_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join key-sorted rows on their key and yield edges for pairs within ``max_distance``."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        keys, fingerprints, ids = rows
        carryover = rows[:, keys == keys[-1:]]
        left = np.arange(len(keys))
        offset = 0
        pairs = [np.empty((2, 0), np.int64)]
        while len(left):
            offset += 1
            left = left[left + offset < len(keys)]
            left = left[keys[left] == keys[left + offset]]
            differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            matches = left[np.bitwise_count(differing_bits) <= max_distance]
            pairs.append(np.stack([ids[matches], ids[matches + offset]]))
        yield pa.record_batch(_build_spanning_edges(np.hstack(pairs)), ["one", "other"])


def _build_spanning_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce ``pairs`` to at most one edge per id, preserving the connected components."""
    ids, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    has_parent = ids != ids[root]
    return [ids[has_parent], ids[root][has_parent]]
