"""Incremental exact deduplication of a corpus that grows in batches.

Each batch becomes an immutable snapshot with a binary fuse filter of its new texts. The next batch
is grouped by content hash, and one digest per group is probed against the earlier filters. Only
the positives are joined to those snapshots' exact digest buckets, and each match is confirmed by
comparing the bytes of both texts. All other steps shuffle about 50 bytes per document.

Texts are duplicates if they are identical after removing ASCII whitespace; null counts as empty.
Repeated rows count as one document, rows with a null ``doc_id`` are dropped, other columns are
ignored, texts may have any length, and an empty batch produces an empty snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthloom.llm.frames import (
    broadcast_if_small,
    join_groups,
    drop_null_doc_ids,
    union_all,
    exclude_documents,
)
from monthloom.llm.fuse_filter import build_filters, probe_filters
from monthloom.llm.texts import text_or_empty
from monthloom.sources.scratch import materialize, new_scratch_folder

ASCII_WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch of ``documents`` and the ``folder`` that stores its index."""

    documents: DataFrame
    folder: str

    def members(self) -> DataFrame:
        """Return each document's ``doc_id`` and the ``sha`` of its text."""
        return self._read("members")

    def groups(self) -> DataFrame:
        """Return ``digest``, ``copies``, ``best`` row and stable ``class_id`` per distinct text."""
        return self._read("groups")

    def buckets(self) -> DataFrame:
        """Return each new text's ``digest`` and a representative document's id as ``class_id``."""
        return self.groups().filter("is_new").select("digest", "class_id")

    def filters(self) -> DataFrame:
        """Return the fuse filter built from the bucket digests."""
        return self._read("filters")

    def _read(self, name: str) -> DataFrame:
        return self.documents.sparkSession.read.parquet(f"{self.folder}/{name}")


def create_snapshot(
    batch: DataFrame,
    earlier_snapshots: Sequence[Snapshot] = (),
    folder: str | None = None,
    digest_bits: int = 64,
) -> Snapshot:
    """Index a batch against all ``earlier_snapshots``, in a new ``folder`` or in scratch space.

    ``digest_bits`` must be the same for all snapshots. Fewer bits cause more byte comparisons but
    never change the result. ``Snapshot(batch, folder)`` reopens the index in a later session.
    """
    snapshot = Snapshot(
        batch, folder or new_scratch_folder(batch.sparkSession, "snapshot")
    )
    hashed = drop_null_doc_ids(batch).select(
        "doc_id",
        F.length(text_or_empty()).alias("chars"),
        _sha256(_body_bytes()).alias("sha"),
    )
    members = hashed.groupBy("doc_id", "sha").agg(F.max("chars").alias("chars"))
    groups = (
        materialize(members, f"{snapshot.folder}/members")
        .groupBy("sha")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min(F.struct((-F.col("chars")).alias("shortness"), "doc_id")).alias(
                "best"
            ),
        )
    )
    groups = groups.withColumn(
        "digest", F.shiftleft(F.xxhash64("sha"), 64 - digest_bits)
    )
    if earlier_snapshots:
        groups = materialize(groups)
        groups = groups.join(
            _match_earlier_snapshots(batch, groups, earlier_snapshots), "sha", "left"
        )
    else:
        groups = groups.withColumn("class_id", F.lit(None))
    groups.withColumns(
        {
            "is_new": F.col("class_id").isNull(),
            "class_id": F.coalesce("class_id", "first_id"),
        }
    ).write.parquet(f"{snapshot.folder}/groups")
    build_filters(snapshot.buckets()).write.parquet(f"{snapshot.folder}/filters")
    return snapshot


def resolve_duplicates(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each document in the snapshots.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id.
    """
    numbered = [(F.lit(number), snapshot) for number, snapshot in enumerate(snapshots)]
    members = union_all(
        s.members().withColumn("snapshot", number) for number, s in numbered
    )
    groups = union_all(
        s.groups().withColumn("snapshot", number) for number, s in numbered
    )
    # A class has at most one row per snapshot, however many duplicates it contains.
    class_window = Window.partitionBy("class_id", "digest")
    classes = groups.select(
        "snapshot",
        "sha",
        F.min("best").over(class_window)["doc_id"].alias("keep_id"),
        F.sum("copies").over(class_window).alias("group_size"),
    )
    return join_groups(members, classes, ["snapshot", "sha"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def find_copies(docs: DataFrame, batches: int = 2, digest_bits: int = 64) -> DataFrame:
    """Run ``resolve_duplicates`` on a corpus snapshotted as ``batches`` consecutive id ranges.

    The result is the same for any number of batches.
    """
    probabilities = [step / batches for step in range(1, batches)]
    quantiles = (
        docs.select("doc_id").approxQuantile("doc_id", probabilities, 0.01)
        if probabilities
        else []
    )
    snapshots, remaining = [], docs
    for bound in sorted({int(bound) for bound in quantiles if abs(bound) < 2**63}):
        within_bound = F.col("doc_id") <= bound
        snapshots.append(
            create_snapshot(
                remaining.filter(within_bound), snapshots, digest_bits=digest_bits
            )
        )
        remaining = docs.filter(~within_bound)
    return resolve_duplicates(
        [*snapshots, create_snapshot(remaining, snapshots, digest_bits=digest_bits)]
    )


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the deduplicated documents with all their columns, one row per id."""
    keep_flags = (
        find_copies(docs, batches).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    )
    return exclude_documents(docs, keep_flags.filter("NOT kept"))


def _match_earlier_snapshots(
    batch: DataFrame, groups: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return ``sha, class_id`` for the batch's groups whose text is in an earlier snapshot."""
    digests = groups.select("sha", "first_id", "digest")
    positives = (
        probe_filters(digests, s.filters()).join(s.buckets(), "digest")
        for s in snapshots
    )
    candidates = materialize(union_all(positives).drop("digest"))
    pairs = broadcast_if_small(candidates).select("first_id", "class_id")
    incoming = batch.select(F.col("doc_id").alias("first_id"), "text").join(
        pairs, "first_id"
    )
    existing = union_all(
        s.documents.select(F.col("doc_id").alias("class_id"), "text") for s in snapshots
    )
    existing = existing.join(pairs, "class_id", "left_semi").select(
        "class_id", _body_bytes()
    )
    exact_matches = incoming.select("class_id", _body_bytes()).join(
        existing, ["class_id", "body"]
    )
    confirmed = exact_matches.select(_sha256(F.col("body")).alias("sha"), "class_id")
    return candidates.select("sha", "class_id").intersect(confirmed)


def _body_bytes() -> Column:
    text = text_or_empty()
    for character in ASCII_WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary").alias("body")


def _sha256(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))
