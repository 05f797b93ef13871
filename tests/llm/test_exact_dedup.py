"""Tests for exact deduplication against a brute-force reference, and for the fuse filter."""

import hashlib
import re
from collections import defaultdict

import pytest

from monthloom.llm import exact_dedup, queries, sql
from monthloom.llm.exact_dedup import Snapshot, create_snapshot, resolve_duplicates
from monthloom.llm.fuse_filter import build_filters, probe_filters
from monthloom.sources.scratch import materialize
from tests.llm.support import assert_matches_sql
from tests.support import assert_rows, collect_tuples

ROWS = [
    (1, "a b"),
    (2, "ab"),
    (90, " a\t\n\v\f\rb"),
    (91, "\r\f\v\n\ta b"),
    (3, "A b"),
    (4, "a b"),
    (5, None),
    (6, ""),
    (92, "  "),
    (7, "é 😀"),
    (93, "é😀"),
    (8, "alone"),
    (8, "alone"),
    (None, "nameless"),
    (-4, "tie"),
    (94, "tie"),
    (95, "new"),
    (96, "n e w"),
]


def brute_force_dedup(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub("[ \t-\r]", "", text or "")].add((-len(text or ""), doc_id))
    for normalized_text, members in groups.items():
        keep_id = min(members)[1]
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for _, doc_id in members:
            yield doc_id, keep_id, len(members), doc_id == keep_id, digest


@pytest.mark.parametrize("batches, digest_bits", [(2, 64), (3, 1)])
def test_edge_cases_match_brute_force_despite_digest_collisions(
    make_docs, long_text, batches, digest_bits
):
    rows = [*ROWS, (9, long_text), (97, f" {long_text}"), (98, f"{long_text}!")]
    assert_rows(
        exact_dedup.find_copies(make_docs(rows), batches, digest_bits),
        brute_force_dedup(rows),
    )


def test_sample_corpus_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_copies(spark, corpus_dir), sql.EXACT_COPIES, corpus_dir
    )


def test_new_batch_is_deduplicated_against_reloaded_snapshot(make_docs, tmp_path):
    old_rows = [(1, "seen"), (2, "other")]
    new_rows = [(3, "se en"), (4, "fresh"), (5, "fresh")]
    create_snapshot(make_docs(old_rows), folder=str(tmp_path / "old"))
    old_snapshot = Snapshot(make_docs(old_rows), str(tmp_path / "old"))
    new_snapshot = create_snapshot(make_docs(new_rows), [old_snapshot])
    assert collect_tuples(new_snapshot.buckets().select("class_id")) == [(4,)]
    assert_rows(
        resolve_duplicates([old_snapshot, new_snapshot]),
        brute_force_dedup(old_rows + new_rows),
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(make_docs):
    docs = make_docs(ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -4,
        3,
        4,
        7,
        8,
        90,
        92,
        96,
    ]


def test_empty_input_returns_no_rows(make_docs):
    assert exact_dedup.find_copies(make_docs([])).count() == 0


def test_fuse_filter_is_compact_with_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(150_000).selectExpr("xxhash64(id) AS digest")
    non_members_df = spark.range(-100_000, 0).selectExpr("xxhash64(id) AS digest")
    filters_df = materialize(build_filters(members_df))
    assert probe_filters(members_df, filters_df).count() == 150_000
    assert 250 < probe_filters(non_members_df, filters_df).count() < 550
    assert filters_df.selectExpr("sum(size(cells))").first()[0] < 1.25 * 150_000
