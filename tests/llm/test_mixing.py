"""Tests for per-source targets, tree-based shard quota allocation and source mixing."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from monthloom.llm import queries
from monthloom.llm.mixing import (
    MixSettings,
    compute_capped_targets,
    mix_sources,
    compute_shard_quotas,
)
from tests.support import collect_tuples


def test_capped_source_shortfall_is_redistributed():
    assert compute_capped_targets([10, 100, 40, 0], [3, 1, 2, 3], 1.5, 2) == [
        20,
        125,
        80,
        0,
    ]
    assert compute_capped_targets([100, 100, 100], [1, 2, 0], 0.5, 1) == [50, 100, 0]
    assert compute_capped_targets([5, 7], [1, 1], 10, 2) == [10, 14]


def test_shard_quotas_are_balanced_and_assign_each_block_once():
    quotas = np.array([1000, 0, 37, 5000])
    offsets, counts = np.stack(
        [compute_shard_quotas(quotas, shard, 13, 7) for shard in range(13)], axis=1
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quotas_follow_hypergeometric_distribution():
    samples = [
        compute_shard_quotas(np.array([300, 700]), 3, 5, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(samples) == pytest.approx(60, abs=0.6)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_sample_corpus_meets_targets_regardless_of_partitioning(
    spark, corpus_dir, sample_texts
):
    usage = queries.source_mix(spark, corpus_dir).collect()
    assert {r.doc_id: r.size for r in usage} == {
        d: len(t.split()) for d, t in sample_texts.items()
    }
    by_source = defaultdict(list)
    for row in usage:
        by_source[row.source].append(row)
        assert row.taken == row.copies * row.size and row.copies <= 2
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
        assert np.ptp([row.copies for row in rows]) <= 1
    total_target = sum(rows[0].target for rows in by_source.values())
    assert total_target == pytest.approx(1.5 * sum(row.size for row in usage))

    repartitioned_df = queries.read_table(spark, corpus_dir, "documents").repartition(5)
    rerun_df = mix_sources(
        repartitioned_df, queries.source_weights, queries.MIX_SETTINGS
    ).usage()
    assert sorted(collect_tuples(rerun_df)) == sorted(map(tuple, usage))


def test_edge_case_rows_are_arranged_in_shuffled_shards(make_docs, long_text):
    eligible_rows = [
        (1, "a b", None),
        (2, None, None),
        (3, "c", "web"),
        (3, "c", "web"),
        (4, long_text, "books"),
        *((doc_id, "d e f", "web") for doc_id in range(10, 60)),
    ]
    excluded_rows = [
        (5, "", "silent"),
        (None, "nameless", "web"),
        (6, "x", "unweighted"),
    ]
    docs = make_docs(eligible_rows + excluded_rows)
    settings = MixSettings(volume=9, max_epochs=2, block_words=4, min_shards=3)
    mix = mix_sources(docs, {None: 1, "web": 2, "books": 1, "silent": 5}, settings)
    rows = mix.arrange(docs).collect()
    actual = Counter((row.doc_id, row.text, row.source) for row in rows)
    assert actual == Counter(row for row in eligible_rows * 2 if row[1])
    assert {row.size for row in rows} == {"extra"}
    for shard in range(3):
        positions = [row.position for row in rows if row.shard == shard]
        assert positions == sorted(positions) and set(positions) == set(
            range(max(positions) + 1)
        )


def test_empty_input_returns_no_rows(make_docs):
    assert mix_sources(make_docs([]), {}).usage().collect() == []
