"""Tests for shard assignment against optimal boundaries computed by dynamic programming."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from monthloom.llm import queries, sharding
from monthloom.session import create_literal_df


def optimal_max_shard_size(sizes, num_shards):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_shards - 1)) for end in ends
        )

    return solve(0, num_shards)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "seed, groups, hot", [(1, 60, 0), (2, 60, 90), (3, 40, 12), (4, 3, 0)]
)
def test_minimizes_max_shard_size(spark, seed, groups, hot):
    rng = random.Random(seed)
    keys = [rng.randrange(groups) for _ in range(180)] + [groups // 2] * hot
    rows = [(doc_id, key, rng.randint(1, 99)) for doc_id, key in enumerate(keys)]
    df = create_literal_df(spark, rows, "doc_id long, key long, size long")
    assignments = sharding.assign_shards(
        df, 7, F.col("key"), F.col("size"), page_size=300
    ).collect()

    group_sizes, shard_sizes = Counter(), Counter()
    for row in assignments:
        group_sizes[row.key] += row.size
        shard_sizes[row.shard] += row.size
    ordered_sizes = [size for _, size in sorted(group_sizes.items())]
    assert max(shard_sizes.values()) == optimal_max_shard_size(ordered_sizes, 7)
    assert len(shard_sizes) == min(7, len(ordered_sizes))
    shard_ids = [
        shard for _, shard in sorted({(row.key, row.shard) for row in assignments})
    ]
    assert shard_ids == sorted(shard_ids) and len(shard_ids) == len(ordered_sizes)
    assert len(assignments) == len(rows)
    assert_contiguous_slots(assignments)


def test_balances_thousands_of_shards_by_row_count(spark):
    df = spark.range(100_003).toDF("doc_id")
    sharded_df = sharding.assign_shards(df, 5000, F.col("doc_id"), F.lit(1))
    shard_stats = (
        sharded_df.groupBy("shard")
        .agg(F.count_distinct("slot"), F.max("slot"))
        .collect()
    )
    assert Counter(row[1:] for row in shard_stats) == {(20, 19): 4997, (21, 20): 3}


def test_page_cache_eviction_does_not_change_shard_boundaries(spark, monkeypatch):
    def collect_assignments(page_size):
        df = spark.range(400).selectExpr("id AS doc_id", "1 + id * id % 7 AS size")
        sharded_df = sharding.assign_shards(
            df, 5, F.col("doc_id"), F.col("size"), page_size
        )
        return sorted(sharded_df.collect())

    single_page_assignments = collect_assignments(10_000)
    monkeypatch.setattr(sharding, "PAGES_PER_READ", 2)
    monkeypatch.setattr(sharding, "CACHED_PAGES", 2)
    assert collect_assignments(50) == single_page_assignments


def test_sample_corpus_shards_are_balanced(spark, corpus_dir, sample_texts):
    assignments = queries.balanced_shards(spark, corpus_dir).collect()
    assert {r.doc_id: r.size - 1 for r in assignments} == {
        doc_id: len(text.encode()) for doc_id, text in sample_texts.items()
    }
    assert len({(sample_texts[r.doc_id], r.shard) for r in assignments}) == len(
        {*sample_texts.values()}
    )
    sizes = [
        sum(row.size for row in assignments if row.shard == shard) for shard in range(8)
    ]
    assert max(sizes) < 1.1 * min(sizes)
    assert_contiguous_slots(assignments)


def test_writes_all_edge_case_rows(spark, make_docs, long_text, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (None, "x"),
        (4, long_text),
        (5, "y", None),
    ]
    sharding.write_shards(make_docs(rows), str(tmp_path / "shards"), 3)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((r.doc_id, r.text) for r in written_rows) == Counter(
        row[:2] for row in rows
    )
    assert len({(r.text or "", r.shard) for r in written_rows}) == 4
    assert (
        {r.key for r in written_rows} == {r["a.b"] for r in written_rows} == {"extra"}
    )
    assert_contiguous_slots(written_rows)


def test_empty_input_returns_no_rows(make_docs):
    sharded_df = sharding.assign_shards(
        make_docs([]), 8, sharding.text_group_key(), sharding.text_size()
    )
    assert sharded_df.count() == 0
