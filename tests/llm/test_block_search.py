"""Tests comparing block-pruned vector search with brute-force search."""

import math

import numpy as np
import pytest

from monthloom.llm import block_search, queries, sql
from monthloom.session import create_literal_df
from tests.llm.support import assert_matches_sql
from tests.support import assert_rows


def make_quantized_vectors(spark, rows):
    embeddings_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    )
    return block_search.quantize(
        embeddings_df.selectExpr("*", "1 AS terms", "2 AS segment"), 256
    )


def brute_force_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in (vec_id for vec_id in quantized if vec_id % 5 == 0):
        candidates = quantized.keys() - {query_id}
        scored = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], quantized[v])), v)
            for v in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("magnitude", [0.004, 1e6])
def test_small_tiles_with_ties_and_invalid_rows_match_brute_force(spark, magnitude):
    values = np.random.default_rng(1).integers(-2, 3, (300, 4)) * (magnitude + 1 / 256)
    valid = [
        *enumerate(values.tolist(), -50),
        (400, []),
        (405, [1.0]),
        (410, [0.0] * 4),
    ]
    invalid = [
        (500, None),
        (505, [None]),
        (510, [math.nan]),
        (515, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_quantized_vectors(spark, [*valid, *invalid, valid[0]])
    index = block_search.build_index(vectors_df, block_rows=4, tile_values=400)
    result_df = block_search.search(
        index, vectors_df.filter("vec_id % 5 = 0"), 7, tile_values=100
    )
    assert_rows(result_df, brute_force_top_k(valid, 7))


@pytest.mark.parametrize("rows", [[], [(5, [1.0])], [(5, [1.0]), (6, [-1.0])]])
def test_search_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = make_quantized_vectors(spark, rows)
    result_df = block_search.search(
        block_search.build_index(vectors_df), vectors_df.filter("vec_id = 5"), 5
    )
    assert_rows(result_df, brute_force_top_k(rows, 5))


def test_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    values = (
        rng.normal(size=(20, 8)).repeat(100, axis=0) + rng.normal(size=(2000, 8)) / 20
    )
    index = block_search.build_index(
        make_quantized_vectors(spark, [*enumerate(values.tolist())])
    )
    blocks = index.blocks.toArrow()
    segment = block_search.Segment(blocks, 8, largest_query_norm=1e4)
    segment.top(np.arange(0, 2000, 50), np.floor(256 * values[::50]), k=5)
    assert segment.visits < 0.3 * 40 * len(blocks)


def test_nearest_vectors_matches_sql_on_sample_embeddings(spark, corpus_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus_dir), sql.NEAREST_VECTORS, corpus_dir
    )
