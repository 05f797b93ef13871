"""Tests for SimHash fingerprints, Golay keys and connected components against their definitions."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from monthloom.llm import golay, queries, simhash
from monthloom.session import create_literal_df
from tests.support import assert_rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=2):
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id], current = root, fingerprints[doc_id]
                distances = (
                    (d, (current ^ bits).bit_count())
                    for d, bits in fingerprints.items()
                )
                stack += [
                    other_id
                    for other_id, distance in distances
                    if distance <= max_distance
                ]
    return components


def test_every_word_has_one_or_six_nearby_codewords():
    codeword_counts = (golay.find_nearby_codewords(np.arange(1 << 11)) >= 0).sum(axis=1)
    assert np.bincount(codeword_counts).tolist() == [0, 1 + 23 + 253, 0, 0, 0, 0, 1771]


def test_all_fingerprints_within_two_bits_share_a_key():
    rng = random.Random(1)
    error_masks = [1 << a | 1 << b for a in range(64) for b in range(a, 64)]
    for base in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))):
        fingerprints = pa.array(
            [to_signed_int64(base ^ mask) for mask in (0, *error_masks)]
        )
        base_keys, *neighbour_keys = golay.fuzzy_keys(fingerprints).to_pylist()
        assert not any(map(set(base_keys).isdisjoint, neighbour_keys))


@pytest.mark.parametrize("max_distance, bucket_limit", [(2, 256), (2, 3), (1, 256)])
def test_clusters_match_brute_force_regardless_of_bucket_limit(
    spark, max_distance, bucket_limit
):
    rng, values = random.Random(2), []
    for _ in range(12):
        bits = rng.getrandbits(64)
        for _ in range(40):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([0, 1, 2, 2, 2, 3]))
            )
            values.append(bits)
    values += [sum(1 << 5 * bit for bit in bits) for bits in combinations(range(12), 3)]
    fingerprints = dict(zip(rng.sample(range(-500, 5000), len(values)), values))
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()]
    df = create_literal_df(spark, rows, "doc_id long, fingerprint long")
    components = reference_components(fingerprints, max_distance)
    assert_rows(
        simhash.cluster_fingerprints(df, max_distance, bucket_limit),
        [(doc_id, bits, components[doc_id]) for doc_id, bits in rows],
    )


def test_sample_corpus_matches_reference(spark, corpus_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows(queries.near_copies(spark, corpus_dir), expected)


def test_edge_case_fingerprints_match_reference(long_text):
    padded_text = "one" + " " * 3_000_000 + "two"
    for text in (
        "",
        " \v",
        "One",
        "one\fTWO",
        "É a b c d",
        "a a a a a",
        long_text,
        padded_text,
    ):
        assert simhash.compute_fingerprint(text.encode(), 3) == to_signed_int64(
            reference_fingerprint(text)
        )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(make_docs, long_text):
    docs = make_docs(
        [
            (1, None),
            (2, ""),
            (3, " "),
            (4, "A b  C d"),
            (4, "A b  C d"),
            (5, "a B c\nD"),
            (None, "nameless"),
            (6, long_text),
            (7, f"{long_text} more"),
            (8, "alone", None),
        ]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 4, 6, 8]


def test_empty_input_returns_no_rows(make_docs):
    assert simhash.find_near_copies(make_docs([])).count() == 0
