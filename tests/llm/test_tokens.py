"""Tests for WordPiece counts against greedy matching and BPE token IDs against tiktoken."""

import hashlib
import re
import string
import struct
import textwrap

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from monthloom.llm import bpe, queries
from monthloom.llm.perfect_hash import PerfectHashTable
from monthloom.llm.texts import WordCache
from monthloom.llm.vocabulary import read_ranks, resolve_tokenizer_file
from monthloom.llm.wordpiece import PieceCounter, count_tokens
from monthloom.session import create_literal_df
from tests.llm.support import find_in_plan
from tests.support import assert_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  we'LL\n\n x \x1c\x85y  ",
    "<|endoftext|>",
    "日本語 😀 ٣٤ é",
    "\u0558's \U00011de0'd",
    "a" * 20_001,
    "ab" * 3000 + " " * 999,
    "\0﻿",
]
PIECES = st.sets(st.text("abc", min_size=1, max_size=4).map(str.encode), max_size=12)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_file(queries.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.Codec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


def greedy_count(word, start_pieces, continuation_pieces):
    count, vocab = 0, start_pieces
    while word:
        length = next(
            (n for n in range(min(len(word), 128), 0, -1) if word[:n] in vocab), 0
        )
        if not length:
            return None
        word, count, vocab = word[length:], count + 1, continuation_pieces
    return count


@settings(max_examples=500, deadline=None)
@given(PIECES, PIECES, st.text("abc", min_size=1, max_size=12).map(str.encode))
def test_automaton_count_matches_greedy_reference(
    start_pieces, continuation_pieces, word
):
    counter = PieceCounter(start_pieces, continuation_pieces)
    assert counter.count_word(word) == greedy_count(
        word, start_pieces, continuation_pieces
    )


def test_count_tokens_handles_edge_case_rows(make_docs, tmp_path):
    (tmp_path / "pieces.txt").write_text("un\n##aff\n##able\n##a\n!\na\n")
    counter = PieceCounter.from_piece_list(tmp_path / "pieces.txt")
    texts = [None, "", " \n", "unaffable! unknown", "a" * 50_000, "un " * 500_000]
    docs = make_docs([*enumerate(texts), (3, texts[3]), (None, "a")])
    counts_df = count_tokens(docs.withColumn("n_tokens", docs.text), counter)
    assert_rows(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"),
        [
            (0, 0, 0, 0),
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 3, 5, 1),
            (3, 3, 5, 1),
            (4, 1, 50_000, 0),
            (5, 500_000, 500_000, 0),
            (None, 1, 1, 0),
        ],
    )
    assert count_tokens(make_docs([]), counter).collect() == []


def test_sample_corpus_counts_match_greedy_reference(
    spark, corpus_dir, sample_texts, ranks
):
    start_pieces = {token.removeprefix(b" ") for token in ranks}
    punctuation_pattern = re.compile(f"([{re.escape(string.punctuation)}])")
    expected = []
    for doc_id, text in sample_texts.items():
        words = punctuation_pattern.sub(r" \1 ", text).encode().split()
        token_count = sum(greedy_count(word, start_pieces, ranks) for word in words)
        expected.append((doc_id, len(words), token_count, 0))
    counts_df = queries.word_piece_counts(spark, corpus_dir)
    assert find_in_plan(counts_df, r"batch_work\(|Exchange") == ["batch_work("]
    assert_rows(counts_df, expected)


def test_perfect_hash_table_has_one_slot_per_key(ranks):
    table = PerfectHashTable(ranks)
    assert len(table) == len(ranks)
    assert all(table.get(token) == rank for token, rank in ranks.items())
    assert {table.get(b"\xff%d" % i) for i in range(5000)} == {-1}


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab e'st1 \n\t.é中😀 "), max_size=60))
def test_arbitrary_text_encoding_matches_tiktoken(codec, expected_ids, text):
    ids = codec.encode(pa.array([text.encode()]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_edge_case_rows_round_trip(make_docs, codec, expected_ids, long_text):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "no id"),
    ]
    docs = make_docs(rows)
    decoded_df = bpe.decode(
        bpe.encode(docs.withColumn("token_ids", docs.text), codec), codec
    )
    actual = [(row.doc_id, row.token_ids, row.decoded) for row in decoded_df.collect()]
    assert actual == [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert bpe.round_trip(make_docs([]), codec).collect() == []


def test_unknown_ids_decode_to_null(spark, codec):
    rows = [[None], [[]], [[0, 60_000]], [[-1]], [[0, None]], [[0, 1]]]
    decoded_df = bpe.decode(
        create_literal_df(spark, rows, "token_ids array<int>"), codec
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b'!"',
    ]


def test_sample_corpus_encoding_matches_tiktoken(
    spark, corpus_dir, sample_texts, expected_ids
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = expected_ids(text)
        digests = map(
            hashlib.sha256, (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    encoded_df = queries.token_round_trip(spark, corpus_dir)
    assert find_in_plan(encoded_df, r"batch_work\(|Exchange") == ["batch_work("]
    assert_rows(encoded_df, expected)


def test_word_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(WordCache, "CAPACITY", 10)
    wrapper = textwrap.TextWrapper(2)
    words = [f"w{i % 37}" for i in range(200)]
    cache = WordCache(wrapper.fill)
    assert [cache[word] for word in words] == [wrapper.fill(word) for word in words]
    assert len(cache) <= 10
