"""Tests that operators materializing intermediate results are deterministic under task retries."""

import pytest
from pyspark import TaskContext

from monthloom.llm import exact_dedup, mixing, queries, sharding, simhash
from tests.support import assert_rows, collect_tuples


def shards(docs):
    return sharding.assign_shards(
        docs, 3, sharding.text_group_key(), sharding.text_size()
    )


def mix(docs):
    return mixing.mix_sources(
        docs, queries.source_weights, queries.MIX_SETTINGS
    ).usage()


@pytest.mark.parametrize(
    "operator", [exact_dedup.find_copies, simhash.find_near_copies, shards, mix]
)
def test_task_retry_with_reordered_rows_returns_same_result(make_docs, operator):
    def fail_once(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch if is_first_attempt else batch[::-1]
        if is_first_attempt:
            raise OSError("the task was lost after it had handed on its rows")

    docs = make_docs(
        [(n, f"text {n % 17} " * (1 + n % 2), "abc"[n % 3]) for n in range(90)]
    )
    docs = docs.select("doc_id", "text", "source")
    assert_rows(
        operator(docs.mapInArrow(fail_once, docs.schema)),
        collect_tuples(operator(docs)),
    )
