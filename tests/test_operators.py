"""Tests for the generic operators, using small DataFrames and brute-force references."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from monthloom.operators import checks
from monthloom.operators.calendar import DaySpan, find_missing_months
from monthloom.operators.components import with_connected_components
from monthloom.operators.copies import (
    collapse_hot_duplicates,
    mark_first_occurrences,
    repeat_rows,
)
from monthloom.operators.counts import find_unreconciled_periods
from monthloom.operators.lookup import CodeList, replace_unknown_codes
from monthloom.operators.panel import TimeFeatureSpec, densify, with_time_features
from monthloom.operators.ranking import mode_per_group, with_global_rank
from monthloom.operators.rules import RejectionRule, classify
from monthloom.operators.spelling import find_one_edit_pairs
from monthloom.session import create_literal_df
from tests.builders import FEB, JAN, MAR
from tests.support import assert_rows, collect_tuples


def test_classify_uses_first_matching_rule_and_accepts_nulls(spark):
    rules = [RejectionRule("negative", "x < 0"), RejectionRule("small", "x < 10")]
    df = create_literal_df(spark, [[-1], [5], [10], [None]], "x int")
    assert_rows(
        classify(df, rules), [(-1, "negative"), (5, "small"), (10, None), (None, None)]
    )


def test_unknown_codes_are_replaced(spark):
    codes = [("a", 1), ("a", 1), ("a", 2), ("b", 3), ("b", None)]
    lookup_df = create_literal_df(spark, codes, "code_type string, code_id bigint")
    df = create_literal_df(
        spark, [(1, 1, 1), (3, 3, 3), (None, None, None)], "x long, y long, z long"
    )
    code_lists = {
        "x": CodeList("a", -1),
        "y": CodeList("b", 99),
        "z": CodeList("none", 5),
    }
    replaced_df = replace_unknown_codes(df, lookup_df, code_lists)
    assert_rows(replaced_df, [(1, 99, 5), (-1, 3, 5), (-1, 99, 5)])


def test_hot_duplicates_are_ranked_once_per_delivery(spark):
    df = spark.range(100_001).selectExpr(
        "int(id = 100000) AS content", "id % 2 AS delivery"
    )
    marked_df = mark_first_occurrences(
        collapse_hot_duplicates(df, "content"), ["content"], [F.desc("delivery")]
    )
    expected = [
        (0, 1, True, 1),
        (0, 1, False, 49_999),
        (0, 0, False, 50_000),
        (1, 0, True, 1),
    ]
    assert_rows(marked_df, expected)


def test_repeat_rows_spreads_hot_rows_across_partitions(spark):
    counts = {
        "one": 1,
        "a pair": 2,
        "dealt": 5,
        "one share": 10,
        "just over": 11,
        "hot": 1005,
    }
    df = create_literal_df(spark, list(counts.items()), "name string, copies bigint")
    repeated_rows = collect_tuples(
        repeat_rows(df, share=10).select("name", F.spark_partition_id())
    )
    assert Counter(name for name, _ in repeated_rows) == counts
    assert (
        len({partition_id for name, partition_id in repeated_rows if name == "hot"}) > 1
    )


def test_mode_counts_nulls_but_prefers_non_null_on_ties(spark):
    counts = [(1, None, 3), (1, "a", 2), (2, None, 2), (2, "Ñ", 2), (2, "Z", 2)]
    df = create_literal_df(spark, counts, "key int, name string, n bigint")
    assert_rows(mode_per_group(df, "key", "name", "n"), [(1, None), (2, "Z")])


def test_global_rank_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_global_rank(session.range(1000), [F.desc("id")], "place")
    assert_rows(ranked_df, [(1000 - n, n) for n in range(1000)])


def test_reconciliation_detects_periods_missing_from_any_layer(spark):
    raw_df = create_literal_df(spark, [[JAN], [JAN], [FEB]], "_source_period date")
    silver_df = create_literal_df(spark, [[JAN], [MAR]], "source_period date")
    quarantine_df = create_literal_df(spark, [[JAN]], "source_period date")
    expected = [(FEB, 1, 0, 0, 1), (MAR, 0, 1, 0, -1)]
    assert_rows(find_unreconciled_periods(raw_df, silver_df, quarantine_df), expected)


def test_finds_missing_months_over_long_date_range(spark):
    df = create_literal_df(spark, [[date(1925, 1, 1)], [JAN], [JAN]], "period date")
    assert find_missing_months(df, "period").count() == 1199
    assert find_missing_months(df.limit(0), "period").isEmpty()


def test_time_features_include_zero_filled_days(spark):
    days = [date(2025, 1, n) for n in (1, 2, 3, 4)]
    daily_df = create_literal_df(
        spark, [("a", days[0], 1), ("a", days[2], 4)], "e string, d date, n bigint"
    )
    entities_df = create_literal_df(spark, [["a"], ["silent"]], "e string")
    panel_df = densify(daily_df, entities_df, "e", "d", DaySpan(days[0], days[3]))
    features_df = with_time_features(
        panel_df, "e", "d", "n", TimeFeatureSpec(lags=(1,), means=(2,), leads=(2,))
    )
    assert_rows(
        features_df,
        [
            ("a", days[0], 1, None, None, 4),
            ("a", days[1], 0, 1, None, 0),
            ("a", days[2], 4, 0, 0.5, None),
            ("a", days[3], 0, 4, 2.0, None),
            ("silent", days[0], 0, None, None, 0),
            ("silent", days[1], 0, 0, None, 0),
            ("silent", days[2], 0, 0, 0.0, None),
            ("silent", days[3], 0, 0, 0.0, None),
        ],
    )


def _reference_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(1)
    nodes = rng.sample(range(300), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:200]),
        *(tuple(rng.choices(nodes[200:], k=2)) for _ in range(60)),
    ]
    result_df = with_connected_components(
        spark.range(300), create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows(result_df, _reference_components(300, edges))


def _one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("block", [1, 3, 256])
def test_one_edit_pairs_yield_same_components_as_brute_force(spark, block):
    rng = Random(block)
    words = ("".join(rng.choices("abñ𝒜", k=rng.randint(0, 7))) for _ in range(500))
    texts = sorted({(rng.randint(1, 2), word) for word in words})
    df = create_literal_df(
        spark, [(n, *text) for n, text in enumerate(texts)], "id long, g int, t string"
    )
    all_edges = {
        (b, a)
        for a, b in combinations(range(len(texts)), 2)
        if texts[a][0] == texts[b][0] and _one_edit_apart(texts[a][1], texts[b][1])
    }
    edges = collect_tuples(find_one_edit_pairs(df, "g", "t", block))
    assert all_edges.issuperset(edges)
    assert _reference_components(len(texts), edges) == _reference_components(
        len(texts), all_edges
    )


@pytest.fixture
def tables(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, "a1"),
        (2, None),
        (None, "a"),
        (None, "a"),
        (9, "a"),
        (9, "a"),
    ]
    return {
        "child": create_literal_df(spark, rows, "id int, name string"),
        "parent": create_literal_df(spark, [[1], [1], [None]], "key bigint"),
    }


def test_violation_counts_match_violating_rows(spark, tables):
    expected = {
        checks.not_null("child", "id")[0]: 2,
        checks.unique("child", "id"): 2,
        checks.unique("parent", "key"): 1,
        checks.accepted_values("child", "name", ["a", "b"]): 1,
        checks.accepted_range("child", "id", 2, 8): 5,
        checks.accepted_range("child", "id", 1): 0,
        checks.matches_pattern("child", "name", "a|b"): 1,
        checks.foreign_key("child", "id", "parent", "key"): 3,
    }
    results = (
        checks.run_checks(spark, list(expected), tables).orderBy("test_order").collect()
    )
    assert [(row.violations, row.passed) for row in results] == [
        (n, not n) for n in expected.values()
    ]
    assert {
        check: check.violating_rows(tables).count() for check in expected
    } == expected


def test_checks_stop_on_error_but_not_on_warning(spark, tables):
    suite = [
        checks.RowCheck("child", "fine", "id", "id < 0"),
        checks.RowCheck("child", "odd", "id", "id = 9", severity=checks.WARN),
        checks.same_row_count("child", "parent", "as_many"),
        checks.QueryCheck(
            "child", "never_run", "id", lambda _: pytest.fail("a skipped check ran")
        ),
    ]
    result_df = checks.run_until_error(spark, suite, tables).select(
        "test_order", "status", "violations"
    )
    assert_rows(
        result_df,
        [(1, "pass", 0), (2, "warn", 2), (3, "fail", 5), (4, "skipped", None)],
    )
