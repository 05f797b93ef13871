"""Row counts for reconciling layers and profiling columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum the non-key columns of several DataFrames, returning one row per key.

    Every key found in any input is included, with 0 for the inputs that lack it. The inputs are
    unioned and aggregated once to avoid a chain of outer joins.
    """
    union_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    sums = [
        F.expr(f"coalesce(sum({c}), 0) AS {c}")
        for c in union_df.columns
        if c not in keys
    ]
    return union_df.groupBy(*keys).agg(*sums)


def count_by_keys(keys: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows by ``keys``, in a column named after its keyword argument."""
    indicator_dfs = (df.selectExpr(*keys, f"1L AS {name}") for name, df in dfs.items())
    return sum_by_keys(keys, *indicator_dfs)


def compare_versions(
    keys: Sequence[str], old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Count the rows kept, added and removed between two versions, per group.

    Rows have no primary key, so they are matched on all columns and duplicates are counted: if
    three identical rows become two, two are kept and one is removed.
    """
    counts_df = count_by_keys(old_df.columns, rows_before=old_df, rows_after=new_df)
    kept_sql = "least(rows_before, rows_after) AS rows_kept"
    return sum_by_keys(
        keys, counts_df.selectExpr(*keys, "rows_before", "rows_after", kept_sql)
    ).selectExpr(
        "*",
        "rows_after - rows_kept AS rows_added",
        "rows_before - rows_kept AS rows_removed",
    )


def find_unreconciled_periods(
    raw_df: DataFrame, silver_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Return the periods whose silver and quarantine row counts don't sum to the raw count."""
    counts_df = count_by_keys(
        ["source_period"],
        raw_rows=raw_df.selectExpr("_source_period AS source_period"),
        silver_rows=silver_df,
        rejected_rows=quarantine_df,
    )
    unaccounted_sql = "raw_rows - silver_rows - rejected_rows AS unaccounted_rows"
    return counts_df.selectExpr("*", unaccounted_sql).filter("unaccounted_rows != 0")


def count_matches(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, str],
    label_column: str,
    count_column: str,
) -> DataFrame:
    """Count the rows matching each named SQL condition in a single pass.

    Returns one row per group and condition: the keys, the condition name in ``label_column``, the
    group size in ``n_rows`` and the number of matches in ``count_column``.
    """
    names_sql = ", ".join(f"'{name}'" for name in conditions)
    counts_sql = ", ".join(
        f"count_if({condition})" for condition in conditions.values()
    )
    counts_df = df.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"map_from_arrays(array({names_sql}), array({counts_sql})) AS matches"),
    )
    exploded_df = counts_df.selectExpr(
        *keys, "n_rows", f"explode(matches) AS ({label_column}, {count_column})"
    )
    return exploded_df.select(*keys, label_column, "n_rows", count_column)
