"""Ordered validation rules: the first rule a row fails is its rejection reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RejectionRule:
    """A rejection reason and the SQL condition that triggers it. A null result counts as a pass."""

    name: str
    broken_when: str


def classify(df: DataFrame, rules: Sequence[RejectionRule]) -> DataFrame:
    """Add ``rejection_reason``: the name of the first rule the row fails, or null.

    The reason is wrapped in a generator to block Catalyst's predicate pushdown. A pushed-down
    filter would re-evaluate a column's parsing expression for every reference to it in a rule.
    """
    when_clauses = " ".join(
        f"WHEN {rule.broken_when} THEN '{rule.name}'" for rule in rules
    )
    return df.withColumn(
        "rejection_reason", F.expr(f"explode(array(CASE {when_clauses} END))")
    )


def filter_valid_rows(df: DataFrame, rules: Sequence[RejectionRule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return (
        classify(df, rules).filter("rejection_reason IS NULL").drop("rejection_reason")
    )


def filter_rejected_rows(df: DataFrame, rules: Sequence[RejectionRule]) -> DataFrame:
    """Return the rows that fail a rule, with their ``rejection_reason``."""
    return classify(df, rules).filter("rejection_reason IS NOT NULL")
