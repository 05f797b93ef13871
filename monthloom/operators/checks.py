"""Declarative data quality checks: count violations for a suite, or list them for one check."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthloom.operators.counts import count_by_keys
from monthloom.session import create_literal_df, run_concurrently
from monthloom.sizing import broadcast_if_small

ERROR, WARN = "error", "warn"
Tables = Mapping[str, DataFrame]

_RESULT_SCHEMA = """
    test_order int, layer string, test_name string, column_name string, severity string,
    violations bigint"""


@dataclass(frozen=True)
class Check(ABC):
    """A named expectation about a column of a table, or about the whole table (``*``)."""

    table: str
    name: str
    column: str
    severity: str = field(default=ERROR, kw_only=True)

    def __str__(self) -> str:
        return ".".join(
            part for part in (self.table, self.column, self.name) if part != "*"
        )

    @abstractmethod
    def violating_rows(self, tables: Tables) -> DataFrame:
        """Return the rows that violate the expectation."""

    def violations(self, tables: Tables) -> DataFrame:
        """Return a single row with the violation count, which may be null if there are none."""
        return self.violating_rows(tables).selectExpr("count(*)")


@dataclass(frozen=True)
class RowCheck(Check):
    """Reports a violation for each row where the SQL condition ``violated_when`` is true."""

    violated_when: str

    def violating_rows(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.violated_when)


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Reports one violation for each non-null value that has duplicates."""

    def violating_rows(self, tables: Tables) -> DataFrame:
        values = tables[self.table].select(self.column).dropna()
        return (
            values.groupBy(self.column)
            .agg(F.expr("count(*) AS n_rows"))
            .filter("n_rows > 1")
        )

    def violations(self, tables: Tables) -> DataFrame:
        """Count duplicated values.

        Equal values have equal hashes, so the values are shuffled only if a hash is duplicated.
        """
        values = tables[self.table].select(self.column).dropna()
        duplicate_hashes = (
            values.groupBy(F.xxhash64(self.column)).count().filter("`count` > 1")
        )
        candidates = values if duplicate_hashes.count() else values.limit(0)
        return super().violations({self.table: candidates})


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """Reports a violation for each row whose non-null key is missing from the parent table."""

    parent: str
    parent_column: str

    def violating_rows(self, tables: Tables) -> DataFrame:
        return self._orphans(tables[self.table], tables)

    def violations(self, tables: Tables) -> DataFrame:
        key_counts = tables[self.table].groupBy(self.column).count()
        return self._orphans(key_counts, tables).agg(F.sum("count"))

    def _orphans(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_keys = tables[self.parent].selectExpr(
            f"{self.parent_column} AS {self.column}"
        )
        non_null_rows = df.filter(f"{self.column} IS NOT NULL")
        return non_null_rows.join(
            broadcast_if_small(parent_keys), self.column, "left_anti"
        )


@dataclass(frozen=True)
class QueryCheck(Check):
    """Reports each row ``query`` returns as a violation, weighted by the SQL value ``weight``."""

    query: Callable[[Tables], DataFrame]
    weight: str = "1"

    def violating_rows(self, tables: Tables) -> DataFrame:
        return self.query(tables)

    def violations(self, tables: Tables) -> DataFrame:
        return self.query(tables).selectExpr(f"sum({self.weight})")


def not_null(table: str, *columns: str) -> list[Check]:
    """Require each column to be non-null. All other check types allow nulls."""
    return [
        RowCheck(table, "not_null", column, f"{column} IS NULL") for column in columns
    ]


def unique(table: str, column: str) -> Check:
    """Require the column to have no duplicate values."""
    return UniqueCheck(table, "unique", column)


def primary_key(table: str, column: str) -> list[Check]:
    """Require the column to be non-null and unique."""
    return [*not_null(table, column), unique(table, column)]


def accepted_values(
    table: str, column: str, values: Iterable[int | str], name: str = "accepted_values"
) -> Check:
    """Require the column to contain only the given values."""
    return RowCheck(
        table, name, column, f"{column} NOT IN ({', '.join(map(repr, values))})"
    )


def accepted_range(
    table: str, column: str, low: float, high: float | None = None
) -> Check:
    """Require values to be between ``low`` and ``high``, inclusive."""
    too_high = "false" if high is None else f"{column} > {high}"
    return RowCheck(table, "accepted_range", column, f"{column} < {low} OR {too_high}")


def matches_pattern(table: str, column: str, pattern: str) -> Check:
    """Require values to fully match a regular expression."""
    return RowCheck(
        table, "matches_pattern", column, rf"{column} NOT RLIKE r'\A(?:{pattern})\z'"
    )


def foreign_key(table: str, column: str, parent: str, parent_column: str) -> Check:
    """Require every value to exist in the parent table."""
    return ForeignKeyCheck(table, "relationships", column, parent, parent_column)


def same_row_count(table: str, reference_table: str, name: str) -> Check:
    """Require two tables to have equal row counts; the difference is the violation count."""

    def find_count_mismatch(tables: Tables) -> DataFrame:
        counts = count_by_keys(
            [], n_rows=tables[table], expected_rows=tables[reference_table]
        )
        return counts.filter("n_rows != expected_rows")

    return QueryCheck(
        table, name, "*", find_count_mismatch, "abs(n_rows - expected_rows)"
    )


def count_violations(
    spark: SparkSession, checks: Sequence[Check], tables: Tables
) -> dict[Check, int]:
    """Count violations for all checks concurrently, reading only the columns each one needs.

    Row checks on the same table share one scan without a shuffle. Foreign keys are pre-aggregated
    during the scan, so at most their distinct values are shuffled for the join to the parent table.
    """
    checks_by_scan = defaultdict(list)
    for check in checks:
        checks_by_scan[check.table if isinstance(check, RowCheck) else check].append(
            check
        )

    def run_scan(first: Check, *others: Check) -> dict[Check, int]:
        if isinstance(first, RowCheck):
            count_exprs = (
                f"count_if({check.violated_when})" for check in (first, *others)
            )
            counts = tables[first.table].selectExpr(*count_exprs)
        else:
            counts = first.violations(tables)
        return {
            check: n or 0 for check, n in zip((first, *others), counts.collect()[0])
        }

    results = run_concurrently(
        spark, *(partial(run_scan, *group) for group in checks_by_scan.values())
    )
    return {check: n for result in results for check, n in result.items()}


def build_results_table(
    spark: SparkSession, checks: Sequence[Check], violations: Mapping[Check, int]
) -> DataFrame:
    """Return one row per executed check, with its position in ``checks`` as ``test_order``."""
    rows = [
        (order, c.table, c.name, c.column, c.severity, violations[c], not violations[c])
        for order, c in enumerate(checks, 1)
        if c in violations
    ]
    return create_literal_df(spark, rows, f"{_RESULT_SCHEMA}, passed boolean")


def run_checks(
    spark: SparkSession, checks: Sequence[Check], tables: Tables
) -> DataFrame:
    """Run all checks and return the results from ``build_results_table``.

    The tables are scanned repeatedly and should be materialized.
    """
    return build_results_table(spark, checks, count_violations(spark, checks, tables))


def run_until_error(
    spark: SparkSession, checks: Sequence[Check], tables: Tables
) -> DataFrame:
    """Run the checks sequentially, skipping the rest after the first error-severity failure.

    ``status`` is pass, warn, fail or skipped; ``violations`` is null for skipped checks.
    """
    results, failed = [], False
    for order, check in enumerate(checks, 1):
        status, violations = "skipped", None
        if not failed:
            violations = check.violations(tables).first()[0] or 0
            failed = violations > 0 and check.severity == ERROR
            status = "fail" if failed else "warn" if violations else "pass"
        results.append(
            (
                order,
                check.table,
                check.name,
                check.column,
                check.severity,
                violations,
                status,
            )
        )
    return create_literal_df(spark, results, f"{_RESULT_SCHEMA}, status string")
