"""Expressions for amounts, ratios and rates. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_two_decimals(value: str) -> Column:
    """Cast to ``decimal(10,2)``, rounding the value's decimal representation half away from zero.

    Return null for NaN, infinity and overflow.
    """
    return F.expr(f"try_cast({value} AS decimal(10,2))")


def sum_or_zero(value: str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.expr(f"coalesce(sum({value}), 0)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def percent(value: str, total: str, scale: int) -> Column:
    """Return ``value`` as a percentage of ``total``, rounded half up, or null if ``total`` is 0."""
    return F.round(safe_divide(f"100 * ({value})", total), scale)


def rate_per_100k(count: str, population: str) -> Column:
    """Return events per 100,000 people to three decimals, or null unless population is positive."""
    return F.expr(
        f"IF({population} > 0, round({count} * 100000 / {population}, 3), NULL)"
    )
