"""Date ranges, calendar tables and gap detection for monthly series."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthloom.functions.dates import date_key, day_name, iso_weekday, month_name


@dataclass(frozen=True)
class DaySpan:
    """An inclusive date range from ``first`` to ``last``; empty if ``last`` precedes ``first``."""

    first: date
    last: date

    @classmethod
    def between(cls, first: date | None, last: date | None) -> DaySpan:
        """Build a range from aggregated date bounds, which are null for empty input."""
        return cls(first or date.max, last or date.min)

    @classmethod
    def of(cls, df: DataFrame, column: str) -> DaySpan:
        """Build a range from the minimum and maximum dates in a column."""
        return cls.between(*df.agg(F.min(column), F.max(column)).first())

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def covers(self, date_expr: str) -> Column:
        """Return a predicate that is true when the SQL expression ``date_expr`` is in range."""
        return F.expr(f"{date_expr} BETWEEN DATE'{self.first}' AND DATE'{self.last}'")

    def within(self, other: DaySpan) -> DaySpan:
        """Return the intersection of the two ranges."""
        return DaySpan(max(self.first, other.first), min(self.last, other.last))

    def each_day(self) -> Column:
        """Return a generator column that explodes each row into one row per day in the range."""
        if not self:
            return F.expr("explode(CAST(array() AS array<date>))")
        return F.expr(f"explode(sequence(DATE'{self.first}', DATE'{self.last}'))")


def calendar(spark: SparkSession, date_range: DaySpan) -> DataFrame:
    """Build a calendar with one row per day and the attributes common to all date dimensions."""
    date_column = "full_date"
    days = spark.range(len(date_range), numPartitions=1).selectExpr(
        f"date_add(DATE'{date_range.first}', int(id)) AS {date_column}"
    )
    attributes = {
        "year": F.year(date_column),
        "quarter": F.quarter(date_column),
        "month": F.month(date_column),
        "month_name": month_name(date_column),
        "month_start": F.trunc(date_column, "month"),
        "year_month": F.expr(f"left(string({date_column}), 7)"),
        "day_of_month": F.dayofmonth(date_column),
        "day_of_week": iso_weekday(date_column),
        "day_name": day_name(date_column),
        "week_of_year": F.weekofyear(date_column),
        "is_weekend": F.expr(f"weekday({date_column}) >= 5"),
    }
    return days.select(
        date_key(date_column).alias("date_key"), date_column
    ).withColumns(attributes)


def find_missing_months(df: DataFrame, month_column: str) -> DataFrame:
    """Return the months missing between the minimum and maximum ``month_column``, as ``month``.

    Partial aggregation reduces the rows to their distinct months, so only those are shuffled.
    """
    observed_months = df.agg(F.expr(f"collect_set({month_column}) AS present"))
    expected_months = (
        "sequence(array_min(present), array_max(present), INTERVAL 1 MONTH)"
    )
    return observed_months.selectExpr(
        f"explode(array_except({expected_months}, present)) AS month"
    )
