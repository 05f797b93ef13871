"""Ranges of calendar months, the granularity at which source data is published and processed."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise ValueError(f"expected a month as YYYY-MM, got {text!r}")
    return date.fromisoformat(f"{text}-01")


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last``, each given as its first day."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the range {self} holds no month")

    @classmethod
    def parse(cls, first: str, last: str) -> MonthRange:
        """Build a range from two ``YYYY-MM`` strings."""
        return cls(parse_month(first), parse_month(last))

    def __str__(self) -> str:
        return f"{self.first:%Y-%m}..{self.last:%Y-%m}"

    def up_to_now(self) -> MonthRange:
        """Return the range extended to the current month, so scheduled jobs pick up new files."""
        return MonthRange(self.first, max(self.last, date.today().replace(day=1)))

    def covers(self, date_column: str) -> Column:
        """Return a predicate for dates within the range; it supports predicate pushdown."""
        end = add_months(self.last, 1)
        return F.expr(
            f"{date_column} >= DATE'{self.first}' AND {date_column} < DATE'{end}'"
        )

    def as_array(self) -> Column:
        """Return an array column with the first day of every month in the range."""
        return F.expr(
            f"sequence(DATE'{self.first}', DATE'{self.last}', INTERVAL 1 MONTH)"
        )


ALL_MONTHS = MonthRange(date.min, date(9999, 1, 1))
