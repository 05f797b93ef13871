"""Date and local timestamp expressions, independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month and day names for the date dimensions, starting with January and Monday.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")

# Date formats used in the source files: dd/mm/yyyy, d/m/yyyy and yyyy-mm-dd.
PADDED_DMY_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DMY_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(column: str) -> Column:
    """Parse a day/month/year or yyyy-mm-dd string, ignoring leading and trailing spaces.

    Other formats and invalid dates (31/02, year 0) return null; they are never rolled over to a
    nearby valid date.
    """
    text = f"trim({column})"
    year = f"nullif(right({text}, 4), '0000')"
    month = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    day = f"substring_index({text}, '/', 1)"
    return F.expr(f"""
        try_cast(CASE
            WHEN {text} RLIKE r'{DMY_PATTERN}' THEN concat({year}, '-', {month}, '-', {day})
            WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' AND NOT startswith({text}, '0000') THEN {text}
        END AS date)""")


def classify_date_format(column: str) -> Column:
    """Classify a date string's format as missing, padded, unpadded, iso or other."""
    text = f"trim({column})"
    return F.expr(f"""
        CASE
            WHEN coalesce({text}, '') = '' THEN 'missing'
            WHEN {text} RLIKE r'{PADDED_DMY_PATTERN}' THEN 'padded'
            WHEN {text} RLIKE r'{DMY_PATTERN}' THEN 'unpadded'
            WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN 'iso'
            ELSE 'other'
        END""")


def date_key(column: str) -> Column:
    """Return the integer YYYYMMDD key for a date or local timestamp."""
    return F.expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def iso_weekday(column: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.expr(f"weekday({column}) + 1")


def month_name(column: str) -> Column:
    """Return the month name in Spanish."""
    return _lookup_name(MONTH_NAMES, F.month(column))


def day_name(column: str) -> Column:
    """Return the weekday name in Spanish."""
    return _lookup_name(DAY_NAMES, iso_weekday(column))


def _lookup_name(names: Sequence[str], position: Column) -> Column:
    return F.element_at(F.lit(list(names)), position)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two local timestamps, truncating each to whole seconds first.

    Measuring from a fixed TIMESTAMP_NTZ origin avoids converting to instants, where a daylight
    saving transition in the session time zone would add or remove an hour.
    """
    origin = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
    return F.expr(f"bigint({end} - {origin}) - bigint({start} - {origin})")
