"""Expressions for cleaning and normalizing free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Spanish vowels and their unaccented forms. Ñ is a distinct letter and is preserved.
ACCENTED_VOWELS = "áéíóúüÁÉÍÓÚÜ"
UNACCENTED_VOWELS = "aeiouuAEIOUU"

# ASCII whitespace characters other than space.
CONTROL_WHITESPACE = "\t\n\v\f\r"

# All Unicode whitespace characters; the highest code point is the ideographic space, U+3000.
UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def upper_or_null(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase, returning null if the result is empty."""
    return empty_to_null(F.upper(F.trim(text)))


def normalize_name(text: Column | str) -> Column:
    """Normalize a name's case, vowel accents and ASCII whitespace.

    The regex costs as much as all other steps combined, so it only runs on strings that contain
    consecutive spaces.
    """
    unaccented = F.translate(
        text,
        ACCENTED_VOWELS + CONTROL_WHITESPACE,
        UNACCENTED_VOWELS + " " * len(CONTROL_WHITESPACE),
    )
    collapsed = F.when(
        unaccented.contains("  "), F.regexp_replace(unaccented, "  +", " ")
    ).otherwise(unaccented)
    return upper_or_null(collapsed)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, unlike ``trim``, which only removes spaces."""
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def fold_to_ascii(text: Column | str) -> Column:
    """Apply NFKD normalization, convert to lowercase and keep only a-z and 0-9.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF.
    """
    nfkd_udf = F.pandas_udf(
        lambda texts: texts.astype("string").str.normalize("NFKD"), "string"
    )
    return F.regexp_replace(F.lower(nfkd_udf(text)), "[^a-z0-9]", "")


def digits_only(text: Column | str) -> Column:
    """Keep only the digits 0-9. Null input returns an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[^0-9]", "")


def parse_yes_no_flag(column: str) -> Column:
    """Parse a Y/N flag as a boolean, ignoring case and padding. Other values return null."""
    return F.expr(f"try_element_at(map('Y', true, 'N', false), upper(trim({column})))")


def file_name(path: Column | str) -> Column:
    """Return the basename of a path: the part after the last slash."""
    return F.substring_index(path, "/", -1)


def concat_sorted(text: Column | str, separator: str) -> Column:
    """Concatenate a group's non-null strings in code point order; return null if there are none."""
    sorted_values = F.sort_array(F.collect_list(text))
    return F.when(F.count(text) > 0, F.array_join(sorted_values, separator))
