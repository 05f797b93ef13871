"""Example-based tests for column expressions and month ranges."""

import math
import string
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from monthloom.functions.dates import date_key, day_name, parse_date, seconds_between
from monthloom.functions.keys import content_hash_key
from monthloom.functions.numbers import percent, rate_per_100k, round_to_two_decimals
from monthloom.functions.text import (
    fold_to_ascii,
    normalize_name,
    strip_whitespace,
    parse_yes_no_flag,
)
from monthloom.months import MonthRange, add_months, parse_month
from monthloom.session import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's output for each scalar or tuple input."""

    def assert_outputs(column, schema, cases):
        inputs = [args if isinstance(args, tuple) else (args,) for args in cases]
        outputs = [
            value
            for (value,) in create_literal_df(spark, inputs, schema)
            .select(column)
            .collect()
        ]
        assert dict(zip(cases, outputs)) == cases

    return assert_outputs


def test_parse_date_accepts_three_formats_and_returns_null_for_invalid_dates(check):
    valid_dates = ["1/2/2023", "01/02/2023", "2023-02-01", " 1/2/2023 "]
    invalid_dates = [
        "31/02/2023",
        "29/2/2023",
        "1-2-2023",
        "2023-2-1",
        "1/2/23",
        "1/2/2023\n",
        "",
        None,
    ]
    cases = dict.fromkeys(valid_dates, date(2023, 2, 1)) | dict.fromkeys(invalid_dates)
    check(parse_date("x"), "x string", cases)


def test_seconds_between_uses_wall_clock_time_truncated_to_seconds(check):
    cases = {
        (datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 3, 30)): 7200,
        (
            datetime(2025, 1, 1, 0, 0, 0, 900000),
            datetime(2025, 1, 1, 0, 0, 2, 100000),
        ): 2,
        (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1)): 1,
        (datetime(2025, 1, 1), None): None,
    }
    check(seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)


def test_date_key_and_day_name_use_local_date(check):
    end_of_day = datetime(2025, 12, 31, 23, 59)
    check(date_key("x"), "x timestamp_ntz", {end_of_day: 20251231})
    check(day_name("x"), "x timestamp_ntz", {end_of_day: "Miércoles"})


def test_amounts_are_rounded_from_their_decimal_representation(check):
    cases = {
        2.675: Decimal("2.68"),
        -1.005: Decimal("-1.01"),
        2.6749999999999994: Decimal("2.67"),
    }
    check(
        round_to_two_decimals("x"),
        "x double",
        cases | dict.fromkeys([math.nan, math.inf, 1e8, None]),
    )


def test_ratios_round_half_up_and_return_null_for_invalid_denominators(check):
    check(percent("a", "b", 1), "a bigint, b bigint", {(1, 16): 6.3, (1, 0): None})
    cases = {(1, 64000): 1.563, (1, 0): None, (1, -5): None, (1, None): None}
    check(rate_per_100k("a", "b"), "a bigint, b bigint", cases)


def test_normalize_name_strips_only_spanish_vowel_diacritics(check):
    cases = {
        " Cañar\tdel  Güero ": "CAÑAR DEL GUERO",
        "à\xa0é": "À\xa0E",
        " \n": None,
        None: None,
    }
    check(normalize_name("x"), "x string", cases)


def test_normalize_name_collapses_ascii_whitespace(check):
    runs = [
        "".join(run) for n in (1, 2, 3) for run in product(string.whitespace, repeat=n)
    ]
    check(
        normalize_name("x"),
        "x string",
        {f"{run}río{run}alto{run}": "RIO ALTO" for run in runs},
    )


def test_whitespace_stripping_ascii_folding_and_flag_parsing(check):
    check(strip_whitespace("x"), "x string", {"\t a b\xa0\n": "a b"})
    check(fold_to_ascii("x"), "x string", {"Ñan-dú ²ﬁ": "nandu2fi", None: None})
    check(
        parse_yes_no_flag("x"),
        "x string",
        {" y": True, "N": False, "yes": None, None: None},
    )


def test_content_hash_key_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("a", "b"),
        ("ab", ""),
        (None, None),
    ]
    keys_df = create_literal_df(spark, rows * 2, "a string, b string").select(
        content_hash_key(["a", "b"])
    )
    assert [len(key) for (key,) in keys_df.distinct().collect()] == [32] * len(rows)


@pytest.mark.parametrize(
    "text", ["2025-13", "2025-1", "202501", "2025-01-01", "2025-01\n", ""]
)
def test_parse_month_rejects_malformed_input(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        parse_month(text)


def test_empty_month_range_is_rejected():
    with pytest.raises(ValueError, match="no month"):
        MonthRange.parse("2025-02", "2025-01")


def test_add_months_crosses_year_boundaries():
    assert add_months(date(2026, 1, 20), -1) == date(2025, 12, 1)
    assert add_months(date(2025, 12, 31), 13) == date(2027, 1, 1)
