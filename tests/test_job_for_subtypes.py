"""Tests for detecting known subtype recategorizations in synthetic monthly counts."""

from datetime import date

import pytest

from monthloom.plans.incidents import subtypes
from monthloom.plans.incidents.cleaning import counts_from_totals
from monthloom.session import create_literal_df
from tests.support import assert_rows

# (service ID, subtype label, first active month, last active month, incidents per month)
SUBTYPE_ACTIVE_PERIODS = [
    (1, "RUIDO", 1, 4, 50),
    (1, "RUIDOO", 2, 2, 1),
    (1, "AVISO DE RUIDO", 5, 8, 50),
    (1, "AVISO DE RUIDO URBANO", 9, 12, 50),
    (1, "HUMO", 3, 3, 1),
    (1, "AVISO DE HUMO", 10, 10, 1),
    (1, "CHOQUE", 1, 12, 40),
    (1, "CHOQUE LEVE", 6, 12, 10),
    (1, "PERRO", 1, 1, 1),
    (1, "PERRO SUELTO", 7, 7, 1),
    (2, "HUMO", 1, 4, 30),
    (2, "CAIDA", 1, 6, 30),
    (2, "TRAUMATISMO", 7, 12, 33),
    (3, "BACHE", 1, 6, 30),
    (3, "ZANJA", 1, 6, 30),
    (3, "CALZADA ROTA", 7, 12, 30),
]


@pytest.fixture
def count_by(spark):
    rows = [
        (service_id, label, date(2025, month, 1), n_incidents)
        for service_id, label, first_month, last_month, n_incidents in SUBTYPE_ACTIVE_PERIODS
        for month in range(first_month, last_month + 1)
    ]
    schema = (
        "servicio_id bigint, subtipo string, source_period date, n_emergencias bigint"
    )
    return counts_from_totals(create_literal_df(spark, rows, schema))


def test_detects_renames_and_ignores_coincidental_or_ambiguous_matches(count_by):
    mapping_df = subtypes.recategorization_map(count_by).select(
        "servicio_id",
        "retired_subtipo",
        "successor_subtipo",
        "current_subtipo",
        "basis",
    )
    assert_rows(
        mapping_df,
        [
            (1, "RUIDO", "AVISO DE RUIDO", "AVISO DE RUIDO URBANO", "wording"),
            (
                1,
                "AVISO DE RUIDO",
                "AVISO DE RUIDO URBANO",
                "AVISO DE RUIDO URBANO",
                "wording",
            ),
            (1, "HUMO", "AVISO DE HUMO", "AVISO DE HUMO", "wording"),
            (2, "CAIDA", "TRAUMATISMO", "TRAUMATISMO", "timing"),
        ],
    )


def test_comparable_series_merges_misspelled_and_renamed_subtypes(count_by):
    series_df = subtypes.comparable_series(count_by).filter("subtipo LIKE '%RUIDO%'")
    counts = {month: (50, 50 * (month < 9)) for month in range(1, 13)} | {2: (51, 51)}
    expected = [
        (date(2025, m, 1), 1, "AVISO DE RUIDO URBANO", *n) for m, n in counts.items()
    ]
    assert_rows(series_df, expected)
