"""Tests for building the population table and validating its source sheets."""

import re
import unicodedata

import pytest

from monthloom.errors import QualityError
from monthloom.plans.population.queries import population_sheet_mismatches
from monthloom.plans.population.sheets import PopulationWarehouse, build
from tests.brute_force import stored
from tests.support import assert_rows

MALE_ROW = ("101", "Villa Ñandú", "nandu_h", "Villa", "h", 2025, 5)
FEMALE_ROW = ("0101", "Villa Ñandú ", "nandu_m", "Elsewhere", "m", 2025, 6)


def _normalize_text(text):
    return re.sub("[^a-z0-9]", "", unicodedata.normalize("NFKD", text).lower())


def test_sheet_mismatches_equal_brute_force_result(spark, data_dir):
    expected = set()
    for row in stored(data_dir, "population_sheets"):
        canton_code = row["canton_codigo"].strip().rjust(4, "0")
        canton_name = row["canton_nombre_oficial"].strip()
        labels = [("sheet_name", row["sheet_name"][:-2], "error")]
        labels += (
            [("sheet_title", row["sheet_title"], "warn")] if row["sheet_title"] else []
        )
        for field, label, severity in labels:
            words = map(_normalize_text, label.replace("_", " ").split())
            if all(
                len(word) < 3 or word not in _normalize_text(canton_name)
                for word in words
            ):
                expected.add(
                    (
                        canton_code,
                        canton_name,
                        row["sheet_name"],
                        field,
                        label,
                        severity,
                    )
                )
    assert_rows(population_sheet_mismatches(spark, data_dir), expected)


def test_build_warns_on_title_mismatch_and_fails_on_missing_or_misnamed_sheet(
    spark, make_inputs
):
    warehouse = PopulationWarehouse(spark)
    build(
        make_inputs(population_sheets=[MALE_ROW, FEMALE_ROW])["population_sheets"],
        warehouse,
    )
    assert_rows(
        warehouse.findings.read().select("label", "severity"), [("Elsewhere", "warn")]
    )

    mismatched_row = ("101", "Villa Ñandú", "otro_h", None, "h", 2025, 7)
    with pytest.raises(QualityError):
        build(
            make_inputs(population_sheets=[mismatched_row])["population_sheets"],
            warehouse,
        )
    findings_df = warehouse.findings.read().select("field", "label", "severity")
    assert_rows(findings_df, [("sheet_name", "otro", "error"), ("sexo", "m", "error")])
    assert_rows(warehouse.population.read(), [("0101", "Villa Ñandú", 2025, 11)])
