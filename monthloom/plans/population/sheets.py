"""Aggregate population sheets, one per canton and sex, into yearly canton totals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthloom.errors import QualityError
from monthloom.functions.text import UNICODE_WHITESPACE, fold_to_ascii, strip_whitespace
from monthloom.session import run_concurrently
from monthloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

POPULATION_YEARS = range(2022, 2027)
SEXES = ("h", "m")
MIN_WORD_LENGTH = 3

_CANTON_COLUMNS = ["canton_codigo", "canton_nombre_oficial"]


class PopulationWarehouse(Warehouse):
    """The published population CSV and the validation findings from the latest build."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.population = self.declare("canton_population", file_format="csv")
        self.findings = self.declare("population_findings")


def population_table(sheets: DataFrame, years: range = POPULATION_YEARS) -> DataFrame:
    """Sum population across sexes by canton and year. Sheet titles are unreliable and ignored."""
    return (
        _clean_sheets(sheets)
        .filter(f"anio BETWEEN {years[0]} AND {years[-1]}")
        .groupBy(*_CANTON_COLUMNS, "anio")
        .agg(F.expr("sum(habitantes) AS poblacion"))
    )


def label_mismatches(sheets: DataFrame) -> DataFrame:
    """Find sheet names (errors) and titles (warnings) that share no word with the canton name."""
    unpivot_expr = """
        stack(2,
            'sheet_name', left(sheet_name, length(sheet_name) - 2), 'error',
            'sheet_title', nullif(sheet_title, ''), 'warn'
        ) AS (field, label, severity)"""
    labels = (
        _clean_sheets(sheets)
        .selectExpr(*_CANTON_COLUMNS, "sheet_name", unpivot_expr)
        .dropna()
        .distinct()
    )
    ascii_columns = {
        "word": fold_to_ascii("word"),
        "name": fold_to_ascii("canton_nombre_oficial"),
    }
    is_shared_word = f"length(word) >= {MIN_WORD_LENGTH} AND contains(name, word)"
    return (
        labels.withColumn(
            "word", F.explode(F.split("label", f"[_{UNICODE_WHITESPACE}]"))
        )
        .withColumns(ascii_columns)
        .groupBy(*labels.columns)
        .agg(F.expr(f"bool_or({is_shared_word}) AS matches"))
        .filter("NOT matches")
        .drop("matches")
    )


def missing_sheets(sheets: DataFrame) -> DataFrame:
    """Return findings for cantons missing one sex's sheet, which would halve their population."""
    cantons = (
        _clean_sheets(sheets)
        .groupBy(*_CANTON_COLUMNS)
        .agg(F.expr("collect_set(sexo) AS present"))
    )
    return cantons.selectExpr(
        *_CANTON_COLUMNS,
        "'sexo' AS field",
        f"explode(array_except(array{SEXES}, present)) AS label",
        "'error' AS severity",
    )


def build(
    sheets: DataFrame,
    warehouse: PopulationWarehouse,
    strict: bool = True,
    years: range = POPULATION_YEARS,
) -> DataFrame:
    """Write the population table as CSV and read it back with its declared schema.

    All findings are written to ``population_findings``. If any is an error, the CSV is not
    published as ``canton_population``, and ``QualityError`` is raised if ``strict`` is set.
    """
    table = warehouse.population
    findings_table = warehouse.findings
    findings = label_mismatches(sheets).unionByName(
        missing_sheets(sheets), allowMissingColumns=True
    )
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: table.stage(
            population_table(sheets, years).sortWithinPartitions(
                *_CANTON_COLUMNS, "anio"
            )
        ),
        lambda: findings_table.overwrite(findings),
    )
    severity_counts = dict(findings_table.read().groupBy("severity").count().collect())
    if severity_counts:
        logger.warning(
            "sheets don't fit their cantons: %s; see %s",
            severity_counts,
            findings_table.folder,
        )
    if "error" not in severity_counts:
        table.overwrite(staged)
        return table.read()
    if strict:
        raise QualityError(
            f"the population table was not published; see {findings_table.folder}"
        )
    return table.read_draft(staged)


def _clean_sheets(sheets: DataFrame) -> DataFrame:
    stripped = sheets.withColumns(
        {column: strip_whitespace(column) for column in _CANTON_COLUMNS}
    )
    padded_code = "lpad(canton_codigo, greatest(length(canton_codigo), 4), '0')"
    return stripped.withColumn("canton_codigo", F.expr(padded_code))
