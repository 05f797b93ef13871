"""Standardize raw incidents and split them into valid rows and rejected rows with a reason.

Rows are not deduplicated. The source has neither an incident ID nor a time of day, so identical
rows are distinct incidents, and each row's key is derived from its position in the source file.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.functions.dates import parse_date
from monthloom.functions.keys import md5_key
from monthloom.functions.text import digits_only, normalize_name
from monthloom.operators.incremental import compute_settings_digest
from monthloom.operators.rules import (
    RejectionRule,
    classify,
    filter_rejected_rows,
    filter_valid_rows,
)
from monthloom.sizing import broadcast_if_small
from monthloom.sources.table import StagedWrite, Table

# Default values for a service that is not in the catalog and for a missing subtype.
UNSPECIFIED_SERVICE = 0
UNSPECIFIED_SUBTYPE = "NO ESPECIFICADO"

MISSING_LOCATION_RULE = RejectionRule(
    "ubicacion_faltante", "length(parroquia_codigo) != 6"
)
REJECTION_RULES = (
    RejectionRule("fecha_invalida", "fecha IS NULL"),
    RejectionRule("fecha_fuera_de_periodo", "trunc(fecha, 'month') != source_period"),
    MISSING_LOCATION_RULE,
)

SILVER_COLUMNS = (
    "emergencia_key",
    "fecha",
    "provincia_codigo",
    "provincia_nombre",
    "canton_codigo",
    "canton_nombre",
    "parroquia_codigo",
    "parroquia_nombre",
    "servicio_id",
    "servicio_original",
    "subtipo",
    "dataset_id",
    "source_file",
    "source_period",
    "source_row_number",
    "source_encoding",
    "bronze_loaded_at",
)
QUARANTINE_COLUMNS = (
    "emergencia_key",
    "rejection_reason",
    "fecha",
    "parroquia_codigo",
    "provincia_nombre",
    "canton_nombre",
    "servicio_original",
    "subtipo",
    "dataset_id",
    "source_file",
    "source_period",
    "source_row_number",
    "bronze_loaded_at",
)

# Maps each silver column derived from free text to its raw source column.
_TEXT_SOURCE_COLUMNS = {
    "provincia_nombre": "provincia",
    "canton_nombre": "canton",
    "parroquia_nombre": "parroquia",
    "servicio_id": "servicio",
    "servicio_original": "servicio",
    "subtipo": "subtipo",
}

# Counts valid incidents as ``n_emergencias``, grouped by the given silver columns or ``anio``.
CountBy = Callable[..., DataFrame]


@dataclass(frozen=True)
class IncidentCleaner:
    """Cleans raw incidents using a service catalog."""

    services: DataFrame

    def digest(self) -> str:
        """Return a digest of the service names and IDs for change detection."""
        return compute_settings_digest(
            self.services.select("servicio_clave", "servicio_id")
        )

    def split(
        self, raw: DataFrame, silver_table: Table
    ) -> tuple[StagedWrite, DataFrame]:
        """Parse raw rows once; return the staged silver rows and the quarantine rows."""
        timestamp_col = "silver_processed_at"
        classified = classify(
            standardize(raw, self.services), REJECTION_RULES
        ).selectExpr(
            *SILVER_COLUMNS,
            f"current_timestamp() AS {timestamp_col}",
            "int(rejection_reason IS NOT NULL) AS rejections",
        )
        valid, rejected = silver_table.stage_accepted(classified, "rejections")
        # Only silver columns are staged, so recompute the reason for the few rejected rows.
        return valid, classify(rejected, REJECTION_RULES).selectExpr(
            *QUARANTINE_COLUMNS, timestamp_col
        )


def with_date_location_and_key(raw: DataFrame) -> DataFrame:
    """Add the parsed date, location codes and surrogate key: all that the rejection rules need."""
    renamed = raw.withColumnsRenamed(
        {
            "_dataset_id": "dataset_id",
            "_source_file": "source_file",
            "_source_period": "source_period",
            "_source_row_number": "source_row_number",
            "_source_encoding": "source_encoding",
            "_loaded_at": "bronze_loaded_at",
        }
    )
    parsed = renamed.withColumns(
        {
            "emergencia_key": md5_key(
                "source_period", "dataset_id", "source_row_number"
            ),
            "fecha": parse_date("fecha"),
            "digits": digits_only("cod_parroquia"),
        }
    )
    # Restore the leading zero that is lost when a spreadsheet stores the code as a number.
    padded_code = F.expr("IF(length(digits) = 5, '0' || digits, digits)")
    return parsed.withColumn("parroquia_codigo", padded_code).selectExpr(
        "*",
        "left(parroquia_codigo, 4) AS canton_codigo",
        "left(parroquia_codigo, 2) AS provincia_codigo",
    )


def standardize(raw: DataFrame, services: DataFrame) -> DataFrame:
    """Convert all raw rows, valid or not, to the silver schema."""
    return _with_clean_texts(with_date_location_and_key(raw), services).selectExpr(
        *SILVER_COLUMNS
    )


def silver(raw: DataFrame, services: DataFrame) -> DataFrame:
    """Return the valid incidents in the silver schema."""
    return _with_clean_texts(
        filter_valid_rows(with_date_location_and_key(raw), REJECTION_RULES), services
    ).selectExpr(*SILVER_COLUMNS)


def quarantine(raw: DataFrame, services: DataFrame) -> DataFrame:
    """Return the rejected incidents, each with the first rule it violated."""
    rejected = filter_rejected_rows(with_date_location_and_key(raw), REJECTION_RULES)
    return _with_clean_texts(rejected, services).selectExpr(*QUARANTINE_COLUMNS)


def counts_from_silver(incidents: DataFrame) -> CountBy:
    """Return a ``CountBy`` that counts incidents in a stored silver table."""
    with_year = incidents.withColumn("anio", F.year("source_period"))
    return lambda *columns: with_year.groupBy(*columns).agg(
        F.expr("count(*) AS n_emergencias")
    )


def counts_from_totals(totals: DataFrame, count_col: str = "n_emergencias") -> CountBy:
    """Return a ``CountBy`` that rolls up finer-grained counts, so groupings can share one scan."""
    total = F.expr(f"sum({count_col}) AS n_emergencias")
    return lambda *columns: totals.groupBy(*columns).agg(total)


def counts_from_raw(raw: DataFrame, services: DataFrame) -> CountBy:
    """Return a ``CountBy`` that counts valid incidents directly from raw rows.

    Rows are pre-aggregated by their raw text values, so normalization, the most expensive cleaning
    step, runs once per spelling in a group instead of once per incident.
    """
    valid = filter_valid_rows(with_date_location_and_key(raw), REJECTION_RULES)

    def count_by(*columns: str) -> DataFrame:
        source_cols = dict.fromkeys(
            _TEXT_SOURCE_COLUMNS.get(column, column) for column in columns
        )
        counts = counts_from_silver(valid)(*source_cols)
        if _TEXT_SOURCE_COLUMNS.keys().isdisjoint(columns):
            return counts
        return counts_from_totals(_with_clean_texts(counts, services))(*columns)

    return count_by


def _with_clean_texts(df: DataFrame, services: DataFrame) -> DataFrame:
    """Add the silver columns derived from the raw text columns present in ``df``."""
    cleaned_cols = {
        name: normalize_name(_TEXT_SOURCE_COLUMNS[name])
        for name in ("provincia_nombre", "canton_nombre", "parroquia_nombre")
        if _TEXT_SOURCE_COLUMNS[name] in df.columns
    }
    if "subtipo" in df.columns:
        cleaned_cols["subtipo"] = F.coalesce(
            normalize_name("subtipo"), F.lit(UNSPECIFIED_SUBTYPE)
        )
    if "servicio" in df.columns:
        # Deduplicate on the join key so that a repeated service name can't duplicate incidents.
        lookup = services.groupBy("servicio_clave").agg(
            F.expr("min(servicio_id) AS servicio_id")
        )
        with_join_key = df.withColumn("servicio_clave", normalize_name("servicio"))
        df = with_join_key.join(broadcast_if_small(lookup), "servicio_clave", "left")
        cleaned_cols["servicio_id"] = F.coalesce(
            "servicio_id", F.lit(UNSPECIFIED_SERVICE)
        )
        cleaned_cols["servicio_original"] = F.trim("servicio")
    return df.withColumns(cleaned_cols)
