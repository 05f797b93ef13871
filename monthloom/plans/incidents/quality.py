"""Data quality checks for the incident layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.operators.calendar import find_missing_months
from monthloom.operators.checks import (
    WARN,
    QueryCheck,
    RowCheck,
    Tables,
    UniqueCheck,
    accepted_values,
    foreign_key,
    matches_pattern,
    not_null,
    primary_key,
    same_row_count,
)
from monthloom.plans.gates import LAYER_RECONCILIATION_CHECK
from monthloom.plans.incidents.cleaning import REJECTION_RULES
from monthloom.plans.incidents.profile import (
    reconcile_with_audit,
    cantons_without_population,
)
from monthloom.sizing import broadcast_if_small
from monthloom.sources.csv_files import ENCODINGS

# Maps each fact foreign key to its dimension table, whose primary key has the same name.
FACT_FOREIGN_KEYS = {
    "fecha_key": "dim_fecha",
    "parroquia_codigo": "dim_parroquia",
    "canton_codigo": "dim_canton",
    "servicio_id": "dim_servicio",
    "tipo_emergencia_key": "dim_tipo_emergencia",
}


def _orphaned_facts(tables: Tables) -> DataFrame:
    """Return foreign key combinations with a null or unmatched key, counted in ``n_rows``.

    The fact table is aggregated first, so individual fact rows are never shuffled for a join.
    """
    counts = (
        tables["fact"].groupBy(*FACT_FOREIGN_KEYS).agg(F.expr("count(*) AS n_rows"))
    )
    for key, dimension in FACT_FOREIGN_KEYS.items():
        dim_keys = (
            tables[dimension]
            .select(key)
            .distinct()
            .withColumn(f"has_{key}", F.lit(True))
        )
        counts = counts.join(broadcast_if_small(dim_keys), key, "left")
    orphaned = counts.filter(
        " OR ".join(f"has_{key} IS NULL" for key in FACT_FOREIGN_KEYS)
    )
    return orphaned.select(*FACT_FOREIGN_KEYS, "n_rows")


def _cantons_without_population(tables: Tables) -> DataFrame:
    return cantons_without_population(tables["dim_canton"])


def _missing_months(tables: Tables) -> DataFrame:
    return find_missing_months(tables["silver"], "source_period")


def _audit_count_mismatches(tables: Tables) -> DataFrame:
    return reconcile_with_audit(tables["raw"], tables["audit"]).filter(
        "outcome = 'mismatch'"
    )


_FACT_KEY_UNIQUE = UniqueCheck("fact", "fact_key_unique", "emergencia_key")
_FACT_MATCHES_SILVER = same_row_count("fact", "silver", "fact_matches_silver")
_PARISH_IN_CANTON = r"""
    parroquia_codigo RLIKE r'\A[0-9]{6}\z' AND left(parroquia_codigo, 4) = canton_codigo"""

# Checks that gate the panel build, from the raw table onwards.
BUILD_CHECKS = [
    accepted_values("raw", "_source_encoding", ENCODINGS, name="encoding_accepted"),
    LAYER_RECONCILIATION_CHECK,
    _FACT_MATCHES_SILVER,
    _FACT_KEY_UNIQUE,
    QueryCheck("fact", "fact_relationships", "*", _orphaned_facts, weight="n_rows"),
    RowCheck(
        "fact", "date_in_period", "fecha", "trunc(fecha, 'month') != source_period"
    ),
    RowCheck(
        "fact",
        "parish_in_canton",
        "parroquia_codigo",
        f"({_PARISH_IN_CANTON}) IS NOT TRUE",
    ),
    RowCheck(
        "dim_canton", "canton_name_not_null", "canton_nombre", "canton_nombre IS NULL"
    ),
    QueryCheck(
        "dim_canton",
        "cantons_have_population",
        "*",
        _cantons_without_population,
        severity=WARN,
    ),
    QueryCheck("silver", "no_missing_months", "source_period", _missing_months),
    QueryCheck("raw", "raw_matches_audit", "*", _audit_count_mismatches),
    RowCheck(
        "coverage",
        "coverage_flag_not_null",
        "cobertura_sospechosa",
        "cobertura_sospechosa IS NULL",
    ),
]

STAR_CHECKS = [
    _FACT_KEY_UNIQUE,
    *not_null("fact", "emergencia_key", *FACT_FOREIGN_KEYS),
    *(
        check
        for key, table in FACT_FOREIGN_KEYS.items()
        for check in primary_key(table, key)
    ),
    *(foreign_key("fact", key, table, key) for key, table in FACT_FOREIGN_KEYS.items()),
    _FACT_MATCHES_SILVER,
]

ALL_CHECKS = list(
    dict.fromkeys(
        [
            *BUILD_CHECKS,
            *STAR_CHECKS,
            *not_null("raw", "_source_period", "_source_row_number", "_loaded_at"),
            *primary_key("silver", "emergencia_key"),
            *not_null(
                "silver", "fecha", "parroquia_codigo", "canton_codigo", "source_period"
            ),
            *not_null("silver", "servicio_id", "subtipo"),
            matches_pattern("silver", "parroquia_codigo", "[0-9]{6}"),
            foreign_key("silver", "servicio_id", "dim_servicio", "servicio_id"),
            *not_null("quarantine", "rejection_reason"),
            accepted_values(
                "quarantine",
                "rejection_reason",
                [rule.name for rule in REJECTION_RULES],
            ),
            *primary_key("coverage", "source_period"),
            *not_null("fact", "cantidad"),
            accepted_values("fact", "cantidad", [1]),
            *primary_key("dim_fecha", "fecha"),
            matches_pattern("dim_canton", "canton_codigo", "[0-9]{4}"),
            *not_null("dim_parroquia", "canton_codigo"),
            foreign_key(
                "dim_parroquia", "canton_codigo", "dim_canton", "canton_codigo"
            ),
            *primary_key("dim_servicio", "servicio_nombre"),
            *not_null("dim_tipo_emergencia", "servicio_id", "subtipo"),
            foreign_key(
                "dim_tipo_emergencia", "servicio_id", "dim_servicio", "servicio_id"
            ),
        ]
    )
)
