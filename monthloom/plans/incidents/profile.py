"""Data profiling for raw and cleaned incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.functions.dates import classify_date_format, parse_date
from monthloom.functions.numbers import percent
from monthloom.functions.text import concat_sorted, normalize_name
from monthloom.operators.counts import sum_by_keys
from monthloom.operators.ranking import with_global_rank
from monthloom.operators.rules import classify
from monthloom.plans.incidents.cleaning import (
    MISSING_LOCATION_RULE,
    REJECTION_RULES,
    UNSPECIFIED_SERVICE,
    CountBy,
    with_date_location_and_key,
)
from monthloom.plans.incidents.ingest import DATASET_MONTH_KEYS
from monthloom.plans.incidents.star import population_for_year
from monthloom.plans.loads import latest_loads
from monthloom.sources.schemas import INCIDENT_SOURCE_COLUMNS

# Maps each profiled raw column to the output column for its null percentage.
_NULL_PERCENT_COLUMNS = {
    "fecha": "pct_fecha_nula",
    "provincia": "pct_provincia_nula",
    "canton": "pct_canton_nulo",
    "cod_parroquia": "pct_parroquia_nula",
    "servicio": "pct_servicio_nulo",
    "subtipo": "pct_subtipo_nulo",
}


def reconcile_with_audit(raw: DataFrame, audit: DataFrame) -> DataFrame:
    """Compare raw row counts with the latest load's logged line count, per dataset and month."""
    raw_counts = (
        raw.groupBy("_dataset_id", "_source_period")
        .count()
        .toDF(*DATASET_MONTH_KEYS, "raw_rows")
    )
    audit_counts = latest_loads(audit, DATASET_MONTH_KEYS, "rows_in_file")
    outcome_expr = """
        CASE WHEN loaded_at IS NULL THEN 'unlogged' WHEN rows_in_file = raw_rows THEN 'match'
        ELSE 'mismatch' END AS outcome"""
    return (
        audit_counts.join(raw_counts, DATASET_MONTH_KEYS, "full")
        .fillna({"raw_rows": 0})
        .selectExpr(
            *DATASET_MONTH_KEYS, "rows_in_file", "loaded_at", "raw_rows", outcome_expr
        )
    )


def summarize_rejections(raw: DataFrame) -> DataFrame:
    """Return the number of rows rejected by each rule and their percentage of all raw rows."""
    classified = classify(with_date_location_and_key(raw), REJECTION_RULES)
    reason_counts = classified.groupBy("rejection_reason").agg(
        F.expr("count(*) AS filas")
    )
    with_percent = reason_counts.withColumn(
        "pct_bronze", percent("filas", "sum(filas) OVER ()", 3)
    )
    return with_percent.filter("rejection_reason IS NOT NULL").orderBy(F.desc("filas"))


def suggest_parish_codes(raw: DataFrame) -> DataFrame:
    """Suggest parish codes for rows rejected only for their location, based on valid rows.

    Returns one row per normalized province, canton and parish name among those rejected rows. The
    suggestion is the most frequent code among valid incidents with the same three names, and
    ``agreement`` is the fraction that have it. Both are null if a name is missing or unmatched.
    """
    levels = ("provincia", "canton", "parroquia")
    name_cols = [f"{level}_nombre" for level in levels]
    raw_counts = (
        classify(with_date_location_and_key(raw), REJECTION_RULES)
        .groupBy(*levels, "parroquia_codigo")
        .agg(
            F.expr("count_if(rejection_reason IS NULL) AS valid_rows"),
            F.expr(
                f"count_if(rejection_reason = '{MISSING_LOCATION_RULE.name}') AS rejected_rows"
            ),
        )
    )
    normalized = raw_counts.withColumns(
        dict(zip(name_cols, map(normalize_name, levels)))
    )
    location_counts = sum_by_keys(
        [*name_cols, "parroquia_codigo"], normalized.drop(*levels)
    )
    is_candidate = " AND ".join(
        ["valid_rows > 0", *(f"{name} IS NOT NULL" for name in name_cols)]
    )
    most_frequent_code = "min_by(parroquia_codigo, (-valid_rows, parroquia_codigo))"
    suggestions = location_counts.groupBy(*name_cols).agg(
        F.expr("sum(rejected_rows) AS rejected_rows"),
        F.expr(
            f"{most_frequent_code} FILTER (WHERE {is_candidate}) AS suggested_codigo"
        ),
        F.expr(
            f"max(valid_rows) / sum(valid_rows) FILTER (WHERE {is_candidate}) AS agreement"
        ),
    )
    return suggestions.filter("rejected_rows > 0")


def null_profile(raw: DataFrame) -> DataFrame:
    """Return the row count and the null percentage of each column relevant to cleaning."""
    null_percentages = [
        percent(f"count_if({column} IS NULL)", "count(*)", 3).alias(alias)
        for column, alias in _NULL_PERCENT_COLUMNS.items()
    ]
    return raw.agg(F.expr("count(*) AS filas"), *null_percentages)


def duplicate_rate(raw: DataFrame) -> DataFrame:
    """Count rows duplicated within a month, i.e. the incidents that deduplication would drop.

    ``filas_repetidas`` follows SQL ``count(DISTINCT ...)`` semantics, so a row containing a null
    never counts as distinct. The strict count uses null-safe equality instead.
    """
    all_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in INCIDENT_SOURCE_COLUMNS
    )
    combinations = raw.groupBy(*INCIDENT_SOURCE_COLUMNS, "_source_period").count()
    totals = combinations.selectExpr(
        "coalesce(sum(`count`), 0) AS filas",
        f"count_if({all_not_null}) AS filled",
        "count(*) AS different",
    )
    return totals.select(
        "filas",
        F.expr("filas - filled AS filas_repetidas"),
        percent("filas - filled", "filas", 1).alias("pct_repetidas"),
        F.expr("filas - different AS filas_repetidas_estrictas"),
    )


def approx_distinct_counts(raw: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct rows and subtypes per month, per year and overall, in one scan.

    HyperLogLog sketches are built per month and merged for the yearly and overall estimates.
    With 14 bits the standard error is 0.8%.
    """
    hash_inputs = [
        *INCIDENT_SOURCE_COLUMNS,
        *(f"isnull({column})" for column in INCIDENT_SOURCE_COLUMNS),
    ]
    subtype_hash = "IF(subtipo IS NULL, NULL, xxhash64(subtipo))"
    monthly_sketches = raw.groupBy(F.expr("_source_period AS month")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            f"hll_sketch_agg(xxhash64({', '.join(hash_inputs)}), {sketch_bits}) AS rows_seen"
        ),
        F.expr(f"hll_sketch_agg({subtype_hash}, {sketch_bits}) AS subtypes_seen"),
    )
    rollup_expr = (
        "explode(array(left(string(month), 7), left(string(month), 4), 'all'))"
    )
    return (
        monthly_sketches.withColumn("span", F.expr(rollup_expr))
        .groupBy("span")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(rows_seen)) AS distinct_rows"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(subtypes_seen)) AS distinct_subtypes"
            ),
        )
    )


def encoding_summary(raw: DataFrame) -> DataFrame:
    """Count months, files and rows per source character encoding."""
    files = raw.groupBy("_source_encoding", "_source_period", "_dataset_id").count()
    return files.groupBy(F.expr("_source_encoding AS source_encoding")).agg(
        F.expr("count(DISTINCT _source_period) AS meses"),
        F.expr("count(*) AS archivos"),
        F.expr("sum(`count`) AS filas"),
    )


def date_format_profile(raw: DataFrame) -> DataFrame:
    """Count total rows and rows with an unparseable date, per month and date format."""
    date_counts = raw.groupBy(
        F.expr("_source_period AS source_period"), "fecha"
    ).count()
    parsed = date_counts.withColumns(
        {"date_shape": classify_date_format("fecha"), "day": parse_date("fecha")}
    )
    return parsed.groupBy("source_period", "date_shape").agg(
        F.expr("sum(`count`) AS n_rows"),
        F.expr("sum(IF(day IS NULL, `count`, 0)) AS unreadable_rows"),
    )


def canton_spelling_variants(count_by: CountBy) -> DataFrame:
    """Return canton codes that still have multiple names after normalization, with those names."""
    return (
        count_by("canton_codigo", "canton_nombre")
        .groupBy("canton_codigo")
        .agg(
            F.expr("count(canton_nombre) AS variantes"),
            concat_sorted("canton_nombre", " | ").alias("nombres"),
        )
        .filter("variantes > 1")
    )


def off_catalogue_services(count_by: CountBy) -> DataFrame:
    """Return the raw service names mapped to ``UNSPECIFIED_SERVICE``, ranked by incident count."""
    service_counts = count_by("servicio_id", "servicio_original")
    unspecified = service_counts.filter(f"servicio_id = {UNSPECIFIED_SERVICE}")
    order_by = [F.desc("n_emergencias"), F.asc_nulls_last("servicio_original")]
    return with_global_rank(unspecified, order_by, "place").selectExpr(
        "int(place) AS frequency_rank", "servicio_original", "n_emergencias AS filas"
    )


def cantons_without_population(cantons: DataFrame, year: int = 2025) -> DataFrame:
    """Return cantons with incidents but no population for ``year``, whose rates would be null.

    Undelimited territories are excluded because they aren't expected to have official figures.
    """
    delimited = cantons.filter("tiene_emergencias AND NOT es_zona_no_delimitada")
    return delimited.filter(population_for_year(str(year), cantons).isNull())
