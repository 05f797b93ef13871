"""Data profiling of raw trips, for monitoring the source and tuning the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthloom.functions.dates import seconds_between
from monthloom.functions.numbers import percent
from monthloom.functions.text import file_name
from monthloom.operators.counts import count_matches
from monthloom.plans.loads import latest_loads
from monthloom.plans.trips.cleaning import (
    ATTRIBUTE_COLUMNS,
    CODE_COLUMNS,
    TripLimits,
    with_trip_key,
)
from monthloom.sources.schemas import TRIP_SOURCE_COLUMNS

QUANTILES_PER_MILLE = (10, 500, 900, 990, 999)

# Trips with this payment type lack passenger count, rate code, store-and-forward flag and two fees.
SPARSE_PAYMENT_TYPE = 0


def file_summary(raw: DataFrame, audit: DataFrame) -> DataFrame:
    """Count raw rows and loads per file name, and reconcile the row counts with the audit log."""
    load_stats = raw.groupBy(
        file_name("_source_file").alias("source_file"), "_ingestion_id"
    ).agg(F.expr("count(*) AS n_rows"), F.expr("max(_loaded_at) AS loaded_at"))
    file_stats = load_stats.groupBy("source_file").agg(
        F.expr("sum(n_rows) AS raw_rows"),
        F.expr("count(*) AS ingestions"),
        F.expr("count(*) = 1 AS loaded_once"),
        F.expr("max(loaded_at) AS last_loaded_at"),
    )
    audit_counts = latest_loads(audit, ["source_file"], "rows_loaded")
    return file_stats.join(
        audit_counts.selectExpr("source_file", "rows_loaded AS logged_rows"),
        "source_file",
        "left",
    ).selectExpr("*", "logged_rows <=> raw_rows AS matches_log")


def null_profile(raw: DataFrame) -> DataFrame:
    """Count nulls per period and source column, in total and for the sparse payment type."""
    null_conditions = {column: f"{column} IS NULL" for column in TRIP_SOURCE_COLUMNS}
    flagged_trips = raw.withColumn(
        "is_sparse", F.expr(f"payment_type <=> {SPARSE_PAYMENT_TYPE}")
    )
    counts = count_matches(
        flagged_trips,
        ["_source_period", "is_sparse"],
        null_conditions,
        "column_name",
        "nulls",
    )
    return counts.groupBy(F.expr("_source_period AS source_period"), "column_name").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(nulls) AS null_rows"),
        percent("sum(nulls)", "sum(n_rows)", 3).alias("pct_null"),
        F.expr("sum(IF(is_sparse, nulls, 0)) AS null_rows_payment_zero"),
    )


def source_checks(raw: DataFrame, limits: TripLimits = TripLimits()) -> DataFrame:
    """Count the raw rows that fail each check per period; a row may fail several checks."""
    fail_conditions = {
        "times_present": "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL",
        "pickup_in_period": "trunc(tpep_pickup_datetime, 'month') != source_period",
        "dropoff_not_before_pickup": "tpep_dropoff_datetime < tpep_pickup_datetime",
        "passengers_accepted": f"passenger_count NOT BETWEEN 1 AND {limits.max_passengers}",
        "flag_accepted": "store_and_fwd_flag NOT IN ('Y', 'N')",
        "distance_in_range": f"trip_distance NOT BETWEEN 0 AND {limits.max_distance_miles}",
        "fare_not_negative": "fare_amount < 0",
        "total_in_range": f"total_amount NOT BETWEEN 0 AND {limits.max_total_amount}",
    }
    trips = raw.withColumnRenamed("_source_period", "source_period")
    counts = count_matches(
        trips, ["source_period"], fail_conditions, "test_name", "violations"
    )
    return counts.selectExpr("*", "violations = 0 AS passed")


def unknown_codes(raw: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Return codes with no lookup entry for their type, with row count and first/last period."""
    stack_args = ", ".join(
        f"'{c}', '{spec.code_type}', {c}" for c, spec in CODE_COLUMNS.items()
    )
    code_stats = (
        raw.selectExpr(
            "_source_period",
            f"stack({len(CODE_COLUMNS)}, {stack_args}) AS (column_name, code_type, code_id)",
        )
        .filter("code_id IS NOT NULL")
        .groupBy("column_name", "code_type", "code_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(_source_period) AS first_period"),
            F.expr("max(_source_period) AS last_period"),
        )
    )
    unmatched_codes = code_stats.join(
        code_lookup, ["code_type", "code_id"], "left_anti"
    )
    return unmatched_codes.select(
        "column_name", "code_id", "n_rows", "first_period", "last_period"
    )


def duplicate_groups(typed_trips: DataFrame) -> DataFrame:
    """Return duplicated trips with the number of files, periods and loads each appears in.

    Identical rows are pre-aggregated and unique trips dropped before the three distinct counts.
    """
    row_counts = typed_trips.groupBy(*typed_trips.columns).count()
    copy_count = F.sum("count").over(Window.partitionBy(*ATTRIBUTE_COLUMNS))
    duplicates = row_counts.withColumn("copies", copy_count).filter("copies > 1")
    groups = duplicates.groupBy(*ATTRIBUTE_COLUMNS, "copies").agg(
        F.expr("count(DISTINCT source_file) AS n_files"),
        F.expr("count(DISTINCT source_period) AS n_periods"),
        F.expr("count(DISTINCT bronze_loaded_at) AS n_loads"),
    )
    return with_trip_key(groups).select(
        "trip_key",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "total_amount",
        "copies",
        "n_files",
        "n_periods",
        "n_loads",
    )


def reversal_matching(typed_trips: DataFrame) -> DataFrame:
    """Match negative totals to equal charges for the same trip by count, without pairing rows."""
    match_keys = [
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
    ]
    return (
        typed_trips.filter(
            "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
        )
        .groupBy(*match_keys, F.expr("abs(total_amount) AS amount"))
        .agg(
            F.expr("count_if(total_amount < 0) AS reversals"),
            F.expr("count_if(total_amount > 0) AS charges"),
        )
        .filter("reversals > 0")
        .selectExpr("*", "least(reversals, charges) AS matched")
        .selectExpr("*", "reversals - matched AS unmatched")
    )


def rejection_breakdown(outcome_counts: DataFrame) -> DataFrame:
    """Return each reason's percentage of rejected and of all raw rows, given counts per outcome."""
    total_rejected = "sum(IF(rejection_reason IS NULL, 0, n_rows)) OVER ()"
    percentages = outcome_counts.withColumns(
        {
            "pct_rejected": percent("n_rows", total_rejected, 2),
            "pct_raw": percent("n_rows", "sum(n_rows) OVER ()", 3),
        }
    )
    return percentages.filter("rejection_reason IS NOT NULL").orderBy(F.desc("n_rows"))


def approx_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return approximate monthly quantiles of raw distance, total amount and duration.

    The relative rank error is ``1 / accuracy``. Tasks shuffle mergeable sketches rather than
    values, so skew between months adds no cost.
    """
    measures = ("trip_distance", "total_amount", "duration_seconds")
    probabilities = ", ".join(f"{permille / 1000}D" for permille in QUANTILES_PER_MILLE)

    def build_summary_expr(measure: str) -> str:
        finite_expr = f"IF(abs({measure}) < double('inf'), double({measure}), NULL)"
        quantiles_expr = (
            f"percentile_approx({finite_expr}, array({probabilities}), {accuracy})"
        )
        return f"'{measure}', count({finite_expr}), {quantiles_expr}"

    trips_with_duration = raw.withColumn(
        "duration_seconds",
        seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    )
    summary_structs = ", ".join(
        f"struct({build_summary_expr(measure)})" for measure in measures
    )
    return (
        trips_with_duration.groupBy(F.expr("_source_period AS source_period"))
        .agg(F.expr(f"array({summary_structs}) AS summaries"))
        .selectExpr(
            "source_period", "inline(summaries) AS (measure, n_values, estimates)"
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "source_period",
            "measure",
            f"array{QUANTILES_PER_MILLE}[place] AS permille",
            "n_values",
            "estimate",
        )
    )
