"""Data quality checks for the trip layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.functions.text import file_name
from monthloom.operators.checks import (
    Check,
    QueryCheck,
    RowCheck,
    Tables,
    accepted_range,
    accepted_values,
    foreign_key,
    not_null,
    primary_key,
    same_row_count,
)
from monthloom.plans.gates import LAYER_RECONCILIATION_CHECK
from monthloom.plans.trips.cleaning import DUPLICATE, TripLimits

# Codes documented by the publisher, hardcoded so the checks can detect drift in the lookup table.
DOCUMENTED_RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
DOCUMENTED_PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)

FOREIGN_KEYS = [
    foreign_key("fact", "pickup_date_key", "dim_date", "date_key"),
    foreign_key("fact", "dropoff_date_key", "dim_date", "date_key"),
    foreign_key("fact", "pickup_hour_key", "dim_time", "hour_key"),
    foreign_key("fact", "pickup_location_id", "dim_location", "location_id"),
    foreign_key("fact", "dropoff_location_id", "dim_location", "location_id"),
    foreign_key("fact", "vendor_id", "dim_vendor", "vendor_id"),
    foreign_key("fact", "payment_type_id", "dim_payment_type", "payment_type_id"),
    foreign_key("fact", "rate_code_id", "dim_rate_code", "rate_code_id"),
]

STAR_CHECKS = [
    *primary_key("fact", "trip_key"),
    *primary_key("dim_date", "date_key"),
    *primary_key("dim_time", "hour_key"),
    *primary_key("dim_location", "location_id"),
    *primary_key("dim_vendor", "vendor_id"),
    *primary_key("dim_payment_type", "payment_type_id"),
    *primary_key("dim_rate_code", "rate_code_id"),
    *FOREIGN_KEYS,
    same_row_count("fact", "silver", "fact_matches_silver"),
]


def content_checks(limits: TripLimits = TripLimits()) -> list[Check]:
    """Return the checks for silver values, fact table integrity and duplicate raw loads."""
    return [
        *primary_key("silver", "trip_key"),
        *not_null("silver", "pickup_datetime", "dropoff_datetime"),
        *not_null("silver", "trip_distance_miles", "fare_amount", "total_amount"),
        accepted_values(
            "silver", "passenger_count", range(1, limits.max_passengers + 1)
        ),
        accepted_values("silver", "rate_code_id", DOCUMENTED_RATE_CODES),
        accepted_values("silver", "payment_type_id", DOCUMENTED_PAYMENT_TYPES),
        accepted_range("silver", "trip_duration_minutes", 0, limits.max_hours * 60),
        accepted_range("silver", "trip_distance_miles", 0, limits.max_distance_miles),
        accepted_range("silver", "fare_amount", 0),
        accepted_range("silver", "total_amount", 0, limits.max_total_amount),
        *FOREIGN_KEYS,
        RowCheck(
            "fact",
            "not_before_pickup",
            "dropoff_datetime",
            "dropoff_datetime < pickup_datetime",
        ),
        QueryCheck("raw", "loaded_once", "_source_file", _files_loaded_repeatedly),
    ]


def all_checks(limits: TripLimits = TripLimits()) -> list[Check]:
    """Return all checks: content, star schema keys, lineage, quarantine and reconciliation."""
    rejection_reasons = [*(rule.name for rule in limits.rules()), DUPLICATE]
    checks = [
        *content_checks(limits),
        *STAR_CHECKS,
        *not_null("raw", "_source_file", "_source_period", "_loaded_at"),
        LAYER_RECONCILIATION_CHECK,
        *not_null(
            "silver", "vendor_id", "rate_code_id", "payment_type_id", "source_period"
        ),
        *not_null(
            "silver",
            "pickup_location_id",
            "dropoff_location_id",
            "trip_duration_minutes",
        ),
        foreign_key("silver", "vendor_id", "dim_vendor", "vendor_id"),
        foreign_key("silver", "pickup_location_id", "dim_location", "location_id"),
        foreign_key("silver", "dropoff_location_id", "dim_location", "location_id"),
        *not_null("quarantine", "rejection_reason"),
        accepted_values("quarantine", "rejection_reason", rejection_reasons),
        *not_null("fact", *(key.column for key in FOREIGN_KEYS)),
        *not_null(
            "fact", "trip_distance_miles", "trip_duration_minutes", "total_amount"
        ),
        *primary_key("dim_date", "full_date"),
        *not_null("dim_location", "borough", "zone_name"),
        *not_null("dim_vendor", "vendor_name"),
        *not_null("dim_payment_type", "payment_type_name"),
        *not_null("dim_rate_code", "rate_code_name"),
    ]
    return list(dict.fromkeys(checks))


def _files_loaded_repeatedly(tables: Tables) -> DataFrame:
    by_file = tables["raw"].groupBy(file_name("_source_file").alias("source_file"))
    return by_file.agg(F.expr("count(DISTINCT _ingestion_id) AS ingestions")).filter(
        "ingestions > 1"
    )
