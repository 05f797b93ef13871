"""The taxi star schema: one fact row per valid trip, and six dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthloom.functions.dates import date_key
from monthloom.operators.calendar import DaySpan, calendar
from monthloom.plans.trips.cleaning import AMOUNT_COLUMNS, PAYMENTS, RATES, VENDORS

CALENDAR = DaySpan(date(2024, 12, 1), date(2027, 12, 31))

# Codes used in business rules, and the placeholder label for unknown locations.
PAID_PAYMENT_TYPES = (1, 2)
AIRPORT_RATE_CODES = (2, 3)
UNKNOWN_OR_OUTSIDE_ZONES = (264, 265)
UNKNOWN_LABEL = "Desconocido"

FACT_COLUMNS = (
    "trip_key",
    "pickup_date_key",
    "dropoff_date_key",
    "pickup_hour_key",
    "pickup_location_id",
    "dropoff_location_id",
    "vendor_id",
    "payment_type_id",
    "rate_code_id",
    "pickup_datetime",
    "dropoff_datetime",
    "is_store_and_forward",
    "request_source",
    "source_period",
    "passenger_count",
    "trip_distance_miles",
    "trip_duration_minutes",
    *AMOUNT_COLUMNS,
)


def trip_fact(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the fact table from silver trips, passing through ``extra_columns``.

    Foreign keys are computed rather than looked up, so no dimension can drop or duplicate a trip.
    """
    foreign_keys = {
        "pickup_date_key": date_key("pickup_datetime"),
        "dropoff_date_key": date_key("dropoff_datetime"),
        "pickup_hour_key": F.hour("pickup_datetime"),
    }
    return silver.withColumns(foreign_keys).selectExpr(*FACT_COLUMNS, *extra_columns)


def dim_date(spark: SparkSession, date_range: DaySpan = CALENDAR) -> DataFrame:
    """Build the date dimension: one row per day, used for both pickup and dropoff dates."""
    return calendar(spark, date_range).drop("month_start")


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per hour, with its day part and a rush-hour flag."""
    return spark.range(24, numPartitions=1).selectExpr(
        "int(id) AS hour_key",
        "int(id) AS hour_of_day",
        "format_string('%02d:00', id) AS hour_label",
        "array('Madrugada', 'Mañana', 'Tarde', 'Noche')[int(id DIV 6)] AS day_part",
        "id IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour",
    )


def dim_location(zones: DataFrame) -> DataFrame:
    """Build the zone dimension, normalizing unknown values and adding airport and outside flags."""
    locations = zones.selectExpr(
        "locationid AS location_id",
        "borough",
        "zone_name",
        "service_zone",
        "contains(lower(zone_name), 'airport') AS is_airport",
        f"locationid IN {UNKNOWN_OR_OUTSIDE_ZONES} AS is_unknown_or_outside",
    )
    return (
        locations.replace("Unknown", UNKNOWN_LABEL, "borough")
        .replace("N/A", UNKNOWN_LABEL)
        .fillna(UNKNOWN_LABEL)
    )


def dim_trip_codes(codes: DataFrame) -> DataFrame:
    """Add flags to vendor, rate and payment codes; type-specific flags are null for other types."""
    is_unknown = " OR ".join(
        f"(code_type = '{code_list.code_type}' AND code_id = {code_list.unknown_member})"
        for code_list in (VENDORS, RATES, PAYMENTS)
    )
    return codes.selectExpr(
        "code_type",
        "code_id",
        "code_name",
        f"{is_unknown} AS is_unknown_member",
        f"IF(code_type = 'payment', code_id IN {PAID_PAYMENT_TYPES}, NULL) AS is_paid_trip",
        f"IF(code_type = 'rate', code_id IN {AIRPORT_RATE_CODES}, NULL) AS is_airport_rate",
    )


def dim_vendor(codes: DataFrame) -> DataFrame:
    """Build the vendor dimension: one row per vendor."""
    return _build_code_dimension(codes, VENDORS.code_type, "vendor")


def dim_payment_type(codes: DataFrame) -> DataFrame:
    """Build the payment type dimension: one row per payment type."""
    return _build_code_dimension(
        codes, PAYMENTS.code_type, "payment_type", "is_paid_trip"
    )


def dim_rate_code(codes: DataFrame) -> DataFrame:
    """Build the rate code dimension: one row per rate code."""
    return _build_code_dimension(codes, RATES.code_type, "rate_code", "is_airport_rate")


def _build_code_dimension(
    codes: DataFrame, code_type: str, prefix: str, *flag_columns: str
) -> DataFrame:
    members = dim_trip_codes(codes).filter(f"code_type = '{code_type}'")
    return members.selectExpr(
        f"code_id AS {prefix}_id",
        f"code_name AS {prefix}_name",
        "is_unknown_member",
        *flag_columns,
    )


def dimensions(
    codes: DataFrame, zones: DataFrame, date_range: DaySpan = CALENDAR
) -> dict[str, DataFrame]:
    """Return all six dimensions, keyed by table name."""
    spark = codes.sparkSession
    return {
        "dim_date": dim_date(spark, date_range),
        "dim_time": dim_time(spark),
        "dim_location": dim_location(zones),
        "dim_vendor": dim_vendor(codes),
        "dim_payment_type": dim_payment_type(codes),
        "dim_rate_code": dim_rate_code(codes),
    }
