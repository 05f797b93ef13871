"""Standardize, validate and deduplicate raw trips, recording a reason for each rejected row."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthloom.functions.dates import seconds_between
from monthloom.functions.keys import content_hash_key
from monthloom.functions.numbers import round_to_two_decimals
from monthloom.functions.text import file_name, upper_or_null, parse_yes_no_flag
from monthloom.operators.copies import (
    collapse_hot_duplicates,
    mark_first_occurrences,
    repeat_rows,
)
from monthloom.operators.counts import sum_by_keys
from monthloom.operators.incremental import compute_settings_digest
from monthloom.operators.lookup import CodeList, replace_unknown_codes
from monthloom.operators.rules import RejectionRule, classify
from monthloom.sources.inputs import Inputs
from monthloom.sources.table import StagedWrite, Table

# Code lists, each with a fallback value for null and unknown codes.
VENDORS = CodeList("vendor", -1)
RATES = CodeList("rate", 99)
PAYMENTS = CodeList("payment", 5)
ZONES = CodeList("zone", 264)

CODE_COLUMNS = {
    "vendorid": VENDORS,
    "ratecodeid": RATES,
    "payment_type": PAYMENTS,
    "pulocationid": ZONES,
    "dolocationid": ZONES,
}

AMOUNT_COLUMNS = (
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
    "airport_fee_amount",
    "cbd_congestion_fee_amount",
    "total_amount",
)
# The source has no trip id, so these columns together form the deduplication key.
ATTRIBUTE_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "vendor_id",
    "passenger_count",
    "trip_distance_miles",
    "rate_code_id",
    "is_store_and_forward",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    *AMOUNT_COLUMNS,
    "request_source",
)
LINEAGE_COLUMNS = ("source_file", "source_period", "bronze_loaded_at")
SILVER_COLUMNS = (
    "trip_key",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    "passenger_count",
    "trip_distance_miles",
    "rate_code_id",
    "is_store_and_forward",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    *AMOUNT_COLUMNS,
    "request_source",
    *LINEAGE_COLUMNS,
)
QUARANTINE_COLUMNS = (
    "trip_key",
    "rejection_reason",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance_miles",
    "fare_amount",
    "total_amount",
    *LINEAGE_COLUMNS,
)

# Rejection reason for duplicates that pass all row-level rules.
DUPLICATE = "duplicate"


@dataclass(frozen=True)
class TripLimits:
    """Inclusive upper bounds for a plausible trip."""

    max_hours: float = 24
    max_distance_miles: float = 500
    max_total_amount: float = 1000
    max_passengers: int = 6

    def rules(self) -> list[RejectionRule]:
        """Return the row-level rejection rules in evaluation order."""
        return [
            RejectionRule(
                "missing_timestamp",
                "pickup_datetime IS NULL OR dropoff_datetime IS NULL",
            ),
            RejectionRule(
                "pickup_outside_file_period",
                "trunc(pickup_datetime, 'month') != source_period",
            ),
            RejectionRule("negative_duration", "dropoff_datetime < pickup_datetime"),
            RejectionRule(
                "duration_too_long", f"duration_seconds > {self.max_hours * 3600}"
            ),
            RejectionRule(
                "invalid_distance",
                f"trip_distance_miles NOT BETWEEN 0 AND {self.max_distance_miles}",
            ),
            RejectionRule("negative_amount", "least(fare_amount, total_amount) < 0"),
            RejectionRule("amount_outlier", f"total_amount > {self.max_total_amount}"),
        ]


@dataclass(frozen=True)
class TripCleaner:
    """Cleans raw trips using lookup tables and validation limits."""

    codes: DataFrame
    zones: DataFrame
    limits: TripLimits = TripLimits()

    @classmethod
    def from_inputs(
        cls, inputs: Inputs, limits: TripLimits = TripLimits()
    ) -> TripCleaner:
        """Create a cleaner from the lookup tables in ``inputs``."""
        return cls(inputs["trip_codes"], inputs["taxi_zones"], limits)

    def catalogue(self) -> DataFrame:
        """Return all known codes, including zones, as ``code_type`` and ``code_id``."""
        zone_codes = self.zones.selectExpr(f"'{ZONES.code_type}'", "locationid")
        non_zone_codes = self.codes.filter(f"code_type != '{ZONES.code_type}'")
        return non_zone_codes.select("code_type", "code_id").union(zone_codes)

    def digest(self) -> str:
        """Return a fingerprint of the limits and known codes."""
        return compute_settings_digest(self.catalogue(), *astuple(self.limits))

    def typed(self, raw: DataFrame, *extra_columns: str) -> DataFrame:
        """Return cleaned attribute and lineage columns, plus ``extra_columns``, for all rows."""
        with_codes = replace_unknown_codes(raw, self.catalogue(), CODE_COLUMNS)
        passengers_in_range = (
            f"passenger_count BETWEEN 1 AND {self.limits.max_passengers}"
        )
        cleaned = with_codes.withColumns(
            {
                "passenger_count": F.expr(
                    f"int(IF({passengers_in_range}, passenger_count, NULL))"
                ),
                "trip_distance_miles": round_to_two_decimals("trip_distance"),
                "is_store_and_forward": parse_yes_no_flag("store_and_fwd_flag"),
                "fare_amount": round_to_two_decimals("fare_amount"),
                "extra_amount": round_to_two_decimals("extra"),
                "mta_tax_amount": round_to_two_decimals("mta_tax"),
                "tip_amount": round_to_two_decimals("tip_amount"),
                "tolls_amount": round_to_two_decimals("tolls_amount"),
                "improvement_surcharge_amount": round_to_two_decimals(
                    "improvement_surcharge"
                ),
                # A null fee means it was not charged, whereas any other null amount is unknown.
                "congestion_surcharge_amount": round_to_two_decimals(
                    "coalesce(congestion_surcharge, 0)"
                ),
                "airport_fee_amount": round_to_two_decimals("coalesce(airport_fee, 0)"),
                "cbd_congestion_fee_amount": round_to_two_decimals(
                    "coalesce(cbd_congestion_fee, 0)"
                ),
                "total_amount": round_to_two_decimals("total_amount"),
                "request_source": F.coalesce(
                    upper_or_null("request_source"), F.lit("NOT_REPORTED")
                ),
                "source_file": file_name("_source_file"),
            }
        )
        renamed = cleaned.withColumnsRenamed(
            {
                "tpep_pickup_datetime": "pickup_datetime",
                "tpep_dropoff_datetime": "dropoff_datetime",
                "vendorid": "vendor_id",
                "ratecodeid": "rate_code_id",
                "payment_type": "payment_type_id",
                "pulocationid": "pickup_location_id",
                "dolocationid": "dropoff_location_id",
                "_source_period": "source_period",
                "_loaded_at": "bronze_loaded_at",
            }
        )
        return renamed.selectExpr(*ATTRIBUTE_COLUMNS, *LINEAGE_COLUMNS, *extra_columns)

    def standardize(self, raw: DataFrame) -> DataFrame:
        """Convert all raw rows, valid or not, to the silver schema."""
        return with_trip_key(_with_duration(self.typed(raw))).selectExpr(
            *SILVER_COLUMNS
        )

    def classify(
        self, raw: DataFrame, among: Column | None = None, clustered: bool = False
    ) -> DataFrame:
        """Return standardized rows with a ``rejection_reason``, which is null for valid rows.

        Deduplication keeps the most recently loaded trip, breaking ties by ascending file name.
        A rejected row represents ``copies`` identical raw rows; a valid row represents exactly one.

        Uses a single shuffle, limited to the columns used downstream and the trips that match the
        ``among`` predicate. If ``clustered`` is set, that shuffle range-partitions the raw rows by
        pickup time, so writing them needs no further shuffle.
        """
        rows = collapse_hot_duplicates(raw, "tpep_pickup_datetime")
        partition_columns = []
        if clustered:
            # A deterministic salt splits skewed pickup times while keeping duplicates together.
            salt = F.xxhash64(
                "tpep_dropoff_datetime", round_to_two_decimals("total_amount")
            )
            rows = rows.withColumn("likeness", salt)
            rows = rows.repartitionByRange("tpep_pickup_datetime", "likeness")
            partition_columns = ["pickup_datetime", "likeness"]
        typed = self.typed(rows, "copies", *partition_columns[1:])
        trips = with_trip_key(
            _with_duration(typed if among is None else typed.filter(among))
        )
        flagged = mark_first_occurrences(
            classify(trips, self.limits.rules()),
            identity=[*partition_columns, "trip_key", "rejection_reason"],
            preference=[F.desc("bronze_loaded_at"), F.asc("source_file")],
        )
        reason = f"coalesce(rejection_reason, IF(is_first_copy, NULL, '{DUPLICATE}'))"
        return flagged.selectExpr(
            *SILVER_COLUMNS,
            f"{reason} AS rejection_reason",
            "copies",
            "rejection_reason IS NULL AND is_first_copy AS is_valid",
        )

    def outcomes(self, raw: DataFrame) -> DataFrame:
        """Count raw rows as ``n_rows`` by ``rejection_reason``, which is null for valid rows."""
        row_counts = self.classify(raw).selectExpr(
            "rejection_reason", "copies AS n_rows"
        )
        return sum_by_keys(["rejection_reason"], row_counts)

    def valid_trips(self, raw: DataFrame, among: Column | None = None) -> DataFrame:
        """Compute silver rows directly from raw trips. Rows that fail a rule are not shuffled."""
        return self.classify(raw, among).filter("is_valid").selectExpr(*SILVER_COLUMNS)

    def split(
        self, raw: DataFrame, silver: Table, existing_trips: DataFrame | None = None
    ) -> tuple[StagedWrite, DataFrame]:
        """Classify raw rows once; return the staged silver rows and the quarantine rows.

        Trips are also deduplicated against the silver rows in ``existing_trips``.
        """
        trips = self.classify(raw, clustered=True)
        if existing_trips is not None:
            trips = trips.join(
                existing_trips.selectExpr("trip_key", "true AS seen"),
                "trip_key",
                "left",
            )
            trips = trips.withColumn("is_valid", F.expr("is_valid AND seen IS NULL"))
        timestamp_column = "silver_processed_at"
        rows = trips.selectExpr(
            *SILVER_COLUMNS,
            f"current_timestamp() AS {timestamp_column}",
            "IF(is_valid, 0, copies) AS copies",
        )
        staged_silver, rejected_rows = silver.stage_accepted(rows, "copies")
        # Only silver columns are staged, so recompute the reason for the few rejected rows.
        rules = [*self.limits.rules(), RejectionRule(DUPLICATE, "true")]
        reclassified = classify(_with_duration(rejected_rows), rules)
        return staged_silver, repeat_rows(
            reclassified.selectExpr(*QUARANTINE_COLUMNS, timestamp_column, "copies")
        )


def with_trip_key(trips: DataFrame) -> DataFrame:
    """Add ``trip_key``, a hash of the attribute columns that uniquely identifies a trip."""
    return trips.withColumn("trip_key", content_hash_key(ATTRIBUTE_COLUMNS))


def _with_duration(trips: DataFrame) -> DataFrame:
    with_seconds = trips.withColumn(
        "duration_seconds", seconds_between("pickup_datetime", "dropoff_datetime")
    )
    return with_seconds.withColumn(
        "trip_duration_minutes", round_to_two_decimals("duration_seconds / 60")
    )
