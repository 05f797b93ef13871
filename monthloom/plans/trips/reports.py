"""Reports on valid trips. ``trips`` is the silver table, the fact table or ``valid_trips``.

Trips are aggregated before any dimension is joined, so high-volume zones are reduced by
map-side partial aggregation and do not skew joins or windows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthloom.functions.dates import iso_weekday
from monthloom.functions.numbers import safe_divide, sum_or_zero
from monthloom.operators.calendar import DaySpan
from monthloom.operators.panel import TimeFeatureSpec, densify, with_time_features
from monthloom.plans.trips import star
from monthloom.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

_TOTAL_TYPE = "decimal(20,2)"


def revenue_by_borough_month(
    trips: DataFrame, codes: DataFrame, zones: DataFrame
) -> DataFrame:
    """Aggregate monthly trips, passengers, miles and revenue by pickup borough and vendor."""
    fee_columns = (
        "congestion_surcharge_amount",
        "airport_fee_amount",
        "cbd_congestion_fee_amount",
    )
    measures = {
        "miles": "trip_distance_miles",
        "fare_amount": "fare_amount",
        "tip_amount": "tip_amount",
        "fees_amount": " + ".join(f"coalesce({fee}, 0.00)" for fee in fee_columns),
        "total_amount": "total_amount",
    }
    by_zone = trips.groupBy("source_period", _pickup_zone(), "vendor_id").agg(
        F.expr("count(*) AS n_trips"),
        F.expr("sum(passenger_count) AS passengers"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()),
    )
    return (
        by_zone.join(star.dim_location(zones), "location_id", "left")
        .fillna({"borough": star.UNKNOWN_LABEL})
        .join(star.dim_vendor(codes), "vendor_id", "left")
        .groupBy("source_period", "borough", "vendor_id", "vendor_name")
        .agg(
            F.expr("sum(n_trips) AS n_trips"),
            sum_or_zero("passengers").alias("passengers"),
            *(sum_or_zero(name).cast(_TOTAL_TYPE).alias(name) for name in measures),
        )
    )


def demand_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean duration and overall speed for each of the week's 168 hours."""
    moving_filter = (
        "FILTER (WHERE trip_distance_miles > 0 AND trip_duration_minutes > 0)"
    )
    hourly_stats = trips.groupBy(
        iso_weekday("pickup_datetime").alias("day_of_week"),
        F.expr("hour(pickup_datetime) AS hour_key"),
    ).agg(
        F.expr("count(*) AS n_trips"),
        safe_divide("sum(trip_duration_minutes)", "count(*)").alias("mean_minutes"),
        safe_divide(
            f"60 * sum(trip_distance_miles) {moving_filter}",
            f"sum(trip_duration_minutes) {moving_filter}",
        ).alias("miles_per_hour"),
    )
    week_grid = star.dim_time(trips.sparkSession).selectExpr(
        "explode(sequence(1, 7)) AS day_of_week", "hour_key", "day_part", "is_rush_hour"
    )
    return week_grid.join(hourly_stats, ["day_of_week", "hour_key"], "left").fillna(
        {"n_trips": 0}
    )


def route_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, revenue, exact median duration and rank for each route.

    The median is computed from a histogram of durations whose size is bounded by the duration
    limit, so a route with a billion trips needs no more memory than one with a million.
    """
    route_keys = ["pickup_location_id", "dropoff_location_id"]
    histogram = trips.groupBy(*route_keys, "trip_duration_minutes").agg(
        F.expr("count(*) AS n_trips"), F.expr("sum(total_amount) AS total_amount")
    )
    median_expr = "percentile(double(trip_duration_minutes), 0.5, n_trips)"
    routes = histogram.groupBy(*route_keys).agg(
        F.expr("sum(n_trips) AS n_trips"),
        sum_or_zero("total_amount").cast(_TOTAL_TYPE).alias("total_amount"),
        F.expr(f"round({median_expr}, 3) AS median_minutes"),
    )
    zone_names = star.dim_location(zones).select("location_id", "zone_name")
    origin_partition = "PARTITION BY pickup_location_id"
    rank_order = "ORDER BY n_trips DESC, dropoff_location_id"
    return (
        routes.join(
            zone_names.toDF("pickup_location_id", "pickup_zone"),
            "pickup_location_id",
            "left",
        )
        .join(
            zone_names.toDF("dropoff_location_id", "dropoff_zone"),
            "dropoff_location_id",
            "left",
        )
        .selectExpr(
            *route_keys,
            "pickup_zone",
            "dropoff_zone",
            "n_trips",
            "total_amount",
            "median_minutes",
            f"n_trips / sum(n_trips) OVER ({origin_partition}) AS origin_share",
            f"row_number() OVER ({origin_partition} {rank_order}) AS origin_rank",
        )
    )


def trips_by_day(trips: DataFrame, date_range: DaySpan = star.CALENDAR) -> DataFrame:
    """Join daily pickup counts to the date dimension, warning of trips outside ``date_range``."""
    in_range = date_range.covers("date(pickup_datetime)") & date_range.covers(
        "date(dropoff_datetime)"
    )
    daily_counts = checkpoint(
        trips.groupBy(F.expr("date(pickup_datetime) AS full_date")).agg(
            F.expr("count(*) AS n_trips"), F.count_if(~in_range).alias("outside")
        )
    )
    if n_out_of_range := daily_counts.agg(F.sum("outside")).first()[0]:
        logger.warning(
            "%d valid trips start or end outside the calendar %s",
            n_out_of_range,
            date_range,
        )
    dates = star.dim_date(trips.sparkSession, date_range)
    return (
        dates.join(daily_counts, "full_date", "left")
        .select(*dates.columns, "n_trips")
        .fillna(0)
    )


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Join hourly pickup counts to the time dimension."""
    by_hour = trips.groupBy(F.expr("hour(pickup_datetime) AS hour_key"))
    hourly_counts = by_hour.agg(F.expr("count(*) AS n_trips"))
    return (
        star.dim_time(trips.sparkSession)
        .join(hourly_counts, "hour_key", "left")
        .fillna(0)
    )


def is_airport_trip(zones: DataFrame) -> Column:
    """Return a predicate for trips to or from an airport, as counted by ``airport_traffic``."""
    airport_ids = (
        star.dim_location(zones).filter("is_airport").agg(F.collect_set("location_id"))
    )
    return F.arrays_overlap(
        F.array("pickup_location_id", "dropoff_location_id"), airport_ids.scalar()
    )


def airport_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly trips to and from each airport; airport-to-airport trips count for both."""
    unpivot_expr = """
        stack(2, 'from_airport', pickup_location_id, 'to_airport', dropoff_location_id)
        AS (direction, location_id)"""
    traffic = (
        trips.selectExpr("*", unpivot_expr)
        .groupBy("source_period", "location_id", "direction")
        .agg(
            F.expr("count(*) AS n_trips"),
            F.expr(
                f"count_if(rate_code_id IN {star.AIRPORT_RATE_CODES}) AS airport_rate_trips"
            ),
            sum_or_zero("airport_fee_amount").alias("airport_fee_amount"),
            sum_or_zero("total_amount").alias("total_amount"),
        )
    )
    airports = star.dim_location(zones).filter("is_airport")
    return traffic.join(airports, "location_id").select(
        *traffic.columns[:3], "zone_name", *traffic.columns[3:]
    )


def payment_mix(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute monthly trip share, its month-over-month change and tip rate by payment type."""
    tip_filter = "FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL)"
    monthly_stats = trips.groupBy("source_period", "payment_type_id").agg(
        F.expr("count(*) AS n_trips"),
        safe_divide(
            f"sum(tip_amount) {tip_filter}", f"sum(fare_amount) {tip_filter}"
        ).alias("tip_rate"),
    )
    shares = monthly_stats.selectExpr(
        "*", "n_trips / sum(n_trips) OVER (PARTITION BY source_period) AS trip_share"
    )
    payment_names = star.dim_payment_type(codes).select(
        "payment_type_id", "payment_type_name"
    )
    window = "OVER (PARTITION BY payment_type_id ORDER BY source_period)"
    has_previous_month = f"lag(source_period) {window} = add_months(source_period, -1)"
    return shares.join(payment_names, "payment_type_id", "left").selectExpr(
        "source_period",
        "payment_type_id",
        "payment_type_name",
        f"payment_type_id IN {star.PAID_PAYMENT_TYPES} AS is_paid_trip",
        "n_trips",
        "trip_share",
        f"IF({has_previous_month}, trip_share - lag(trip_share) {window}, NULL) AS share_change",
        "tip_rate",
    )


def approx_travel_times(trips: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate p50 and p90 trip minutes by zone and hour, with ``1 / accuracy`` rank error."""
    quantiles = f"percentile_approx(double(trip_duration_minutes), array(0.5D, 0.9D), {accuracy})"
    return (
        trips.groupBy(
            "pickup_location_id", F.expr("hour(pickup_datetime) AS pickup_hour_key")
        )
        .agg(F.expr("count(*) AS n_trips"), F.expr(f"{quantiles} AS minutes"))
        .selectExpr(
            "pickup_location_id",
            "pickup_hour_key",
            "n_trips",
            "CAST(minutes[0] AS decimal(10,2)) AS p50_minutes",
            "CAST(minutes[1] AS decimal(10,2)) AS p90_minutes",
        )
    )


def zone_day_panel(
    trips: DataFrame,
    zones: DataFrame,
    feature_spec: TimeFeatureSpec = TimeFeatureSpec(),
) -> DataFrame:
    """Build a dense zone-day panel of pickups and revenue, with lags, rolling means and leads."""
    daily_totals = checkpoint(
        trips.groupBy(
            _pickup_zone(), F.expr("date(pickup_datetime) AS pickup_date")
        ).agg(
            F.expr("count(*) AS n_trips"), F.expr("sum(total_amount) AS total_amount")
        )
    )
    all_zones = zones.selectExpr("locationid AS location_id")
    panel = densify(
        daily_totals,
        all_zones,
        "location_id",
        "pickup_date",
        DaySpan.of(daily_totals, "pickup_date"),
    )
    return with_time_features(
        panel, "location_id", "pickup_date", "n_trips", feature_spec
    )


def _pickup_zone() -> Column:
    return F.expr("pickup_location_id AS location_id")
