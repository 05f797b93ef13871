"""Tests for reports, using small inputs and hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from monthloom.operators.calendar import DaySpan
from monthloom.plans.demand.labels import thresholds
from monthloom.plans.incidents import queries as incident_queries
from monthloom.plans.incidents import reports as incident_reports
from monthloom.plans.incidents import star, subtypes
from monthloom.plans.incidents.cleaning import counts_from_totals
from monthloom.plans.trips import queries as trip_queries
from monthloom.plans.trips import reports as trip_reports
from monthloom.session import create_literal_df
from tests.builders import FEB, JAN, MAR, trip
from tests.support import assert_rows, collect_tuples

APR = date(2025, 4, 1)


def test_route_matrix_computes_median_share_and_rank(spark, make_inputs):
    rows = [(2, 10, 5), (2, 11, 6), (2, 14, None), (2, 90, 1), (1, 3, 2)]
    schema = "dropoff_location_id long, trip_duration_minutes int, total_amount int"
    trips_df = create_literal_df(spark, rows, schema).selectExpr(
        "1L AS pickup_location_id", "*"
    )
    assert_rows(
        trip_reports.route_matrix(trips_df, make_inputs()["taxi_zones"]),
        [
            (1, 2, "Old Town", "Big AIRPORT", 4, 12, 12.5, 0.8, 1),
            (1, 1, "Old Town", "Old Town", 1, 2, 3.0, 0.2, 2),
        ],
    )


def test_payment_share_change_requires_consecutive_months(spark, make_inputs):
    rows = [
        (JAN, 1, 10, 2),
        (JAN, 1, 30, 4),
        (JAN, 1, 0, 9),
        (JAN, 0, 8, None),
        (FEB, 1, 5, 0),
    ]
    schema = "source_period date, payment_type_id long, fare_amount int, tip_amount int"
    trips_df = create_literal_df(spark, [*rows, (APR, 1, 4, 1)], schema)
    assert_rows(
        trip_reports.payment_mix(trips_df, make_inputs()["trip_codes"]),
        [
            (JAN, 1, "Payment 1", True, 3, 0.75, None, 0.15),
            (JAN, 0, "Payment 0", False, 1, 0.25, None, None),
            (FEB, 1, "Payment 1", True, 1, 1.0, 0.25, 0.0),
            (APR, 1, "Payment 1", True, 1, 1.0, None, 0.25),
        ],
    )


def test_each_reversal_cancels_one_equal_charge(spark, make_inputs):
    inputs = make_inputs(
        trips_raw=[trip(total_amount=t) for t in (12.0, -12.0, -12.0, -5.0, 7.0)]
    )
    result_df = trip_queries.trips_reversal_matching(spark, inputs.folder)
    assert_rows(
        result_df.select(result_df.columns[5:]), [(12, 2, 1, 1, 1), (5, 1, 0, 0, 1)]
    )


def test_counts_trips_by_pickup_time_and_logs_trips_outside_calendar(spark, caplog):
    pickups = [
        datetime(2025, 1, 1, 8),
        datetime(2025, 1, 2, 23, 50),
        datetime(2025, 1, 9, 8),
    ]
    rows = [(pickup, pickup + timedelta(minutes=20)) for pickup in pickups]
    schema = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    trips_df = create_literal_df(spark, rows, schema)
    daily_df = trip_reports.trips_by_day(
        trips_df, DaySpan(date(2024, 12, 31), date(2025, 1, 2))
    )
    assert_rows(
        daily_df.select("date_key", "n_trips"),
        [(20241231, 0), (20250101, 1), (20250102, 1)],
    )
    assert "2 valid trips start or end outside" in caplog.text
    hourly_df = trip_reports.trips_by_hour(trips_df).select("hour_key", "n_trips")
    assert dict(collect_tuples(hourly_df)) == dict.fromkeys(range(24), 0) | {
        8: 2,
        23: 1,
    }


def test_holiday_effect_uses_only_months_with_reliable_coverage(spark):
    holiday = (date(2025, 1, 8), "Feria")
    flags = [(JAN, False), (FEB, True)]
    holidays_df = create_literal_df(
        spark, [holiday], "fecha date, nombre_feriado string"
    )
    coverage_df = create_literal_df(
        spark, flags, "source_period date, cobertura_sospechosa boolean"
    )
    rows = [
        ("a", date(2025, 1, 6 + n), count)
        for n, count in enumerate([1, 4, 8, 0, 3, 5, 7])
    ]
    schema = "canton_codigo string, fecha date, n_emergencias long"
    volumes_df = create_literal_df(
        spark, [*rows, ("a", FEB, 99), ("a", MAR, 99)], schema
    )
    date_dim_df = star.dim_fecha(holidays_df, coverage_df)
    assert_rows(
        incident_reports.holiday_effect(volumes_df, date_dim_df, coverage_df),
        [
            ("a", "ordinary", 2, 4, 2.0, 1.0),
            ("a", "eve", 1, 4, 4.0, 2.0),
            ("a", "holiday", 1, 8, 8.0, 4.0),
            ("a", "day_after", 1, 0, 0.0, 0.0),
            ("a", "weekend", 2, 12, 6.0, 3.0),
        ],
    )


def test_province_rates_use_total_canton_population_for_same_year(spark):
    schema = "source_period date, provincia_codigo string, servicio_id long, n_emergencias long"
    totals_df = create_literal_df(
        spark, [(JAN, "01", 1, 2), (date(2031, 1, 1), "01", 1, 5)], schema
    )
    schema = "provincia_codigo string, provincia_nombre string, poblacion_2025 long"
    cantons_df = create_literal_df(
        spark, [("01", "SIERRA", n) for n in (1000, 2000, None)], schema
    )
    assert_rows(
        incident_reports.province_service_rates(
            counts_from_totals(totals_df), cantons_df
        ),
        [
            (JAN, "01", 1, "SIERRA", 2, 3000, 66.667),
            (date(2031, 1, 1), "01", 1, "SIERRA", 5, None, None),
        ],
    )


def test_drift_counts_new_dropped_and_reappearing_subtypes(spark):
    rows = [(JAN, "a", 1), (JAN, "b", 1), (FEB, "b", 1), (FEB, "c", 1), (APR, "a", 1)]
    totals_df = create_literal_df(
        spark, rows, "source_period date, subtipo string, n_emergencias long"
    )
    assert_rows(
        subtypes.drift_by_month(counts_from_totals(totals_df)),
        [
            (JAN, 2, 2, 0, None, None),
            (FEB, 2, 1, 2, 1, 1),
            (APR, 1, 0, 1, 1, 2),
        ],
    )


def test_threshold_is_interpolated_from_training_data_only(spark):
    counts = enumerate([0, 1, 2, 12, 99])
    mondays = [
        ("a", date(2025, 6, 9) + timedelta(weeks=week), count) for week, count in counts
    ]
    panel_df = create_literal_df(
        spark, mondays, "canton_codigo string, fecha date, n_emergencias long"
    )
    assert_rows(thresholds(panel_df), [("a", 1, 4, Decimal("9.0"))])


def test_validation_history_ranks_runs_newest_first(spark, make_inputs):
    old_ts = datetime(2025, 1, 1, tzinfo=UTC)
    new_ts = old_ts + timedelta(microseconds=1)
    log_rows = [
        ("b", 1, 1, True, old_ts),
        ("z", 1, 1, True, new_ts),
        ("a", 2, 3, False, new_ts),
    ]
    inputs = make_inputs(panel_validation_log=[*log_rows, log_rows[0]])
    assert collect_tuples(
        incident_queries.panel_validation_history(spark, inputs.folder)
    ) == [
        (new_ts, 1, "a", 2, 3, False, True),
        (new_ts, 1, "z", 1, 1, True, True),
        (old_ts, 2, "b", 1, 1, True, False),
        (old_ts, 2, "b", 1, 1, True, False),
    ]


def test_service_dimension_preserves_original_spelling(spark, make_inputs):
    services = [(1, " Vías ", "VIAS", "vias"), (2, "Vías", "VIAS", "vias")]
    inputs = make_inputs(incident_services=services)
    result_df = incident_queries.dim_servicio(spark, inputs.folder)
    assert_rows(result_df, [(1, " Vías ", "vias"), (2, "Vías", "vias")])
