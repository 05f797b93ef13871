"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from monthloom.errors import JobError
from monthloom.plans.demand import cycle, models
from monthloom.plans.demand import queries as demand_queries
from monthloom.plans.demand.models import DemandWarehouse
from monthloom.plans.incidents import ingest as incident_ingest
from monthloom.plans.incidents import job as incident_job
from monthloom.plans.incidents import queries as incident_queries
from monthloom.plans.incidents.panel import build_panel, publish, get_validation_history
from monthloom.plans.incidents.quality import ALL_CHECKS
from monthloom.plans.incidents.star import StarSettings
from monthloom.plans.incidents.warehouse import IncidentWarehouse
from monthloom.plans.population import queries as population_queries
from monthloom.plans.population import sheets
from monthloom.plans.population.sheets import PopulationWarehouse
from monthloom.plans.trips import ingest as trip_ingest
from monthloom.plans.trips import job as trip_job
from monthloom.plans.trips import queries as trip_queries
from monthloom.plans.trips.cleaning import TripCleaner
from monthloom.plans.trips.quality import all_checks
from monthloom.plans.trips.warehouse import TripWarehouse
from monthloom.sources.inputs import Inputs
from monthloom.streaming import incidents as incident_streams
from monthloom.streaming import queries as stream_queries
from monthloom.streaming import trips as trip_streams
from monthloom.streaming.sinks import run_available_now
from monthloom.streaming.sources import read_file_stream
from monthloom.streaming.warehouse import StreamWarehouse

WAREHOUSES = (
    TripWarehouse,
    IncidentWarehouse,
    PopulationWarehouse,
    DemandWarehouse,
    StreamWarehouse,
)
QUERY_MODULES = (
    trip_queries,
    incident_queries,
    population_queries,
    demand_queries,
    stream_queries,
)
QUERIES = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job to the input table it consumes.
STREAM_INPUTS = {
    "trips-silver": "trips_raw",
    "zone-windows": "trips_raw",
    "incident-files": "incident_files",
    "daily-counts": "incidents_raw",
    "spike-alerts": "incidents_raw",
}


def trips_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load trip files, then build silver and the star, testing each layer before the next."""
    return trip_job.run(
        Inputs(spark, args.inputs),
        TripWarehouse(spark, args.warehouse),
        args.months,
        force=args.force,
        batches=args.batches,
        full_refresh=args.full_refresh,
        stop_on_failure=args.stop_on_failure,
        warn_only=args.warn_only,
        limits=args.limits,
        calendar=args.calendar,
    ).orderBy("source_period")


def trips_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Only load new and republished trip files."""
    inputs = Inputs(spark, args.inputs)
    warehouse = TripWarehouse(spark, args.warehouse)
    warehouse.start_from(inputs)
    listing = inputs["trip_files"]
    report = trip_ingest.ingest(
        listing, warehouse, args.months, args.force, args.batches
    )
    trip_ingest.raise_on_server_errors(report)
    return report


def incidents_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load incident files, refresh the layers and the star, check them and publish the panel."""
    return incident_job.run(
        Inputs(spark, args.inputs),
        IncidentWarehouse(spark, args.warehouse),
        args.months,
        transform_only=args.transform_only,
        force=args.force,
        full_refresh=args.full_refresh,
        stop_on_failure=args.stop_on_failure,
        warn_only=args.warn_only,
        settings=_build_star_settings(args),
    ).orderBy("source_period")


def _build_star_settings(args: Namespace) -> StarSettings:
    return StarSettings(args.calendar, args.years, args.limits, args.max_services)


def incidents_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Only load the published incident files of a range of months."""
    inputs = Inputs(spark, args.inputs)
    warehouse = IncidentWarehouse(spark, args.warehouse)
    warehouse.start_from(inputs)
    return incident_ingest.backfill(inputs["incident_files"], warehouse, args.months)


def incidents_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one month of incidents, by default the last; fail unless every dataset has it."""
    inputs = Inputs(spark, args.inputs)
    warehouse = IncidentWarehouse(spark, args.warehouse)
    warehouse.start_from(inputs)
    period = f"{args.period:%Y-%m}" if args.period else None
    return incident_ingest.ingest_month(inputs["incident_files"], warehouse, period)


def incidents_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the panel from the stored star and publish it if all checks pass."""
    warehouse = IncidentWarehouse(spark, args.warehouse)
    if args.build_checks:
        return incident_job.validate_and_publish(warehouse.layers(), warehouse)
    publication = publish(build_panel(warehouse.layers()), warehouse)
    publication.require_published()
    return publication.checks


def panel_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored validations of the panel, newest first."""
    return get_validation_history(
        IncidentWarehouse(spark, args.warehouse).panel_log.read()
    )


def population_build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the canton population table if its sheets are sound."""
    warehouse = PopulationWarehouse(spark, args.warehouse)
    population_sheets = Inputs(spark, args.inputs)["population_sheets"]
    return sheets.build(population_sheets, warehouse, years=args.years)


def demand_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the high-demand models on the published panel."""
    return models.train_classifier(*_load_demand_inputs(spark, args), args.train_end)


def demand_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank cantons by their risk of high demand after the panel's last day."""
    return models.score_latest(*_load_demand_inputs(spark, args)).orderBy(
        "risk_rank", "horizon"
    )


def demand_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the saved models with the baseline rule on the held-out days."""
    return models.build_model_report(*_load_demand_inputs(spark, args)).orderBy(
        "horizon"
    )


def demand_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one month, refresh the panel, grade the earlier scores and score the newest day."""
    return cycle.run_monthly_cycle(
        Inputs(spark, args.inputs),
        IncidentWarehouse(spark, args.warehouse),
        f"{args.period:%Y-%m}" if args.period else None,
        _build_star_settings(args),
        args.stop_on_failure,
        args.warn_only,
    ).orderBy("fecha", "risk_rank", "horizon", ascending=[False, True, True])


def demand_forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit volume forecasts on the published panel and apply them to the held-out days."""
    return models.forecast_volumes(*_load_demand_inputs(spark, args), args.train_end)


def _load_demand_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, DemandWarehouse]:
    panel = IncidentWarehouse(spark, args.warehouse).panel.read()
    holidays = Inputs(spark, args.inputs)["public_holidays"]
    return panel, holidays, DemandWarehouse(spark, args.warehouse)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have arrived since its last run."""
    writer = _build_stream_writer(spark, args)
    if args.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)


def _build_stream_writer(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    inputs = Inputs(spark, args.inputs)
    warehouse = StreamWarehouse(spark, args.warehouse)
    df = read_file_stream(
        spark, STREAM_INPUTS[args.job], args.arrivals, args.files_per_batch
    )
    if args.job == "trips-silver":
        return trip_streams.clean_trips(df, TripCleaner.from_inputs(inputs), warehouse)
    if args.job == "zone-windows":
        return trip_streams.count_zone_windows(df, warehouse)
    if args.job == "incident-files":
        return incident_streams.load_files(df, warehouse, args.months)
    services = inputs["incident_services"]
    if args.job == "daily-counts":
        return incident_streams.count_daily(df, services, warehouse)
    return incident_streams.alert_on_spikes(df, services, warehouse, args.limits)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, profile or trial run by name, straight from the inputs."""
    return QUERIES[args.name](spark, args.inputs)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables."""
    for warehouse_cls in WAREHOUSES:
        warehouse_cls(spark, args.warehouse).register_views()
    return spark.sql(args.statement)


def violations(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored rows that violate one check."""
    warehouse_cls, available_checks = {
        "trips": (TripWarehouse, all_checks(args.limits)),
        "incidents": (IncidentWarehouse, ALL_CHECKS),
    }[args.subject]
    checks = {str(check): check for check in available_checks}
    if args.check not in checks:
        raise JobError(
            f"there is no check {args.check}; choose from {', '.join(checks)}"
        )
    return checks[args.check].violating_rows(
        warehouse_cls(spark, args.warehouse).layers()
    )


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of replaced rows and abandoned drafts, which no table reads."""
    for warehouse_cls in WAREHOUSES:
        for table in warehouse_cls(spark, args.warehouse).tables.values():
            for folder in table.unused_folders():
                print(folder)
