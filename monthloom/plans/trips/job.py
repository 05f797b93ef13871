"""Trip ELT job: ingest files, then build silver and the star schema, validating each layer in turn.

Every step is idempotent and can resume after an interruption, processing only the remaining work.
"""

from __future__ import annotations

import logging
import time
from collections import ChainMap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.functions.text import file_name
from monthloom.months import MonthRange
from monthloom.operators.calendar import DaySpan
from monthloom.operators.counts import sum_by_keys
from monthloom.operators.incremental import RawPeriods, refresh_table
from monthloom.plans.gates import FACT, RAW, SILVER, QualityGate
from monthloom.plans.silver import refresh_cleaned_tables
from monthloom.plans.trips import star
from monthloom.plans.trips.cleaning import TripCleaner, TripLimits
from monthloom.plans.trips.ingest import DEFAULT_MONTHS, ingest, raise_on_server_errors
from monthloom.plans.trips.quality import all_checks, content_checks
from monthloom.plans.trips.warehouse import TripWarehouse
from monthloom.session import create_literal_df, overridden, run_concurrently
from monthloom.sources.inputs import Inputs

logger = logging.getLogger(__name__)

# Silver input that each task sorts when building the fact table: about half a million trips.
FACT_SPLIT_BYTES = 32 * 1024 * 1024

_RUN_FIGURES = """
    files_loaded long, files_unchanged long, files_unpublished long, files_failed long,
    periods_rebuilt long, raw_rows long, silver_rows long, rejected_rows long, fact_rows long,
    total_amount decimal(20,2), failed_tests long"""


def run(
    inputs: Inputs,
    warehouse: TripWarehouse,
    months: MonthRange = DEFAULT_MONTHS,
    *,
    force: bool = False,
    batches: int = 1,
    full_refresh: bool = False,
    stop_on_failure: bool = True,
    warn_only: Sequence[str] = (),
    fail_on_server_error: bool = True,
    limits: TripLimits = TripLimits(),
    calendar: DaySpan = star.CALENDAR,
) -> DataFrame:
    """Run the job end to end and return the per-period layer summary.

    ``force`` reloads unchanged files and ``full_refresh`` rebuilds unchanged periods. With
    ``stop_on_failure``, a failed check that matches no ``warn_only`` pattern raises
    ``QualityError`` and leaves downstream layers unchanged. With ``fail_on_server_error``, a
    server error on any file raises ``LoadError`` after all other work has finished.
    """
    start_time = time.monotonic()
    warehouse.start_from(inputs)
    report = ingest(inputs["trip_files"], warehouse, months, force, batches)
    raw = RawPeriods.stored(warehouse.raw)
    cleaner = TripCleaner.from_inputs(inputs, limits)
    with QualityGate(
        all_checks(limits), warehouse.check_log, stop_on_failure, warn_only
    ) as gate:
        build(raw, cleaner, warehouse, gate, full_refresh, calendar)
    logger.info("the trip job took %.1f seconds", time.monotonic() - start_time)
    if fail_on_server_error:
        raise_on_server_errors(report)
    return layer_summary(warehouse)


def build(
    raw: RawPeriods,
    cleaner: TripCleaner,
    warehouse: TripWarehouse,
    gate: QualityGate,
    full_refresh: bool = False,
    calendar: DaySpan = star.CALENDAR,
) -> None:
    """Validate the raw layer, then refresh and validate silver and the star schema in turn.

    Trips outside ``calendar`` stay in the fact table and are reported by the date key checks.
    """
    dimensions = star.dimensions(cleaner.codes, cleaner.zones, calendar)
    tables = ChainMap({"raw": raw.rows}, warehouse.layers())
    gate.test(RAW, tables)
    refresh_silver(raw, cleaner, warehouse, full_refresh)
    gate.test(SILVER, tables.new_child(dimensions))
    run_concurrently(
        warehouse.spark,
        lambda: refresh_fact(warehouse),
        lambda: warehouse.overwrite_all(dimensions),
    )
    gate.test(FACT, tables)


def refresh(
    raw: RawPeriods,
    cleaner: TripCleaner,
    warehouse: TripWarehouse,
    full_refresh: bool = False,
) -> set[date]:
    """Refresh the silver, quarantine and fact tables from ``raw``; return the rebuilt periods."""
    return refresh_silver(raw, cleaner, warehouse, full_refresh) | refresh_fact(
        warehouse
    )


def refresh_silver(
    raw: RawPeriods,
    cleaner: TripCleaner,
    warehouse: TripWarehouse,
    full_refresh: bool = False,
) -> set[date]:
    """Overwrite stale periods in the silver and quarantine tables, and return those periods.

    A valid trip falls within its source file's month, so its duplicates never span periods and
    each period can be cleaned independently.
    """
    return refresh_cleaned_tables(
        raw, cleaner, warehouse.silver, warehouse.quarantine, full_refresh
    )


def refresh_fact(warehouse: TripWarehouse) -> set[date]:
    """Overwrite fact table periods that are stale relative to silver, and return those periods.

    Silver files already cover disjoint pickup time ranges, so clustering by date needs no shuffle.
    A valid trip's pickup date determines its period, so the date key is the only sort key needed.
    """

    def build_fact(silver: DataFrame) -> DataFrame:
        return (
            star.trip_fact(silver, "silver_processed_at")
            .withColumn("gold_processed_at", F.current_timestamp())
            .sortWithinPartitions("pickup_date_key")
        )

    with overridden(
        warehouse.spark, "spark.sql.files.maxPartitionBytes", FACT_SPLIT_BYTES
    ):
        return refresh_table(warehouse.fact, warehouse.silver, build_fact)


def layer_summary(warehouse: TripWarehouse) -> DataFrame:
    """Return the raw file count, each layer's row count and the total revenue per period."""
    files = (
        warehouse.raw.read()
        .groupBy("_source_period", file_name("_source_file"))
        .count()
    )
    return sum_by_keys(
        ["source_period"],
        files.selectExpr(
            "_source_period AS source_period", "1L AS n_files", "`count` AS raw_rows"
        ),
        warehouse.silver.read().selectExpr("source_period", "1L AS silver_rows"),
        warehouse.quarantine.read().selectExpr("source_period", "1L AS rejected_rows"),
        warehouse.fact.read().selectExpr(
            "source_period", "1L AS fact_rows", "total_amount"
        ),
    )


def run_with_summary(inputs: Inputs, warehouse: TripWarehouse) -> DataFrame:
    """Run the job, tolerating failed checks and server errors, and return one row of metrics."""
    derived_tables = (warehouse.silver, warehouse.quarantine, warehouse.fact)

    def get_revisions() -> set[tuple[str, str]]:
        return {
            revision
            for table in derived_tables
            for revision in table.revisions().items()
        }

    initial_revisions = get_revisions()
    summary = run(
        inputs, warehouse, stop_on_failure=False, fail_on_server_error=False
    ).collect()
    rebuilt_periods = {period for period, _ in get_revisions() - initial_revisions}
    file_counts = (
        warehouse.load_report.read()
        .selectExpr(
            "count_if(outcome = 'loaded')",
            "count_if(outcome = 'skipped_unchanged')",
            "count_if(outcome = 'not_published')",
            "count_if(outcome IN ('error', 'unreadable'))",
        )
        .first()
    )
    log = warehouse.check_log.read()
    failures = log.filter("NOT passed").filter(
        F.col("run_at") == log.agg(F.max("run_at")).scalar()
    )
    check_keys = {(check.table, check.name, check.column) for check in content_checks()}
    sum_cols = ("raw_rows", "silver_rows", "rejected_rows", "fact_rows", "total_amount")
    metrics = [
        *file_counts,
        sum(str(row.source_period) in rebuilt_periods for row in summary),
        *(sum(row[column] for row in summary) for column in sum_cols),
        len(
            check_keys.intersection(
                failures.select("layer", "test_name", "column_name").collect()
            )
        ),
    ]
    return create_literal_df(warehouse.spark, [metrics], _RUN_FIGURES)
