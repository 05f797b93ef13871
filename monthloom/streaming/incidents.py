"""Streaming jobs for incident files and rows. Each job returns an unstarted stream writer."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthloom.months import ALL_MONTHS, MonthRange
from monthloom.operators.incremental import collect_distinct_periods
from monthloom.plans.incidents import cleaning, ingest
from monthloom.plans.incidents.ingest import DATASET_MONTH_KEYS
from monthloom.sources.csv_files import land_csv
from monthloom.sources.scratch import materialize, temporary_folder
from monthloom.streaming.sinks import (
    append_once,
    create_table_writer,
    upsert_counts_once,
)
from monthloom.streaming.warehouse import StreamWarehouse

BASELINE_DAYS = 28


@dataclass(frozen=True)
class SpikeRule:
    """Spike thresholds: at least ``min_count`` incidents and over ``factor`` times the baseline."""

    min_count: int = 5
    factor: float = 3


def load_files(
    listing_df: DataFrame, warehouse: StreamWarehouse, months: MonthRange = ALL_MONTHS
) -> DataStreamWriter:
    """Load newly listed files, keeping the latest complete version per dataset and month.

    Every candidate is logged as ``loaded``, ``superseded`` (another version takes precedence),
    ``refused`` (incomplete or not fetched) or ``out_of_range`` (outside ``months``). The log is the
    source of truth for loaded versions and is written last, so a micro-batch that is retried after
    a failure makes the same decisions.
    """
    log_table = warehouse.incident_file_log

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(warehouse.spark, "incident-stream") as temp_dir:
            landed = land_csv(
                ingest.get_fetched_csv_files(batch_df), f"{temp_dir}/landed"
            )
            candidates_df = ingest.find_candidate_resources(batch_df, ALL_MONTHS).join(
                landed.files, "resource_id", "left"
            )
            outcomes_df = materialize(
                _with_load_outcome(candidates_df, warehouse, months),
                f"{temp_dir}/decided",
            )
            load = ingest.build_load(landed, outcomes_df.filter("outcome = 'loaded'"))
            load.store(warehouse.incidents_raw)
            append_once(
                log_table,
                outcomes_df.withColumn("logged_at", F.current_timestamp()),
                batch_id,
            )

    return create_table_writer(listing_df, log_table, write_batch)


def _with_load_outcome(
    candidates_df: DataFrame, warehouse: StreamWarehouse, months: MonthRange
) -> DataFrame:
    """Add ``outcome`` by ranking complete candidates against each other and the loaded versions."""
    version_keys = [*DATASET_MONTH_KEYS, "resource_id", "version"]
    versions_df = candidates_df.filter("complete").select(*version_keys)
    if warehouse.incident_file_log.exists():
        loaded_df = held_versions(
            warehouse, collect_distinct_periods(versions_df, "source_period")
        )
        versions_df = versions_df.union(loaded_df.select(*version_keys))
    latest_df = ingest.get_latest_resources(versions_df).withColumn("wins", F.lit(True))
    in_range_outcome = F.expr(
        "IF(complete, IF(wins, 'loaded', 'superseded'), 'refused')"
    )
    outcome = F.when(months.covers("source_period"), in_range_outcome).otherwise(
        "out_of_range"
    )
    return candidates_df.join(latest_df, version_keys, "left").select(
        *candidates_df.columns, outcome.alias("outcome")
    )


def held_versions(
    warehouse: StreamWarehouse, periods: set[date] | None = None
) -> DataFrame:
    """Return the current file's log row per dataset and month, optionally only for ``periods``."""
    return ingest.get_latest_resources(
        warehouse.incident_file_log.read(periods).filter("outcome = 'loaded'")
    )


def count_daily(
    raw_df: DataFrame, services_df: DataFrame, warehouse: StreamWarehouse
) -> DataStreamWriter:
    """Maintain valid incident counts per canton, day and service, and quarantine rejected rows."""
    table = warehouse.daily_counts
    keys = ["canton_codigo", "servicio_id"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = cleaning.quarantine(batch_df, services_df)
        quarantine_df = rejected_df.withColumn(
            "silver_processed_at", F.current_timestamp()
        )
        append_once(warehouse.incidents_quarantine, quarantine_df, batch_id)
        counts_df = cleaning.counts_from_raw(batch_df, services_df)(
            "canton_codigo", "fecha", "servicio_id"
        )
        upsert_counts_once(table, counts_df, "fecha", keys, batch_id)

    return create_table_writer(raw_df, table, write_batch)


def alert_on_spikes(
    raw_df: DataFrame,
    services_df: DataFrame,
    warehouse: StreamWarehouse,
    rule: SpikeRule = SpikeRule(),
) -> DataStreamWriter:
    """Maintain the spike alerts table. A late-arriving row may raise or retract an alert.

    After each micro-batch the alerts are recomputed from the stored daily totals, whose size
    depends on the number of cantons and days rather than the number of incidents.
    """
    totals_table = warehouse.daily_totals
    alerts_table = warehouse.spike_alerts

    def write_batch(valid_df: DataFrame, batch_id: int) -> None:
        counts_df = valid_df.groupBy(*valid_df.columns).agg(
            F.expr("count(*) AS n_emergencias")
        )
        upsert_counts_once(
            totals_table, counts_df, "fecha", ["canton_codigo"], batch_id
        )
        alerts_table.overwrite(
            detect_spikes(totals_table.read(), rule), last_batch=batch_id
        )

    return create_table_writer(
        cleaning.silver(raw_df, services_df).select("canton_codigo", "fecha"),
        alerts_table,
        write_batch,
    )


def detect_spikes(totals_df: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return canton-days that spike above their trailing 28-day mean, given 28 days of history."""
    baseline_window = f"""
        PARTITION BY canton_codigo ORDER BY unix_date(fecha)
        RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING"""
    min_date = totals_df.selectExpr("min(fecha)").scalar()
    return (
        totals_df.selectExpr(
            "canton_codigo",
            "fecha",
            "n_emergencias",
            f"coalesce(sum(n_emergencias) OVER ({baseline_window}), 0) AS previous_28_days",
        )
        .filter(f"n_emergencias >= {rule.min_count}")
        .filter(f"{BASELINE_DAYS} * n_emergencias > {rule.factor} * previous_28_days")
        .filter(F.datediff("fecha", min_date) >= BASELINE_DAYS)
    )
