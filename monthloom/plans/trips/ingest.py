"""Incremental ingestion of new and republished trip files into the raw table.

The input is the publisher's listing: one row per expected file, with its HTTP status, its
version and, if it was fetched, its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.errors import LoadError, NotPublishedError
from monthloom.functions.text import file_name
from monthloom.months import MonthRange
from monthloom.operators.counts import compare_versions
from monthloom.operators.incremental import collect_distinct_periods
from monthloom.plans.loads import (
    LoadBatch,
    latest_loads,
    log_committed_load,
    report_outcomes,
    successful_loads,
)
from monthloom.plans.trips.warehouse import TripWarehouse
from monthloom.sizing import broadcast_if_small
from monthloom.sources.parquet_files import LandedParquet, column_names, land_parquet
from monthloom.sources.schemas import TRIP_FILE_COLUMNS, TRIP_SOURCE_COLUMNS
from monthloom.sources.scratch import materialize, new_scratch_folder, temporary_folder
from monthloom.sources.table import in_periods

DEFAULT_MONTHS = MonthRange.parse("2025-01", "2026-08")


def plan_files(
    listing: DataFrame,
    audit: DataFrame,
    months: MonthRange = DEFAULT_MONTHS,
    force: bool = False,
) -> DataFrame:
    """Classify each listed file as not_published, error, skipped_unchanged or (to be) loaded.

    A file is unchanged only if its version matches its *latest* successful load, since the
    publisher may roll back to an older version. ``force`` also reloads unchanged files.
    """
    version_expr = """btrim(coalesce(nullif(etag, ''), last_modified, ''), '"')"""
    listed_files = listing.filter(months.covers("source_period")).selectExpr(
        "source_file",
        "source_period",
        "http_status",
        f"IF(http_status < 400, {version_expr}, NULL) AS version",
    )
    loaded_versions = latest_loads(audit, ["source_file"], "etag")
    decision_expr = f"""
        CASE
            WHEN http_status IN (403, 404) THEN 'not_published'
            WHEN http_status >= 400 THEN 'error'
            WHEN version = loaded_version AND NOT {force} THEN 'skipped_unchanged'
            ELSE 'loaded'
        END AS decision"""
    return listed_files.join(
        loaded_versions.selectExpr("source_file", "etag AS loaded_version"),
        "source_file",
        "left",
    ).selectExpr(
        "source_file", "source_period", "version", "loaded_version", decision_expr
    )


def schema_drift(listing: DataFrame) -> DataFrame:
    """Report missing, case-mismatched and undeclared columns per file, and unreadable files."""
    missing_cols = (
        "filter(expected, e -> NOT exists(column_names, c -> lower(c) = lower(e)))"
    )
    unexpected_cols = "array_except(column_names, expected)"
    is_declared = "exists(expected, e -> lower(e) = lower(c))"
    findings_expr = f"""
        explode(map(
            'unreadable', IF(column_names IS NULL, array(''), NULL),
            'missing', {missing_cols},
            'respelled', filter({unexpected_cols}, c -> {is_declared}),
            'undeclared', filter({unexpected_cols}, c -> NOT {is_declared})
        )) AS (finding, names)"""
    file_cols = ("source_file", "source_period")
    return (
        column_names(listing.select(*file_cols, "file_bytes"))
        .withColumn("expected", F.lit(list(TRIP_FILE_COLUMNS)))
        .selectExpr(*file_cols, findings_expr)
        .selectExpr(*file_cols, "finding", "explode(names) AS column_name")
    )


def preview_ingest(
    listing: DataFrame,
    raw: DataFrame,
    audit: DataFrame,
    months: MonthRange = DEFAULT_MONTHS,
) -> DataFrame:
    """Dry-run ``ingest``, counting the raw rows each pending file would keep, add and remove."""
    pending = materialize(
        plan_files(listing, audit, months).filter("decision = 'loaded'")
    )
    landed = _land_due_files(
        listing, pending, new_scratch_folder(listing.sparkSession, "trip-preview")
    )
    files = landed.files.filter("readable").select("source_file", "source_period")
    existing_rows = raw.select(
        file_name("_source_file").alias("source_file"), *TRIP_SOURCE_COLUMNS
    )
    rows_to_replace = existing_rows.join(
        broadcast_if_small(files), "source_file", "left_semi"
    )
    changes = compare_versions(
        ["source_file"], rows_to_replace, landed.rows("source_file")
    )
    return files.join(changes, "source_file", "left").fillna(0)


def ingest(
    listing: DataFrame,
    warehouse: TripWarehouse,
    months: MonthRange = DEFAULT_MONTHS,
    force: bool = False,
    batches: int = 1,
) -> DataFrame:
    """Load pending files and return each listed file's ``outcome``.

    Loading a file replaces all raw rows with the same file name. A file that cannot be read is
    skipped with the outcome ``unreadable`` and does not block the others. ``batches`` splits the
    months into separate commits, so an interruption loses at most one batch of work.
    """
    for _ in ingest_stepwise(listing, warehouse, months, force, batches):
        pass
    return warehouse.load_report.read()


def ingest_stepwise(
    listing: DataFrame,
    warehouse: TripWarehouse,
    months: MonthRange = DEFAULT_MONTHS,
    force: bool = False,
    batches: int = 1,
) -> Iterator[None]:
    """Run the ingestion, yielding after each batch is committed but before it is logged.

    This is the only point at which the raw table and audit log are inconsistent. To recover,
    every run first logs any committed but unlogged load, then resumes with the pending files.
    """
    raw, audit = warehouse.raw, warehouse.audit
    log_committed_load(raw, audit)
    with temporary_folder(warehouse.spark, "trip-load") as temp_dir:
        plan = materialize(
            plan_files(listing, audit.read(), months, force), f"{temp_dir}/plan"
        )
        pending = plan.filter("decision = 'loaded'")
        periods = sorted(collect_distinct_periods(pending, "source_period"))
        loaded_files = pending.selectExpr("source_file", "0L AS rows_loaded").limit(0)

        for batch_periods in batched(periods, math.ceil(len(periods) / batches) or 1):
            batch_listing = listing.filter(in_periods("source_period", batch_periods))
            landed = _land_due_files(
                batch_listing, pending, f"{temp_dir}/from-{batch_periods[0]}"
            )
            if landed.layouts:
                batch = _build_load_batch(landed, _stored_files(warehouse))
                batch.store(raw, audit)
                yield
                log_committed_load(raw, audit)
                loaded_files = loaded_files.union(
                    batch.files.select("source_file", "rows_loaded")
                )

        outcome_expr = (
            "IF(decision = 'loaded' AND rows_loaded IS NULL, 'unreadable', decision)"
        )
        report = plan.join(loaded_files, "source_file", "left").selectExpr(
            "source_file",
            "source_period",
            "version",
            f"{outcome_expr} AS outcome",
            "rows_loaded",
        )
        outcomes = report_outcomes(warehouse.load_report, report)
    if outcomes.keys() <= {"not_published"}:
        raise NotPublishedError(f"no trip file of {months} is published")


def raise_on_server_errors(report: DataFrame) -> None:
    """Raise ``LoadError`` if the ``ingest`` report shows a server error for any file."""
    failed_files = report.filter("outcome = 'error'")
    error_count, first_file = failed_files.agg(
        F.count("*"), F.min("source_file")
    ).first()
    if error_count:
        raise LoadError(
            f"the server failed on {error_count} trip files, the first being {first_file}"
        )


def _land_due_files(
    listing: DataFrame, pending: DataFrame, landing_dir: str
) -> LandedParquet:
    file_contents = listing.select("source_file", "file_bytes")
    fetched_files = file_contents.join(broadcast_if_small(pending), "source_file")
    return land_parquet(fetched_files, TRIP_FILE_COLUMNS, landing_dir)


def _stored_files(warehouse: TripWarehouse) -> DataFrame:
    """Return every (file name, period) pair that may have rows in the raw table.

    The warehouse's initial data is scanned only once; later loads are read from the audit log.
    """
    inherited_files = warehouse.inherited_files
    if not inherited_files.exists():
        file_periods = warehouse.raw.read().select("_source_file", "_source_period")
        inherited_files.overwrite(file_periods.distinct())
    logged_files = successful_loads(warehouse.audit.read()).select(
        "source_file", "source_period"
    )
    return inherited_files.read().union(logged_files)


def _build_load_batch(landed: LandedParquet, stored_files: DataFrame) -> LoadBatch:
    """Build a batch of the readable files that replaces all raw rows with the same file names."""
    files = landed.files.filter("readable").selectExpr(
        "source_file", "source_period", "version AS etag", "n_rows AS rows_loaded"
    )
    lineage = ["source_file AS _source_file", "source_period AS _source_period"]
    rows = landed.rows("source_file", "source_period").selectExpr(
        *TRIP_SOURCE_COLUMNS, *lineage
    )

    # Join on the base name: earlier loads may have used a directory prefix or a different period.
    previous = stored_files.join(
        files, file_name("_source_file") == files.source_file, "left_semi"
    )
    replaced = materialize(
        previous.union(files.selectExpr(*lineage)), f"{landed.folder}/replaced"
    )
    return LoadBatch(rows, replaced, files)
