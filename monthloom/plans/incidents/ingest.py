"""Ingest monthly incident files from a portal's listing into the raw table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.errors import LoadError, NotPublishedError
from monthloom.functions.text import strip_whitespace
from monthloom.months import MonthRange, add_months, parse_month
from monthloom.operators.counts import compare_versions
from monthloom.operators.ranking import first_per_group
from monthloom.plans.incidents.warehouse import IncidentWarehouse
from monthloom.plans.loads import LoadBatch, log_committed_load, report_outcomes
from monthloom.sizing import broadcast_if_small
from monthloom.sources.csv_files import LandedCsv, land_csv
from monthloom.sources.schemas import INCIDENT_SOURCE_COLUMNS
from monthloom.sources.scratch import materialize, new_scratch_folder, temporary_folder

DEFAULT_MONTHS = MonthRange.parse("2023-01", "2026-03")
DATASET_MONTH_KEYS = ["dataset_id", "source_period"]

_VERSION_COLUMNS = [*DATASET_MONTH_KEYS, "resource_id", "version"]

# The portal's format labels are unreliable, so detect CSVs by the URL's file extension.
_IS_CSV = "endswith(lower(resource_url), '.csv')"


def get_fetched_csv_files(listing: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the resource ID, ``extra_cols`` and file bytes of each fetched CSV resource."""
    fetched = listing.filter(f"{_IS_CSV} AND file_bytes IS NOT NULL")
    return fetched.select("resource_id", *extra_cols, "file_bytes")


def find_candidate_resources(
    listing: DataFrame, months: MonthRange = DEFAULT_MONTHS
) -> DataFrame:
    """Return one row per CSV resource and month that appears in its name as ``_YYYYMM``."""
    month_expr = "explode(array_distinct(regexp_extract_all(resource_name, '_([0-9]{6})(?![0-9])')))"
    return (
        listing.filter(_IS_CSV)
        .withColumn("month", F.expr(month_expr))
        .withColumn("resource_name", strip_whitespace("resource_name"))
        .selectExpr(
            "dataset_id",
            "try_cast(left(month, 4) || '-' || right(month, 2) AS date) AS source_period",
            "resource_id",
            "resource_name",
            "resource_url",
            "coalesce(nullif(last_modified, ''), created, '') AS version",
        )
        .filter(months.covers("source_period"))
    )


def get_latest_resources(resources: DataFrame) -> DataFrame:
    """Return the latest resource version per dataset and month, breaking ties by smallest ID."""
    return first_per_group(
        resources, DATASET_MONTH_KEYS, [F.desc("version"), F.asc("resource_id")]
    )


def resolve_resources(
    listing: DataFrame, months: MonthRange = DEFAULT_MONTHS
) -> DataFrame:
    """Return the CSV count, latest resource and its version for every dataset and month."""
    candidates = find_candidate_resources(listing, months)
    counts = candidates.groupBy(*DATASET_MONTH_KEYS).agg(
        F.expr("count(*) AS candidates")
    )
    datasets = listing.select("dataset_id").distinct()
    return (
        datasets.withColumn("source_period", F.explode(months.as_array()))
        .join(counts, DATASET_MONTH_KEYS, "left")
        .join(get_latest_resources(candidates), DATASET_MONTH_KEYS, "left")
        .fillna({"candidates": 0})
    )


def ingest_month(
    listing: DataFrame,
    warehouse: IncidentWarehouse,
    period: str | None = None,
    run_date: date | None = None,
    strict: bool = True,
) -> DataFrame:
    """Run the scheduled load for ``period`` (YYYY-MM), by default the month before the run date."""
    month = (
        add_months(run_date or date.today(), -1)
        if period is None
        else parse_month(period)
    )
    return backfill(listing, warehouse, MonthRange(month, month), strict)


def backfill(
    listing: DataFrame,
    warehouse: IncidentWarehouse,
    months: MonthRange = DEFAULT_MONTHS,
    strict: bool = False,
    skip_held: bool = False,
) -> DataFrame:
    """Load the latest file per dataset and month, and return each month's ``outcome``.

    A month is ``not_published`` if it has no file, and ``failed`` if its file wasn't fetched or has
    fewer records than lines. These months keep their existing rows and don't block the others. With
    ``strict``, they raise ``NotPublishedError`` or ``LoadError`` after the others are stored. With
    ``skip_held``, a month whose latest version is already loaded is ``skipped_unchanged``.
    """
    raw = warehouse.raw
    audit = warehouse.audit
    loaded_versions = _get_loaded_versions(warehouse)
    log_committed_load(raw, audit)
    with temporary_folder(warehouse.spark, "incident-load") as folder:
        landed, resources = _land_latest_files(
            listing, months, folder, loaded_versions if skip_held else None
        )
        to_load = resources.filter("complete")
        if not landed.files.filter("complete").isEmpty():
            build_load(landed, to_load).store(raw, audit)
            log_committed_load(raw, audit)
            versions = to_load.select(*_VERSION_COLUMNS)
            if loaded_versions is not None:
                versions = versions.unionByName(
                    loaded_versions.join(to_load, DATASET_MONTH_KEYS, "left_anti")
                )
            warehouse.held_versions.overwrite(
                versions, last_load=raw.properties()["last_load"]
            )
        report = resources.select(
            *DATASET_MONTH_KEYS,
            "resource_id",
            "outcome",
            "source_encoding",
            "rows_in_file",
        )
        outcomes = report_outcomes(warehouse.load_report, report)

    if strict and outcomes["failed"]:
        raise LoadError(
            f"unfetched or incomplete files in {months}: {outcomes['failed']}"
        )
    if strict and (outcomes["not_published"] or not outcomes):
        raise NotPublishedError(f"{months} is not published for every dataset")
    return warehouse.load_report.read()


def preview_backfill(
    listing: DataFrame, raw: DataFrame, months: MonthRange = DEFAULT_MONTHS
) -> DataFrame:
    """Count the raw rows that ``backfill`` would keep, add and remove in each month it would load.

    A republished month gets new row numbers and keys, so rows must be compared by content.
    """
    folder = new_scratch_folder(listing.sparkSession, "incident-preview")
    landed, resources = _land_latest_files(listing, months, folder)
    batch = build_load(landed, resources.filter("complete"))
    keys = batch.replace.columns
    existing = raw.join(broadcast_if_small(batch.replace), keys, "left_semi")
    changes = compare_versions(
        keys, existing.select(*keys, *INCIDENT_SOURCE_COLUMNS), batch.rows
    )
    monthly_changes = batch.replace.join(changes, keys, "left").fillna(0)
    return monthly_changes.withColumnsRenamed(dict(zip(keys, DATASET_MONTH_KEYS)))


def _get_loaded_versions(warehouse: IncidentWarehouse) -> DataFrame | None:
    """Return each month's loaded version, or None if unknown, as after an interrupted load."""
    last_load = warehouse.raw.properties().get("last_load")
    is_current = last_load and last_load == warehouse.held_versions.properties().get(
        "last_load"
    )
    return warehouse.held_versions.read() if is_current else None


def _land_latest_files(
    listing: DataFrame,
    months: MonthRange,
    folder: str,
    loaded_versions: DataFrame | None = None,
) -> tuple[LandedCsv, DataFrame]:
    """Land each month's latest file unless it is in ``loaded_versions``.

    Returns the landed files and every month's outcome.
    """
    latest = resolve_resources(listing, months)
    loaded_versions = (
        latest.select(*_VERSION_COLUMNS).limit(0)
        if loaded_versions is None
        else loaded_versions
    )
    latest = latest.join(
        loaded_versions.withColumn("is_held", F.lit(True)), _VERSION_COLUMNS, "left"
    )
    latest = materialize(latest, f"{folder}/chosen")
    pending_ids = broadcast_if_small(
        latest.filter("is_held IS NULL").select("resource_id")
    )
    fetched = get_fetched_csv_files(listing).join(
        pending_ids, "resource_id", "left_semi"
    )
    landed = land_csv(fetched, f"{folder}/landed")
    outcome_expr = """
        CASE WHEN resource_id IS NULL THEN 'not_published' WHEN is_held THEN 'skipped_unchanged'
        WHEN complete THEN 'loaded' ELSE 'failed' END AS outcome"""
    return landed, latest.join(landed.files, "resource_id", "left").selectExpr(
        "*", outcome_expr
    )


def build_load(landed: LandedCsv, resources: DataFrame) -> LoadBatch:
    """Build a batch in which each resource's records replace those of its dataset and month."""
    selected = landed.only(
        resources.selectExpr(
            *DATASET_MONTH_KEYS,
            "resource_id",
            "resource_name AS source_file",
            "resource_url AS source_url",
        )
    )
    lineage_cols = ("dataset_id", "source_file", "source_url", "source_period")
    records = selected.records(INCIDENT_SOURCE_COLUMNS, *lineage_cols).selectExpr(
        *INCIDENT_SOURCE_COLUMNS,
        *(
            f"{name} AS _{name}"
            for name in (*lineage_cols, "source_row_number", "source_encoding")
        ),
    )
    replace_keys = selected.files.selectExpr(
        *(f"{name} AS _{name}" for name in DATASET_MONTH_KEYS)
    )
    audit_entries = selected.files.selectExpr(
        "source_period",
        "dataset_id",
        "source_file",
        "source_url",
        "source_encoding",
        "rows_in_file",
        "rows_parsed AS rows_loaded",
    )
    return LoadBatch(records, replace_keys, audit_entries)
