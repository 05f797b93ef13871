"""Entry points for incident jobs and reports, each taking a SparkSession and an input directory.

Jobs that write use a fresh scratch warehouse and never modify the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthloom.operators.calendar import DaySpan, find_missing_months
from monthloom.operators.checks import Check, run_checks
from monthloom.operators.counts import sum_by_keys, count_by_keys
from monthloom.operators.incremental import RawPeriods
from monthloom.plans.gates import QualityGate
from monthloom.plans.incidents import (
    cleaning,
    coverage,
    ingest,
    job,
    panel,
    profile,
    quality,
    reports,
    star,
    subtypes,
)
from monthloom.plans.incidents.ingest import DATASET_MONTH_KEYS
from monthloom.plans.incidents.star import StarSettings
from monthloom.plans.incidents.views import IncidentViews
from monthloom.plans.incidents.warehouse import IncidentWarehouse
from monthloom.plans.population import sheets
from monthloom.session import create_literal_df
from monthloom.sizing import broadcast_if_small
from monthloom.sources.csv_files import LandedCsv, land_csv
from monthloom.sources.inputs import Inputs
from monthloom.sources.schemas import INCIDENT_SOURCE_COLUMNS
from monthloom.sources.scratch import materialize, new_scratch_folder

# Date of the monthly run that loads the last month of the default range.
LAST_SCHEDULED_RUN = date(2026, 4, 20)


def incidents_elt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full incident job, logging failed checks without stopping; summarise each period."""
    return job.run(
        Inputs(spark, data_dir), IncidentWarehouse(spark), stop_on_failure=False
    )


def incidents_month_ingest(
    spark: SparkSession, data_dir: str, run_date: date = LAST_SCHEDULED_RUN
) -> DataFrame:
    """Ingest the month before ``run_date``; return each dataset's outcome and row counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = IncidentWarehouse(spark).start_from(inputs)
    report = ingest.ingest_month(
        inputs["incident_files"], warehouse, run_date=run_date, strict=False
    )
    key_exprs = [f"_{name} AS {name}" for name in DATASET_MONTH_KEYS]
    month_filter = f"_source_period = add_months(trunc(DATE'{run_date}', 'month'), -1)"
    counts = count_by_keys(
        DATASET_MONTH_KEYS,
        rows_before=inputs["incidents_raw"].filter(month_filter).selectExpr(*key_exprs),
        rows_after=warehouse.raw.read().filter(month_filter).selectExpr(*key_exprs),
    )
    return report.join(counts, DATASET_MONTH_KEYS, "left").selectExpr(
        *report.columns,
        "IF(outcome = 'loaded', coalesce(rows_before, 0), 0) AS rows_replaced",
        "coalesce(rows_after, 0) AS rows_after",
    )


def incidents_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all published months; return the raw table with newly loaded rows flagged."""
    inputs = Inputs(spark, data_dir)
    warehouse = IncidentWarehouse(spark).start_from(inputs)
    report = ingest.backfill(inputs["incident_files"], warehouse)
    lineage = [
        *DATASET_MONTH_KEYS,
        "source_row_number",
        "source_file",
        "source_url",
        "source_encoding",
    ]
    raw = warehouse.raw.read().withColumnsRenamed(
        {f"_{name}": name for name in lineage}
    )
    outcomes = broadcast_if_small(report.select(*DATASET_MONTH_KEYS, "outcome"))
    return raw.join(outcomes, DATASET_MONTH_KEYS, "left").selectExpr(
        *INCIDENT_SOURCE_COLUMNS, *lineage, "outcome <=> 'loaded' AS loaded_now"
    )


def incidents_backfill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a backfill: report the raw rows each published month would keep, add and remove."""
    inputs = Inputs(spark, data_dir)
    return ingest.preview_backfill(inputs["incident_files"], inputs["incidents_raw"])


def incident_resources_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CSV resource per dataset and month, including months without one."""
    return ingest.resolve_resources(Inputs(spark, data_dir)["incident_files"]).drop(
        "version"
    )


def incident_files_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV's size and encoding, and whether its record and line counts match."""
    return _land_all_files(spark, data_dir).files


def incident_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every fetched CSV into seven string columns, with row numbers."""
    landed = _land_all_files(spark, data_dir)
    return landed.records(INCIDENT_SOURCE_COLUMNS, "resource_id", "dataset_id")


def incidents_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw incident with a parsed date, repaired codes, normalised names and a key."""
    inputs = Inputs(spark, data_dir)
    return cleaning.standardize(inputs["incidents_raw"], inputs["incident_services"])


def incidents_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and quarantine tables; return the valid incidents, including duplicates."""
    return (
        _build_silver(Inputs(spark, data_dir)).silver.read().drop("silver_processed_at")
    )


def incidents_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and quarantine tables; return the rejected rows with their reasons."""
    return (
        _build_silver(Inputs(spark, data_dir))
        .quarantine.read()
        .drop("silver_processed_at")
    )


def incidents_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, log its key integrity checks, and return the fact table."""
    warehouse = IncidentWarehouse(spark)
    _build_star(Inputs(spark, data_dir), warehouse, quality.STAR_CHECKS)
    return warehouse.fact.read().selectExpr(*star.FACT_COLUMNS)


def incidents_year_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build through 2025, then 2027 with revised population; summarise by canton and year."""
    inputs = Inputs(spark, data_dir)
    warehouse = IncidentWarehouse(spark)
    stored_population = sheets.PopulationWarehouse(spark, warehouse.folder).population

    def run_build(
        run_id: int, end_year: int, population: DataFrame, years: range
    ) -> DataFrame:
        stored_population.overwrite(population)
        settings = StarSettings(
            DaySpan(star.CALENDAR.first, date(end_year, 12, 31)), years
        )
        _build_star(inputs, warehouse, quality.STAR_CHECKS, settings)
        published = panel.publish(
            panel.build_panel(warehouse.layers()), warehouse
        ).published
        summary = job.summarize_years(warehouse)
        return materialize(
            summary.selectExpr(f"{run_id} AS run", "*", f"{published} AS published")
        )

    initial_summary = run_build(
        1, 2025, inputs["canton_population"], sheets.POPULATION_YEARS
    )
    years = range(sheets.POPULATION_YEARS.start, 2028)
    revised_population = sheets.population_table(inputs["population_sheets"], years)
    return initial_summary.union(run_build(2, 2027, revised_population, years))


def incidents_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh before and after loading republished months; return row counts per period."""
    inputs = Inputs(spark, data_dir)
    services = inputs["incident_services"]
    warehouse = IncidentWarehouse(spark).start_from(inputs)
    job.refresh(services, warehouse)
    counts_before = materialize(
        count_by_keys(
            ["source_period"],
            silver_rows_before=warehouse.silver.read(),
            rejected_rows_before=warehouse.quarantine.read(),
        )
    )
    ingest.backfill(inputs["incident_files"], warehouse)
    reprocessed_periods = job.refresh(services, warehouse)
    counts_after = count_by_keys(
        ["source_period"],
        silver_rows=warehouse.silver.read(),
        rejected_rows=warehouse.quarantine.read(),
        fact_rows=warehouse.fact.read(),
    )
    flag_rows = [(period, 1) for period in reprocessed_periods]
    reprocessed_flags = create_literal_df(
        spark, flag_rows, "source_period date, reprocessed int"
    )
    counts = sum_by_keys(
        ["source_period"], reprocessed_flags, counts_before, counts_after
    )
    return counts.withColumn("reprocessed", F.expr("reprocessed > 0"))


def canton_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the canton-by-day feature panel, publish it if it passes validation, and return it."""
    feature_panel = panel.build_panel(_create_views(spark, data_dir).panel_sources())
    return panel.publish(feature_panel, IncidentWarehouse(spark)).rows


def panel_validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's validation history, latest first, with rejected runs flagged."""
    return panel.get_validation_history(Inputs(spark, data_dir)["panel_validation_log"])


def incidents_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the coverage table, which flags incompletely published months."""
    views = _create_views(spark, data_dir)
    table = IncidentWarehouse(spark).coverage
    table.overwrite(coverage.compute_monthly_coverage(views.count_by, views.services))
    return table.read()


def incidents_service_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's monthly volume with its median."""
    views = _create_views(spark, data_dir)
    return coverage.build_service_month_grid(views.count_by, views.services)


def dim_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the canton dimension."""
    return _create_views(spark, data_dir).dim_canton()


def dim_parroquia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parish dimension."""
    count_by, cantons = _create_views(spark, data_dir).places(*star.PARISH_COLUMNS)
    return star.dim_parroquia(count_by, cantons)


def dim_servicio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service dimension."""
    return star.dim_servicio(Inputs(spark, data_dir)["incident_services"])


def dim_tipo_emergencia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incident type dimension."""
    views = _create_views(spark, data_dir)
    return star.dim_tipo_emergencia(views.count_by, views.services)


def dim_fecha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with holidays and each month's coverage flag."""
    views = _create_views(spark, data_dir)
    monthly_coverage = coverage.compute_monthly_coverage(views.count_by, views.services)
    return star.dim_fecha(views.inputs["public_holidays"], monthly_coverage)


def incidents_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve build checks and return the violation count and severity of each."""
    results = run_checks(
        spark, quality.BUILD_CHECKS, _create_views(spark, data_dir).layers()
    )
    return results.drop("layer", "column_name")


def incidents_build_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the build checks up to the first error; publish the panel if there is none."""
    layers = _create_views(spark, data_dir).layers()
    results = job.validate_and_publish(layers, IncidentWarehouse(spark), strict=False)
    return results.select(
        "test_order", "test_name", "status", "violations", "panel_allowed"
    )


def incidents_warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return the full check suite's results for all stored tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = IncidentWarehouse(spark)
    warehouse.audit.overwrite(inputs["incident_load_audit"])
    _build_star(inputs, warehouse, quality.ALL_CHECKS)
    return warehouse.check_log.read().drop("run_at")


def incidents_audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts per dataset and month with the audit log's line counts."""
    inputs = Inputs(spark, data_dir)
    return profile.reconcile_with_audit(
        inputs["incidents_raw"], inputs["incident_load_audit"]
    )


def incidents_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing months between the first and last month with valid incidents."""
    monthly_counts = _create_views(spark, data_dir).count_by("source_period")
    return find_missing_months(monthly_counts, "source_period").toDF("mes_faltante")


def cantons_missing_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cantons that have incidents but no population data, with their incident counts."""
    count_by, cantons = _create_views(spark, data_dir).places()
    missing_population = profile.cantons_without_population(cantons).select(
        *star.CANTON_COLUMNS
    )
    return missing_population.join(count_by("canton_codigo"), "canton_codigo")


def incidents_layer_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each incident layer, one column per layer."""
    views = _create_views(spark, data_dir)
    silver = cleaning.silver(views.raw, views.services)
    return count_by_keys(
        [],
        bronze=views.raw,
        silver=silver,
        rechazadas=cleaning.quarantine(views.raw, views.services),
        hechos=star.incident_fact(silver),
        obt=views.volumes(),
    )


def incidents_rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw incidents rejected by each cleaning rule."""
    return profile.summarize_rejections(_read_raw(spark, data_dir))


def incidents_recoverable_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most frequent parish code by location name for rows rejected for their code."""
    return profile.suggest_parish_codes(_read_raw(spark, data_dir))


def incidents_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null percentages of the raw columns."""
    return profile.null_profile(_read_raw(spark, data_dir))


def incidents_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of duplicate raw incidents."""
    return profile.duplicate_rate(_read_raw(spark, data_dir))


def incidents_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct row and subtype counts per month, per year and overall."""
    return profile.approx_distinct_counts(_read_raw(spark, data_dir))


def incidents_encoding_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count months, files and rows per source encoding."""
    return profile.encoding_summary(_read_raw(spark, data_dir))


def incidents_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and unparseable dates per month and date format."""
    return profile.date_format_profile(_read_raw(spark, data_dir))


def canton_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canton codes whose name has multiple spellings."""
    return profile.canton_spelling_variants(_create_views(spark, data_dir).count_by)


def off_catalogue_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw service names mapped to the unspecified service, most frequent first."""
    return profile.off_catalogue_services(_create_views(spark, data_dir).count_by)


def incidents_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly incident counts at parish, canton, province and national level."""
    return reports.geo_rollup(_create_views(spark, data_dir).count_by)


def province_service_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly incidents per 100,000 inhabitants by province and service."""
    count_by, cantons = _create_views(spark, data_dir).places(
        "source_period", "servicio_id"
    )
    return reports.province_service_rates(count_by, cantons)


def incidents_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each canton's demand on and around holidays with its ordinary-day baseline."""
    views = _create_views(spark, data_dir)
    return reports.holiday_effect(views.volumes(), views.dim_fecha(), views.coverage)


def top_subtypes_per_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent incident types per canton and year."""
    return reports.top_subtypes_per_canton(_create_views(spark, data_dir).count_by)


def subtype_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month changes in the set of subtypes."""
    return subtypes.drift_by_month(_create_views(spark, data_dir).count_by)


def subtype_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled subtypes under their most frequent spelling."""
    return subtypes.spelling_clusters(
        _create_views(spark, data_dir).count_by("servicio_id", "subtipo")
    )


def subtype_recategorization_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map retired subtypes to their replacements."""
    return subtypes.recategorization_map(_create_views(spark, data_dir).count_by)


def subtype_comparable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly incidents per subtype, mapping misspelled or retired labels to current ones."""
    return subtypes.comparable_series(_create_views(spark, data_dir).count_by)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["incidents_raw"]


def _create_views(spark: SparkSession, data_dir: str) -> IncidentViews:
    return IncidentViews(Inputs(spark, data_dir))


def _land_all_files(spark: SparkSession, data_dir: str) -> LandedCsv:
    files = ingest.get_fetched_csv_files(
        Inputs(spark, data_dir)["incident_files"], "dataset_id"
    )
    return land_csv(files, new_scratch_folder(spark, "landing"))


def _build_silver(inputs: Inputs) -> IncidentWarehouse:
    warehouse = IncidentWarehouse(inputs.spark)
    raw = RawPeriods.scanned(inputs["incidents_raw"])
    job.refresh_silver(raw, inputs["incident_services"], warehouse)
    return warehouse


def _build_star(
    inputs: Inputs,
    warehouse: IncidentWarehouse,
    checks: Sequence[Check],
    settings: StarSettings = StarSettings(),
) -> None:
    with QualityGate(checks, warehouse.check_log, strict=False) as gate:
        job.build(
            RawPeriods.scanned(inputs["incidents_raw"]),
            inputs,
            warehouse,
            gate,
            settings,
        )
