"""Incident job: load files, build and validate silver and the star schema, and publish the panel.

Every step is idempotent. A rerun, even after an interruption, does only the remaining work.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.errors import QualityError
from monthloom.months import MonthRange
from monthloom.operators.checks import Tables, run_until_error
from monthloom.operators.counts import sum_by_keys
from monthloom.operators.incremental import RawPeriods, refresh_table
from monthloom.operators.ranking import range_partition
from monthloom.plans.gates import FACT, RAW, SILVER, QualityGate
from monthloom.plans.incidents import star
from monthloom.plans.incidents.cleaning import IncidentCleaner, counts_from_silver
from monthloom.plans.incidents.coverage import compute_monthly_coverage
from monthloom.plans.incidents.ingest import DEFAULT_MONTHS, backfill
from monthloom.plans.incidents.panel import PublishResult, build_panel, publish
from monthloom.plans.incidents.quality import ALL_CHECKS, BUILD_CHECKS
from monthloom.plans.incidents.star import StarSettings
from monthloom.plans.incidents.warehouse import IncidentWarehouse
from monthloom.plans.population.sheets import PopulationWarehouse
from monthloom.plans.silver import refresh_cleaned_tables
from monthloom.session import run_concurrently
from monthloom.sources.inputs import Inputs

# Number of fact rows sorted per task in a large refresh (about 150 MB).
FACT_RANGE_ROWS = 500_000


def run(
    inputs: Inputs,
    warehouse: IncidentWarehouse,
    months: MonthRange = DEFAULT_MONTHS,
    *,
    transform_only: bool = False,
    force: bool = False,
    full_refresh: bool = False,
    stop_on_failure: bool = True,
    warn_only: Sequence[str] = (),
    settings: StarSettings = StarSettings(),
) -> DataFrame:
    """Run the job end to end and return the summary from ``summarize_layers``.

    ``transform_only`` skips ingestion, ``force`` reloads versions that are already loaded, and
    ``full_refresh`` also rebuilds unchanged periods. See ``transform`` for the other options.
    """
    warehouse.start_from(inputs)
    if not transform_only:
        backfill(inputs["incident_files"], warehouse, months, skip_held=not force)
    publish_result = transform(
        inputs, warehouse, settings, stop_on_failure, warn_only, full_refresh
    )
    return summarize_layers(warehouse.layers(), publish_result.rows)


def transform(
    inputs: Inputs,
    warehouse: IncidentWarehouse,
    settings: StarSettings = StarSettings(),
    stop_on_failure: bool = True,
    warn_only: Sequence[str] = (),
    full_refresh: bool = False,
) -> PublishResult:
    """Build all layers from the stored raw table and attempt to publish the panel.

    With ``stop_on_failure``, a rejected panel or a failed check that matches no ``warn_only``
    pattern raises ``QualityError`` and leaves downstream layers unchanged. The panel must always
    pass its own checks to be published.
    """
    with QualityGate(
        ALL_CHECKS, warehouse.check_log, stop_on_failure, warn_only
    ) as gate:
        build(
            RawPeriods.stored(warehouse.raw),
            inputs,
            warehouse,
            gate,
            settings,
            full_refresh,
        )
    publish_result = publish(
        build_panel(warehouse.layers(), settings.max_services), warehouse
    )
    if stop_on_failure:
        publish_result.require_published()
    return publish_result


def build(
    raw: RawPeriods,
    inputs: Inputs,
    warehouse: IncidentWarehouse,
    gate: QualityGate,
    settings: StarSettings = StarSettings(),
    full_refresh: bool = False,
) -> None:
    """Validate the raw layer, then refresh and validate silver (with coverage) and the star schema.

    A population table published in the warehouse takes precedence over the one in ``inputs``.
    Incidents outside the calendar stay in the fact table, where its key checks report them.
    """
    services = inputs["incident_services"]
    dimensions = warehouse.dimensions
    tables = ChainMap({"raw": raw.rows}, warehouse.layers())
    gate.test(RAW, tables)

    refresh_silver(raw, services, warehouse, full_refresh)
    count_by = counts_from_silver(warehouse.silver.read())
    warehouse.coverage.overwrite(
        compute_monthly_coverage(count_by, services, settings.coverage)
    )
    gate.test(SILVER, tables.new_child({"dim_servicio": star.dim_servicio(services)}))

    def rebuild_location_dims() -> None:
        population_table = PopulationWarehouse(
            warehouse.spark, warehouse.folder
        ).population
        population = (
            population_table.read()
            if population_table.exists()
            else inputs["canton_population"]
        )
        locations = star.count_by_location(count_by, *star.PARISH_COLUMNS)
        canton_table = dimensions["dim_canton"]
        canton_table.overwrite(
            star.dim_canton(locations, population, settings.population_years)
        )
        dimensions["dim_parroquia"].overwrite(
            star.dim_parroquia(locations, canton_table.read())
        )

    def rebuild_other_dims() -> None:
        holidays = inputs["public_holidays"]
        coverage = warehouse.coverage.read()
        warehouse.overwrite_all(
            {
                "dim_fecha": star.dim_fecha(holidays, coverage, settings.calendar),
                "dim_servicio": star.dim_servicio(services),
                "dim_tipo_emergencia": star.dim_tipo_emergencia(count_by, services),
            }
        )

    run_concurrently(
        warehouse.spark,
        rebuild_location_dims,
        rebuild_other_dims,
        lambda: refresh_fact(warehouse),
    )
    gate.test(FACT, tables)


def refresh(services: DataFrame, warehouse: IncidentWarehouse) -> set[date]:
    """Incrementally refresh silver, quarantine and fact from raw; return the replaced periods."""
    raw = RawPeriods.stored(warehouse.raw)
    return refresh_silver(raw, services, warehouse) | refresh_fact(warehouse)


def refresh_silver(
    raw: RawPeriods,
    services: DataFrame,
    warehouse: IncidentWarehouse,
    full_refresh: bool = False,
) -> set[date]:
    """Overwrite the stale periods in silver and quarantine, and return those periods."""
    cleaner = IncidentCleaner(services)
    return refresh_cleaned_tables(
        raw, cleaner, warehouse.silver, warehouse.quarantine, full_refresh
    )


def refresh_fact(warehouse: IncidentWarehouse) -> set[date]:
    """Overwrite the fact table periods that are stale relative to silver, and return those periods.

    Rows are range-partitioned so that each file covers its own date range, with the incident key
    splitting oversized days. The partition count scales with the size of the refresh, which bounds
    the number of rows each task sorts.
    """

    def build_fact(silver: DataFrame) -> DataFrame:
        fact = star.incident_fact(silver, "silver_processed_at")
        return (
            range_partition(fact, ["fecha_key", "emergencia_key"], FACT_RANGE_ROWS)
            .withColumn("gold_processed_at", F.current_timestamp())
            .sortWithinPartitions("source_period", "fecha_key")
        )

    return refresh_table(warehouse.fact, warehouse.silver, build_fact)


def validate_and_publish(
    layers: Tables, warehouse: IncidentWarehouse, strict: bool = True
) -> DataFrame:
    """Run the build checks in order, and build and publish the panel only if none fails.

    Checks after the first error-level failure are skipped; warnings don't block. Returns each
    check's status. With ``strict``, a blocked or rejected panel raises ``QualityError`` instead.
    """
    results = run_until_error(warehouse.spark, BUILD_CHECKS, layers)
    failure = results.filter("status = 'fail'").first()
    if failure is None:
        publish_result = publish(build_panel(layers), warehouse)
        if strict:
            publish_result.require_published()
    elif strict:
        raise QualityError(f"{failure.test_name} has {failure.violations} violations")
    return results.withColumn("panel_allowed", F.lit(failure is None))


def summarize_layers(layers: Tables, panel: DataFrame) -> DataFrame:
    """Return layer and panel row counts, panel incidents and the coverage flag per raw period."""
    counts = sum_by_keys(
        ["source_period"],
        layers["raw"].selectExpr("_source_period AS source_period", "1L AS raw_rows"),
        layers["silver"].selectExpr("source_period", "1L AS silver_rows"),
        layers["quarantine"].selectExpr("source_period", "1L AS rejected_rows"),
        layers["fact"].selectExpr("source_period", "1L AS fact_rows"),
        panel.selectExpr(
            "trunc(fecha, 'month') AS source_period",
            "1L AS panel_rows",
            "n_emergencias AS panel_incidents",
        ),
    )
    flags = layers["coverage"].select("source_period", "cobertura_sospechosa")
    return counts.filter("raw_rows > 0").join(flags, "source_period", "left")


def summarize_years(warehouse: IncidentWarehouse) -> DataFrame:
    """Summarize the star schema and the stored panel by canton and year.

    Covers every year that appears in the date dimension or the fact table.
    """
    layers = warehouse.layers()
    keys = ["canton_codigo", "anio"]
    cantons = layers["dim_canton"]
    dates = layers["dim_fecha"]
    daily_counts = (
        layers["fact"].groupBy("canton_codigo", "fecha").agg(F.expr("count(*) AS n"))
    )
    with_calendar = daily_counts.join(
        dates.selectExpr("fecha", "true AS listed"), "fecha", "left"
    )
    fact_stats = with_calendar.groupBy(
        "canton_codigo", F.expr("year(fecha) AS anio")
    ).agg(
        F.expr("sum(n) AS fact_rows"),
        F.expr("sum(IF(listed, 0, n)) AS outside_calendar"),
    )
    years = (
        fact_stats.select("anio")
        .union(dates.select("anio"))
        .agg(F.collect_set("anio"))
        .scalar()
    )
    empty_panel = fact_stats.selectExpr(
        *keys, "0L AS n_emergencias", "0D AS tasa_100k"
    ).limit(0)
    panel = warehouse.panel.read() if warehouse.panel.exists() else empty_panel
    panel_stats = panel.groupBy(*keys).agg(
        F.expr("count(*) AS panel_rows"),
        F.expr("sum(n_emergencias) AS panel_incidents"),
        F.expr("max(tasa_100k) AS max_tasa_100k"),
    )
    return (
        cantons.withColumn("anio", years)
        .withColumn("anio", F.explode("anio"))
        .select(*keys, star.population_for_year("anio", cantons).alias("poblacion"))
        .join(fact_stats, keys, "left")
        .join(panel_stats, keys, "left")
        .fillna(0, ["fact_rows", "outside_calendar", "panel_rows", "panel_incidents"])
    )
