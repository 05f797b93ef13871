"""Build, validate and publish the canton-by-day feature panel.

The panel includes future volumes but no target variable. Target thresholds must be derived from
the training period only, so they belong in the modeling step.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.errors import QualityError
from monthloom.functions.numbers import rate_per_100k
from monthloom.operators.calendar import DaySpan
from monthloom.operators.checks import Tables
from monthloom.operators.panel import TimeFeatureSpec, densify, with_time_features
from monthloom.operators.ranking import with_global_rank
from monthloom.plans.incidents import star
from monthloom.plans.incidents.warehouse import IncidentWarehouse
from monthloom.session import create_literal_df, run_concurrently

logger = logging.getLogger(__name__)

TIME_FEATURES = TimeFeatureSpec(mean_name="n_media_{}d", lead_name="n_t_mas_{}")

_CALENDAR_COLUMNS = (
    "anio",
    "mes",
    "dia_semana",
    "nombre_dia",
    "semana_iso",
    "es_fin_de_semana",
    "es_feriado",
    "nombre_feriado",
    "es_vispera_feriado",
    "es_post_feriado",
    "mes_cobertura_sospechosa",
)


@dataclass(frozen=True)
class Panel:
    """Panel rows, with the row count and incident total expected from the star schema."""

    rows: DataFrame
    expected_rows: int
    expected_incidents: int


@dataclass(frozen=True)
class PublishResult:
    """Result of a publish attempt: the written rows, check results and whether it succeeded."""

    rows: DataFrame
    checks: DataFrame
    published: bool

    def require_published(self) -> None:
        """Raise ``QualityError`` if the panel was not published."""
        if not self.published:
            raise QualityError(
                "the panel is empty or failed its checks; the earlier one stays"
            )


def compute_daily_volumes(
    fact: DataFrame,
    cantons: DataFrame,
    services: DataFrame,
    calendar: DaySpan = star.CALENDAR,
    max_services: int = star.MAX_SERVICES,
) -> Panel:
    """Count incidents per service and in total for every canton and day in the fact's date range.

    ``fact`` may be pre-aggregated, since the only measure used is the additive ``cantidad``.
    Incidents outside ``calendar`` log a warning and still count toward the panel's expected total.
    """
    fact_stats = fact.agg(
        F.min("fecha"),
        F.max("fecha"),
        F.expr("coalesce(sum(cantidad), 0)"),
        F.sum(F.when(~calendar.covers("fecha"), F.col("cantidad"))),
    )
    ids_by_slug, (min_date, max_date, n_incidents, n_out_of_range), n_cantons = (
        run_concurrently(
            fact.sparkSession,
            lambda: _service_ids_by_slug(services, max_services),
            fact_stats.first,
            cantons.count,
        )
    )
    if n_out_of_range:
        logger.warning(
            "%d incidents lie outside the calendar %s; extend it to cover %s..%s",
            n_out_of_range,
            calendar,
            min_date,
            max_date,
        )
    date_range = DaySpan.between(min_date, max_date).within(calendar)
    ids_by_column = {f"n_{slug}": ", ".join(ids) for slug, ids in ids_by_slug.items()}
    ids_by_column["n_emergencias"] = ", ".join(ids_by_column.values()) or "NULL"
    daily_counts = fact.groupBy("canton_codigo", "fecha").agg(
        *(
            F.expr(f"sum(cantidad) FILTER (WHERE servicio_id IN ({ids})) AS `{name}`")
            for name, ids in ids_by_column.items()
        )
    )
    dense_counts = densify(daily_counts, cantons, "canton_codigo", "fecha", date_range)
    return Panel(dense_counts, n_cantons * len(date_range), n_incidents)


def build_panel(tables: Tables, max_services: int = star.MAX_SERVICES) -> Panel:
    """Build the panel from the fact table and the canton, date and service dimensions."""
    cantons = tables["dim_canton"]
    calendar = DaySpan.of(tables["dim_fecha"], "fecha")
    volumes = compute_daily_volumes(
        tables["fact"], cantons, tables["dim_servicio"], calendar, max_services
    )
    count_cols = [
        f"`{c}`" for c in volumes.rows.columns if c not in (*cantons.columns, "fecha")
    ]
    enriched = (
        volumes.rows.join(tables["dim_fecha"], "fecha", "left")
        .withColumn("poblacion", star.population_for_year("anio", cantons))
        .withColumn("tasa_100k", rate_per_100k("n_emergencias", "poblacion"))
        .selectExpr(
            "canton_codigo",
            "fecha",
            "fecha_key",
            "canton_nombre",
            "provincia_codigo",
            "provincia_nombre",
            *count_cols,
            *_CALENDAR_COLUMNS,
            "es_zona_no_delimitada",
            "poblacion",
            "tasa_100k",
        )
    )
    features = with_time_features(
        enriched, "canton_codigo", "fecha", "n_emergencias", TIME_FEATURES
    )
    return Panel(features, volumes.expected_rows, volumes.expected_incidents)


def publish(panel: Panel, warehouse: IncidentWarehouse) -> PublishResult:
    """Stage the panel, validate the staged rows, log the results and publish only if valid."""
    draft = warehouse.panel.stage(
        panel.rows.withColumn("obt_construida_en", F.current_timestamp())
    )
    written_rows = warehouse.panel.read_draft(draft).drop("obt_construida_en")
    n_rows, n_keys, n_incidents, n_null_keys = written_rows.selectExpr(
        "count(*)",
        "count(DISTINCT (canton_codigo, fecha))",
        "coalesce(sum(n_emergencias), 0)",
        "count_if(canton_codigo IS NULL OR fecha IS NULL)",
    ).first()

    # (expected, actual) values, keyed by the check name used in the validation log.
    metrics = {
        "filas = cantones x dias": (panel.expected_rows, n_rows),
        "llave canton-dia unica": (n_rows, n_keys),
        "suma n_emergencias = filas de fct_emergencias": (
            panel.expected_incidents,
            n_incidents,
        ),
        "llaves sin nulos": (0, n_null_keys),
    }
    passed = {name: expected == actual for name, (expected, actual) in metrics.items()}
    checks = create_literal_df(
        warehouse.spark,
        [(name, *values, passed[name]) for name, values in metrics.items()],
        "check_name string, esperado bigint, obtenido bigint, ok boolean",
    )
    warehouse.panel_log.append(
        checks.coalesce(1).withColumn("run_at", F.current_timestamp())
    )

    should_publish = n_rows > 0 and all(passed.values())
    if should_publish:
        warehouse.panel.overwrite(draft)
        written_rows = warehouse.panel.read().drop("obt_construida_en")
    else:
        logger.error("the panel was not published; expected and found: %s", metrics)
    return PublishResult(written_rows, checks, should_publish)


def get_validation_history(panel_log: DataFrame) -> DataFrame:
    """Return logged checks, latest run first, with each run's rank and whether it was rejected."""
    runs = panel_log.groupBy("run_at").agg(F.expr("NOT bool_and(ok) AS refused"))
    ranked = panel_log.join(
        with_global_rank(runs, [F.desc("run_at")], "run_rank"), "run_at"
    )
    return ranked.selectExpr(
        "run_at",
        "int(run_rank) AS run_rank",
        "check_name",
        "esperado",
        "obtenido",
        "ok",
        "refused",
    ).orderBy("run_rank", "check_name")


def _service_ids_by_slug(
    services: DataFrame, max_services: int
) -> dict[str, list[str]]:
    service_rows = services.select("servicio_id", "servicio_slug").take(
        max_services + 1
    )
    if len(service_rows) > max_services:
        raise ValueError(
            f"there are over {max_services} services; raise max_services to allow it"
        )
    ids_by_slug = defaultdict(list)
    for service_id, slug in sorted(service_rows):
        ids_by_slug[slug].append(str(service_id))
    return ids_by_slug
