"""Reports on valid incidents. All use pre-aggregated counts to avoid skew from large cantons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.functions.numbers import rate_per_100k
from monthloom.operators.counts import sum_by_keys
from monthloom.operators.ranking import top_n_per_group
from monthloom.plans.incidents.cleaning import CountBy
from monthloom.plans.incidents.star import population_columns, population_for_year


def geo_rollup(count_by: CountBy) -> DataFrame:
    """Roll up yearly incidents by parish, canton, province and country, with share of parent."""
    levels_expr = """
        stack(4,
            'parroquia', parroquia_codigo, left(parroquia_codigo, 4),
            'canton', left(parroquia_codigo, 4), left(parroquia_codigo, 2),
            'provincia', left(parroquia_codigo, 2), '',
            'pais', '', NULL
        ) AS (nivel, codigo, codigo_padre)"""
    stacked = count_by("anio", "parroquia_codigo").selectExpr(
        "anio", levels_expr, "n_emergencias"
    )
    parent_total = "sum(n_emergencias) OVER (PARTITION BY anio, codigo_padre)"
    return sum_by_keys(["anio", "nivel", "codigo", "codigo_padre"], stacked).selectExpr(
        "*",
        f"IF(codigo_padre IS NULL, NULL, n_emergencias / {parent_total}) AS parent_share",
    )


def province_service_rates(count_by: CountBy, cantons: DataFrame) -> DataFrame:
    """Return monthly incidents per 100,000 inhabitants by province and service."""
    provinces = cantons.groupBy("provincia_codigo", "provincia_nombre").agg(
        *(
            F.expr(f"sum({column}) AS {column}")
            for column in population_columns(cantons)
        )
    )
    group_keys = ("source_period", "provincia_codigo", "servicio_id")
    return (
        count_by(*group_keys)
        .join(provinces, "provincia_codigo", "left")
        .withColumn("poblacion", population_for_year("year(source_period)", provinces))
        .select(*group_keys, "provincia_nombre", "n_emergencias", "poblacion")
        .withColumn("tasa_100k", rate_per_100k("n_emergencias", "poblacion"))
    )


def top_subtypes_per_canton(count_by: CountBy, n: int = 5) -> DataFrame:
    """Return the ``n`` most frequent incident types per canton and year, with share of total."""
    group_keys = ["canton_codigo", "anio"]
    type_counts = count_by(*group_keys, "servicio_id", "subtipo")
    totals = type_counts.groupBy(*group_keys).agg(F.expr("sum(n_emergencias) AS total"))
    order_by = [F.desc("n_emergencias"), "servicio_id", "subtipo"]
    top_types = top_n_per_group(type_counts, group_keys, order_by, n, "type_rank")
    return top_types.join(totals, group_keys).selectExpr(
        *group_keys,
        "type_rank",
        "servicio_id",
        "subtipo",
        "n_emergencias",
        "n_emergencias / total AS canton_share",
    )


def holiday_effect(
    volumes: DataFrame, date_dim: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Compare each canton's daily demand on and around holidays with its ordinary-day baseline.

    ``volumes`` is dense, so days with zero incidents are included. Months flagged as suspicious in
    ``date_dim`` or missing from ``coverage`` are excluded because they would understate demand.
    """
    day_kind_expr = """
        CASE WHEN es_feriado THEN 'holiday' WHEN es_vispera_feriado THEN 'eve'
        WHEN es_post_feriado THEN 'day_after' WHEN es_fin_de_semana THEN 'weekend'
        ELSE 'ordinary' END AS day_kind"""
    valid_days = (
        date_dim.filter("NOT mes_cobertura_sospechosa")
        .join(
            coverage.selectExpr("source_period AS inicio_mes"),
            "inicio_mes",
            "left_semi",
        )
        .selectExpr("fecha", day_kind_expr)
    )
    # Safe to broadcast: one row per calendar day, regardless of incident volume.
    stats = (
        volumes.join(F.broadcast(valid_days), "fecha")
        .groupBy("canton_codigo", "day_kind")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("sum(n_emergencias) AS n_emergencias"),
            F.expr("sum(n_emergencias) / count(*) AS daily_mean"),
        )
    )
    baseline = "max(IF(day_kind = 'ordinary', daily_mean, NULL)) OVER (PARTITION BY canton_codigo)"
    return stats.selectExpr("*", f"try_divide(daily_mean, {baseline}) AS uplift")
