"""Detect incompletely published months by comparing incident volumes with their medians.

After the first aggregation there is one row per month and service, so window sizes are bounded
by the calendar and the service catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.functions.text import concat_sorted
from monthloom.plans.incidents.cleaning import CountBy


@dataclass(frozen=True)
class CoverageLimits:
    """Ratio-to-median thresholds below which a month's total or per-service count is flagged.

    Services with a median below ``min_service_median`` are ignored as too noisy.
    """

    min_total_ratio: float = 0.8
    min_service_ratio: float = 0.3
    min_service_median: float = 1000


def build_service_month_grid(count_by: CountBy, services: DataFrame) -> DataFrame:
    """Return each service's count and ratio to its median for every month that has incidents."""
    monthly_counts = (
        count_by("source_period", "servicio_id")
        .groupBy("source_period")
        .agg(
            F.expr(
                "map_from_entries(collect_list((servicio_id, n_emergencias))) AS counts"
            )
        )
    )
    service_array = services.selectExpr(
        "collect_list((servicio_id, servicio_nombre))"
    ).scalar()
    median = F.expr("median(n_emergencias) OVER (PARTITION BY servicio_id)")
    return (
        monthly_counts.withColumn("listed", service_array)
        .selectExpr("source_period", "counts", "inline(listed)")
        .selectExpr(
            "source_period",
            "servicio_id",
            "servicio_nombre",
            "coalesce(counts[servicio_id], 0) AS n_emergencias",
        )
        .withColumn("mediana_servicio", median)
        .withColumn("ratio_servicio", F.try_divide("n_emergencias", "mediana_servicio"))
    )


def compute_monthly_coverage(
    count_by: CountBy, services: DataFrame, limits: CoverageLimits = CoverageLimits()
) -> DataFrame:
    """Flag months in which the total, or any high-volume service, falls well below its median.

    The flag is null, not false, if the total passes but no service reaches ``min_service_median``.
    """
    is_high_volume = f"mediana_servicio >= {limits.min_service_median}"
    is_below_limit = f"{is_high_volume} AND ratio_servicio < {limits.min_service_ratio}"
    monthly_stats = (
        build_service_month_grid(count_by, services)
        .groupBy("source_period")
        .agg(
            F.expr("sum(n_emergencias) AS total"),
            F.expr(f"min(IF({is_high_volume}, ratio_servicio, NULL)) AS lowest"),
            concat_sorted(
                F.expr(f"IF({is_below_limit}, servicio_nombre, NULL)"), ", "
            ).alias("collapsed"),
        )
    )
    is_suspicious = (
        f"ratio < {limits.min_total_ratio} OR lowest < {limits.min_service_ratio}"
    )
    with_ratio = monthly_stats.selectExpr(
        "*", "try_divide(total, median(total) OVER ()) AS ratio"
    )
    return with_ratio.orderBy("source_period").selectExpr(
        "source_period",
        "total AS total_emergencias",
        "round(ratio, 3) AS ratio_total",
        "round(lowest, 3) AS ratio_min_servicio",
        "collapsed AS servicios_bajo_umbral",
        f"{is_suspicious} AS cobertura_sospechosa",
    )
