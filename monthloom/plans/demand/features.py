"""Model features: the daily count, trailing means, thresholds and target-date calendar effects.

To prevent leakage, no feature uses counts dated after the row's day, or the coverage flag, which
is computed from whole months.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.plans.demand.labels import build_horizon_rows, with_label
from monthloom.plans.incidents.star import holiday_flags

# Weight, in days, of the long-run mean used to smooth trailing means in low-volume cantons.
_PRIOR_DAYS = 28

# Calendar features of the target date, with a regular Monday as the reference category.
_CALENDAR_FEATURES = {
    **{f"weekday_{weekday}": f"int(dia_semana = {weekday})" for weekday in range(2, 8)},
    "holiday": "int(es_feriado IS TRUE)",
    "eve": "int(es_vispera_feriado IS TRUE)",
    "day_after": "int(es_post_feriado IS TRUE)",
    "season_sin": "sin(2 * pi() * dayofyear(target_date) / 365.25D)",
    "season_cos": "cos(2 * pi() * dayofyear(target_date) / 365.25D)",
}


def _tail_score_sql(mean_sql: str) -> str:
    """Return SQL for the z-score of a Poisson count with the given mean exceeding ``p90``.

    Uses the Wilson-Hilferty approximation, which holds even for means far below 1. It puts
    cantons of all sizes on one scale so they can share a model. A canton without a threshold
    is scored as if it had no incidents in the training period.
    """
    min_count = "double(floor(coalesce(double(p90), 0)) + 1)"
    return f"3 * sqrt({min_count}) * (cbrt(({mean_sql}) / {min_count}) - 1 + 1 / (9 * {min_count}))"


def _recent_level_sql(days: int) -> str:
    trailing_mean = f"coalesce(n_media_{days}d, level)"
    return f"({days} * {trailing_mean} + {_PRIOR_DAYS} * level) / {days + _PRIOR_DAYS}"


HIGH_DEMAND_FEATURES = {
    "usual_tail": _tail_score_sql("level"),
    "month_tail": _tail_score_sql(_recent_level_sql(28)),
    "quietness": "least(ln(level + 0.001D), 0)",
    # The same relative increase spans more standard deviations in a higher-volume canton.
    **{name: f"{sql} * sqrt(level)" for name, sql in _CALENDAR_FEATURES.items()},
}

VOLUME_FEATURES = {
    "usual": "level",
    "last_month": "coalesce(n_media_28d, level)",
    "last_week": "coalesce(n_media_7d, level)",
    "today": "n_today",
    **{name: f"{sql} * level" for name, sql in _CALENDAR_FEATURES.items()},
}


def examples(
    panel_df: DataFrame,
    thresholds_df: DataFrame,
    holidays_df: DataFrame,
    train_end: date,
    features: Mapping[str, str],
) -> DataFrame:
    """Build one example per canton, day and horizon, with its split, targets and feature vector."""
    calendar_df = holiday_flags(holidays_df).withColumnRenamed("fecha", "target_date")
    features_sql = ", ".join(f"double({sql})" for sql in features.values())
    return (
        with_label(build_horizon_rows(panel_df, train_end), thresholds_df)
        .join(calendar_df, "target_date", "left")
        .select(
            "canton_codigo",
            "fecha",
            "horizon",
            "target_date",
            "split",
            "n_today",
            "n_media_28d",
            "n_target",
            "p90",
            "label",
            array_to_vector(F.expr(f"array({features_sql})")).alias("features"),
        )
    )
