"""High-demand thresholds, labels and the time-based train/test split.

``panel_df`` is the canton-by-day panel, or any dense DataFrame with its keys and ``n_emergencias``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.functions.dates import iso_weekday
from monthloom.functions.numbers import safe_divide
from monthloom.operators.panel import with_time_features
from monthloom.plans.incidents.panel import TIME_FEATURES

TRAIN_END = date(2025, 6, 30)
HORIZONS = TIME_FEATURES.leads
CANTON_WEEKDAY_KEYS = ["canton_codigo", "dia_semana"]
TEST_ROW_FILTER = "split = 'test' AND label IS NOT NULL"


def thresholds(panel_df: DataFrame, train_end: date = TRAIN_END) -> DataFrame:
    """Compute the exact 90th percentile of daily incidents per canton and weekday on training data.

    Each group has one value per week. Interpolating the 90th percentile between integer counts
    always gives a multiple of 0.1, so the decimal cast is exact.
    """
    train_df = panel_df.filter(f"fecha <= DATE'{train_end}'")
    return train_df.groupBy(
        "canton_codigo", iso_weekday("fecha").alias("dia_semana")
    ).agg(
        F.expr("count(*) AS n_days"),
        F.expr("CAST(percentile(n_emergencias, 0.9) AS decimal(20,1)) AS p90"),
    )


def build_horizon_rows(panel_df: DataFrame, train_end: date = TRAIN_END) -> DataFrame:
    """Build one row per canton, day and horizon, with point-in-time features and the target.

    ``level`` is the canton's expanding daily mean. ``n_target`` is null where ``target_date`` is
    past the end of the panel, and ``dia_semana`` is the target's weekday. Rows dated in the
    training period with a target after it belong to neither train nor test.
    """
    level_sql = (
        "avg(n_emergencias) OVER (PARTITION BY canton_codigo ORDER BY fecha) AS level"
    )
    counts_df = panel_df.selectExpr(
        "canton_codigo", "fecha", "n_emergencias", level_sql
    )
    targets_sql = ", ".join(
        f"{days}, {TIME_FEATURES.lead_name.format(days)}" for days in HORIZONS
    )
    split_sql = f"""
        CASE WHEN target_date <= DATE'{train_end}' THEN 'train'
        WHEN fecha > DATE'{train_end}' THEN 'test' ELSE 'gap' END"""
    return (
        with_time_features(
            counts_df, "canton_codigo", "fecha", "n_emergencias", TIME_FEATURES
        )
        .selectExpr(
            "canton_codigo",
            "fecha",
            "n_emergencias AS n_today",
            "n_media_7d",
            "n_media_28d",
            "level",
            f"stack({len(HORIZONS)}, {targets_sql}) AS (horizon, n_target)",
        )
        .withColumn("target_date", F.date_add("fecha", "horizon"))
        .withColumns(
            {"dia_semana": iso_weekday("target_date"), "split": F.expr(split_sql)}
        )
    )


def with_label(df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the target weekday's threshold and ``label``, null if the target or ``p90`` is missing."""
    joined_df = df.join(thresholds_df, CANTON_WEEKDAY_KEYS, "left")
    return joined_df.withColumn("label", F.expr("int(n_target > p90)"))


def labels(panel_df: DataFrame, train_end: date = TRAIN_END) -> DataFrame:
    """Label each canton, day and horizon by whether the target day exceeds its threshold."""
    labelled_df = with_label(
        build_horizon_rows(panel_df, train_end), thresholds(panel_df, train_end)
    )
    return labelled_df.filter("label IS NOT NULL").select(
        "canton_codigo",
        "fecha",
        "horizon",
        "target_date",
        "n_target",
        "p90",
        "label",
        "split",
    )


def with_baseline(df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add ``predicted``: whether the current day's count exceeds the threshold for its weekday."""
    today_thresholds_df = thresholds_df.selectExpr(
        "canton_codigo", "dia_semana", "p90 AS p90_today"
    )
    return (
        df.withColumn("dia_semana", iso_weekday("fecha"))
        .join(today_thresholds_df, CANTON_WEEKDAY_KEYS, "left")
        .withColumn("predicted", F.expr("(n_today > p90_today) IS TRUE"))
    )


def backtest_baseline(panel_df: DataFrame, train_end: date = TRAIN_END) -> DataFrame:
    """Compute the persistence baseline's confusion matrix, precision and recall on the test set."""
    thresholds_df = thresholds(panel_df, train_end)
    labelled_df = with_label(build_horizon_rows(panel_df, train_end), thresholds_df)
    confusion_df = (
        with_baseline(labelled_df.filter(TEST_ROW_FILTER), thresholds_df)
        .groupBy("canton_codigo", "horizon")
        .agg(
            F.expr("count_if(predicted AND label = 1) AS true_positives"),
            F.expr("count_if(predicted AND label = 0) AS false_positives"),
            F.expr("count_if(NOT predicted AND label = 1) AS false_negatives"),
            F.expr("count_if(NOT predicted AND label = 0) AS true_negatives"),
        )
    )
    return confusion_df.withColumns(
        {
            "precision": safe_divide(
                "true_positives", "true_positives + false_positives"
            ),
            "recall": safe_divide("true_positives", "true_positives + false_negatives"),
        }
    )
