"""Evaluation metrics on held-out data, per horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.operators.ranking import with_global_rank


def evaluate_classifier(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and Brier score, plus the Brier score of predicting ``base_rate``."""
    ranked_df = _rank_by_probability(
        scored_df.select("horizon", "probability", "label", "base_rate")
    )
    totals_df = ranked_df.groupBy("horizon").agg(
        F.expr("count(*) AS test_rows"),
        F.expr("sum(label) AS high_days"),
        F.expr("avg(pow(probability - label, 2)) AS brier"),
        F.expr("avg(pow(base_rate - label, 2)) AS baseline_brier"),
    )
    return totals_df.join(_compute_roc_auc(ranked_df), "horizon").select(
        "horizon", "test_rows", "high_days", "auc", "brier", "baseline_brier"
    )


def compare_with_baseline(scored_df: DataFrame) -> DataFrame:
    """Compare the model's ``probability`` with the baseline's ``predicted``.

    The model gets the same number of alerts as the baseline. It is recommended if it has a higher
    AUC and at least as many true positives among those alerts.
    """
    tie_breakers = ["fecha", "canton_codigo"]
    ranked_df = _rank_by_probability(
        scored_df.select("horizon", "probability", "label", "predicted", *tie_breakers),
        *tie_breakers,
    )
    totals_df = ranked_df.groupBy("horizon").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(label) AS positives"),
        F.expr("count_if(predicted) AS alerts"),
        F.expr("count_if(predicted AND label = 1) AS baseline_hits"),
        F.expr("avg(pow(int(predicted) - label, 2)) AS baseline_brier"),
        F.expr("avg(pow(probability - label, 2)) AS model_brier"),
        F.expr("min(place) AS first_place"),
    )
    # The totals have one row per horizon, so they are safe to broadcast.
    hits_df = (
        ranked_df.join(F.broadcast(totals_df), "horizon")
        .groupBy("horizon")
        .agg(
            F.expr("count_if(label = 1 AND place < first_place + alerts) AS model_hits")
        )
    )
    recall = "try_divide(baseline_hits, positives)"
    false_positive_rate = "try_divide(alerts - baseline_hits, n_rows - positives)"
    return (
        totals_df.join(hits_df, "horizon")
        .join(_compute_roc_auc(ranked_df), "horizon")
        .selectExpr(
            "horizon",
            "n_rows",
            "positives",
            "alerts",
            "baseline_hits",
            "model_hits",
            f"(1 + {recall} - {false_positive_rate}) / 2 AS baseline_auc",
            "auc AS model_auc",
            "baseline_brier",
            "model_brier",
            "(auc > baseline_auc AND model_hits >= baseline_hits) IS TRUE AS use_model",
        )
    )


def evaluate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Compute RMSE and MAE for the forecasts and a naive baseline that predicts today's count."""
    return forecasts_df.groupBy("horizon").agg(
        F.expr("count(*) AS test_rows"),
        F.expr("sqrt(avg(pow(forecast - n_target, 2))) AS rmse"),
        F.expr("sqrt(avg(pow(n_today - n_target, 2))) AS baseline_rmse"),
        F.expr("avg(abs(forecast - n_target)) AS mae"),
        F.expr("avg(abs(n_today - n_target)) AS baseline_mae"),
    )


def _rank_by_probability(scored_df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Rank all rows by horizon, then descending probability, using a distributed sort."""
    return with_global_rank(
        scored_df, ["horizon", F.desc("probability"), *tie_breakers], "place"
    )


def _compute_roc_auc(ranked_df: DataFrame) -> DataFrame:
    """Compute ROC AUC per horizon from rank sums (Mann-Whitney U); tied pairs count as half."""
    ties_df = ranked_df.groupBy("horizon", "probability").agg(
        F.expr("double(sum(label)) AS ones"),
        F.expr("sum(1 - label) AS zeros"),
        F.expr("avg(place) AS middle"),
        F.expr("max(place) AS last"),
    )
    u_statistic = (
        "sum(ones) * max(last) - sum(ones * middle) - sum(ones) * (sum(ones) - 1) / 2"
    )
    auc = F.expr(f"try_divide({u_statistic}, sum(ones) * sum(zeros)) AS auc")
    return ties_df.groupBy("horizon").agg(auc)
