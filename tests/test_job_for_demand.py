"""Tests for data leakage, persistence and edge cases in the demand models."""

from datetime import date

import pytest

from monthloom.plans.demand import metrics, models
from monthloom.plans.demand.features import (
    HIGH_DEMAND_FEATURES,
    VOLUME_FEATURES,
    examples,
)
from monthloom.plans.demand.labels import TRAIN_END, thresholds
from monthloom.plans.demand.models import DemandWarehouse
from monthloom.session import create_literal_df
from tests.support import assert_rows, collect_tuples


@pytest.fixture
def panel(spark):
    """Return daily counts for March to August 2025 in three cantons, one with no incidents."""
    return spark.range(3 * 184).selectExpr(
        "string(id % 3) AS canton_codigo",
        "date_add(DATE'2025-03-01', int(id DIV 3)) AS fecha",
        "(id % 3) * pmod(hash(id), 20) AS n_emergencias",
    )


@pytest.fixture
def holidays(spark):
    return create_literal_df(
        spark, [(date(2025, 5, 1), "Mayo")], "fecha date, nombre_feriado string"
    )


def test_future_counts_do_not_leak_into_features_or_thresholds(panel, holidays):
    def collect_features_through_mid_july(df):
        features = HIGH_DEMAND_FEATURES | {
            f"volume_{k}": v for k, v in VOLUME_FEATURES.items()
        }
        examples_df = examples(
            df, thresholds(df, TRAIN_END), holidays, TRAIN_END, features
        )
        history_df = examples_df.filter("fecha <= DATE'2025-07-15'").drop(
            "n_target", "label"
        )
        return history_df.orderBy("canton_codigo", "fecha", "horizon").collect()

    spike_expr = (
        "n_emergencias + IF(fecha > DATE'2025-07-15', 1000, 0) AS n_emergencias"
    )
    spiked_df = panel.selectExpr("canton_codigo", "fecha", spike_expr)
    assert collect_features_through_mid_july(
        spiked_df
    ) == collect_features_through_mid_july(panel)


def test_saved_models_reproduce_scores_and_rescoring_is_idempotent(
    spark, panel, holidays
):
    warehouse = DemandWarehouse(spark)
    score_date = "DATE'2025-08-01'"
    columns = ["canton_codigo", "horizon", "probability"]
    expected_df = models.train_classifier(panel, holidays, warehouse).filter(
        f"fecha = {score_date}"
    )
    for _ in range(2):
        models.score_latest(panel.filter(f"fecha <= {score_date}"), holidays, warehouse)
    assert_rows(
        warehouse.scores.read().select(columns),
        collect_tuples(expected_df.select(columns)),
    )
    assert_rows(warehouse.classifier_log.read().select("horizon"), [[3], [7]])


def test_models_fall_back_without_training_data(spark, panel, holidays):
    holdout_df = panel.filter(f"fecha > DATE'{TRAIN_END}'")
    warehouse = DemandWarehouse(spark)
    scores_df = models.score_latest(holdout_df, holidays, warehouse)
    assert_rows(scores_df.select("p90", "probability"), [(None, 0.1)] * 6)
    forecasts_df = models.forecast_volumes(holdout_df, holidays, warehouse)
    assert forecasts_df.filter("forecast >= 0").count() == 3 * (59 + 55)


def test_classifier_auc_gives_half_credit_for_ties(spark):
    scores = [(3, 0.9, 1, 0.5), (3, 0.5, 1, 0.5), (3, 0.5, 0, 0.5), (3, 0.1, 0, 0.5)]
    scores_df = create_literal_df(
        spark, scores, "horizon int, probability double, label int, base_rate double"
    )
    assert_rows(metrics.evaluate_classifier(scores_df), [(3, 4, 2, 0.875, 0.13, 0.25)])


def test_baseline_comparison_returns_exact_metrics(spark):
    scores = [
        (3, 0.50002, 1, False),
        (3, 0.50001, 0, True),
        (3, 0.2, 1, True),
        (3, 0.2, 0, False),
    ]
    scores += [(3, 0.1, 0, True), (7, 0.5, 0, False)]
    rows = [(*row, date(2025, 7, 1), str(index)) for index, row in enumerate(scores)]
    schema = "horizon int, probability double, label int, predicted boolean"
    scores_df = create_literal_df(
        spark, rows, f"{schema}, fecha date, canton_codigo string"
    )
    brier = (0.49998**2 + 0.50001**2 + 0.64 + 0.04 + 0.01) / 5
    assert_rows(
        metrics.compare_with_baseline(scores_df),
        [
            (3, 5, 2, 3, 1, 2, 2.5 / 6, 4.5 / 6, 0.6, brier, True),
            (7, 1, 0, 0, 0, 0, None, None, 0.0, 0.25, False),
        ],
    )
