"""Training, persistence and scoring of the Spark ML demand models, one per horizon."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthloom.operators.calendar import DaySpan
from monthloom.plans.demand import labels, metrics
from monthloom.plans.demand.features import (
    HIGH_DEMAND_FEATURES,
    VOLUME_FEATURES,
    examples,
)
from monthloom.plans.demand.labels import HORIZONS, TEST_ROW_FILTER, TRAIN_END
from monthloom.session import run_concurrently
from monthloom.sources.scratch import checkpoint, materialize
from monthloom.sources.table import Table
from monthloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Fallback when there is no training data: 10% of days are expected to exceed the 90th percentile.
DEFAULT_BASE_RATE = 0.1


class DemandWarehouse(Warehouse):
    """Tables for scores, metrics and fitted thresholds, whose properties reference the models."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.thresholds = self.declare("high_demand_thresholds")
        self.scores = self.declare("high_demand_scores", "fecha")
        self.classifier_log = self.declare("high_demand_quality_log")
        self.forecast_log = self.declare("volume_forecast_error_log")

    def model_path(self, model_id: str, horizon: int) -> str:
        """Return the path of the saved model for a training run and horizon."""
        return f"{self.folder}/high_demand_models/{model_id}/{horizon}_days"


@dataclass(frozen=True)
class HighDemandModel:
    """Predicts whether a canton's demand will exceed its threshold.

    If a horizon's training data doesn't contain both classes, no regression is fitted and its
    predictions fall back to the base rate.
    """

    train_end: date
    thresholds: DataFrame
    base_rates: Mapping[int, float]
    regressions: Mapping[int, LogisticRegressionModel]

    @classmethod
    def fit(
        cls, examples_df: DataFrame, thresholds_df: DataFrame, train_end: date
    ) -> HighDemandModel:
        """Fit on the training split of ``examples_df``, which was built with ``thresholds_df``."""
        train_df = examples_df.filter("split = 'train' AND label IS NOT NULL")
        positive_rates = dict(train_df.groupBy("horizon").avg("label").collect())
        trainable_horizons = [
            horizon for horizon, rate in positive_rates.items() if 0 < rate < 1
        ]

        def fit_horizon(horizon: int) -> LogisticRegressionModel:
            estimator = LogisticRegression(
                regParam=1e-3, tol=1e-4, probabilityCol="chances"
            )
            return estimator.fit(train_df.filter(f"horizon = {horizon}"))

        models = run_concurrently(
            examples_df.sparkSession,
            *(partial(fit_horizon, h) for h in trainable_horizons),
        )
        base_rates = dict.fromkeys(HORIZONS, DEFAULT_BASE_RATE) | positive_rates
        return cls(
            train_end, thresholds_df, base_rates, dict(zip(trainable_horizons, models))
        )

    def save(self, warehouse: DemandWarehouse) -> None:
        """Save the regressions to a new folder, then publish them by overwriting the thresholds."""
        model_id = uuid4().hex
        save_tasks = (
            partial(regression.save, warehouse.model_path(model_id, horizon))
            for horizon, regression in self.regressions.items()
        )
        run_concurrently(warehouse.spark, *save_tasks)
        warehouse.thresholds.overwrite(
            self.thresholds,
            train_end=str(self.train_end),
            features=list(HIGH_DEMAND_FEATURES),
            base_rates=self.base_rates,
            model_id=model_id,
            horizons=list(self.regressions),
        )

    @classmethod
    def load(cls, warehouse: DemandWarehouse) -> HighDemandModel:
        """Load the most recently saved model."""
        metadata = warehouse.thresholds.properties()
        if metadata.get("features") != list(HIGH_DEMAND_FEATURES):
            raise ValueError(
                f"{warehouse.folder} has no model for the present features; train one"
            )
        paths = [
            warehouse.model_path(metadata["model_id"], horizon)
            for horizon in metadata["horizons"]
        ]
        load_tasks = (partial(LogisticRegressionModel.load, path) for path in paths)
        return cls(
            date.fromisoformat(metadata["train_end"]),
            warehouse.thresholds.read(),
            {int(horizon): rate for horizon, rate in metadata["base_rates"].items()},
            dict(
                zip(
                    metadata["horizons"], run_concurrently(warehouse.spark, *load_tasks)
                )
            ),
        )

    def examples(self, panel_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
        """Build examples using the features, thresholds and split this model was trained with."""
        return examples(
            panel_df, self.thresholds, holidays_df, self.train_end, HIGH_DEMAND_FEATURES
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and the horizon's ``base_rate`` to each example."""
        return reduce(
            DataFrame.union, (self._predict(df, horizon) for horizon in HORIZONS)
        )

    def _predict(self, df: DataFrame, horizon: int) -> DataFrame:
        base_rate = F.lit(self.base_rates[horizon])
        df = df.filter(f"horizon = {horizon}").withColumn("base_rate", base_rate)
        if horizon not in self.regressions:
            return df.selectExpr("*", "base_rate AS probability")
        scored_df = self.regressions[horizon].transform(df)
        return scored_df.select(
            *df.columns, vector_to_array("chances")[1].alias("probability")
        )


def train_classifier(
    panel_df: DataFrame,
    holidays_df: DataFrame,
    warehouse: DemandWarehouse,
    train_end: date = TRAIN_END,
) -> DataFrame:
    """Fit and save thresholds and models, log their metrics, and return the scored test rows."""
    thresholds_df = materialize(labels.thresholds(panel_df, train_end))
    examples_df = checkpoint(
        examples(panel_df, thresholds_df, holidays_df, train_end, HIGH_DEMAND_FEATURES)
    )
    model = HighDemandModel.fit(examples_df, thresholds_df, train_end)
    scored_df = model.predict(examples_df.filter(TEST_ROW_FILTER))
    run_concurrently(
        warehouse.spark,
        lambda: model.save(warehouse),
        lambda: _log(metrics.evaluate_classifier(scored_df), warehouse.classifier_log),
    )
    return scored_df.select(
        "canton_codigo", "fecha", "horizon", "target_date", "label", "probability"
    )


def load_or_train_model(
    panel_df: DataFrame, holidays_df: DataFrame, warehouse: DemandWarehouse
) -> HighDemandModel:
    """Load the saved model, first training one on ``panel_df`` if none exists."""
    if not warehouse.thresholds.exists():
        train_classifier(panel_df, holidays_df, warehouse)
    return HighDemandModel.load(warehouse)


def score_latest(
    panel_df: DataFrame, holidays_df: DataFrame, warehouse: DemandWarehouse
) -> DataFrame:
    """Rank cantons by risk as of the panel's latest day, overwriting that day's stored scores.

    The outcomes, ``n_target`` and ``label``, are null until ``backfill_score_outcomes`` fills them.
    """
    model = load_or_train_model(panel_df, holidays_df, warehouse)
    as_of_date = DaySpan.of(panel_df, "fecha").last
    examples_df = model.examples(panel_df, holidays_df)
    risk_window = "PARTITION BY horizon ORDER BY probability DESC, canton_codigo"
    scores_df = model.predict(
        checkpoint(examples_df.filter(f"fecha = DATE'{as_of_date}'"))
    ).selectExpr(
        "canton_codigo",
        "horizon",
        "fecha",
        "target_date",
        "p90",
        "probability",
        f"row_number() OVER ({risk_window}) AS risk_rank",
        "n_target",
        "label",
    )
    warehouse.scores.replace_periods(scores_df, [as_of_date])
    return warehouse.scores.read([as_of_date]).drop("n_target", "label")


def backfill_score_outcomes(
    panel_df: DataFrame, warehouse: DemandWarehouse
) -> DataFrame:
    """Update all stored scores with their target dates' actual counts and labels, and return them."""
    scores_df = warehouse.scores.read()
    actuals_df = panel_df.selectExpr(
        "canton_codigo", "fecha AS target_date", "n_emergencias AS n_target"
    )
    updated_df = scores_df.drop("n_target").join(
        actuals_df, ["canton_codigo", "target_date"], "left"
    )
    updated_df = updated_df.withColumn("label", F.expr("int(n_target > p90)"))
    warehouse.scores.overwrite(updated_df.select(scores_df.columns))
    return warehouse.scores.read()


def build_model_report(
    panel_df: DataFrame, holidays_df: DataFrame, warehouse: DemandWarehouse
) -> DataFrame:
    """Compare the saved model with the baseline on the model's held-out test set."""
    model = load_or_train_model(panel_df, holidays_df, warehouse)
    test_df = labels.with_baseline(
        model.examples(panel_df, holidays_df).filter(TEST_ROW_FILTER), model.thresholds
    )
    return metrics.compare_with_baseline(model.predict(checkpoint(test_df)))


def forecast_volumes(
    panel_df: DataFrame,
    holidays_df: DataFrame,
    warehouse: DemandWarehouse,
    train_end: date = TRAIN_END,
) -> DataFrame:
    """Fit a linear regression per horizon, log its test error, and return the test forecasts.

    A horizon without training rows falls back to the trailing 28-day mean.
    """
    thresholds_df = labels.thresholds(panel_df, train_end)
    examples_df = checkpoint(
        examples(panel_df, thresholds_df, holidays_df, train_end, VOLUME_FEATURES)
    )

    def forecast_horizon(horizon: int) -> DataFrame:
        labelled_df = examples_df.filter(
            f"horizon = {horizon} AND n_target IS NOT NULL"
        )
        train_df = labelled_df.filter("split = 'train'")
        test_df = labelled_df.filter("split = 'test'")
        if train_df.isEmpty():
            test_df = test_df.withColumn(
                "prediction", F.expr("coalesce(n_media_28d, n_today)")
            )
        else:
            estimator = LinearRegression(
                labelCol="n_target", solver="normal", regParam=1e-6
            )
            test_df = estimator.fit(train_df).transform(test_df)
        return test_df.selectExpr(
            "canton_codigo",
            "fecha",
            "horizon",
            "target_date",
            "n_today",
            "n_target",
            "greatest(prediction, 0) AS forecast",
        )

    forecasts_df = reduce(
        DataFrame.union,
        run_concurrently(
            warehouse.spark, *(partial(forecast_horizon, h) for h in HORIZONS)
        ),
    )
    _log(metrics.evaluate_forecasts(forecasts_df), warehouse.forecast_log)
    return forecasts_df


def _log(metrics_df: DataFrame, table: Table) -> None:
    staged = table.stage(metrics_df.withColumn("run_at", F.current_timestamp()))
    for row in table.read_draft(staged).drop("run_at").collect():
        logger.info("on held-out days: %s", row.asDict())
    table.append(staged)
