"""Demand modelling queries, each taking a SparkSession and an input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthloom.plans.demand import cycle, labels, models
from monthloom.plans.demand.models import DemandWarehouse
from monthloom.plans.incidents.ingest import DEFAULT_MONTHS
from monthloom.plans.incidents.views import IncidentViews
from monthloom.plans.incidents.warehouse import IncidentWarehouse
from monthloom.sources.inputs import Inputs


def high_demand_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90th percentile of daily incidents per canton and weekday on training data."""
    return labels.thresholds(_load_panel(spark, data_dir))


def high_demand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label high demand three and seven days ahead, with a time-based train/test split."""
    return labels.labels(_load_panel(spark, data_dir))


def high_demand_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the persistence baseline, which predicts high demand whenever today's is high."""
    return labels.backtest_baseline(_load_panel(spark, data_dir))


def high_demand_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the high-demand models; return their probabilities for the test set."""
    holidays_df = Inputs(spark, data_dir)["public_holidays"]
    return models.train_classifier(
        _load_panel(spark, data_dir), holidays_df, DemandWarehouse(spark)
    )


def high_demand_score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cantons by their risk of upcoming high demand as of the latest panel day."""
    holidays_df = Inputs(spark, data_dir)["public_holidays"]
    return models.score_latest(
        _load_panel(spark, data_dir), holidays_df, DemandWarehouse(spark)
    )


def high_demand_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier with the baseline on held-out data and report whether to use it."""
    holidays_df = Inputs(spark, data_dir)["public_holidays"]
    return models.build_model_report(
        _load_panel(spark, data_dir), holidays_df, DemandWarehouse(spark)
    )


def high_demand_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the existing raw data, then ingest the new month, score again and backfill outcomes."""
    inputs = Inputs(spark, data_dir)
    warehouse = IncidentWarehouse(spark).start_from(inputs)
    cycle.refresh_and_score(inputs, warehouse, stop_on_failure=False)
    period = f"{DEFAULT_MONTHS.last:%Y-%m}"
    return cycle.run_monthly_cycle(inputs, warehouse, period, stop_on_failure=False)


def canton_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each canton's incident count three and seven days ahead on the test set."""
    holidays_df = Inputs(spark, data_dir)["public_holidays"]
    return models.forecast_volumes(
        _load_panel(spark, data_dir), holidays_df, DemandWarehouse(spark)
    )


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return IncidentViews(Inputs(spark, data_dir)).volumes()
