"""The monthly pipeline, from source file ingestion to forecast scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from monthloom.plans.demand import models
from monthloom.plans.demand.models import DemandWarehouse
from monthloom.plans.incidents import ingest, job
from monthloom.plans.incidents.star import StarSettings
from monthloom.plans.incidents.warehouse import IncidentWarehouse
from monthloom.sources.inputs import Inputs


def run_monthly_cycle(
    inputs: Inputs,
    warehouse: IncidentWarehouse,
    period: str | None = None,
    settings: StarSettings = StarSettings(),
    stop_on_failure: bool = True,
    warn_only: Sequence[str] = (),
) -> DataFrame:
    """Ingest ``period`` (YYYY-MM, last month by default), then run ``refresh_and_score``.

    With ``stop_on_failure``, a missing or malformed file blocks all downstream steps.
    """
    warehouse.start_from(inputs)
    ingest.ingest_month(
        inputs["incident_files"], warehouse, period, strict=stop_on_failure
    )
    return refresh_and_score(inputs, warehouse, settings, stop_on_failure, warn_only)


def refresh_and_score(
    inputs: Inputs,
    warehouse: IncidentWarehouse,
    settings: StarSettings = StarSettings(),
    stop_on_failure: bool = True,
    warn_only: Sequence[str] = (),
) -> DataFrame:
    """Refresh the star schema and panel, score the latest day, and backfill actual outcomes.

    Returns all stored scores. Saved models are used without retraining. With ``stop_on_failure``,
    a failed check blocks the downstream layers and scoring.
    """
    panel_df = job.transform(
        inputs, warehouse, settings, stop_on_failure, warn_only
    ).rows
    demand_warehouse = DemandWarehouse(warehouse.spark, warehouse.folder)
    models.score_latest(panel_df, inputs["public_holidays"], demand_warehouse)
    return models.backfill_score_outcomes(panel_df, demand_warehouse).select(
        "canton_codigo",
        "fecha",
        "horizon",
        "target_date",
        "p90",
        "probability",
        "risk_rank",
        "n_target",
        "label",
    )
