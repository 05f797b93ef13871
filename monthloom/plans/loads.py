"""Exactly-once file ingestion into a raw table, with audit logging."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthloom.operators.incremental import replace_groups
from monthloom.operators.ranking import first_per_group
from monthloom.sources.table import StagedWrite, Table

logger = logging.getLogger(__name__)

LOADED = "LOADED"


@dataclass(frozen=True)
class LoadBatch:
    """New raw ``rows``, the keys of the rows they ``replace``, and the ``files`` to log."""

    rows: DataFrame
    replace: DataFrame
    files: DataFrame

    def store(self, raw: Table, audit: Table | None = None) -> None:
        """Add a run id and load timestamp to the rows, and replace the matching rows in ``raw``.

        Audit rows are only staged; a reference to them is saved in the same commit as the raw rows.
        ``log_committed_load`` can then complete the load, in this run or the next.
        """
        run_id = F.lit(str(uuid4()))
        loaded_at = _next_load_timestamp(audit)
        staged_audit = None
        if audit is not None:
            audit_columns = {
                "ingestion_id": run_id,
                "loaded_at": loaded_at,
                "status": F.lit(LOADED),
            }
            staged_audit = audit.stage(self.files.withColumns(audit_columns)).change
        rows = self.rows.withColumns({"_loaded_at": loaded_at, "_ingestion_id": run_id})
        replace_groups(raw, rows, self.replace, last_load=staged_audit)


def log_committed_load(raw: Table, audit: Table) -> None:
    """Idempotently append the audit rows for the last load committed to ``raw``."""
    staged_audit = raw.properties().get("last_load")
    if staged_audit not in (None, audit.properties().get("last_load")):
        audit.append(
            StagedWrite(staged_audit, audit.read().schema), last_load=staged_audit
        )


def _next_load_timestamp(audit: Table | None) -> Column:
    """Return the current time, or just after the latest logged load if the local clock lags it."""
    micros = time.time_ns() // 1000
    if audit is not None:
        (latest_micros,) = (
            audit.read().selectExpr("coalesce(unix_micros(max(loaded_at)), 0)").first()
        )
        micros = max(micros, latest_micros + 1)
    return F.timestamp_micros(F.lit(micros))


def successful_loads(audit: DataFrame) -> DataFrame:
    """Return the audit rows for loads that changed the raw table."""
    return audit.filter(f"status = '{LOADED}'")


def latest_loads(audit: DataFrame, keys: Sequence[str], tie_breaker: str) -> DataFrame:
    """Return the latest successful audit row per key, breaking ties by highest ``tie_breaker``."""
    order_by = [F.desc("loaded_at"), F.desc(tie_breaker)]
    return first_per_group(successful_loads(audit), keys, order_by)


def report_outcomes(table: Table, report: DataFrame) -> Counter[str]:
    """Write the load report, then log and return its row counts by ``outcome``."""
    table.overwrite(report)
    outcomes = Counter(dict(table.read().groupBy("outcome").count().collect()))
    logger.info("load outcomes %s; details in %s", dict(outcomes), table.folder)
    return outcomes
