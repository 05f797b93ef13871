"""Quality gate that validates each layer of a job before the next layer is built."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from fnmatch import fnmatchcase
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import functions as F

from monthloom.errors import QualityError
from monthloom.operators.checks import (
    ERROR,
    WARN,
    Check,
    QueryCheck,
    Tables,
    count_violations,
    build_results_table,
)
from monthloom.operators.counts import find_unreconciled_periods
from monthloom.sources.table import Table

logger = logging.getLogger(__name__)

LAYERS = RAW, SILVER, FACT = "raw", "silver", "fact"

LAYER_RECONCILIATION_CHECK = QueryCheck(
    "raw",
    "layers_reconcile",
    "_source_period",
    lambda tables: find_unreconciled_periods(
        tables["raw"], tables["silver"], tables["quarantine"]
    ),
)


class QualityGate:
    """Runs a job's data quality checks layer by layer.

    In ``strict`` mode, a failed error-level check stops the job after its layer. Otherwise, checks
    run in the background while the job continues. Checks whose names match a ``warn_only`` pattern,
    such as ``raw.*``, are downgraded to warnings. Results are appended to ``log_table`` when the
    ``with`` block exits, even on an exception.
    """

    def __init__(
        self,
        checks: Sequence[Check],
        log_table: Table,
        strict: bool = True,
        warn_only: Sequence[str] = (),
    ) -> None:
        def apply_warn_only(check: Check) -> Check:
            is_warn_only = any(
                fnmatchcase(str(check), pattern) for pattern in warn_only
            )
            return replace(check, severity=WARN) if is_warn_only else check

        self._checks = list(map(apply_warn_only, checks))
        self._log = log_table
        self._strict = strict
        self._pool = ThreadPoolExecutor(len(LAYERS))
        self._tested: dict[str, Future[dict[Check, int]]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._pool.shutdown()
        violations = {
            c: n for future in self._tested.values() for c, n in future.result().items()
        }
        if violations:
            results = build_results_table(self._log.spark, self._checks, violations)
            self._log.append(
                results.coalesce(1).withColumn("run_at", F.current_timestamp())
            )

    def test(self, layer: str, tables: Tables) -> None:
        """Run the checks for one of ``LAYERS``. In strict mode, errors raise ``QualityError``."""
        count_fn = inheritable_thread_target(self._log.spark)(self._count)
        self._tested[layer] = self._pool.submit(count_fn, layer, tables)
        if self._strict:
            violations = self._tested[layer].result()
            if failed := [
                str(c)
                for c in self._checks
                if violations.get(c) and c.severity == ERROR
            ]:
                raise QualityError(f"failed checks: {', '.join(failed)}")

    def outcome(self, layer: str) -> tuple[str, int | None]:
        """Return the status (pass, warn, fail or skipped) and violation count (None if skipped)."""
        if layer not in self._tested:
            return "skipped", None
        violations = self._tested[layer].result()
        severities = {check.severity for check, n in violations.items() if n}
        status = "fail" if ERROR in severities else "warn" if severities else "pass"
        return status, sum(violations.values())

    def _count(self, layer: str, tables: Tables) -> dict[Check, int]:
        checks = [check for check in self._checks if _get_check_layer(check) == layer]
        violations = count_violations(self._log.spark, checks, tables)
        for check in filter(violations.get, checks):
            logger.warning(
                "%s check %s has %d violations",
                check.severity,
                check,
                violations[check],
            )
        return violations


def _get_check_layer(check: Check) -> str:
    """Return the layer after which all of the check's input tables are available."""
    if (
        check.table in ("silver", "quarantine", "coverage")
        or check.name == LAYER_RECONCILIATION_CHECK.name
    ):
        return SILVER
    return RAW if check.table == "raw" else FACT
