"""The full refresh: load the CSV files, build the models, check the models, validate the raw tables.

A run stops at the first failed step, with no rollback. Marts are published as soon as they are built or,
with ``check_first``, only after every check has passed (write-audit-publish).
"""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.errors import DataError
from tillhouse.ingest.inference import DECLARED_TYPES, DeclaredTypes
from tillhouse.ingest.loader import DEFAULT_FILES, ingest_folder, require_loaded
from tillhouse.plans.journal import Journal
from tillhouse.plans.warehouse import Build, Warehouse
from tillhouse.quality.model_checks import (
    failed_values,
    require_checks_passed,
    summarize_check_results,
)
from tillhouse.quality.raw_suites import (
    counted_failure_cases,
    require_suites_passed,
    validate_raw,
)
from tillhouse.sources.storage import join_path, materialize, short_lived_scratch

log = logging.getLogger(__name__)

INGEST, BUILD, MODEL_CHECKS, RAW_VALIDATION = STEPS = (
    "ingest",
    "build",
    "model_checks",
    "raw_validation",
)
PUBLISH = "publish"


class RefreshFailed(Exception):
    """Raised when a refresh fails at ``step``."""

    def __init__(self, step: str, reason: str):
        self.step = step
        super().__init__(f"refresh failed at step {step}: {reason}")


@dataclass(frozen=True)
class RefreshOptions:
    """Configuration for a refresh.

    ``retries`` is the maximum number of retries per step, counted across restarts. Within one call only
    unexpected errors are retried, after ``retry_delay`` seconds, since bad data would fail again.
    """

    files: Mapping[str, str] = field(default_factory=lambda: DEFAULT_FILES)
    declared_types: DeclaredTypes = field(default_factory=lambda: DECLARED_TYPES)
    check_first: bool = False
    last_step: str = RAW_VALIDATION
    retries: int = 2
    retry_delay: float = 0
    on_mart_written: Callable[[str], None] | None = None


@dataclass
class RefreshReport:
    """Summary of a run. ``outcomes`` holds the table loads, the build and the check results, keyed by step."""

    run_id: str
    outcomes: dict[str, Any] = field(default_factory=dict)
    failed_step: str | None = None
    reason: str | None = None

    def count_failed(self, step: str) -> int | None:
        """Return the number of failed checks or suites in a validation step, or None if the step did not run."""
        results = self.outcomes.get(step)
        return (
            None if results is None else sum(not result["passed"] for result in results)
        )

    def raise_if_failed(self) -> None:
        """Raise ``RefreshFailed`` with the failed step if the run failed."""
        if self.failed_step:
            raise RefreshFailed(self.failed_step, self.reason)


def refresh(
    csv_folder: str,
    warehouse: Warehouse,
    options: RefreshOptions = RefreshOptions(),
    run_id: str | None = None,
    label: str | None = None,
) -> RefreshReport:
    """Refresh a warehouse from a folder of CSV files. ``label`` is stored with the resulting marts.

    A failed check logs its failing values to ``warehouse.failures``, under the label or else the run ID.
    Data errors return a report with ``failed_step`` set; other errors raise ``RefreshFailed`` once retries are
    exhausted. Passing the ``run_id`` of a stopped run resumes it from its first incomplete step.
    """
    return _RefreshRun(
        csv_folder, warehouse, options, run_id or uuid.uuid4().hex, label
    ).execute()


class _RefreshRun:
    def __init__(
        self,
        csv_folder: str,
        warehouse: Warehouse,
        options: RefreshOptions,
        run_id: str,
        label: str | None,
    ):
        self.csv_folder = csv_folder
        self.warehouse = warehouse
        self.options = options
        self.label = label
        self.report = RefreshReport(run_id)
        self.outcomes = self.report.outcomes
        self.journal = Journal(
            warehouse.spark, join_path(warehouse.root, "runs", run_id)
        )

    def execute(self) -> RefreshReport:
        actions = dict(
            zip(
                STEPS,
                (self._ingest, self._build, self._check_models, self._validate_raw),
            )
        )
        steps = {
            step: actions[step]
            for step in STEPS[: STEPS.index(self.options.last_step) + 1]
        }
        if self.options.check_first and RAW_VALIDATION in steps:
            steps[PUBLISH] = self._publish
        for step, action in steps.items():
            try:
                self._complete(step, action)
            except DataError as error:
                log.error(
                    "Run %s failed at step %s: %s", self.report.run_id, step, error
                )
                self.report.failed_step, self.report.reason = step, str(error)
                break
        if BUILD not in self.outcomes:
            # Without a build, the raw tables replaced by this run have not been registered yet.
            self.warehouse.register_raw(self.warehouse.raw)
        return self.report

    def _complete(self, step: str, action: Callable[[], None]) -> None:
        if self.journal.is_finished(step):
            self.outcomes[step] = self.journal.outcome(step)
            return
        last_error = None
        while self.journal.attempts(step) <= self.options.retries:
            if last_error:
                time.sleep(self.options.retry_delay)
            log.info("Run %s starts step %s", self.report.run_id, step)
            self.journal.begin(step)
            try:
                action()
            except DataError:
                raise
            except Exception as error:
                log.warning(
                    "Step %s of run %s broke off: %s", step, self.report.run_id, error
                )
                last_error = error
            else:
                self.journal.finish(step, self.outcomes.get(step))
                return
        raise RefreshFailed(
            step, f"gave up after {self.journal.attempts(step)} attempts"
        ) from last_error

    def _ingest(self) -> None:
        loads = ingest_folder(
            self.csv_folder,
            self.warehouse.raw,
            self.options.files,
            self.options.declared_types,
        )
        self.outcomes[INGEST] = [asdict(load) for load in loads]
        require_loaded(loads)

    def _build(self) -> None:
        build = self.warehouse.build(
            label=self.label, on_written=self.options.on_mart_written
        )
        self.outcomes[BUILD] = asdict(build)
        if not self.options.check_first:
            self._publish()

    def _check_models(self) -> None:
        with short_lived_scratch(self.warehouse.spark):
            failure_cases = materialize(
                failed_values(self.warehouse.models(Build(**self.outcomes[BUILD]))),
                "failed-values",
            )
            self._keep_verdicts(
                MODEL_CHECKS,
                summarize_check_results(failure_cases),
                lambda: failure_cases,
            )
        require_checks_passed(self.outcomes[MODEL_CHECKS])

    def _validate_raw(self) -> None:
        raw_tables = dict(self.warehouse.raw)
        self._keep_verdicts(
            RAW_VALIDATION,
            validate_raw(raw_tables),
            lambda: counted_failure_cases(raw_tables),
        )
        require_suites_passed(self.outcomes[RAW_VALIDATION])

    def _keep_verdicts(
        self, step: str, results: DataFrame, get_failure_cases: Callable[[], DataFrame]
    ) -> None:
        self.outcomes[step] = [row.asDict() for row in results.collect()]
        if self.report.count_failed(step):
            self.warehouse.failures.record(
                self.label or self.report.run_id, step, get_failure_cases()
            )

    def _publish(self) -> None:
        self.warehouse.publish(Build(**self.outcomes[BUILD]))
