"""Track completed steps per run date so that an interrupted run can resume."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame

from feedlens.operators.frames import create_literal_df
from feedlens.sinks.tables import OutputFolder

Step = Callable[[], DataFrame]

_STEP_LOG_SCHEMA = "run_date date, step string, attempts int, rows long"
_log = logging.getLogger(__name__)


class StepLog:
    """Runs steps and records each one only after it completes, so steps must be idempotent."""

    def __init__(self, folder: OutputFolder, run_date: date):
        self._table = folder.table(
            "finished_steps", _STEP_LOG_SCHEMA, "run_date", clustered=True
        )
        self._run_date = run_date

    def finished(self) -> DataFrame:
        return self._table.read([self._run_date])

    def finish(
        self, steps: Mapping[str, Step], max_retries: int, retry_delay: timedelta
    ) -> DataFrame:
        """Run pending steps with retries. Steps are independent, so a failure blocks no others.

        Raises an ``ExceptionGroup`` with the last error of each step that exhausted its retries.
        """
        completed = {row.step for row in self.finished().select("step").collect()}
        pending = {name: step for name, step in steps.items() if name not in completed}
        for attempt in range(1, max_retries + 2):
            errors = {
                name: self._try(name, step, attempt) for name, step in pending.items()
            }
            pending = {name: pending[name] for name, error in errors.items() if error}
            if not pending:
                return self.finished()
            if attempt <= max_retries:
                time.sleep(retry_delay.total_seconds())
        raise ExceptionGroup(
            f"gave up on {', '.join(pending)}", [errors[name] for name in pending]
        )

    def _try(self, name: str, step: Step, attempt: int) -> Exception | None:
        try:
            result = step()
            record = [(self._run_date, name, attempt, result.count())]
            self._table.append(
                create_literal_df(result.sparkSession, record, _STEP_LOG_SCHEMA)
            )
        except Exception as error:
            _log.warning("%s failed on attempt %d", name, attempt, exc_info=True)
            return error
        return None
