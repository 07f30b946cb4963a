"""Step-level checkpoints for resuming interrupted jobs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from threading import Lock

from fevercast.schemas import TableSpec
from fevercast.sinks.warehouse import Warehouse, sql_text

log = logging.getLogger(__name__)

PROGRESS_TABLE = "job_progress"
_PROGRESS_SPEC = TableSpec(
    "Its properties name the finished steps of unfinished jobs",
    {"unused": ("int", "")},
    key=(),
)


def fingerprint(settings: object) -> str:
    """Return a short, stable hash of a job's settings.

    The settings must be uniquely identified by their ``repr``, which is not the case for DataFrames.
    """
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]


class ProgressTracker:
    """Checkpoints each completed step of a job in the catalog and clears the checkpoints when the job succeeds.

    A rerun after an interruption skips the completed steps. A run after a successful one, or with different settings,
    executes every step. Steps must be idempotent, since a job can fail between a step and its checkpoint.
    """

    def __init__(self, warehouse: Warehouse, job: str, settings: object) -> None:
        warehouse.create(
            PROGRESS_TABLE, _PROGRESS_SPEC, warehouse.location(PROGRESS_TABLE)
        )
        self._sql = warehouse.spark.sql
        self._table = warehouse.qualified(PROGRESS_TABLE)
        self._prefix = f"{job}/"
        self._settings = fingerprint(settings)
        self._lock = Lock()
        properties = self._sql(f"SHOW TBLPROPERTIES {self._table}").collect()
        self._notes = {
            key: value for key, value in properties if key.startswith(self._prefix)
        }

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run and checkpoint ``action``, unless the run being resumed already completed this step."""
        key = self._prefix + name
        if self._notes.get(key) == self._settings:
            log.info("Skipping %s, which an earlier run finished", key)
            return
        action()
        with self._lock:
            self._sql(
                f"ALTER TABLE {self._table} SET TBLPROPERTIES ({sql_text(key)} = {sql_text(self._settings)})"
            )
            self._notes[key] = self._settings

    def __enter__(self) -> ProgressTracker:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None and self._notes:
            self._sql(
                f"ALTER TABLE {self._table} UNSET TBLPROPERTIES ({', '.join(map(sql_text, self._notes))})"
            )
