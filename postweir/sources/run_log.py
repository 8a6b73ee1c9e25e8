"""Per-run event log that tracks progress so retries can resume where a run left off."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from postweir.sources import files
from postweir.stamps import format_write_timestamp

T = TypeVar("T")
logger = logging.getLogger(__name__)

MAX_RETRIES = 2
_EVENT_SCHEMA = (
    "run string, event_no int, event string, outcome string, logged_at timestamp"
)


class RunStopped(Exception):
    """Raised when an attempt is stopped on request between steps."""


def with_retries(operation: Callable[[int], T], max_retries: int = MAX_RETRIES) -> T:
    """Call ``operation`` with the failure count so far, retrying up to ``max_retries`` times."""
    for failure_count in range(max_retries):
        try:
            return operation(failure_count)
        except Exception as error:
            logger.warning(
                "attempt %d failed and is retried: %s", failure_count + 1, error
            )
    return operation(max_retries)


class RunLog:
    """Event log for the run at ``run_time``, with one JSON file per event under ``<out>/runs``."""

    def __init__(self, spark: SparkSession, out: str, run_time: datetime) -> None:
        self._spark = spark
        self._run = format_write_timestamp(run_time)
        self._folder = f"{out}/runs/{self._run}"

    def events(self) -> list[str]:
        """Return the event names recorded across all attempts, in order."""
        file_names = files.list_folder(self._spark, self._folder)
        return [name.removesuffix(".json").partition("-")[2] for name in file_names]

    def outcome_of(self, event: str) -> str | None:
        """Return the outcome recorded for the first occurrence of ``event``."""
        path = self._path(self.events().index(event) + 1, event)
        return json.loads(files.read_text(self._spark, path))["outcome"]

    def record(self, event: str, outcome: str | None = None) -> None:
        """Append an event to the log."""
        event_no = len(self.events()) + 1
        entry = {
            "run": self._run,
            "event_no": event_no,
            "event": event,
            "outcome": outcome,
            "logged_at": datetime.now(timezone.utc).isoformat(),
        }
        files.write_text_atomically(
            self._spark, self._path(event_no, event), json.dumps(entry)
        )
        logger.info("run %s: %s %s", self._run, event, outcome or "")

    @contextmanager
    def attempt(self) -> Iterator[None]:
        """Record a ``started`` event on entry and a ``failed`` event if the block raises."""
        self.record("started")
        try:
            yield
        except Exception as error:
            self.record("failed", type(error).__name__)
            raise

    def _path(self, event_no: int, event: str) -> str:
        return f"{self._folder}/{event_no:06d}-{event}.json"


def read_run_events(spark: SparkSession, out: str) -> DataFrame:
    """Read the events of all runs that wrote to ``out``."""
    return spark.read.schema(_EVENT_SCHEMA).json(
        f"{out}/runs", recursiveFileLookup=True
    )
