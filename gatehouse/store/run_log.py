"""Persistent run log with the start time, end time, outcome and metrics of every step."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from gatehouse.store.files import Folder

logger = logging.getLogger(__name__)

ENTRY_SCHEMA = (
    "run_id string, step string, started_at timestamp, ended_at timestamp, outcome string, "
    "details map<string, string>"
)


def _time_sortable_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Run:
    """Log for a single run, stored as a folder with one small JSON file per entry."""

    def __init__(self, log_folder: Folder, run_id: str):
        self.id = run_id
        self.folder = log_folder / run_id

    @contextmanager
    def step(self, name: str) -> Iterator[dict]:
        """Log the outcome of a `with` block, along with any metrics it adds to the yielded dictionary."""
        started_at = datetime.now(UTC)
        details: dict = {}
        try:
            yield details
        except Exception as error:
            self.record(name, "failed", details | {"error": repr(error)}, started_at)
            raise
        self.record(name, "succeeded", details, started_at)

    @contextmanager
    def job(self, name: str) -> Iterator[dict]:
        """Like `step`, but also log the start immediately so a killed job still appears in the log."""
        self.record(name, "started")
        with self.step(name) as details:
            yield details

    def record(
        self,
        step: str,
        outcome: str,
        details: dict | None = None,
        started_at: datetime | None = None,
    ) -> None:
        now = datetime.now(UTC)
        entry = {
            "run_id": self.id,
            "step": step,
            "started_at": (started_at or now).isoformat(),
            "ended_at": None if outcome == "started" else now.isoformat(),
            "outcome": outcome,
            "details": details or {},
        }
        level = logging.ERROR if outcome == "failed" else logging.INFO
        logger.log(level, "%s: %s %s %s", self.id, step, outcome, details or "")
        self.folder.write_text(
            f"{_time_sortable_name()}.json", json.dumps(entry, default=str)
        )

    def succeeded_steps(self) -> set[str]:
        entries = (
            json.loads(self.folder.read_text(name))
            for name in self.folder.glob("*.json")
        )
        return {entry["step"] for entry in entries if entry["outcome"] == "succeeded"}


class RunLog:
    """Log of all runs for a warehouse."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def new_run(self, job_name: str) -> Run:
        return Run(self.folder, f"{job_name}-{_time_sortable_name()}")

    def last_run(self, job_name: str) -> Run | None:
        run_ids = self.folder.glob(f"{job_name}-*")
        return Run(self.folder, run_ids[-1]) if run_ids else None

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(ENTRY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.json(self.folder.path)
