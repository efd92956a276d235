"""The run log: one entry per attempted load."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hourmesh.functions.classes import MAX_ERROR_LENGTH
from hourmesh.schemas import RUN_LOG_SCHEMA
from hourmesh.storage.files import Folder, numbered_filename


@dataclass(frozen=True)
class LogEntry:
    insertion_id: str
    command: str
    source: str
    phase: str
    window_start: date
    window_end: date | None
    rows_written: int
    status: str
    error: str | None
    started_at: datetime

    def as_record(self) -> dict:
        """Return all log columns except `run_id`, with `finished_at` set to the current time."""
        error = self.error and self.error[:MAX_ERROR_LENGTH]
        return asdict(self) | {"error": error, "finished_at": datetime.now(UTC)}


@dataclass(frozen=True)
class RunLog:
    """A log stored as one JSON file per entry, so that logging works even when Spark jobs fail."""

    spark: SparkSession
    path: str

    def create(self) -> None:
        """Create an empty log if none exists, so that other tools can read it right away."""
        folder = Folder(self.spark, self.path)
        if not folder.exists(numbered_filename(0)):
            folder.publish(numbered_filename(0), "")

    def append(self, entry: LogEntry) -> None:
        """Append an entry with the next run id."""
        folder = Folder(self.spark, self.path)
        record = entry.as_record() | {"run_id": folder.last_number() + 1}
        payload = json.dumps(record, default=lambda value: value.isoformat())
        folder.publish(numbered_filename(record["run_id"]), payload + "\n")

    def read(self) -> DataFrame:
        if Folder(self.spark, self.path).last_number() == 0:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.json(self.path, RUN_LOG_SCHEMA)
