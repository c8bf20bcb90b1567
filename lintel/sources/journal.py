"""Persistent event log for a run: one small JSON file per event, written without a Spark job."""

import json
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from lintel.sources.files import Folder

EVENT_FILE_GLOB = "[0-9]*.json"
EVENT_SCHEMA = "job string, attempt int, outcome string, at timestamp, rows_published bigint, error string"


class Journal:
    """The event log of one run, stored under ``<target>/runs``."""

    def __init__(self, spark: SparkSession, target: str, run_id: str):
        self._spark = spark
        self._path = f"{target}/runs/run-{quote(run_id, safe='')}"
        self._folder = Folder(spark, self._path)

    def record(self, job: str, attempt: int, outcome: str, **details) -> None:
        """Append an event with the current UTC timestamp."""
        event = {
            "job": job,
            "attempt": attempt,
            "outcome": outcome,
            "at": datetime.now(UTC).isoformat(),
            **details,
        }
        self._folder.publish_text(
            f"{self._folder.count(EVENT_FILE_GLOB):06d}.json", json.dumps(event)
        )

    def events(self) -> list[dict]:
        """Return all recorded events, oldest first."""
        return [
            json.loads(self._folder.read_text(name))
            for name in self._folder.names(EVENT_FILE_GLOB)
        ]

    def read(self) -> DataFrame:
        """Read the events as a DataFrame."""
        return self._spark.read.schema(EVENT_SCHEMA).json(self._path)
