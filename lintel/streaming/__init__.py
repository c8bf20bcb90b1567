"""Structured Streaming versions of the batch jobs.

Each job monitors an *inbox* directory for Parquet files and updates its output tables after every micro-batch. The
stream's checkpoint determines which files belong to a batch, and every write is labelled with the batch ID,
so replaying a failed batch is idempotent: it performs only the missing writes. No job uses
a watermark, so late data is never dropped and results do not depend on arrival order.
State is kept in Spark's state store, so the cost of a batch does not grow with the history.
"""

from lintel.streaming.advertising import (
    follow_spells,
    follow_weekly_report,
    ingest_reports,
    read_spells,
)
from lintel.streaming.agents import follow_credits
from lintel.streaming.hierarchy import follow_alerts
from lintel.streaming.surveys import follow_tally
from lintel.streaming.videos import follow_corrections

__all__ = [
    "follow_alerts",
    "follow_corrections",
    "follow_credits",
    "follow_spells",
    "follow_tally",
    "follow_weekly_report",
    "ingest_reports",
    "read_spells",
]
