"""Run the three recurring jobs from a single entry point that a scheduler can safely retry."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.plans.advertising.weekly import weekly_ad_report
from lintel.plans.agents.feed import agent_score_feed
from lintel.plans.hierarchy.publish import hierarchy_refresh
from lintel.sources.journal import Journal
from lintel.sources.tables import Warehouse

RECURRING_JOBS: Mapping[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "hierarchy_refresh": hierarchy_refresh,
    "agent_score_feed": agent_score_feed,
    "weekly_ad_report": weekly_ad_report,
}


def scheduled_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    run_id: str,
    stop_before: str | None = None,
) -> DataFrame:
    """Run the unfinished recurring jobs for ``run_id`` in order, and return all of the run's finished jobs.

    Every call is a new attempt, and each job's start, end and outcome are recorded in the run's journal. Failures
    are recorded and re-raised. ``stop_before`` ends the attempt before the named job runs.
    """
    journal = Journal(spark, target, run_id)
    events = journal.events()
    attempt = 1 + max((event["attempt"] for event in events), default=0)
    finished_jobs = {event["job"] for event in events if event["outcome"] == "finished"}
    for name, job in RECURRING_JOBS.items():
        if name in finished_jobs:
            continue
        if name == stop_before:
            journal.record(name, attempt, "stopped")
            break
        journal.record(name, attempt, "started")
        try:
            row_count = job(spark, source, target).count()
        except Exception as error:
            journal.record(name, attempt, "failed", error=str(error))
            raise
        journal.record(name, attempt, "finished", rows_published=row_count)
    finished_events = journal.read().filter(F.col("outcome") == "finished")
    return finished_events.select(
        "job", "rows_published", F.col("attempt").alias("finished_in_attempt")
    )


def scheduled_refresh_restart(
    spark: SparkSession, source: str, target: str | None = None, run_id: str = "drill"
) -> DataFrame:
    """Test recovery: stop the refresh after its first job, resume it, and report which attempt finished each job."""
    target = Warehouse(spark, target).path
    scheduled_refresh(spark, source, target, run_id, stop_before="agent_score_feed")
    return scheduled_refresh(spark, source, target, run_id)
