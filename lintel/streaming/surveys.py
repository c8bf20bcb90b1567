"""Live choice counts while surveys are open."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.plans.surveys.responses import (
    RESPONDENT_KEY,
    build_ballot,
    rejection_reason,
    parse_submissions,
)
from lintel.plans.surveys.tallies import CHOICE_KEY, explode_ballots
from lintel.session import run_concurrently
from lintel.sources.catalog import SCHEMAS, read_files, read_table
from lintel.sources.tables import Warehouse
from lintel.streaming.runner import Pace, read_inbox, run_batches
from lintel.streaming.state import enrich

BALLOT_SCHEMA = "survey_id string, ballot array<struct<question_num: string, offered: array<string>, picks: array<string>>>"
# Key prefix for rejected rows, which bypass deduplication.
REJECT_KEY_PREFIX = "-"


def compute_ballot_changes(submissions: DataFrame, surveys: DataFrame) -> DataFrame:
    """Parse submissions once into a JSON changelog of added ballots (``sign`` 1), retractions (-1) and rejects (0).

    Superseded submissions are dropped map-side. The rest are kept in the respondent's state with their batch timestamp,
    which is stable on replay. An aggregate that kept only the latest could not determine which ballot to retract.
    """
    parsed = enrich(parse_submissions(submissions), surveys, "survey_id").withColumn(
        "status", rejection_reason()
    )
    is_valid = F.col("status").isNull()
    reject_key = F.concat(F.lit(REJECT_KEY_PREFIX), F.xxhash64(*submissions.columns))
    ballot = F.to_json(F.struct("survey_id", build_ballot().alias("ballot")))
    entries = parsed.where(~is_valid | F.col("questions").isNotNull()).select(
        F.when(is_valid, F.to_json(F.struct(*RESPONDENT_KEY)))
        .otherwise(reject_key)
        .alias("voter"),
        F.coalesce(F.unix_date("create_date"), F.lit(-(2**31))).alias("day"),
        "answer_id",
        F.when(is_valid, ballot)
        .otherwise(F.to_json(F.struct(*submissions.columns, "status")))
        .alias("content"),
    )
    respondents = (
        entries.mapInPandas(_keep_latest_entries, entries.schema)
        .withColumn("batch", F.current_timestamp())
        .groupBy("voter")
        .agg(
            F.collect_list(
                F.struct(F.struct("day", "answer_id").alias("rank"), "content", "batch")
            ).alias("entries")
        )
        .withColumn("batch", F.current_timestamp())
    )
    incoming = F.filter(
        "entries", lambda entry: entry["batch"] == F.col("batch")
    ).alias("arrived")
    previous = F.array_max(
        F.filter("entries", lambda entry: entry["batch"] != F.col("batch"))
    ).alias("held")
    return (
        respondents.select("voter", incoming, previous)
        .select(F.inline(_build_signed_changes()))
        .dropna(subset="content")
    )


def follow_tally(
    spark: SparkSession,
    inbox: str,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain counts per choice over each respondent's latest submission, and quarantine invalid submissions."""
    warehouse = Warehouse(spark, target, long_running=True)
    tally = warehouse.table("live_tally")
    quarantine = warehouse.table("live_tally_rejects")

    def update_counts(changes: DataFrame, label: str) -> None:
        signed = explode_ballots(
            _parse_changes(changes.where(F.col("sign") != 0), BALLOT_SCHEMA), "sign"
        )
        picked = F.col("sign") * F.col("is_picked").cast("int")
        partials = signed.select(
            *CHOICE_KEY, F.col("sign").alias("offered"), picked.alias("picked")
        )
        if tally.exists():
            partials = partials.unionByName(tally.read())
        counts = partials.groupBy(*CHOICE_KEY).agg(
            F.sum("offered").alias("offered"), F.sum("picked").alias("picked")
        )
        tally.replace(counts.where(F.col("offered") > 0), label)

    def quarantine_rejects(changes: DataFrame, label: str) -> None:
        rejects = _parse_changes(
            changes.where(F.col("sign") == 0),
            f"{SCHEMAS['survey_answers']}, status string",
        )
        quarantine.append(rejects.drop("sign"), label)
        quarantine.fold()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            lambda: update_counts(batch_df, label),
            lambda: quarantine_rejects(batch_df, label),
        )

    pace = pace.fitted_to(read_files(spark, inbox, "survey_answers"))
    submissions = read_inbox(spark, inbox, "survey_answers", pace)
    if pace.files_per_batch < spark.sparkContext.defaultParallelism:
        # Parsing dominates the cost, and one task per file would leave cores idle.
        submissions = submissions.repartition("answer_id")
    changelog = compute_ballot_changes(
        submissions, read_table(spark, source, "surveys")
    )
    run_batches(changelog, warehouse, "tally", pace, process_batch)
    return tally.read()


def _parse_changes(changes: DataFrame, schema: str) -> DataFrame:
    return changes.select(F.from_json("content", schema).alias("row"), "sign").select(
        "row.*", "sign"
    )


def _keep_latest_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for entries in batches:
        entries = entries.sort_values(["day", "answer_id"])
        yield entries[
            entries["voter"].str.startswith(REJECT_KEY_PREFIX)
            | ~entries.duplicated("voter", keep="last")
        ]


def _build_signed_changes() -> Column:
    """Build a respondent's changes from the new entries (``arrived``) and the previous one (``held``). Null if none."""

    def build_change(entry: Column, sign: int) -> Column:
        return F.struct(entry["content"].alias("content"), F.lit(sign).alias("sign"))

    latest = F.array_max("arrived")
    previous = F.col("held")
    rejects = F.when(
        F.col("voter").startswith(REJECT_KEY_PREFIX),
        F.transform("arrived", lambda entry: build_change(entry, 0)),
    )
    return rejects.when(
        previous.isNull() | (latest["rank"] > previous["rank"]),
        F.array(build_change(latest, 1), build_change(previous, -1)),
    )
