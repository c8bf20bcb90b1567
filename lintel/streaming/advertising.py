"""Streaming jobs for hit reports: exactly-once ingestion, the weekly report and advertising spells.

Each job deduplicates its input across micro-batches and updates the stored results incrementally, so no batch rereads
earlier reports.
"""

from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import unpadded
from lintel.operators.timeline import merge_spans
from lintel.plans.advertising.activity import (
    DISTRICT_WEEK,
    raw_reports,
    measure_aggregates,
    read_districts,
)
from lintel.session import create_literal_df, run_concurrently
from lintel.sources.catalog import read_files
from lintel.sources.scratch import materialize
from lintel.sources.tables import Table, Warehouse
from lintel.streaming.runner import Pace, read_inbox, run_batches
from lintel.streaming.state import enrich, deduplicate_stream

DAILY_MEASURES = ("reports", "hits", "late_reports")
LATENESS_THRESHOLD = timedelta(hours=24)
SPELL_GAP = timedelta(days=7)
SPELLS_TABLE = "advertising_spells"


def ingest_reports(
    spark: SparkSession, inbox: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest reports exactly once, partitioned by date, and quarantine those with no timestamp. Return daily totals.

    Totals are accumulated as each batch is written, so the table is read back only if a previous run also wrote to it.
    """
    warehouse = Warehouse(spark, target, long_running=True)
    table = warehouse.table("reports", partition_by="report_date")
    quarantine = warehouse.table("untimed_reports")
    start_version = table.version_count()
    added_totals = defaultdict(Counter)

    def append_and_compact(target_table: Table, df: DataFrame, label: str) -> None:
        target_table.append(df, label)
        target_table.fold()

    def accumulate_totals(valid_df: DataFrame) -> None:
        # Collect dates as epoch days because Spark supports a wider date range than Python.
        for row in (
            _compute_daily_totals(valid_df)
            .withColumn("day", F.unix_date("report_date"))
            .collect()
        ):
            added_totals[row.day].update({name: row[name] for name in DAILY_MEASURES})

    def process_batch(batch_df: DataFrame, label: str) -> None:
        append_and_compact(quarantine, batch_df.filter(F.col("ts").isNull()), label)
        valid_df = batch_df.filter(F.col("ts").isNotNull()).withColumn(
            "report_date", F.to_date("ts")
        )
        actions = [
            lambda: append_and_compact(
                table,
                valid_df.repartition("report_date", F.shiftright("report_id", 20)),
                label,
            )
        ]
        if not table.has(label):
            actions.append(lambda: accumulate_totals(valid_df))
        run_concurrently(spark, *actions)

    pace = pace.fitted_to(read_files(spark, inbox, "posts"))
    deduplicated = deduplicate_stream(read_inbox(spark, inbox, "posts", pace))
    run_batches(
        deduplicated, warehouse, "ingest", pace, process_batch, first_write=quarantine
    )
    return _get_stored_totals(table, start_version, added_totals)


def follow_weekly_report(
    spark: SparkSession,
    inbox: str,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally maintain exact weekly measures per district.

    Each report yields two facts: its hit count, and that its advertisement ran in that district and week. Facts are
    deduplicated, so each is counted only on first arrival.
    """
    warehouse = Warehouse(spark, target, long_running=True)
    report = warehouse.table("live_weekly_totals")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        partials = batch_df.drop("id")
        if report.exists():
            partials = partials.unionByName(report.read().drop("hit_rate"))
        # With coalesce(1), the single write task would also build the hash table for every partition.
        report.replace(
            partials.groupBy(*DISTRICT_WEEK)
            .agg(*measure_aggregates(F.sum("ads")))
            .repartition(1),
            label,
        )

    backlog = read_files(spark, inbox, "posts").select(unpadded("centabldg"))
    pace = pace.fitted_to(backlog)
    hit_reports = raw_reports(
        read_inbox(spark, inbox, "posts", pace), unpadded("centabldg")
    )
    enriched = enrich(
        hit_reports, materialize(read_districts(spark, source)), "centabldg", backlog
    )
    stacked_facts = F.stack(
        F.lit(2),
        "report_id",
        F.lit(0),
        "hits",
        "ad_id",
        F.lit(1),
        F.lit(0).cast("long"),
    )
    facts = enriched.select(*DISTRICT_WEEK, stacked_facts.alias("id", "ads", "hits"))
    run_batches(
        deduplicate_stream(facts),
        warehouse,
        "weekly",
        pace,
        process_batch,
        only_write=report,
    )
    return report.read()


def follow_spells(
    spark: SparkSession, inbox: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Sessionize each unit's reports into spells with gaps of at most seven days. A late report may merge two spells.

    Each batch appends the spells of its own reports. These are merged with existing spells during compaction and
    when the stream ends. While the stream is running, ``read_spells`` merges them on read.
    """
    warehouse = Warehouse(spark, target, long_running=True)
    spells = warehouse.table(SPELLS_TABLE)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        spells.append(_merge_into_spells(_compute_daily_spans(batch_df)), label)
        spells.fold(_merge_into_spells)

    pace = pace.fitted_to(read_files(spark, inbox, "posts"))
    valid_df = read_inbox(spark, inbox, "posts", pace).dropna(subset=["cuntcode", "ts"])
    deduplicated = deduplicate_stream(
        valid_df.select(
            "report_id", "cuntcode", "ts", F.zeroifnull("hits").alias("hits")
        )
    )
    run_batches(
        deduplicated, warehouse, "spells", pace, process_batch, only_write=spells
    )
    return _with_is_current(spells.replace(_merge_into_spells(spells.read())))


def read_spells(spark: SparkSession, target: str) -> DataFrame:
    """Return merged spells. ``is_current`` flags those ending within seven days of the latest report of any unit."""
    return _with_is_current(
        _merge_into_spells(Warehouse(spark, target).table(SPELLS_TABLE).read())
    )


def _compute_daily_totals(reports: DataFrame) -> DataFrame:
    return reports.groupBy("report_date").agg(
        F.count("*").alias("reports"),
        F.sum(F.zeroifnull("hits")).alias("hits"),
        F.count_if(
            F.col("received_at") > F.col("ts") + F.lit(LATENESS_THRESHOLD)
        ).alias("late_reports"),
    )


def _get_stored_totals(
    table: Table, start_version: int, added_totals: dict[int, Counter]
) -> DataFrame:
    """Return the table's daily totals, given the totals added since ``start_version`` (0 for a new table)."""
    if start_version and not table.builds_on(start_version):
        return _compute_daily_totals(table.read())
    rows = [
        (day, *(counts[name] for name in DAILY_MEASURES))
        for day, counts in added_totals.items()
    ]
    daily_df = create_literal_df(
        table.spark, rows, "day int, reports bigint, hits bigint, late_reports bigint"
    )
    totals = daily_df.select(
        F.date_from_unix_date("day").alias("report_date"), *DAILY_MEASURES
    )
    if not start_version:
        return totals
    combined = totals.unionByName(_compute_daily_totals(table.read(start_version)))
    return combined.groupBy("report_date").agg(
        *(F.sum(name).alias(name) for name in DAILY_MEASURES)
    )


def _with_is_current(spells: DataFrame) -> DataFrame:
    latest_end = spells.agg(F.max("spell_end")).scalar()
    return spells.withColumn(
        "is_current", F.col("spell_end") + F.lit(SPELL_GAP) >= latest_end
    )


def _compute_daily_spans(reports: DataFrame) -> DataFrame:
    spans = reports.groupBy("cuntcode", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("spell_start"),
        F.max("ts").alias("spell_end"),
        F.count("*").alias("reports"),
        F.sum("hits").alias("hits"),
    )
    return spans.drop("day")


def _merge_into_spells(spans: DataFrame) -> DataFrame:
    return merge_spans(
        spans, "cuntcode", "spell_start", "spell_end", SPELL_GAP, "reports", "hits"
    )
