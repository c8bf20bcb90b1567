"""Streaming alerts for mapping rows that violate the hierarchy rules."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from lintel.operators.rules import CHILD, rule_links
from lintel.plans.hierarchy.mapping import RULES, normalize
from lintel.sources.tables import Warehouse
from lintel.streaming.runner import Pace, read_inbox, run_batches


def detect_alert_changes(links: DataFrame) -> DataFrame:
    """Emit new and updated alerts for each child in a stream of ``rule_links``.

    A child's state holds the earliest entry time of each of its parents. Links are deduplicated before the shuffle,
    so a hot key, such as a district that appears in most rows, shuffles only its few distinct parents.

    Spark builds pandas objects for each key and column passed to Python, which costs far more than updating an
    alert. To limit that overhead, rules on the same child share one key and each entry is serialized to one column.
    """
    entries = links.where(F.col("parent").isNotNull()).select(
        F.to_json(F.struct("key1", "key2")).alias("child"),
        "rule",
        "parent",
        F.col("entered_at").cast("string"),
    )
    entry = F.to_json(F.array("rule", "parent", "entered_at")).alias("entry")
    by_child = (
        entries.mapInPandas(_keep_earliest_entries, entries.schema)
        .select("child", entry)
        .groupBy("child")
    )
    alerts = by_child.applyInPandasWithState(
        _update_alert_state,
        "rule string, child string, parents bigint, offending_since string",
        "rules array<string>, parents array<string>, times array<string>",
        "update",
        "NoTimeout",
    )
    parsed = alerts.withColumn(
        "child", F.from_json("child", "key1 string, key2 string")
    )
    return parsed.select(
        "rule", "child.*", "parents", F.col("offending_since").cast("timestamp_ntz")
    )


def follow_alerts(
    spark: SparkSession, inbox: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain one alert per rule and child with multiple parents, upserting only the children in each batch."""
    warehouse = Warehouse(spark, target, long_running=True)
    alerts = warehouse.table("live_mapping_alerts", key=CHILD)
    links = rule_links(
        normalize(read_inbox(spark, inbox, "building_hma", pace)), RULES, "entered_at"
    )
    run_batches(
        detect_alert_changes(links),
        warehouse,
        "alerts",
        pace,
        alerts.upsert,
        only_write=alerts,
    )
    return alerts.read()


def _keep_earliest_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for entries in batches:
        yield entries.sort_values("entered_at").drop_duplicates(
            ["child", "rule", "parent"]
        )


def _update_alert_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    first_entered = (
        {(rule, parent): time for rule, parent, time in zip(*state.get)}
        if state.exists
        else {}
    )
    changed_rules = set()
    for entries in batches:
        for rule, parent, time in map(json.loads, entries["entry"]):
            if (rule, parent) not in first_entered or time < first_entered[
                rule, parent
            ]:
                first_entered[rule, parent] = time
                changed_rules.add(rule)
    if changed_rules:
        state.update(
            (
                [rule for rule, _ in first_entered],
                [parent for _, parent in first_entered],
                list(first_entered.values()),
            )
        )
    for rule in changed_rules:
        times = sorted(
            time
            for (entry_rule, _), time in first_entered.items()
            if entry_rule == rule
        )
        if len(times) > 1:
            yield pd.DataFrame(
                {
                    "rule": rule,
                    "child": key,
                    "parents": len(times),
                    "offending_since": times[1],
                }
            )
