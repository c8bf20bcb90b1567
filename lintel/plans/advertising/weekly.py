"""The weekly district report, its incremental refresh, and its pivot, slicer and drill-down views."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.dates import start_of_day, period_start
from lintel.functions.text import unpadded
from lintel.operators.copies import deduplicate_and_join
from lintel.operators.joins import join_null_safe
from lintel.operators.rollups import rollup_hierarchy, count_members, with_branch_depth
from lintel.operators.timeline import as_of_join
from lintel.plans.advertising.activity import (
    DISTRICT_WEEK,
    Slicers,
    aggregate_ad_weeks,
    raw_reports,
    reports_with_district,
    measure_aggregates,
    read_ad_weeks,
    read_districts,
    deduplicate_reports,
    previous_week_value,
    week_column,
    weekly_totals,
)
from lintel.plans.hierarchy.mapping import read_mapping, repair
from lintel.plans.hierarchy.publish import Masters, flatten
from lintel.sources.catalog import read_table, read_tables
from lintel.sources.scratch import materialize
from lintel.sources.sizes import bounded_tasks
from lintel.sources.tables import Table, Warehouse

REPORT_TABLE = "weekly_ad_report"
FIRST_WEEK = date(2024, 10, 7)
ONLINE_RESIDENTIAL_FILTER = {"segment": ("sale", "rent"), "channel": ("web", "app")}
DRILL_DOWN_COLUMNS = ("territory", "district", "hma", "cestcode")


def in_weeks(first_week: date, weeks: int) -> Column:
    """Return a predicate that checks whether ``ts`` falls within ``weeks`` weeks from ``first_week`` (a Monday)."""
    if first_week.weekday() != 0:
        raise ValueError(f"Weeks start on Monday, and {first_week} is not one")
    return (F.col("ts") >= start_of_day(first_week)) & (
        F.col("ts") < start_of_day(first_week + timedelta(weeks=weeks))
    )


def with_weekly_changes(
    totals: DataFrame, keys: Sequence[str] = ("district",)
) -> DataFrame:
    """Add each measure's week-over-week change per ``keys``; null if the previous calendar week has no data."""
    changes = {
        f"{name}_change": F.col(name) - previous_week_value(name, *keys)
        for name in ("ads", "hits", "hit_rate")
    }
    return totals.withColumns(changes)


def get_report_weeks(posts: DataFrame) -> list[date]:
    """Return the sorted start dates (Mondays) of the weeks that have a report."""
    return sorted(
        week
        for (week,) in posts.select(period_start("ts", "week"))
        .dropna()
        .distinct()
        .collect()
    )


def recompute_weeks(
    table: Table, posts: DataFrame, districts: DataFrame, weeks: Sequence[date]
) -> None:
    """Fully recompute the given weeks and overwrite their partitions, leaving other partitions untouched."""
    if weeks:
        in_range = in_weeks(min(weeks), (max(weeks) - min(weeks)).days // 7 + 1)
        affected_posts = posts.filter(
            in_range & period_start("ts", "week").isin(*weeks)
        )
        table.replace_partitions(
            weekly_totals(
                aggregate_ad_weeks(reports_with_district(affected_posts, districts))
            )
        )


def read_unit_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Return each published unit's unpadded code and its ``DRILL_DOWN_COLUMNS``."""
    hierarchy = flatten(
        repair(read_mapping(spark, source)), Masters.read(spark, source)
    )
    return hierarchy.select(unpadded("cuntcode"), *DRILL_DOWN_COLUMNS)


def weekly_ad_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Publish the ad count, hits and hit rate per district and week, with week-over-week changes.

    Each building is assigned the maximum district in its mapping rows, so conflicting rows never double-count hits.
    ``slicers`` maps ``district`` or a report column to the values to keep.
    """
    report = with_weekly_changes(
        weekly_totals(read_ad_weeks(spark, source, slicers=slicers))
    )
    return Warehouse(spark, target).table(REPORT_TABLE).replace(report)


def weekly_report_late_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: date = date(2025, 1, 6),
) -> DataFrame:
    """Recompute weeks with reports received on or after ``since``, and return the current and previous values.

    A missing target table is first initialized from data received earlier. Distinct counts are not additive,
    so each affected week is recomputed in full, which also makes the refresh idempotent.
    """
    posts = read_table(spark, source, "posts")
    districts = read_districts(spark, source)
    table = Warehouse(spark, target).table("weekly_totals", partition_by="week_start")
    is_new = F.col("received_at") >= start_of_day(since)
    if not table.exists():
        table.replace(
            weekly_totals(
                aggregate_ad_weeks(
                    reports_with_district(posts.filter(~is_new), districts)
                )
            )
        )
    previous = table.read().select(
        *DISTRICT_WEEK,
        F.col("ads").alias("ads_before"),
        F.col("hits").alias("hits_before"),
    )
    recompute_weeks(table, posts, districts, get_report_weeks(posts.filter(is_new)))
    is_unchanged = (F.col("ads") == F.col("ads_before")) & (
        F.col("hits") == F.col("hits_before")
    )
    action = (
        F.when(F.col("ads_before").isNull(), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("restated")
    )
    return join_null_safe(table.read(), previous, DISTRICT_WEEK, "left").withColumn(
        "action", action
    )


def weekly_ad_pivot(
    spark: SparkSession,
    source: str,
    first_week: date = FIRST_WEEK,
    weeks: int = 20,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Pivot the report to one column per week, with an ad count row and a hit rate row for each district.

    Covers ``weeks`` weeks from ``first_week`` (a Monday). Weeks with no reports for a district are null.
    ``slicers`` maps ``district`` or a report column to the values to keep.
    """
    week_starts = [first_week + timedelta(weeks=offset) for offset in range(weeks)]
    return (
        weekly_totals(
            read_ad_weeks(spark, source, in_weeks(first_week, weeks), slicers)
        )
        .unpivot(DISTRICT_WEEK, ["ads", "hit_rate"], "measure", "value")
        .groupBy("district", "measure")
        .pivot("week_start", week_starts)
        .max("value")
        .toDF("district", "measure", *map(week_column, week_starts))
    )


def sliced_ad_report(
    spark: SparkSession, source: str, slicers: Slicers = ONLINE_RESIDENTIAL_FILTER
) -> DataFrame:
    """Filter reports by ``slicers`` and aggregate the measures over a cube of district, week and segment.

    ``slicers`` maps ``district`` or a report column to the values to keep. ``rolled_up`` is the grouping ID, with
    one bit per rolled-up dimension: 4 for district, 2 for week and 1 for segment.
    """
    dimensions = [*DISTRICT_WEEK, "segment"]
    cube = read_ad_weeks(spark, source, slicers=slicers, dimensions=["segment"]).cube(
        *dimensions
    )
    totals = cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *measure_aggregates(F.count_distinct("ad_id")),
    )
    return totals.select("rolled_up", *dimensions, "ads", "hits", "hit_rate")


def weekly_ad_drilldown(spark: SparkSession, source: str) -> DataFrame:
    """Roll up the weekly measures by the advertised unit's territory, district, area and estate.

    ``depth`` ranges from 1 (territory) to 4 (estate). Reports for units outside the published hierarchy are
    excluded, so totals can be lower than in the district report.
    """
    reports = raw_reports(read_table(spark, source, "posts"), unpadded("cuntcode"))
    enriched = deduplicate_and_join(
        reports, "report_id", read_unit_hierarchy(spark, source), ["cuntcode"], "inner"
    )
    # Emit one row per ad and one per unit for each estate and week. A unit belongs to a single estate, so unit
    # counts are additive up the hierarchy. An ad can span estates, so it is recounted only where their paths diverge.
    group_keys = ["week_start", *DRILL_DOWN_COLUMNS]
    members = enriched.groupingSets(
        [[*group_keys, "ad_id"], [*group_keys, "cuntcode"]],
        *group_keys,
        "ad_id",
        "cuntcode",
    ).agg(F.when(F.grouping("ad_id") == 0, F.sum("hits")).alias("hits"))
    ad_count, *hit_measures = measure_aggregates(
        count_members("ad_id", DRILL_DOWN_COLUMNS)
    )
    aggregates = [
        ad_count,
        F.count("cuntcode").alias("advertised_units"),
        *hit_measures,
    ]
    members_with_depth = with_branch_depth(
        members, DRILL_DOWN_COLUMNS, ["week_start", "ad_id", "cuntcode"]
    )
    return rollup_hierarchy(
        members_with_depth,
        DRILL_DOWN_COLUMNS,
        aggregates,
        per=["week_start"],
        from_depth=1,
    )


def weekly_report_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each district's weekly hits between the district report and the drill-down.

    The report attributes hits by building, while the drill-down uses the unit's district in the repaired hierarchy.
    ``drilldown_hits`` equals ``report_hits``, minus hits on ``unpublished`` units and hits ``moved_out`` to another
    district, plus hits ``moved_in``.
    """
    posts = read_table(spark, source, "posts")
    districts = read_districts(spark, source)
    with bounded_tasks(
        posts, districts, *read_tables(spark, source, "units", "buildings", "estates")
    ):
        reports = reports_with_district(posts, districts, unpadded("cuntcode"))
        units = read_unit_hierarchy(spark, source).select(
            "cuntcode", F.col("district").alias("placed_in")
        )
        district_pair_hits = materialize(
            reports.groupBy(
                F.col("district").alias("reported_in"), "week_start", "cuntcode"
            )
            .agg(F.sum("hits").alias("hits"))
            .join(units, "cuntcode", "left")
            .groupBy("reported_in", "placed_in", "week_start")
            .agg(F.sum("hits").alias("hits"))
        )
    affected_districts = F.array_distinct(
        F.array("reported_in", F.coalesce("placed_in", "reported_in"))
    )
    in_report, in_drilldown = (
        F.col(name).eqNullSafe(F.col("district"))
        for name in ("reported_in", "placed_in")
    )
    is_published = F.col("placed_in").isNotNull()
    filters = {
        "report": in_report,
        "unpublished": ~is_published,
        "moved_out": is_published & ~in_drilldown,
        "moved_in": ~in_report,
        "drilldown": is_published & in_drilldown,
    }
    totals = [
        F.sum(F.when(cond, F.col("hits")).otherwise(0)).alias(f"{name}_hits")
        for name, cond in filters.items()
    ]
    return (
        district_pair_hits.withColumn("district", F.explode(affected_districts))
        .groupBy(*DISTRICT_WEEK)
        .agg(*totals)
    )


def weekly_report_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly measures by each report's point-in-time district, so remapping never changes past results."""
    mapping_history = (
        read_mapping(spark, source)
        .dropna(subset=["centabldg", "district"])
        .select(
            "centabldg",
            F.col("entered_at").alias("ts"),
            F.struct("entered_at", "district").alias("filed"),
        )
    )
    posts = read_table(spark, source, "posts").withColumn(
        "centabldg", F.rtrim("centabldg")
    )
    reports = as_of_join(
        deduplicate_reports(posts, "centabldg", "ts"),
        mapping_history,
        ["centabldg"],
        "ts",
        "filed",
        probe_source=posts,
    )
    return weekly_totals(
        aggregate_ad_weeks(reports.withColumn("district", F.col("filed.district")))
    )
