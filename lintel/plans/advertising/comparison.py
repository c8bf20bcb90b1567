"""Week-over-week comparisons for arbitrary slicers, served from a pre-aggregated extract instead of raw reports."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.plans.advertising.activity import (
    Slicers,
    aggregate_ad_weeks,
    reports_with_district,
    measure_aggregates,
    matches_slicers,
    read_districts,
    week_column,
)
from lintel.plans.advertising.weekly import (
    FIRST_WEEK,
    ONLINE_RESIDENTIAL_FILTER,
    with_weekly_changes,
)
from lintel.sources.catalog import read_table
from lintel.sources.scratch import materialize
from lintel.sources.sizes import estimate_grouping_tasks, repartition_by_keys
from lintel.sources.tables import Warehouse

EXTRACT_TABLE = "ad_activity"
LINE_KEYS = ["selection", "is_total", "district"]
MEASURES = ["ads", "hits", "hit_rate", "ads_change", "hits_change", "hit_rate_change"]
DEFAULT_SELECTIONS = {
    "all": {},
    "online_homes": ONLINE_RESIDENTIAL_FILTER,
    "other_channels": {"channel": ("affiliate", "kiosk", None)},
}


def totals_by_selection(
    activity: DataFrame, selections: Mapping[str, Slicers]
) -> DataFrame:
    """Compute per-district and overall measures for each selection and week in a single scan.

    Rows are shuffled once by week and ad, before being exploded into the report lines they contribute to.
    """
    matched_selections = F.array_compact(
        F.array(
            *(
                F.when(matches_slicers(slicers), name)
                for name, slicers in selections.items()
            )
        )
    )
    ad_hits = (
        repartition_by_keys(
            activity,
            ["week_start", "ad_id"],
            estimate_grouping_tasks(activity, repeats=2 * len(selections)),
        )
        .withColumn("selection", F.explode(matched_selections.cast("array<string>")))
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumn("district", F.when(~F.col("is_total"), F.col("district")))
        .groupBy(*LINE_KEYS, "week_start", "ad_id")
        .agg(F.sum("hits").alias("hits"))
    )
    return ad_hits.groupBy("selection", "week_start", "district", "is_total").agg(
        *measure_aggregates(F.count("ad_id"))
    )


def pivot_by_week(totals: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Pivot ``totals_by_selection`` output to one row per report line and measure, with one column per week."""
    long_df = with_weekly_changes(totals, LINE_KEYS).unpivot(
        [*LINE_KEYS, "week_start"], MEASURES, "measure", "value"
    )
    wide_df = (
        long_df.groupBy(*LINE_KEYS, "measure")
        .pivot("week_start", list(weeks))
        .max("value")
    )
    return wide_df.toDF(*LINE_KEYS, "measure", *map(week_column, weeks))


def refresh_ad_activity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the extract read by ``compare_weeks`` with hits per ad, district, week, segment and channel."""
    reports = reports_with_district(
        read_table(spark, source, "posts"),
        read_districts(spark, source),
        "segment",
        "channel",
    )
    return (
        Warehouse(spark, target)
        .table(EXTRACT_TABLE)
        .replace(aggregate_ad_weeks(reports, "segment", "channel"))
    )


def compare_weeks(
    spark: SparkSession,
    target: str,
    selections: Mapping[str, Slicers] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Write and return each named selection's measures and weekly changes, with one column per week in the data.

    A selection maps ``segment``, ``channel`` or ``district`` to its allowed values, which may include null. The result
    also has a total across districts, which counts each ad once per week. Only the stored extract is read.
    """
    warehouse = Warehouse(spark, target)
    totals = materialize(
        totals_by_selection(warehouse.table(EXTRACT_TABLE).read(), selections)
    )
    weeks = sorted(week for (week,) in totals.select("week_start").distinct().collect())
    return warehouse.table("weekly_comparison").replace(pivot_by_week(totals, weeks))


def weekly_slicer_comparison(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    selections: Mapping[str, Slicers] = DEFAULT_SELECTIONS,
    first_week: date = FIRST_WEEK,
    weeks: int = 20,
) -> DataFrame:
    """Refresh the extract, write the comparison for all weeks, and return ``weeks`` weeks from ``first_week``."""
    target = Warehouse(spark, target).path
    refresh_ad_activity(spark, source, target)
    week_columns_ddl = "".join(
        f", {week_column(first_week + timedelta(weeks=offset))} double"
        for offset in range(weeks)
    )
    schema = StructType.fromDDL(
        f"selection string, is_total boolean, district string, measure string{week_columns_ddl}"
    )
    return compare_weeks(spark, target, selections).to(schema)
