"""Aggregate raw hit reports to the ad, district and week grain used by the weekly reports."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.functions.dates import period_start
from lintel.functions.text import unpadded
from lintel.operators.copies import deduplicate_and_join
from lintel.operators.joins import lookup_join
from lintel.plans.hierarchy.mapping import get_building_districts, read_mapping
from lintel.sources.catalog import read_table

DISTRICT_WEEK = ["district", "week_start"]

# Maps a column name (``district`` or any report column) to its allowed values.
Slicers = Mapping[str, Sequence[str | None]]


def matches_slicers(slicers: Slicers) -> Column:
    """Build a predicate for rows that match every slicer. Nulls match only if ``None`` is an allowed value."""

    def build_predicate(name: str, allowed_values: Sequence[str | None]) -> Column:
        is_allowed = F.col(name).isin(
            [value for value in allowed_values if value is not None]
        )
        return is_allowed | F.isnull(name) if None in allowed_values else is_allowed

    return reduce(
        and_, (build_predicate(*slicer) for slicer in slicers.items()), F.lit(True)
    )


def week_column(monday: date) -> str:
    """Return the pivot column name for a week."""
    return f"w_{monday:%Y_%m_%d}"


def raw_reports(posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return timestamped reports with their week, including replays.

    Replays are exact duplicates, so a few columns are enough to deduplicate them.
    """
    week = period_start("ts", "week").alias("week_start")
    hits = F.zeroifnull("hits").alias("hits")
    return posts.filter(F.col("ts").isNotNull()).select(
        "report_id", "ad_id", week, hits, *extra_cols
    )


def deduplicate_reports(posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the distinct timestamped reports with their week."""
    return raw_reports(posts, *extra_cols).distinct()


def reports_with_district(
    posts: DataFrame, districts: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Deduplicate reports and add their ``district``. The lookup has one row per building, so there is no fan-out."""
    reports = raw_reports(posts, unpadded("centabldg"), *extra_cols)
    return deduplicate_and_join(reports, "report_id", districts, ["centabldg"])


def active_ads(posts: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the distinct ads per district and week. Hits are not needed, so rows are deduplicated map-side first."""
    timestamped = posts.filter(F.col("ts").isNotNull())
    building_ads = timestamped.select(
        unpadded("centabldg"), period_start("ts", "week").alias("week_start"), "ad_id"
    )
    district_ads = lookup_join(
        building_ads.distinct(), districts, ["centabldg"], key_source=building_ads
    )
    return district_ads.select(*DISTRICT_WEEK, "ad_id").distinct()


def aggregate_ad_weeks(reports: DataFrame, *dimensions: str) -> DataFrame:
    """Sum hits per ad, district and week. This also removes the skew from featured ads."""
    return reports.groupBy(*DISTRICT_WEEK, *dimensions, "ad_id").agg(
        F.sum("hits").alias("hits")
    )


def measure_aggregates(ad_count: Column | None = None) -> list[Column]:
    """Return aggregate expressions for ``ads``, ``hits`` and ``hit_rate``. By default, each row counts as one ad."""
    ad_count = F.count("*") if ad_count is None else ad_count
    return [
        ad_count.alias("ads"),
        F.sum("hits").alias("hits"),
        (F.sum("hits") / ad_count).alias("hit_rate"),
    ]


def weekly_totals(activity: DataFrame) -> DataFrame:
    """Compute the measures per district and week from the output of ``aggregate_ad_weeks``."""
    return activity.groupBy(*DISTRICT_WEEK).agg(*measure_aggregates())


def previous_week_value(measure: str, *keys: str) -> Column:
    """Return the previous calendar week's ``measure``, or null if missing. Expects one row per ``keys`` and week."""
    window = Window.partitionBy(*keys).orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    return F.when(is_consecutive, F.lag(measure).over(window))


def read_districts(spark: SparkSession, source: str) -> DataFrame:
    """Read the building-to-district lookup from the mapping in the source directory."""
    return get_building_districts(read_mapping(spark, source))


def read_ad_weeks(
    spark: SparkSession,
    source: str,
    predicate: Column | None = None,
    slicers: Slicers | None = None,
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Read reports and apply ``aggregate_ad_weeks``. ``predicate`` and source-column ``slicers`` filter the scan."""
    derived_slicers = {
        name: values
        for name, values in (slicers or {}).items()
        if name in (*DISTRICT_WEEK, "centabldg")
    }
    source_slicers = {
        name: values
        for name, values in (slicers or {}).items()
        if name not in derived_slicers
    }
    posts = read_table(spark, source, "posts").filter(matches_slicers(source_slicers))
    reports = reports_with_district(
        posts if predicate is None else posts.filter(predicate),
        read_districts(spark, source),
        *dimensions,
    )
    return aggregate_ad_weeks(
        reports.filter(matches_slicers(derived_slicers)), *dimensions
    )
