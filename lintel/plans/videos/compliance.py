"""Audit and cleanup jobs for the video table that do not need a correction workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.dates import period_start
from lintel.functions.stamps import (
    NOTICE_PATTERN,
    SHOOT_DATE_HEADING,
    TAG_PATTERN,
    stamps_in,
    without_repeats,
)
from lintel.operators.ranking import stratified_sample
from lintel.plans.videos.corrections import VIDEO_COLUMNS, read_assessed
from lintel.sources.catalog import read_table
from lintel.sources.tables import Warehouse

STAMP_PATTERNS = {
    "tags": ("video_title", TAG_PATTERN),
    "notices": ("video_description", NOTICE_PATTERN),
}


def with_stamps(videos: DataFrame) -> DataFrame:
    """Add array columns of the ``tags`` extracted from each title and the ``notices`` from each description."""
    return videos.withColumns(
        {
            name: stamps_in(column, pattern)
            for name, (column, pattern) in STAMP_PATTERNS.items()
        }
    )


def audit_compliance(videos: DataFrame) -> DataFrame:
    """Return each eligible video's stamp counts and status: ``compliant`` or the first failed check."""
    status = (
        F.when(F.col("notice").isNull(), "dates_unknown")
        .when(F.size("notices") == 0, "no_notice")
        .when(F.try_element_at("notices", F.lit(-1)) != F.col("notice"), "stale_notice")
        .when(F.size("tags") == 0, "no_tag")
        .otherwise("compliant")
    )
    counts = [F.size(name).alias(name) for name in STAMP_PATTERNS]
    return with_stamps(videos.filter("eligible")).select(
        "video_id", *counts, status.alias("status")
    )


def backfill_notices(videos: DataFrame) -> DataFrame:
    """Append the notice to each eligible video's description if it has no shoot date heading."""
    lacks_shoot_date = ~F.col("video_description").contains(
        SHOOT_DATE_HEADING.lstrip("\r")
    )
    needs_backfill = (
        F.col("eligible") & lacks_shoot_date & F.col("notice").isNotNull()
    ).eqNullSafe(True)
    description = F.concat(
        "video_description", F.when(F.col("updated"), F.col("notice")).otherwise("")
    )
    backfilled_df = videos.withColumn("updated", needs_backfill).withColumn(
        "video_description", description
    )
    return backfilled_df.select(*VIDEO_COLUMNS, "updated")


def refresh_notices(videos: DataFrame) -> DataFrame:
    """Update each eligible video's existing notices with its current dates, and count ``notices_fixed``."""
    can_refresh = F.col("eligible") & F.col("notice").isNotNull()
    stale_count = F.size(
        F.array_remove(stamps_in("video_description", NOTICE_PATTERN), F.col("notice"))
    )
    new_description = F.regexp_replace(
        "video_description", NOTICE_PATTERN, F.col("notice")
    )
    updates = {
        "notices_fixed": F.when(can_refresh, stale_count).otherwise(0),
        "video_description": F.when(can_refresh, new_description).otherwise(
            F.col("video_description")
        ),
    }
    return videos.withColumns(updates).select(*VIDEO_COLUMNS, "notices_fixed")


def deduplicate_stamps(videos: DataFrame) -> DataFrame:
    """Keep the first occurrence of each tag and notice, and count ``tags_removed`` and ``notices_removed``."""
    cleaned_df = with_stamps(videos)
    for name, (column, pattern) in STAMP_PATTERNS.items():
        removed_count = F.size(name) - F.size(F.array_distinct(name))
        deduped_text = F.when(
            removed_count > 0, without_repeats(column, F.col(name), pattern)
        ).otherwise(F.col(column))
        cleaned_df = cleaned_df.withColumns(
            {column: deduped_text, f"{name}_removed": removed_count}
        )
    return cleaned_df.drop(*STAMP_PATTERNS)


def video_preview(spark: SparkSession, source: str, size: int = 100) -> DataFrame:
    """Return the first ``size`` videos by ID, as a deterministic preview to compare before and after a correction."""
    return read_table(spark, source, "videos").orderBy("video_id").limit(size)


def video_compliance_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each eligible video has a property number and the correct dates.

    ``status`` is ``compliant``, ``dates_unknown``, ``no_notice``, ``stale_notice`` or ``no_tag``. If a video has
    multiple notices, only the last is checked.
    """
    return audit_compliance(read_assessed(spark, source))


def video_audit_sample(
    spark: SparkSession, source: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of eligible videos for manual review, stratified equally by advertising month.

    ``weight`` is the number of videos in the month that each sampled video represents, for extrapolating findings.
    Change ``seed`` to get a different sample.
    """
    eligible_df = read_assessed(spark, source).filter("eligible")
    video_months_df = eligible_df.select(
        "video_id", period_start("video_date", "month").alias("ad_month")
    )
    return stratified_sample(video_months_df, "ad_month", "video_id", size, seed)


def video_date_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill missing date notices on eligible videos and publish the video table.

    Videos with a null description or an unknown date are left unchanged. The backfill is idempotent.
    """
    published_df = (
        Warehouse(spark, target)
        .table("videos")
        .replace(backfill_notices(read_assessed(spark, source)))
    )
    return published_df.select("video_id", "video_description", "updated")


def video_notice_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace stale notices and publish the video table. Appending a new notice would leave the stale ones visible."""
    published_df = (
        Warehouse(spark, target)
        .table("videos")
        .replace(refresh_notices(read_assessed(spark, source)))
    )
    return published_df.select("video_id", "video_description", "notices_fixed")


def video_stamp_cleanup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Remove duplicate stamps left by repeated correction runs and publish a new version of the video table.

    Only exact duplicates are removed. Distinct stamps and all other text stay in place.
    """
    cleaned_df = deduplicate_stamps(read_table(spark, source, "videos"))
    published_df = Warehouse(spark, target).table("videos").replace(cleaned_df)
    return published_df.select(
        "video_id",
        "video_title",
        "video_description",
        "tags_removed",
        "notices_removed",
    )
