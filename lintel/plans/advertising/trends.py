"""Weekly trend analysis: top ads, turnover, cohorts, outliers and late-arriving data.

Window functions run on data already aggregated by week, so the number of weeks bounds their partition size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.functions.dates import period_start
from lintel.operators.ranking import top_members_with_share
from lintel.plans.advertising.activity import (
    DISTRICT_WEEK,
    active_ads,
    measure_aggregates,
    read_ad_weeks,
    read_districts,
    deduplicate_reports,
    previous_week_value,
    weekly_totals,
)
from lintel.sources.catalog import read_table

MOVEMENTS = ("new", "continuing", "returning", "dropped")


def top_ads_per_district_week(
    spark: SparkSession, source: str, size: int = 5
) -> DataFrame:
    """Return the top ``size`` ads by hits for each district and week, with their share of its total hits."""
    return top_members_with_share(
        read_ad_weeks(spark, source), DISTRICT_WEEK, "ad_id", "hits", size
    )


def rolling_four_week_report(
    spark: SparkSession, source: str, weeks: int = 4
) -> DataFrame:
    """Compute the measures over a rolling window ending in each reported week, counting each ad once.

    Each ad-week row is exploded into the windows that contain it, and a bitmask tracks which weeks were active.
    """
    if not 1 <= weeks <= 63:
        raise ValueError("The window must cover between 1 and 63 weeks")
    return (
        read_ad_weeks(spark, source)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .groupBy(
            "district",
            F.date_add("week_start", 7 * F.col("age")).alias("week_start"),
            "ad_id",
        )
        .agg(
            F.sum("hits").alias("hits"),
            F.bit_or(F.expr("shiftleft(1L, age)")).alias("active"),
        )
        .groupBy(*DISTRICT_WEEK)
        .agg(*measure_aggregates(), F.bit_or("active").alias("active"))
        .filter(F.col("active").bitwiseAND(1) == 1)
        .withColumn("active_weeks", F.bit_count("active"))
        .drop("active")
    )


def weekly_ad_turnover(spark: SparkSession, source: str) -> DataFrame:
    """Count new, continuing, returning and dropped ads per district and week.

    An ad counts as returning after at least one inactive week, and as dropped in its first inactive week, so
    new + returning - dropped equals the week-over-week change in the ad count.
    """
    window = Window.partitionBy("district", "ad_id").orderBy("week_start")
    gap_days = F.datediff("week_start", F.lag("week_start").over(window))
    next_week = F.date_add("week_start", 7)
    active_status = (
        F.when(gap_days.isNull(), "new")
        .when(gap_days == 7, "continuing")
        .otherwise("returning")
    )
    dropped_status = F.when(
        ~next_week.eqNullSafe(F.lead("week_start").over(window)), "dropped"
    )
    movements = F.stack(
        F.lit(2), "week_start", "arrival", next_week, "departure"
    ).alias("week", "movement")
    posts = read_table(spark, source, "posts")
    latest_week = posts.agg(period_start(F.max("ts"), "week")).scalar()
    return (
        active_ads(posts, read_districts(spark, source))
        .withColumns({"arrival": active_status, "departure": dropped_status})
        .select("district", movements)
        .filter(F.col("movement").isNotNull())
        .groupBy("district", F.col("week").alias("week_start"))
        .agg(
            *(
                F.count_if(F.col("movement") == name).alias(f"{name}_ads")
                for name in MOVEMENTS
            )
        )
        .filter(F.col("week_start") <= latest_week)
    )


def weekly_hits_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down each district's week-over-week change in hits by arriving, continuing and dropped ads.

    The three components sum to ``hits_change``: hits from ads that were inactive the previous week, the net change
    for ads active in both weeks, and hits lost from ads that are now inactive. As in the weekly report, the change
    is computed only where both weeks have data.
    """
    continuing_hits = F.when(F.col("hits_before").isNotNull(), F.col("hits"))
    return (
        read_ad_weeks(spark, source)
        .withColumn("hits_before", previous_week_value("hits", "district", "ad_id"))
        .groupBy(*DISTRICT_WEEK)
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(F.zeroifnull(continuing_hits)).alias("continuing"),
            F.sum(F.zeroifnull("hits_before")).alias("continuing_before"),
        )
        .withColumn("hits_before", previous_week_value("hits", "district"))
        .filter(F.col("hits_before").isNotNull())
        .select(
            *DISTRICT_WEEK,
            (F.col("hits") - F.col("hits_before")).alias("hits_change"),
            (F.col("hits") - F.col("continuing")).alias("from_arriving_ads"),
            (F.col("continuing") - F.col("continuing_before")).alias(
                "from_continuing_ads"
            ),
            (F.col("continuing_before") - F.col("hits_before")).alias(
                "from_dropped_ads"
            ),
        )
    )


def ad_cohort_hit_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the active ad count and hit rate of each weekly cohort by age in weeks.

    An ad's cohort is the week of its first report. ``retention`` is the fraction of the cohort with a report in
    the given week.
    """
    age_weeks = (
        (F.datediff("week_start", "cohort_week") / 7).cast("int").alias("age_weeks")
    )
    return (
        deduplicate_reports(read_table(spark, source, "posts"))
        .groupBy("ad_id", "week_start")
        .agg(F.sum("hits").alias("hits"))
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("ad_id"))
        )
        .groupBy("cohort_week", age_weeks)
        .agg(*measure_aggregates())
        .withColumn(
            "retention",
            F.col("ads") / F.max("ads").over(Window.partitionBy("cohort_week")),
        )
    )


def weekly_hit_rate_outliers(
    spark: SparkSession, source: str, threshold: float = 5.0
) -> DataFrame:
    """Flag weeks whose hit rate is more than ``threshold`` median absolute deviations from the district's median."""
    window = Window.partitionBy("district")
    abs_deviation = F.abs(F.col("hit_rate") - F.col("median_rate"))
    return (
        weekly_totals(read_ad_weeks(spark, source))
        .select(
            *DISTRICT_WEEK,
            "hit_rate",
            F.median("hit_rate").over(window).alias("median_rate"),
        )
        .withColumn("spread", F.median(abs_deviation).over(window))
        .withColumn(
            "is_outlier",
            (F.col("spread") > 0) & (abs_deviation > threshold * F.col("spread")),
        )
    )


def weekly_report_completeness(
    spark: SparkSession, source: str, days_after: Sequence[int] = (0, 1, 3, 7, 14)
) -> DataFrame:
    """Measure data completeness ``days_after`` days after each week ends, to show when its figures are reliable.

    ``reports`` and ``hits`` cover data received by each cutoff; ``share`` is its fraction of the week's reports so far.
    """
    delay_days = (
        F.datediff(F.to_date("received_at"), period_start("ts", "week")) - 7
    ).alias("delay")
    is_received = F.col("delay") < F.col("days_after")
    received_totals = {
        name: F.sum(F.when(is_received, F.col(name)).otherwise(0))
        for name in ("reports", "hits")
    }
    share = (received_totals["reports"] / F.sum("reports")).alias("share")
    return (
        deduplicate_reports(read_table(spark, source, "posts"), delay_days)
        .groupBy("week_start", "delay")
        .agg(F.count("*").alias("reports"), F.sum("hits").alias("hits"))
        .withColumn("days_after", F.explode(F.lit(sorted(set(days_after)))))
        .groupBy("week_start", "days_after")
        .agg(*(total.alias(name) for name, total in received_totals.items()), share)
    )
