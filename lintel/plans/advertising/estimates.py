"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import unpadded
from lintel.plans.advertising.activity import (
    DISTRICT_WEEK,
    active_ads,
    read_ad_weeks,
    read_districts,
)
from lintel.sources.catalog import read_table
from lintel.sources.tables import Warehouse

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, for a standard error near 0.8%.
SKETCH_BITS = 14
# Minimum support accepted by Spark's freqItems. Below it, every building is counted exactly.
MIN_SKETCHED_SHARE = 1e-4
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_ad_sketches(posts: DataFrame, districts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ad IDs for each district and week."""
    sketch = F.hll_sketch_agg("ad_id", SKETCH_BITS).alias("sketch")
    return active_ads(posts, districts).groupBy(*DISTRICT_WEEK).agg(sketch)


def estimate_distinct_ads(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ads from any subset of sketches, with subtotals (``rolled_up`` bits: 2 district, 1 week)."""
    totals = sketches.cube(*DISTRICT_WEEK).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_ads"),
    )
    return totals.select("rolled_up", *DISTRICT_WEEK, "approx_ads")


def approx_ad_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a mergeable sketch per district and week, and estimate distinct ad counts from the stored sketches.

    For any other slice, filter the ``ad_sketches`` table and pass the result to ``estimate_distinct_ads``.
    """
    sketches = build_ad_sketches(
        read_table(spark, source, "posts"), read_districts(spark, source)
    )
    return estimate_distinct_ads(
        Warehouse(spark, target).table("ad_sketches").replace(sketches)
    )


def approx_ad_hit_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of hits per ad, which are robust to outliers such as a featured ad.

    Each quantile is an actual ad's weekly total in the district, with a rank error of at most 0.05%.
    """
    quantiles = F.percentile_approx("hits", list(QUANTILES.values()), accuracy=2000)
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        read_ad_weeks(spark, source)
        .groupBy(*DISTRICT_WEEK)
        .agg(F.count("*").alias("ads"), *quantile_columns)
    )


def approx_busiest_buildings(
    spark: SparkSession, source: str, one_in: int = 1000
) -> DataFrame:
    """Return the buildings that appear in at least ``1 / one_in`` of the raw reports (heavy hitters).

    A first pass with a fixed number of counters finds candidates, with no false negatives. Only those candidates
    are then counted exactly, so the shuffle stays small regardless of the number of buildings.
    """
    codes = read_table(spark, source, "posts").select(unpadded("centabldg")).dropna()
    group_key = F.col("centabldg")
    support = 1 / (2 * one_in)
    if support >= MIN_SKETCHED_SHARE:
        group_key = F.when(
            group_key.isin(codes.stat.freqItems(["centabldg"], support).first()[0]),
            group_key,
        )
    counts = codes.groupBy(group_key.alias("centabldg")).count()
    total_rows = counts.agg(F.sum("count")).scalar().alias("total_rows")
    candidates = counts.dropna().select(
        "centabldg", F.col("count").alias("approx_rows"), total_rows
    )
    return candidates.filter(F.col("approx_rows") * one_in >= F.col("total_rows"))
