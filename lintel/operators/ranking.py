"""Top-N rows per group.

Spark pushes a filter on ``row_number`` down to a per-partition limit before the shuffle, so even a very large
group shuffles only a few rows from each partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.operators.joins import join_null_safe


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def top_members_with_share(
    df: DataFrame, keys: Sequence[str], member_col: str, measure: str, n: int
) -> DataFrame:
    """Return the top ``n`` members of each group by ``measure``, with their share of the group total.

    ``df`` must have one row per group and member. Ties are broken by ascending member. A zero total gives a null share.
    """
    top_members = top_per_group(df, keys, [F.desc(measure), member_col], n)
    totals = df.groupBy(*keys).agg(F.sum(measure).alias("_total"))
    share = F.try_divide(measure, "_total").alias("share")
    return join_null_safe(top_members, totals, keys).select(
        *keys, "place", member_col, measure, share
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, n: int, seed: int
) -> DataFrame:
    """Sample exactly ``n`` rows per stratum, or all rows of a smaller one, and add the sampling ``weight``.

    Rows are ranked by a seeded hash of their unique ``key``, so the sample does not depend on file layout.
    """
    sample = top_per_group(
        df, [stratum_col], [F.xxhash64(F.lit(seed), key), key], n
    ).drop("place")
    sizes = df.groupBy(stratum_col).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(n))
    return join_null_safe(sample, sizes, [stratum_col]).withColumn("weight", weight)
