"""Per-group basket clustering with MLlib's k-means, for a small number of groups.

Identical baskets are first aggregated into one weighted pattern. Initial centroids are sampled from all patterns, so
a rare response pattern can seed a cluster no matter how many rows share the most common one.
"""

from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.joins import lookup_join
from lintel.session import cached, run_concurrently
from lintel.sources.scratch import MaterializedGroup, materialize, materialize_groups

# A single initialization occasionally converges to a poor local optimum.
NUM_STARTS = 3
MAX_ITERATIONS = 100
PATTERNS_PER_TASK = 200_000


def cluster_baskets(
    baskets: DataFrame, group_col: str, items: str, count: int, seed: int
) -> DataFrame:
    """Fit ``count`` clusters per group, and add each row's ``segment`` and ``squared_distance`` to its centroid.

    ``items`` is a sorted array of distinct strings. It is encoded as a binary vector and dropped from the result.
    ``baskets`` is scanned twice.
    """
    patterns = baskets.groupBy(group_col, items).agg(F.count("*").alias("weight"))
    fit_jobs = [
        partial(_cluster_patterns, group, items, count, seed)
        for group in materialize_groups(patterns, group_col)
    ]
    empty_df = patterns.limit(0).withColumn("segment", F.lit(0))
    assignments = reduce(
        DataFrame.unionByName,
        run_concurrently(baskets.sparkSession, *fit_jobs),
        empty_df,
    )
    distances = materialize(_with_distances(assignments, group_col, items))
    return lookup_join(baskets, distances, [group_col, items], "inner").drop(items)


def _cluster_patterns(
    patterns: MaterializedGroup, items: str, count: int, seed: int
) -> DataFrame:
    """Assign a ``segment`` to each pattern in a group. Sorting makes the fit independent of the file layout."""
    if min(count, patterns.count) == 1:
        return patterns.rows.withColumn("segment", F.lit(0))
    sorted_df = patterns.rows.repartition(
        patterns.count // PATTERNS_PER_TASK + 1, items
    ).sortWithinPartitions(items)
    vectorizer = CountVectorizer(
        inputCol=items, outputCol="features", vocabSize=1 << 30
    ).fit(patterns.rows)
    with cached(vectorizer.transform(sorted_df)) as vectors:
        params = {
            "k": count,
            "maxIter": MAX_ITERATIONS,
            "weightCol": "weight",
            "predictionCol": "segment",
        }
        models = [
            KMeans(seed=seed * NUM_STARTS + run, **params).fit(vectors)
            for run in range(NUM_STARTS)
        ]
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
        return materialize(best_model.transform(vectors).drop("features"))


def _with_distances(assignments: DataFrame, group_col: str, items: str) -> DataFrame:
    """Compute each binary vector's squared distance to its centroid c: |c|^2 + sum(1 - 2 * c_i) over its items i."""
    segment_keys = [group_col, "segment"]
    sizes = assignments.groupBy(*segment_keys).agg(F.sum("weight").alias("size"))
    exploded = assignments.withColumn("item", F.explode_outer(items))
    item_counts = (
        exploded.filter(F.col("item").isNotNull())
        .groupBy(*segment_keys, "item")
        .agg(F.sum("weight").alias("picked"))
    )
    centroids = materialize(
        item_counts.join(sizes, segment_keys).select(
            *segment_keys, "item", F.expr("picked / size AS mean")
        )
    )
    squared_norms = centroids.groupBy(*segment_keys).agg(
        F.sum(F.col("mean") ** 2).alias("norm")
    )
    item_terms = (
        lookup_join(exploded, centroids, [*segment_keys, "item"])
        .groupBy(*segment_keys, items)
        .agg(F.expr("sum(1 - 2 * mean) AS own"))
    )
    distance = F.greatest(F.zeroifnull("norm") + F.zeroifnull("own"), F.lit(0.0)).alias(
        "squared_distance"
    )
    return lookup_join(
        item_terms, squared_norms, segment_keys, key_source=assignments
    ).select(group_col, items, "segment", distance)
