"""Tests for the shared operators: correctness against brute force and handling of data skew."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import pytest
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F
from lintel.operators import cooccurrence, itemsets
from lintel.operators.components import connected_components
from lintel.operators.copies import deduplicate_and_join
from lintel.operators.joins import lookup_join
from lintel.operators.kmeans import cluster_baskets
from lintel.session import create_literal_df
from tests.support import NO_BROADCAST_SETTINGS, assert_rows, settings

FIXED_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}

few_examples = hypothesis_settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(0, 3000, numPartitions=16).select(join_key.alias("k"))
    lookup_df = (
        spark.range(1000)
        .union(spark.range(2))
        .select(F.col("id").alias("k"), (-F.col("id")).alias("v"))
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_rows(
            lookup_join(skewed_df, lookup_df, ["k"], how),
            skewed_df.join(lookup_df, "k", how),
        )


@pytest.mark.parametrize("hot", [0, None])
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark, hot):
    join_key = F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(F.col("id"))
    skewed_df = spark.range(0, 90_000, numPartitions=48).select(join_key.alias("id"))
    with settings(spark, NO_BROADCAST_SETTINGS | FIXED_PARTITIONS):
        partition_counts = (
            lookup_join(skewed_df, spark.range(90_000), ["id"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_counts.agg(F.max("count")).first()[0] < 2.5 * 90_000 / 32


@pytest.mark.parametrize("hot", ["key", "null key", "copies"])
def test_deduplicate_and_join_balances_partitions_under_skew(spark, hot):
    is_hot_row = F.col("id") % 3 == 0
    base_id = F.col("id") % 60_000
    dedup_key = F.when(is_hot_row & F.lit(hot == "copies"), 0).otherwise(base_id)
    join_key = F.when(is_hot_row, F.lit(None if hot == "null key" else 0)).otherwise(
        base_id
    )
    skewed_df = spark.range(0, 90_000, numPartitions=6).select(
        dedup_key.alias("n"), join_key.alias("k")
    )
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("k"), (-F.col("id")).alias("v")
    )
    with settings(spark, NO_BROADCAST_SETTINGS | FIXED_PARTITIONS):
        joined_df = deduplicate_and_join(skewed_df, "n", lookup_df, ["k"])
        assert_rows(joined_df, skewed_df.distinct().join(lookup_df, "k", "left"))
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 2.5 * 60_000 / 32
        )


def test_connected_components_handles_long_chains_and_hubs_across_batches(spark):
    nodes = [f"n{index:03d}" for index in range(400)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:200]
    ring = nodes[200:260]
    star = nodes[260:]
    edges = [
        *pairwise(chain),
        *pairwise(ring + ring),
        *((star[0], node) for node in star),
        ("alone", "alone"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result = connected_components(
            create_literal_df(spark, edges, "a string, b string")
        )
        assert_rows(
            result,
            [(node, min(group)) for group in (chain, ring, star) for node in group],
        )


def test_cooccurrence_counts_are_summed_across_split_batches(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", 2)
    baskets = [("g", ["a", "b", "b"]), ("g", ["a", "b", "c"]), ("g", []), ("h", [])]
    baskets_df = create_literal_df(
        spark, baskets, "g string, items array<string>"
    ).coalesce(1)
    result = cooccurrence.cooccurrences(baskets_df, "g", "items").filter(
        F.col("a") < F.col("b")
    )
    assert_rows(result, [("g", "a", "b", 2), ("g", "a", "c", 1), ("g", "b", "c", 1)])


def test_frequent_itemsets_match_brute_force_per_group(spark):
    rng = random.Random(0)
    words = ["", "a", "a ", "B", "\N{FULLWIDTH TILDE}", "\N{HOUSE BUILDING}"]
    baskets = [
        (rng.choice("gh"), rng.sample(words, rng.randrange(5))) for _ in range(80)
    ]
    baskets += [("g", ["rare", "a"]), ("blank", [])]
    basket_counts = Counter(group for group, _ in baskets)
    support_counts = Counter(
        (g, itemset)
        for g, items in baskets
        for n in range(1, 5)
        for itemset in combinations(sorted(items), n)
    )
    baskets_df = create_literal_df(
        spark, baskets, "g string, items array<string>"
    ).coalesce(2)
    result = itemsets.frequent_itemsets(baskets_df, "g", "items", lambda total: 2)
    assert_rows(
        result,
        [
            (g, list(itemset), count, basket_counts[g])
            for (g, itemset), count in support_counts.items()
            if count > 1
        ],
    )


def test_clustering_is_partition_independent_and_handles_fewer_distinct_baskets_than_clusters(
    spark,
):
    rng = random.Random(0)
    random_rows = [
        ("varied", index, sorted(rng.sample("abcdefgh", rng.randrange(5))))
        for index in range(3000)
    ]
    low_cardinality_rows = [
        ("blank", 1, []),
        ("blank", 2, []),
        ("one", 1, ["a"]),
        ("two", 1, []),
        ("two", 2, ["a"]),
        ("two", 3, ["a"]),
    ]
    baskets_df = create_literal_df(
        spark,
        random_rows + low_cardinality_rows,
        "g string, id int, items array<string>",
    )
    result = cluster_baskets(baskets_df, "g", "items", 4, seed=0)
    assert_rows(
        result,
        cluster_baskets(baskets_df.repartition(3, "id"), "g", "items", 4, seed=0),
    )
    summary = result.groupBy("g").agg(
        F.count_distinct("segment"), F.max("squared_distance") == 0
    )
    assert_rows(
        summary,
        [("varied", 4, False), ("blank", 1, True), ("one", 1, True), ("two", 2, True)],
    )
