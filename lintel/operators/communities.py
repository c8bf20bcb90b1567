"""Community detection on many weighted graphs at once, using greedy modularity maximization.

The modularity gain of a merge follows Clauset, Newman and Moore (2004), adapted to directed edges as in Barber's
bipartite modularity (2007). Instead of merging one pair at a time, each iteration merges every community into its
best neighbor, provided that neighbor is larger and is not itself moving. The graphs shrink with every iteration and
are processed entirely in Spark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.joins import lookup_join
from lintel.session import run_concurrently
from lintel.sources.scratch import materialize


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each destination ``node`` in each ``graph`` to a ``community``, identified by one of its nodes.

    ``edges`` has ``graph``, ``origin``, ``node`` and a positive ``weight``. The algorithm is deterministic.
    """
    total_weights = materialize(
        edges.groupBy("graph").agg(F.sum("weight").alias("total"))
    )
    edges = materialize(_sum_link_weights(lookup_join(edges, total_weights, ["graph"])))
    assignments = edges.select(
        "graph", "node", F.col("node").alias("community")
    ).distinct()
    while not (moves := materialize(_find_moves(edges))).isEmpty():
        edges, assignments = run_concurrently(
            edges.sparkSession,
            lambda: materialize(
                _sum_link_weights(
                    _apply_moves(_apply_moves(edges, moves, "origin"), moves, "node")
                )
            ),
            lambda: materialize(_apply_moves(assignments, moves, "community")),
        )
    return assignments


def _sum_link_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("graph", "total", "origin", "node").agg(
        F.sum("weight").alias("weight")
    )


def _find_moves(edges: DataFrame) -> DataFrame:
    """Return this iteration's merges as pairs of source (``mover``) and target (``partner``) communities."""
    endpoints = F.stack(
        F.lit(2),
        "origin",
        "node",
        "weight",
        F.lit(0).cast("long"),
        "node",
        "origin",
        F.lit(None),
        "weight",
    )
    bidirectional = edges.select(
        "graph", "total", endpoints.alias("mover", "partner", "out", "in")
    ).fillna({"out": 0})
    degree = F.struct(
        F.sum("in").cast("double").alias("in"), F.sum("out").cast("double").alias("out")
    )
    degrees = bidirectional.groupBy("graph", "mover").agg(degree.alias("own"))
    pairs = bidirectional.filter(F.col("mover") != F.col("partner")).groupBy(
        "graph", "total", "mover", "partner"
    )
    pairs = pairs.agg(F.sum(F.col("out") + F.col("in")).alias("between"))
    pairs = lookup_join(pairs, degrees, ["graph", "mover"], key_source=bidirectional)
    pairs = lookup_join(
        pairs,
        degrees.toDF("graph", "partner", "theirs"),
        ["graph", "partner"],
        key_source=bidirectional,
    )
    expected_weight = (
        F.col("own.out") * F.col("theirs.in") + F.col("theirs.out") * F.col("own.in")
    ) / F.col("total")
    is_target_larger = F.struct("own", "mover") < F.struct("theirs", "partner")
    candidate = F.struct(
        (F.col("between") - expected_weight).alias("gain"),
        "partner",
        is_target_larger.alias("upwards"),
    )
    best = pairs.groupBy("graph", "mover").agg(F.max(candidate).alias("best"))
    proposed_moves = best.filter(
        (F.col("best.gain") > 0) & F.col("best.upwards")
    ).select("graph", "mover", "best.partner")
    return proposed_moves.join(
        proposed_moves.select("graph", F.col("mover").alias("partner")),
        ["graph", "partner"],
        "left_anti",
    )


def _apply_moves(df: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(
        df, moves.withColumnRenamed("mover", column), ["graph", column]
    )
    return joined.withColumn(column, F.coalesce("partner", column)).drop("partner")
