"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of iterations is logarithmic in path length, and it never collects a whole component into a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.bundles import batch_by_size
from lintel.operators.joins import lookup_join
from lintel.sources.scratch import materialize

# Approximate number of edges a task processes per path compression batch.
LINKS_PER_BATCH = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another node to its ``component``, identified by the component's minimum node.

    ``edges`` must have two non-null columns of the same type. Edge direction and duplicates are ignored.
    """
    src, dst = edges.columns
    links = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    links = materialize(_compress_local_paths(links.distinct()))
    while not _is_star_forest(links):
        links = materialize(
            _compress_local_paths(_small_star(materialize(_large_star(links))))
        )
    members = links.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.col("other").alias("component"),
    )
    return members.distinct()


def star_links(edges: np.ndarray) -> np.ndarray:
    """Convert a 2 x n edge array to one edge from each non-root node to the minimum node in its component."""
    node_ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
    return node_ids[np.array([non_roots, parent[non_roots]])]


def _symmetrize(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("centre")).agg(
        F.min("other").alias("least")
    )
    joined = lookup_join(
        edges.withColumnRenamed("other", "centre"), min_neighbours, ["centre"]
    )
    return joined.select(
        "node", F.coalesce("least", "centre").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    bounds = (
        _symmetrize(edges)
        .groupBy("node")
        .agg(F.min("other").alias("low"), F.max("other").alias("high"))
    )
    return bounds.filter(
        (F.col("low") < F.col("node")) & (F.col("low") != F.col("high"))
    ).isEmpty()


def _compress_local_paths(edges: DataFrame) -> DataFrame:
    """Apply path compression within each partition. This reduces the number of iterations without a shuffle."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batch_by_size(batches, len, LINKS_PER_BATCH):
            table = pa.Table.from_batches(batch_group)
            node_ids = pc.unique(
                pa.chunked_array(table["node"].chunks + table["other"].chunks)
            ).sort()
            nodes, roots = star_links(
                np.array(
                    [
                        pc.index_in(column, node_ids).to_numpy()
                        for column in table.columns
                    ]
                )
            )
            yield pa.record_batch(
                [node_ids.take(nodes), node_ids.take(roots)], table.schema
            )

    return edges.mapInArrow(compress_partition, edges.schema)
