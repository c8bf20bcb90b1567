"""Approximate nearest neighbour search by inner product, using a sharded graph index.

Rows are hash-partitioned into shards by id, so shards are balanced regardless of the vector distribution, and each
shard gets its own graph (see ``graph``). Queries are hash-partitioned into blocks in the same way. A task searches one
shard with one query block, and only each query's top k rows from that shard are shuffled.

Vector tables have ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its id is null or its
vector is null, empty, all zeros, or has a null or non-finite component. Only vectors of the same dimension are
compared. Results are deduplicated by id: an id is never its own neighbour, and appears once, with its best score.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.arrays import change_mask, expand_runs, run_starts
from lintel.llm.graph import (
    POINTS_PER_BATCH,
    Graph,
    scale_and_pad,
    beam_search,
    build_graph,
    normalize_vectors,
)
from lintel.operators.ranking import top_per_group
from lintel.sources.scratch import materialize

# Identical vectors share a node. ``ids`` holds the row ids of all nodes, and ``members`` the row count per node.
INDEX_SCHEMA = "dimensions int, shard int, vectors binary, ids binary, members binary, edges binary, entries binary"
# Every query searches every shard, so shard size grows with the square root of the row count, capped by task memory.
SHARD_ROWS = range(4096, 65536)
BLOCK_ROWS = 4096
MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# Takes a shard and its vectors, and returns a function that maps each query vector to a row of candidate nodes.
Searcher = Callable[[dict, np.ndarray], Callable[[np.ndarray], np.ndarray]]


def build_index(
    vectors: DataFrame,
    shard_rows: int | None = None,
    max_degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
) -> DataFrame:
    """Build an index of all valid rows. The result has one row per shard and can be stored like any table.

    ``max_degree`` limits the edges per node, ``beam_width`` applies to the searches for candidate edges, and ``alpha``
    relaxes the pruning. If ``shard_rows`` is omitted, the shard size is derived from the row count.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, nodes = np.unique(
            _embedding_matrix(rows), axis=0, return_inverse=True
        )
        nodes, ids = np.unique(np.array([nodes, rows["vec_id"].to_numpy()]), axis=1)
        graph = build_graph(unique_vectors, max_degree, beam_width, alpha)
        arrays = {
            "vectors": unique_vectors,
            "ids": ids,
            "members": np.bincount(nodes),
            **graph._asdict(),
        }
        key = {"dimensions": rows["dimensions"][:1], "shard": rows["shard"][:1]}
        return pa.table(
            key | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    df, num_shards = _assign_partitions(vectors, "shard", shard_rows)
    return materialize(
        df.repartitionById(num_shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(build_shard, INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_factor: float = 2.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query, found by a beam search in every shard.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product of the original vectors
    in double precision. Ties go to the smaller id. The beam width is ``beam_factor`` times the square root of the shard
    size, which keeps recall stable as shards grow.
    """

    def make_graph_searcher(
        shard: dict, vectors: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        edges = np.frombuffer(shard["edges"], np.int32).reshape(len(vectors), -1)
        points = scale_and_pad(vectors)
        graph = Graph(edges, np.frombuffer(shard["entries"], np.int32))
        beam_width = max(
            round(beam_factor * math.sqrt(max(len(vectors), SHARD_ROWS.start))), k + 1
        )
        return lambda query_vectors: beam_search(
            points, graph, normalize_vectors(query_vectors), beam_width
        )[0]

    return _search(index, queries, k, block_rows, make_graph_searcher)


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Return the recall@k of ``results``, measured against a brute-force search of the index."""

    def make_brute_force_searcher(
        _: dict, vectors: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        return lambda query_vectors: np.argsort(-(query_vectors @ vectors.T))[
            :, : 2 * k + 1
        ]

    exact = _search(index, queries, k, BLOCK_ROWS, make_brute_force_searcher)
    hits = exact.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _assign_partitions(
    vectors: DataFrame, partition_col: str, target_rows: int | None
) -> tuple[DataFrame, int]:
    """Hash valid rows into partitions of about ``target_rows``. Return the tagged rows and the partition count."""
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    total = df.count()
    num_partitions = (
        total
        // (
            target_rows
            or min(max(16 * math.isqrt(total), SHARD_ROWS.start), SHARD_ROWS.stop)
        )
        + 1
    )
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
    return (
        df.withColumns(
            {"dimensions": F.size("embedding"), partition_col: partition_id.cast("int")}
        ),
        num_partitions,
    )


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    make_searcher: Searcher,
) -> DataFrame:
    def search_tile(shards: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = [MATCH_SCHEMA.empty_table()]
        for shard in shards.to_pylist():
            vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["dimensions"])
            find_candidates = make_searcher(shard, vectors)
            for start in range(0, len(query_block), POINTS_PER_BATCH):
                batch = query_block.slice(start, POINTS_PER_BATCH)
                matches.append(
                    _top_matches(
                        shard,
                        vectors,
                        batch,
                        find_candidates(_embedding_matrix(batch)),
                        k,
                    )
                )
        grouped = pa.concat_tables(matches).group_by(
            ["query_id", "vec_id"], use_threads=False
        )
        return grouped.aggregate([("score", "max")]).rename_columns(
            {"score_max": "score"}
        )

    valid_queries, num_blocks = _assign_partitions(queries, "block", block_rows)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    tile_keys = ["shard", "block", "dimensions"]
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        return (
            df.withColumn(replica_col, replica_ids)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    tiles = replicate_and_group(index, "block", num_blocks).cogroup(
        replicate_and_group(valid_queries, "shard", num_shards)
    )
    shard_matches = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    nearest = top_per_group(shard_matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return nearest.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _top_matches(
    shard: dict, vectors: np.ndarray, queries: pa.Table, candidates: np.ndarray, k: int
) -> pa.Table:
    """Score candidate nodes exactly, expand them to rows, and keep the top ``k`` ids per query, excluding its own."""
    ids = np.frombuffer(shard["ids"], np.int64)
    member_counts = np.frombuffer(shard["members"], np.int64)
    query_ids = queries["vec_id"].to_numpy()
    query_idx, candidate_idx = np.nonzero(candidates < len(vectors))
    nodes = candidates[query_idx, candidate_idx]
    scores = np.zeros(len(query_idx))
    # Sum in component order, so that identical vectors get exactly the same score wherever they are stored.
    for query_component, node_component in zip(_embedding_matrix(queries).T, vectors.T):
        scores += query_component[query_idx] * node_component[nodes]
    capped_counts = np.minimum(member_counts[nodes], k + 1)
    vec_ids = ids[expand_runs(run_starts(member_counts)[nodes], capped_counts)]
    query_idx = np.repeat(query_idx, capped_counts)
    scores = np.repeat(scores, capped_counts)
    order = np.lexsort((-scores, vec_ids, query_idx))
    order = order[
        (change_mask(query_idx[order]) | change_mask(vec_ids[order]))
        & (vec_ids[order] != query_ids[query_idx[order]])
    ]
    order = order[np.lexsort((-scores[order], query_idx[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        [query_ids[query_idx[order]], vec_ids[order], scores[order]],
        schema=MATCH_SCHEMA,
    )
