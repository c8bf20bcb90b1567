"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using exact search in vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates become one point. The top of the tree, fitted to a bounded
sample, assigns each point to one shard. A point near a boundary is also sent to the neighbouring shards as a remote
query (``is_guest``). Each shard builds a subtree over its local points. Links are reduced to star graphs before a
task emits them.
"""

import re
from collections.abc import Iterator
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.arrays import limit_arrow_batch_size
from lintel.llm.columns import null_to_empty
from lintel.llm.vantage import Branch, build_tree, route_to_leaves, hamming_distances
from lintel.operators.bundles import batch_by_size
from lintel.operators.components import (
    LINKS_PER_BATCH,
    connected_components,
    star_links,
)
from lintel.operators.joins import lookup_join
from lintel.operators.ranking import first_per_group
from lintel.sources.scratch import materialize
from lintel.sources.sizes import repartition_small_input

SEED = 42
WHITE_SPACE = re.compile(rb"\s")
# Small enough that a chunk's shingle count fits in 16 bits.
BYTES_PER_CHUNK = 1 << 16
LEAF_POINTS = 128
QUERIES_PER_BATCH = 1024
POINTS_PER_BATCH = 1 << 20
# The top of the tree is fitted to this many points per shard. Beyond MAX_SHARDS, shards grow in size rather than
# in number, which caps the sample at 32 MB.
SAMPLE_PER_SHARD = 64
MAX_SHARDS = 1 << 16

EMPTY_POINTS = np.empty(0, np.uint64)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint as a long: the bits that are set in the XXH64 of over half its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as one shingle. A null text, or one without words, has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(value.as_py(), shingle_words) for value in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_points: int = 1 << 15,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and grouping is transitive. Duplicate rows
    are preserved. A row with a null id is linked like any other, and a group with only null ids has a null
    ``component_id``. Other columns are ignored. ``shard_points`` does not affect the result.
    """
    fingerprints = _fingerprint_rows(docs, shingle_words)
    representatives = _group_representatives(fingerprints, max_distance, shard_points)
    joined = lookup_join(fingerprints, representatives, ["fingerprint"])
    return joined.select(
        "doc_id",
        "fingerprint",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_points: int = 1 << 15,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group of ``near_duplicate_groups``. All columns are preserved."""
    fingerprints = _fingerprint_rows(docs, shingle_words)
    members = lookup_join(
        fingerprints,
        _group_representatives(fingerprints, max_distance, shard_points),
        ["fingerprint"],
        "inner",
    )
    dedup_flags = members.groupBy("identity").agg(
        F.bool_or(F.col("identity") == F.col("leader")).alias("stays"),
        (F.count("*") > 1).alias("repeated"),
    )
    dedup_flags = materialize(dedup_flags.filter(~F.col("stays") | F.col("repeated")))
    keyed_docs = docs.select(F.struct("*").alias("row"), _row_identity())
    deduped = lookup_join(
        keyed_docs, dedup_flags, ["identity"], "left_anti", key_source=fingerprints
    )
    if not (tied_representatives := dedup_flags.filter("stays")).isEmpty():
        duplicates = lookup_join(
            keyed_docs,
            tied_representatives,
            ["identity"],
            "left_semi",
            key_source=fingerprints,
        )
        deduped = deduped.unionByName(
            first_per_group(duplicates, ["identity"], [F.xxhash64(F.to_json("row"))])
        )
    return deduped.select("row.*")


def hamming_links(points: DataFrame, max_distance: int, shard_points: int) -> DataFrame:
    """Return links connecting exactly the distinct fingerprints joined by a chain of pairs within ``max_distance``."""
    shard_tree, num_shards = _fit_shards(points, shard_points)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batch_by_size(batches, len, POINTS_PER_BATCH):
            fingerprints = np.concatenate(
                [batch["fingerprint"].to_numpy() for batch in batch_group]
            ).view(np.uint64)
            for shard, local, remote in route_to_leaves(
                shard_tree, fingerprints, EMPTY_POINTS, max_distance
            ):
                payloads = [local.tobytes(), remote.tobytes()]
                yield pa.record_batch(
                    {
                        "shard": [shard, shard],
                        "is_guest": [False, True],
                        "points": payloads,
                    }
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            for links in batch_by_size(
                _close_pairs(rows, max_distance),
                lambda pairs: pairs.shape[1],
                LINKS_PER_BATCH,
            ):
                node, other = star_links(np.concatenate(links, axis=1).view(np.int64))
                yield pa.record_batch({"node": node, "other": other})

    sharded = points.select("fingerprint").mapInArrow(
        route_to_shards, "shard long, is_guest boolean, points binary"
    )
    sharded = sharded.repartition(num_shards, "shard").sortWithinPartitions(
        "shard", "is_guest"
    )
    return sharded.mapInArrow(search_shards, "node long, other long")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for words in _word_chunks(text, shingle_words):
        length = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, start, None) for start in range(length)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield a text's words in bounded chunks, which overlap so that every shingle is in exactly one chunk."""
    start, words, is_short = 0, [], True
    while start < len(text):
        separator = WHITE_SPACE.search(text, start + BYTES_PER_CHUNK)
        stop = separator.end() if separator else len(text)
        words = words + text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        yield words


def _row_identity() -> Column:
    """Return a composite row key, ordered so that the smallest key in a group is its representative."""
    fields = (
        F.col("doc_id").isNull().alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("identity")


def _fingerprint_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = repartition_small_input(
        limit_arrow_batch_size(docs).select("doc_id", "text")
    )
    return materialize(
        texts.select(
            "doc_id",
            _row_identity(),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )


def _group_representatives(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the row key of the group's representative."""
    points = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("leader"), F.count("*").alias("rows")
    )
    points = materialize(points)
    # Materialize the links first, because a task's star graphs depend on the arrival order of its remote queries.
    components = materialize(
        connected_components(
            materialize(hamming_links(points, max_distance, shard_points))
        )
    )
    points = points.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    points = points.filter(F.col("component").isNotNull() | (F.col("rows") > 1))
    points = materialize(
        points.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = points.groupBy("component").agg(F.min("leader").alias("leader"))
    return materialize(
        lookup_join(points.drop("leader"), representatives, ["component"]).select(
            "fingerprint", "leader"
        )
    )


def _fit_shards(points: DataFrame, shard_points: int) -> tuple[Branch | int, int]:
    """Fit the top of the tree, whose leaves are the shards, and return it with the shard count."""
    total = points.count()
    if total <= shard_points:
        return 0, 1
    step = max(
        shard_points // SAMPLE_PER_SHARD, total // (MAX_SHARDS * SAMPLE_PER_SHARD), 2
    )
    sample = (
        points.filter(F.xxhash64("fingerprint") % step == 0)
        .select("fingerprint")
        .toArrow()
    )
    shard_tree, leaves = build_tree(
        sample.column(0).to_numpy().view(np.uint64), SAMPLE_PER_SHARD
    )
    return shard_tree, len(leaves)


def _close_pairs(rows: Iterator[dict], max_distance: int) -> Iterator[np.ndarray]:
    """Yield one shard's pairs within ``max_distance`` as 2 x n arrays.

    Local points must come first in ``rows``. The remote queries that follow are streamed.
    """
    local_chunks = [EMPTY_POINTS]
    for row in rows:
        if row["is_guest"]:
            rows = chain([row], rows)
            break
        local_chunks.append(np.frombuffer(row["points"], np.uint64))
    local = np.concatenate(local_chunks)
    root, leaves = build_tree(local, LEAF_POINTS)
    remote_batches = batch_by_size(
        (np.frombuffer(row["points"], np.uint64) for row in rows), len, POINTS_PER_BATCH
    )
    for query_sets in chain(
        [(local, EMPTY_POINTS)],
        ((EMPTY_POINTS, np.concatenate(batch)) for batch in remote_batches),
    ):
        for leaf, leaf_local, leaf_remote in route_to_leaves(
            root, *query_sets, max_distance
        ):
            queries = np.append(leaf_local, leaf_remote)
            leaf_points = leaves[leaf]
            for start in range(0, len(queries), QUERIES_PER_BATCH):
                block = queries[start : start + QUERIES_PER_BATCH]
                if len(
                    match_idx := np.flatnonzero(
                        hamming_distances(leaf_points[:, None], block) <= max_distance
                    )
                ):
                    pairs = np.array(
                        [
                            block[match_idx % len(block)],
                            leaf_points[match_idx // len(block)],
                        ]
                    )
                    yield pairs[:, pairs[0] != pairs[1]]
