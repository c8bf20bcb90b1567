"""Exact substring deduplication with suffix arrays: remove text that also occurs in an earlier document.

The corpus suffixes are partitioned into fixed-size shards so that suffixes with the same prefix are co-located (see
``segments``). Each shard's suffix array is built bucket by bucket (see ``suffix_array``). Within each group of
suffixes sharing a prefix, all except those from the document with the smallest id are duplicates.

Three measures bound resource usage regardless of data size and skew:

- Every task sorts and deduplicates locally before the shuffle, so it emits a passage once however many of its
  documents contain it. A hot anchor that occurs in *different* contexts is partitioned by the whole window instead.
- A task writes to at most ``fan_out`` shards. More shards take multiple shuffle hops, one per digit of the key.
- The keys are processed in rounds, and each round's shuffle files are released before the next starts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.arrays import (
    change_mask,
    limit_arrow_batch_size,
    release_memory,
    find_true_runs,
)
from lintel.llm.columns import null_to_empty
from lintel.llm.segments import (
    ANCHOR_BYTES,
    SEGMENT_DTYPE,
    Segments,
    pack_rows,
    unpack_rows,
)
from lintel.llm.suffix_array import SuffixSorter
from lintel.operators.bundles import batch_by_size
from lintel.sources.scratch import materialize_and_release
from lintel.sources.sizes import repartition_small_input

SHARD_BYTES = 4 << 20
FAN_OUT = 512
BLOCK_BYTES = 2 << 20
PIECE_BYTES = 1 << 20
ROUNDS_PER_HOP = 2
# Size of the key space that remains after a key has been routed to its shard.
KEYS_PER_SHARD = 1 << 24
# Hot anchor detection samples 1 in 16 documents, then 1 in 16 of their segments.
SAMPLE_STEP = 16
# Size of the hot anchor bitmap in bits (2 MB). A false positive adds shuffle traffic but does not affect results.
COMMON_BITS = 1 << 24

# A message with null text lists windows that are already known to be duplicates.
MESSAGE_SCHEMA = "shard long, rows binary, text binary"
SPAN_SCHEMA = "doc_id long, variant long, start long, stop long"
REMOVAL_SCHEMA = "removed array<struct<start: long, stop: long>>, kept binary"


@dataclass(frozen=True)
class Route:
    """Shuffle plan for routing a window to one of ``fan_out ** hops`` shards."""

    width: int
    fan_out: int
    hops: int

    @classmethod
    def plan(cls, width: int, num_shards: int, fan_out: int) -> "Route":
        """Choose the fewest hops that reach ``num_shards`` shards, then the smallest sufficient fan-out."""
        hops = max(1, math.ceil(math.log(num_shards, fan_out)))
        return cls(width, math.ceil(num_shards ** (1 / hops)), hops)

    @property
    def shards(self) -> int:
        return self.fan_out**self.hops

    @property
    def waves(self) -> int:
        return ROUNDS_PER_HOP * self.hops


def mark_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Mark every byte in a ``min_bytes``-long substring that also occurs in a document with a smaller ``doc_id``.

    Returns ``docs`` with two added columns: ``removed``, the maximal spans of such bytes in the UTF-8 ``text``, and
    ``kept``, the remaining bytes. Existing columns with those names are replaced. Substrings are matched against the
    original input and never cross documents. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. ``shard_bytes`` (text per
    shard) and ``fan_out`` do not affect the result.
    """
    df = _with_spans(docs, min_bytes, shard_bytes, fan_out).select(
        "row", _remove_spans(whole_characters=False)
    )
    kept_bytes = F.coalesce("cut.kept", null_to_empty("row.text").cast("binary"))
    marked_row = (
        F.col("row")
        .withField("removed", F.col("cut.removed"))
        .withField("kept", kept_bytes)
    )
    return df.select(marked_row.alias("row")).select("row.*")


def drop_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove the spans found by ``mark_duplicate_substrings`` from ``text``, dropping documents that become empty.

    A character split by a span boundary is removed entirely. All other columns are unchanged, as are texts without
    duplicates, including null and empty ones.
    """
    df = _with_spans(docs, min_bytes, shard_bytes, fan_out).select(
        "row", _remove_spans(whole_characters=True)
    )
    df = df.filter(~F.length("cut.kept").eqNullSafe(0))
    text = F.coalesce(F.col("cut.kept").cast("string"), "row.text")
    return df.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _with_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int, fan_out: int
) -> DataFrame:
    """Return each ``row`` struct with its possibly overlapping duplicate spans (``starts``, ``stops``), or nulls."""
    if min_bytes < ANCHOR_BYTES:
        raise ValueError(
            f"Passages shorter than {ANCHOR_BYTES} bytes cannot be searched"
        )
    eligible = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    )
    total_bytes, has_id_conflicts = _corpus_stats(
        docs.filter(F.col("doc_id").isNotNull())
    )
    variant = F.xxhash64("text") if has_id_conflicts else F.lit(0).cast("long")
    key_cols = F.col("doc_id").cast("long").alias("doc_id"), variant.alias("variant")
    texts = repartition_small_input(
        limit_arrow_batch_size(eligible).select(
            *key_cols, F.col("text").cast("binary").alias("body")
        )
    )
    route = Route.plan(min_bytes, total_bytes // shard_bytes + 1, fan_out)
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        _hot_anchor_bitmap(texts, min_bytes, shard_bytes // 4)
    )
    round_spans = [
        materialize_and_release(_find_spans_in_round(texts, route, i, hot_anchors))
        for i in range(route.waves)
    ]
    spans = reduce(DataFrame.union, round_spans).groupBy("doc_id", "variant")
    spans = spans.agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
    )
    return docs.select(F.struct("*").alias("row"), *key_cols).join(
        spans, ["doc_id", "variant"], "left"
    )


def _corpus_stats(docs: DataFrame) -> tuple[int, bool]:
    """Return the total text size in bytes and whether any id maps to more than one distinct text."""
    texts = docs.select(
        "doc_id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("hash")
    )
    id_stats = texts.groupBy("doc_id").agg(
        F.sum("size").alias("size"), (F.min("hash") != F.max("hash")).alias("differ")
    )
    total_bytes, has_id_conflicts = id_stats.agg(
        F.sum("size"), F.bool_or("differ")
    ).first()
    return total_bytes or 0, bool(has_id_conflicts)


def _hot_anchor_bitmap(texts: DataFrame, width: int, max_windows: int) -> np.ndarray:
    """Build a bitmap of the keys estimated, by sampling, to have more than ``max_windows`` windows."""

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for block in _blocks(batches, width):
            rows = block.rows[rng.integers(SAMPLE_STEP, size=len(block.rows)) == 0]
            yield pa.record_batch(
                {"key": rows["key"], "windows": np.minimum(rows["windows"], width)}
            )

    sample = texts.filter(F.xxhash64("doc_id") % SAMPLE_STEP == 0).mapInArrow(
        sample_keys, "key long, windows long"
    )
    key_counts = sample.groupBy("key").agg(F.sum("windows").alias("windows"))
    hot_bits = (
        key_counts.filter(F.col("windows") * SAMPLE_STEP**2 > max_windows)
        .select(F.col("key") % COMMON_BITS)
        .distinct()
    )
    flags = np.zeros(COMMON_BITS, bool)
    flags[hot_bits.toArrow().column(0).to_numpy()] = True
    return np.packbits(flags, bitorder="little")


def _find_spans_in_round(
    texts: DataFrame, route: Route, round_index: int, hot_anchors: Broadcast
) -> DataFrame:
    """Find the duplicate byte spans among the windows whose keys are assigned to this round."""

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, route.width):
            source_shard = hash(block.rows[0].item()) % route.shards
            bit = block.rows["key"] % COMMON_BITS
            is_hot = hot_anchors.value[bit >> 3] >> (bit & 7) & 1
            block = block.pick(np.flatnonzero(is_hot == 0)).plus(
                block.pick(np.flatnonzero(is_hot)).by_window()
            )
            block = block.pick(
                np.flatnonzero(block.rows["key"] % route.waves == round_index)
            )
            block.rows["key"] = (
                block.rows["key"] // route.waves % (route.shards * KEYS_PER_SHARD)
            )
            yield _build_messages(
                *_split_duplicate_windows(block), source_shard, 0, route
            )

    def make_forwarder(hop: int):
        def forward_messages(messages: pa.Table) -> pa.Table:
            return pa.table(
                _build_messages(
                    *_process_messages(messages, route.width),
                    messages["shard"][0].as_py(),
                    hop,
                    route,
                )
            )

        return forward_messages

    def emit_spans(messages: pa.Table) -> pa.Table:
        rows, _ = _process_messages(messages, route.width)
        stop = rows["offset"] + rows["windows"] + route.width - 1
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "variant": rows["variant"],
                "start": rows["offset"],
                "stop": stop,
            }
        )

    # The duplicates found in a block depend on which rows it contains, so a retried task must see the same row order.
    messages_df = texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        partition_windows, MESSAGE_SCHEMA
    )
    for hop in range(1, route.hops):
        messages_df = messages_df.groupBy("shard").applyInArrow(
            make_forwarder(hop), MESSAGE_SCHEMA
        )
    return (
        messages_df.repartition(_num_tasks(texts, route), "shard")
        .groupBy("shard")
        .applyInArrow(emit_spans, SPAN_SCHEMA)
    )


def _num_tasks(texts: DataFrame, route: Route) -> int:
    """Return the task count: the larger of the fan-out and the session's shuffle partition count."""
    return max(
        route.fan_out, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Segments]:
    """Yield a task's texts as size-bounded blocks of keyed segments. Long texts are split into overlapping chunks."""

    def iter_chunks() -> Iterator[tuple[tuple, memoryview]]:
        for batch in batches:
            for doc_id, variant, body in zip(
                batch["doc_id"].to_pylist(), batch["variant"].to_pylist(), batch["body"]
            ):
                body = memoryview(body.as_buffer())
                for offset in range(0, len(body) - width + 1, PIECE_BYTES):
                    chunk = body[offset : offset + PIECE_BYTES + width - 1]
                    yield (doc_id, variant, offset, len(chunk) - width + 1, 0), chunk

    for block in batch_by_size(iter_chunks(), lambda item: len(item[1]), BLOCK_BYTES):
        text = np.frombuffer(b"".join(chunk for _, chunk in block), np.uint8)
        yield Segments.end_to_end(
            text, np.array([row for row, _ in block], SEGMENT_DTYPE), width
        ).by_anchor()


def _split_duplicate_windows(segments: Segments) -> tuple[np.ndarray, Segments]:
    """Split windows into duplicates (also present in these segments under a smaller ``doc_id``) and the rest."""
    release_memory()
    order = np.argsort(segments.rows["key"])
    is_group_start = change_mask(segments.rows["key"][order])
    doc_ids = segments.rows["doc_id"][order]
    group_ids = np.cumsum(is_group_start)
    # Keys that occur in only one document need no comparison.
    is_candidate = np.zeros(len(order), bool)
    is_candidate[order] = np.isin(
        group_ids, group_ids[change_mask(doc_ids) & ~is_group_start]
    )
    candidates = segments.pick(np.flatnonzero(is_candidate))
    compacted = candidates.copied()
    is_window = compacted.window_mask()
    is_duplicate = _mark_duplicate_windows(compacted, np.flatnonzero(is_window))
    remaining = compacted.parts(*find_true_runs(is_window & ~is_duplicate))
    shifts = (candidates.starts - compacted.starts)[
        np.searchsorted(compacted.starts, remaining.starts, "right") - 1
    ]
    remaining = segments.pick(np.flatnonzero(~is_candidate)).plus(
        remaining._replace(starts=remaining.starts + shifts)
    )
    return compacted.parts(*find_true_runs(is_duplicate)).rows, remaining


def _mark_duplicate_windows(segments: Segments, suffixes: np.ndarray) -> np.ndarray:
    """Scan the suffix array and mark each suffix whose group of equal windows includes a smaller ``doc_id``."""
    _, doc_ranks = np.unique(segments.rows["doc_id"], return_inverse=True)
    doc_ranks = np.repeat(
        doc_ranks.astype(np.int32), segments.rows["windows"] + segments.width - 1
    )
    sorter = SuffixSorter(segments.text, segments.width)
    is_duplicate = np.zeros(len(segments.text), bool)
    for bucket in sorter.buckets(suffixes):
        is_group_start = sorter.opens_group(bucket)
        bucket_ranks = doc_ranks[bucket]
        min_ranks = np.minimum.reduceat(bucket_ranks, np.flatnonzero(is_group_start))
        is_duplicate[
            bucket[bucket_ranks > min_ranks[np.cumsum(is_group_start) - 1]]
        ] = True
    return is_duplicate


def _build_messages(
    duplicates: np.ndarray, remaining: Segments, shard: int, hop: int, route: Route
) -> pa.RecordBatch:
    """Build shuffle messages, consuming one digit of each segment's key to replace this hop's digit of the shard id."""
    digits = (remaining.rows["key"] % route.fan_out).astype(
        np.min_scalar_type(route.fan_out)
    )
    order = np.argsort(digits, kind="stable")
    remaining = remaining.pick(order).copied()
    digits = digits[order]
    remaining.rows["key"] //= route.fan_out
    stride = route.fan_out**hop
    base_shard = shard - shard // stride % route.fan_out * stride
    compressor = zstandard.ZstdCompressor(level=1)
    group_starts = np.flatnonzero(change_mask(digits)).tolist()
    messages = [(shard, pack_rows(duplicates, compressor), None)]
    for start, stop in zip(group_starts, [*group_starts[1:], len(digits)]):
        messages.append(
            (
                base_shard + int(digits[start]) * stride,
                *remaining.pack(start, stop, compressor),
            )
        )
    shards, rows, texts = zip(*messages)
    return pa.record_batch(
        {"shard": shards, "rows": rows, "text": pa.array(texts, pa.binary())}
    )


def _process_messages(messages: pa.Table, width: int) -> tuple[np.ndarray, Segments]:
    """Deduplicate a shard's messages, returning all duplicates found so far and the remaining windows."""
    payloads = list(zip(messages["rows"].to_pylist(), messages["text"].to_pylist()))
    known_duplicates = unpack_rows([rows for rows, text in payloads if text is None])
    new_duplicates, remaining = _split_duplicate_windows(
        Segments.unpack(
            [payload for payload in payloads if payload[1] is not None], width
        )
    )
    return np.append(known_duplicates, new_duplicates), remaining


def _remove_spans(whole_characters: bool) -> Column:
    """Merge ``starts`` and ``stops`` into maximal spans and return them with the remaining bytes (null if no spans)."""

    @F.arrow_udf(REMOVAL_SCHEMA)
    def remove_spans_udf(
        bodies: pa.Array, all_starts: pa.Array, all_stops: pa.Array
    ) -> pa.Array:
        removed_spans = [[] for _ in bodies]
        kept_bytes = [None] * len(bodies)
        for row in np.flatnonzero(bodies.is_valid()).tolist():
            starts, stops, text = (
                np.sort(all_starts[row].values),
                np.sort(all_stops[row].values),
                bodies[row].as_py(),
            )
            has_gap = starts[1:] > stops[:-1]
            starts, stops = (
                starts[np.append(True, has_gap)].tolist(),
                stops[np.append(has_gap, True)].tolist(),
            )
            chunks = [
                text[start:stop]
                for start, stop in zip([0, *stops], [*starts, len(text)])
            ]
            if whole_characters:
                chunks = [chunk.decode(errors="ignore").encode() for chunk in chunks]
            removed_spans[row], kept_bytes[row] = list(zip(starts, stops)), b"".join(
                chunks
            )
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array(removed_spans, spans_type), pa.array(kept_bytes, pa.binary())],
            ["removed", "kept"],
        )

    body = F.when(F.col("starts").isNotNull(), F.col("row.text").cast("binary"))
    # Marked non-deterministic only so that a filter on the result does not make Spark evaluate the UDF twice.
    return remove_spans_udf.asNondeterministic()(body, "starts", "stops").alias("cut")
