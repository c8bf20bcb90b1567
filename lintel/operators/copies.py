"""Deduplicate rows and join them to a lookup table in a single shuffle.

``distinct()`` partitions by all columns, so a subsequent join needs a second shuffle. Exact duplicates match on
every column, so partitioning by the join key also co-locates them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.joins import (
    SALT_COLUMN,
    estimate_salt_buckets,
    replicate_for_salts,
    add_salt,
    lookup_join,
)
from lintel.sources.sizes import (
    estimate_grouping_tasks,
    repartition_by_keys,
    within_broadcast_limit,
)

# AQE cannot split a skewed deduplication task, so hot keys get this many times more salt buckets than in a join.
SALT_MULTIPLIER = 8


def deduplicate_and_join(
    df: DataFrame,
    id_col: str,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Drop exact duplicates and join to ``lookup`` on ``keys``. Rows with the same ``id_col`` must be identical.

    Hot keys are salted by ``id_col``, which spreads their rows while keeping duplicates co-located. Each task holds
    all its rows in memory, so the partition count scales with the input to keep partition size bounded.
    """
    num_partitions = estimate_grouping_tasks(df)
    if not num_partitions and within_broadcast_limit(lookup):
        return lookup_join(df.distinct(), lookup, keys, how)
    hot_keys, hot_ids = estimate_salt_buckets(df, keys, [id_col], tasks=num_partitions)
    if hot_ids:
        # Salting cannot spread duplicates of a single row, so deduplicate them map-side before the salted shuffle.
        is_hot_id = F.xxhash64(id_col).isin(*hot_ids)
        df = df.filter(is_hot_id).distinct().unionByName(df.filter(~is_hot_id))
    salt_buckets = {
        key_hash: SALT_MULTIPLIER * count for key_hash, count in hot_keys.items()
    }
    deduplicated = repartition_by_keys(
        add_salt(df, keys, salt_buckets, salt=F.xxhash64(id_col)),
        [*keys, SALT_COLUMN],
        num_partitions,
    ).distinct()
    return deduplicated.join(
        replicate_for_salts(lookup, keys, salt_buckets), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)
