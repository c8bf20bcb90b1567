"""Skew-aware joins that use salting to spread hot keys across partitions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.operators.frequencies import estimate_frequent_values
from lintel.session import create_literal_df
from lintel.sources.sizes import within_broadcast_limit

SALT_COLUMN = "_lane"
# Each salt bucket of a hot key is about a quarter the size of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key. Supports inner, left, left semi and left anti joins.

    The lookup is broadcast only if the total size of its source files is within the session's broadcast threshold.
    Otherwise a shuffle join is used: hot keys are salted, and only their lookup rows are replicated.
    Pass ``key_source`` to detect hot keys from a table that has the same key columns and is cheaper to scan
    than ``df``. Sampling affects only partition balance, never the result.
    """
    join_fn = join_null_safe if null_safe else DataFrame.join
    if within_broadcast_limit(lookup):
        return join_fn(df, F.broadcast(lookup), list(keys), how)
    (salt_buckets,) = estimate_salt_buckets(
        df if key_source is None else key_source, keys
    )
    if not salt_buckets:
        return join_fn(df, lookup, list(keys), how)
    return join_fn(
        add_salt(df, keys, salt_buckets),
        replicate_for_salts(lookup, keys, salt_buckets),
        [*keys, SALT_COLUMN],
        how,
    ).drop(SALT_COLUMN)


def estimate_salt_buckets(
    df: DataFrame, *key_sets: Sequence[str], tasks: int | None = None
) -> list[dict[int, int]]:
    """For each key set, map the hash of every key that would overload a shuffle partition to its salt bucket count.

    All ``key_sets`` share one sample. Each yields at most two hot keys per shuffle partition, regardless of the data.
    ``tasks`` overrides the session's shuffle partition count.
    """
    num_partitions = (
        tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ) * len(key_sets)
    hashes = F.explode(
        F.array(
            *(
                F.struct(F.lit(index), F.xxhash64(*keys))
                for index, keys in enumerate(key_sets)
            )
        )
    )
    salt_buckets = [{} for _ in key_sets]
    for (index, key_hash), share in estimate_frequent_values(
        df, hashes, 2 * num_partitions
    ).items():
        salt_buckets[index][key_hash] = math.ceil(
            share * num_partitions * SALT_BUCKETS_PER_PARTITION
        )
    return salt_buckets


def add_salt(
    df: DataFrame,
    keys: Sequence[str],
    salt_buckets: dict[int, int],
    salt: Column | None = None,
) -> DataFrame:
    """Assign each row a salt bucket: the integer ``salt`` modulo its key's bucket count.

    ``salt`` defaults to the input partition ID, which also spreads identical rows and is stable across task retries.
    """
    salt = F.spark_partition_id() if salt is None else salt
    return _with_salt_count(df, keys, salt_buckets).withColumn(
        SALT_COLUMN, F.pmod(salt, SALT_COLUMN).cast("int")
    )


def replicate_for_salts(
    df: DataFrame, keys: Sequence[str], salt_buckets: dict[int, int]
) -> DataFrame:
    """Replicate each row once per salt bucket of its key. Keys that are not hot have a single bucket."""
    return _with_salt_count(df, keys, salt_buckets).withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.col(SALT_COLUMN) - 1))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal. Supports inner, left, left semi and left anti joins."""
    key_struct = F.struct(*keys)
    joined = left.withColumn("_key", key_struct).join(
        right.withColumn("_key", key_struct).drop(*keys), "_key", how
    )
    return joined.drop("_key")


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], salt_buckets: dict[int, int]
) -> DataFrame:
    hot_keys_df = F.broadcast(
        create_literal_df(
            df.sparkSession, salt_buckets.items(), f"_hash bigint, {SALT_COLUMN} int"
        )
    )
    return (
        df.withColumn("_hash", F.xxhash64(*keys))
        .join(hot_keys_df, "_hash", "left")
        .fillna({SALT_COLUMN: 1})
        .drop("_hash")
    )
