"""Mix sources to target weights using systematic sampling (Madow, 1949).

A source's documents are assigned consecutive intervals whose lengths equal their expected number of copies. All
intervals are shifted by one random offset, and a document is emitted once per integer in its interval. Because
documents are ordered by size, a source's sampled word count differs from its target by less than its largest document.

To avoid processing a whole source in one task, positions are computed with hierarchical prefix sums. A document's
position adds up the counts of smaller documents, same-size documents in earlier buckets (``road``), documents in
earlier sub-buckets (``lane``) of its bucket, and preceding documents in its own sub-bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.llm.columns import null_to_empty, word_count
from lintel.sources.scratch import materialize
from lintel.sources.sizes import repartition_small_input

# Buckets per (source, size) group, and sub-buckets per bucket. Limits skew, e.g. from heavily duplicated documents.
NUM_BUCKETS = 64
# Columns that locate a document in the sampling order. ``line`` is a non-null encoding of the source, used as a join key.
POSITION_COLUMNS = ["line", "size", "road", "lane"]

Weights = Mapping[str | None, float] | Sequence[float]


def source_targets(
    sizes_df: DataFrame, weights: Weights, total_factor: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source`` and ``source_size``.

    A budget of ``total_factor`` times the total size is allocated by weight. Each target is capped at ``max_copies``
    times its source size, and the excess is redistributed by weight until no target exceeds its cap. ``weights`` is
    either a mapping from source to weight (default 0) or a sequence assigned round-robin to the sorted sources,
    nulls last.
    """
    weighted_df = sizes_df.withColumns(
        {
            "weight": _source_weight(weights),
            "ceiling": F.col("source_size") * max_copies,
        }
    )
    # Water-filling: sources reach their caps in this order. The remaining budget per unit of weight rises with each
    # capped source, then falls.
    cap_order = Window.orderBy(
        F.try_divide("ceiling", "weight").asc_nulls_last(), "source"
    )
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = cap_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining_budget = F.sum("source_size").over(full_window) * total_factor - (
        F.sum("ceiling").over(running_window) - F.col("ceiling")
    )
    remaining_weight = F.sum("weight").over(full_window) - (
        F.sum("weight").over(running_window) - F.col("weight")
    )
    levels_df = weighted_df.withColumn(
        "level",
        F.when(
            F.col("weight") > 0, F.try_divide(remaining_budget, remaining_weight)
        ).otherwise(0.0),
    )
    target = F.least("ceiling", F.col("weight") * F.max("level").over(full_window))
    return levels_df.select(*sizes_df.columns, target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_factor: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample so that every source approximates its ``source_targets``.

    Adds or replaces ``size`` (in words), the source's ``source_size`` and ``target``, and ``copies``. Null is treated
    as a regular source. A null text has size 0, and a source with no words yields no copies. Duplicate rows and rows
    with null IDs count as separate documents. The result is deterministic for the same rows and ``seed``.
    """
    added_cols = ["size", "source_size", "target", "copies"]
    passthrough_cols = [
        F.col(_temp_column_name(index)).alias(name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    ]
    return _sample_copies(docs, weights, total_factor, max_copies, seed).select(
        *passthrough_cols, *added_cols
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    total_factor: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_mix`` specifies."""
    plan_df = _sample_copies(docs, weights, total_factor, max_copies, seed)
    exploded_df = plan_df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    )
    return exploded_df.select(*map(_temp_column_name, range(len(docs.columns)))).toDF(
        *docs.columns
    )


def _temp_column_name(index: int) -> str:
    """Return a temporary name for an input column to avoid name collisions."""
    return f"input{index}"


def _sample_copies(
    docs: DataFrame, weights: Weights, total_factor: float, max_copies: int, seed: int
) -> DataFrame:
    salt = F.floor(_uniform_hash(F.col("doc_id"), seed) * NUM_BUCKETS**2)
    helper_cols = {
        "source": F.col("source"),
        "line": null_to_empty(F.concat(F.lit("="), "source")),
        "size": word_count("text"),
        "road": F.floor(salt / NUM_BUCKETS),
        "lane": salt % NUM_BUCKETS,
        "order": F.struct("doc_id", F.xxhash64("text")),
    }
    df = (
        repartition_small_input(docs)
        .select("*", *helper_cols.values())
        .toDF(*map(_temp_column_name, range(len(docs.columns))), *helper_cols)
    )
    bucket_counts_df = materialize(df.groupBy("source", *POSITION_COLUMNS).count())
    sizes_df = bucket_counts_df.groupBy("line", "source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    offsets_df = (
        source_targets(sizes_df, weights, total_factor, max_copies)
        .drop("source")
        .withColumn("ahead", F.lit(0))
    )
    for depth in range(1, len(POSITION_COLUMNS)):
        counts_df = bucket_counts_df.groupBy(*POSITION_COLUMNS[: depth + 1]).agg(
            F.sum("count").alias("count")
        )
        prefix_sums_df = counts_df.select(
            *POSITION_COLUMNS[: depth + 1],
            _count_before(POSITION_COLUMNS[:depth], POSITION_COLUMNS[depth]).alias(
                "step"
            ),
        )
        offsets_df = (
            prefix_sums_df.join(offsets_df, POSITION_COLUMNS[:depth])
            .withColumn("ahead", F.col("ahead") + F.col("step"))
            .drop("step")
        )
    # The join key matches the window's partition key, so the rows are shuffled only once.
    row_number = F.row_number().over(
        Window.partitionBy(*POSITION_COLUMNS).orderBy("order")
    )
    df = df.join(offsets_df, POSITION_COLUMNS).withColumn(
        "place", F.col("ahead") + row_number
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    random_offset = _uniform_hash(F.col("source"), seed)
    num_copies = F.floor(F.col("place") * sampling_rate + random_offset) - F.floor(
        (F.col("place") - 1) * sampling_rate + random_offset
    )
    return df.withColumn("copies", F.least(num_copies, F.lit(max_copies)))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return F.coalesce(*weight_exprs, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _count_before(partition_cols: Sequence[str], order_col: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("count")


def _uniform_hash(value: Column, seed: int) -> Column:
    """Hash ``value`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), null_to_empty(value.cast("string"))))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32
