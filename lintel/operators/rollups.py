"""Rollup aggregations for every node of a hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.operators.joins import lookup_join
from lintel.sources.sizes import estimate_grouping_tasks, repartition_by_keys


def rollup_hierarchy(
    df: DataFrame,
    levels: Sequence[str],
    measures: Sequence[Column],
    per: Sequence[str] = (),
    from_depth: int = 0,
) -> DataFrame:
    """Aggregate by every prefix of ``levels``. ``depth`` distinguishes subtotal nulls from nulls in the data."""
    grouping_sets = [
        [*per, *levels[:depth]] for depth in range(from_depth, len(levels) + 1)
    ]
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    nodes = df.groupingSets(grouping_sets, *per, *levels).agg(depth, *measures)
    return nodes.select(*per, "depth", *levels, *nodes.columns[-len(measures) :])


def with_branch_depth(
    df: DataFrame, levels: Sequence[str], member_keys: Sequence[str]
) -> DataFrame:
    """Add ``branch_depth``: the depth at which a row's path diverges from its member's previous row, or 0 if first.

    ``df`` must have one row per member and path. Exactly one of a member's rows under a node branches at or above
    that node, which makes distinct member counts additive.
    """
    previous_path = F.lag(F.struct(*levels)).over(
        Window.partitionBy(*member_keys).orderBy(*levels)
    )
    lagged_df = repartition_by_keys(
        df, member_keys, estimate_grouping_tasks(df)
    ).withColumn("_before", previous_path)
    mismatch_depths = (
        F.when(~F.col("_before")[name].eqNullSafe(F.col(name)), depth)
        for depth, name in enumerate(levels, 1)
    )
    return lagged_df.withColumn(
        "branch_depth", F.coalesce(F.when(F.isnull("_before"), 0), *mismatch_depths)
    ).drop("_before")


def count_members(column: str, levels: Sequence[str]) -> Column:
    """Build a ``rollup_hierarchy`` measure that counts distinct members with a non-null ``column``.

    The input rows must come from ``with_branch_depth``.
    """
    depths = range(len(levels), -1, -1)
    counts = F.array(
        *(
            F.count(F.when(F.col("branch_depth") <= depth, F.col(column)))
            for depth in depths
        )
    )
    return F.zeroifnull(counts[F.bit_count(F.grouping_id())])


def with_share_of_parent(
    nodes: DataFrame, levels: Sequence[str], measure: str
) -> DataFrame:
    """Add each node's share of its parent's ``measure``. The share is null for the root."""

    def get_path_prefix(length: Column) -> Column:
        return F.when(length >= 0, F.slice(F.array(*levels), 1, length)).alias(
            "_parent"
        )

    parents = nodes.filter(F.col("depth") < len(levels)).select(
        get_path_prefix(F.col("depth")), F.col(measure).alias("_total")
    )
    joined = lookup_join(
        nodes.select("*", get_path_prefix(F.col("depth") - 1)), parents, ["_parent"]
    )
    return joined.select(
        *nodes.columns, F.try_divide(measure, "_total").alias("share_of_parent")
    )
