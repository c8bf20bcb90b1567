"""Per-group frequent itemset mining with MLlib's parallel FP-growth, for a small number of groups."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.session import create_literal_df, run_concurrently
from lintel.sources.scratch import materialize_groups


def frequent_itemsets(
    baskets: DataFrame,
    group_col: str,
    items_col: str,
    min_count_fn: Callable[[int], int],
) -> DataFrame:
    """Return each sorted frequent ``itemset`` per group, with its basket ``count`` and the group's basket ``total``.

    ``group_col`` is a string column and ``items_col`` an array of distinct strings. ``min_count_fn`` maps a group's
    total to its minimum support count.
    """

    def mine_group(group_name: str, group_df: DataFrame, total: int) -> DataFrame:
        # MLlib uses ceil(minSupport * total), so subtract 0.5 to guard against floating-point error.
        model = FPGrowth(
            itemsCol=items_col, minSupport=max(min_count_fn(total) - 0.5, 0) / total
        ).fit(group_df)
        return model.freqItemsets.select(
            F.lit(group_name), F.sort_array("items"), "freq", F.lit(total)
        )

    spark = baskets.sparkSession
    groups = [
        group
        for group in materialize_groups(baskets, group_col)
        if min_count_fn(group.count) <= group.count
    ]
    empty_df = create_literal_df(
        spark,
        [],
        f"{group_col} string, itemset array<string>, count bigint, total bigint",
    )
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(mine_group, *group) for group in groups)),
        empty_df,
    )
