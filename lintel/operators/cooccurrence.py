"""Item co-occurrence counts, computed without exploding each basket into pairs."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum distinct items per matrix multiplication. Larger batches are split in half recursively.
BLOCK_ITEMS = 2048


def cooccurrences(baskets: DataFrame, group_col: str, items_col: str) -> DataFrame:
    """Count the baskets in each group that contain both items ``a`` and ``b``, as ``together``.

    ``group_col`` is a string column and ``items_col`` a string array. The result includes self-pairs and both orders
    of each pair. Tasks multiply each batch's binary basket-item matrix by its transpose, and Spark sums the products.
    """

    def count_block_pairs(group_name: str, item_arrays: list):
        encoded = pd.Categorical(np.concatenate(item_arrays))
        vocabulary = encoded.categories
        if len(vocabulary) > BLOCK_ITEMS and len(item_arrays) > 1:
            yield from count_block_pairs(group_name, item_arrays[::2])
            yield from count_block_pairs(group_name, item_arrays[1::2])
            return
        matrix = np.zeros((len(item_arrays), len(vocabulary)))
        matrix[
            np.repeat(
                np.arange(len(item_arrays)), [len(items) for items in item_arrays]
            ),
            encoded.codes,
        ] = 1
        counts = (matrix.T @ matrix).astype("int64")
        a, b = counts.nonzero()
        yield pd.DataFrame(
            {
                group_col: group_name,
                "a": vocabulary[a],
                "b": vocabulary[b],
                "together": counts[a, b],
            }
        )

    def count_pairs(batches):
        for batch in batches:
            for group_name, item_arrays in batch.groupby(group_col)[items_col]:
                yield from count_block_pairs(group_name, item_arrays.tolist())

    schema = f"{group_col} string, a string, b string, together bigint"
    partial_counts = baskets.select(group_col, items_col).mapInPandas(
        count_pairs, schema
    )
    return partial_counts.groupBy(group_col, "a", "b").agg(
        F.sum("together").alias("together")
    )
