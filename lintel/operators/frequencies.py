"""Estimate the most frequent values in a large table from a bounded sample."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.sources.sizes import get_source_bytes

# Input bytes sampled for a value right at the frequency threshold, typically over a thousand rows.
BYTES_PER_VALUE = 32 << 10
# Approximate number of files to read when a table has many more than this.
SAMPLED_FILES = 1000


def estimate_frequent_values(
    df: DataFrame, column: Column, inverse_support: int
) -> dict:
    """Return the estimated share of each non-null value whose sample frequency is at least ``1 / inverse_support``."""
    df, step = _sample_files(df)
    fraction = min(
        1.0, step * inverse_support * BYTES_PER_VALUE / max(get_source_bytes(df), 1)
    )
    sample = df.sample(fraction, seed=0).select(column.alias("value")).dropna()
    counts = dict(
        sample.rollup("value")
        .count()
        .orderBy(F.desc("count"))
        .take(inverse_support + 1)
    )
    total = counts.pop(None, 0)
    return {
        value: count / total
        for value, count in counts.items()
        if count * inverse_support >= total
    }


def _sample_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Sample about one in N files and return their rows and N. Unlike row sampling, this avoids a full scan."""
    step = len(df._jdf.inputFiles()) // SAMPLED_FILES
    if step < 2:
        return df, 1
    try:
        return (
            df.filter(
                F.xxhash64(df.metadataColumn("_metadata")["file_path"]) % step == 0
            ),
            step,
        )
    except AnalysisException:
        # File metadata is unavailable after a join or aggregation, as a row no longer maps to a single file.
        return df, 1
