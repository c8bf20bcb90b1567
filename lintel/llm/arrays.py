"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Spark's default 64 MB batch is copied several times off-heap when it is sent to a Python worker.
ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes unless already configured. Return ``df`` unchanged."""
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF[0], None) is None:
        df.sparkSession.conf.set(*ARROW_BATCH_BYTES_CONF)
    return df


def release_memory() -> None:
    """Release unused Arrow memory, which otherwise stays pooled for the worker's lifetime, unavailable to NumPy."""
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``column``. A long last value can exceed the target."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(change_mask(run_starts(sizes) // target_bytes))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first element is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all indices covered by the given runs, in order."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())


def sliding_word_view(text: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a sliding window view whose element ``i`` is the eight bytes of ``text`` starting at offset ``i``."""
    return np.ndarray(max(len(text) - 7, 0), dtype, text, strides=(1,))
