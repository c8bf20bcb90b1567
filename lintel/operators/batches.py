"""Split a table into batches to replay its history as incremental loads.

An empty table produces one empty batch, so that an initial load still creates its tables.
"""

import hashlib
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.dates import period_start
from lintel.sources.scratch import materialize


class Period(NamedTuple):
    """The ``rows`` of the calendar period that begins on ``start``, and a ``digest`` of their content."""

    start: date | None
    digest: str | None
    rows: DataFrame

    @property
    def label(self) -> str:
        """The batch id, which changes whenever the rows change."""
        return f"{self.start}/{self.digest}"

    def after(self, previous: "Period") -> "Period":
        """Return this batch with its id chained to the previous batch's id, for loads that depend on earlier ones."""
        return self._replace(digest=_short_id(previous.label, self.digest))


def content_id(*tables: DataFrame) -> str:
    """Return a short hash of the tables' rows, including duplicates, independent of row order and file layout."""
    return _short_id(*(df.agg(_content_digest(df)).first()[0] for df in tables))


def calendar_batches(df: DataFrame, time_col: str, period: str) -> list[Period]:
    """Return one batch per ``month`` or ``quarter`` of the non-null column ``time_col``, oldest first.

    Spark cannot prune Parquet row groups on a timestamp without a time zone, so filtering would scan the whole table
    for every batch. Instead, the table is written partitioned by period in a single pass.
    """
    partitioned = materialize(
        df.withColumn("period", period_start(time_col, period)), "period"
    )
    digests = sorted(partitioned.groupBy("period").agg(_content_digest(df)).collect())
    batches = [
        Period(
            start, digest, partitioned.filter(F.col("period") == start).drop("period")
        )
        for start, digest in digests
    ]
    return batches or [Period(None, None, df)]


def id_batches(df: DataFrame, key_col: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` batches over equal-width ranges of the integer column ``key_col``."""
    min_key, max_key = df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return [df]
    boundaries = sorted(
        {
            min_key + (max_key + 1 - min_key) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        df.filter(F.col(key_col).between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def _content_digest(df: DataFrame) -> Column:
    """Build an aggregate of the row count and the sum of row hashes. Hashing skips nulls, so null flags are included."""
    row_hash = F.xxhash64(
        *(part for name in sorted(df.columns) for part in (F.isnull(name), name))
    )
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(38, 0)")))


def _short_id(*parts: str | None) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]
