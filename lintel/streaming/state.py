"""Stream deduplication and enrichment. State is kept in Spark's state store, so a batch accesses only its own keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.joins import lookup_join
from lintel.sources.sizes import within_broadcast_limit


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregate combines them map-side.
    Every batch containing the row updates the aggregate. The batch timestamp, stable on replay, identifies the first.
    """
    grouped = stream.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def enrich(
    stream: DataFrame,
    lookup: DataFrame,
    join_key: str,
    backlog: DataFrame | None = None,
) -> DataFrame:
    """Left-join a stream to a static lookup table, broadcasting it only if its files fit the broadcast threshold.

    Otherwise, hot keys found in ``backlog`` (the rows pending when the stream starts) are salted.
    """
    if backlog is not None:
        return lookup_join(stream, lookup, [join_key], key_source=backlog)
    return stream.join(
        F.broadcast(lookup) if within_broadcast_limit(lookup) else lookup,
        join_key,
        "left",
    )
