"""Per-key temporal operators: as-of joins, version histories and interval merging.

A window partitioned only by key would send all of a hot key's rows to one task. These operators bucket the timeline
by hour or day, process the buckets in parallel, and run the per-key window over just one summary row per bucket.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lintel.functions.dates import epoch_hour
from lintel.operators.joins import (
    SALT_COLUMN,
    estimate_salt_buckets,
    replicate_for_salts,
    add_salt,
)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    agg_fn: Callable[[str], Column] = F.max,
    probe_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_col`` to each probe row, aggregated with ``agg_fn`` over its key's events at or before its time.

    Both DataFrames must have ``keys`` and a non-null ``time_col``. Use ``max`` over a struct whose first field is the
    timestamp for an as-of join, or ``sum`` for a running total. Probes that precede all events get null.
    Probes and events are never joined pairwise, so the cost is linear even if a key is hot on both sides.
    ``probe_source`` is an optional table that is cheaper to scan and contains at least the probes' keys and times.
    """
    timeline = (probes if probe_source is None else probe_source).select(
        *keys, time_col
    )
    timeline = timeline.unionByName(
        events.select(*keys, time_col, value_col), allowMissingColumns=True
    )
    hour_keys = [*keys, "_hour"]
    hot_keys, salt_buckets = estimate_salt_buckets(
        timeline.withColumn("_hour", epoch_hour(time_col)), keys, hour_keys
    )
    is_hot = F.xxhash64(*keys).isin(*hot_keys)
    hour_bucket = {"_hour": F.when(is_hot, epoch_hour(time_col))}

    carried_forward = (
        timeline.filter(is_hot)
        .withColumns(hour_bucket)
        .groupBy(*hour_keys)
        .agg(agg_fn(value_col).alias(value_col))
        .withColumn(
            value_col,
            agg_fn(value_col).over(
                _preceding_rows(Window.partitionBy(*keys).orderBy("_hour"))
            ),
        )
    )
    events_by_time = (
        events.groupBy(*keys, time_col)
        .agg(agg_fn(value_col).alias(value_col))
        .withColumns(hour_bucket)
    )
    # A single hour can still be skewed. If so, salt its probes and replicate its events to every salt bucket.
    replicated_events = replicate_for_salts(
        events_by_time.unionByName(carried_forward, allowMissingColumns=True),
        hour_keys,
        salt_buckets,
    )
    salted_probes = add_salt(
        probes.withColumns(hour_bucket | {"_probe": F.lit(True)}),
        hour_keys,
        salt_buckets,
    )
    # Nulls sort first, so the carried-forward value comes first and events precede probes with the same timestamp.
    running_window = (
        Window.partitionBy(*hour_keys, SALT_COLUMN)
        .orderBy(time_col, "_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_probes.unionByName(replicated_events, allowMissingColumns=True)
        .withColumn(value_col, agg_fn(value_col).over(running_window))
        .filter("_probe")
        .select(*probes.columns, value_col)
    )


def build_version_history(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of consecutive equal values for each key.

    Versions are numbered from 1 and have a ``valid_from`` and an exclusive ``valid_to``. All three input columns
    must be non-null. If observations share a timestamp, the maximum value is used.
    """
    hour_window = Window.partitionBy(key, "_hour").orderBy(time_col)
    run_starts = (
        observations.groupBy(key, time_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_hour", epoch_hour(time_col))
        .withColumn(
            "_repeat", F.col(value_col).eqNullSafe(F.lag(value_col).over(hour_window))
        )
        .filter(~F.col("_repeat"))
        .withColumns(
            {
                "_index": F.row_number().over(hour_window),
                "_next": F.lead(time_col).over(hour_window),
            }
        )
    )
    return (
        run_starts.join(
            _stitch_hour_boundaries(run_starts, key, time_col, value_col),
            [key, "_hour"],
        )
        .filter(F.col("_index") > F.col("_continued"))
        .select(
            key,
            (F.col("_before") + F.col("_index") - F.col("_continued"))
            .cast("int")
            .alias("version"),
            value_col,
            F.col(time_col).alias("valid_from"),
            F.coalesce("_next", "_later_start").alias("valid_to"),
        )
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    *sum_cols: str
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    Pre-aggregate raw events to one interval per key and day, so each window is bounded by the number of days.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    is_new_span = F.col(start_col) > F.max(end_col).over(
        _preceding_rows(window)
    ) + F.lit(max_gap)
    return (
        spans.withColumn("_opens", is_new_span)
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(key, "_span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        .drop("_span")
    )


def _stitch_hour_boundaries(
    run_starts: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Summarize each key and hour so that runs can be merged across hour boundaries.

    ``_continued`` is 1 if the hour's first run continues an earlier one, ``_before`` counts the runs started in
    earlier hours, and ``_later_start`` is the start time of the first new run after this hour.
    """
    asc_window = Window.partitionBy(key).orderBy("_hour")
    desc_window = Window.partitionBy(key).orderBy(F.desc("_hour"))
    new_run_start = F.when(F.col("_continued") == 1, F.col("_second_start")).otherwise(
        F.col("_first_start")
    )
    return (
        run_starts.groupBy(key, "_hour")
        .agg(
            F.min_by(value_col, time_col).alias("_opening"),
            F.max_by(value_col, time_col).alias("_closing"),
            F.min(time_col).alias("_first_start"),
            F.min("_next").alias("_second_start"),
            F.count("*").alias("_runs"),
        )
        .withColumn(
            "_continued",
            F.col("_opening")
            .eqNullSafe(F.lag("_closing").over(asc_window))
            .cast("int"),
        )
        .select(
            key,
            "_hour",
            "_continued",
            F.zeroifnull(
                F.sum(F.col("_runs") - F.col("_continued")).over(
                    _preceding_rows(asc_window)
                )
            ).alias("_before"),
            F.min(new_run_start)
            .over(_preceding_rows(desc_window))
            .alias("_later_start"),
        )
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
