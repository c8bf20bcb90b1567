"""Apply correction workbooks as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.stamps import title_tag
from lintel.plans.videos.corrections import VIDEO_COLUMNS, read_assessed, with_stamps
from lintel.plans.videos.sheets import SHEET, is_complete, with_named_cells
from lintel.session import run_concurrently
from lintel.sources.tables import Warehouse
from lintel.sources.workbooks import decode_sheets, watch_workbook_folder
from lintel.streaming.runner import Pace, read_inbox, run_batches
from lintel.streaming.state import enrich


def compute_workbook_updates(
    workbooks: DataFrame, eligible: DataFrame, sheet: str
) -> DataFrame:
    """Emit three kinds of rows from a workbook stream: a video update, a ``reject``, or an ``arrived`` file name.

    A video's state is the set of its ``listings`` so far. This makes file redelivery idempotent without shuffling
    the workbooks to deduplicate them.
    """
    rows = with_named_cells(decode_sheets(workbooks, sheet))
    reject_reason = F.coalesce("problem", F.lit("incomplete")).alias("problem")
    updates = rows.select(
        F.when(is_complete(), F.rtrim("video_id")).alias("video_key"),
        F.when(
            is_complete(),
            F.struct("file_name", "row_no", title_tag("ad_no").alias("tag")),
        ).alias("listing"),
        F.when(
            ~is_complete(), F.struct("file_name", "row_no", "cells", reject_reason)
        ).alias("reject"),
    )
    updates = enrich(
        updates, eligible.select("video_key", "eligible").distinct(), "video_key"
    )
    updates = updates.filter(F.col("eligible") | F.col("video_key").isNull())
    updates = updates.unionByName(
        workbooks.select(F.col("file_name").alias("arrived")), allowMissingColumns=True
    )
    return updates.groupBy("video_key", "reject", "arrived").agg(
        F.sort_array(F.collect_set("listing")).alias("listings")
    )


def follow_corrections(
    spark: SparkSession,
    inbox: str,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
    sheet: str = SHEET,
    xlsx_files: bool = False,
) -> DataFrame:
    """Maintain a corrected copy of the video table, applying each file name once. Return the corrected videos.

    With ``xlsx_files``, the inbox receives raw workbooks instead of Parquet files containing them. Tags are
    ordered by file name rather than arrival time, so each video in a batch is restamped from its text at the
    start of the stream and all its corrections so far.
    """
    warehouse = Warehouse(spark, target, long_running=True)
    originals = warehouse.table("original_videos").replace(
        read_assessed(spark, source), "start"
    )
    videos = warehouse.table("live_videos", key=["video_id"])
    eligible = originals.filter("eligible")
    videos.upsert(
        originals.select(
            *VIDEO_COLUMNS, F.lit(0).cast("long").alias("corrections_applied")
        ),
        "start",
    )
    applied_files = warehouse.table("applied_workbooks", key=["file_name"])
    quarantine = warehouse.table("live_video_rejects", key=["file_name", "row_no"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        stamp_columns = {
            "count": F.size("listings").cast("long"),
            "tags": F.array_join("listings.tag", ""),
        }
        matched_videos = eligible.join(batch_df.withColumns(stamp_columns), "video_key")
        rejects = batch_df.filter(F.col("reject").isNotNull()).select("reject.*")
        batch_files = batch_df.select(F.col("arrived").alias("file_name")).dropna()
        run_concurrently(
            spark,
            lambda: videos.upsert(with_stamps(matched_videos), label),
            lambda: quarantine.upsert(rejects, label),
            lambda: applied_files.upsert(
                batch_files.join(
                    rejects.filter("row_no IS NULL"), "file_name", "left_anti"
                ),
                label,
            ),
        )

    if xlsx_files:
        workbooks = watch_workbook_folder(spark, inbox, pace.files_per_batch)
    else:
        workbooks = read_inbox(spark, inbox, "correction_books", pace)
    run_batches(
        compute_workbook_updates(workbooks, eligible, sheet),
        warehouse,
        "corrections",
        pace,
        process_batch,
    )
    corrected = videos.read().filter(F.col("corrections_applied") > 0)
    return corrected.select(
        "video_id", "video_title", "video_description", "corrections_applied"
    )
