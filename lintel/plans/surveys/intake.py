"""Ingest submissions: validate them, upsert each respondent's latest response and sync the roster's answered flag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.batches import id_batches
from lintel.operators.joins import lookup_join
from lintel.plans.surveys.responses import (
    RESPONDENT_KEY,
    RESPONDENT_JSON_KEY,
    rejection_reason,
    deduplicate_staff,
    parse_submissions,
    get_valid_responses,
)
from lintel.session import cached
from lintel.sources.catalog import read_table, read_tables
from lintel.sources.scratch import materialize
from lintel.sources.tables import Table, Warehouse

QUARANTINE_TABLE = "quarantine"
SUBMISSION_COLUMNS = [
    "answer_id",
    "survey_id",
    "create_date",
    "answer_js",
    "respondent",
]


def classify_submissions(
    answers: DataFrame, surveys: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return every submission with its respondent and a ``status``: ``ok`` or its first validation failure."""
    known_surveys = surveys.select("survey_id", F.lit(True).alias("listed")).distinct()
    known_staff = staff.select(
        F.col("staff_no").alias("respondent"), F.lit(True).alias("rostered")
    ).distinct()
    parsed = parse_submissions(answers).select(
        *SUBMISSION_COLUMNS, rejection_reason().alias("fault")
    )
    join_keys = answers.select(
        F.get_json_object("answer_js", f"$.{RESPONDENT_JSON_KEY}").alias("respondent")
    )
    joined = lookup_join(
        lookup_join(parsed, known_surveys, ["survey_id"]),
        known_staff,
        ["respondent"],
        key_source=join_keys,
    )
    lookup_error = F.when(F.col("listed").isNull(), "unknown_survey").when(
        F.col("rostered").isNull(), "unknown_staff"
    )
    return joined.select(
        *SUBMISSION_COLUMNS,
        F.coalesce("fault", lookup_error, F.lit("ok")).alias("status"),
    )


def get_current_responses_table(warehouse: Warehouse) -> Table:
    """Return the table that ``upsert_responses`` maintains."""
    return warehouse.table("current_responses", key=RESPONDENT_KEY)


def upsert_responses(batch: DataFrame, warehouse: Warehouse, label: str | None) -> None:
    """Upsert a batch of submissions, keeping the latest response per survey and respondent.

    The result does not depend on batch order, and the upsert is idempotent per ``label``.
    """
    table = get_current_responses_table(warehouse)
    skipped = warehouse.table("skipped_submissions", key=["answer_id"])
    status = F.coalesce(
        rejection_reason(), F.when(F.col("survey_id").isNull(), "no_survey")
    )
    with cached(
        parse_submissions(batch).select(*SUBMISSION_COLUMNS, status.alias("status"))
    ) as parsed:
        skipped.upsert(parsed.filter(F.col("status").isNotNull()), label)
        responses = parsed.filter(F.col("status").isNull()).select(
            *SUBMISSION_COLUMNS, F.lit(1).alias("submissions")
        )
        if table.exists():
            responses = responses.unionByName(
                table.read_matching(responses.select(*RESPONDENT_KEY))
            )
        merged = responses.groupBy(*RESPONDENT_KEY).agg(
            F.max(F.struct("create_date", "answer_id", "answer_js")).alias("newest"),
            F.sum("submissions").alias("submissions"),
        )
        latest_columns = ["newest.answer_id", "newest.create_date", "newest.answer_js"]
        table.upsert(
            merged.select(*RESPONDENT_KEY, *latest_columns, "submissions"), label
        )


def compute_flag_changes(staff: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the current flag, the recomputed flag and the merge action for every staff member and respondent."""
    respondents = (
        get_valid_responses(answers)
        .select("respondent", F.lit(True).alias("has_answered"))
        .distinct()
    )
    action = (
        F.when(F.col("flagged").isNull(), "insert")
        .when(F.col("flagged") == F.col("has_answered"), "keep")
        .when(F.col("has_answered"), "set")
        .otherwise("clear")
    )
    joined = (
        deduplicate_staff(staff)
        .join(respondents, "respondent", "full")
        .fillna({"has_answered": False})
    )
    return joined.select("respondent", "flagged", "has_answered", action).toDF(
        "staff_no", "was_flagged", "has_answered", "action"
    )


def survey_response_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write valid submissions partitioned by survey, quarantine the rest, and return each submission's status.

    The status is ``ok`` or the first failure among ``empty``, ``malformed``, ``no_respondent``, ``unknown_survey``
    and ``unknown_staff``. Quarantined submissions keep their raw text so they can be repaired.
    The quarantine is another ``shelf`` partition of the same table, so documents are parsed and written only once.
    """
    submissions = classify_submissions(
        *read_tables(spark, source, "survey_answers", "surveys", "survey_staff")
    )
    routed = submissions.withColumn(
        "shelf",
        F.when(F.col("status") == "ok", F.col("survey_id")).otherwise(QUARANTINE_TABLE),
    )
    stored = (
        Warehouse(spark, target)
        .table("submissions", partition_by="shelf")
        .replace(routed)
    )
    return stored.select("answer_id", "survey_id", "respondent", "status")


def survey_latest_response_upsert(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally upsert new submissions and return the latest response per survey and respondent.

    Unseen ids, which may arrive out of order, are first split into ``batches`` batches and logged. Every unfinished
    batch is then loaded, so a restart never double-counts. ``submissions`` is the respondent's total submission count.
    """
    warehouse = Warehouse(spark, target)
    answers = read_table(spark, source, "survey_answers")
    table = get_current_responses_table(warehouse)
    batch_log = warehouse.table("submission_steps")
    new_ids = answers.select("answer_id")
    if batch_log.exists():
        new_ids = materialize(new_ids.join(batch_log.read(), "answer_id", "left_anti"))
    if not batch_log.exists() or not new_ids.isEmpty():
        for batch in id_batches(new_ids, "answer_id", batches):
            batch_log.append(batch, f"step-{batch_log.version_count() + 1}")
    committed_labels = set(table.labels())
    for label in batch_log.labels():
        if label not in committed_labels:
            upsert_responses(
                answers.join(batch_log.read_load(label), "answer_id", "left_semi"),
                warehouse,
                label,
            )
    batch_log.fold()
    return table.read()


def survey_staff_flag_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the roster with ``has_answered`` recomputed from the stored responses, and return the changes.

    The flag determines the template for every matrix, so an incorrect value can change the schema. Each staff number
    gets an ``action``: ``set``, ``clear``, ``keep``, or ``insert`` for a respondent missing from the roster.
    """
    staff, answers = read_tables(spark, source, "survey_staff", "survey_answers")
    warehouse = Warehouse(spark, target)
    changes = warehouse.table("staff_flag_changes").replace(
        compute_flag_changes(staff, answers)
    )
    flag_cols = ["staff_no", "has_answered"]
    updated = lookup_join(
        staff.drop("has_answered"), changes.select(*flag_cols), ["staff_no"]
    ).select(*staff.columns)
    inserted = changes.filter(F.col("action") == "insert").select(*flag_cols)
    warehouse.table("survey_staff").replace(
        updated.unionByName(inserted, allowMissingColumns=True)
    )
    return changes
