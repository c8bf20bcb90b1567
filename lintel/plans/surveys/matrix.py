"""Export surveys as wide respondent-by-choice matrices."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.functions.text import choice_column_name
from lintel.operators.batches import content_id
from lintel.operators.joins import lookup_join
from lintel.plans.surveys.layout import (
    INVALID_SURVEY_MESSAGE,
    MatrixBuildError,
    Question,
    build_column_layout,
    parse_questions,
)
from lintel.plans.surveys.pivot import (
    build_answer_sheets,
    build_choice_columns,
    pivot_answer_sheets,
    get_offered_columns,
    first_question_has_choices,
    get_template_labels,
)
from lintel.plans.surveys.responses import (
    RESPONDENT_KEY,
    VIEWING_SURVEY_ID,
    restore_empty_survey_ids,
    parse_submissions,
    count_submissions,
    get_valid_responses,
    find_template_respondents,
    with_questions,
)
from lintel.session import create_literal_df, run_concurrently
from lintel.sources.catalog import QUESTION_LIST_SCHEMA, read_tables
from lintel.sources.scratch import materialize
from lintel.sources.tables import Table, Warehouse

# Fixed schemas that downstream consumers of the viewing survey depend on.
VIEWING_MATRIX_SCHEMA = """
    respondent string,
    q1_phone_call int, q1_walk_in int, q1_web_form int, q1_chat_text int, q1_old_referral int, q1_other int,
    q1_remarks string,
    q2_daily int, q2_weekly int, q2_monthly int, q2_rarely int, q2_not_sure int,
    q3_yes_name_the_tools int, q3_no int,
    q3a_floor_plans int, q3a_video_360_tours int, q3a_maps_routes int, q3a_price_alerts int, q3a_other int,
    q3a_remarks string,
    q4_answer string
"""
VIEWING_PIVOT_SCHEMA = """
    respondent string, q1_phone_call int, q1_walk_in int, q1_web_form int, q1_chat_text int, q1_old_referral int,
    q1_open_house int, q1_other int
"""


def get_survey_questions(surveys: DataFrame, survey_id: str) -> list[Question]:
    """Return a survey's questions. Raise ``MatrixBuildError`` unless the survey is listed exactly once."""
    rows = surveys.filter(F.col("survey_id") == survey_id).select("questions").take(2)
    if len(rows) != 1:
        raise MatrixBuildError("invalid_survey", INVALID_SURVEY_MESSAGE)
    return [Question(*question) for question in rows[0].questions]


def materialize_answer_sheets(
    answers: DataFrame, survey_id: str, questions: Sequence[Question]
) -> DataFrame:
    """Build and materialize one survey's answer sheets for the given questions."""
    survey_rows = [(survey_id, [question._asdict() for question in questions])]
    survey = create_literal_df(
        answers.sparkSession,
        survey_rows,
        f"survey_id string, questions {QUESTION_LIST_SCHEMA}",
    )
    return materialize(
        build_answer_sheets(
            with_questions(
                get_valid_responses(answers.filter(F.col("survey_id") == survey_id)),
                survey,
            )
        )
    )


def build_matrix(
    answers: DataFrame,
    staff: DataFrame,
    survey_id: str,
    questions: Sequence[Question],
    all_choices: bool = False,
    escape_xml: bool = False,
) -> DataFrame:
    """Build the matrix for respondents who were asked the first question, or raise ``MatrixBuildError``.

    Choice columns come from the template respondent's form, or from all forms if ``all_choices`` is set.
    """
    sheets = materialize_answer_sheets(answers, survey_id, questions)
    labels = (
        get_offered_columns(sheets)
        if all_choices
        else get_template_labels(sheets, staff)
    )
    columns = build_column_layout(questions, build_choice_columns(labels))
    return pivot_answer_sheets(sheets, questions, columns, escape_xml=escape_xml)


def find_rejected_surveys(surveys: DataFrame, labels: DataFrame) -> DataFrame:
    """Find surveys whose template ``labels`` fail ``build_column_layout`` due to missing choices or name collisions."""
    questions = surveys.select("survey_id", F.inline("questions"))
    no_choices = questions.filter(~F.col("is_open_question")).join(
        labels, ["survey_id", "question_num"], "left_anti"
    )
    suffix = F.when(F.col("is_open_question"), "_answer").when(
        F.col("with_remark"), "_remarks"
    )
    names = labels.select("survey_id", "name").union(
        questions.select("survey_id", F.concat("question_num", suffix))
    )
    collisions = (
        names.dropna()
        .groupBy("survey_id", F.lower("name"))
        .count()
        .filter(F.col("count") > 1)
    )
    return (
        no_choices.select("survey_id").union(collisions.select("survey_id")).distinct()
    )


def audit_dropped_selections(
    sheets: DataFrame, surveys: DataFrame, staff: DataFrame
) -> DataFrame:
    """Count the included and dropped selections per survey and question in the materialized ``sheets``.

    Labels are normalized after aggregation.
    """
    respondents = sheets.groupBy(*RESPONDENT_KEY).agg(
        F.bool_or(first_question_has_choices()).alias("asked")
    )
    labels = materialize(get_template_labels(sheets, staff))
    columns = labels.select(
        "survey_id", "question_num", "name", F.lit(True).alias("shown")
    )
    surveys = surveys.join(
        find_rejected_surveys(surveys, labels).withColumn("refused", F.lit(True)),
        "survey_id",
        "left",
    )
    selections = (
        lookup_join(sheets, respondents, RESPONDENT_KEY)
        .select("survey_id", "asked", F.inline("blocks"))
        .select("survey_id", "asked", "question_num", F.explode("picks").alias("label"))
        .groupBy("survey_id", "asked", "question_num", "label")
        .agg(
            F.count("*").alias("count"),
            choice_column_name("question_num", "label").alias("name"),
        )
    )
    has_row = F.col("asked") | F.get("questions", 0)["is_open_question"]
    has_column = F.col("shown").isNotNull()
    drop_reasons = {
        "without_matrix": F.col("refused"),
        "without_row": ~has_row,
        "without_column": ~has_column,
    }
    status = F.coalesce(
        *(F.when(condition, name) for name, condition in drop_reasons.items()),
        F.lit("in_matrix"),
    )
    counts = [
        F.sum(F.when(status == name, F.col("count")).otherwise(0)).alias(name)
        for name in (*drop_reasons, "in_matrix")
    ]
    joined = lookup_join(
        with_questions(materialize(selections), surveys),
        columns.distinct(),
        columns.columns[:-1],
    )
    return joined.groupBy("survey_id", "question_num").agg(
        F.sum("count").alias("picks"), *counts
    )


def get_matrix_table(warehouse: Warehouse, survey_id: str) -> Table:
    """Return the warehouse table that stores a survey's matrix."""
    return warehouse.table(f"matrices/survey-{quote(survey_id, safe='')}")


def survey_matrix(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    survey_id: str = VIEWING_SURVEY_ID,
    questions: Sequence[Question] | None = None,
    all_choices: bool = False,
    escape_xml: bool = False,
) -> DataFrame:
    """Write and return one survey's matrix, using its stored question list unless ``questions`` is given.

    The table's schema is derived from the data. For the viewing survey with its stored questions and template
    choices, the returned DataFrame has a fixed schema so that new form versions do not break downstream consumers.
    """
    surveys, answers, staff = read_tables(
        spark, source, "surveys", "survey_answers", "survey_staff"
    )
    stored_questions = get_survey_questions(surveys, survey_id)
    parsed_questions = parse_questions(
        stored_questions if questions is None else questions
    )
    matrix = build_matrix(
        answers, staff, survey_id, parsed_questions, all_choices, escape_xml
    )
    stored_matrix = get_matrix_table(Warehouse(spark, target), survey_id).replace(
        matrix
    )
    use_fixed_schema = (
        survey_id == VIEWING_SURVEY_ID and questions is None and not all_choices
    )
    return (
        _conform_to_schema(stored_matrix, VIEWING_MATRIX_SCHEMA)
        if use_fixed_schema
        else stored_matrix
    )


def survey_pivot_all_choices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    survey_id: str = VIEWING_SURVEY_ID,
    question_num: str = "q1",
    max_columns: int = 4096,
) -> DataFrame:
    """Write and return a pivot of one question for all respondents, with a column per choice offered on any form.

    Unlike the matrix, this includes choices added in later form versions and respondents who skipped the
    question. Raises ``MatrixBuildError`` if there are more than ``max_columns`` choices.
    """
    surveys, answers = read_tables(spark, source, "surveys", "survey_answers")
    questions = [
        question
        for question in get_survey_questions(surveys, survey_id)
        if question.question_num == question_num
    ]
    if not questions:
        raise MatrixBuildError(
            "no_questions", f"Survey {survey_id} has no question {question_num}"
        )
    sheets = materialize_answer_sheets(answers, survey_id, questions)
    pivot = pivot_answer_sheets(
        sheets,
        questions,
        build_choice_columns(get_offered_columns(sheets), max_columns),
        everyone=True,
    )
    stored_pivot = Warehouse(spark, target).table("question_pivot").replace(pivot)
    use_fixed_schema = (survey_id, question_num) == (VIEWING_SURVEY_ID, "q1")
    return (
        _conform_to_schema(stored_pivot, VIEWING_PIVOT_SCHEMA)
        if use_fixed_schema
        else stored_pivot
    )


def survey_matrix_export_all(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write each survey's matrix to its own directory and report its size or rejection reason.

    All documents are parsed in one scan. A rerun with the same ``run_id`` skips completed surveys. The default
    ``run_id`` is derived from the source rows, so a rerun on unchanged data also skips them.
    """
    surveys, answers, staff = read_tables(
        spark, source, "surveys", "survey_answers", "survey_staff"
    )
    warehouse, run_id = Warehouse(spark, target), run_id or content_id(
        surveys, answers, staff
    )
    # Each survey has its own schema, so it needs a separate write.
    survey_rows = surveys.select("survey_id", "questions").collect()
    pending_ids = {
        survey_id
        for survey_id, _ in survey_rows
        if _get_last_run(get_matrix_table(warehouse, survey_id)) != run_id
    }
    responses = with_questions(
        get_valid_responses(answers.filter(F.col("survey_id").isin(pending_ids))),
        surveys,
    )
    sheets = restore_empty_survey_ids(
        materialize(build_answer_sheets(responses), "survey_id")
    )
    labels = materialize(get_template_labels(sheets, staff))
    max_submissions = dict(
        count_submissions(sheets).groupBy("survey_id").max("submissions").collect()
    )

    def export_survey(survey_id: str, question_rows: list) -> tuple:
        table = get_matrix_table(warehouse, survey_id)
        survey_filter = F.col("survey_id") == survey_id
        if survey_id in pending_ids:
            try:
                questions = parse_questions(question_rows)
                columns = build_column_layout(
                    questions, build_choice_columns(labels.filter(survey_filter))
                )
            except MatrixBuildError as error:
                return survey_id, error.status, None, None, None
            matrix = pivot_answer_sheets(
                sheets.filter(survey_filter),
                questions,
                columns,
                most_forms=max_submissions.get(survey_id),
            )
            table.replace(matrix, f"{run_id}#{table.version_count()}")
        return survey_id, "written", *_compute_matrix_stats(table.read())

    export_tasks = [partial(export_survey, *survey) for survey in survey_rows]
    return create_literal_df(
        spark,
        run_concurrently(spark, *export_tasks),
        "survey_id string, status string, respondents bigint, matrix_columns int, picks bigint",
    )


def survey_matrix_lost_picks(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each question's selections (``picks``) the matrix silently drops.

    Each selection falls into the first matching category: ``without_matrix`` if its survey is rejected,
    ``without_row`` if its respondent was never asked the first question, ``without_column`` if its choice is not on
    the template form, and otherwise ``in_matrix``. Use ``all_choices`` if ``without_column`` is high.
    """
    surveys, answers, staff = read_tables(
        spark, source, "surveys", "survey_answers", "survey_staff"
    )
    return audit_dropped_selections(
        materialize(
            build_answer_sheets(with_questions(get_valid_responses(answers), surveys))
        ),
        surveys,
        staff,
    )


def survey_request_check(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each survey ID is valid for a matrix request, along with its template respondent.

    An ID is valid if it is listed exactly once. IDs that appear only in the answers are reported as invalid.
    """
    surveys, answers, staff = read_tables(
        spark, source, "surveys", "survey_answers", "survey_staff"
    )
    survey_stats = surveys.groupBy("survey_id").agg(
        (F.count("*") == 1).alias("is_valid"),
        F.max(F.size("questions")).alias("question_count"),
    )
    templates = find_template_respondents(
        parse_submissions(answers.filter(F.col("survey_id").isNotNull())), staff
    )
    return (
        survey_stats.join(templates, "survey_id", "full")
        .fillna({"is_valid": False, "question_count": 0, "responses": 0})
        .select(
            "survey_id",
            "is_valid",
            F.when(~F.col("is_valid"), INVALID_SURVEY_MESSAGE).alias("message"),
            "question_count",
            "responses",
            F.when(F.col("is_valid"), F.col("template")).alias("template_respondent"),
        )
    )


def _get_last_run(table: Table) -> str | None:
    labels = table.labels()
    return labels[-1].rpartition("#")[0] if labels else None


def _conform_to_schema(matrix: DataFrame, schema: str) -> DataFrame:
    target_schema = StructType.fromDDL(schema)
    # Spark resolves column names case-insensitively, but labels that differ in case are distinct choices.
    projected = matrix.select(
        *(name for name in matrix.columns if name in target_schema.names)
    )
    return projected.to(target_schema)


def _compute_matrix_stats(matrix: DataFrame) -> tuple[int, int, int]:
    """Return a stored matrix's row count, column count and total number of selections."""
    data_types = [data_type for _, data_type in matrix.dtypes]
    renamed = matrix.toDF(*(f"c{index}" for index in range(len(data_types))))
    choices_sql = ", ".join(
        [
            "0",
            *(
                f"c{index}"
                for index, data_type in enumerate(data_types)
                if data_type == "int"
            ),
        ]
    )
    row_total = F.aggregate(
        F.expr(f"array({choices_sql})"), F.lit(0), lambda acc, x: acc + F.zeroifnull(x)
    )
    row_count, selection_count = renamed.agg(F.count("*"), F.sum(row_total)).first()
    return row_count, len(data_types), selection_count or 0
