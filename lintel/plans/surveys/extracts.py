"""Extract long-format answer tables and infer each survey's structure from its JSON documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.functions.choices import CHOICE_ELEMENTS, labels_of, remarks_of
from lintel.functions.documents import DOCUMENT_ROOT, is_true, value_at
from lintel.functions.text import choice_column_name, sanitize_label, xml_escape
from lintel.operators.joins import lookup_join
from lintel.plans.surveys.responses import (
    RESPONDENT_KEY,
    RESPONDENT_JSON_KEY,
    explode_choices,
    restore_empty_survey_ids,
    open_answers,
    map_choice_questions,
    explode_questions,
    read_listed_responses,
    get_valid_responses,
    find_template_respondents,
    with_questions,
)
from lintel.session import SETTINGS, by_default, overriding
from lintel.sources.catalog import read_tables
from lintel.sources.scratch import materialize
from lintel.sources.tables import Warehouse

OPEN_ANSWERS_SCHEMA = "answer_id bigint, survey_id string, respondent string, question_num string, answer string"
NESTED_SUFFIX = ".options"
# Compressed input bytes per task. The exploded choices need about 60x that space if the task sorts them by survey.
UNPIVOT_TASK_BYTES = 4 << 20
MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

CHOICES_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION survey_choices(wanted_survey STRING, js_path STRING)
RETURNS TABLE (answer_id BIGINT, respondent STRING, position INT, label STRING, is_selected INT, remarks STRING)
RETURN
SELECT answer_id, respondent, position, string(element.value), int(to_json(element.selected) <=> 'true'),
       string(element.remarks)
FROM (
    SELECT answer_id, respondent,
           posexplode(try_variant_get(document, '{DOCUMENT_ROOT}' || substr(js_path, 2), '{CHOICE_ELEMENTS}'))
               AS (position, element)
    FROM survey_responses
    WHERE survey_id = wanted_survey
)
WHERE element.value IS NOT NULL
"""

TEXTS_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION survey_texts(wanted_survey STRING, js_path STRING)
RETURNS TABLE (answer_id BIGINT, respondent STRING, answer STRING)
RETURN
SELECT answer_id, respondent, string(try_variant_get(document, '{DOCUMENT_ROOT}' || substr(js_path, 2), 'binary'))
FROM survey_responses
WHERE survey_id = wanted_survey
"""


def register_sql_functions(answers: DataFrame) -> None:
    """Register the SQL table functions ``survey_choices(survey_id, path)`` and ``survey_texts(survey_id, path)``."""
    get_valid_responses(answers).createOrReplaceTempView("survey_responses")
    for definition in (CHOICES_FUNCTION, TEXTS_FUNCTION):
        answers.sparkSession.sql(definition)


def build_codebook(
    answers: DataFrame, surveys: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return each label in a listed survey with its column name, response count, and template and collision flags."""
    question_labels = map_choice_questions(labels=labels_of).alias("blocks")
    responses = materialize(
        with_questions(get_valid_responses(answers), surveys).select(
            *RESPONDENT_KEY, question_labels
        )
    )
    entries = materialize(
        lookup_join(
            responses,
            materialize(find_template_respondents(responses, staff)),
            ["survey_id"],
        )
        .select(*RESPONDENT_KEY, "template", F.inline("blocks"))
        .withColumn("label", F.explode(F.array_distinct("labels")))
        .filter(F.col("label").isNotNull())
        .groupBy("survey_id", "question_num", "label")
        .agg(
            choice_column_name("question_num", "label").alias("column_name"),
            (F.min(F.array_position("labels", F.col("label"))) - 1)
            .cast("int")
            .alias("first_position"),
            F.count("*").alias("responses"),
            F.bool_or(F.col("respondent").eqNullSafe(F.col("template"))).alias(
                "in_template"
            ),
        )
        .withColumn("folded_name", F.lower("column_name"))
    )
    collision_flags = entries.groupBy("survey_id", "folded_name").agg(
        (F.count("*") > 1).alias("collides")
    )
    return lookup_join(entries, collision_flags, ["survey_id", "folded_name"]).drop(
        "folded_name"
    )


def discover_paths(responses: DataFrame) -> DataFrame:
    """Return one row per response and JSON path that holds a string, a choice array or a nested choice array."""
    nested_schema = (
        f"array<struct<value:binary,remarks:binary,options:{CHOICE_ELEMENTS}>>"
    )
    fields = (
        responses.select(
            "survey_id",
            F.explode(value_at(F.col("document"), "$", "map<string,variant>")),
        )
        .filter(F.col("key") != RESPONDENT_JSON_KEY)
        .withColumn("elements", F.col("value").try_cast(nested_schema))
    )
    path = F.concat(F.lit("$."), "key")

    def build_entry(js_path: Column, is_open: bool, has_remarks: Column) -> Column:
        return F.struct(
            js_path.alias("js_path"),
            F.lit(is_open).alias("is_open_question"),
            has_remarks.alias("with_remark"),
        )

    def detect_choices(js_path: Column, elements: Column) -> Column:
        has_remarks = F.size(remarks_of(elements)) > 0
        return F.when(
            F.exists(elements, lambda x: x["value"].isNotNull()),
            build_entry(js_path, False, has_remarks),
        )

    def detect_nested_choices(element: Column, index: Column) -> Column:
        return detect_choices(
            F.format_string(f"%s[%d]{NESTED_SUFFIX}", path, index), element["options"]
        )

    text_entries = F.when(
        F.col("value").try_cast("binary").isNotNull(),
        F.array(build_entry(path, True, F.lit(False))),
    )
    choice_entries = F.array_prepend(
        F.transform("elements", detect_nested_choices),
        detect_choices(path, F.col("elements")),
    )
    return fields.select(
        "survey_id", F.inline(text_entries.otherwise(choice_entries))
    ).filter(F.col("js_path").isNotNull())


def survey_choice_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one row per response and offered choice, partitioned by survey, and register the SQL functions.

    Resubmissions are not deduplicated. ``position`` is the choice's array index and ``is_selected`` is 0 or 1.
    """
    answers, surveys = read_tables(spark, source, "survey_answers", "surveys")
    register_sql_functions(answers)
    choices = explode_choices(
        explode_questions(with_questions(get_valid_responses(answers), surveys))
    ).select(
        "answer_id",
        "survey_id",
        "respondent",
        "question_num",
        "position",
        "label",
        sanitize_label("label").alias("clean_label"),
        F.col("picked").cast("int").alias("is_selected"),
        F.col("remark").alias("remarks"),
    )
    table = Warehouse(spark, target).table("choice_rows", partition_by="survey_id")
    # Concurrent writers avoid sorting by survey. Small splits bound the fallback sort if a task hits the writer limit.
    with (
        by_default(spark, {MAX_WRITERS_CONFIG_KEY: SETTINGS[MAX_WRITERS_CONFIG_KEY]}),
        overriding(
            spark, {"spark.sql.files.maxPartitionBytes": str(UNPIVOT_TASK_BYTES)}
        ),
    ):
        return restore_empty_survey_ids(table.replace(choices))


def survey_open_answers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one row per response and open question with the answer text, or null if there is none."""
    exploded_answers = F.explode(open_answers()).alias("question_num", "answer")
    answers = read_listed_responses(spark, source).select("*", exploded_answers)
    return (
        Warehouse(spark, target)
        .table("open_answers")
        .replace(answers.to(StructType.fromDDL(OPEN_ANSWERS_SCHEMA)))
    )


def survey_remarks(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct remarks per respondent and question as a comma-separated string, both raw and XML-escaped.

    Only questions with ``with_remark`` set are read. Remarks are collected from all of a respondent's submissions
    and sorted.
    """
    questions = _read_questions(spark, source, lambda question: question["with_remark"])
    group_keys = ["survey_id", "question_num", "respondent"]
    remarks = (
        explode_choices(questions)
        .filter(F.col("remark").isNotNull())
        .select(*group_keys, "remark")
        .distinct()
    )
    concatenated_remarks = F.array_join(F.sort_array(F.collect_list("remark")), ",")
    return (
        remarks.groupBy(*group_keys)
        .agg(F.count("*").alias("remark_count"), concatenated_remarks.alias("remarks"))
        .withColumn("remarks_xml", xml_escape(F.col("remarks")))
    )


def survey_nested_options(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each nested option is offered, selected, and selected without its parent choice.

    Covers the questions whose path ends in ``[i].options``, including resubmissions.
    """
    parent_path = F.left("js_path", F.length("js_path") - len(NESTED_SUFFIX))
    parent = value_at(
        F.col("document"), parent_path, "struct<value:binary,selected:variant>"
    )
    nested = _read_questions(
        spark,
        source,
        lambda question: question["js_path"].endswith(f"]{NESTED_SUFFIX}"),
    )
    return (
        explode_choices(nested.withColumn("parent", parent))
        .groupBy(
            "survey_id",
            "question_num",
            F.col("parent.value").cast("string").alias("parent_label"),
            "label",
        )
        .agg(
            F.count("*").alias("offered"),
            F.count_if("picked").alias("picked"),
            F.count_if(F.col("picked") & ~is_true(F.col("parent.selected"))).alias(
                "picked_without_parent"
            ),
        )
    )


def survey_codebook(spark: SparkSession, source: str) -> DataFrame:
    """Return the labels used in each survey, flagging column name collisions and labels with no column.

    A label missing from the template (``in_template`` is false) gets no matrix column. ``collides`` marks a label
    that shares its column name with another; the matrix cannot be built if both are in the template.
    """
    return build_codebook(
        *read_tables(spark, source, "survey_answers", "surveys", "survey_staff")
    )


def survey_spec_discovery(spark: SparkSession, source: str) -> DataFrame:
    """Infer each survey's question list from its documents and flag the entries already in the stored list.

    Use it to draft the list for a new survey. String fields suggest open questions, and choice arrays, including
    nested ones, suggest choice questions.
    """
    answers, surveys = read_tables(spark, source, "survey_answers", "surveys")
    paths = (
        discover_paths(
            get_valid_responses(answers.filter(F.col("survey_id").isNotNull()))
        )
        .groupBy("survey_id", "js_path", "is_open_question")
        .agg(
            F.count("*").alias("responses"),
            F.bool_or("with_remark").alias("with_remark"),
        )
    )
    in_spec = F.coalesce(
        F.array_contains("questions.js_path", F.col("js_path")), F.lit(False)
    )
    return lookup_join(paths, surveys, ["survey_id"]).select(
        *paths.columns, in_spec.alias("in_spec")
    )


def _read_questions(
    spark: SparkSession, source: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``explode_questions`` to the questions matching ``predicate``. Surveys with no match are not parsed."""
    answers, surveys = read_tables(spark, source, "survey_answers", "surveys")
    matching_surveys = surveys.withColumn(
        "questions", F.filter("questions", predicate)
    ).filter(F.size("questions") > 0)
    return explode_questions(
        get_valid_responses(with_questions(answers, matching_surveys))
    )
