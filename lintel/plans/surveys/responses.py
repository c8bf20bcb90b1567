"""Parse submitted forms and extract their answers using each survey's question list."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.choices import (
    CHOICE_ELEMENTS,
    choice_fields,
    labels_of,
    picked_labels,
)
from lintel.functions.documents import (
    ALLOW_DUPLICATE_KEYS_CONF,
    is_single_object,
    parse_document,
    text_at,
    values_at,
)
from lintel.operators.joins import lookup_join
from lintel.operators.ranking import first_per_group
from lintel.sources.catalog import read_tables
from lintel.sources.sizes import repartition_small_input

RESPONDENT_JSON_KEY = "staffNo"
RESPONDENT_KEY = ["survey_id", "respondent"]

# The ongoing survey on viewing requests and tools, used as the default for single-survey jobs.
VIEWING_SURVEY_ID = "5E1D0A7C-3B52-4F69-8C14-7A20D9E6B301"


def parse_submissions(answers: DataFrame) -> DataFrame:
    """Parse each submission's JSON and add the ``document``, ``well_formed`` and ``respondent`` columns.

    Duplicate JSON keys resolve to the last value. Spark only supports this through a session-wide setting, which
    this function enables as a side effect.
    """
    answers.sparkSession.conf.set(*ALLOW_DUPLICATE_KEYS_CONF)
    raw_json = F.col("answer_js")
    document = F.col("document")
    # Catalyst inlines a projected expression into each filter on it. A generator ensures the JSON is parsed only once.
    parsed = repartition_small_input(answers).withColumn(
        "document", F.explode(F.array(parse_document(raw_json)))
    )
    well_formed = is_single_object(document, raw_json)
    respondent = F.when(well_formed, text_at(document, f"$.{RESPONDENT_JSON_KEY}"))
    return parsed.withColumns({"well_formed": well_formed, "respondent": respondent})


def rejection_reason() -> Column:
    """Return the reason a parsed submission is invalid, or null if it is valid."""
    return (
        F.when(F.col("answer_js").isNull() | (F.rtrim("answer_js") == ""), "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("respondent").isNull(), "no_respondent")
    )


def get_valid_responses(answers: DataFrame) -> DataFrame:
    """Parse submissions and keep those that are well-formed and have a respondent."""
    return parse_submissions(answers).filter(F.col("respondent").isNotNull())


def with_questions(df: DataFrame, surveys: DataFrame) -> DataFrame:
    """Add the survey's columns to each row, dropping rows with no match in ``surveys``."""
    return lookup_join(df, surveys, ["survey_id"], "inner")


def read_listed_responses(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid responses to the surveys listed in ``source``, joined with their question lists."""
    answers, surveys = read_tables(spark, source, "survey_answers", "surveys")
    return with_questions(get_valid_responses(answers), surveys)


def restore_empty_survey_ids(df: DataFrame) -> DataFrame:
    """Restore empty ``survey_id`` partition values, which Spark reads back as null. Expects only listed surveys."""
    return df.fillna({"survey_id": ""})


def choice_questions() -> Column:
    """Filter the question list to exclude open-ended questions."""
    return F.filter("questions", lambda question: ~question["is_open_question"])


def choice_answers() -> Column:
    """Return a response's choice questions, each with the ``elements`` found at its JSON path."""
    questions = choice_questions()
    values = values_at(F.col("document"), questions["js_path"], CHOICE_ELEMENTS)
    return F.zip_with(
        questions,
        values,
        lambda question, value: question.withField(
            "elements", F.coalesce(value, F.array())
        ),
    )


def open_answers() -> Column:
    """Return a response's open-ended answers as a map from question number to text."""
    questions = F.filter("questions", lambda question: question["is_open_question"])
    texts = values_at(F.col("document"), questions["js_path"], "binary").cast(
        "array<string>"
    )
    return F.map_from_arrays(questions["question_num"], texts)


def explode_questions(responses: DataFrame) -> DataFrame:
    """Explode to one row per response and choice question, with the question's fields and its ``elements``."""
    return responses.select("*", F.inline(choice_answers()))


def explode_choices(questions: DataFrame) -> DataFrame:
    """Explode choice questions to one row per choice, with ``position``, ``label``, ``picked`` and ``remark``."""
    elements = questions.select(
        "*", F.posexplode("elements").alias("position", "element")
    )
    return elements.select("*", *choice_fields(F.col("element"))).filter(
        F.col("label").isNotNull()
    )


def map_choice_questions(**extractors: Callable[[Column], Column]) -> Column:
    """Build an array with one struct per choice question, so a response's questions can be processed in one row.

    Each struct holds ``question_num`` and one field per extractor, computed from the question's elements.
    """

    def build_struct(answer: Column) -> Column:
        fields = (
            extractor(answer["elements"]).alias(name)
            for name, extractor in extractors.items()
        )
        return F.struct(answer["question_num"].alias("question_num"), *fields)

    return F.transform(choice_answers(), build_struct)


def extract_latest_responses(responses: DataFrame, projection: Column) -> DataFrame:
    """Select ``projection`` from each respondent's latest response per survey.

    Responses are ranked by date, with nulls treated as oldest, then by ID. The projection is applied first to avoid
    shuffling the documents.
    """
    projected = responses.select(
        *RESPONDENT_KEY, "create_date", "answer_id", projection
    )
    return first_per_group(
        projected,
        RESPONDENT_KEY,
        [F.desc_nulls_last("create_date"), F.desc("answer_id")],
    )


def build_ballot() -> Column:
    """Build a response's ballot: the distinct ``offered`` and selected (``picks``) labels per choice question."""
    return map_choice_questions(
        offered=lambda elements: F.array_distinct(F.array_compact(labels_of(elements))),
        picks=lambda elements: F.array_distinct(picked_labels(elements)),
    )


def get_latest_ballots(responses: DataFrame) -> DataFrame:
    """Return the latest ``ballot`` for each survey and respondent."""
    return extract_latest_responses(responses, build_ballot().alias("ballot"))


def format_selections(ballot: Column | str = "ballot") -> Column:
    """Format a ballot's selections as a sorted array of distinct ``question=label`` strings."""

    def format_labels(answer: Column) -> Column:
        return F.transform(
            answer["picks"],
            lambda label: F.concat(answer["question_num"], F.lit("="), label),
        )

    return F.sort_array(F.array_distinct(F.flatten(F.transform(ballot, format_labels))))


def deduplicate_staff(staff: DataFrame) -> DataFrame:
    """Deduplicate by staff number, aliased as ``respondent``, keeping the maximum division and grade."""
    return staff.groupBy(F.col("staff_no").alias("respondent")).agg(
        (F.count_if("has_answered") > 0).alias("flagged"),
        F.max("division").alias("division"),
        F.max("grade").alias("grade"),
    )


def count_submissions(submissions: DataFrame) -> DataFrame:
    """Count submissions per survey and respondent."""
    return submissions.groupBy(*RESPONDENT_KEY).agg(
        F.count("respondent").alias("submissions")
    )


def find_template_respondents(submissions: DataFrame, staff: DataFrame) -> DataFrame:
    """Return each survey's ``responses`` count and ``template`` respondent, whose form defines the matrix columns.

    The template is the minimum respondent ID flagged as having answered in the staff roster, or null if there is none.
    """
    return (
        count_submissions(submissions)
        .join(deduplicate_staff(staff), "respondent", "left")
        .groupBy("survey_id")
        .agg(
            F.sum("submissions").alias("responses"),
            F.min(F.when(F.col("flagged"), F.col("respondent"))).alias("template"),
        )
    )
