"""Pivot responses to one row per respondent and one column per choice, remark list and open answer.

The output schema depends on the data, so the pivot runs in two steps. Documents are parsed once into compact
*answer sheets*, which determine the column names. A single aggregation over the sheets then fills all columns,
with one shuffle of one row per response regardless of the number of questions.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.choices import labels_of, picked_labels, remarks_of
from lintel.functions.text import choice_column_name, xml_escape
from lintel.operators.joins import lookup_join
from lintel.plans.surveys.layout import (
    MatrixColumn,
    MatrixBuildError,
    Question,
    disambiguate_names,
)
from lintel.plans.surveys.responses import (
    RESPONDENT_KEY,
    open_answers,
    map_choice_questions,
    find_template_respondents,
)
from lintel.sources.scratch import materialize

# Collect a respondent's forms into one row only if no respondent in the survey submitted more than this many.
MAX_COLLECTED_FORMS = 16


def build_answer_sheets(responses: DataFrame) -> DataFrame:
    """Extract each response's open ``answers`` and a block of labels, selections and remarks per choice question."""
    blocks = map_choice_questions(
        labels=labels_of, picks=picked_labels, remarks=remarks_of
    )
    return responses.select(
        *RESPONDENT_KEY, blocks.alias("blocks"), open_answers().alias("answers")
    )


def first_question_has_choices() -> Column:
    """Return whether a sheet's first choice question has any choices, or null if the survey has no choice questions."""
    return F.exists(F.get("blocks", 0)["labels"], F.isnotnull)


def get_template_labels(sheets: DataFrame, staff: DataFrame) -> DataFrame:
    """Return the distinct labels offered to each survey's template respondent, with ``name`` and ``position``."""
    templates = find_template_respondents(sheets, staff).select(
        "survey_id", F.col("template").alias("respondent")
    )
    return _get_first_positions(
        lookup_join(sheets, materialize(templates), RESPONDENT_KEY, "left_semi")
    )


def get_offered_columns(sheets: DataFrame) -> DataFrame:
    """Return the ``name`` and ``position`` of every choice column in one survey's sheets.

    Labels that normalize to the same name share a column.
    """
    by_name = _get_first_positions(sheets).groupBy("question_num", "name")
    return by_name.agg(
        F.min("position").alias("position"), F.min("label").alias("label")
    )


def build_choice_columns(
    labels: DataFrame, max_columns: int | None = None
) -> list[MatrixColumn]:
    """Build a column per row of ``labels``, in form order. Raise ``MatrixBuildError`` if ``max_columns`` is exceeded."""
    rows = (labels if max_columns is None else labels.limit(max_columns + 1)).collect()
    rows.sort(key=lambda row: (row.position, row.name))
    if max_columns is not None and len(rows) > max_columns:
        raise MatrixBuildError(
            "too_wide",
            f"The matrix needs more than the {max_columns} choice columns allowed",
        )
    return [
        MatrixColumn(row.name, "choice", row.question_num, row.label) for row in rows
    ]


def pivot_answer_sheets(
    sheets: DataFrame,
    questions: Sequence[Question],
    columns: Sequence[MatrixColumn],
    everyone: bool = False,
    escape_xml: bool = False,
    most_forms: int | None = None,
) -> DataFrame:
    """Pivot to one row per respondent who was asked the first question, or all respondents if ``everyone`` is set.

    Choice columns count selections across all of a respondent's forms and are null, not 0, if the choice was never
    offered. Remarks are deduplicated, sorted and comma-separated. Open answers take the maximum value.
    ``most_forms``, the maximum form count per respondent, can enable a cheaper plan but never changes the result.
    """
    choice_question_nums = [
        question.question_num for question in questions if not question.is_open_question
    ]
    choice_indices = _slots(columns, "choice")
    remark_indices = _slots(columns, "remarks")
    include_all = everyone or questions[0].is_open_question
    was_asked = F.lit(True) if include_all else first_question_has_choices()
    label_maps = [
        {
            column.label: column.name
            for column in choice_indices
            if column.question_num == num
        }
        for num in choice_question_nums
    ]
    remark_arrays = [
        F.array_distinct(
            F.col("blocks")[choice_question_nums.index(column.question_num)]["remarks"]
        )
        for column in remark_indices
    ]
    forms = sheets.withColumns(
        {
            "asked": was_asked,
            "picks": _count_selections(label_maps),
            "remarks": F.array(*remark_arrays).cast("array<array<string>>"),
        }
    )
    pivot_fn = (
        _pivot_collected_forms
        if choice_indices and most_forms and most_forms <= MAX_COLLECTED_FORMS
        else _pivot_per_column
    )
    column_names = disambiguate_names([column.name for column in columns])
    return pivot_fn(forms, columns, escape_xml).toDF("respondent", *column_names)


def _pivot_collected_forms(
    forms: DataFrame, columns: Sequence[MatrixColumn], escape_xml: bool
) -> DataFrame:
    """Pivot by collecting each respondent's ``forms``, with one aggregate for all choices and one for all remarks."""
    choice_indices, remark_indices, answer_indices = (
        _slots(columns, kind) for kind in ("choice", "remarks", "answer")
    )

    def add_counts(acc: Column, counts: Column) -> Column:
        return F.zip_with(
            acc, counts, lambda left, right: F.coalesce(left + right, left, right)
        )

    def build_column_expr(column: MatrixColumn) -> Column:
        if column.kind == "choice":
            return F.expr(f"get(picks, {choice_indices[column]})")
        if column.kind == "answer":
            return F.col("answers")[answer_indices[column]]
        remarks = F.flatten(
            F.transform("remarks", lambda form: form[remark_indices[column]])
        )
        return _join_remarks(F.array_distinct(remarks), escape_xml)

    count_arrays = F.collect_list("picks")
    respondents = forms.groupBy("respondent").agg(
        F.bool_or("asked").alias("asked"),
        F.aggregate(
            F.slice(count_arrays, 2, F.size(count_arrays)),
            F.get(count_arrays, 0),
            add_counts,
        ).alias("picks"),
        F.collect_list("remarks").alias("remarks"),
        F.array(
            *(F.max(F.col("answers")[column.question_num]) for column in answer_indices)
        ).alias("answers"),
    )
    return respondents.filter("asked").select(
        "respondent", *map(build_column_expr, columns)
    )


def _pivot_per_column(
    forms: DataFrame, columns: Sequence[MatrixColumn], escape_xml: bool
) -> DataFrame:
    """Pivot with one aggregate per column. This is slower but avoids buffering a respondent's ``forms`` in memory."""
    choice_indices = _slots(columns, "choice")
    remark_indices = _slots(columns, "remarks")

    def build_agg_expr(column: MatrixColumn) -> Column:
        if column.kind == "choice":
            return F.expr(f"int(sum(picks[{choice_indices[column]}]))")
        if column.kind == "answer":
            return F.max(F.col("answers")[column.question_num])
        return _join_remarks(
            F.collect_set(F.get(F.col("remarks")[remark_indices[column]], "nth")),
            escape_xml,
        )

    # Explode each sheet to one row per remark index so that collect_set can deduplicate a respondent's remarks.
    rows_per_sheet = F.array_max(
        F.array_append(F.transform("remarks", lambda remarks: F.size(remarks)), 1)
    )
    return (
        forms.withColumn("nth", F.explode(F.sequence(F.lit(0), rows_per_sheet - 1)))
        .withColumn("picks", F.when(F.col("nth") == 0, F.col("picks")))
        .groupBy("respondent")
        .agg(F.bool_or("asked").alias("asked"), *map(build_agg_expr, columns))
        .filter("asked")
        .drop("asked")
    )


def _slots(columns: Sequence[MatrixColumn], kind: str) -> dict[MatrixColumn, int]:
    """Map each column of the given ``kind`` to its zero-based index within that kind."""
    return {
        column: index
        for index, column in enumerate(col for col in columns if col.kind == kind)
    }


def _join_remarks(remarks: Column, escape_xml: bool) -> Column:
    joined = F.when(F.size(remarks) > 0, F.array_join(F.sort_array(remarks), ","))
    return xml_escape(joined) if escape_xml else joined


def _get_first_positions(sheets: DataFrame) -> DataFrame:
    """Return the minimum form ``position`` and the column ``name`` for each survey, question and ``label``."""
    return (
        sheets.select("survey_id", F.inline("blocks"))
        .select(
            "survey_id",
            "question_num",
            F.posexplode("labels").alias("position", "label"),
        )
        .filter(F.col("label").isNotNull())
        .groupBy("survey_id", "question_num", "label")
        .agg(
            F.min("position").alias("position"),
            choice_column_name("question_num", "label").alias("name"),
        )
    )


def _count_selections(label_maps: list[dict[str, str]]) -> Column:
    """Count a sheet's selections per choice column, with null for choices that were not offered.

    ``label_maps`` maps labels to column names for each block. Most forms offer exactly those labels, so each column
    is compared only with the few missing, unmapped or selected labels. Normalization is slow, so it is applied only
    to unmapped labels.
    """

    def diff_labels(block: Column, label_map: Column) -> Column:
        def normalize_label(label: Column) -> Column:
            return choice_column_name(block["question_num"], label)

        return F.struct(
            F.map_entries(label_map).alias("columns"),
            (F.size(block["labels"]) > 0).alias("asked"),
            F.array_except(F.map_keys(label_map), block["labels"]).alias("missing"),
            F.transform(
                F.array_except(block["labels"], F.map_keys(label_map)), normalize_label
            ).alias("foreign"),
            F.transform(
                block["picks"],
                lambda label: F.coalesce(label_map[label], normalize_label(label)),
            ).alias("picked"),
        )

    def count_choice(diff: Column, entry: Column) -> Column:
        label, name = entry["key"], entry["value"]
        is_offered = ~F.array_contains(diff["missing"], label) | F.array_contains(
            diff["foreign"], name
        )
        return F.when(
            diff["asked"] & is_offered,
            F.size(diff["picked"]) - F.size(F.array_remove(diff["picked"], name)),
        )

    diffs = F.zip_with(
        "blocks",
        F.from_json(F.lit(json.dumps(label_maps)), "array<map<string,string>>"),
        diff_labels,
    )
    return F.flatten(
        F.transform(
            diffs,
            lambda diff: F.transform(
                diff["columns"], lambda entry: count_choice(diff, entry)
            ),
        )
    )
