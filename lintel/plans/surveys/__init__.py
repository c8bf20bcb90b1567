"""Jobs for staff surveys, stored as one JSON document per submission.

A *response* is a single JSON object with a string ``staffNo``, which identifies the *respondent*. A survey's
question list gives the JSON path of each answer. For an open question, the path holds a string. For a choice
question it holds an array, whose objects with a string ``value`` (the *label*) are the choices offered. A choice
is selected (``picked``) if its ``selected`` field is true, and may include ``remarks``.
"""

from lintel.plans.surveys.extracts import (
    survey_choice_rows,
    survey_codebook,
    survey_nested_options,
    survey_open_answers,
    survey_remarks,
    survey_spec_discovery,
)
from lintel.plans.surveys.intake import (
    survey_latest_response_upsert,
    survey_response_ingest,
    survey_staff_flag_merge,
)
from lintel.plans.surveys.matrix import (
    survey_matrix,
    survey_matrix_export_all,
    survey_matrix_lost_picks,
    survey_pivot_all_choices,
    survey_request_check,
)
from lintel.plans.surveys.patterns import (
    survey_answer_imputation,
    survey_frequent_pick_sets,
    survey_respondent_segments,
)
from lintel.plans.surveys.tallies import (
    survey_choice_crosstab,
    survey_choice_tally,
    survey_raking_weights,
    survey_response_rates,
)
from lintel.plans.surveys.themes import survey_open_answer_themes

__all__ = [
    "survey_answer_imputation",
    "survey_choice_crosstab",
    "survey_choice_rows",
    "survey_choice_tally",
    "survey_codebook",
    "survey_frequent_pick_sets",
    "survey_latest_response_upsert",
    "survey_matrix",
    "survey_matrix_export_all",
    "survey_matrix_lost_picks",
    "survey_nested_options",
    "survey_open_answer_themes",
    "survey_open_answers",
    "survey_pivot_all_choices",
    "survey_raking_weights",
    "survey_remarks",
    "survey_request_check",
    "survey_respondent_segments",
    "survey_response_ingest",
    "survey_response_rates",
    "survey_spec_discovery",
    "survey_staff_flag_merge",
]
