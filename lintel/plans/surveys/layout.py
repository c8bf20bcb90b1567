"""Build and validate the column layout of a survey matrix."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

INVALID_SURVEY_MESSAGE = "Invalid Survey Id. Please Double Check the Survey Id"


class Question(NamedTuple):
    """A question definition: the JSON path of its answer, its column prefix and its type."""

    js_path: str
    question_num: str
    with_remark: bool = False
    is_open_question: bool = False


class MatrixColumn(NamedTuple):
    """A matrix column following ``respondent``. Its ``kind`` is ``choice``, ``remarks`` or ``answer``.

    For a choice column, ``label`` is the choice label that the name is derived from.
    """

    name: str
    kind: str
    question_num: str
    label: str | None = None


class MatrixBuildError(ValueError):
    """Raised when a matrix cannot be built. ``status`` holds the reason code."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


def parse_questions(entries: Iterable[Sequence | Mapping]) -> list[Question]:
    """Parse sequences or mappings of fields into questions. Raise ``MatrixBuildError`` if there are none."""
    questions = [
        Question(**entry) if isinstance(entry, Mapping) else Question(*entry)
        for entry in entries
    ]
    if not questions:
        raise MatrixBuildError("no_questions", "The question list is empty")
    return questions


def build_column_layout(
    questions: Sequence[Question], choices: Sequence[MatrixColumn]
) -> list[MatrixColumn]:
    """Return the columns in question order: each question's ``choices`` in input order, then its remarks."""
    columns = []
    for question in questions:
        question_num = question.question_num
        if question.is_open_question:
            columns.append(
                MatrixColumn(f"{question_num}_answer", "answer", question_num)
            )
            continue
        choice_columns = [
            column for column in choices if column.question_num == question_num
        ]
        if not choice_columns:
            raise MatrixBuildError(
                "no_choices",
                f"Found no choices to make the columns of question {question_num} from",
            )
        columns += choice_columns
        if question.with_remark:
            columns.append(
                MatrixColumn(f"{question_num}_remarks", "remarks", question_num)
            )
    collisions = [
        name
        for name, count in Counter(column.name.lower() for column in columns).items()
        if count > 1
    ]
    if collisions:
        raise MatrixBuildError(
            "name_collision", f"Several columns would be named {', '.join(collisions)}"
        )
    return columns


def disambiguate_names(names: Sequence[str]) -> list[str]:
    """Append ``~2``, ``~3``, etc. to names that differ only in case. A lowercase name is left unchanged."""
    counts, renamed = Counter(), {}
    for name in sorted(names, key=lambda name: name != name.lower()):
        counts[name.lower()] += 1
        renamed[name] = (
            name if counts[name.lower()] == 1 else f"{name}~{counts[name.lower()]}"
        )
    return [renamed[name] for name in names]
