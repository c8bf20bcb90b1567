"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args

from lintel import streaming
from lintel.operators.constraints import DuplicateKeyError
from lintel.plans import advertising, agents, hierarchy, operations, surveys, videos
from lintel.plans.hierarchy.publish import RefreshSuspended
from lintel.plans.surveys.layout import MatrixBuildError
from lintel.session import build_session
from lintel.sources.catalog import MissingColumnError
from lintel.sources.database import Database
from lintel.streaming.runner import Pace

AREAS = (hierarchy, surveys, agents, videos, advertising, operations, streaming)
JOBS = {name: getattr(area, name) for area in AREAS for name in area.__all__}
HANDLED_ERRORS = (
    DuplicateKeyError,
    MatrixBuildError,
    MissingColumnError,
    RefreshSuspended,
)


def from_json(text: str):
    """Parse JSON passed inline or as ``@file``. Use a file to keep passwords off the command line."""
    return json.loads(
        Path(text[1:]).read_text(encoding="utf-8") if text.startswith("@") else text
    )


CONVERTERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Database: lambda text: Database(**from_json(text)),
    Pace: lambda text: Pace(**from_json(text)),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommands, options and help from the job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="lintel", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result. Handled errors print their message and exit with code 1."""
    options = vars(build_parser().parse_args(arguments))
    job = JOBS[options.pop("job")]
    num_rows = options.pop("show")
    try:
        result = job(build_session(), **options)
    except HANDLED_ERRORS as error:
        raise SystemExit(f"lintel: {error}") from error
    if result is not None:
        result.show(num_rows)


def _argument_options(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = (
            type_arg for type_arg in get_args(param_type) if type_arg is not NoneType
        )
    if param_type is bool:
        return {"action": "store_true"}
    options = {"type": CONVERTERS.get(param_type, from_json)}
    if parameter.default is parameter.empty:
        return options | {"required": True}
    help_text = None if parameter.default is None else "default: %(default)s"
    return options | {"default": parameter.default, "help": help_text}
