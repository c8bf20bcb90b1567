"""Tests for the scheduled refresh and the CLI."""

from datetime import date

import pytest

from lintel import cli
from lintel.plans import operations
from lintel.plans.operations.duckdb_sql import RESUMED_RUN
from lintel.streaming.runner import Pace
from tests.support import assert_rows, make_source


def test_empty_sources_publish_empty_tables(spark, tmp_path, target):
    run_log = operations.scheduled_refresh(
        spark, make_source(tmp_path / "source"), target, "first"
    )
    assert_rows(run_log.select("rows_published", "finished_in_attempt"), [(0, 1)] * 3)


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        (["hierarchy_incremental_merge"], "since", date(2025, 1, 1)),
        (
            ["sliced_ad_report", "--slicers", '{"channel": ["app"]}'],
            "slicers",
            {"channel": ["app"]},
        ),
        (
            ["follow_tally", "--inbox", "in", "--pace", '{"interval": "1 minute"}'],
            "pace",
            Pace(interval="1 minute"),
        ),
    ],
)
def test_cli_parses_options_to_parameter_types(arguments, name, value):
    assert (
        vars(cli.build_parser().parse_args([*arguments, "--source", "tables"]))[name]
        == value
    )
