"""Round-trip tests for text exports and an in-process relational database."""

import uuid

import pytest

from lintel.operators.constraints import Field
from lintel.plans.hierarchy import load_mapping_export
from lintel.session import create_literal_df
from lintel.sources.catalog import read_table
from lintel.sources.delimited import read_delimited, write_delimited
from lintel.sources.tables import Warehouse
from tests.support import assert_rows

FIELDS = (Field("code", width=3), Field("amount", "smallint"))


@pytest.fixture
def amounts(spark):
    return lambda *rows: create_literal_df(spark, rows, "code string, amount smallint")


def test_text_export_preserves_every_value(spark, target):
    values = [
        "\N{BYTE ORDER MARK}a",
        None,
        "",
        " ",
        "\\N",
        "\\",
        "\\\\n",
        "\\s",
        "a\tb",
        "\r\n",
        '"𠮷",',
        "\0",
    ]
    rows = list(zip(values, reversed(values)))
    write_delimited(create_literal_df(spark, rows, "a string, b string"), target)
    assert_rows(read_delimited(spark, target, [Field("x"), Field("y")]), rows)


def test_read_fails_on_extra_columns(spark, tmp_path):
    (tmp_path / "export.txt").write_text("a\t1\tsurplus\n")
    with pytest.raises(Exception, match="Expected 2 columns"):
        read_delimited(spark, str(tmp_path), FIELDS).collect()


def test_snapshot_pads_codes_and_quarantines_rows_with_oversized_values(
    spark, tmp_path, target
):
    lines = [
        "E1\tB1" + " " * 12 + "\t H \t\\N\t\td\tt",
        "E1\t01234567890\th\tn\t" + "s" * 251 + "\td\tt",
    ]
    (tmp_path / "export.txt").write_text("\n".join(lines))
    valid_row = ("E1        ", "B1        ", " H ", None, "", "d", "t")
    loaded_df = load_mapping_export(spark, str(tmp_path / "export.txt"), target)
    assert_rows(loaded_df, [(*valid_row, None), (*lines[1].split("\t"), "centabldg")])
    assert_rows(Warehouse(spark, target).table("mapping_snapshot").read(), [valid_row])
