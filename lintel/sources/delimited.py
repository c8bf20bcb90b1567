"""Headerless, tab-separated text in the bulk-copy format used by many databases.

``\\N`` represents null, and backslashes, tabs and line breaks inside a value are escaped. A record is
therefore always one line, so large files are splittable across tasks, unlike quoted multi-line CSV.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.constraints import Field

NULL_MARKER = r"\N"
# Line readers drop a byte order mark at the start of a file, so that character is escaped as well.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\N{BYTE ORDER MARK}": r"\m"}


def write_delimited(df: DataFrame, path: str) -> None:
    """Export all columns, in order, to a new directory of text files."""
    values = [_escape(F.col(name).cast("string")) for name in df.columns]
    df.select(F.concat_ws("\t", *values)).write.text(path)


def read_delimited(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> DataFrame:
    """Read text files, mapping columns to ``fields`` by position. A line with the wrong column count fails the read."""
    values = F.split("value", "\t")
    error_message = F.concat(
        F.lit(f"Expected {len(fields)} columns in the line: "), "value"
    )
    lines_df = spark.read.text(path).select(
        F.when(F.size(values) == len(fields), values)
        .otherwise(F.raise_error(error_message))
        .alias("values")
    )
    return lines_df.select(
        *(
            _unescape(F.col("values")[index]).cast(field.type).alias(field.name)
            for index, field in enumerate(fields)
        )
    )


def _escape(text: Column) -> Column:
    for character, escape in {"\\": r"\\", **ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL_MARKER))


def _unescape(value: Column) -> Column:
    # Replace escaped backslashes with the placeholder \s first, so the second backslash cannot start another escape.
    text = F.replace(value, F.lit(r"\\"), F.lit(r"\s"))
    for character, escape in {**ESCAPES, "\\": r"\s"}.items():
        text = F.replace(text, F.lit(escape), F.lit(character))
    return F.when(value != NULL_MARKER, text)
