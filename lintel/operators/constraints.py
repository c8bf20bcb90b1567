"""Type, width and uniqueness constraints, validated before a table is loaded.

Casting to ``VARCHAR(n)`` in Spark neither truncates nor rejects a value, so widths are checked explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length in characters; ``padded`` right-pads to it with spaces.

    If ``utf16`` is set, width is measured in UTF-16 code units, as in many databases.
    """

    name: str
    type: str = "string"
    width: int | None = None
    padded: bool = False
    utf16: bool = False

    def overflows(self, text: Column) -> Column:
        """Return whether ``text`` exceeds the column width."""
        surrogate_pairs = (
            F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]")) if self.utf16 else 0
        )
        return F.length(text) + surrogate_pairs > self.width


def with_utf16_widths(fields: Sequence[Field]) -> list[Field]:
    """Return copies of the fields with widths measured in UTF-16 code units."""
    return [replace(field, utf16=True) for field in fields]


class DuplicateKeyError(ValueError):
    """Raised when a unique key constraint is violated."""


def check_widths(
    df: DataFrame, fields: Sequence[Field], ignore_trailing_spaces: bool = False
) -> DataFrame:
    """Select and cast the declared columns, and add ``too_wide``, naming the first column that exceeds its width.

    Valid rows have a null ``too_wide`` and padded fixed-width columns. Invalid rows are not padded.
    """
    value_expr = F.rtrim if ignore_trailing_spaces else F.col
    violations = [
        F.when(field.overflows(value_expr(field.name)), field.name)
        for field in fields
        if field.width
    ]
    typed_df = df.select(*(F.col(field.name).cast(field.type) for field in fields))
    checked_df = typed_df.withColumn(
        "too_wide", F.coalesce(*violations, F.lit(None).cast("string"))
    )
    return checked_df.withColumns(
        {field.name: _pad_field(field) for field in fields if field.padded}
    )


def valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed ``check_widths``."""
    return checked_df.filter(F.col("too_wide").isNull()).drop("too_wide")


def rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed ``check_widths``, with the offending column's name in ``too_wide``."""
    return checked_df.filter(F.col("too_wide").isNotNull())


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example if any key is duplicated."""
    example = find_duplicate_keys(df, keys).first()
    if example is not None:
        raise DuplicateKeyError(
            f"{', '.join(keys)} must be unique, but found {example.asDict()}"
        )


def _pad_field(field: Field) -> Column:
    return F.when(
        F.col("too_wide").isNull(), F.rpad(field.name, field.width, " ")
    ).otherwise(F.col(field.name))
