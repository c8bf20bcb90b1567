"""Resolve conflicting child-parent rows into a tree by assigning each child its maximum parent value."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.operators.joins import lookup_join
from lintel.sources.scratch import materialize_parts


def max_text(column: str, collation: str | None = None) -> Column:
    """Aggregate to the maximum non-null string, ordered by code point or by a collation such as ``zh_Hant``."""
    if collation is None:
        return F.max(column).alias(column)
    sort_key = F.when(
        F.col(column).isNotNull(), F.struct(F.collate(column, collation), column)
    )
    return F.max(sort_key)[column].alias(column)


def resolve_chain(
    rows: DataFrame,
    levels: Sequence[str],
    attributes: Mapping[str, str] | None = None,
    collation: str | None = None,
    how: str = "inner",
    every_value: bool = False,
) -> DataFrame:
    """Return one row per leaf value, with a single ancestor at each of the higher ``levels``.

    Each level is resolved independently from the raw rows, and all levels share one scan. Chains that do not reach
    the top level are dropped, or padded with nulls if ``how="left"``. ``attributes`` maps a level to an extra column,
    whose maximum value is returned, or one row per distinct value if ``every_value`` is set.
    """
    attributes = attributes or {}
    max_value = F.array(F.struct(max_text("attribute", collation)))
    values = F.collect_set(F.struct("attribute")) if every_value else max_value
    by_child = _links(rows, levels, attributes).groupBy("level", "child")
    return _join_levels(
        by_child.agg(max_text("parent", collation), values.alias("values")),
        levels,
        attributes,
        how,
    )


def majority_chain(
    rows: DataFrame, levels: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``resolve_chain``, but assign each child its most frequent parent, breaking ties by maximum value."""
    votes = (
        _links(rows, levels, {})
        .groupBy("level", "child", "parent")
        .agg(F.count("parent").alias("votes"))
    )
    chosen_parents = votes.groupBy("level", "child").agg(
        F.max(F.struct("votes", "parent"))["parent"].alias("parent")
    )
    return _join_levels(chosen_parents, levels, {}, how)


def parent_support(rows: DataFrame, links: Mapping[str, tuple[str, str]]) -> DataFrame:
    """For each named ``(child, parent)`` link, return each child's chosen parent and its share of supporting rows."""
    link_structs = [
        F.struct(
            F.lit(level).alias("level"),
            F.col(child).alias("child"),
            F.col(parent).alias("parent"),
        )
        for level, (child, parent) in links.items()
    ]
    chosen_votes = F.max_by("votes", "parent")
    return (
        rows.select(F.inline(F.array(*link_structs)))
        .filter(F.col("child").isNotNull())
        .groupBy("level", "child", "parent")
        .agg(F.count("parent").alias("votes"))
        .groupBy("level", "child")
        .agg(
            F.max("parent").alias("chosen_parent"),
            F.count("parent").alias("candidates"),
            F.try_divide(chosen_votes, F.sum("votes")).alias("support"),
            F.coalesce(F.max("votes") > chosen_votes, F.lit(False)).alias("outvoted"),
        )
    )


def _links(
    rows: DataFrame, levels: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Unpivot each row into ``(level, child, parent, attribute)`` records, skipping null children."""

    def build_link(level: int, child: str, parent: str) -> Column:
        attribute = (
            F.col(attributes[child])
            if child in attributes
            else F.lit(None).cast("string")
        )
        fields = {
            "level": F.lit(level),
            "child": F.col(child),
            "parent": F.col(parent),
            "attribute": attribute,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    link_structs = [
        build_link(level, *pair) for level, pair in enumerate(pairwise(levels))
    ]
    return rows.select(F.inline(F.array(*link_structs))).filter(
        F.col("child").isNotNull()
    )


def _join_levels(
    chosen_parents: DataFrame,
    levels: Sequence[str],
    attributes: Mapping[str, str],
    how: str,
) -> DataFrame:
    """Materialize each level's parent mapping so that its size is known, then join the levels top-down."""
    resolved = None
    for (child, parent), materialized in reversed(
        [
            *zip(
                pairwise(levels),
                materialize_parts(chosen_parents, "level", len(levels)),
            )
        ]
    ):
        attribute_cols = (
            [F.explode("values.attribute").alias(attributes[child])]
            if child in attributes
            else []
        )
        level_df = materialized.select(
            F.col("child").alias(child), F.col("parent").alias(parent), *attribute_cols
        )
        resolved = (
            level_df
            if resolved is None
            else lookup_join(level_df, resolved, [parent], how)
        )
    return resolved
