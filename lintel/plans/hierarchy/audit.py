"""Audit the mapping repair: selected parents, overridden values and dropped units."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.joins import lookup_join
from lintel.operators.parents import majority_chain, parent_support, resolve_chain
from lintel.operators.rollups import rollup_hierarchy, with_share_of_parent
from lintel.plans.hierarchy.mapping import (
    LEVELS,
    get_area_names,
    read_mapping,
    repair,
    repair_each_row,
)
from lintel.plans.hierarchy.publish import (
    Masters,
    area_label,
    flatten,
    placed_buildings,
    units_in,
)
from lintel.sources.scratch import materialize
from lintel.sources.tables import Warehouse

LEVEL_LINKS = dict(zip(("building", "estate", "area", "district"), pairwise(LEVELS)))
REPAIRED_FIELDS = ("centaest", "hma_code", "hma", "district", "terr")
NODE_PATH = ("territory", "district", "hma", "centaest", "centabldg")


def find_duplicate_units(mapping: DataFrame, masters: Masters) -> DataFrame:
    """Return units that the row-by-row repair would duplicate, counting the duplicates without generating them."""
    row_counts = mapping.groupBy("centabldg").agg(F.count("*").alias("mapping_rows"))
    name_counts = (
        get_area_names(mapping)
        .groupBy("hma_code")
        .agg(F.count("*").alias("area_names"))
    )
    buildings = placed_buildings(repair(mapping), masters).join(row_counts, "centabldg")
    count_columns = ["mapping_rows", "area_names", "copies"]
    duplicates = (
        lookup_join(buildings, name_counts, ["hma_code"], "inner", key_source=mapping)
        .withColumn("copies", F.col("mapping_rows") * F.col("area_names"))
        .filter(F.col("copies") > 1)
    )
    return units_in(duplicates.select("centabldg", *count_columns), masters).select(
        "cuntcode", "centabldg", *count_columns
    )


def find_dropped_units(mapping: DataFrame, masters: Masters) -> DataFrame:
    """Return each unpublished unit with its first failed check. Reasons are computed per building."""
    estates = masters.estates.select("centaest", F.lit(True).alias("registered"))
    mapped = mapping.select("centabldg", F.lit(True).alias("mapped")).distinct()
    repaired = repair(mapping).select(
        "centabldg", F.col("centaest").alias("repaired_estate")
    )
    reason = (
        F.when(F.col("registered").isNull(), "no_estate")
        .when(F.col("mapped").isNull(), "unmapped")
        .when(F.col("repaired_estate").isNull(), "unresolved")
        .when(F.col("repaired_estate") != F.col("centaest"), "estate_mismatch")
        .otherwise("published")
    )
    buildings = (
        lookup_join(masters.buildings, estates, ["centaest"])
        .join(mapped, "centabldg", "left")
        .join(repaired, "centabldg", "left")
        .select("centabldg", reason.alias("reason"))
    )
    units = lookup_join(masters.units, buildings, ["centabldg"]).fillna(
        {"reason": "no_building"}
    )
    return units.filter(F.col("reason") != "published").select(
        "cuntcode", "centabldg", "reason"
    )


def find_overridden_values(mapping: DataFrame, masters: Masters) -> DataFrame:
    """Return each building's raw values that differ from the repaired ones, with affected row and unit counts."""
    raw_counts = mapping.groupBy("centabldg", *REPAIRED_FIELDS).count()
    repaired = repair(mapping).select(
        "centabldg", F.struct(*REPAIRED_FIELDS).alias("repaired")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("raw_value"),
            F.col(f"repaired.{name}").alias("repaired_value"),
        )
        for name in REPAIRED_FIELDS
    ]
    group_keys = ["centabldg", "field", "raw_value", "repaired_value"]
    changes = (
        lookup_join(raw_counts, repaired, ["centabldg"], "inner", key_source=mapping)
        .select("centabldg", F.inline(F.array(*comparisons)), "count")
        .filter(~F.col("raw_value").eqNullSafe(F.col("repaired_value")))
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("row_count"))
    )
    return lookup_join(
        changes, _count_units_per_building(masters), ["centabldg"], key_source=mapping
    ).fillna({"unit_count": 0})


def find_majority_mismatches(mapping: DataFrame, masters: Masters) -> DataFrame:
    """Return buildings whose repaired and majority-vote parents differ, with the lowest mismatched ``field``.

    A null district means that method's parent chain is incomplete, so it would drop the building from the hierarchy.
    """
    parent_levels = LEVELS[1:]
    repaired, majority = (
        resolver(mapping, LEVELS, how="left").select(
            "centabldg", F.struct(*parent_levels).alias(name)
        )
        for name, resolver in {
            "repaired": resolve_chain,
            "majority": majority_chain,
        }.items()
    )

    def build_mismatch(field: str) -> Column:
        repaired_value = F.col(f"repaired.{field}")
        majority_value = F.col(f"majority.{field}")
        values = F.struct(
            F.lit(field).alias("field"),
            repaired_value.alias("repaired_value"),
            majority_value.alias("majority_value"),
        )
        return F.when(~repaired_value.eqNullSafe(majority_value), values)

    return (
        repaired.join(majority, "centabldg")
        .withColumn("parting", F.coalesce(*map(build_mismatch, parent_levels)))
        .filter(F.col("parting").isNotNull())
        .join(_count_units_per_building(masters), "centabldg", "left")
        .select(
            "centabldg",
            "parting.*",
            F.col("repaired.district").alias("repaired_district"),
            F.col("majority.district").alias("majority_district"),
            F.zeroifnull("unit_count").alias("unit_count"),
        )
    )


def count_by_node(repaired: DataFrame, masters: Masters) -> DataFrame:
    """Count the units and buildings under each node. Units are pre-aggregated per building before the join."""
    buildings = (
        placed_buildings(repaired, masters)
        .join(_count_units_per_building(masters), "centabldg")
        .withColumns({"territory": F.col("terr"), "hma": area_label()})
    )
    measures = [
        F.sum("unit_count").alias("unit_count"),
        F.count("*").alias("building_count"),
    ]
    return with_share_of_parent(
        materialize(rollup_hierarchy(buildings, NODE_PATH, measures)),
        NODE_PATH,
        "unit_count",
    )


def find_shared_addresses(repaired: DataFrame, masters: Masters) -> DataFrame:
    """Return floor and flat pairs shared by multiple units in a published building, aggregating before the join."""
    addresses = masters.units.groupBy(
        "centabldg", F.trim("y_axis").alias("floor"), F.trim("x_axis").alias("flat")
    ).agg(
        F.count("*").alias("unit_count"),
        F.min("cuntcode").alias("least_unit"),
        F.max("cuntcode").alias("greatest_unit"),
    )
    shared = addresses.filter(F.col("unit_count") > 1)
    published = placed_buildings(repaired, masters)
    return lookup_join(
        shared,
        published.select("centabldg"),
        ["centabldg"],
        "left_semi",
        key_source=masters.units,
    )


def hierarchy_parent_choices(spark: SparkSession, source: str) -> DataFrame:
    """Report the parent the repair selects for each child, and whether a majority vote of the raw rows disagrees.

    ``support`` is the selected parent's share of the rows with a non-null parent. Low support usually means the
    parent came from an outlier row.
    """
    return parent_support(read_mapping(spark, source), LEVEL_LINKS)


def hierarchy_duplicate_units(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report duplicate units, and publish the hierarchy from the row-level mapping only if there are none.

    A unit would appear once for every combination of its building's mapping rows and its area's names.
    """
    mapping = read_mapping(spark, source)
    masters = Masters.read(spark, source)
    warehouse = Warehouse(spark, target)
    duplicates = warehouse.table("duplicate_units").replace(
        find_duplicate_units(mapping, masters)
    )
    if duplicates.isEmpty():
        warehouse.table("uncollapsed_hierarchy").replace(
            flatten(repair_each_row(mapping), masters)
        )
    return duplicates


def hierarchy_lost_units(spark: SparkSession, source: str) -> DataFrame:
    """Report the units missing from the published hierarchy and why each was dropped.

    Checks run in order, and the first failure is reported: ``no_building``, ``no_estate``,
    ``unmapped`` (no mapping row), ``unresolved`` (no parent chain to a district) or ``estate_mismatch``.
    """
    return find_dropped_units(read_mapping(spark, source), Masters.read(spark, source))


def hierarchy_repair_changes(spark: SparkSession, source: str) -> DataFrame:
    """Report the values the repair overwrote, per building and field, with the number of affected units.

    Filling in a null counts as a change. Buildings dropped by the repair are excluded.
    """
    return find_overridden_values(
        read_mapping(spark, source), Masters.read(spark, source)
    )


def hierarchy_outvoted_buildings(spark: SparkSession, source: str) -> DataFrame:
    """Report buildings whose repaired parents differ from the majority vote, which a single outlier row can cause."""
    return find_majority_mismatches(
        read_mapping(spark, source), Masters.read(spark, source)
    )


def hierarchy_shared_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Report addresses (building, floor and flat) shared by multiple published units.

    The key check before publishing covers only unit codes, so it misses a flat that was registered twice. A
    null floor or flat is grouped like any other value, since those units are also indistinguishable.
    """
    return find_shared_addresses(
        repair(read_mapping(spark, source)), Masters.read(spark, source)
    )


def hierarchy_drilldown_counts(spark: SparkSession, source: str) -> DataFrame:
    """Report unit and building counts at each drill-down level, with each node's share of its parent.

    ``depth`` ranges from 0 (the grand total) to 5 (a single building).
    """
    return count_by_node(
        repair(read_mapping(spark, source)), Masters.read(spark, source)
    )


def _count_units_per_building(masters: Masters) -> DataFrame:
    return masters.units.groupBy("centabldg").agg(F.count("*").alias("unit_count"))
