"""Track hierarchy changes: incremental merges and building placement history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.dates import start_of_day
from lintel.operators.timeline import build_version_history
from lintel.plans.hierarchy.mapping import read_mapping, repair
from lintel.plans.hierarchy.publish import Masters, placed_buildings, units_in
from lintel.sources.tables import Table, Warehouse

PLACEMENT_COLUMNS = ("hma_code", "district", "terr")


def get_unit_placements(mapping: DataFrame, masters: Masters) -> DataFrame:
    """Return the repaired area code, district and territory of each published unit."""
    buildings = placed_buildings(repair(mapping), masters).select(
        "centabldg", *PLACEMENT_COLUMNS
    )
    return units_in(buildings, masters).select("cuntcode", *PLACEMENT_COLUMNS)


def diff_placements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two placement snapshots."""
    before = old.select("cuntcode", F.struct(*PLACEMENT_COLUMNS).alias("old"))
    after = new.select("cuntcode", F.struct(*PLACEMENT_COLUMNS).alias("new"))
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    values = [
        F.col(f"{state}.{name}").alias(f"{state}_{name}")
        for state in ("old", "new")
        for name in PLACEMENT_COLUMNS
    ]
    changed = before.join(after, "cuntcode", "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed.select("cuntcode", action.alias("action"), *values)


def get_placements_table(warehouse: Warehouse) -> Table:
    """Return the target table of ``merge_placements``."""
    return warehouse.table("unit_placements", key=["cuntcode"])


def merge_placements(current: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sync the stored placements with ``current``, upserting or deleting only the changed units.

    Changes are logged under the table version they apply to before being applied, so an interrupted merge
    can resume from its change log entry.
    """
    table = get_placements_table(warehouse)
    change_log = warehouse.table("unit_placement_changes")
    merge_id = f"onto-{table.version_count()}"
    change_log.append(diff_placements(table.read(), current), merge_id)
    changes = change_log.read_load(merge_id)
    is_delete = F.col("action") == "delete"
    upserts = changes.filter(~is_delete).select(
        "cuntcode", *(F.col(f"new_{name}").alias(name) for name in PLACEMENT_COLUMNS)
    )
    table.upsert(upserts, merge_id, deletes=changes.filter(is_delete))
    return changes


def build_placement_history(mapping: DataFrame) -> DataFrame:
    """Return one row per building and contiguous period with the same area code and district."""
    placements = mapping.dropna(subset=["centabldg", "hma_code", "district"]).select(
        "centabldg", "entered_at", F.struct("district", "hma_code").alias("filing")
    )
    history = build_version_history(placements, "centabldg", "entered_at", "filing")
    return history.select(
        "centabldg",
        "version",
        "filing.hma_code",
        "filing.district",
        "valid_from",
        "valid_to",
    )


def hierarchy_incremental_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: date = date(2025, 1, 1),
) -> DataFrame:
    """Merge mapping rows entered on or after ``since`` into the stored placements, and return the changes.

    If the placements table does not exist, it is initialized from the earlier rows. The repair always reads the
    full mapping, because one new row can change the parent of an estate, an area or a district.
    """
    mapping = read_mapping(spark, source)
    masters = Masters.read(spark, source)
    warehouse = Warehouse(spark, target)
    if not get_placements_table(warehouse).exists():
        initial_mapping = mapping.filter(F.col("entered_at") < start_of_day(since))
        get_placements_table(warehouse).upsert(
            get_unit_placements(initial_mapping, masters)
        )
    return merge_placements(get_unit_placements(mapping, masters), warehouse)


def building_mapping_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each building's placement history as a slowly changing dimension (SCD Type 2).

    A new ``version`` begins whenever a row changes the area code or the district. Rows where either is null are
    ignored, and the current version has a null ``valid_to``.
    """
    return (
        Warehouse(spark, target)
        .table("building_history")
        .replace(build_placement_history(read_mapping(spark, source)))
    )
