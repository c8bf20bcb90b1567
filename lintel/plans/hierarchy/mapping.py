"""Schema, validation rules and repair logic for the building mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import unpadded
from lintel.operators.constraints import Field
from lintel.operators.joins import lookup_join
from lintel.operators.parents import max_text, resolve_chain
from lintel.operators.rules import Rule
from lintel.sources.catalog import read_table

# Sentinel values: the catch-all area ("other") and the placeholder street ("unassigned").
OTHER_AREA = "其他"
UNASSIGNED_STREET = "未劃分"

# The mapping's columns with their declared widths.
MAPPING_FIELDS = (
    Field("centaest", width=10, padded=True),
    Field("centabldg", width=10, padded=True),
    Field("hma_code", width=255),
    Field("hma", width=255),
    Field("street", width=250),
    Field("district", width=255),
    Field("terr", width=255),
)
MAPPING_COLUMNS = [field.name for field in MAPPING_FIELDS]

LEVELS = ("centabldg", "centaest", "hma_code", "district", "terr")

# Single-parent rules and their administrator alert messages.
ALERT_TEMPLATE = "The following {} are pointing to multiple {}:"
RULES = (
    Rule(
        "dist_terr", "district", "terr", ALERT_TEMPLATE.format("DISTRICT", "TERRITORY")
    ),
    Rule(
        "hma_terr",
        "hma",
        "terr",
        ALERT_TEMPLATE.format("HMA", "TERRITORY"),
        within="district",
    ),
    Rule(
        "hma_dist",
        "hma",
        "district",
        ALERT_TEMPLATE.format("HMA", "DISTRICTS"),
        exempt_prefix=OTHER_AREA,
    ),
    Rule("est_terr", "centaest", "terr", ALERT_TEMPLATE.format("ESTATE", "TERRITORY")),
    Rule(
        "est_dist", "centaest", "district", ALERT_TEMPLATE.format("ESTATE", "DISTRICTS")
    ),
    Rule("est_hma", "centaest", "hma", ALERT_TEMPLATE.format("ESTATE", "HMA")),
    Rule(
        "bldg_est", "centabldg", "centaest", ALERT_TEMPLATE.format("BUILDING", "ESTATE")
    ),
)


def normalize(raw_mapping: DataFrame) -> DataFrame:
    """Trim trailing spaces, which are not significant in any mapping column."""
    return raw_mapping.select(*map(unpadded, MAPPING_COLUMNS), "entered_at")


def read_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Read and normalize the mapping from a source directory."""
    return normalize(read_table(spark, source, "building_hma"))


def repair(mapping: DataFrame, collation: str | None = None) -> DataFrame:
    """Return one row per building that resolves to a district, with a single parent at each level.

    Conflicts are resolved by taking the maximum value of the building's estate and street, the estate's area code,
    the code's name and district, and the district's territory.
    """
    attributes = {"centabldg": "street", "hma_code": "hma"}
    return resolve_chain(mapping, LEVELS, attributes, collation).select(
        *MAPPING_COLUMNS
    )


def get_area_names(mapping: DataFrame) -> DataFrame:
    """Return the distinct names for each area code, including null names."""
    return (
        mapping.filter(F.col("hma_code").isNotNull())
        .select("hma_code", "hma")
        .distinct()
    )


def repair_each_row(mapping: DataFrame) -> DataFrame:
    """Join each raw row's building and street to the repaired parents, producing one row per area name."""
    parents = resolve_chain(mapping, LEVELS, {"hma_code": "hma"}, every_value=True)
    return lookup_join(
        mapping.select("centabldg", "street"), parents, ["centabldg"], "inner"
    ).select(*MAPPING_COLUMNS)


def get_building_districts(mapping: DataFrame) -> DataFrame:
    """Return each building's reporting district: the maximum value in its own mapping rows."""
    return (
        mapping.dropna(subset=["centabldg", "district"])
        .groupBy("centabldg")
        .agg(max_text("district"))
    )


def hierarchy_resolved_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Return the row-level mapping with consistent parents, for loaders that need every street.

    Duplicates are preserved, and an area code with multiple names fans out each row once per name.
    """
    return repair_each_row(read_mapping(spark, source))
