"""Suggest an area code for buildings that are new or have missing or conflicting codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.dates import start_of_day
from lintel.operators.joins import lookup_join
from lintel.plans.hierarchy.mapping import read_mapping
from lintel.sources.scratch import materialize

# Grouping keys: buildings that match on any of these column sets are neighbours.
NEIGHBOURHOODS = (
    ("centaest", "street", "district"),
    ("centaest", "district"),
    ("centaest",),
    ("street", "district"),
    ("street",),
    ("district",),
)


def suggest_areas(mapping: DataFrame, new_from: date) -> DataFrame:
    """Suggest for each unlabelled building the most common code in its highest-confidence neighbourhood.

    A building is labelled if it has a single area code and a row entered before ``new_from``. Only labelled
    buildings vote. Confidence is ``top code's votes / (total votes + 1)``, which favours large, unanimous
    neighbourhoods. A building without labelled neighbours falls back to the most common code with confidence 0.
    """
    buildings = materialize(
        mapping.filter(F.col("centabldg").isNotNull())
        .groupBy("centabldg")
        .agg(
            F.when(F.min("hma_code") == F.max("hma_code"), F.max("hma_code")).alias(
                "known_code"
            ),
            (F.min("entered_at") < start_of_day(new_from)).alias("established"),
        )
    )
    is_labelled = F.col("established") & F.col("known_code").isNotNull()
    memberships = materialize(
        lookup_join(
            _get_neighbourhood_memberships(mapping),
            buildings,
            ["centabldg"],
            "inner",
            key_source=mapping,
        )
    )
    top_candidate = F.max(F.struct("count", "known_code"))
    neighbourhood_suggestions = (
        memberships.filter(is_labelled)
        .groupBy("neighbourhood", "known_code")
        .count()
        .groupBy("neighbourhood")
        .agg(
            (top_candidate["count"] / (F.sum("count") + 1)).alias("confidence"),
            top_candidate["known_code"].alias("code"),
        )
    )
    best_suggestions = (
        lookup_join(
            memberships.filter(~is_labelled),
            neighbourhood_suggestions,
            ["neighbourhood"],
            "inner",
        )
        .groupBy("centabldg")
        .agg(F.max(F.struct("confidence", "code")).alias("best"))
    )
    fallback_code = (
        buildings.filter(is_labelled)
        .groupBy("known_code")
        .count()
        .agg(top_candidate["known_code"])
        .scalar()
    )
    return (
        buildings.filter(~is_labelled)
        .join(best_suggestions, "centabldg", "left")
        .select(
            "centabldg",
            "known_code",
            F.coalesce("best.code", fallback_code).alias("suggested_code"),
            F.coalesce("best.confidence", F.lit(0.0)).alias("confidence"),
        )
    )


def building_area_suggestion(
    spark: SparkSession, source: str, new_from: date = date(2024, 10, 7)
) -> DataFrame:
    """Suggest an area code for each unlabelled building using only its estate, street and district.

    Buildings first entered on or after ``new_from`` are treated as unlabelled even if they have a code. That
    ``known_code`` is returned alongside the suggestion for comparison.
    """
    return suggest_areas(read_mapping(spark, source), new_from)


def _get_neighbourhood_memberships(mapping: DataFrame) -> DataFrame:
    neighbourhood_keys = [
        F.array(F.lit("+".join(columns)), *columns) for columns in NEIGHBOURHOODS
    ]
    memberships = mapping.select(
        "centabldg", F.explode(F.array(*neighbourhood_keys)).alias("neighbourhood")
    )
    return memberships.filter(F.forall("neighbourhood", F.isnotnull)).distinct()
