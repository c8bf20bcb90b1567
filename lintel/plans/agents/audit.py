"""Reconcile the agent system with the advertising system and the unit register."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import unpadded
from lintel.operators.joins import join_null_safe, lookup_join
from lintel.operators.timeline import as_of_join
from lintel.plans.agents.credits import FORMS, contenders
from lintel.plans.hierarchy.mapping import get_building_districts, read_mapping
from lintel.sources.catalog import read_table, read_tables
from lintel.sources.scratch import materialize
from lintel.sources.tables import Warehouse

CODE_SOURCES = ("agent_records", "posts", "units")
# Theta sketches retain 2**15 hashes: about 256 KB each, for a standard error near 0.6%.
SKETCH_BITS = 15
# Partial sketches are first merged into this many groups, so that no single task receives them all.
MERGE_GROUPS = 512


def collect_unit_codes(**tables: DataFrame) -> DataFrame:
    """Union the non-null unit codes of all tables, tagging each row with its table name in ``found_in``."""
    tagged_dfs = [
        df.select("cuntcode", F.lit(name).alias("found_in"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, tagged_dfs).filter(F.col("cuntcode").isNotNull())


def find_unmatched_codes(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Return codes found in only one system, each with the other system's smallest match ignoring case and padding."""
    is_post = F.col("found_in") == "posts"
    code_counts = (
        collect_unit_codes(posts=posts, agent_records=records)
        .groupBy("cuntcode")
        .agg(F.count_if(is_post).alias("posts"), F.count_if(~is_post).alias("records"))
        .withColumn("folded", F.upper(F.trim("cuntcode")))
    )
    in_posts = F.col("posts") > 0
    in_records = F.col("records") > 0
    code_variants = code_counts.groupBy("folded").agg(
        F.min(F.when(in_posts, F.col("cuntcode"))).alias("posted_as"),
        F.min(F.when(in_records, F.col("cuntcode"))).alias("recorded_as"),
    )
    # Use a null-safe join: a regular join would push a null filter into one side and prevent scan reuse.
    return join_null_safe(
        code_counts.filter(in_posts != in_records), code_variants, ["folded"], "left"
    ).select(
        "cuntcode",
        F.when(in_posts, "posts").otherwise("agent_records").alias("found_in"),
        (F.col("posts") + F.col("records")).alias("row_count"),
        F.when(in_posts, F.col("recorded_as"))
        .otherwise(F.col("posted_as"))
        .alias("near_match"),
    )


def find_prior_forms(posts: DataFrame, records: DataFrame) -> DataFrame:
    """For each ad, unit and agent, find the agent's latest form and count other form holders as of the first report.

    Both lookups are as-of joins, which avoids a row explosion for units with many ads and many forms.
    """
    join_keys = ["cuntcode", "agent_no"]
    ads = materialize(
        posts.dropna(subset=[*join_keys, "ts"])
        .groupBy("ad_id", *join_keys)
        .agg(F.min("ts").alias("at"))
    )
    forms = contenders(records, FORMS).select(
        *join_keys, F.col("signed_at").alias("at")
    )
    first_forms = forms.groupBy(*join_keys).agg(
        F.min("at").alias("at"), F.lit(1).alias("holders")
    )
    flagged = lookup_join(
        ads, first_forms.select(*join_keys, F.lit(True).alias("ever_signed")), join_keys
    )
    ad_forms = as_of_join(
        flagged,
        forms.withColumn("form_signed_at", F.col("at")),
        join_keys,
        "at",
        "form_signed_at",
    )
    is_covered = F.col("form_signed_at").isNotNull()
    return as_of_join(
        materialize(ad_forms), first_forms, ["cuntcode"], "at", "holders", F.sum
    ).select(
        "ad_id",
        *join_keys,
        F.col("at").alias("first_seen"),
        "form_signed_at",
        F.when(is_covered, "covered")
        .when(F.col("ever_signed"), "signed_later")
        .otherwise("no_form")
        .alias("status"),
        (F.zeroifnull("holders") - is_covered.cast("long")).alias("other_agents"),
    )


def compute_coverage(
    units: DataFrame, mapping: DataFrame, posts: DataFrame, records: DataFrame
) -> DataFrame:
    """Count all units, units with a form and advertised units per district and market status, ignoring code padding."""
    unit_activity = (
        collect_unit_codes(
            posts=posts, forms=records.filter(F.col("kind").isin(*FORMS))
        )
        .groupBy(unpadded("cuntcode"))
        .agg(
            *(
                F.bool_or(F.col("found_in") == name).alias(f"has_{name}")
                for name in ("posts", "forms")
            )
        )
    )
    trimmed_units = units.select(
        unpadded("cuntcode"), unpadded("centabldg"), "status_category"
    )
    return (
        lookup_join(trimmed_units, get_building_districts(mapping), ["centabldg"])
        .join(unit_activity, "cuntcode", "left")
        .groupBy("district", "status_category")
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if("has_forms").alias("with_form"),
            F.count_if("has_posts").alias("advertised"),
            F.count_if(F.col("has_posts") & ~F.col("has_forms")).alias(
                "advertised_without_form"
            ),
            (F.count_if("has_posts") / F.count("*")).alias("coverage"),
        )
    )


def agent_feed_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return unit codes left unmatched by the feed's exact join, with any variant that would have matched.

    ``found_in`` is the only table that contains the code. A ``near_match`` indicates a data entry error rather than
    a missing unit.
    """
    return find_unmatched_codes(*read_tables(spark, source, "posts", "agent_records"))


def ad_prior_form_check(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each agent held a signed form before advertising a unit, and count other agents who held one.

    ``status`` is evaluated as of the ad's first report and is ``covered``, ``signed_later`` or ``no_form``.
    """
    return find_prior_forms(*read_tables(spark, source, "posts", "agent_records"))


def district_ad_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report how many units in each district have a form, are advertised, and are advertised without a form.

    Each registered unit is counted once, by district and market status. Padding is trimmed from codes before joining.
    """
    units, posts, records = read_tables(
        spark, source, "units", "posts", "agent_records"
    )
    return compute_coverage(units, read_mapping(spark, source), posts, records)


def approx_source_overlap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a theta sketch of each system's unit codes, and estimate the pairwise overlap from the stored sketches.

    The error is usually within 2% of the two systems' combined number of codes.
    """
    codes = collect_unit_codes(
        **{name: read_table(spark, source, name) for name in CODE_SOURCES}
    )

    def build_sketch(name: str) -> Column:
        # Hash the codes first, because sketches ignore empty strings.
        return F.theta_sketch_agg(
            F.when(F.col("found_in") == name, F.xxhash64("cuntcode")), SKETCH_BITS
        ).alias(name)

    def estimate_overlap(a: str, b: str) -> Column:
        distinct_counts = [F.theta_sketch_estimate(a), F.theta_sketch_estimate(b)]
        overlap_count = F.least(
            F.theta_sketch_estimate(F.theta_intersection(a, b)), *distinct_counts
        )
        return F.struct(F.lit(a), F.lit(b), *distinct_counts, overlap_count)

    grouped = codes.withColumn("group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "group"
    )
    union_aggregates = [
        F.theta_union_agg(name, SKETCH_BITS).alias(name) for name in CODE_SOURCES
    ]
    merged = grouped.agg(*map(build_sketch, CODE_SOURCES)).agg(*union_aggregates)
    sketches = Warehouse(spark, target).table("unit_code_sketches").replace(merged)
    pairs = sketches.select(
        F.inline(
            F.array(*(estimate_overlap(a, b) for a, b in combinations(CODE_SOURCES, 2)))
        )
    )
    return pairs.toDF("source_a", "source_b", "approx_a", "approx_b", "approx_shared")
