"""Audit referential integrity: count the rows that an inner join between source tables would silently drop."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import unpadded
from lintel.sources.catalog import read_tables

# Child table -> (foreign key column, parent table).
FOREIGN_KEYS = {
    "units": ("centabldg", "buildings"),
    "buildings": ("centaest", "estates"),
    "building_hma": ("centabldg", "buildings"),
    "posts": ("cuntcode", "units"),
    "agent_records": ("cuntcode", "units"),
    "videos": ("menu_id", "menus"),
    "survey_answers": ("survey_id", "surveys"),
}


def check_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return one row with counts of total rows, null keys, orphan rows and distinct orphan keys.

    Rows are pre-aggregated by key, so each key is joined only once.
    """
    join_key = unpadded(key) if dict(child_df.dtypes)[key] == "string" else key
    parent_keys = parent_df.select(join_key, F.lit(True).alias("known")).distinct()
    is_null_key = F.col(key).isNull()
    is_orphan = F.col(key).isNotNull() & F.col("known").isNull()
    return (
        child_df.groupBy(join_key)
        .count()
        .join(parent_keys, key, "left")
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(is_null_key, F.col("count")))).alias("null_keys"),
            F.zeroifnull(F.sum(F.when(is_orphan, F.col("count")))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def source_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the null and orphan foreign keys in the source tables.

    Returns one row per child table. An orphan has a key that is missing from its parent table, ignoring padding.
    """
    audits = [
        check_referential_integrity(
            *read_tables(spark, source, table, parent), key
        ).select(F.lit(table).alias("source_table"), "*")
        for table, (key, parent) in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.union, audits)
