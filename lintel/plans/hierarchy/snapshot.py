"""Load a text export of the mapping into its fixed-width schema."""

from pyspark.sql import DataFrame, SparkSession

from lintel.operators.constraints import valid_rows, check_widths, rejected_rows
from lintel.plans.hierarchy.mapping import MAPPING_FIELDS
from lintel.session import cached
from lintel.sources.delimited import read_delimited
from lintel.sources.tables import Warehouse


def load_mapping_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the headerless export files in ``source`` into the mapping snapshot, matching columns by position.

    Rows with a value that exceeds its column width are quarantined. Returns both valid and rejected rows, as
    stored; ``too_wide`` names the column that failed validation.
    """
    warehouse = Warehouse(spark, target)
    raw_mapping = read_delimited(spark, source, MAPPING_FIELDS)
    with cached(
        check_widths(raw_mapping, MAPPING_FIELDS, ignore_trailing_spaces=True)
    ) as checked:
        quarantine = warehouse.table("mapping_snapshot_rejects").replace(
            rejected_rows(checked)
        )
        snapshot = warehouse.table("mapping_snapshot").replace(valid_rows(checked))
    return snapshot.unionByName(quarantine, allowMissingColumns=True)
