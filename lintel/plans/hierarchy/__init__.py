"""The property hierarchy: unit, building, estate, area (``hma``), district and territory (``terr``).

A manually maintained mapping assigns each building its parents. These jobs validate and repair the mapping and
publish the result.
"""

from lintel.plans.hierarchy.audit import (
    hierarchy_drilldown_counts,
    hierarchy_duplicate_units,
    hierarchy_lost_units,
    hierarchy_outvoted_buildings,
    hierarchy_parent_choices,
    hierarchy_repair_changes,
    hierarchy_shared_addresses,
)
from lintel.plans.hierarchy.changes import (
    building_mapping_history,
    hierarchy_incremental_merge,
)
from lintel.plans.hierarchy.mapping import hierarchy_resolved_mapping
from lintel.plans.hierarchy.snapshot import load_mapping_export
from lintel.plans.hierarchy.suggestion import building_area_suggestion

__all__ = [
    "building_area_suggestion",
    "building_mapping_history",
    "hierarchy_drilldown_counts",
    "hierarchy_duplicate_units",
    "hierarchy_incremental_merge",
    "hierarchy_lost_units",
    "hierarchy_outvoted_buildings",
    "hierarchy_parent_choices",
    "hierarchy_repair_changes",
    "hierarchy_resolved_mapping",
    "hierarchy_shared_addresses",
    "load_mapping_export",
]
