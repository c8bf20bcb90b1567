"""Cross-domain jobs: database transfers, the scheduled refresh and the referential integrity audit."""

from lintel.plans.operations.links import source_reference_audit
from lintel.plans.operations.refresh import scheduled_refresh, scheduled_refresh_restart

__all__ = [
    "scheduled_refresh",
    "scheduled_refresh_restart",
    "source_reference_audit",
]
