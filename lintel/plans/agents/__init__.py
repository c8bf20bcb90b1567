"""Agent attribution: identify the agent who first obtained form 3, form 5 or the key for a unit.

The agent and advertising systems are separate from the registers, so joins on unit code are exact (case- and
whitespace-sensitive) unless a job documents otherwise.
"""

from lintel.plans.agents.audit import (
    ad_prior_form_check,
    agent_feed_reconciliation,
    approx_source_overlap,
    district_ad_coverage,
)

__all__ = [
    "ad_prior_form_check",
    "agent_feed_reconciliation",
    "approx_source_overlap",
    "district_ad_coverage",
]
