"""Advertising metrics by district and week, computed from the hit reports of posted ads.

Replayed reports are deduplicated, reports without a timestamp are dropped, and null hits count as 0. Weeks start
on Monday. ``ads`` is the distinct ad count, and ``hit_rate`` is hits per ad. Reports whose building has no
district are grouped under a null district, which is reported like any other.
"""

from lintel.plans.advertising.comparison import (
    compare_weeks,
    refresh_ad_activity,
    weekly_slicer_comparison,
)
from lintel.plans.advertising.estimates import (
    approx_ad_counts,
    approx_ad_hit_quantiles,
    approx_busiest_buildings,
)
from lintel.plans.advertising.models import ad_hits_model, district_hits_forecast
from lintel.plans.advertising.trends import (
    ad_cohort_hit_curve,
    rolling_four_week_report,
    top_ads_per_district_week,
    weekly_ad_turnover,
    weekly_hit_rate_outliers,
    weekly_hits_bridge,
    weekly_report_completeness,
)
from lintel.plans.advertising.weekly import (
    sliced_ad_report,
    weekly_ad_drilldown,
    weekly_ad_pivot,
    weekly_ad_report,
    weekly_report_as_of,
    weekly_report_late_refresh,
    weekly_report_reconciliation,
)

__all__ = [
    "ad_cohort_hit_curve",
    "ad_hits_model",
    "approx_ad_counts",
    "approx_ad_hit_quantiles",
    "approx_busiest_buildings",
    "compare_weeks",
    "district_hits_forecast",
    "refresh_ad_activity",
    "rolling_four_week_report",
    "sliced_ad_report",
    "top_ads_per_district_week",
    "weekly_ad_drilldown",
    "weekly_ad_pivot",
    "weekly_ad_report",
    "weekly_ad_turnover",
    "weekly_hit_rate_outliers",
    "weekly_hits_bridge",
    "weekly_report_as_of",
    "weekly_report_completeness",
    "weekly_report_late_refresh",
    "weekly_report_reconciliation",
    "weekly_slicer_comparison",
]
