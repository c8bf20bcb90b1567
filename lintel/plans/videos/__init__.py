"""Regulatory text on property videos: a property number in the title, and two dates in the description.

Clerks list the videos to correct in workbooks. Only *eligible* videos are updated: those of type 0 that have a
player code and a menu entry, which holds the advertisement date.
"""

from lintel.plans.videos.compliance import (
    video_audit_sample,
    video_compliance_audit,
    video_date_backfill,
    video_notice_refresh,
    video_preview,
    video_stamp_cleanup,
)

__all__ = [
    "video_audit_sample",
    "video_compliance_audit",
    "video_date_backfill",
    "video_notice_refresh",
    "video_preview",
    "video_stamp_cleanup",
]
