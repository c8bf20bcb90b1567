"""A small, skewed source dataset: nearly every row is an edge case, and one key per table holds a third of the rows.

All values, including the deliberately corrupted documents and files, are synthetic.
"""

import json
import random
from datetime import date

NAMES = ["Oak", " Oak ", "", "  ", "\tElm　", "𠮷苑", "（二）", None]
ESTATES = [f"E{n}" for n in range(12)]
BUILDINGS = [f"B{n}" for n in range(30)]
UNITS = [f"U{n}" for n in range(60)]
STAFF = [f"{n:03d}" for n in range(1, 60)]
VIDEOS = [f"V{n}" for n in range(40)]
LABELS = [
    "phone call",
    "phone-call",
    "Phone Call",
    "walk-in",
    "other",
    "daily",
    "no",
    "是/否",
    "",
    "a=b",
]
NOTICE = "\r\r拍攝日期: 2024-10-07\r廣告日期: 2024-11-01"
