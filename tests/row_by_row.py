"""Slow reference implementation of video correction: DOM-based workbook parsing and one update per sheet row."""

import io
import zipfile
from xml.dom import minidom

from tests.support import read_source_rows


def read_sheet_rows(source) -> list[tuple]:
    """Return the file name, row number, cells, ad number and video ID of each non-empty data row, in order."""
    sheet_rows = []
    for workbook in sorted(
        read_source_rows(source, "correction_books"),
        key=lambda workbook: workbook["file_name"],
    ):
        if zipfile.is_zipfile(io.BytesIO(workbook["content"])):
            for row_number, cells in _read_workbook(
                zipfile.ZipFile(io.BytesIO(workbook["content"]))
            ):
                if row_number > 1 and cells:
                    row = [
                        cells.get(chr(code))
                        for code in range(ord("A"), ord(max(cells)) + 1)
                    ]
                    sheet_rows.append(
                        (
                            workbook["file_name"],
                            row_number,
                            row,
                            cells.get("C"),
                            cells.get("H"),
                        )
                    )
    return sheet_rows


def read_corrections(source) -> list[tuple]:
    """Return the file name, ad number and right-trimmed video ID of each complete row."""
    rows = read_sheet_rows(source)
    return [
        (file_name, ad_no, video_id.rstrip(" "))
        for file_name, _, _, ad_no, video_id in rows
        if is_non_blank(ad_no) and is_non_blank(video_id)
    ]


def read_videos(source) -> dict[str, list[dict]]:
    """Group videos by right-trimmed ID, adding a description suffix (``notice``) and skip reason (``obstacle``)."""
    menu_dates = {
        row["menu_id"]: row["video_date"] for row in read_source_rows(source, "menus")
    }
    videos_by_id = {}
    for video in sorted(
        read_source_rows(source, "videos"), key=lambda video: video["video_id"]
    ):
        skip_conditions = {
            "wrong_type": video["video_type"] != 0,
            "no_code": not is_non_blank(video["video_code"]),
            "no_menu": video["menu_id"] not in menu_dates,
        }
        shoot_date = video["shoot_date"]
        ad_date = menu_dates.get(video["menu_id"])
        video["applied"] = 0
        video["obstacle"] = next(
            (reason for reason, applies in skip_conditions.items() if applies), None
        )
        video["notice"] = (
            shoot_date
            and ad_date
            and f"\r\r拍攝日期: {shoot_date.date()}\r廣告日期: {ad_date}"
        )
        videos_by_id.setdefault(video["video_id"].rstrip(" "), []).append(video)
    return videos_by_id


def apply_corrections(source, idempotent: bool = False) -> list[tuple]:
    """Return the corrected video table, with the number of corrections applied to each row."""
    videos_by_id = read_videos(source)
    for _, ad_no, video_id in read_corrections(source):
        for video in (
            candidate
            for candidate in videos_by_id.get(video_id, [])
            if not candidate["obstacle"]
        ):
            video["applied"] += 1
            title_suffix = f" (物業編號: {ad_no.strip(' ') if idempotent else ad_no})"
            for column, suffix in (
                ("video_title", title_suffix),
                ("video_description", video["notice"]),
            ):
                if video[column] is not None and not (
                    idempotent and (suffix is None or suffix in video[column])
                ):
                    video[column] = suffix and video[column] + suffix
    return [
        tuple(video.values())[:8] for group in videos_by_id.values() for video in group
    ]


def is_non_blank(text) -> bool:
    return bool(text and text.strip(" "))


def _read_workbook(archive):
    def read_elements(member, tag):
        return minidom.parseString(
            archive.read(member.lstrip("/"))
        ).getElementsByTagName(tag)

    def extract_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    member_paths = {}
    for relationship in read_elements("xl/_rels/workbook.xml.rels", "Relationship"):
        target = relationship.getAttribute("Target")
        key = (
            "shared"
            if relationship.getAttribute("Type").endswith("sharedStrings")
            else relationship.getAttribute("Id")
        )
        member_paths[key] = target if target.startswith("/") else f"xl/{target}"
    shared_strings = (
        [
            extract_text(item, "t")
            for item in read_elements(member_paths["shared"], "si")
        ]
        if "shared" in member_paths
        else []
    )
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        if sheet.getAttribute("name") != "工作表1":
            continue
        for row in read_elements(member_paths[sheet.getAttribute("r:id")], "row"):
            cells = {}
            for cell in row.getElementsByTagName("c"):
                value = extract_text(cell, "v") + extract_text(cell, "t")
                cells[cell.getAttribute("r")[0]] = (
                    shared_strings[int(value)]
                    if cell.getAttribute("t") == "s"
                    else value
                )
            yield int(row.getAttribute("r")), cells
