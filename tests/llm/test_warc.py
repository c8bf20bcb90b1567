"""Tests that convert ARC files to WARC and read them back. All archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from lintel.llm.arc import read_captures
from lintel.llm.warc import read_archive_files, convert_archives, read_warc_records
from lintel.session import create_literal_df
from tests.support import NO_BROADCAST_SETTINGS, assert_rows, settings

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics a record boundary in both ARC and WARC.
EDGE_CASE_PAYLOAD = b"\xff\0\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 0.0.0.0 20010101000000 text/html 3\nabc\n"
VERSION_BLOCKS = {
    1: b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n",
    2: b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
    b"Archive-length\n",
}


def make_arc_records(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    """Build the records of an ARC file from (url, date, content) tuples."""
    extra_fields = " 200 - - 0 test.arc" if version == 2 else ""
    records = [
        ("filedesc://test.arc", "19990101000000", VERSION_BLOCKS[version]),
        *captures,
    ]
    headers = (
        f"{url} 192.0.2.1 {date} text/html{extra_fields} {len(content)}\n"
        for url, date, content in records
    )
    return [
        header.encode() + record[2] + b"\n" for header, record in zip(headers, records)
    ]


def convert_to_warc(spark, target, contents, **options):
    archives = create_literal_df(
        spark,
        [(f"{n}.arc", c) for n, c in enumerate(contents)],
        "path string, content binary",
    )
    convert_archives(
        archives.selectExpr("*", "1 AS payload", "2 AS original"), target, **options
    )
    return read_warc_records(read_archive_files(spark, target, "*.warc.gz"))


def test_converts_plain_v1_and_gzipped_v2_archives(spark, tmp_path, target):
    v1_records = make_arc_records(
        1,
        ("http://a.example/a b", "20020304050607", HTTP_HEADER + EDGE_CASE_PAYLOAD),
        ("dns:a.example", "200203040506", b"A 1"),
    )
    v2_records = make_arc_records(
        2, ("http://b.example/", "20010101000000", HTTP_HEADER + EDGE_CASE_PAYLOAD)
    )
    (tmp_path / "one.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    convert_archives(read_archive_files(spark, str(tmp_path), "*.arc*"), target)
    records = read_warc_records(read_archive_files(spark, target, "*.warc.gz"))
    assert_rows(
        records.select("record_type", "url", "date", "head", "payload"),
        [
            *(
                ("warcinfo", None, "1999-01-01T00:00:00Z", b"", block)
                for block in VERSION_BLOCKS.values()
            ),
            (
                "revisit",
                "http://a.example/a%20b",
                "2002-03-04T05:06:07Z",
                HTTP_HEADER,
                b"",
            ),
            ("resource", "dns:a.example", "2002-03-04T05:06:00Z", b"", b"A 1"),
            (
                "response",
                "http://b.example/",
                "2001-01-01T00:00:00Z",
                HTTP_HEADER,
                EDGE_CASE_PAYLOAD,
            ),
        ],
    )
    response, revisit = (
        records.filter("url LIKE 'http%'").orderBy("record_type").collect()
    )
    assert (
        revisit.refers_to == response.record_id
        and records.select("record_id").distinct().count() == 5
    )
    assert (
        response.payload_digest
        == revisit.payload_digest
        == base64.b32encode(hashlib.sha1(EDGE_CASE_PAYLOAD).digest()).decode()
    )


def test_writes_each_record_as_a_separate_gzip_member(spark, target):
    captures = [
        (f"http://a.example/{size}", "20010101000000", HTTP_HEADER + b"x" * size)
        for size in (0, 17 << 20, 5)
    ]
    assert (
        convert_to_warc(
            spark, target, [b"".join(make_arc_records(1, *captures))]
        ).count()
        == 4
    )
    remaining = b"".join(path.read_bytes() for path in Path(target).glob("*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 4


def test_deduplicates_hot_payload_but_not_payloads_below_min_bytes(spark, target):
    captures = [
        ("http://a.example/", "20010101000000", HTTP_HEADER + body)
        for body in [b"common page"] * 300 + [b"tiny"] * 2
    ]
    with settings(spark, NO_BROADCAST_SETTINGS):
        records = convert_to_warc(
            spark,
            target,
            [b"".join(make_arc_records(version, *captures)) for version in (1, 2)],
            min_bytes=5,
        )
    expected = [
        ("response", b"common page", 1),
        ("response", b"tiny", 4),
        ("revisit", b"", 599),
    ]
    assert_rows(
        records.filter("record_type != 'warcinfo'")
        .groupBy("record_type", "payload")
        .count(),
        expected,
    )


@pytest.mark.parametrize("contents", [[], [None, b""]])
def test_empty_input_returns_no_rows(spark, target, contents):
    assert convert_to_warc(spark, target, contents).collect() == []


@pytest.mark.parametrize(
    "content, complaint",
    [
        (
            b"".join(
                make_arc_records(
                    1, ("http://a.example/", "20010101000000", HTTP_HEADER)
                )
            )[:-9],
            "ends within the record at byte 127",
        ),
        (
            make_arc_records(1, ("http://a.example/", "20010101000000", HTTP_HEADER))[
                1
            ],
            "no ARC header line",
        ),
        (
            make_arc_records(2)[0]
            + make_arc_records(1, ("http://a.example/", "20010101000000", HTTP_HEADER))[
                1
            ],
            "no ARC header line",
        ),
        (make_arc_records(1)[0].replace(b"\n1 0", b"\n3 0"), "no ARC header line"),
        (gzip.compress(make_arc_records(1)[0])[:-12], "test.arc cannot be unpacked"),
        (
            make_arc_records(1)[0]
            + b"http://a.example/ 192.0.2.1 20010101000000 text/html "
            + b"9" * 30,
            "ends within the record",
        ),
    ],
    ids=[
        "cut off",
        "no version block",
        "fields of another version",
        "unknown version",
        "broken gzip",
        "absurd length",
    ],
)
def test_rejects_corrupt_arc_files(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(read_captures("test.arc", content))


def test_detects_single_byte_corruption_in_warc_file(spark, target):
    convert_to_warc(
        spark,
        target,
        [
            b"".join(
                make_arc_records(
                    1, ("http://a.example/", "20010101000000", HTTP_HEADER + b"before")
                )
            )
        ],
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(target).glob("*.warc.gz")
    )
    corrupt_df = create_literal_df(
        spark,
        [("x.warc", warc_bytes.replace(b"before", b"bePore"))],
        "path string, content binary",
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc_records(corrupt_df).collect()


def test_salvage_recovers_records_before_corruption_and_reports_errors(spark, target):
    records = make_arc_records(
        1,
        *(
            (f"http://a.example/{n}", "20010101000000", HTTP_HEADER + b"page %d" % n)
            for n in range(2)
        ),
    )
    contents = [b"".join(map(gzip.compress, records))[:-20], b"no archive"]
    result = convert_to_warc(spark, target, contents, salvage=True).filter(
        "record_type != 'warcinfo'"
    )
    assert_rows(
        result.selectExpr(
            "record_type", "url", "left(date, 4)", "substring_index(payload, ' ', 4)"
        ),
        [
            ("response", "http://a.example/0", "2001", "page 0"),
            ("metadata", "0.arc", "2001", "0.arc cannot be unpacked"),
            ("metadata", "1.arc", "1970", "1.arc has no ARC"),
        ],
    )


def test_single_task_rolls_over_files_at_target_size(spark, target):
    captures = [
        (f"http://a.example/{n}", "20010101000000", HTTP_HEADER + b"%04d" % n * 400)
        for n in range(29)
    ]
    records = convert_to_warc(
        spark, target, [b"".join(make_arc_records(1, *captures))], file_bytes=20_000
    )
    assert [row["count"] for row in records.groupBy("path").count().collect()] == [
        10,
        10,
        10,
    ]
