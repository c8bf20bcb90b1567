"""Convert ARC archives to WARC 1.1 (ISO 28500) and read WARC files.

Archives are rows of ``path`` and ``content``, as returned by Spark's ``binaryFile`` source, so any storage that Spark
reads is supported. The first pass uses only digests to find duplicate payloads. The second pass writes the records;
it shuffles payloads only if the list of duplicates is too large to broadcast, and salts hot keys.
"""

import math
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.llm.arc import Capture, open_archive, read_captures, sha1_base32, split_http
from lintel.operators.bundles import batch_by_size
from lintel.operators.joins import lookup_join
from lintel.sources.files import Folder
from lintel.sources.scratch import materialize

BYTES_PER_BATCH = 2 << 20
# File size recommended by the WARC standard.
FILE_BYTES = 10**9
# Approximate size of a record's header fields.
HEADER_BYTES = 512
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
CAPTURE_SCHEMA = (
    "record_id string, record_type string, url string, address string, date string, content_type string, "
    "payload_digest string, head binary, payload binary"
)
RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, refers_to string, "
    "payload_digest string, head binary, payload binary"
)


def read_archive_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Read matching files in ``folder`` as archives. Each must fit in one binary value, as typical archives do."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", "content")
    )


def read_arc_records(archives: DataFrame, salvage: bool = False) -> DataFrame:
    """Parse ARC archives into records, each with its WARC record id, type, date and digest.

    The id is a name-based UUID of the archive path, offset and digest, so it is stable across reruns. A version
    block becomes ``warcinfo``, an HTTP response ``response``, and anything else ``resource``.

    A corrupt archive fails the job. With ``salvage``, the records before the corruption are returned instead,
    followed by a ``metadata`` record that names the archive and reports where and why parsing stopped.
    """

    def build_row(path: str, record_type: str, capture: Capture) -> tuple:
        offset, *metadata, http_header, payload = capture
        digest = sha1_base32(payload)
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset}-{digest}").urn
        return f"<{record_id}>", record_type, *metadata, digest, http_header, payload

    def parse_archive(path: str, content: bytes) -> Iterator[tuple]:
        date = UNKNOWN_DATE
        try:
            for capture in read_captures(path, content):
                record_type, date = (
                    "response" if capture.head else "resource"
                ), capture.date
                yield build_row(
                    path,
                    (
                        "warcinfo"
                        if capture.url.startswith("filedesc://")
                        else record_type
                    ),
                    capture,
                )
        except ValueError as error:
            if not salvage:
                raise
            yield build_row(
                path,
                "metadata",
                Capture(-1, path, "", date, "text/plain", b"", str(error).encode()),
            )

    return _stream_records(archives, parse_archive, CAPTURE_SCHEMA)


def convert_archives(
    archives: DataFrame,
    target: str,
    priority: Column | None = None,
    min_bytes: int = 0,
    *,
    salvage: bool = False,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write all records of ARC ``archives`` to the new folder ``target``, as WARC files with a gzip member per record.

    Responses with identical payloads of at least ``min_bytes`` are deduplicated: the one with the highest ``priority``
    (by default the earliest) keeps its payload, and the others become revisit records that refer to it. ``priority``
    is an expression over the output of ``read_arc_records``; nulls rank lowest, and ties go to the largest record id.

    Null or empty content yields no records, and input without records produces one empty file. Corrupt archives and
    ``salvage`` are handled as in ``read_arc_records``. An archive passed twice under the same path is written twice,
    with the same record ids. Other columns are ignored.

    The record limit per file is ``file_bytes`` divided by the mean uncompressed record size.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    records = read_arc_records(archives, salvage).withColumn(
        "shared", F.when(is_eligible, F.col("payload_digest"))
    )
    priority = (
        -F.regexp_replace("date", r"\D", "").cast("long")
        if priority is None
        else priority
    )
    rank_key = F.struct(priority.alias("priority"), "record_id", "url", "date").alias(
        "original"
    )
    size = F.length("head").cast("long") + F.length("payload") + HEADER_BYTES
    candidates = materialize(records.select("shared", rank_key, size.alias("size")))
    mean_size = candidates.agg(F.avg("size")).first()[0] or HEADER_BYTES
    originals = candidates.groupBy("shared").agg(
        F.max("original").alias("original"), F.count("shared").alias("copies")
    )
    originals = materialize(originals.where(F.col("copies") > 1).drop("copies"))
    records = lookup_join(records, originals, ["shared"], key_source=candidates)
    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    block = F.when(is_revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    _write_members(
        records.select(_gzip_member(_named_fields(is_revisit), block)),
        target,
        math.ceil(file_bytes / mean_size),
    )


def read_warc_records(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC archives into records. A length or SHA-1 block digest mismatch fails the job.

    ``payload_digest`` has no algorithm prefix. A revisit record has the digest of the full payload, but not its bytes.
    """

    def parse_archive(path: str, content: bytes) -> Iterator[tuple]:
        for fields, block in _read_warc(path, content):
            metadata = (
                fields.get(f"warc-{name}")
                for name in ("record-id", "type", "target-uri", "date", "refers-to")
            )
            digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
            yield path, *metadata, digest, *split_http(block)

    return _stream_records(archives, parse_archive, RECORD_SCHEMA)


def _stream_records(
    archives: DataFrame,
    parse_archive: Callable[[str, bytes], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each archive's records in size-bounded batches. The payload must be the last column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            pair for batch in batches for pair in zip(batch["path"], batch["content"])
        )
        rows = (
            row
            for path, content in files
            for row in parse_archive(path.as_py(), content.as_py() or b"")
        )
        for row_batch in batch_by_size(
            rows, lambda row: len(row[-1]) + HEADER_BYTES, BYTES_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*row_batch)), arrow_schema)

    return archives.select("path", "content").mapInArrow(parse_partition, schema)


def _named_fields(is_revisit: Column) -> Column:
    """Build a record's header lines, except ``WARC-Block-Digest`` and ``Content-Length``. Null fields are omitted."""
    is_capture = F.col("record_type") != "warcinfo"
    is_http = F.col("record_type") == "response"
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(is_capture, _escape_uri("url")),
        "WARC-IP-Address": F.when(
            ~F.col("address").isin("", "-", "0.0.0.0"), F.col("address")
        ),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _escape_uri("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("original.date")),
        "WARC-Payload-Digest": F.when(
            is_capture, F.concat(F.lit("sha1:"), "payload_digest")
        ),
        "Content-Type": F.when(is_http, HTTP_RESPONSE_CONTENT_TYPE).when(
            F.col("content_type").contains("/"), F.col("content_type")
        ),
    }
    return F.concat_ws(
        "",
        *(
            F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
            for name, value in fields.items()
        ),
    )


def _escape_uri(url_col: str) -> Column:
    return F.replace(
        F.replace(url_col, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
    )


def _gzip_member(named_fields: Column, block: Column) -> Column:
    """Compress a full record into a gzip member, omitting the last byte, which is always zero."""

    def compress(header: bytes, content: bytes) -> bytes:
        block_fields = f"WARC-Block-Digest: sha1:{sha1_base32(content)}\r\nContent-Length: {len(content)}\r\n\r\n"
        member = zlib.compress(
            b"".join(
                [b"WARC/1.1\r\n", header, block_fields.encode(), content, b"\r\n\r\n"]
            ),
            1,
            31,
        )
        # A member ends with the high byte of its uncompressed size. At 16 MB or more, append an empty member to end in zero.
        return (member + zlib.compress(b"", 1, 31) if member[-1] else member)[:-1]

    @F.arrow_udf("binary")
    def compress_udf(headers: pa.Array, contents: pa.Array) -> pa.Array:
        compressed = (
            compress(header.as_py(), content.as_py())
            for header, content in zip(headers, contents)
        )
        return pa.array(compressed, pa.binary(), size=len(headers))

    return compress_udf(named_fields.cast("binary"), block)


def _write_members(members: DataFrame, target: str, records_per_file: int) -> None:
    """Write gzip members with Spark's text writer, which preserves bytes and adds the missing zero as its line separator.

    Using this writer means a file appears only when its task commits, regardless of storage backend or retries.
    """
    lines = members.toDF("member").select(F.col("member").cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        target, compression="none", lineSep="\0"
    )
    Folder(members.sparkSession, target).change_suffix("part-*.txt", ".warc.gz")


def _read_warc(path: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = open_archive(content)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has no WARC record at byte {stream.tell() - len(line)}"
            )
        fields = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(length := int(fields.get("content-length", 0)))
        algorithm, _, digest = fields.get("warc-block-digest", "").partition(":")
        if (
            len(block) < length
            or algorithm == "sha1"
            and len(digest) == 32
            and digest != sha1_base32(block)
        ):
            raise ValueError(
                f"Record {fields.get('warc-record-id')} of {path} is damaged"
            )
        yield fields, block
