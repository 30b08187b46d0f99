"""Write pages to WARC files, and list and hash the records of existing WARC files."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayhouse.llm.corpus import store
from stayhouse.operators.joins import union_all
from stayhouse.storage import paths

ARCHIVE_BYTES = 2**30
READ_BYTES = 2**22

RECORD_DDL = "replica string, archive string, offset bigint, length bigint, digest binary, record_id string, url string"

_HEAD_BYTES = 1024
_ROWS_PER_BATCH = 1024
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row of `page_id`, `url` and `html` as a gzipped WARC 1.1 resource record in a new directory.

    Returns each file's `archive` name, `records` and `bytes`. A file holds about `archive_bytes` before
    compression. Output is deterministic, and each file is renamed to its final name only once complete,
    so task retries are idempotent. Null html becomes an empty record, a null URL is written as
    `about:blank` and a null id as `null`. Line breaks in URLs are escaped. Rows are not deduplicated.
    """
    spark = pages_df.sparkSession
    if paths.has_children(spark, output_dir):
        raise FileExistsError(output_dir)
    paths.make_folder(spark, output_dir)
    output_uri = paths.uri(spark, output_dir)
    num_files = (
        pages_df.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    ) // archive_bytes + 1

    html = F.coalesce("html", F.lit(""))
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
        "WARC-Block-Digest: sha256:%s\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        "page_id",
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        F.expr(
            r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
        ),
        F.sha2(html, 256),
        F.octet_length(html),
    )
    records_df = pages_df.select(
        F.format_string(
            "pages-%05d.warc.gz", F.pmod(F.xxhash64("page_id", "url"), F.lit(num_files))
        ).alias("archive"),
        F.xxhash64(header).alias("place"),
        F.concat(header, html, F.lit("\r\n\r\n")).cast("binary").alias("record"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(output_uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["archive"].to_pylist(), batch["record"])
        )
        for archive, archive_rows in groupby(rows, itemgetter(0)):
            temp_path = f"{root}/.{archive}.{uuid4().hex}"
            count = 0
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=READ_BYTES
            ) as file:
                for count, (_, record) in enumerate(archive_rows, 1):
                    file.write(gzip.compress(record.as_py(), compresslevel=4, mtime=0))
                size = file.tell()
            filesystem.move(temp_path, f"{root}/{archive}")
            yield pa.record_batch(
                {"archive": [archive], "records": [count], "bytes": [size]}
            )

    sorted_df = records_df.repartition("archive").sortWithinPartitions(
        "archive", "place"
    )
    return store(
        sorted_df.mapInArrow(
            write_partition, "archive string, records bigint, bytes bigint"
        ),
        "archives",
    )


def hash_records(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """List the records of all .warc and .warc.gz files under each replica's directory, with their SHA-256 `digest`.

    The result has the schema `RECORD_DDL`. Each file is streamed by a single task. See `scan_archive`
    for how corrupt files are handled.
    """
    replica_uris = {
        replica: paths.uri(spark, directory)
        for replica, directory in replica_dirs.items()
    }

    def list_archives(replica: str, directory: str) -> DataFrame:
        files_df = spark.read.load(
            directory,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.{warc,warc.gz}",
        )
        relative_path = F.substr(
            "path", F.lit(len(paths.qualify_path(spark, directory).rstrip("/")) + 2)
        )
        return files_df.select(
            F.lit(replica).alias("replica"), relative_path.alias("archive")
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for file_info in (row for batch in batches for row in batch.to_pylist()):
            filesystem, root = FileSystem.from_uri(replica_uris[file_info["replica"]])
            with filesystem.open_input_stream(
                f"{root}/{file_info['archive']}", compression=None
            ) as file:
                for record in scan_archive(file, file_info["archive"].endswith(".gz")):
                    rows.append(file_info | record)
                    if len(rows) == _ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)

    return union_all(
        list_archives(replica, directory) for replica, directory in replica_dirs.items()
    ).mapInArrow(scan_partition, RECORD_DDL)


def scan_archive(
    file: BinaryIO, compressed: bool, read_bytes: int = READ_BYTES
) -> Iterator[dict]:
    """Yield the `offset`, `length`, `digest`, `record_id` and `url` of each record, based on its raw bytes.

    Declared lengths can't be trusted in a corrupt file, so a record extends from its version line, or from
    the gzip member that starts with one, up to the next. Every byte thus belongs to exactly one record, and
    corruption doesn't affect later ones. A record with a corrupt start is merged into the previous one, and
    an uncompressed WARC file nested in another is read as additional records. Unreadable headers are null.
    """
    record, digest, offset = None, hashlib.sha256(), 0
    for head, segment in _iter_segments(file, compressed, read_bytes):
        if head or record is None:
            if record is not None:
                yield record | {
                    "length": offset - record["offset"],
                    "digest": digest.digest(),
                }
            record = {
                "offset": offset,
                "record_id": _get_header_value(head, b"Record-ID"),
                "url": _get_header_value(head, b"Target-URI"),
            }
            digest = hashlib.sha256()
        digest.update(segment)
        offset += len(segment)
    if record is not None:
        yield record | {"length": offset - record["offset"], "digest": digest.digest()}


def _iter_segments(
    file: BinaryIO, compressed: bool, read_bytes: int
) -> Iterator[tuple[bytes, bytes]]:
    """Yield the file as (head, segment) pairs; head is the decoded start of the record beginning there, or empty."""
    marker = _GZIP_MAGIC if compressed else b"WARC/1."
    buffer = b""
    head = b""
    chunk = True
    while chunk:
        chunk = file.read(read_bytes)
        buffer += chunk
        scan_end = max(0, len(buffer) - _HEAD_BYTES) if chunk else len(buffer)
        start = 0
        marker_pos = -1
        while 0 <= (marker_pos := buffer.find(marker, marker_pos + 1)) < scan_end:
            if next_head := _decode_record_head(
                buffer[marker_pos : marker_pos + _HEAD_BYTES], compressed
            ):
                if marker_pos > start:
                    yield head, buffer[start:marker_pos]
                head, start = next_head, marker_pos
        if scan_end > start:
            yield head, buffer[start:scan_end]
        buffer, head = buffer[scan_end:], b""


def _decode_record_head(data: bytes, compressed: bool) -> bytes:
    if compressed:
        decompressor = zlib.decompressobj(wbits=31)
        gzip_data = data
        data = b""
        try:
            # Decompress the version line first, so that later corruption doesn't hide the start of the record.
            data = decompressor.decompress(gzip_data, 16)
            data += decompressor.decompress(decompressor.unconsumed_tail, _HEAD_BYTES)
        except zlib.error:
            pass
    return data if _VERSION_LINE.match(data) else b""


def _get_header_value(head: bytes, name: bytes) -> str | None:
    match = re.search(
        rb"(?i)\r\nWARC-%b: *<?(.*?)>?\r\n" % name,
        head.partition(b"\r\n\r\n")[0] + b"\r\n",
    )
    return match and match[1].decode(errors="replace")
