"""Tests for WARC fixity checks. All pages and file corruption are synthetic."""

import gzip
import hashlib
import io
import re
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayhouse.llm.fixity import (
    MerkleTrees,
    audit_replicas,
    build_trees,
    locate_corruption,
)
from stayhouse.llm.warc import scan_archive, write_archives
from tests.llm.support import documents, generate_text
from tests.support.tables import collect_sorted_tuples

CAPTURED_AT = datetime(2026, 1, 2, tzinfo=UTC)


def record(index):
    body = generate_text(index, 20 + index).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <r{index}>\r\nWARC-Target-URI: u{index}\r\n"
    header += f"Content-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


RECORDS = [record(index) for index in range(40)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]


def make_pages_df(spark, rows):
    return documents(spark, rows, url=pa.string()).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


def flip_bit(content, position):
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


def write_replicas(base_dir, files_by_replica):
    for replica, files in files_by_replica.items():
        (base_dir / replica).mkdir()
        for name, content in files.items():
            (base_dir / replica / name).parent.mkdir(exist_ok=True)
            (base_dir / replica / name).write_bytes(content)
    return {replica: str(base_dir / replica) for replica in files_by_replica}


@given(st.booleans(), st.integers(50, 20_000))
def test_scan_finds_all_records_regardless_of_read_size(compressed, read_bytes):
    stored_records = [
        gzip.compress(content) if compressed else content for content in RECORDS
    ]
    scanned_rows = scan_archive(
        io.BytesIO(b"".join(stored_records)), compressed, read_bytes
    )
    assert [
        (row["record_id"], row["url"], row["length"], row["digest"])
        for row in scanned_rows
    ] == [
        (f"r{index}", f"u{index}", len(content), hashlib.sha256(content).digest())
        for index, content in enumerate(stored_records)
    ]


@given(st.booleans(), st.floats(0, 1, exclude_max=True))
def test_bit_flip_corrupts_at_most_two_records(compressed, relative_offset):
    intact = b"".join(
        gzip.compress(content, mtime=0) if compressed else content
        for content in RECORDS
    )
    before, after = (
        list(scan_archive(io.BytesIO(file), compressed))
        for file in (intact, flip_bit(intact, int(relative_offset * len(intact))))
    )
    assert sum(row["length"] for row in after) == len(intact)
    assert 1 <= sum(row not in after for row in before) <= 2


def test_written_archives_contain_every_row(spark, tmp_path):
    rows = [
        (1, "<p>é</p>", "http://a/\r\n"),
        (1, "<p>é</p>", "http://a/\r\n"),
        (None, None, None),
        (2, generate_text(1, 200_000), "b"),
    ]
    manifest = write_archives(
        make_pages_df(spark, rows),
        str(tmp_path / "out"),
        CAPTURED_AT,
        archive_bytes=300_000,
    )
    parsed_records = []
    for archive, record_count, size in manifest.collect():
        compressed_bytes = (tmp_path / "out" / archive).read_bytes()
        remaining = gzip.decompress(compressed_bytes)
        for _ in range(record_count):
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\n(.+?): ([^\r]*)", header.decode()))
            body = remaining[: int(fields["Content-Length"])]
            remaining = remaining[int(fields["Content-Length"]) + 4 :]
            assert (
                fields["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(body).hexdigest()}"
            )
            parsed_records.append(
                (fields["WARC-Record-ID"], fields["WARC-Target-URI"], body.decode())
            )
        assert (size, remaining) == (len(compressed_bytes), b"")
    assert sorted(parsed_records) == [
        *[("<urn:page:1>", "http://a/%0D%0A", "<p>é</p>")] * 2,
        ("<urn:page:2>", "b", rows[3][1]),
        ("<urn:page:null>", "about:blank", ""),
    ]
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), str(tmp_path / "out"), CAPTURED_AT)


def test_minority_replica_is_flagged_for_each_corruption_type(spark, tmp_path):
    intact = b"".join(RECORDS)
    intact_files = {
        "a.warc": intact,
        "old crawl/b.warc": intact,
        "c.warc.gz": gzip.compress(RECORDS[0]),
    }
    replicas = {
        "first": intact_files | {"a.warc": flip_bit(intact, OFFSETS[7] + 100)},
        "second": intact_files
        | {"old crawl/b.warc": intact[: OFFSETS[38] + 90], "c.warc.gz": b""},
        "third": intact_files | {"d.warc": RECORDS[5], "notes.txt": b"no archive"},
    }
    findings = locate_corruption(
        build_trees(spark, write_replicas(tmp_path, replicas), block_bytes=16)
    )
    assert collect_sorted_tuples(
        findings, "replica", "archive", "offset", "finding", "record_id"
    ) == [
        ("first", "a.warc", OFFSETS[7], "altered", "r7"),
        ("second", "c.warc.gz", 0, "missing", "r0"),
        ("second", "old crawl/b.warc", OFFSETS[38], "altered", "r38"),
        ("second", "old crawl/b.warc", OFFSETS[39], "missing", "r39"),
        ("third", "d.warc", 0, "unexpected", "r5"),
    ]


def test_moved_records_are_distinguished_from_corrupted_records(spark, tmp_path):
    intact, first_record, second_record = b"".join(RECORDS), *RECORDS[:2]
    deletion_offset = OFFSETS[37] + 100
    replicas = {
        "first": {"a.warc": intact, "b.warc": second_record + first_record * 3},
        "second": {
            "a.warc": intact[:deletion_offset] + intact[deletion_offset + 5 :],
            "b.warc": first_record * 2,
        },
    }
    findings = audit_replicas(spark, write_replicas(tmp_path, replicas))
    assert collect_sorted_tuples(
        findings, "archive", "offset", "finding", "record_id", "found_offset"
    ) == [
        ("a.warc", OFFSETS[37], "altered", "r37", OFFSETS[37]),
        ("a.warc", OFFSETS[38], "moved", "r38", OFFSETS[38] - 5),
        ("a.warc", OFFSETS[39], "moved", "r39", OFFSETS[39] - 5),
        ("b.warc", 0, "missing", "r1", None),
        ("b.warc", len(second_record), "moved", "r0", 0),
        ("b.warc", len(second_record + first_record), "moved", "r0", len(first_record)),
        ("b.warc", len(second_record + first_record * 2), "missing", "r0", None),
    ]


def test_matching_subtrees_are_skipped(spark, tmp_path):
    intact = b"".join(RECORDS)
    files = {
        "first": {"a.warc": intact},
        "second": {"a.warc": flip_bit(intact, 100)},
        "third": {"a.warc": intact},
    }
    trees = build_trees(spark, write_replicas(tmp_path, files), block_bytes=16)
    roots = trees.roots()
    assert roots["first"] == roots["third"] != roots["second"]

    def collect_findings_with_mismatched_leaves(*replicas):
        levels = [
            level.filter(F.col("replica").isin(*replicas)) for level in trees.levels
        ]
        levels[-1] = levels[-1].withColumn("digest", F.col("replica").cast("binary"))
        return collect_sorted_tuples(
            locate_corruption(MerkleTrees(replicas, levels)), "replica", "offset"
        )

    assert collect_findings_with_mismatched_leaves("first", "second") == [("second", 0)]
    assert collect_findings_with_mismatched_leaves("first", "third") == []


def test_empty_replicas_have_no_findings(spark, tmp_path):
    replicas = {name: str(tmp_path / name) for name in ("first", "second")}
    for replica_dir in replicas.values():
        assert (
            write_archives(make_pages_df(spark, []), replica_dir, CAPTURED_AT).collect()
            == []
        )
    assert audit_replicas(spark, replicas).collect() == []
