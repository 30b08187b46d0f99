"""Tests for reading export files of any size. All contents are synthetic, and some are intentionally malformed."""

import csv
import io
import random
import re
import tracemalloc
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayhouse.schema import EXPORT_FILES, REVIEWS
from stayhouse.sources import file_tasks
from stayhouse.sources.drop_folder import DropFolder, build_file_inventory
from stayhouse.sources.records import (
    RECORD_PATTERN,
    get_accepted_rows,
    get_malformed_records,
    read_records,
    count_records_by_status,
)
from tests.support.tables import make_df, collect_sorted_tuples


def _to_csv(records, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


# Python equivalent of the regex that Spark uses to split text into records.
RECORD = re.compile(RECORD_PATTERN.replace(r"\z", r"\Z").encode())


@settings(max_examples=1000, deadline=None, database=None)
@given(
    text=st.text('ađ"",,\n\n\r', max_size=40),
    bom=st.sampled_from(["", "\N{BOM}"]),
    block_size=st.integers(1, 20),
)
def test_blocks_contain_header_and_each_record_once_for_any_size_and_quoting(
    tmp_path_factory, text, bom, block_size
):
    data = (bom + text).encode()
    folder = tmp_path_factory.getbasetemp()
    (folder / "blocks.csv").write_bytes(data)
    expected_records = list(RECORD.finditer(data, len(bom.encode())))
    ranges = [
        {
            "file_path": "blocks.csv",
            "size_bytes": len(data),
            "start": offset,
            "end": min(offset + block_size, len(data)),
        }
        | {
            "quoted": any(
                data.find(b"\n", offset) in range(*record.span())
                for record in expected_records
            )
        }
        for offset in range(0, len(data) or 1, block_size)
    ]
    (blocks,) = file_tasks.read_blocks(
        folder.as_uri(), [pa.RecordBatch.from_pylist(ranges)]
    )
    parsed_blocks = [
        RECORD.findall((block["header"] + block["text"]).encode())
        for block in blocks.to_pylist()
    ]
    assert "".join(blocks["text"].to_pylist()) == text
    assert all(
        records[0] == expected_records[0][0] for records in parsed_blocks if records
    )
    assert [record for records in parsed_blocks for record in records[1:]] == [
        record[0] for record in expected_records[1:]
    ]


def test_unbalanced_quotes_parse_consistently_across_block_sizes(drop):
    rng = random.Random(4)
    reviews = [
        (f"B{i:03d}", '55" TV' if i % 97 == 3 else "fine", "line one\nline two")
        for i in range(400)
    ]
    lines = "".join(
        f'{booking_id},{title},"{content}"\n' for booking_id, title, content in reviews
    )
    header = "booking_id,review_title,review_content\n"
    fuzzed_files = {
        f"{i}/fact_guest_review.csv": header + "".join(rng.choices('a"",,\n', k=90))
        for i in range(40)
    }
    folder = drop(
        {
            "fact_guest_review.csv": header
            + lines
            + 'B999,"never closed,x\n'
            + "B,a,b\n" * 300,
            **fuzzed_files,
        }
    )
    files_df = folder.exports()
    columns = ("file_path", "verdict", "record", "values")
    single_block_df, *multi_block_dfs = (
        read_records(replace(folder, block_bytes=size), files_df)
        for size in (1 << 20, 1000, 23)
    )

    accepted_df = get_accepted_rows(
        single_block_df.filter("file_path = 'fact_guest_review.csv'"), REVIEWS
    )
    expected = [("B", "a", "b")] * 300 + reviews + [("B999", '"never closed', "x")]
    assert collect_sorted_tuples(accepted_df, *header.strip().split(",")) == expected
    sorted_dfs = [
        df.filter("verdict <> 'header'").orderBy("file_path", "place").select(*columns)
        for df in (single_block_df, *multi_block_dfs)
    ]
    assert sorted_dfs[0].collect() == sorted_dfs[1].collect() == sorted_dfs[2].collect()


def test_lists_files_recursively(drop):
    paths = ["/".join("d" * depth + "x") for depth in range(10)]
    assert collect_sorted_tuples(
        drop(dict.fromkeys(paths, "")).files(), "file_path"
    ) == sorted(zip(paths))


def test_listing_batches_small_folders_together_and_splits_large_ones(drop):
    small_folders = [f"desk_{i}" for i in range(300)]
    large_folder_files = [f"crowd/{i}.csv" for i in range(5_000)]
    folder = drop(
        dict.fromkeys(
            [*(f"{name}/a.csv" for name in small_folders), *large_folder_files], "x"
        )
    )

    def list_path_batches(*folders):
        entries = pa.RecordBatch.from_pylist(
            [{"file_path": name} for name in folders], file_tasks.FILE_ENTRY_SCHEMA
        )
        return [
            batch["file_path"].to_pylist()
            for batch in file_tasks.list_folders(folder.uri, [entries])
            if batch
        ]

    assert list_path_batches("vanished", *small_folders) == [
        [f"{name}/a.csv" for name in small_folders]
    ]
    first_batch, second_batch = list_path_batches("crowd")
    assert sorted(first_batch + second_batch) == sorted(large_folder_files)


def test_reads_large_file_in_multiple_blocks(drop):
    reviews = [(f"B{i:03d}", 'nghỉ "tốt",\r\n' * (i % 9) + ".") for i in range(300)]
    reviews.append(("B999", 'a long "story"\n' * 20_000))
    content = "\N{BOM}" + _to_csv([("booking_id", "review_content"), *reviews], "\r\n")
    folder = replace(drop({"desk/fact_guest_review.csv": content}), block_bytes=997)
    files_df = folder.exports()
    assert folder.blocks(files_df).count() > 300
    assert (
        collect_sorted_tuples(
            get_accepted_rows(read_records(folder, files_df), REVIEWS),
            "booking_id",
            "review_content",
        )
        == reviews
    )
    assert collect_sorted_tuples(
        build_file_inventory(folder), "size_bytes", "rows_approx"
    ) == [(len(content.encode()), content.count("\n") - 1)]


def test_malformed_records_do_not_affect_valid_records(drop):
    folder = drop(
        {
            "binary/dim_date.csv": b"date_key,holiday_name\n1,T\xeat\n2,fine\n",
            "quotes/dim_date.csv": 'date_key,holiday_name\n1,5" nails\n2,"never closed\n3,fine\n',
            "values/dim_date.csv": "date_key,is_holiday\n1,maybe\n2\n,\n3.0,TRUE\n",
        }
    )
    records_df = read_records(folder, folder.exports())
    assert [
        counts[2:]
        for counts in collect_sorted_tuples(count_records_by_status(records_df))
    ] == [(1, 0, 1), (3, 0, 0), (1, 1, 2)]
    assert collect_sorted_tuples(
        get_malformed_records(records_df), "record", "reason"
    ) == [
        ("1,T\N{REPLACEMENT CHARACTER}t", "not UTF-8"),
        ("1,maybe", "is_holiday is no boolean"),
        ("2", "1 fields under a header of 2"),
    ]


def test_recorded_times_override_file_modification_times(spark, drop):
    recorded_times_df = make_df(
        spark, EXPORT_FILES, [("a.csv", datetime(2026, 1, 2), "")]
    ).drop("content")
    folder = replace(drop({"a.csv": "", "b.csv": ""}), recorded_times=recorded_times_df)
    assert [
        modified_at.year
        for _, modified_at in collect_sorted_tuples(
            folder.files(), "file_path", "modified_at"
        )
    ] == [2026, 2023]


def test_from_archive_rejects_path_traversal(spark):
    with pytest.raises(Exception, match="plain relative path"):
        DropFolder.from_archive(
            make_df(spark, EXPORT_FILES, [("../escape.csv", datetime(2026, 1, 1), "")])
        )


def test_from_archive_uses_small_batches_and_restores_exact_bytes(spark, monkeypatch):
    contents = {
        f"{size}.csv": "x" * size for size in (0, 1, 2**20 - 1, 2**20, 2**20 + 1)
    }
    contents["desk/large.csv"] = "nghỉ 🙂\n" * 1_000_000
    write_files = file_tasks.write_files

    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        file_tasks,
        "write_files",
        lambda root, batches: write_files(root, map(check_batch_size, batches)),
    )
    archive_df = make_df(
        spark,
        EXPORT_FILES,
        [(path, datetime(2026, 1, 1), text) for path, text in contents.items()],
    )
    root = Path(DropFolder.from_archive(archive_df).root.removeprefix("file:"))
    assert all(
        (root / path).read_bytes() == text.encode() for path, text in contents.items()
    )


def test_read_blocks_bounds_peak_memory_with_multibyte_characters(tmp_path):
    data = ("title\n" + "a plain line of text\n" * 200_000 + "🙂\n").encode()
    (tmp_path / "a.csv").write_bytes(data)
    full_range = {
        "file_path": "a.csv",
        "size_bytes": len(data),
        "start": 0,
        "end": len(data),
        "quoted": False,
    }
    ranges = pa.RecordBatch.from_pylist([full_range])
    tracemalloc.start()
    try:
        (blocks,) = file_tasks.read_blocks(tmp_path.as_uri(), [ranges])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert blocks["text"].to_pylist() == [data.decode()]
    assert peak_bytes < 3 * len(data)
