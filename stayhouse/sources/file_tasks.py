"""Executor-side tasks that list, read and write the files of a drop folder.

Spark's built-in file sources skip empty files and names that start with '_' or '.', and they read
a CSV file with quoted line breaks in a single task. A drop folder must account for every file,
regardless of size, so these tasks handle the raw I/O and leave parsing to Spark SQL.
"""

from __future__ import annotations

import codecs
import io
import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import nullcontext, suppress
from itertools import chain, islice
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

FILE_ENTRY_DDL = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
FILE_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)

_OUTPUT_BATCH_BYTES = 8 << 20
_OUTPUT_BATCH_ENTRIES = 4_096
_RANGE_COLUMNS = ["file_path", "size_bytes", "start", "end"]
_BLOCK_SCHEMA = pa.schema(
    {
        "header": pa.string(),
        "text": pa.string(),
        "damaged": pa.bool_(),
        "error": pa.string(),
    }
)
_ODD_QUOTES_PATTERN = re.compile(rb'"(?<!"")(?:"")*+(?!")')


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return filesystem, path.rstrip("/")


def list_folders(root: str, entries: Batches) -> Batches:
    """Replace each folder entry, marked by a null size, with its direct children.

    Small folders share an output batch, and large folders are split across several.
    """
    filesystem, base_path = _resolve_filesystem(root)
    for batch in entries:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(FILE_ENTRY_SCHEMA)
        folders = batch.filter(batch["size_bytes"].is_null())["file_path"].to_pylist()
        children = (
            entry
            for folder in folders
            for entry in _iter_folder_entries(filesystem, base_path, folder)
        )
        while output_rows := list(islice(children, _OUTPUT_BATCH_ENTRIES)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=FILE_ENTRY_SCHEMA
            )


def _iter_folder_entries(
    filesystem: fs.FileSystem, base_path: str, folder: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield a folder's entries, using `os.scandir` on local filesystems because Arrow can't list lazily.

    Files and folders deleted during the listing are skipped, but a missing root raises an error.
    """
    path = posixpath.join(base_path, folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=bool(folder))
        ):
            yield info.path[len(base_path) :].lstrip("/"), info.size, (
                info.mtime_ns // 1000 if info.is_file else None
            )
        return
    with suppress(FileNotFoundError) if folder else nullcontext(), os.scandir(
        path
    ) as listing:
        for entry in listing:
            if entry.is_dir():
                yield posixpath.join(folder, entry.name), None, None
            elif entry.is_file():
                with suppress(FileNotFoundError):
                    file_stat = entry.stat()
                    yield posixpath.join(
                        folder, entry.name
                    ), file_stat.st_size, file_stat.st_mtime_ns // 1000


def scan_quotes(root: str, ranges: Batches) -> Batches:
    """Add `closes` and `toggles`, the quote state transitions of each byte range; see `_scan_quote_transitions`.

    Both are null if the range can't be read.
    """
    filesystem, base_path = _resolve_filesystem(root)
    for batch in ranges:
        transitions = []
        for path, size, start, end in zip(
            *batch.select(_RANGE_COLUMNS).to_pydict().values()
        ):
            try:
                with _open_listed_file(filesystem, f"{base_path}/{path}", size) as file:
                    _seek_to_line_start(file, start)
                    transitions.append(
                        _scan_quote_transitions(_read_lines_through(file, end))
                    )
            except OSError:
                transitions.append((None, None))
        closes, toggles = map(pa.array, zip(*transitions), (pa.bool_(), pa.int64()))
        yield batch.append_column("closes", closes).append_column("toggles", toggles)


def _scan_quote_transitions(lines: bytes) -> tuple[bool, int]:
    """Return whether these complete lines reset the quote state to closed, and the toggle count after that.

    A quote opens a field only at the start of the field, and pairs of quotes have no effect. So an
    odd-length run of quotes after a comma or newline toggles the state, and one anywhere else resets it
    to closed: it either ends a quoted field or is literal text. Nothing before the last reset matters,
    so the scan runs backwards and stops there.
    """
    toggles, start = 0, len(lines)
    while end := lines.rfind(b'"', 0, start) + 1:
        start = end - 1
        while lines.endswith(b'"', 0, start):
            start -= 1
        if (end - start) % 2:
            if start and lines[start - 1] not in b",\n":
                return True, toggles
            toggles += 1
    return False, toggles


def read_blocks(root: str, ranges: Batches) -> Batches:
    """Read the complete records of each byte range, adding `header`, `text`, `damaged` and `error` columns."""
    filesystem, base_path = _resolve_filesystem(root)
    for batch in ranges:
        blocks, first_row, buffered_bytes = [], 0, 0
        range_rows = zip(
            *batch.select([*_RANGE_COLUMNS, "quoted"]).to_pydict().values()
        )
        for row_count, (path, size, *range_args) in enumerate(range_rows, 1):
            try:
                with _open_listed_file(filesystem, f"{base_path}/{path}", size) as file:
                    blocks.append(
                        (*_sanitise_utf8(*_read_block(file, *range_args)), None)
                    )
            except OSError as error:
                blocks.append((b"", b"", False, str(error)))
            buffered_bytes += len(blocks[-1][1])
            if buffered_bytes >= _OUTPUT_BATCH_BYTES or row_count == len(batch):
                block_columns = (
                    pa.array(values).cast(dtype)
                    for values, dtype in zip(zip(*blocks), _BLOCK_SCHEMA.types)
                )
                columns = [*batch[first_row:row_count].columns, *block_columns]
                blocks, first_row, buffered_bytes = [], row_count, 0
                yield pa.record_batch(
                    columns, [*batch.schema.names, *_BLOCK_SCHEMA.names]
                )


def _open_listed_file(
    filesystem: fs.FileSystem, path: str, size: int
) -> io.BufferedReader:
    file = filesystem.open_input_file(path)
    if file.size() != size:
        file.close()
        raise OSError(f"{path} has changed since it was listed")
    return io.BufferedReader(file)


def _seek_to_line_start(file: io.BufferedReader, start: int) -> None:
    """Seek past the first newline at or after `start`, or just past any BOM if `start` is 0."""
    file.seek(start)
    if start:
        file.readline()
    elif file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)


def _read_lines_through(file: io.BufferedReader, end: int) -> bytes:
    """Read through the first newline at or after `end`, or return no bytes if already past it."""
    position = file.tell()
    if position > end:
        file.seek(position - 1)
        if file.read(1) == b"\n":
            return b""
    return file.read(max(0, end - position)) + file.readline()


def _read_block(
    file: io.BufferedReader, start: int, end: int, quoted: bool | None
) -> tuple[bytes, bytes]:
    """Return the header and the records between the first record boundaries at or after `start` and `end`.

    `quoted` indicates whether the first newline at or after `start` is inside a quoted field.
    """
    if quoted is None:
        raise OSError("a part of the file could not be read")
    header = b""
    _seek_to_line_start(file, 0)
    if start:
        while (header := file.readline()) in (b"\n", b"\r\n"):
            pass
        header += _read_rest_of_record(file, _ends_inside_quotes(header))
        header_end = file.tell()
        _seek_to_line_start(file, start)
        _skip_rest_of_record(file, quoted)
        if file.tell() < header_end:
            header = b""
    text = _read_lines_through(file, end)
    return header, text + _read_rest_of_record(file, _ends_inside_quotes(text))


def _ends_inside_quotes(lines: bytes, quoted: bool = False) -> bool:
    closes, toggles = _scan_quote_transitions(lines)
    return (quoted and not closes) != (toggles % 2 == 1)


def _skip_rest_of_record(file: io.BufferedReader, quoted: bool) -> None:
    """If `quoted`, seek past the next newline outside quotes. An unterminated quote is treated as literal text."""
    record_end = file.tell()
    while quoted and (line := file.readline()):
        if _ODD_QUOTES_PATTERN.search(line):
            quoted = _ends_inside_quotes(line, True)
            record_end = file.tell()
    file.seek(record_end)


def _read_rest_of_record(file: io.BufferedReader, quoted: bool) -> bytes:
    start = file.tell()
    _skip_rest_of_record(file, quoted)
    size = file.tell() - start
    file.seek(start)
    return file.read(size)


def _sanitise_utf8(header: bytes, text: bytes) -> tuple[bytes, bytes, bool]:
    """Return `header` and `text` with invalid UTF-8 replaced, and whether any was found.

    Validation is zero-copy, since decoding to a Python string can take four times the memory.
    """
    try:
        for part in (header, text):
            offsets = pa.array([0, len(part)], pa.int64()).buffers()[1]
            pa.LargeStringArray.from_buffers(1, offsets, pa.py_buffer(part)).validate(
                full=True
            )
    except pa.ArrowInvalid:
        return (
            header.decode(errors="replace").encode(),
            text.decode(errors="replace").encode(),
            True,
        )
    return header, text, False


def write_files(root: str, batches: Batches) -> Batches:
    """Write files atomically, setting their modification time to `modified_at` on local filesystems.

    Each file arrives as consecutive rows of `content` chunks, ending with the row flagged `last`.
    Yields one row with the number of `files` written.
    """
    filesystem, base_path = _resolve_filesystem(root)
    filesystem.create_dir(f"{base_path}.partial")
    chunks = chain.from_iterable(map(_iter_file_chunks, batches))
    files_written = 0
    for path, mtime_us, content, is_last in chunks:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"Not a plain relative path: {path!r}")
        temp_path = f"{base_path}.partial/{uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            file.write(content.as_buffer())
            while not is_last:
                _, _, content, is_last = next(chunks)
                file.write(content.as_buffer())
        if isinstance(filesystem, fs.LocalFileSystem):
            os.utime(temp_path, ns=(mtime_us * 1000, mtime_us * 1000))
        filesystem.create_dir(posixpath.dirname(f"{base_path}/{path}"))
        filesystem.move(temp_path, f"{base_path}/{path}")
        files_written += 1
    yield pa.record_batch({"files": [files_written]})


def _iter_file_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, int, pa.BinaryScalar, bool]]:
    mtimes_us = batch["modified_at"].cast(pa.int64()).to_pylist()
    return zip(
        batch["file_path"].to_pylist(),
        mtimes_us,
        batch["content"],
        batch["last"].to_pylist(),
    )
