"""Executor-side file operations: download, write, validate and parse individual files.

Spark has no sink for raw bytes, and its CSV reader can neither validate files individually nor
handle a different header per file. These helpers fill those gaps; they run inside ``mapInArrow``
over a partitioned DataFrame of files and stream their input to keep memory usage low.

This module is pickled by value and sent to executors, so it must not import the rest of the package.
"""

import codecs
import csv
import gzip
import hashlib
import http.client
import io
import lzma
import math
import posixpath
import re
import shutil
import struct
import sys
import urllib.error
import urllib.parse
import urllib.request
import uuid
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from itertools import batched, islice
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Opener = Callable[[str], tuple[int, BinaryIO]]

HTTP_OK = 200
CHUNK_BYTES = 1 << 20
BATCH_ROWS = 4096
TIMEOUT_SECONDS = 60

# A longer row is assumed to contain an unclosed quote, and its file is rejected.
MAX_ROW_BYTES = 1 << 27

_NETWORK_ERRORS = (OSError, ValueError, http.client.HTTPException)
_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class FileStore:
    """Access to the files in a directory, identified by a fully qualified Hadoop path."""

    def __init__(self, uri: str):
        scheme, _, path = uri.partition(":")
        if scheme == "file":
            self.files = fs.LocalFileSystem()
            self.root = "/" + path.lstrip("/")
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            arrow_uri = f"{scheme}:{urllib.parse.quote(path, safe='/:@')}"
            self.files, self.root = fs.FileSystem.from_uri(arrow_uri)

    def entries(
        self, subdir: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, bool]]:
        """Yield (relative path, is_file) for each entry in a subdirectory."""
        path = posixpath.join(self.root, subdir).rstrip("/")
        for info in self.files.get_file_info(fs.FileSelector(path, True, recursive)):
            yield info.path[len(self.root) + 1 :], info.is_file

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if there is no such file."""
        info = self.files.get_file_info(f"{self.root}/{name}")
        return info.size if info.is_file else None

    def open(self, name: str) -> BinaryIO:
        """Open a file for binary reading, without decompressing it."""
        return self.files.open_input_file(f"{self.root}/{name}")

    @contextmanager
    def create(self, name: str, drafts: str = "") -> Iterator[BinaryIO]:
        """Write to a hidden temporary file, under ``drafts`` if given, and rename it on success.

        A killed, retried or duplicate task therefore never leaves a partial file at ``name``.
        """
        temp_path = posixpath.join(self.root, drafts, f".{uuid.uuid4().hex}")
        with self.files.open_output_stream(temp_path, compression=None) as target:
            yield target
        self.files.move(temp_path, f"{self.root}/{name}")


def for_each_file(
    work: Callable[..., Iterable[tuple]],
    folder_uri: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Call ``work(store, **row)`` for each input row and yield the results as record batches."""
    store = FileStore(folder_uri)
    results = (
        out
        for batch in batches
        for row in batch.to_pylist()
        for out in work(store, **row)
    )
    for chunk in batched(results, BATCH_ROWS):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def open_url(url: str) -> tuple[int, BinaryIO]:
    """Open a URL and return its HTTP status and body stream. Also supports ``file:`` URLs."""
    try:
        response = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as error:
        return error.code, error
    return response.status or HTTP_OK, response


class _IncompleteDownloadError(Exception):
    """The connection failed before the full response body was received."""


def _iter_chunks(body: BinaryIO) -> Iterator[bytes]:
    try:
        while chunk := body.read(CHUNK_BYTES):
            yield chunk
    except _NETWORK_ERRORS as error:
        raise _IncompleteDownloadError from error
    # http.client does not raise on a truncated body; `length` is the number of bytes still expected.
    if getattr(body, "length", None):
        raise _IncompleteDownloadError


def download(
    store: FileStore, url: str, opener: Opener, drafts: str
) -> Iterator[tuple]:
    """Download a URL into ``drafts`` and yield (url, HTTP status, size, SHA-256, staged path)."""
    try:
        status, body = opener(url)
    except _NETWORK_ERRORS:
        yield url, None, None, None, None
        return
    result = (url, status, None, None, None)
    with body:
        if status == HTTP_OK:
            staged_path, hasher, size = (
                f"{drafts}/{uuid.uuid4().hex}",
                hashlib.sha256(),
                0,
            )
            try:
                with suppress(OSError):
                    with store.create(staged_path, drafts) as target:
                        for chunk in _iter_chunks(body):
                            size += target.write(chunk)
                            hasher.update(chunk)
                    result = (url, status, size, hasher.hexdigest(), staged_path)
            except _IncompleteDownloadError:
                result = (url, None, None, None, None)
    yield result


def put(
    store: FileStore,
    filenames: list[str],
    drafts: str,
    body: bytes | None = None,
    held_at: str | None = None,
    is_shared: bool = True,
) -> Iterator[tuple]:
    """Write ``body``, or the download staged at ``held_at``, to each filename.

    Yields (filename, error) for each failed write. An unshared download is moved rather than
    copied; if it is missing, a previous task attempt has already moved it.
    """
    for filename in filenames:
        try:
            if not is_shared:
                if store.size(held_at) is not None:
                    store.files.move(
                        f"{store.root}/{held_at}", f"{store.root}/{filename}"
                    )
                continue
            source = store.open(held_at) if held_at else io.BytesIO(body or b"")
            with source, store.create(filename, drafts) as target:
                shutil.copyfileobj(source, target, CHUNK_BYTES)
        except OSError as error:
            yield filename, str(error)


def files_below(store: FileStore, entry: str, is_file: bool) -> Iterator[tuple]:
    """Yield (filename,) for a file entry, or recursively for every file in a directory entry."""
    entries = [(entry, True)] if is_file else store.entries(entry, recursive=True)
    return ((name,) for name, is_file in entries if is_file)


def modification_time(store: FileStore, filename: str) -> Iterator[tuple]:
    """Yield (filename, modification time) for a file."""
    yield filename, store.files.get_file_info(f"{store.root}/{filename}").mtime


def digest(store: FileStore, filename: str) -> Iterator[tuple]:
    """Yield (filename, size, SHA-256) for a file, or nothing if it does not exist."""
    size = store.size(filename)
    if size is not None:
        with store.open(filename) as stream:
            yield filename, size, hashlib.file_digest(stream, "sha256").hexdigest()


class FileMetadata(NamedTuple):
    """Inspection results for a file, an archive member or a file split."""

    filename: str
    n_bytes: int
    member: int | None = None
    fault: str | None = None
    header: list[str] | None = None
    n_rows: int | None = None
    widest_row: int | None = None
    is_regular: bool | None = None
    pieces: list[str] | None = None


@contextmanager
def _open_decompressed(
    store: FileStore,
    filename: str,
    gzipped: bool,
    member: int | None = None,
    piece: str | None = None,
) -> Iterator[BinaryIO]:
    """Open a decompressed stream over a file, a ZIP ``member`` or the file split at ``piece``."""
    if piece:
        split_dir, _, filename = piece.rpartition("/")
        store, gzipped = FileStore(split_dir), False
    with ExitStack() as stack:
        stream = stack.enter_context(store.open(filename))
        if member is not None:
            archive = stack.enter_context(zipfile.ZipFile(stream))
            stream = stack.enter_context(archive.open(archive.infolist()[member]))
        yield gzip.GzipFile(fileobj=stream, mode="rb") if gzipped else stream


class _RowTooLongError(Exception):
    """A row is longer than ``MAX_ROW_BYTES``."""


class _StorageError(Exception):
    """A storage read failed, which does not imply that the file is corrupt."""


class _StorageReader:
    """File wrapper that distinguishes storage read errors from a decompressor's ``OSError``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.seek = file.seek
        self.seekable = file.seekable
        self.tell = file.tell

    def read(self, *size: int) -> bytes:
        try:
            return self._file.read(*size)
        except OSError as error:
            raise _StorageError(error) from error


def _drain(stream: BinaryIO) -> None:
    while stream.read(CHUNK_BYTES):
        pass


def _read_header(text: bytes, separator: str) -> list[str]:
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(io.BytesIO(text), encoding="utf-8", newline="")
    return next(filter(None, csv.reader(lines, delimiter=separator)), [])


def _parse_csv(text: bytes, separator: str) -> Iterator[pa.Table]:
    """Parse CSV data rows with Arrow, yielding one table per distinct column count."""
    # Otherwise each call starts a thread to watch for Ctrl-C, which tasks never receive.
    pa.enable_signal_handlers(False)
    ragged_rows: dict[int, list[str]] = defaultdict(list)

    def collect_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.actual_columns].append(row.text)
        return "skip"

    def read_table(rows: bytes, n_columns: int) -> pa.Table:
        column_types = dict.fromkeys(map(str, range(n_columns)), pa.string())
        return arrow_csv.read_csv(
            pa.BufferReader(b"\n" + rows),
            arrow_csv.ReadOptions(
                use_threads=False,
                block_size=len(rows) + 2,
                column_names=list(column_types),
            ),
            arrow_csv.ParseOptions(
                delimiter=separator,
                newlines_in_values=True,
                invalid_row_handler=collect_ragged_row,
            ),
            arrow_csv.ConvertOptions(check_utf8=False, column_types=column_types),
        )

    if header := _read_header(text, separator):
        yield read_table(text, len(header))[1:]
        for n_columns, rows in list(ragged_rows.items()):
            yield read_table("\n".join(rows).encode(), n_columns)


def is_regular(text: bytes, separator: str) -> bool:
    """Return whether Spark and Arrow are guaranteed to parse this CSV identically.

    Quotes must enclose entire fields, no field may contain a NUL or carriage return, and all line
    endings must match the first line's, which Spark uses to detect the line separator.
    """
    field_char = rf"[^{re.escape(separator)}\r\n]"
    quoted = rf'(?<!{field_char})"(?:[^"\r\0]++|"")*+"(?!{field_char})'
    unquoted = r'[^"\r\n\0]++|\r\n' if re.match(rb"[^\n]*\r\n", text) else r'[^"\r\0]++'
    return bool(re.fullmatch(f"(?:{unquoted}|{quoted})*+".encode(), text))


def _inspect_csv(
    metadata: FileMetadata, stream: BinaryIO, separator: str, count_rows: bool
) -> FileMetadata:
    """Validate a full CSV stream and return its metadata. Parse rows only if ``count_rows``."""
    n_rows, max_columns, all_regular = 0, 0, True
    try:
        for text in split_csv(stream, separator, CHUNK_BYTES):
            text.decode()
            all_regular = all_regular and is_regular(text, separator)
            for table in filter(len, _parse_csv(text, separator)) if count_rows else ():
                n_rows, max_columns = n_rows + len(table), max(
                    max_columns, table.num_columns
                )
    except UnicodeDecodeError:
        # Decompression errors take precedence and may only surface later in the stream.
        _drain(stream)
        return metadata._replace(fault="bad_encoding")
    except _RowTooLongError:
        return metadata._replace(fault="endless_row")
    metadata = metadata._replace(
        header=_read_header(text, separator), is_regular=all_regular
    )
    return (
        metadata._replace(n_rows=n_rows, widest_row=max_columns)
        if count_rows
        else metadata
    )


def inspect_csv(
    store: FileStore,
    filename: str,
    separator: str,
    gzipped: bool,
    count_rows: bool,
    piece: str | None = None,
    max_bytes: int = sys.maxsize,
) -> Iterator[FileMetadata]:
    """Yield metadata for a CSV file if it exists. Files over ``max_bytes`` report only a size."""
    metadata = FileMetadata(filename, store.size(filename))
    if metadata.n_bytes is None:
        return
    if metadata.n_bytes == 0:
        metadata = metadata._replace(fault="empty")
    elif metadata.n_bytes <= max_bytes:
        try:
            with _open_decompressed(store, filename, gzipped, piece=piece) as stream:
                metadata = _inspect_csv(metadata, stream, separator, count_rows)
        except _GZIP_ERRORS:
            metadata = metadata._replace(fault="bad_gzip")
    yield metadata


def inspect_archive(
    store: FileStore, filename: str, separator: str
) -> Iterator[FileMetadata]:
    """Yield metadata for each CSV in a ZIP if it exists, or one ``bad_zip`` record if corrupt."""
    metadata = FileMetadata(filename, store.size(filename))
    members = []
    if metadata.n_bytes is None:
        return
    with store.open(filename) as zip_stream:
        try:
            archive = zipfile.ZipFile(_StorageReader(zip_stream))
            for index, entry in enumerate(archive.infolist()):
                with archive.open(entry) as stream:
                    if entry.filename.lower().endswith(".csv"):
                        member = metadata._replace(member=index)
                        members.append(
                            _inspect_csv(member, stream, separator, count_rows=False)
                        )
                    else:
                        _drain(stream)
        except _ZIP_ERRORS:
            members = [metadata._replace(fault="bad_zip")]
    yield from members


def split_csv(stream: BinaryIO, separator: str, size: int) -> Iterator[bytes]:
    """Split a CSV on row boundaries into chunks of about ``size`` bytes, each with the header."""
    return (header + rows for header, rows in _iter_row_blocks(stream, separator, size))


def _iter_row_blocks(
    stream: BinaryIO, separator: str, size: int
) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, rows) pairs from a CSV, each with about ``size`` bytes of complete rows.

    A line break ends a row unless it is quoted, and quoting can only begin at the start of a field.
    The header is yielded without rows only if nothing follows it.
    """
    field_char = rf"[^{re.escape(separator)}\r\n]"
    quote_pattern = rf'(?<!{field_char})"(?:[^"]++|"")*+"|(?<={field_char})"'
    header_regex = re.compile(
        rf'[\r\n]*+(?:[^"\r\n]++|{quote_pattern})*+(?:\r\n?|\n)'.encode()
    )
    balanced_quotes_regex = re.compile(f'(?:[^"]++|{quote_pattern})*+'.encode())

    def find_last_row_end(text: bytes) -> int:
        end, balanced_end = None, len(text)
        while balanced_end != end:
            end = (
                text.rfind(b"\n", 0, balanced_end) + 1
                or text.rfind(b"\r", 0, balanced_end) + 1
            )
            balanced_end = balanced_quotes_regex.match(text, 0, end).end()
        return end

    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    header, has_rows = b"", False
    while chunk := stream.read(max(size, len(buffer))):
        if len(buffer) > MAX_ROW_BYTES:
            raise _RowTooLongError
        buffer += chunk
        if not header and (header_match := header_regex.match(buffer)):
            header = header_match[0]
            buffer = buffer[header_match.end() :]
        if header and (end := find_last_row_end(buffer)):
            yield header, buffer[:end]
            buffer, has_rows = buffer[end:], True
    if buffer or not has_rows:
        yield header, buffer


def cut_csv(
    store: FileStore,
    filename: str,
    separator: str,
    gzipped: bool,
    pieces_uri: str,
    piece_bytes: int,
) -> Iterator[FileMetadata]:
    """Write a CSV file as uncompressed splits. Deterministic names make retries idempotent.

    Each split is written in chunks, so memory usage does not depend on the split size.
    """
    metadata = FileMetadata(filename, store.size(filename), pieces=[])
    split_store = FileStore(pieces_uri)
    stem = hashlib.sha256(filename.encode()).hexdigest()
    blocks_per_split = math.ceil(piece_bytes / CHUNK_BYTES) or 1
    try:
        with _open_decompressed(store, filename, gzipped) as stream:
            blocks = _iter_row_blocks(
                stream, separator, piece_bytes // blocks_per_split
            )
            for index, (header, rows) in enumerate(blocks):
                with split_store.create(f"{stem}-{index}.csv") as target:
                    target.write(header + rows)
                    for _, next_rows in islice(blocks, blocks_per_split - 1):
                        target.write(next_rows)
                metadata.pieces.append(f"{pieces_uri}/{stem}-{index}.csv")
    except _GZIP_ERRORS:
        metadata = metadata._replace(fault="bad_gzip", pieces=None)
    except _RowTooLongError:
        metadata = metadata._replace(fault="endless_row", pieces=None)
    yield metadata


def read_cells(
    folder_uri: str, separator: str, gzipped: bool, requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read ``filename`` and ``cells`` for each data row of the requested files, members or splits.

    A request's ``positions`` are 1-based; position 0 and fields missing from a row produce null.
    """
    store = FileStore(folder_uri)
    for request in (request for batch in requests for request in batch.to_pylist()):
        filename = request["filename"]
        positions = request["positions"]
        with _open_decompressed(
            store, filename, gzipped, request["member"], request["piece"]
        ) as stream:
            for text in split_csv(stream, separator, CHUNK_BYTES):
                for table in filter(len, _parse_csv(text, separator)):
                    filenames, cells = pa.repeat(filename, len(table)), _select_cells(
                        table, positions
                    )
                    yield pa.record_batch({"filename": filenames, "cells": cells})


def _select_cells(table: pa.Table, positions: list[int]) -> pa.Array:
    null_column = pa.nulls(len(table), pa.string())
    n_rows = len(table)
    columns = [
        (
            table[position - 1].combine_chunks()
            if 0 < position <= table.num_columns
            else null_column
        )
        for position in positions
    ]
    row_major_indices = np.arange(len(columns) * n_rows).reshape(-1, n_rows).T.ravel()
    cells = pa.concat_arrays([*columns, null_column]).take(row_major_indices)
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * len(columns), cells)
