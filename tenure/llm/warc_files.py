"""File I/O for the `tenure.llm.warc` tasks: recompress archives and read individual gzip members."""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

INDEX_SUFFIX = ".index.jsonl"

# Map each output column to its lowercase WARC header field.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_READ_FIELDS = {
    "page_id": "page-id",
    **_INDEXED_FIELDS,
    "refers_to_id": "warc-refers-to",
}

REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {**dict.fromkeys(_READ_FIELDS, pa.string()), "payload": pa.binary()}
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COPY_BUFFER_BYTES = 2**20
_MAX_HEADER_BYTES = 16 * 2**20
_BATCH_BYTES = 8 * 2**20


class CorruptArchiveError(ValueError):
    """Raised when the decompressed data is not a sequence of complete WARC records."""


def normalise(
    target: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recompress the file at each `path` into the `target` directory and yield one report row per file."""
    for batch in batches:
        for source in batch["path"].to_pylist():
            stem = source.rpartition("/")[2].partition(".")[0]
            name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
            with (
                _open_input_file(source) as compressed,
                _open_atomic_output(target, name + INDEX_SUFFIX) as index,
                _open_atomic_output(target, name) as archive,
            ):
                report = {"source": source, "archive": f"{target}/{name}", "records": 0}
                try:
                    for entry in _recompress(
                        gzip.GzipFile(fileobj=compressed), archive, level
                    ):
                        index.write(
                            json.dumps({"archive": name, **entry}).encode() + b"\n"
                        )
                        report["records"] += 1
                except (
                    CorruptArchiveError,
                    EOFError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    report["damage"] = str(error)
            yield pa.RecordBatch.from_pylist([report], REPORT_SCHEMA)


def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress and parse the gzip member identified by each row's `archive`, `offset` and `length`."""
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for location, members in groupby(entries, itemgetter("archive")):
        with _open_input_file(location) as archive:
            for member in members:
                record = zlib.decompress(
                    archive.read_at(member["length"], member["offset"]), _GZIP_WBITS
                )
                records.append(_parse_record(record))
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)


def _recompress(stream: BinaryIO, archive: pa.NativeFile, level: int) -> Iterator[dict]:
    """Write each record as a separate gzip member and yield its index entry."""
    while header := _read_next_header(stream):
        fields, offset = _parse_header_fields(header), archive.tell()
        if (
            not header.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError("A record lacks its version or its length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        # Writes lag reads by one chunk, so a truncated record stays out of the output unless it is very large.
        pending = header
        remaining = int(fields["content-length"])
        while remaining:
            chunk = stream.read(min(remaining, _COPY_BUFFER_BYTES))
            if len(chunk) < min(remaining, _COPY_BUFFER_BYTES):
                raise CorruptArchiveError("The file ends inside a record")
            archive.write(compressor.compress(pending))
            pending, remaining = chunk, remaining - len(chunk)
        archive.write(
            compressor.compress(pending)
            + compressor.compress(_BLANK_LINE)
            + compressor.flush()
        )
        indexed_fields = {
            column: fields.get(field) for column, field in _INDEXED_FIELDS.items()
        }
        yield {"offset": offset, "length": archive.tell() - offset, **indexed_fields}


def _read_next_header(stream: BinaryIO) -> bytes:
    """Skip record separators and read the next header, including its trailing blank line. Return b"" at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        if header or line.strip():
            header += line
        if header.endswith(_BLANK_LINE):
            return bytes(header)
        if len(header) >= _MAX_HEADER_BYTES:
            break
    if header:
        raise CorruptArchiveError("A record's header does not end")
    return b""


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    payload = rest[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    return {
        **{column: fields.get(field) for column, field in _READ_FIELDS.items()},
        "payload": payload,
    }


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path. Hadoop paths are unescaped and use `s3a` for S3."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _open_input_file(location: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `name` on success."""
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_COPY_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")
