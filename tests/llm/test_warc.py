"""Tests for WARC archiving. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib

import pytest

from tenure.llm import jobs, warc
from tests.llm.corpus import make_df, generate_text, with_conflicting_columns
from tests.tables import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def write_pages(spark, folder, rows):
    with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)).write.parquet(
        f"{folder}/pages.parquet"
    )
    return str(folder)


def make_warc_record(record_id, block):
    fields = f"WARC-Type: resource\r\nwarc-record-id: <urn:{record_id}>\r\ncontent-length: {len(block)}"
    header = f"WARC/1.0\r\n{fields}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_gzip_members(archive):
    """Yield each gzip member listed in the sidecar index, decompressed independently."""
    content = archive.read_bytes()
    for line in (
        archive.with_name(f"{archive.name}.index.jsonl").read_text().splitlines()
    ):
        entry = json.loads(line)
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(
            content[entry["offset"] : entry["offset"] + entry["length"]]
        )
        assert decompressor.eof and not decompressor.unused_data


@pytest.mark.usefixtures("hot_keys")
def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    htmls = [
        None,
        "",
        "é\x00日本",
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_text(0, 300_000),
    ]
    htmls += ["<p>same</p>"] * 40
    urls = [None, "", "http://a.example/x y\r\nWARC-Type: revisit", "http://é.example/"]
    rows = [(40 - index, urls[index % 4], html) for index, html in enumerate(htmls)]
    rows += [rows[-1], rows[-2], (None, None, "<p>same</p>"), (None, None, "alone")]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            {other_id for other_id, _, text in rows if (text or "") == (html or "")}
            - {None},
            default=None,
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )

    archive_dir = tmp_path / "an archive"
    assert_same_rows(
        jobs.archive_pages(
            spark, write_pages(spark, tmp_path, rows), archive_dir=str(archive_dir)
        ),
        expected,
    )
    members = [
        member
        for archive in archive_dir.glob("*.warc.gz")
        for member in read_gzip_members(archive)
    ]
    assert (
        len(members) == len(rows)
        and sum(b"<p>same</p>" in member for member in members) == 2
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark, list(zip(range(4), "abcd", ["ab", "ab", "abc", "abc"])), PAGES_SCHEMA
    )
    warc.write_archives(
        pages_df, str(tmp_path / "whole"), "2025-01-01T00:00:00Z", min_revisit_bytes=3
    )
    warc.normalize_archives(spark, str(tmp_path / "whole"), str(tmp_path / "split"))
    revisits_df = warc.read_index(spark, str(tmp_path / "split")).filter(
        "record_type = 'revisit'"
    )
    assert collect_rows(
        warc.read_records(revisits_df), "page_id", "url", "payload"
    ) == [(3, "d", b"")]


def test_normalization_preserves_bytes_and_reports_corruption(spark, tmp_path):
    records = [
        make_warc_record(1, b""),
        make_warc_record(2, random.Random(0).randbytes(3 * 2**20)),
        make_warc_record(3, b"\r\n\r\n" * 3),
    ]
    # The last three files are corrupted on purpose.
    files = {
        "whole": (gzip.compress(b"".join(records), 1), 3),
        "mixed up": (
            gzip.compress(records[0] + records[1][:9])
            + gzip.compress(records[1][9:] + records[2], 1),
            3,
        ),
        "empty": (gzip.compress(b""), 0),
        "cut": (gzip.compress(b"".join(records), 1)[:5000], 1),
        "short": (gzip.compress(records[0] + records[2][:-9]), 1),
        "plain": (b"not gzip", 0),
    }
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    for name, (content, _) in files.items():
        (source / f"{name}.warc.gz").write_bytes(content)
    for _ in range(2):
        report = collect_rows(
            warc.normalize_archives(spark, str(source), str(target)),
            "records",
            "damage IS NOT NULL",
        )
    assert sorted(report) == [
        (0, False),
        (0, True),
        (1, True),
        (1, True),
        (3, False),
        (3, False),
    ]
    assert len(list(target.iterdir())) == 2 * len(files)
    for name, (_, num_intact_records) in files.items():
        (archive,) = target.glob(f"{name}-*.warc.gz")
        assert list(read_gzip_members(archive)) == records[:num_intact_records]
        assert gzip.decompress(archive.read_bytes()) == b"".join(
            records[:num_intact_records]
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(jobs.archive_pages(spark, write_pages(spark, tmp_path, []))) == []
    )
