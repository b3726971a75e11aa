"""Write web pages to WARC 1.1 archives, make whole-file gzip archives seekable, and read them.

Many tools, including Spark's own writer, compress an archive as a single gzip stream, which can only
be read sequentially. `normalize_archives` rewrites these files with one gzip member per record and a
sidecar index, giving every task random access to any record.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tenure.functions.identifiers import deterministic_uuid
from tenure.llm import warc_files
from tenure.operators.skew import lookup_join, repartition_for_cores
from tenure.sources.files import Folder
from tenure.sources.scratch import materialize

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest of `payload` in uppercase base32."""
    digest = sha1(payload)
    chunks = (
        lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    min_revisit_bytes: int = 0,
    records_per_archive: int = 50_000,
) -> None:
    """Write one record per page (page_id, url, html) to whole-file gzip archives in a new `output_dir`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written
    as a response record, and the others as revisit records that refer to it and have no payload.
    `captured_at` is the ISO 8601 timestamp for `WARC-Date`, and the id is stored in a `Page-Id` field.

    Null html becomes an empty payload, a null URL becomes `about:blank`, and whitespace in a URL becomes
    `%20`. A null id never counts as the smallest. Duplicate rows are all written. Extra columns are
    ignored, and empty input produces an archive with no records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = repartition_for_cores(
        pages.select("page_id", "url", payload.alias("payload"))
    )
    pages = pages.withColumn("digest", payload_digest("payload")).withColumn(
        "key", struct("page_id", "digest")
    )

    keys = materialize(
        pages.where(length("payload") >= min_revisit_bytes)
        .select("page_id", "digest")
        .distinct()
    )
    digest_stats = keys.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("pages")
    )
    revisits = lookup_join(
        keys, materialize(digest_stats.where("pages > 1")), ["digest"], "inner"
    )
    revisits = revisits.where("NOT page_id <=> first_id").select(
        struct("page_id", "digest").alias("key"), "first_id"
    )

    records = lookup_join(pages, materialize(revisits), ["key"]).select(
        _format_record(captured_at)
    )
    options = {
        "lineSep": 2 * _CRLF,
        "maxRecordsPerFile": records_per_archive,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.write.options(**options).text(output_dir, compression="gzip")


def normalize_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each `*.gz` archive under `source` to `target`, with one gzip member per record and an index.

    Each file is streamed once by a single task, with memory use independent of file and record size.
    Record bytes are preserved, and multi-member gzip files are also accepted. Output is committed by
    renaming, with the index last, so task retries leave no partial files.

    Returns one row per file: its `source`, the new `archive`, the number of `records`, and `damage`,
    the corruption that stopped reading, if any. Records before the corruption are kept and indexed.
    """
    target_dir = Folder(spark, target)
    target_dir.create()
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.gz", recursiveFileLookup=True)
        .load(source)
    )
    normalize = partial(warc_files.normalise, target_dir.qualified(), compression_level)
    return materialize(
        files.select("path").mapInArrow(
            normalize, from_arrow_schema(warc_files.REPORT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the record locations of normalized archives, with each record's type, id and URL for filtering."""
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{warc_files.INDEX_SUFFIX}")
        .json(archive_dir)
    )
    return index.withColumn(
        "archive", concat(lit(f"{Folder(spark, archive_dir).qualified()}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by rows from `read_index`, seeking directly to each offset.

    Returns `page_id`, `url`, `record_type`, `record_id`, `refers_to_id` (for revisits) and `payload`
    (the content block without its HTTP header). Missing fields are null.
    """
    records = index.select("archive", "offset", "length").mapInArrow(
        warc_files.read_members, from_arrow_schema(warc_files.RECORDS_SCHEMA)
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it refers to, and add that response's page id as `refers_to`."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    originals = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *columns
    )
    revisits = lookup_join(
        records.where(is_revisit).drop(*columns), originals, ["refers_to_id"]
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _format_record(captured_at: str) -> Column:
    """Format a WARC record, excluding the two trailing CRLFs."""
    is_revisit = isnotnull("first_id")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": regexp_replace(url, r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        "Page-Id": col("page_id"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header as the start line, one line per non-null field, and a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(start_line), *lines, lit(_CRLF))


def _record_id(page_id_col: str) -> Column:
    """Derive the record id from the page id and digest, so a revisit can reference its response without a lookup."""
    return concat(
        lit("<urn:uuid:"), deterministic_uuid("warc", page_id_col, "digest"), lit(">")
    )
