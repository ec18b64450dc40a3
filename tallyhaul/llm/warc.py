"""Write web pages to WARC archives with payload deduplication, and read the archives back.

File I/O goes through Spark's built-in writer and reader, so archives can live on any storage that
Spark supports, and failed or duplicate task attempts leave no orphaned files.
"""

import os
import string
from collections.abc import Iterator
from functools import partial
from gzip import compress
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    struct,
    timestamp_add,
    translate,
    unhex,
    unix_seconds,
    when,
)

from tallyhaul.llm.corpus import encode_utf8
from tallyhaul.llm.tasks import (
    Batches,
    BatchOutput,
    batch_by_size,
    map_batches,
    split_batches,
    tuples,
)
from tallyhaul.llm.warc_format import payload_digest, read_records, write_record
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.scratch import materialize

CAPTURE_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, url string, "
    "date string, page_id long, payload_digest string, stored_bytes long, refers_to string"
)

_SUFFIX = ".warc.gz"
_UNKNOWN_URL = "about:invalid"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAYLOAD_BYTES_PER_BATCH = 2**23

# Each archive is written as one line of text, so Spark appends a line separator. An empty gzip
# member, which readers skip, ends in a zero byte. Using that as the separator completes the member.
_EMPTY_GZIP_MEMBER = compress(b"", mtime=0)


class Capture(NamedTuple):
    """A response or revisit record matching CAPTURE_SCHEMA. `refers_to` is a `record_id`."""

    archive: str
    offset: int
    length: int
    record_type: str
    record_id: str | None
    url: str
    date: str
    page_id: int | None
    payload_digest: str | None
    stored_bytes: int
    refers_to: str | None


def write_archives(
    pages_df: DataFrame,
    path: str | os.PathLike,
    *,
    fetched_at: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**25,
    compression: int = 4,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row. The folder must not already exist.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the highest ID
    is written as the response and the rest as revisits of it. `fetched_at` names an optional
    timestamp column. Archives roll over at `archive_bytes`, and each task buffers one at a time.

    Null HTML becomes an empty payload, a null URL becomes "about:invalid", a missing timestamp
    becomes the Unix epoch, and null IDs sort lowest. Ties on ID are broken by the greatest URL,
    then timestamp. Rows that match on all these fields produce identical records. Pages are never
    split across records, other columns are ignored, and empty input produces an empty folder.
    """
    folder = Folder(pages_df.sparkSession, os.fspath(path))
    records_df = _with_originals(pages_df, fetched_at, min_revisit_bytes)
    files_df = map_batches(
        records_df,
        partial(_build_archives, archive_bytes, compression),
        "content binary",
    )
    files_df.select(col("content").cast("string")).write.options(
        maxRecordsPerFile=1,
        lineSep=_EMPTY_GZIP_MEMBER[-1:].decode(),
        compression="none",
    ).text(folder.path)
    for name, size in folder.sizes().items():
        if size and name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + _SUFFIX)


def read_archives(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read a folder's response and revisit records as the CAPTURE_SCHEMA columns plus `payload`.

    Revisits have an empty payload. A corrupt archive fails the read with an error naming the file.
    """

    def parse_batches(batches: Batches) -> Iterator[BatchOutput]:
        for captures in iter_captures_by_archive(batches):
            rows = ((*capture, payload) for capture, payload in captures)
            yield from batch_by_size(
                rows, _PAYLOAD_BYTES_PER_BATCH, size=lambda row: len(row[-1])
            )

    return map_batches(
        read_archive_files(spark, path),
        parse_batches,
        f"{CAPTURE_SCHEMA}, payload binary",
    )


def read_archive_files(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read the `path` and binary `content` of each archive in a folder."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{_SUFFIX}")
    return reader.load(os.fspath(path)).select("path", "content")


def iter_captures_by_archive(
    file_batches: Batches,
) -> Iterator[Iterator[tuple[Capture, bytes]]]:
    """Yield an iterator of captures and digest-verified payloads per `read_archive_files` row."""
    for batch in file_batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield _parse_captures(
                path.rpartition("/")[2], memoryview(content.as_buffer())
            )


def _with_originals(
    pages_df: DataFrame, fetched_at: str | None, min_revisit_bytes: int
) -> DataFrame:
    """Return each `page` with its `html` and, for duplicate payloads, the `original` page."""
    fetch_time = (
        col(fetched_at).cast("timestamp") if fetched_at else lit(None).cast("timestamp")
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_time = timestamp_add("second", unix_seconds(fetch_time), epoch).cast("string")
    warc_date = concat(translate(utc_time, " ", "T"), lit("Z"))
    page = struct(
        col("page_id").cast("long").alias("id"),
        encode_utf8("url"),
        coalesce(warc_date, lit(_UNKNOWN_DATE)).alias("date"),
    )
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    content_hash = when(F.length("html") >= min_revisit_bytes, unhex(sha2("html", 256)))
    hashed_df = pages_df.select(page.alias("page"), encode_utf8("html")).withColumn(
        "content", content_hash
    )
    duplicates_df = (
        hashed_df.groupBy("content")
        .agg(F.max("page").alias("original"), count("content").alias("pages"))
        .where(col("pages") > 1)
    )
    # Materialize the lookup so Spark knows its size and shuffles the pages only if it is too large
    # to broadcast.
    originals_df = materialize(duplicates_df.drop("pages"))
    return lookup_join(hashed_df, originals_df, "content", "left").select(
        "page", "html", "original"
    )


def _build_archives(
    archive_bytes: int, level: int, batches: Batches
) -> Iterator[BatchOutput]:
    rows = (row for batch in split_batches(batches, "html") for row in tuples(batch))
    for records in batch_by_size(
        (_build_record(*row, level) for row in rows), archive_bytes
    ):
        yield {"content": [b"".join([*records, _EMPTY_GZIP_MEMBER[:-1]])]}


def _build_record(
    page: dict, payload: bytes, original: dict | None, level: int
) -> bytes:
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, page):
        return write_record(fields, http_header + payload, level)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _encode_uri(original),
        "WARC-Refers-To-Date": original["date"],
    }
    return write_record(fields, http_header, level)


def _encode_uri(page: dict) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in the page URL."""
    return quote(page["url"], safe=string.punctuation) or _UNKNOWN_URL


def _record_id(page: dict, digest: str) -> str:
    record_key = f"{page['id']} {_encode_uri(page)} {page['date']} {digest}"
    return f"<{uuid5(NAMESPACE_URL, record_key).urn}>"


def _parse_captures(
    archive_name: str, archive: memoryview
) -> Iterator[tuple[Capture, bytes]]:
    try:
        for record in read_records(archive):
            get_field, payload = record.fields.get, record.payload
            if get_field("warc-type") not in ("response", "revisit"):
                continue
            digest = get_field("warc-payload-digest", "").partition("sha1:")[2] or None
            if get_field("warc-type") == "response":
                expected_digest, digest = digest, payload_digest(payload)
                if expected_digest not in (None, digest):
                    raise ValueError(
                        f"the payload at byte {record.offset} has another digest"
                    )
            capture = Capture(
                archive=archive_name,
                offset=record.offset,
                length=record.length,
                record_type=get_field("warc-type"),
                record_id=get_field("warc-record-id"),
                url=get_field("warc-target-uri", _UNKNOWN_URL),
                date=get_field("warc-date", _UNKNOWN_DATE),
                page_id=int(get_field("page-id")) if get_field("page-id") else None,
                payload_digest=digest,
                stored_bytes=len(payload),
                refers_to=get_field("warc-refers-to"),
            )
            yield capture, payload
    except ValueError as error:
        raise ValueError(f"{archive_name}: {error}") from error
