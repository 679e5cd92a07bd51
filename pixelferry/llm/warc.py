"""Read and write WARC 1.1 web archives, with an index for random access to captures.

Each record is a separate gzip member, so it can be read given only its offset and length.
Duplicate payloads are stored once; the other occurrences are written as revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

from pixelferry.llm.capture_index import search_index, write_index
from pixelferry.llm.frames import (
    salted_lookup_join,
    get_shuffle_partitions,
    with_duplicate_index,
)
from pixelferry.llm.urls import url_key
from pixelferry.schemas import BINARY, LONG, STRING, make_struct
from pixelferry.session import scratch_folder
from pixelferry.sinks.tables import save_table
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources.expansion import iter_bounded_batches
from pixelferry.storage import Folder, open_file

CAPTURE_SCHEMA = make_struct(
    page_id=LONG,
    url=STRING,
    record_type=STRING,
    digest=STRING,
    filename=STRING,
    offset=LONG,
    length=LONG,
)
RECORD_SCHEMA = make_struct(
    page_id=LONG,
    target_uri=STRING,
    record_type=STRING,
    payload=BINARY,
    payload_bytes=LONG,
    payload_digest=STRING,
    refers_to=LONG,
    refers_to_uri=STRING,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 31
# Records that start in the same file chunk of this size are read by the same task.
_CHUNK_BYTES = 2**23


@dataclass(frozen=True)
class WebArchive:
    """The output folder of a completed :func:`write_archive` run."""

    root: str

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> WebArchive:
        return cls(VersionedOutput(spark, output).current())

    def captures(
        self, urls: DataFrame, *, match: str = "exact", url: str = "url"
    ) -> DataFrame:
        """Return one ``CAPTURE_SCHEMA`` row for each capture that matches any of the URLs.

        A null URL matches the pages that have no URL.

        Args:
            match: ``exact`` matches the same URL key, ``prefix`` matches keys that start with it,
                and ``domain`` matches all URLs on the same host or its subdomains.
        """
        key = col("key")
        host = substring_index(key, ")", 1)
        key_ranges = {
            "exact": (key, concat(key, lit(" "))),
            "prefix": (key, concat(key, lit("\U0010ffff"))),
            "domain": (concat(host, lit(")")), concat(host, lit("-"))),
        }
        if match not in key_ranges:
            raise ValueError(f"match must be one of {', '.join(key_ranges)}")
        ranges_df = urls.select(url_key(col(url)).alias("key")).select(
            *key_ranges[match]
        )
        entries_df = search_index(ranges_df.toDF("low", "high"), self.root)
        if match != "exact":
            entries_df = entries_df.distinct()
        fields = from_json(regexp_replace("entry", r"^\d+ ", ""), CAPTURE_SCHEMA)
        return entries_df.select(inline(array(fields)))

    def records(self, captures: DataFrame) -> DataFrame:
        """Read each capture's record as a ``RECORD_SCHEMA`` row and verify its payload digest.

        A revisit record has a null ``payload`` but reports the original payload's size and digest.
        """
        root = self.root

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for filename, spans in groupby(_rows(batches), itemgetter(0)):
                with open_file(f"{root}/warc/{filename}") as source:
                    for _, offset, length in spans:
                        source.seek(offset)
                        yield _parse_record(
                            zlib.decompress(source.read(length), _GZIP_WBITS)
                        )

        spans_df = captures.select("filename", "offset", "length")
        chunk_id = floor(col("offset") / _CHUNK_BYTES)
        spans_df = spans_df.repartition(
            get_shuffle_partitions(spans_df), "filename", chunk_id
        )
        sorted_df = spans_df.sortWithinPartitions("filename", "offset")
        return sorted_df.mapInArrow(
            lambda batches: iter_bounded_batches(
                read_partition(batches), RECORD_SCHEMA
            ),
            RECORD_SCHEMA,
        )


def write_archive(
    pages: DataFrame,
    output: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    lines_per_block: int = 1000,
    compression_level: int = 6,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> WebArchive:
    """Write one WARC record per row, build the index, and commit both as a new output version.

    The payload is the full page in UTF-8, or empty if the page is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes the response
    record and the others become revisit records. Duplicate rows each get a record, null ids sort
    first, and a null URL is recorded as ``about:blank``. Empty input produces an empty archive that
    can still be queried. Other columns are ignored.

    Args:
        captured_at: Capture timestamp for all records. Defaults to the current time.
        file_bytes: Roll over to a new file once the current one reaches this size.
    """
    spark = pages.sparkSession
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col(html).cast("binary"), lit(b""))
    records_df = pages.select(
        col(id_column).cast("long"), make_valid_utf8(url), payload
    )
    records_df = _with_originals(
        records_df.toDF("id", "url", "payload"), min_revisit_bytes
    )

    with VersionedOutput(spark, output).write() as root, scratch_folder(
        spark, "warc"
    ) as scratch:

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            pending_rows = _rows(batches)
            folder = Folder(root)
            for file_index, first_row in zip(count(), pending_rows):
                filename = (
                    f"{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
                )
                with folder.create(f"warc/{filename}") as sink:
                    offset = sink.write(
                        zlib.compress(
                            _build_warcinfo_record(filename, warc_date),
                            wbits=_GZIP_WBITS,
                        )
                    )
                    for row in chain([first_row], pending_rows):
                        capture_fields, content = _build_page_record(warc_date, *row)
                        length = sink.write(
                            zlib.compress(content, compression_level, _GZIP_WBITS)
                        )
                        yield *capture_fields, filename, offset, length
                        offset += length
                        if offset >= file_bytes:
                            break

        # Sort so that task retries are idempotent: they write the same bytes to the same filenames.
        captures_df = records_df.sortWithinPartitions("id", "repeat").mapInArrow(
            lambda batches: iter_bounded_batches(
                write_partition(batches), CAPTURE_SCHEMA
            ),
            CAPTURE_SCHEMA,
        )
        entry = concat(lit(f"{timestamp:%Y%m%d%H%M%S} "), to_json(struct("*")))
        entries_df = save_table(captures_df, f"{scratch}/captures").select(
            url_key(col("url")), entry
        )
        write_index(entries_df.toDF("key", "entry"), root, lines_per_block)
    return WebArchive(root)


def _with_originals(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``repeat`` (duplicate index), ``digest`` and, for revisits, the ``original`` row's key."""
    df = with_duplicate_index(df, "id", "repeat").withColumn(
        "digest", unhex(F.sha1("payload"))
    )
    row_key = struct("id", "repeat", "url")
    duplicates_df = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(row_key).alias("original"), F.count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
    )
    joined_df = salted_lookup_join(
        df, duplicates_df, {"digest": col("digest")}, "shared", row_key
    )
    original = when(col("shared.original") != row_key, col("shared.original"))
    return joined_df.select(
        "id", "repeat", "url", "payload", "digest", original.alias("original")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield tuple(value.as_py() for value in values)


def _target(url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return _BLANK_LINE.join([header_text.encode(), block, b""])


def _build_warcinfo_record(filename: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(warc_date, filename),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: pixelferry\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    duplicate_index: int,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    original: dict | None,
) -> tuple[tuple, bytes]:
    """Return a row's leading ``CAPTURE_SCHEMA`` fields and its serialized WARC record."""
    record_type = "revisit" if original else "response"
    digest = base64.b32encode(sha1).decode()
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(warc_date, page_id, duplicate_index, url),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(warc_date, *original.values()),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original["id"],
        }
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    return (page_id, url, record_type, digest), _serialize_record(headers, block)


def _parse_record(content: bytes) -> tuple:
    """Parse a response or revisit record into a ``RECORD_SCHEMA`` tuple."""
    warc_header, _, body = content.partition(_BLANK_LINE)
    headers = _parse_headers(warc_header)
    http_header, _, payload = body[: int(headers["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if (
        is_response
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return (
        page_id,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        payload if is_response else None,
        (
            len(payload)
            if is_response
            else int(_parse_headers(http_header)["Content-Length"])
        ),
        digest,
        refers_to,
        headers.get("WARC-Refers-To-Target-URI"),
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:])
