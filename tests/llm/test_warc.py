"""Tests for WARC archives and their index. All pages and URLs are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from pixelferry.llm import WebArchive, write_archive
from pixelferry.llm.urls import url_key
from pixelferry.storage import Folder
from tests.llm import corpora
from tests.llm.corpora import (
    PAGES_SCHEMA,
    create_df,
    generate_text,
    collect_sorted_rows,
)
from tests.tables import read_files_recursively

HOSTS = ["example.com", "blog.example.com", "example.community", "other.org"]
ROWS = [
    (
        n,
        f"https://{HOSTS[n % 4]}/p/{n}" if n % 3 else "http://other.org/hot",
        generate_text(n % 200, 30),
    )
    for n in range(300)
]
CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
SMALL_FILE_OPTIONS = {
    "captured_at": CAPTURED_AT,
    "file_bytes": 8000,
    "lines_per_block": 16,
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("archive") / "out [1] 50%")
    write_archive(create_df(spark, ROWS, PAGES_SCHEMA), output, **SMALL_FILE_OPTIONS)
    return WebArchive.open(spark, output)


def found(spark, archive, *urls, match="exact"):
    lookup_df = create_df(spark, [(0, url) for url in urls], PAGES_SCHEMA)
    return sorted(
        row.page_id for row in archive.captures(lookup_df, match=match).collect()
    )


def read_records_sequentially(path):
    """Yield each WARC record's header fields and content block without using the index."""
    content = gzip.decompress(path.read_bytes())
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and content[length : length + 4] == b"\r\n\r\n"
        yield fields, content[:length]
        content = content[length + 4 :]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://me@WWW.Blog.Example.com:443/A/?b=2&a=1#top": "com,example,blog)/a?a=1&b=2",
        "//example.com": "com,example)/",
        "http://example.com.:8080/a b\n": "com,example:8080)/a%20b%20",
        "no url": "no%20url",
        "": "-",
        None: "-",
    }
    urls_df = create_df(spark, [(0, url) for url in expected_keys], PAGES_SCHEMA)
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_warc_files_are_valid_and_revisits_reference_their_response(archive):
    files = sorted(Path(archive.root, "warc").iterdir())
    records = [record for file in files for record in read_records_sequentially(file)]
    records_by_id = {
        fields["WARC-Record-ID"]: (fields, block) for fields, block in records
    }
    assert len(files) > 8 and len(records_by_id) == len(ROWS) + len(files)
    for fields, block in records_by_id.values():
        if fields["WARC-Type"] != "warcinfo":
            page_id = int(fields["WARC-Page-ID"])
            assert fields["WARC-Type"] == ("revisit" if page_id < 100 else "response")
            response_block = (
                records_by_id[fields["WARC-Refers-To"]][1] if page_id < 100 else block
            )
            payload = response_block.partition(b"\r\n\r\n")[2]
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert payload.decode() == ROWS[page_id][2]
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"


def test_index_lookups_match_full_scan(spark, archive):
    def scan_ids(*substrings):
        return [
            n for n, url, _ in ROWS if any(substring in url for substring in substrings)
        ]

    assert found(
        spark, archive, "//OTHER.org/hot/", "//a.a", "//z.zz", None
    ) == scan_ids("/hot")
    assert found(spark, archive, "//example.com/p/4", "//www.example.com/p/4") == [4]
    assert found(spark, archive, "//example.com/p/4", match="prefix") == scan_ids(
        "/example.com/p/4"
    )
    domain_matches = found(
        spark, archive, "//example.com", "//blog.example.com", match="domain"
    )
    assert domain_matches == scan_ids("example.com/")


def test_lookup_reads_only_matching_index_blocks(spark, large_plans, output):
    archive = write_archive(
        create_df(spark, ROWS, PAGES_SCHEMA), output, lines_per_block=8
    )
    idx_paths = sorted(Path(archive.root, "index").glob("*.idx"))
    keys = []
    for idx_path in idx_paths:
        cdx_path = idx_path.with_suffix(".cdx.gz")
        content = bytearray(cdx_path.read_bytes())
        keys += [line.split()[0] for line in gzip.decompress(content).splitlines()]
        for min_key, max_key, offset, length in map(
            str.split, idx_path.read_text().splitlines()
        ):
            if not (
                min_key <= "com,example)/p/44" <= max_key
                or min_key <= "org,other)/hot" <= max_key
            ):
                # Corrupt the non-matching blocks so that reading any of them fails.
                content[int(offset) : int(offset) + int(length)] = b"x" * int(length)
        cdx_path.write_bytes(content)
    assert len(idx_paths) > 2 and keys == sorted(keys) and len(keys) == len(ROWS)
    assert found(spark, archive, "//example.com/p/44") == [44]
    assert found(spark, archive, "//other.org/hot") == list(range(0, 300, 3))


def test_crashed_tasks_leave_no_partial_output(
    spark, archive, tmp_path, output, monkeypatch
):
    original_create = Folder.create
    crash_marker = tmp_path / "deaths"

    @contextmanager
    def crash_on_first_attempt(folder, relative_path):
        with original_create(folder, relative_path) as sink:
            yield sink
            if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
                crash_marker.touch()
                os._exit(1)

    monkeypatch.setattr(Folder, "create", crash_on_first_attempt)
    retried = write_archive(
        create_df(spark, ROWS, PAGES_SCHEMA), output, **SMALL_FILE_OPTIONS
    )
    assert crash_marker.exists()
    assert read_files_recursively(f"{retried.root}/warc") == read_files_recursively(
        f"{archive.root}/warc"
    )
    assert found(spark, retried, *(url for _, url, _ in ROWS)) == list(range(300))


def test_edge_case_rows_round_trip(spark, output):
    long_text = generate_text(0, 300_000)
    special_text = "é\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "//h/\r\nX: y", ""),
        (4, "//é.x/  ", special_text),
    ]
    pages_df = corpora.with_conflicting_columns(
        create_df(spark, rows + [(5, "//h", long_text)] * 2, PAGES_SCHEMA)
    )
    archive = write_archive(pages_df, output)
    records_df = archive.records(archive.captures(pages_df))
    assert collect_sorted_rows(
        records_df, "page_id", "record_type", "refers_to", "payload", "payload_bytes"
    ) == [
        (1, "revisit", 2, None, 0),
        (2, "response", None, b"", 0),
        (4, "response", None, special_text.encode(), len(special_text) + 1),
        (5, "response", None, long_text.encode(), len(long_text)),
        (5, "revisit", 5, None, len(long_text)),
        (None, "revisit", 2, None, 0),
    ]

    archive = write_archive(pages_df, output, min_revisit_bytes=1)
    revisits_df = archive.captures(pages_df).where("record_type = 'revisit'")
    assert (
        collect_sorted_rows(revisits_df, "page_id") == [(5,)]
        and WebArchive.open(spark, output) == archive
    )
    archive = write_archive(pages_df.limit(0), output)
    assert archive.records(archive.captures(pages_df)).count() == 0
