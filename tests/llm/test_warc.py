"""Tests for WARC round trips, compatibility with an independent reader, and index sort order."""

import base64
import gzip
import hashlib
import random
import re
from datetime import UTC, datetime, timedelta
from itertools import chain

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhaul.llm.capture_index import (
    get_capture_history,
    index_captures,
    resolve_revisits,
    url_key,
)
from tallyhaul.llm.loser_tree import merge_runs
from tallyhaul.llm.warc import read_archives, write_archives
from tallyhaul.llm.warc_format import read_records, write_record
from tallyhaul.sources.scratch import materialize
from tests.llm.support import table
from tests.support import to_multiset

PAGES = [
    (1, "http://a.example/1", "same é"),
    (3, "http://a.example/3", "same é"),
    (None, "http://a.example/none", "same é"),
    (4, None, None),
    (5, "no url", ""),
    (6, "http://a.example/\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\x00"),
    (7, "http://a.example/twice", "repeated"),
    (7, "http://a.example/twice", "repeated"),
    (8, "http://a.example/long", random.Random(1).randbytes(600_000).hex()),
]


@pytest.fixture
def archives(spark, tmp_path):
    """Return a function that writes pages to WARC archives and returns the output directory."""

    def write_pages(rows, **kwargs):
        pages_df = table(
            spark, rows, "page_id long, url string, html string, fetched timestamp"
        )
        write_archives(pages_df, tmp_path / "archives", fetched_at="fetched", **kwargs)
        return tmp_path / "archives"

    return write_pages


def test_index_records_size_digest_and_original_for_each_page(spark, archives):
    result_df = resolve_revisits(index_captures(spark, archives(PAGES)))
    original_ids, expected = {1: 3, None: 3, 4: 5}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, original_ids.get(page_id))
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id",
    ]
    assert to_multiset(result_df.select(columns)) == to_multiset(expected)


def test_payloads_round_trip_when_duplicates_are_below_min_revisit_bytes(
    spark, archives
):
    records_df = read_archives(spark, archives(PAGES, min_revisit_bytes=8))
    expected = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert to_multiset(records_df.select("page_id", "payload")) == to_multiset(expected)


def test_archives_are_valid_gzip_with_records_at_indexed_offsets(spark, archives):
    archive_dir = archives(PAGES[:5], archive_bytes=1)
    files = {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}
    assert [
        gzip.decompress(content).count(b"WARC/1.1") for content in files.values()
    ] == [1] * 5
    for row in index_captures(spark, archive_dir).collect():
        record = gzip.decompress(
            files[row.archive][row.offset : row.offset + row.length]
        )
        header, _, body = record.partition(b"\r\n\r\n")
        assert row.record_id.encode() in header
        assert len(body) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4


@pytest.mark.parametrize(("fan_in", "passes"), [(1024, 1), (2, 3)])
def test_merge_sorts_all_captures_and_splits_hot_url_across_partitions(
    spark, archives, configure, written, fan_in, passes
):
    configure({"spark.sql.shuffle.partitions": "1"})
    rng = random.Random(2)
    start = datetime(2017, 11, 5, tzinfo=UTC)
    urls = [
        "https://www.hot.example/",
        *[f"http://s{n}.example/{n % 7}" for n in range(99)],
    ]
    rows = [
        (
            n,
            rng.choice(urls[: 1 + n % 2 * 99]),
            f"{n}",
            start + timedelta(hours=rng.randrange(9)),
        )
        for n in range(6000)
    ]
    index_df = materialize(
        index_captures(spark, archives(rows, archive_bytes=400_000), 2000, fan_in)
    )
    assert sum("sort_key" in df.columns for df in written) == passes
    merged = index_df.orderBy("part", "position").collect()
    assert merged == sorted(
        merged, key=lambda r: (r.url_key, r.timestamp, r.archive, r.offset)
    )
    assert sorted(row.page_id for row in merged) == list(range(6000))

    history = get_capture_history(index_df, "http://hot.example").collect()
    expected_timestamps = sorted(
        f"{ts:%Y%m%d%H%M%S}" for _, url, _, ts in rows if url == urls[0]
    )
    assert [row.timestamp for row in history] == expected_timestamps
    assert len({row.part for row in history}) > 1


def test_empty_input_returns_empty_index(spark, archives):
    assert resolve_revisits(index_captures(spark, archives([]))).isEmpty()


def test_read_fails_on_payload_digest_mismatch(spark, tmp_path):
    headers = {"WARC-Type": "response", "WARC-Payload-Digest": "sha1:MADEUP"}
    (tmp_path / "forged.warc.gz").write_bytes(write_record(headers, b"payload", 1))
    with pytest.raises(Exception, match="forged.warc.gz: the payload at byte 0"):
        read_archives(spark, tmp_path).collect()


def test_rejects_corrupt_gzip_members():
    record = write_record({"WARC-Type": "resource"}, b"block", 1)
    for corrupt_bytes in record[:-3], record + b"junk", gzip.compress(b"no record"):
        with pytest.raises(ValueError, match="the member at byte"):
            list(read_records(corrupt_bytes))


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=20))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://me@WWW.Example.org:443/A?z=1&b=2#top", "org,example)/a?b=2&z=1"),
        ("http://blog.example.org:81", "org,example,blog:81)/"),
        ("no url\n", "no%20url%0a"),
    ],
)
def test_url_key_uses_surt_format(url, key):
    assert url_key(url) == key
