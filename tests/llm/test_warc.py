"""Tests for WARC validity, page round trips and capture index ordering. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fevercast.llm.capture_index import (
    build_capture_index,
    loser_tree_merge,
    merge_blocks,
    url_key,
)
from fevercast.llm.warc import list_archives, read_captures, read_pages, write_archives
from fevercast.llm.warc_records import encode_capture, parse_capture
from fevercast.operators.frames import create_local_df
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00"
PAGES = [
    (7, "http://a.example/x", "<p>same</p>"),
    (3, "http://b.example/a b\r\nWARC-Type: revisit", "<p>same</p>"),
    (3, "http://c.example/", "<p>same</p>"),
    (None, "http://a.example/x", "<p>same</p>"),
    (5, None, None),
    (4, "", ""),
    (6, "no scheme", RECORD_LIKE_PAYLOAD),
    (6, "no scheme", RECORD_LIKE_PAYLOAD),
    (-1, "http://é.example/", generate_text(1, 400_000)),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture
def pages(spark):
    return create_local_df(
        spark, PAGES, "page_id long, url string, html string"
    ).repartition(2)


@pytest.mark.parametrize(
    "min_bytes, revisits", [(0, {7: 3, None: 3, 5: 4}), (11, {7: 3, None: 3}), (12, {})]
)
def test_pages_round_trip_and_duplicates_refer_to_smallest_id(
    pages, tmp_path, min_bytes, revisits
):
    name_collision_df = pages.withColumns(
        dict.fromkeys(["payload", "original", "date", "rank"], F.lit("x"))
    )
    captures_df = read_pages(
        write_archives(name_collision_df, tmp_path, min_bytes, archive_bytes=600)
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in revisits else "response"
        expected.append(
            (
                page_id,
                payload,
                len(payload),
                digest(html),
                record_type,
                revisits.get(page_id),
            )
        )
    columns = [
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert_rows_equal(captures_df.select(*columns), expected)


def test_records_are_readable_by_offset_and_revisit_references_original(
    pages, tmp_path
):
    dated_df = pages.withColumn(
        "captured_at",
        F.when(F.col("page_id") == 7, F.lit(datetime(2024, 5, 6, 7, tzinfo=UTC))),
    )
    records = {}
    for row in read_captures(
        write_archives(dated_df, tmp_path / "with space")
    ).collect():
        gzip_member = Path(row.path.split("file:")[1]).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header = (
            gzip.decompress(gzip_member)
            .partition(b"\r\n\r\n")[0]
            .decode()
            .split("\r\n")
        )
        fields = dict(line.split(": ", 1) for line in header[1:])
        assert header[0] == "WARC/1.1"
        records[fields["WARC-Record-ID"]] = fields
    (revisit,) = [fields for fields in records.values() if fields.get("Page-ID") == "7"]
    original = records[revisit["WARC-Refers-To"]]
    assert (revisit["WARC-Date"], original["WARC-Date"]) == (
        "2024-05-06T07:00:00Z",
        "1970-01-01T00:00:00Z",
    )
    assert (
        original["WARC-Target-URI"]
        == "http://b.example/a%20b%0D%0AWARC-Type:%20revisit"
    )


def test_ignores_failed_attempt_files_and_rejects_existing_output(
    spark, pages, tmp_path
):
    (tmp_path / "lost.warc.gz").write_bytes(
        b"made up: what a lost executor left half written"
    )
    assert read_captures(write_archives(pages, tmp_path)).count() == len(PAGES)
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages, tmp_path)


def test_reads_external_archives_and_rejects_corrupt_ones(spark, tmp_path):
    record = encode_capture(
        {"page_id": None, "url": "http://a/", "date": "2020-01-01T00:00:00Z"},
        b"hello",
        None,
    )
    warcinfo = gzip.compress(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(warcinfo + record)
    assert_rows_equal(
        read_captures(list_archives(spark, tmp_path)).select("offset", "payload_bytes"),
        [(len(warcinfo), 5)],
    )
    # Simulate corruption with a truncated file and a payload with one altered byte.
    (tmp_path / "b.warc.gz").write_bytes(record[:-5])
    with pytest.raises(Exception, match="b.warc.gz is damaged"):
        read_captures(list_archives(spark, tmp_path)).count()
    with pytest.raises(ValueError, match="digest"):
        parse_capture(gzip.decompress(record).replace(b"hello", b"jello"))


def test_empty_input_produces_empty_index(pages, tmp_path):
    assert (
        build_capture_index(
            read_captures(write_archives(pages.limit(0), tmp_path))
        ).count()
        == 0
    )


@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge([iter(run) for run in runs])) == sorted(
        line for run in runs for line in run
    )


@given(
    st.lists(
        st.lists(st.text("ab", max_size=3).map(str.encode)).map(sorted), max_size=6
    )
)
def test_merges_blocks_in_prefetch_order_with_duplicate_keys(runs):
    blocks = [
        (
            run_id,
            run[offset - 1] if offset else None,
            b"\n".join(run[offset : offset + 2]),
        )
        for run_id, run in enumerate(runs)
        for offset in range(0, len(run), 2)
    ]
    blocks.sort(key=lambda block: (block[1] is not None, block[1]))
    assert list(merge_blocks(blocks)) == sorted(line for run in runs for line in run)


def test_merge_limits_read_ahead_to_about_one_block_per_run():
    lines = [b"%04d" % i for i in range(300)]
    blocks = iter(
        [
            (i % 3, lines[i - 3] if i >= 3 else None, line)
            for i, line in enumerate(lines)
        ]
    )
    merged = merge_blocks(blocks)
    assert [next(merged) for _ in range(10)] == lines[:10]
    assert len(list(blocks)) >= 300 - 10 - 3


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.Example.org:443/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://m.example.org": "org,example,m)/",
        "http://example.org:8080?": "org,example:8080)/",
        "About: blank": "about:%20blank",
    }
    urls_df = create_local_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_index_is_globally_sorted_and_splits_hot_url_across_shards(spark):
    rng = random.Random(0)
    rows = [
        (0, None, None),
        *[(1, "http://same.example/", "2020-01-01T00:00:00Z")] * 1500,
    ]
    for page_id in range(2, 6000):
        host = "hot" if page_id % 2 else f"h{rng.randrange(50)}"
        rows.append(
            (
                page_id,
                f"http://{host}.example/",
                f"{rng.randrange(1990, 2025)}-01-01T00:00:00Z",
            )
        )
    captures_df = create_local_df(
        spark, rows, "page_id long, url string, date string"
    ).withColumn("shard", F.lit("x"))
    index_rows = build_capture_index(
        captures_df.repartition(2), lines_per_shard=500, run_bytes=200_000
    ).collect()
    assert_rows_equal([row[:3] for row in index_rows], rows)
    for sort_columns in (["url_key", "timestamp", "line"], ["shard", "position"]):
        sort_keys = [[row[name] for name in sort_columns] for row in index_rows]
        assert sort_keys == sorted(sort_keys)
    assert len({row.shard for row in index_rows if "hot" in row.url_key}) > 2
