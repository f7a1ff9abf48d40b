from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from cardsieve.llm import queries
from cardsieve.llm.warc import (
    ArchiveSettings,
    coalesce_ranges,
    index_archives,
    read_records,
    write_archives,
)
from tests.llm.samples import LONG_TEXT, sort_rows, stored, with_conflicting_columns
from tests.support import assert_same_rows, create_df

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic test data, including a URL and a page body that imitate WARC record headers.
PAGES = [
    (3, "http://example.com/a", "<p>twice é</p>"),
    (2, None, "<p>twice é</p>"),
    (None, "http://example.com/no-id", "<p>twice é</p>"),
    (
        4,
        "http://example.com/x y\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (5, "", None),
    (6, "http://example.com/empty", ""),
    (7, "http://example.com/long", LONG_TEXT),
    (8, "http://example.com/again", "repeated row"),
    (8, "http://example.com/again", "repeated row"),
]


def expected_records(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", canonical_id) if is_revisit else ("response", None)),
            )
        )
    return sort_rows(records)


def to_record_tuples(records: list) -> list[tuple]:
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return sort_rows([row[name] for name in columns] for row in records)


def test_archive_query_returns_metadata_for_every_page(spark, sample_dir):
    pages = [tuple(row.values()) for row in stored(sample_dir, "pages")]
    assert to_record_tuples(
        queries.archived_pages(spark, str(sample_dir)).collect()
    ) == expected_records(pages)


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, PAGES).repartition(2),
        "payload",
        "identity",
        "original",
    )
    archive_dir = f"file:{tmp_path}/web archive"
    index_df = write_archives(
        pages_df, archive_dir, settings=ArchiveSettings(min_bytes, file_bytes=900)
    )
    records = read_records(index_df, max_read_bytes=1_000_000).collect()
    assert to_record_tuples(records) == expected_records(PAGES, min_bytes)
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert all(
        row.payload == (payloads[row.page_id] if row.refers_to is None else None)
        for row in records
    )
    assert len({row.path for row in records}) > 2
    assert_same_rows(
        index_archives(spark, archive_dir).drop("path"), index_df.drop("path")
    )


def test_deduplicates_heavily_skewed_payload(spark, as_if_huge, tmp_path):
    pages = [
        (
            page_id,
            f"http://example.com/{page_id}",
            "common" if page_id % 3 == 1 else f"page {page_id}",
        )
        for page_id in range(300)
    ]
    index_df = write_archives(create_df(spark, PAGE_SCHEMA, pages), str(tmp_path))
    assert to_record_tuples(read_records(index_df).collect()) == expected_records(pages)


def test_reads_only_selected_records(spark, tmp_path):
    index_df = write_archives(
        create_df(spark, PAGE_SCHEMA, PAGES).coalesce(1), str(tmp_path)
    )
    entry = index_df.filter("page_id = 7").first()
    content = bytearray(Path(entry.path).read_bytes())
    assert gzip.decompress(content).startswith(
        b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:"
    )
    # Deliberately corrupt one record so that reading it fails.
    content[entry.offset + 100 : entry.offset + 200] = bytes(100)
    Path(entry.path).write_bytes(content)
    assert sorted(
        row.page_id
        for row in read_records(index_df.filter("page_id IN (6, 8)")).collect()
    ) == [6, 8, 8]
    with pytest.raises(PythonException, match="damaged WARC record"):
        read_records(index_df).collect()


def test_indexes_and_reads_third_party_archive(spark, tmp_path):
    blocks = {
        "warcinfo": b"about",
        "response\r\ncontent-type: application/http": b"HTTP/1.0 200 OK\r\n\r\nbody",
    }
    headers = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        for record_type, block in blocks.items()
    )
    members = (
        gzip.compress(header.encode() + block + b"\r\n\r\n")
        for header, block in zip(headers, blocks.values())
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    records_df = read_records(index_archives(spark, str(tmp_path))).select(
        "record_type", "payload"
    )
    assert dict(records_df.collect()) == {"warcinfo": b"about", "response": b"body"}


def test_coalesce_ranges_respects_gap_and_read_size_limits():
    ranges = [{"offset": offset, "length": 10} for offset in (0, 10, 25, 35, 45, 100)]
    groups = coalesce_ranges(ranges, max_gap_bytes=5, max_read_bytes=45)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25, 35],
        [45],
        [100],
    ]


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        read_records(
            write_archives(create_df(spark, PAGE_SCHEMA, []), str(tmp_path))
        ).collect()
        == []
    )
    assert list(tmp_path.iterdir()) == []
