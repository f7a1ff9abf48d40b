"""Write, index and read WARC web archives.

The index is a table with each record's file, offset, length, URL and payload digest. Select from it with any
filter or join, and `read_records` fetches only those byte ranges, coalescing nearby ranges into single reads.

Tasks open the archives with `pyarrow.fs`, so their folder must be accessible to all executors at the same
path: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardsieve.llm import warc_format
from cardsieve.llm.texts import BLOCK_BYTES, iter_block_slices
from cardsieve.operators.joins import lookup_join
from cardsieve.runtime import tuning
from cardsieve.runtime.scratch import materialize

INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    [
        *INDEX_SCHEMA,
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ],
)

_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    Attributes:
        min_revisit_bytes: Payloads smaller than this are not deduplicated.
        file_bytes: A task starts a new file once this size is reached.
        level: The gzip compression level.
    """

    min_revisit_bytes: int = 0
    file_bytes: int = 10**9
    level: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the index. Store it with the archives.

    Identical payloads are deduplicated: the page with the smallest id is written as a response record and the rest
    as revisit records that refer to it. Rows tied for the smallest id are all responses, as are pages whose group
    has only null ids. Null `html` becomes an empty payload and a missing URL becomes `about:blank`. Other columns
    are ignored.

    Each task attempt writes its own files, and the index references only those from successful attempts, so a
    lost executor can leave an orphaned file but never an incorrect index entry.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    # The format prescribes SHA-1, but that is vulnerable to collision attacks, so deduplicate on SHA-256.
    df = df.toDF("page_id", "url", "payload").withColumn(
        "identity", F.unhex(F.sha2("payload", 256))
    )

    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    payload_groups = df.where(
        F.octet_length("payload") >= settings.min_revisit_bytes
    ).groupBy("identity")
    originals = (
        payload_groups.agg(first_page.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    df = lookup_join(df, materialize(originals), ["identity"], "left")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return materialize(
        df.mapInArrow(
            partial(_write_files, folder, date, settings),
            from_arrow_schema(INDEX_SCHEMA),
        )
    )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index the `.warc.gz` files in a folder, including third-party ones. Each file is streamed once by one task."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files.select("path").mapInArrow(
        _index_files, from_arrow_schema(INDEX_SCHEMA)
    )


def read_records(
    index_df: DataFrame, max_gap_bytes: int = 2**16, max_read_bytes: int = 8 * 2**20
) -> DataFrame:
    """Fetch the record referenced by each row of `index_df`. A corrupt record fails the job.

    All columns except `path`, `offset` and `length` come from the record itself. A revisit has a null `payload`, the
    `payload_bytes` and `payload_digest` of the full payload, and the original response's page id in `refers_to`.

    Args:
        max_gap_bytes: Maximum gap between records that are fetched in one read.
        max_read_bytes: Maximum size of a read, unless a single record is larger.
    """
    ranges = index_df.select("path", "offset", "length")
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        tuning.task_slots(ranges.sparkSession),
        math.ceil(total_bytes / (16 * max_read_bytes)),
    )
    sorted_ranges = ranges.repartitionByRange(
        num_partitions, "path", "offset"
    ).sortWithinPartitions("path", "offset")
    return sorted_ranges.mapInArrow(
        partial(_read_ranges, max_gap_bytes, max_read_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )


def coalesce_ranges(
    ranges: Iterable[dict], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[dict]]:
    """Group nearby byte ranges into single reads. `ranges` must belong to one file and be sorted by `offset`."""
    group: list[dict] = []
    for entry in ranges:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap_bytes
            or _end_offset(entry) - group[0]["offset"] > max_read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (an unescaped URI) to a file system and a path within it."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file" and "/" not in scheme:
        return fs.FileSystem.from_uri(warc_format.encode_target_uri(path))
    return fs.LocalFileSystem(), "/" + rest.lstrip("/") if scheme == "file" else path


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if buffered_bytes >= BLOCK_BYTES or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _write_files(
    folder: str, date: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in iter_block_slices(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    for first_page in pages:
        yield from _to_record_batches(
            _write_file(folder, date, settings, chain([first_page], pages)),
            INDEX_SCHEMA,
        )


def _write_file(
    folder: str, date: str, settings: ArchiveSettings, pages: Iterator[dict]
) -> Iterator[dict]:
    """Write pages until the file reaches its size limit. It is renamed to its final path only once complete."""
    path = f"{folder.rstrip('/')}/pages-{uuid.uuid4().hex}.warc.gz"
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    with filesystem.open_output_stream(
        f"{fs_path}.open", compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        offset = 0
        for page in pages:
            fields, block = _build_page_record(page, date)
            length = stream.write(
                warc_format.encode_record(fields, block, settings.level)
            )
            yield _build_index_entry(
                path,
                offset,
                length,
                {name.lower(): value for name, value in fields.items()},
            )
            offset += length
            if offset >= settings.file_bytes:
                break
    filesystem.move(f"{fs_path}.open", fs_path)


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    original = page["original"]

    def build_record_id(target_page: dict) -> str:
        name = f"{target_page['page_id']} {target_page['url']} {page['identity'].hex()} {date}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{warc_format.compute_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original is None or original["page_id"] == page["page_id"]:
        return fields, http_header.encode() + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": warc_format.encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
        "WARC-Truncated": "length",
    }
    return fields | revisit_fields, http_header.encode()


def _int_or_none(value: object) -> int | None:
    return None if value is None else int(value)


def _build_index_entry(path: str, offset: int, length: int, fields: dict) -> dict:
    return {
        "path": path,
        "offset": offset,
        "length": length,
        "url": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
        "record_type": fields.get("warc-type"),
        "page_id": _int_or_none(fields.get("warc-page-id")),
    }


def _index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_index_entries(path: str) -> Iterator[dict]:
        filesystem, fs_path = _resolve_filesystem(path)
        with filesystem.open_input_stream(
            fs_path, compression=None, buffer_size=BLOCK_BYTES
        ) as stream:
            offset = 0
            for member in warc_format.iter_gzip_members(stream):
                yield _build_index_entry(
                    path, offset, len(member), warc_format.decode_record(member).fields
                )
                offset += len(member)

    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return _to_record_batches(
        chain.from_iterable(map(iter_index_entries, paths)), INDEX_SCHEMA
    )


def _read_ranges(
    max_gap_bytes: int, max_read_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    def iter_records(path: str, ranges: Iterable[dict]) -> Iterator[dict]:
        filesystem, fs_path = _resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as file:
            for group in coalesce_ranges(ranges, max_gap_bytes, max_read_bytes):
                start = group[0]["offset"]
                buffer = file.read_at(_end_offset(group[-1]) - start, start)
                for entry in group:
                    yield _decode_record_row(
                        entry,
                        buffer[entry["offset"] - start : _end_offset(entry) - start],
                    )

    by_file = groupby(
        (entry for batch in batches for entry in batch.to_pylist()), itemgetter("path")
    )
    return _to_record_batches(
        (row for path, ranges in by_file for row in iter_records(path, ranges)),
        RECORD_SCHEMA,
    )


def _decode_record_row(byte_range: dict, member: bytes) -> dict:
    record = warc_format.decode_record(member)
    row = _build_index_entry(**byte_range, fields=record.fields)
    if row["record_type"] == "revisit":
        refers_to = record.fields.get("warc-refers-to-page-id")
        size = record.http.get("content-length")
        return row | {
            "refers_to": _int_or_none(refers_to),
            "payload_bytes": _int_or_none(size),
        }
    payload = record.payload
    return row | {
        "payload_digest": warc_format.compute_digest(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }
