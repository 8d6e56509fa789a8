"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles.

    <path>/bundles/<name>.warc.zst    whole records in independent frames, then a seek table
    <path>/index/                     Parquet: record id -> bundle, frame, offset in frame, length

Each task writes its own bundles. Only bundles listed in the index belong to the archive, and Spark
commits the index, so orphan files from failed or retried tasks are never read.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ultralake.llm.seekable import FrameReader, FrameWriter
from ultralake.operators.relational import build_lookup
from ultralake.sources import files

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_frames: int = 1024,
) -> DataFrame:
    """Write a new archive with one record per (`page_id`, `url`, `html`) row and return its index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the highest page id (nulls first) is
    stored as a response and the rest as revisits of it. Null html becomes an empty payload, a null
    url or id omits that header, and spaces and control characters in urls are percent-encoded.
    Rows identical in all three columns count as one capture and are all written with one record id.
    Records never span frames: a frame ends with the record that fills it. Other columns are ignored.
    """
    spark = pages.sparkSession
    files.make_folder(spark, f"{path}/bundles")
    bundles_uri = files.to_arrow_path(spark, f"{path}/bundles")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(bundles_uri)
        frames = _build_frames(_iter_rows(batches), warc_date, frame_bytes)
        for first_frame in frames:
            bundle = f"{uuid4().hex}.warc.zst"
            with fs.open_output_stream(f"{root}/{bundle}", compression=None) as stream:
                writer = FrameWriter(stream)
                for content, entries in chain(
                    [first_frame], islice(frames, bundle_frames - 1)
                ):
                    location = {"bundle": bundle, "frame": writer.add(content)}
                    yield pa.RecordBatch.from_pylist(
                        [entry | location for entry in entries], INDEX_SCHEMA
                    )
                writer.finish()

    index = _build_captures(pages, min_revisit_bytes).mapInArrow(
        write_bundles, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's location: `bundle`, `frame`, and `offset` and `length` in the frame."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the indexed bundles. Revisit records have an empty payload."""
    bundles_uri = files.to_arrow_path(spark, f"{path}/bundles")

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(bundles_uri)
        for row in _iter_rows(batches):
            with fs.open_input_file(f"{root}/{row['bundle']}") as file:
                reader = FrameReader(file)
                for frame in range(len(reader)):
                    yield pa.RecordBatch.from_pylist(
                        list(_parse_records(reader.read(frame))), RECORD_SCHEMA
                    )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bundles = (
        read_index(spark, path).select("bundle").distinct().repartition(n_partitions)
    )
    return bundles.mapInArrow(read_bundles, from_arrow_schema(RECORD_SCHEMA))


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Fetch records by `record_id`, reading only the frames that contain them."""
    spark = record_ids.sparkSession
    bundles_uri = files.to_arrow_path(spark, f"{path}/bundles")

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(bundles_uri)
        for bundle, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with fs.open_input_file(f"{root}/{bundle}") as file:
                reader = FrameReader(file)
                for frame, entries in groupby(bundle_entries, itemgetter("frame")):
                    content = reader.read(frame)
                    records = [
                        next(_parse_records(content, entry["offset"]))
                        for entry in entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    locations = read_index(spark, path).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    locations = locations.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return locations.mapInArrow(read_records, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's full payload size and SHA-1, plus the original page id for revisits.

    `records` must have the columns returned by `measure_payloads`.
    """
    payload_info = struct("page_id", "payload_bytes", "payload_digest")
    responses = records.where(col("record_type") == "response")
    originals = build_lookup(
        responses, ["record_id"], F.max(payload_info).alias("original")
    )
    original_id = coalesce("refers_to_record", "record_id")
    resolved = records.withColumn("record_id", original_id).join(
        originals, "record_id", "left"
    )
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def measure_payloads(records: DataFrame) -> DataFrame:
    """Replace `payload` with its size (`payload_bytes`) and SHA-1 (`payload_digest`)."""
    size = octet_length("payload").cast("long")
    digest = sha1("payload")
    return records.withColumns({"payload_bytes": size, "payload_digest": digest}).drop(
        "payload"
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    capture_hash = md5(to_json(struct("page_id", "url", "digest")))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(capture_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record id and, for revisits, the id of the `original` record."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    ).withColumn("record_id", _record_id())
    duplicates = build_lookup(
        captures.where(octet_length("payload") >= min_revisit_bytes),
        ["digest"],
        F.max(struct("page_id", "record_id")).alias("last"),
        count("*").alias("copies"),
    ).where(col("copies") > 1)
    original_id = nullif(col("last.record_id"), col("record_id")).alias("original")
    return captures.join(duplicates, "digest", "left").select(
        *captures.columns, original_id
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _build_frames(
    captures: Iterable[dict], warc_date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Yield each frame's uncompressed content and the index entries for its records."""
    content, entries = bytearray(), []
    for capture in captures:
        record = _serialize_record(capture, warc_date)
        ids = {"record_id": capture["record_id"], "page_id": capture["page_id"]}
        entries.append(ids | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield bytes(content), entries
            content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


def _serialize_record(capture: dict, warc_date: str) -> bytes:
    url = capture["url"]
    original_id = capture["original"]
    payload = capture["payload"]
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if original_id else payload)
    )
    digest = base64.b32encode(bytes.fromhex(capture["digest"])).decode()
    headers = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": original_id,
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_records(content: bytes, offset: int = 0) -> Iterator[dict]:
    """Parse the records in a frame, starting at byte `offset`."""
    while offset < len(content):
        header_end = content.index(_BLANK_LINE, offset)
        _, *lines = content[offset:header_end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(headers["Content-Length"])
        yield {
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
            "url": headers.get("WARC-Target-URI"),
            "refers_to_record": headers.get("WARC-Refers-To"),
            "payload": content[block_start:block_end].partition(_BLANK_LINE)[2],
        }
        offset = block_end + len(_BLANK_LINE)
