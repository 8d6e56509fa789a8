import hashlib
import io
from collections import Counter

import pytest
import zstandard

from tests.llm.support import row_multiset, random_text, table
from ultralake.llm import jobs, warc
from ultralake.llm.seekable import FrameReader, FrameWriter

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, one of which contains WARC record delimiters.
ROWS = [
    *[
        (page_id, f"https://example.org/{page_id}", random_text(80, page_id))
        for page_id in range(40)
    ],
    *[
        (page_id, "https://example.org/copy", "é" * 500)
        for page_id in (100, 102, 101, None)
    ],
    *[(page_id, "https://example.org/small", "x" * 999) for page_id in (110, 111)],
    *[(120, "https://example.org/twice", "y" * 2000)] * 2,
    (130, None, None),
    (131, "", ""),
    (
        132,
        "https://example.org/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (133, "https://example.org/long", random_text(100_000, 1)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    warc.write_archive(
        table(spark, ROWS, PAGES_SCHEMA), str(folder), frame_bytes=3000, bundle_frames=4
    )
    return folder


def test_round_trip_preserves_payloads_and_resolves_revisits(spark, archive):
    records_df = warc.measure_payloads(warc.read_archive(spark, str(archive)))

    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 102) if page_id in (100, 101, None) else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ] += 1
    assert row_multiset(warc.resolve_revisits(records_df)) == expected


def test_fetches_individual_records_by_index(spark, archive):
    index_df = warc.read_index(spark, str(archive)).filter(
        "page_id IN (7, 130, 131, 132)"
    )

    fetched = warc.fetch_records(index_df, str(archive)).orderBy("page_id").collect()

    assert [(row.page_id, row.url, row.payload.decode()) for row in fetched] == [
        ROWS[7],
        (130, None, ""),
        (131, "", ""),
        (132, "https://example.org/a%20b%0D%0AWARC-Type:%20x", ROWS[-2][2]),
    ]


def test_bundles_are_valid_zstandard_with_frame_relative_offsets(spark, archive):
    index = warc.read_index(spark, str(archive)).orderBy("frame", "offset").collect()

    for path in (archive / "bundles").iterdir():
        reader = FrameReader(io.BytesIO(path.read_bytes()))
        entries = [entry for entry in index if entry.bundle == path.name]
        records = [
            reader.read(e.frame)[e.offset : e.offset + e.length] for e in entries
        ]
        stream = zstandard.ZstdDecompressor().stream_reader(
            path.read_bytes(), read_across_frames=True
        )
        assert stream.read() == b"".join(records)
        assert all(record.startswith(b"WARC/1.1\r\n") for record in records)
        assert len(reader) <= 4
    assert (
        len({entry.bundle for entry in index}) > 1
        and max(entry.offset for entry in index) > 0
    )


def test_ignores_orphaned_bundle_from_failed_task(spark, tmp_path):
    warc.write_archive(table(spark, ROWS[:3], PAGES_SCHEMA), str(tmp_path))
    (tmp_path / "bundles/unfinished.warc.zst").write_bytes(b"made-up remains")

    assert warc.read_archive(spark, str(tmp_path)).count() == 3


def test_frame_reader_rejects_corrupt_or_truncated_data():
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    writer.add(b"first frame")
    writer.add(b"second frame")
    writer.finish()
    reader = FrameReader(io.BytesIO(stream.getvalue().replace(b"first", b"frist")))

    assert reader.read(1) == b"second frame"
    with pytest.raises(ValueError, match="damaged"):
        reader.read(0)
    for truncated in (stream.getvalue()[:-2], b""):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(io.BytesIO(truncated))


def test_empty_table_produces_empty_archive(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))

    assert jobs.archive_round_trip(spark, str(tmp_path)).count() == 0
