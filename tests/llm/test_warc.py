"""Tests for WARC archives. All pages and URLs are synthetic."""

import hashlib
import io
import shutil
import uuid
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
import zstandard

from pairomics.llm import queries
from pairomics.llm.bundles import BundleLayout, BundleStore, to_arrow_uri
from pairomics.llm.seekable import FrameReader, FrameWriter
from pairomics.llm.warc import (
    REVISIT_PROFILE,
    find_corrupt_records,
    read_pages,
    read_records,
    write_archive,
)
from pairomics.settings import InvalidInput
from pairomics.sources.tables import table_path
from tests.helpers import make_arrow_table, frame, collect_rows
from tests.llm.corpora import run_duckdb_query, generate_text

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, text string, record string, doc_id string"
)
WARC_LIKE_PAYLOAD = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 3
EDGE_CASE_PAGES = [
    *(
        (n, f"http://example.org/{n}", generate_text(n % 70, 150), "x", "y", "z")
        for n in range(100, 300)
    ),
    *(
        (n, None, html)
        for n, html in enumerate([None, "", "é" * 49 + "a", "é" * 50] * 2)
    ),
    (-9, "http://example.org/a b\r\nWARC-Type: é", WARC_LIKE_PAYLOAD),
    (-9, "http://example.org/a b\r\nWARC-Type: é", WARC_LIKE_PAYLOAD),
    (None, "", WARC_LIKE_PAYLOAD),
    (50, "http://example.org/long", generate_text(0, 400_000)),
]


def expected_pages(pages):
    first_id_by_payload = {}
    for page_id, _, html, *_ in sorted(
        pages, key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        is_revisit = len(payload) >= 100 and payload in first_id_by_payload
        first_id = first_id_by_payload.setdefault(payload, page_id)
        yield page_id, payload, *(
            ("revisit", first_id) if is_revisit else ("response", None)
        )


def read_records_sequentially(path):
    """Stream a bundle's records in order without using frame offsets or the seek table."""
    stream = io.BufferedReader(zstandard.open(path))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        lines = iter(stream.readline, b"\r\n")
        headers = dict(line.decode("ascii").rstrip().split(": ", 1) for line in lines)
        block = stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"
        yield headers, block.split(b"\r\n\r\n", 1)[1]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive"
    layout = BundleLayout(frame_bytes=4000, bundle_bytes=5000)
    write_archive(
        frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES),
        path,
        100,
        datetime(2025, 1, 2, tzinfo=UTC),
        layout,
    )
    return path


def test_pages_round_trip_despite_partial_file_from_failed_task(spark, archive):
    (archive / "bundles" / "unfinished").write_bytes(b"cut off")
    rows = read_pages(spark, archive).collect()
    pages = (
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in rows
    )
    assert Counter(pages) == Counter(expected_pages(EDGE_CASE_PAGES))
    urls = {row.page_id: row.url for row in rows}
    assert urls[-9] == "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    assert (urls[0], urls[None], urls[100]) == (None, None, "http://example.org/100")


def test_bundles_decompress_to_valid_warc_with_standard_zstd_reader(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    records = {
        record[0]["WARC-Record-ID"]: record
        for bundle in bundles
        for record in read_records_sequentially(bundle)
    }
    assert len(bundles) > 8 and len(records) == len(EDGE_CASE_PAGES)
    for record_id, (headers, payload) in records.items():
        assert uuid.UUID(record_id.strip("<>")).version == 8
        assert headers["WARC-Date"] == "2025-01-02T00:00:00Z"
        if headers["WARC-Type"] == "revisit":
            assert (payload, headers["WARC-Profile"]) == (b"", REVISIT_PROFILE)
            payload = records[headers["WARC-Refers-To"]][1]
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )


def test_file_listing_excludes_duplicate_bundle_from_retried_task(spark, archive):
    (archive / "bundles" / "again").write_bytes(
        next(archive.glob("bundles/*.zst")).read_bytes()
    )
    files = collect_rows(BundleStore(spark, archive).files)
    assert all(
        len(list(read_records_sequentially(path))) == num_records
        for path, num_records in files
    )
    assert sum(num_records for _, num_records in files) == len(EDGE_CASE_PAGES)


def test_object_store_uris_are_converted_for_arrow():
    assert to_arrow_uri("s3a://bucket/a:b") == "s3://bucket/a:b"
    assert to_arrow_uri("hdfs://host:8020/s3a") == "hdfs://host:8020/s3a"


def test_reads_records_by_id_at_nonzero_frame_offsets(spark, archive):
    ids = (
        BundleStore(spark, archive)
        .index.filter("frame = 1 AND offset > 0")
        .select("record_id")
    )
    assert (
        sorted(collect_rows(read_records(spark, archive, ids), "record_id"))
        == sorted(collect_rows(ids))
        != []
    )


def test_frames_are_read_independently_and_corruption_is_detected():
    records = [generate_text(n, n % 40).encode() for n in range(100)]
    file = io.BytesIO()
    writer = FrameWriter(file, frame_bytes=200, level=3)
    locations = [writer.add(record) for record in records]
    writer.finish()
    # The first frame is deliberately corrupted.
    file.getbuffer()[20] ^= 0xFF
    reader = FrameReader(file)
    assert len(reader) == locations[-1][0] + 1
    for record, (frame_index, offset) in zip(records, locations):
        assert (
            frame_index == 0
            or reader.frame(frame_index)[offset : offset + len(record)] == record
        )
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    for length in (0, 5, -1):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(io.BytesIO(file.getvalue()[:length]))


def test_intact_and_empty_archives_have_no_corrupt_records(spark, archive, tmp_path):
    write_archive(frame(spark, PAGES_SCHEMA, []), tmp_path / "empty")
    assert (
        collect_rows(find_corrupt_records(spark, archive))
        == collect_rows(find_corrupt_records(spark, tmp_path / "empty"))
        == []
    )


def test_corrupt_records_are_reported_and_intact_pages_remain_readable(
    spark, archive, tmp_path
):
    index = pq.read_table(archive / "index").to_pylist()
    refers_to = {
        headers["WARC-Record-ID"]: headers.get("WARC-Refers-To")
        for bundle in archive.glob("bundles/*.warc.zst")
        for headers, _ in read_records_sequentially(bundle)
    }
    referenced_entries = (
        entry for entry in index if entry["record_id"] in refers_to.values()
    )
    missing, truncated, bit_flipped, *_ = sorted(
        {entry["bundle"] for entry in referenced_entries if entry["frame"] == 0}
    )
    # Deliberately corrupt a copy of the archive.
    corrupt_archive = shutil.copytree(
        archive, tmp_path / "copy", ignore=shutil.ignore_patterns(missing)
    )
    (corrupt_archive / "bundles" / truncated).write_bytes(
        (archive / "bundles" / truncated).read_bytes()[:-3]
    )
    data = bytearray((archive / "bundles" / bit_flipped).read_bytes())
    data[40] ^= 0xFF
    (corrupt_archive / "bundles" / bit_flipped).write_bytes(data)

    def get_expected_problem(entry):
        if (entry["bundle"], entry["frame"]) == (bit_flipped, 0):
            return "bad_frame"
        return {missing: "missing_bundle", truncated: "bad_seek_table"}.get(
            entry["bundle"]
        )

    unreadable = {
        entry["record_id"]: get_expected_problem(entry)
        for entry in index
        if get_expected_problem(entry)
    }
    expected = {
        record_id: "lost_original"
        for record_id in refers_to
        if refers_to[record_id] in unreadable
    } | unreadable
    assert len(set(expected.values())) == 4
    corrupt_df = find_corrupt_records(spark, corrupt_archive)
    assert sorted(collect_rows(corrupt_df, "record_id", "problem")) == sorted(
        expected.items()
    )
    intact_df = BundleStore(spark, corrupt_archive).index.join(
        corrupt_df, "record_id", "left_anti"
    )
    before = dict(collect_rows(read_pages(spark, archive), "record_id", "payload"))
    after = dict(
        collect_rows(
            read_pages(spark, corrupt_archive, intact_df), "record_id", "payload"
        )
    )
    assert after == {
        record_id: payload
        for record_id, payload in before.items()
        if record_id not in expected
    }


def test_rejects_overwriting_existing_archive(spark, archive):
    with pytest.raises(InvalidInput):
        write_archive(frame(spark, PAGES_SCHEMA, []), archive)


def test_query_reports_every_page_and_handles_empty_input(spark, sample_dir, tmp_path):
    pages = zip(*pq.read_table(table_path(sample_dir, "pages")).to_pydict().values())
    expected = [
        (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_metadata)
        for page_id, payload, *record_metadata in expected_pages(pages)
    ]
    assert sorted(collect_rows(queries.archived_pages(spark, sample_dir))) == expected
    assert (
        sorted(run_duckdb_query(queries.ARCHIVED_PAGES_SQL, sample_dir, "pages"))
        == expected
    )
    pq.write_table(make_arrow_table(PAGES_SCHEMA, []), tmp_path / "pages.parquet")
    assert collect_rows(queries.archived_pages(spark, str(tmp_path))) == []
