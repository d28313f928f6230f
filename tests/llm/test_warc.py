"""Tests for WARC archive round trips, file format and random access."""

import hashlib
import struct
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from markledger.llm.jobs import run_archive_round_trip
from markledger.llm.warc import Archive, BundleLayout, write_archive
from markledger.sources.inline import inline_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, with_clashing_columns

SMALL_LAYOUT = BundleLayout(frame_bytes=3000, bundle_bytes=6000)
# Synthetic payload that would break a reader that scans payloads for record boundaries.
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def make_pages_df(spark, rows):
    return inline_table(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def make_numbered_pages_df(spark, count):
    return make_pages_df(
        spark,
        [(i, f"https://example.org/{i}", f"<p>page {i}</p>") for i in range(count)],
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, RECORD_LIKE_PAYLOAD])
    ]
    rows += [
        rows[3],
        rows[12],
        (None, None, "a"),
        (None, None, "no id"),
        (99, None, "no address"),
    ]
    archive = write_archive(
        with_clashing_columns(make_pages_df(spark, rows)),
        tmp_path / "an archive",
        layout=SMALL_LAYOUT,
    )
    assert Counter(map(tuple, archive.pages().collect())) == Counter(
        (page_id, url, html or "") for page_id, url, html in rows
    )


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    archive = write_archive(
        make_pages_df(
            spark, [(1, "https://example.org/é x\r\nWARC-Type: revisit", "a")]
        ),
        tmp_path,
    )
    record = archive.records().first()
    assert (record.url, record.record_type) == (
        "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
        "response",
    )


@pytest.mark.parametrize(
    ("from_bytes", "revisits"),
    [(0, {1: 5, 2: 5, 3: 4}), (3, {3: 4}), (4, {}), (None, {})],
)
def test_deduplication_keeps_payload_on_largest_page_id(
    spark, tmp_path, from_bytes, revisits
):
    payloads = {1: None, 5: "", 2: "", 4: "éa", 3: "éa", 6: "ea"}
    pages_df = make_pages_df(
        spark, [(page_id, "u", html) for page_id, html in payloads.items()]
    )
    records = collect_by_id(
        write_archive(pages_df, tmp_path, from_bytes).records(), "page_id"
    )
    assert {
        page_id: row["refers_to"]
        for page_id, row in records.items()
        if row["record_type"] == "revisit"
    } == revisits
    for page_id, original_id in revisits.items():
        assert (
            records[page_id]["payload"] is None
            and records[page_id]["refers_to_record"]
            == records[original_id]["record_id"]
        )


def test_round_trip_job_deduplicates_skewed_payloads(spark, tmp_path, as_if_large):
    pages = [
        (page_id, "u", "the same" if page_id % 3 else f"page {page_id}")
        for page_id in range(3000)
    ]
    make_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    records_df = run_archive_round_trip(spark, str(tmp_path)).drop("record_id")
    assert sorted(map(tuple, records_df.collect())) == [
        (page_id, len(html), b32encode(hashlib.sha1(html.encode()).digest()).decode())
        + (("revisit", 2999) if page_id % 3 and page_id != 2999 else ("response", None))
        for page_id, _, html in pages
    ]


def test_bundles_are_valid_zstandard_with_seek_table(spark, tmp_path):
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    index = write_archive(
        make_numbered_pages_df(spark, 200),
        tmp_path,
        layout=SMALL_LAYOUT,
        captured_at=captured_at,
    ).index.collect()
    bundles = list((tmp_path / "bundles").iterdir())
    assert len(bundles) > 2
    for bundle in bundles:
        data = bundle.read_bytes()
        num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        table_offset = len(data) - 17 - 8 * num_frames
        assert (flags, magic, *struct.unpack_from("<II", data, table_offset)) == (
            0,
            0x8F92EAB1,
            0x184D2A5E,
            8 * num_frames + 9,
        )
        compressed_sizes, decompressed_sizes = zip(
            *struct.iter_unpack("<II", data[table_offset + 8 : -9])
        )
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        entries = [entry for entry in index if entry.bundle == bundle.name]
        assert (sum(compressed_sizes), sum(decompressed_sizes)) == (
            table_offset,
            sum(entry.length for entry in entries),
        )
        for entry in entries:
            record = content[sum(decompressed_sizes[: entry.frame]) + entry.offset :][
                : entry.length
            ].decode()
            assert record.startswith(
                f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{entry.record_id}>\r\n"
            )
            assert "WARC-Date: 2024-05-06T00:00:00Z" in record
            assert record.endswith(f"\r\n\r\n<p>page {entry.page_id}</p>\r\n\r\n")


def test_fetch_reads_only_required_frames_and_full_scan_detects_corruption(
    spark, tmp_path
):
    archive = write_archive(
        make_numbered_pages_df(spark, 60), tmp_path, layout=SMALL_LAYOUT
    )
    for bundle in (tmp_path / "bundles").iterdir():
        # Deliberately corrupt the first frame of each bundle.
        data = bundle.read_bytes()
        bundle.write_bytes(data[:100] + bytes(50) + data[150:])
    entries_df = archive.index.where(F.col("frame") == 1)
    requested_ids_df = entries_df.select("record_id").union(
        spark.createDataFrame([("unknown",), (None,)], "record_id string")
    )
    fetched = {
        record.page_id: record.payload
        for record in archive.fetch(requested_ids_df).collect()
    }
    assert fetched and fetched == {
        entry.page_id: f"<p>page {entry.page_id}</p>".encode()
        for entry in entries_df.collect()
    }
    with pytest.raises(PythonException):
        archive.records().collect()


def test_archive_ignores_failed_task_output_and_rejects_overwrite(spark, tmp_path):
    write_archive(make_numbered_pages_df(spark, 10), tmp_path)
    bundle = next((tmp_path / "bundles").iterdir())
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(
        bundle.read_bytes()[:-20]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archive(make_numbered_pages_df(spark, 3), tmp_path)
    assert Archive(spark, tmp_path).records().count() == 10


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), tmp_path).records().collect() == []
