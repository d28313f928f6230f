"""Web archives stored as seekable Zstandard bundles, with an index from record id to frame and offset.

An archive is a folder containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Each task attempt writes
its own bundles, and only the attempt that Spark commits adds rows to the index. All reads go through the index,
so orphaned files from a lost executor are never read.

Executors access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3, GCS or Azure storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markledger.llm.frames import text_of
from markledger.llm.seekable import SeekableReader, SeekableWriter
from markledger.llm.warc_records import format_record, parse_record
from markledger.operators.joins import HotKeys, lookup
from markledger.sources import files
from markledger.sources.scratch import materialize

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to bigint, "
    "refers_to_record string, payload_bytes bigint, payload_digest string, payload binary"
)

# Number of adjacent frames read by one task, so that a large bundle is split across many tasks.
FRAMES_PER_READ = 16
BATCH_ROWS = 1024
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class BundleLayout:
    """Bundle size and compression settings. Larger frames compress better; smaller ones make point lookups cheaper."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3


class Archive:
    """Reader for an archive created by ``write_archive``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = files.qualify_path(spark, str(folder))
        self.index = spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self) -> DataFrame:
        """Read all records from the bundles. Revisit records have a payload size and digest but no ``payload``."""
        return self._read(self.index)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Fetch the records listed in the ``record_id`` column, reading only their frames. Unknown ids are ignored."""
        return self._read(
            lookup(
                self.index,
                record_ids.select("record_id").distinct(),
                "record_id",
                "left_semi",
            )
        )

    def pages(self) -> DataFrame:
        """Return the archived ``page_id``, ``url`` and ``html``, resolving each revisit to its original payload."""
        records = self.records()
        is_response = F.col("record_type") == "response"
        revisits = records.where(~is_response).select(
            "page_id", "url", F.col("refers_to_record").alias("record_id")
        )
        responses = records.where(is_response)
        revisits = materialize(revisits, "revisits")
        originals = (
            self.fetch(revisits)
            .select("record_id", "payload")
            .dropDuplicates(["record_id"])
        )
        columns = ["page_id", "url", F.col("payload").cast("string").alias("html")]
        return responses.select(*columns).union(
            lookup(revisits, originals, "record_id").select(*columns)
        )

    def _read(self, entries: DataFrame) -> DataFrame:
        folder = self.folder
        partitioned_entries = entries.repartition(
            "bundle", F.floor(F.col("frame") / FRAMES_PER_READ)
        )
        sorted_entries = partitioned_entries.sortWithinPartitions(
            "bundle", "frame", "offset"
        )
        return _map_partitions(
            sorted_entries, lambda rows: _read_records(rows, folder), RECORD_SCHEMA
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int | None = 0,
    layout: BundleLayout = BundleLayout(),
    captured_at: datetime | None = None,
) -> Archive:
    """Write one WARC record for each row of ``page_id``, ``url`` and ``html``. Other columns are ignored.

    Null html is stored as an empty payload, and payloads are never truncated. Invalid URL characters are
    percent-encoded; a null or empty URL is read back as null. Null ids sort lowest. Duplicate rows produce
    duplicate records, and empty input produces an empty index. Fails if the archive already exists.

    Args:
        min_revisit_bytes: Minimum payload size to deduplicate. Among pages with identical payloads, the one with
            the largest id is a ``response`` and the others are ``revisit`` records that refer to it. None
            disables deduplication.
        captured_at: Capture timestamp of the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, str(folder))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        text_of("html").cast("binary").alias("payload"),
    )
    records = _with_revisit_targets(payloads, min_revisit_bytes).select(
        "page_id",
        "url",
        "original",
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("payload_bytes"),
        F.when(F.col("original").isNull(), F.col("payload")).alias("payload"),
    )
    index = _map_partitions(
        records,
        lambda rows: _write_bundles(rows, folder, layout, warc_date),
        INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index")
    return Archive(spark, folder)


def _with_revisit_targets(
    payloads: DataFrame, min_revisit_bytes: int | None
) -> DataFrame:
    """Add ``original``, the page that each page duplicates, if any. Only digests are shuffled to find it."""
    page = F.struct("page_id", "url")
    if min_revisit_bytes is None:
        return payloads.withColumn("original", F.when(F.lit(False), page))

    # WARC digests use SHA-1, but colliding files exist on the web, so deduplicate on SHA-256.
    hashed = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = hashed.where(F.octet_length("payload") >= min_revisit_bytes)
    digests = materialize(eligible.select("content", page.alias("page")), "digests")
    groups = digests.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    )
    duplicates = materialize(
        groups.where(F.col("pages") > 1).drop("pages"), "repeated-payloads"
    )
    joined = lookup(
        hashed, duplicates, "content", "left", hot=HotKeys(digests, "content")
    )
    return joined.withColumn(
        "original", F.when(F.col("original") != page, F.col("original"))
    )


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    output_schema: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, batching by row count and payload size to limit memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), BATCH_ROWS)
        )
        buffer, buffered_bytes = [], 0
        for row in transform(
            chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        ):
            buffer.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if len(buffer) == BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def _resolve_bundle_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", f"{folder}/bundles"), safe=":/@")
    )


def _write_bundles(
    pages: Iterator[dict], folder: str, layout: BundleLayout, warc_date: str
) -> Iterator[dict]:
    file_system, path = _resolve_bundle_folder(folder)
    for first_page in pages:
        file_system.create_dir(path)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with file_system.open_output_stream(
            f"{path}/{bundle}", compression=None
        ) as sink:
            writer = SeekableWriter(sink, layout.frame_bytes, layout.level)
            for page in chain([first_page], pages):
                record_id, record = format_record(page, warc_date)
                frame, offset = writer.add(record)
                location = {
                    "bundle": bundle,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }
                yield {"record_id": record_id, "page_id": page["page_id"], **location}
                if sink.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def _read_records(entries: Iterator[dict], folder: str) -> Iterator[dict]:
    file_system, path = _resolve_bundle_folder(folder)
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with file_system.open_input_file(f"{path}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                for entry in frame_entries:
                    record = parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    if record["record_id"] != entry["record_id"]:
                        raise ValueError(
                            f"{bundle} does not hold {entry['record_id']} where the index says"
                        )
                    yield record
