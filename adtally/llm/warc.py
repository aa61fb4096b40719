"""Read and write web pages as a sharded WARC archive.

Pages are range-partitioned by `page_id`. One task sorts each shard and writes it to files that roll over at a
compressed size limit. Shard bounds, file names, headers and bytes depend only on the rows and settings, not on the
cluster or the input partitioning, so task retries are idempotent.

Each file is written to a temporary path and renamed on completion. The archive is committed by a marker that points
to its manifest. Readers open only the files in that manifest, so they never see partial output from failed tasks.
Tasks access the folder through `pyarrow.fs`, which supports local and mounted paths, HDFS, S3, GCS and Azure.
"""

import hashlib
import io
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType

from adtally.errors import MissingInput, UnsafeOverwrite
from adtally.functions.ranges import range_index
from adtally.llm.bloom import BloomFilter
from adtally.llm.tasks import ship_package
from adtally.llm.warc_format import CorruptArchive, Page, encode_record, read_records
from adtally.operators.skew import join_dimension
from adtally.sources.files import Location
from adtally.sources.scratch import pin, short_lived_pins

COMMIT_MARKER = "_COMMITTED"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_HEADER_BYTES = 500
_MIN_SHARD_BYTES = 2**20
_MAX_SHARDS = 2**17
_SAMPLES_PER_SHARD = 32
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class WarcSettings:
    # Maximum compressed file size before rollover. A record that exceeds it gets its own file.
    file_bytes: int = 10**9
    # Target uncompressed bytes sorted and written per task. Shards grow beyond this at the cap of 131,072 shards.
    shard_bytes: int = 4 * 2**30
    # Minimum shard count, so small inputs are still written in parallel, provided each shard gets at least 1 MiB.
    min_shards: int = 32
    # Minimum payload size to deduplicate. Smaller payloads are cheaper to store again than to reference.
    min_revisit_bytes: int = 1000
    # The WARC-Date of every record, since pages have no capture timestamp.
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 4


class _GzipMember(NamedTuple):
    """A compressed record and its destination file."""

    shard: int
    file: str
    page_id: int | None
    content: bytes


@short_lived_pins()
def write_warc(
    pages: DataFrame, folder: str, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return the file manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is written as a response and the
    rest as revisits of it. A null `html` becomes an empty payload. A null or empty `url` becomes `urn:page:<id>`, and
    whitespace in URLs is percent-encoded. Pages with a null id sort first and are always responses. Duplicate rows
    are all written, each with a unique record id. Other columns are ignored, and empty input produces an archive
    with no files. Raises `UnsafeOverwrite` if the folder already contains an archive.
    """
    spark = pages.sparkSession
    root = Location(spark, folder)
    if (root / COMMIT_MARKER).exists():
        raise UnsafeOverwrite(f"{root.uri} already holds an archive")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
        # SHA-1 is vulnerable to collision attacks, so use SHA-256 as the deduplication key.
        F.unhex(F.sha2(payload, 256)).alias("identity"),
    )
    index = pin(hashed_pages.select("page_id", "url", "payload_bytes", "identity"))
    bounds = _compute_shard_bounds(index, settings)
    records = _mark_revisits(hashed_pages, index, settings.min_revisit_bytes)
    shard = range_index(
        list(map(str, bounds)), LongType(), lambda bound: bound <= F.col("page_id")
    )
    ordered = records.select(shard.alias("shard"), *Page._fields).repartitionById(
        len(bounds) + 1, "shard"
    )
    ordered = ordered.sortWithinPartitions(
        "page_id", "payload_digest", F.desc_nulls_last("url")
    )

    ship_package(spark)
    uri = root.uri
    manifest_path = f"_manifest-{uuid.uuid4().hex}/files"
    manifest = ordered.mapInArrow(
        lambda batches: _write_files(batches, uri, settings),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )
    manifest.write.parquet((root / manifest_path).uri)
    if not (root / COMMIT_MARKER).create_text(manifest_path):
        raise UnsafeOverwrite(f"another job has committed an archive in {root.uri}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, shard, record count, size, SHA-256 and page id range."""
    root = Location(spark, folder)
    if not (root / COMMIT_MARKER).exists():
        raise MissingInput(f"{root.uri} holds no committed archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        (root / (root / COMMIT_MARKER).read_text()).uri
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record in an archive, along with its source `file`. Revisit records have a null `payload`.

    Files are streamed. The read fails if a record does not match its digests or a file its manifest checksum.
    """
    ship_package(spark)
    uri = Location(spark, folder).uri
    files = read_manifest(spark, folder).select("file", "sha256")
    repartitioned = files.repartitionByRange(
        max(1, min(files.count(), _MAX_SHARDS)), "file"
    )
    return repartitioned.mapInArrow(
        lambda batches: _read_files(batches, uri), from_arrow_schema(_RECORD_SCHEMA)
    )


def _compute_shard_bounds(index: DataFrame, settings: WarcSettings) -> list[int]:
    """Return the starting page id of each shard after the first, so that shards are roughly equal in bytes.

    Spark's range partitioner samples differently on every run. This samples deterministically by page id hash,
    with probability proportional to page size.
    """
    weight = F.col("payload_bytes") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 1
    n_shards = max(
        math.ceil(total_bytes / settings.shard_bytes),
        min(settings.min_shards, total_bytes // _MIN_SHARD_BYTES),
    )
    n_shards = min(n_shards, _MAX_SHARDS)
    bytes_per_sample = max(1, total_bytes // (n_shards * _SAMPLES_PER_SHARD))
    sampled = index.where(
        F.pmod(F.xxhash64("page_id"), F.lit(bytes_per_sample)) < weight
    )
    ids = (
        sampled.select("page_id")
        .dropna()
        .distinct()
        .toArrow()["page_id"]
        .sort()
        .to_numpy()
    )
    return (
        sorted({int(ids[shard * len(ids) // n_shards]) for shard in range(1, n_shards)})
        if len(ids)
        else []
    )


def _mark_revisits(pages: DataFrame, index: DataFrame, min_bytes: int) -> DataFrame:
    """Mark duplicate pages as revisits and null their payloads. A Bloom filter avoids shuffling the other pages."""
    eligible = index.where(
        (F.col("payload_bytes") >= min_bytes) & F.isnotnull("page_id")
    )
    canonical = eligible.groupBy("identity").agg(
        F.max(F.struct("page_id", "url")).alias("holder"), F.count("*")
    )
    canonical = pin(canonical.where(F.col("count(1)") > 1).select("identity", "holder"))
    duplicate_ids = pin(
        join_dimension(eligible, canonical, ["identity"], "inner")
        .where("page_id < holder.page_id")
        .select("page_id")
    )

    candidates, responses = BloomFilter.build(duplicate_ids, F.col("page_id")).split(
        pages, "page_id"
    )
    is_revisit = F.col("page_id") < F.col("holder.page_id")
    marked = join_dimension(
        candidates, canonical, ["identity"], keyed_like=eligible
    ).withColumns(
        {
            "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
            "refers_to": F.when(is_revisit, F.col("holder.page_id")),
            "refers_to_url": F.when(is_revisit, F.col("holder.url")),
        }
    )
    return marked.drop("holder").unionByName(responses, allowMissingColumns=True)


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, settings: WarcSettings
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _open_folder(uri)
    filesystem.create_dir(folder)
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for name, members in groupby(
        _encode_with_rollover(rows, settings), lambda member: member.file
    ):
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
        digest = hashlib.sha256()
        entry = {"file": name, "n_records": 0}
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as output:
            for member in members:
                output.write(member.content)
                digest.update(member.content)
                entry.setdefault("first_page_id", member.page_id)
                entry["n_records"] += 1
            entry |= {
                "shard": member.shard,
                "last_page_id": member.page_id,
                "n_bytes": output.tell(),
            }
        filesystem.move(temp_path, f"{folder}/{name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"sha256": digest.hexdigest()}], _MANIFEST_SCHEMA
        )


def _encode_with_rollover(
    rows: Iterable[tuple], settings: WarcSettings
) -> Iterator[_GzipMember]:
    """Encode sorted rows as gzip members, rolling over to a new file when the size limit would be exceeded."""
    for shard, shard_rows in groupby(rows, lambda row: row[0]):
        file_index = file_size = 0
        pages = (Page(*row[1:]) for row in shard_rows)
        for _, duplicates in groupby(
            pages, lambda page: (page.page_id, page.payload_digest)
        ):
            for occurrence, page in enumerate(duplicates):
                content = encode_record(
                    page, occurrence, settings.date, settings.compression_level
                )
                if file_size and file_size + len(content) > settings.file_bytes:
                    file_index, file_size = file_index + 1, 0
                file_size += len(content)
                yield _GzipMember(
                    shard,
                    f"pages-{shard:06d}-{file_index:05d}.warc.gz",
                    page.page_id,
                    content,
                )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _open_folder(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, size = [], 0
        with filesystem.open_input_stream(
            f"{folder}/{entry['file']}", compression=None
        ) as raw_stream:
            stream = _HashingReader(raw_stream)
            for record in read_records(stream):
                rows.append(record._asdict() | {"file": entry["file"]})
                size += len(record.payload or b"") + _HEADER_BYTES
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, size = [], 0
        if stream.digest.hexdigest() != entry["sha256"]:
            raise CorruptArchive(f"{entry['file']} does not match the manifest")
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


class _HashingReader(io.RawIOBase):
    """A stream wrapper that computes the SHA-256 of all bytes read."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self.digest = hashlib.sha256()

    def read(self, size: int = -1) -> bytes:
        content = self._source.read(None if size < 0 else size)
        self.digest.update(content)
        return content


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path. Hadoop leaves paths unescaped and uses `s3a` for S3."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(
        "s3" + uri.removeprefix(scheme) if scheme == "s3a" else uri
    )
