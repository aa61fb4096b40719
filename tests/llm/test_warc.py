"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from adtally.errors import MissingInput, UnsafeOverwrite
from adtally.llm.warc import WarcSettings, read_warc, write_warc
from adtally.llm.warc_format import CorruptArchive, Page, encode_record, read_records
from tests.llm.support import create_df, inject_task_failures, with_conflicting_columns
from tests.support import assert_rows, collect_rows, stopped_before_release

SCHEMA = "page_id long, url string, html string"
SMALL_FILE_SETTINGS = WarcSettings(file_bytes=8000, shard_bytes=60_000)


@pytest.fixture(scope="module")
def crawl():
    rng = random.Random(4)
    page_ids = rng.sample(range(-(10**6), 10**6), 200)
    return [
        (
            n,
            f"https://example.org/{n}",
            "hot" * 400 if n % 3 == 0 else rng.randbytes(600).hex(),
        )
        for n in page_ids
    ]


def read_warc_files(archive_dir):
    return {
        file.name: file.read_bytes() for file in Path(archive_dir).glob("*.warc.gz")
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    header_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\x00"
    huge = "long" * 10**6
    rows = [
        (1, "a", large),
        (9, "b\r\nX: y", large),
        (9, "b\r\nX: y", large),
        (4, None, large),
        (None, "c", large),
    ]
    rows += [
        (2, "d", small),
        (3, "d", small),
        (5, "", None),
        (6, "é", ""),
        (7, "f", header_like),
        (8, "g", huge),
    ]
    archive_dir = str(tmp_path / "with space")
    write_warc(with_conflicting_columns(create_df(spark, SCHEMA, rows)), archive_dir)
    records = read_warc(spark, archive_dir).toArrow()

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 9, None) if page_id in (1, 4) else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_fields,
        )

    columns = "page_id payload_bytes payload_digest record_type refers_to payload"
    assert_rows(
        records,
        columns,
        [build_expected_row(page_id, html) for page_id, _, html in rows],
    )
    assert {(9, "b%0D%0AX:%20y"), (4, "urn:page:4"), (6, "é")} <= set(
        collect_rows(records, "page_id url")
    )
    page_id_by_record = dict(collect_rows(records, "record_id page_id"))
    assert len(page_id_by_record) == len(rows)
    lines = (
        b"".join(map(gzip.decompress, read_warc_files(archive_dir).values()))
        .decode()
        .split("\r\n")
    )
    assert [
        page_id_by_record[line.split(": ")[1]]
        for line in lines
        if line.startswith("WARC-Refers-To: ")
    ] == [9, 9]


def test_files_are_sorted_size_limited_and_deterministic(spark, crawl, tmp_path):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    manifest = (
        write_warc(create_df(spark, SCHEMA, crawl, 2), first_dir, SMALL_FILE_SETTINGS)
        .toArrow()
        .sort_by("file")
    )
    write_warc(
        inject_task_failures(create_df(spark, SCHEMA, crawl[::-1], 5)),
        second_dir,
        SMALL_FILE_SETTINGS,
    )
    files = read_warc_files(first_dir)
    assert files == read_warc_files(second_dir)

    expected_manifest = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert_rows(manifest, "file n_bytes sha256", expected_manifest)
    assert len(files) > len(set(manifest["shard"])) > 3
    assert 7000 < max(map(len, files.values())) <= 8000
    written_ids = [
        record.page_id
        for name in sorted(files)
        for record in read_records(io.BytesIO(files[name]))
    ]
    assert written_ids == sorted(page_id for page_id, _, _ in crawl)


def test_archive_requires_commit_and_rejects_overwrite_and_corruption(
    spark, crawl, output
):
    with stopped_before_release(), pytest.raises(InterruptedError):
        write_warc(create_df(spark, SCHEMA, crawl), output, SMALL_FILE_SETTINGS)
    with pytest.raises(MissingInput):
        read_warc(spark, output)

    pages_df = create_df(spark, SCHEMA, crawl[:3])
    [(file_name,)] = collect_rows(write_warc(pages_df, output), "file")
    assert read_warc(spark, output).count() == 3
    with pytest.raises(UnsafeOverwrite):
        write_warc(pages_df, output)

    # Corrupt the file so that its records are still valid but no longer match the manifest.
    Path(output, file_name).write_bytes(read_warc_files(output)[file_name] * 2)
    with pytest.raises(PySparkException, match="does not match the manifest"):
        read_warc(spark, output).count()


@pytest.mark.parametrize(
    "damage",
    [lambda raw: raw.replace(b"hello", b"jello"), lambda raw: raw[:-6], bytes.lower],
)
def test_rejects_corrupt_record(damage):
    page = Page(1, "u", b"hello", 5, hashlib.sha1(b"hello").hexdigest(), None, None)
    raw = gzip.decompress(encode_record(page, 0, "2020-01-01T00:00:00Z", 1))
    with pytest.raises(CorruptArchive):
        list(read_records(io.BytesIO(gzip.compress(damage(raw)))))


def test_handles_empty_input(spark, output):
    assert write_warc(create_df(spark, SCHEMA, []), output).count() == 0
    assert read_warc(spark, output).count() == 0
