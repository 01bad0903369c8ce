"""Tests that WARC archives round-trip and each record belongs to exactly one byte range."""

import gzip
import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from footfall.llm.corpus import SCHEMAS
from footfall.llm.jobs import archived_pages
from footfall.llm.warc import read_archives, resolve_revisits, write_archives
from footfall.llm.warc_format import ArchiveReader, encode_page_record
from footfall.sources.tables import Inputs
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows

DATE = "2021-04-10T00:00:00Z"

# Synthetic pages, some of which contain text that looks like WARC syntax.
PAGES = [
    *(
        (page_id, f"http://a.example/{page_id}", "é" * 50)
        for page_id in (9, 3, 3, 5, None)
    ),
    (10, None, "x" * 99),
    (11, "", "x" * 99),
    (12, "http://a.example/ b\r\nWARC-Type: revisit", None),
    (13, "http://a.example/😀", ""),
    (
        14,
        "http://a.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08",
    ),
    (-15, "http://a.example/long", random_text(1, 200_000)),
]


def make_gzip_member(page_id: int, payload: bytes) -> bytes:
    return encode_page_record(page_id, "http://a.example/", payload, None, DATE)


def read_in_ranges(content: bytes, size: int) -> list[tuple[int, str | None]]:
    reader = ArchiveReader(pa.BufferReader(content))
    records = (
        r
        for start in range(0, len(content), size)
        for r in reader.records(start, start + size)
    )
    return [(offset, record and record.fields["page-id"]) for offset, record in records]


def expected_listing(pages: list[tuple]) -> list[tuple]:
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            i
            for i, _, other in pages
            if (other or "") == (html or "") and i is not None
        )
        is_revisit = len(payload) >= 100 and canonical_id != page_id
        record_fields = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    return expected


def test_sample_pages_round_trip(spark, sample_dir):
    pages = [
        tuple(p.values())
        for p in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert_same_rows(archived_pages(spark, sample_dir), expected_listing(pages))


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark):
    inputs = Inputs("", {"pages": make_df(spark, SCHEMAS["pages"], PAGES)})
    assert_same_rows(archived_pages(spark, inputs), expected_listing(PAGES))


def test_small_files_and_ranges_round_trip_with_or_without_manifest(spark, tmp_path):
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], PAGES)
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path), file_bytes=1000)
    files = list(tmp_path.glob("archives/*"))
    assert len(files) > 2 and all(
        gzip.decompress(f.read_bytes())[:8] == b"WARC/1.1" for f in files
    )
    expected = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    records_df = resolve_revisits(
        read_archives(spark, f"{tmp_path}/archives", range_bytes=20_000)
    )
    assert_same_rows(records_df.select("page_id", "payload"), expected)

    (tmp_path / "archives" / "failed-attempt.warc.gz").write_bytes(
        make_gzip_member(99, b"never listed")
    )
    assert read_archives(spark, str(tmp_path)).count() == len(PAGES)


@pytest.mark.parametrize("size", [1, 7, 300, 1000, 10**6])
def test_each_record_is_read_once_for_any_range_size(size):
    members = [make_gzip_member(i, random_text(i, 10 * i).encode()) for i in range(12)]
    expected = [(sum(map(len, members[:i])), str(i)) for i in range(12)]
    assert read_in_ranges(b"".join(members), size) == expected


@pytest.mark.parametrize("size", [5000, 70_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(size):
    inner_members = [
        make_gzip_member(100 + i, random.Random(i).randbytes(3000)) for i in range(60)
    ]
    outer_member = make_gzip_member(1, b"".join(inner_members))
    assert any(member in outer_member for member in inner_members)
    content = (
        make_gzip_member(0, b"first") + outer_member + make_gzip_member(2, b"last")
    )
    assert [page_id for _, page_id in read_in_ranges(content, size)] == ["0", "1", "2"]


@pytest.mark.parametrize("size", [100, 900, 10**6])
def test_corrupt_record_is_reported_once_without_losing_other_records(size):
    members = [make_gzip_member(i, random_text(i, 40).encode()) for i in range(9)]
    # Deliberately corrupt one gzip member by truncating it.
    members[4] = members[4][:-20]
    page_ids = [page_id for _, page_id in read_in_ranges(b"".join(members), size)]
    assert page_ids == ["0", "1", "2", "3", None, "5", "6", "7", "8"]


def test_corrupt_record_raises_unless_keep_damaged_is_set(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(1, b"whole") + make_gzip_member(2, b"cut on purpose")[:-9]
    )
    with pytest.raises(PythonException, match="damaged at byte"):
        read_archives(spark, str(tmp_path)).collect()
    records_df = read_archives(spark, str(tmp_path), keep_damaged=True)
    assert rows(records_df, "page_id", "record_type") == [
        (1, "response"),
        (None, "damaged"),
    ]


def test_empty_input_produces_no_records(spark):
    inputs = Inputs("", {"pages": make_df(spark, SCHEMAS["pages"], [])})
    assert rows(archived_pages(spark, inputs)) == []
