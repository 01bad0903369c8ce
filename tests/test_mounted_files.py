"""Tests that listing and reading mounted files in tasks matches Spark's built-in readers.

All files are synthetic, and some are deliberately corrupt.
"""

import bz2
import gzip
import os
import zlib

import pytest

from footfall.sinks.files import write_text
from footfall.sources import mounted
from footfall.sources.landing import list_files
from footfall.sources.response_files import list_responses, read_responses
from tests.support import rows


def test_multi_pass_walk_matches_spark_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mounted, "_FOUND_PER_PATH", 2)
    root = tmp_path / "landing [100% a+b]"
    visible_files = [
        *(f"flat/{n}.json" for n in range(9)),
        "a/b%3A/é/d/e/f.json",
        "_day=1/_n=2.json",
    ]
    for name in [
        *visible_files,
        ".hidden/0.json",
        "_temporary/0.json",
        "a/_SUCCESS",
        "a/1.json._COPYING_",
    ]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("{}")
    (root / "empty.json").touch()
    (root / os.fsdecode(b"\xff.json")).write_text("{}")
    for link, target in {
        "linked": "_day=1",
        "dangling": "nowhere",
        "loop": "loop",
    }.items():
        (root / link).symlink_to(target)
    listing = rows(mounted.walk_files(spark, str(root)))
    assert listing == rows(list_files(spark, str(root)))
    assert len(listing) == len(visible_files) + 1


def test_walk_distinguishes_missing_directory_from_empty_directory(spark, tmp_path):
    assert mounted.walk_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="FileNotFoundError"):
        mounted.walk_files(spark, str(tmp_path / "unmounted"))


def test_responses_match_between_mounted_and_other_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(mounted, "_BATCH_BYTES", 20)
    monkeypatch.setattr("footfall.sources.landing.FILES_AT_ONCE", 12)
    folder = tmp_path / "feed=email/kind=campaigns/fetched_at=2021-04-01"
    body = b'{"data":\r\n[]}'
    compressed = gzip.compress(body)
    valid_files = {
        "plain.json": body,
        "whole.json.gz": compressed,
        "members.json.gz": gzip.compress(body[:4]) + gzip.compress(body[4:]),
        "other.json.bz2": bz2.compress(body),
        "other.json.deflate": zlib.compress(body),
        "checked.json": body,
    }
    corrupt_files = {
        "bytes.json": b'{"data": "\xff"}',
        "cut.json.gz": compressed[:-3],
        "wrong-sum.json.gz": compressed[:-8] + bytes(4) + compressed[-4:],
        "padded.json.gz": compressed + bytes(20),
        "plain.json.gz": body,
        "nothing.json.gz": gzip.compress(b""),
        "altered.json": body.replace(b"data", b"date"),
    }
    for name in ("checked.json", "altered.json"):
        write_text(spark, str(folder / name), body.decode())
    for name, content in (valid_files | corrupt_files).items():
        (folder / name).write_bytes(content)

    def load_responses():
        return read_responses(list_responses(spark, str(tmp_path)), str(tmp_path))

    mounted_df = load_responses()
    valid_rows = rows(mounted_df.filter("defect IS NULL"), "file", "body")
    assert valid_rows == [
        (f"file:{folder}/{name}", body.decode()) for name in sorted(valid_files)
    ]
    monkeypatch.setattr("footfall.sources.response_files.is_mounted", lambda *_: False)
    assert rows(mounted_df) == rows(load_responses(), *mounted_df.columns)
