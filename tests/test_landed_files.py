"""Tests for ingesting landed feed files. All data is synthetic and some is intentionally corrupt."""

import gzip
import json
import os
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from footfall.cli import main
from footfall.jobs.landed.ingest import (
    load_attribution_files,
    load_response_files,
)
from footfall.plans.target import LoadAbortedError
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.warehouse import read_warehouse_table
from footfall.sql_definitions import definition
from tests.support import list_data_files, day, parse_timestamp, rows, stopping

KEY_HEADER = "date,tracker_token,network,campaign,adgroup,creative,region,os_name"
TRAFFIC_HEADER = f"{KEY_HEADER},clicks,installs,sessions"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing [100% a+b]"


def write_landing_file(path: Path, content: str | bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def write_manifest(landing: Path, name: str, file_id: int, **facts) -> None:
    defaults = {
        "feed": "email",
        "kind": "campaigns",
        "fetched_at": "2021-04-01T10:00:00",
    }
    entry = {"file": name, "file_id": file_id, **defaults, **facts}
    write_landing_file(
        landing / f"{entry['feed']}-{file_id}.jsonl", json.dumps(entry, default=str)
    )


def feed_csv_path(
    landing: Path, app="phone", feed="traffic", landed_on="2021-04-02"
) -> Path:
    return (
        landing
        / f"app={app}/sandbox=false/feed={feed}/landed_on={landed_on}/report.csv"
    )


def make_traffic_csv(clicks: int, date: str = "2021-04-01") -> str:
    return f"{TRAFFIC_HEADER}\n{date},t,n,c,a,k,r,o,{clicks},0,0\n"


def read_output_table(spark, run, name):
    return read_warehouse_table(spark, run.path(spark, name))


def test_invalid_responses_are_quarantined_until_redelivered(spark, landing, run):
    body = '\n {\r\n\t"data": [1, {"é": "😀"}]\n}\n\n'
    contents = {
        "0.json": body,
        "1.json.gz": gzip.compress(body.encode()),
        "2.json.gz": gzip.compress(body.encode())[:-3],
        "3.json.gz": b"not an archive",
        "4.json": "",
        "5.json": b'{"data": "\xff"}',
        "6.json": "{} {}",
        "7.json": "[{}]",
        "8.json": '{"data": "[1, 2]"}',
    }
    for file_id, (name, content) in enumerate(contents.items()):
        write_landing_file(landing / name, content)
        write_manifest(landing, name, file_id)
    write_landing_file(landing / "9.json", "{}")

    def load():
        inventory_df = load_response_files(spark, str(landing), run)
        return rows(
            inventory_df.filter("status = 'loaded'"), "file_id", "body", "records"
        )

    expected = [(0, body, 2), (1, body, 2), (8, contents["8.json"], 0)]
    assert load() == expected
    quarantined = rows(
        read_output_table(spark, run, "response_quarantine"), "file", "defect"
    )
    assert [
        (path.removeprefix(f"file:{landing}/"), reason) for path, reason in quarantined
    ] == [
        ("2.json.gz", "cut off or unreadable"),
        ("3.json.gz", "cut off or unreadable"),
        ("4.json", "empty or missing"),
        ("5.json", "not UTF-8"),
        ("6.json", "not one JSON object"),
        ("7.json", "not one JSON object"),
        ("9.json", "in no manifest"),
    ]
    files_before = list_data_files(run.warehouse)
    assert load() == expected and list_data_files(run.warehouse) == files_before

    write_landing_file(landing / "2.json.gz", contents["1.json.gz"])
    write_manifest(landing, "9.json", 9)
    assert load() == sorted([*expected, (2, body, 2), (9, "{}", 0)])
    assert read_output_table(spark, run, "response_quarantine").count() == 5
    assert read_output_table(spark, run, "email_responses").count() == 10


def test_loaded_response_is_retained_after_source_file_is_deleted(spark, landing, run):
    source_file = write_landing_file(landing / "0.json", "{}")
    write_manifest(landing, "0.json", 0)
    load_response_files(spark, str(landing), run)
    source_file.unlink()
    assert rows(load_response_files(spark, str(landing), run), "body") == [("{}",)]


def test_csv_columns_are_mapped_by_file_header_and_bad_records_quarantined(
    spark, landing, run
):
    records = [
        TRAFFIC_HEADER,
        '2021-04-01,#t,"a, ""b""",,"", k ,"two\nlines",o,n/a,2,3',
        "2021-02-30,t,n,c,a,k,r,o,1,2,3",
        "2021-04-01,too,few",
        *2 * ["2021-04-01,t,n,c,a,k,r,o,1,2,3"],
    ]
    write_landing_file(feed_csv_path(landing), "\n".join(records))
    reordered_csv = f'﻿revenue,"extra",{KEY_HEADER},revenue_events\r\n0.995,x,2021-04-01,t,n,c,a,k,r,o,4\r\n'
    write_landing_file(
        feed_csv_path(landing, feed="revenue").with_suffix(".csv.gz"),
        gzip.compress(reordered_csv.encode()),
    )
    write_landing_file(
        feed_csv_path(landing, landed_on="2021-04-03"),
        make_traffic_csv(9).replace("clicks", "taps"),
    )
    write_landing_file(feed_csv_path(landing, feed="cost"), make_traffic_csv(9))
    write_landing_file(landing / "notes.txt", "hello")

    loaded_df = load_attribution_files(spark, str(landing), run)
    edge_case_key = ("#t", 'a, "b"', None, None, " k ", "two\nlines", "o")
    default_key = ("t", "n", "c", "a", "k", "r", "o")
    assert rows(loaded_df.drop("file", "app", "sandbox", "landed_on", "date")) == [
        ("revenue", 1, *default_key, None, None, None, 4, Decimal("1.00")),
        ("traffic", 1, *edge_case_key, None, 2, 3, None, None),
        ("traffic", 2, *default_key, 1, 2, 3, None, None),
        ("traffic", 3, *default_key, 1, 2, 3, None, None),
    ]
    quarantine_df = read_output_table(spark, run, "attribution_file_quarantine")
    assert rows(quarantine_df, "defect", "record") == [
        ("header lacks clicks", TRAFFIC_HEADER.replace("clicks", "taps")),
        ("not a date", records[2]),
        ("not in the folder of a feed and day", None),
        ("unknown feed", None),
        ("wrong field count", records[3]),
    ]
    assert (f"file:{feed_csv_path(landing)}",) in rows(quarantine_df, "file")


def test_truncated_gzip_csv_is_quarantined_without_partial_load(spark, landing, run):
    large_csv = make_traffic_csv(1) + "".join(
        f"2021-04-01,{n},n,c,a,k,r,o,1,0,0\n" for n in range(50_000)
    )
    write_landing_file(
        feed_csv_path(landing).with_suffix(".csv.gz"),
        gzip.compress(large_csv.encode())[:-2000],
    )
    write_landing_file(feed_csv_path(landing, "watch"), make_traffic_csv(2))
    assert rows(load_attribution_files(spark, str(landing), run), "clicks") == [(2,)]
    quarantine_df = read_output_table(spark, run, "attribution_file_quarantine")
    assert rows(quarantine_df, "defect") == [("cut off or unreadable",)]


def test_large_gzip_files_are_streamed_and_only_truncated_ones_quarantined(
    spark, landing, run
):
    tokens = (random.Random(n).randbytes(400).hex() for n in range(1000))
    large_csv = make_traffic_csv(1) + "".join(
        f"2021-04-01,{token},n,c,a,k,r,o,1,0,0\n" for token in tokens
    )
    compressed = gzip.compress(large_csv.encode())
    contents = {
        "a": compressed,
        "b": compressed[:-3],
        "c": compressed,
        "d": compressed[:-50_000],
    }
    for app, content in contents.items():
        write_landing_file(feed_csv_path(landing, app).with_suffix(".csv.gz"), content)
    loaded_df = load_attribution_files(spark, str(landing), run)
    assert rows(loaded_df.groupBy("app").count()) == [("a", 1001), ("c", 1001)]
    quarantine_df = read_output_table(spark, run, "attribution_file_quarantine")
    assert rows(quarantine_df, "app", "defect") == [
        (app, "cut off or unreadable") for app in "bd"
    ]


def test_load_filters_by_app_and_later_runs_read_only_new_files(spark, landing, run):
    first_file = write_landing_file(
        feed_csv_path(landing, "a%2Fb"), make_traffic_csv(1)
    )
    write_landing_file(feed_csv_path(landing, "watch"), make_traffic_csv(2))
    loaded_df = load_attribution_files(spark, str(landing), run, "a/b", False)
    assert rows(loaded_df, "app", "clicks") == [("a/b", 1)]
    with pytest.raises(LoadAbortedError, match="no folder of app"):
        load_attribution_files(spark, str(landing), run, "a/b", True)

    mtime_ns = first_file.stat().st_mtime_ns
    os.utime(
        write_landing_file(first_file, make_traffic_csv(7)), ns=(mtime_ns, mtime_ns)
    )
    load_attribution_files(spark, str(landing), run, "watch", withdrawals=True)
    loaded_df = load_attribution_files(spark, str(landing), run)
    assert rows(loaded_df, "app", "clicks") == [("a/b", 1), ("watch", 2)]


def test_restart_after_crash_leaves_no_duplicates_or_rows_from_deleted_files(
    spark, landing, run, monkeypatch
):
    files = [
        write_landing_file(
            feed_csv_path(landing, landed_on=f"2021-04-0{n}"), make_traffic_csv(n)
        )
        for n in (1, 2, 3, 4)
    ]
    with stopping(KeyedTable, "replace"):
        load_attribution_files(spark, str(landing), run)
    files[0].unlink()
    monkeypatch.setattr("footfall.sources.landing.FILES_AT_ONCE", 2)
    assert rows(load_attribution_files(spark, str(landing), run), "clicks") == [
        (2,),
        (3,),
        (4,),
    ]


def test_attribution_load_reads_ingested_files_and_applies_withdrawals(
    spark, landing, run
):
    def ingest_and_load_clicks(job, *options):
        warehouse_args = ["--warehouse", run.warehouse]
        assert (
            main(
                [
                    "ingest",
                    "attribution",
                    "--landing",
                    str(landing),
                    *warehouse_args,
                    *options,
                ]
            )
            == 0
        )
        assert (
            main(
                [
                    "load",
                    job,
                    "--ingested",
                    "--data=",
                    "--run-date=2021-04-10",
                    *warehouse_args,
                ]
            )
            == 0
        )
        return rows(read_output_table(spark, run, "app_attribution"), "date", "clicks")

    write_landing_file(feed_csv_path(landing), make_traffic_csv(1))
    restated_file = write_landing_file(
        feed_csv_path(landing, landed_on="2021-04-03"), make_traffic_csv(2)
    )
    assert ingest_and_load_clicks("app_attribution") == [(day("2021-04-01"), 2)]
    restated_file.unlink()
    assert ingest_and_load_clicks("correct_app_attribution") == [(day("2021-04-01"), 2)]
    assert ingest_and_load_clicks("correct_app_attribution", "--withdrawals") == [
        (day("2021-04-01"), 1)
    ]


def test_response_metadata_is_parsed_from_path_unless_in_manifest(spark, landing, run):
    fetch_dir = (
        "kind=site_search/fetched_at=2021-04-09T03%3A00%3A00/report_date=2021-04-08"
    )
    email_dir = "feed=email/fetched_at=2021-04-01 10%3A00/kind=summary"
    write_landing_file(
        landing / f"feed=report/view_name=a%2Fb+c/{fetch_dir}/page_no=0.json", "{}"
    )
    write_landing_file(
        landing / f"feed=report/view_name=a%2Fb+c/{fetch_dir}/page_no=1.json.gz",
        gzip.compress(b"{}"),
    )
    write_landing_file(
        landing / f"feed=report/view_name=Web/{fetch_dir}/page_no=first.json", "{}"
    )
    write_landing_file(landing / f"{email_dir}/campaign_id=7/file_id=41.json", "{}")
    write_landing_file(landing / f"{email_dir}/campaign_id=8/file_id=42.json", "{}")
    write_manifest(landing, f"{email_dir}/campaign_id=8/file_id=42.json", 43)
    load_response_files(spark, str(landing), run)

    pages_df = read_output_table(spark, run, "report_pages")
    metadata = (
        "site_search",
        "a/b+c",
        day("2021-04-08"),
        parse_timestamp("2021-04-09 03:00"),
    )
    columns = (
        "report_name",
        "view_name",
        "report_date",
        "fetched_at",
        "page_no",
        "body",
    )
    assert rows(pages_df, *columns) == [(*metadata, 0, "{}"), (*metadata, 1, "{}")]
    assert len(set(rows(pages_df, "page_id"))) == 2
    responses = rows(
        read_output_table(spark, run, "email_responses"),
        "response_id",
        "kind",
        "campaign_id",
    )
    assert responses == [(41, "summary", "7"), (43, "campaigns", None)]
    ((path, reason),) = rows(
        read_output_table(spark, run, "response_quarantine"), "file", "defect"
    )
    assert path.endswith("page_no=first.json") and reason == "in no manifest"


def test_responses_exceeding_file_batch_size_load_in_one_commit(
    spark, landing, run, monkeypatch
):
    monkeypatch.setattr("footfall.sources.landing.FILES_AT_ONCE", 2)
    contents = {
        ".json": b"{}",
        ".json.gz": gzip.compress(b"{ }"),
        "-cut.json.gz": b"\x1f\x8b",
    }
    expected = []
    for commit_count, first_id in enumerate((0, 3), 1):
        for file_id, (suffix, content) in enumerate(contents.items(), first_id):
            write_landing_file(landing / f"a b/{file_id}{suffix}", content)
            write_manifest(landing, f"a b/{file_id}{suffix}", file_id)
        expected += enumerate(["{}", "{ }", None], first_id)
        assert (
            rows(load_response_files(spark, str(landing), run), "file_id", "body")
            == expected
        )
        assert run.file_index(spark, "response_files").version() == commit_count


def test_mounted_landing_directory_avoids_driver_side_listing(
    spark, landing, run, monkeypatch
):
    indexed_paths = []
    original_load = DataFrameReader.load

    def spy_on_load(reader, paths, *args, **kwargs):
        indexed_paths.extend(path for path in paths if "/landing " in path)
        return original_load(reader, paths, *args, **kwargs)

    monkeypatch.setattr(DataFrameReader, "load", spy_on_load)
    email_dir = landing / "feed=email/kind=campaigns/fetched_at=2021-04-01"
    write_landing_file(email_dir / "file_id=1/page.json", "{}")
    write_landing_file(email_dir / "file_id=2/page.json.gz", gzip.compress(b"{ }"))
    write_landing_file(email_dir / "file_id=3/page.json.gz", gzip.compress(b"{ }")[:-3])
    inventory_df = load_response_files(spark, str(landing), run)
    assert rows(inventory_df, "file_id", "body") == [(1, "{}"), (2, "{ }"), (3, None)]
    assert indexed_paths == []
