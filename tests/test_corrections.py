"""Tests that tables match a fresh load of the corrected input after a correction or reload."""

from dataclasses import replace

import pytest
from footfall.jobs.marketing.apps import app_attribution, correct_app_attribution
from footfall.sinks.audit import AuditLog
from footfall.sinks.keyed import KeyedTable
from footfall.sources.tables import Inputs
from footfall.sql_definitions import definition
from tests.support import (
    list_data_files,
    day,
    rows,
    stopping,
    write_file,
)
from tests.test_arrivals import corrupt_file_rows

WITHDRAWN_DAY = day("2021-03-21")


def make_feed_line(line_id: int, date: str, app: str = "phone") -> dict:
    csv_line = f"{date},t,n,c,a,k,r,o,{line_id},0,0"
    return {
        "line_id": line_id,
        "app": app,
        "sandbox": False,
        "feed": "traffic",
        "csv_line": csv_line,
    }


def test_rebuilds_only_dates_affected_by_late_replaced_or_deleted_files(
    spark, tmp_path, run
):
    landing_dir = tmp_path / "landing"
    inputs = Inputs("", {"attribution_lines": str(landing_dir)})

    def write_feed(name, *lines):
        write_file(landing_dir / name, "attribution_lines", lines)

    write_feed(
        "steady",
        make_feed_line(1, "2020-12-01"),
        make_feed_line(2, "2021-01-01"),
        make_feed_line(3, "2021-01-02", "watch"),
    )
    write_feed(
        "withdrawn", make_feed_line(4, "2021-01-01"), make_feed_line(5, "2021-01-02")
    )
    write_feed(
        "replaced", make_feed_line(6, "2021-02-01"), make_feed_line(7, "2021-03-01")
    )
    app_attribution(spark, inputs, run)
    table_path = run.path(spark, "app_attribution")
    initial_files = list_data_files(table_path)

    corrupt_file_rows(landing_dir / "steady")
    (landing_dir / "withdrawn").unlink()
    write_feed("replaced", make_feed_line(8, "2021-03-01"))
    write_feed(
        "late", make_feed_line(9, "2020-06-01"), make_feed_line(10, "2021-04-09")
    )
    with stopping(KeyedTable, "replace"):
        correct_app_attribution(spark, inputs, run)
    assert list_data_files(table_path) == initial_files

    expected = [(1, 1), (2, 2), (3, 1), (8, 2), (9, 2)]
    assert (
        rows(correct_app_attribution(spark, inputs, run), "clicks", "version")
        == expected
    )
    assert len(initial_files & list_data_files(table_path)) == 2
    audit_df = run.audit(spark).read().filter("mode = 'Correction' AND status = 'Ack'")
    assert [
        (str(date), count)
        for date, count in rows(audit_df, "batch_date", "stored_rows")
    ] == [
        ("2020-06-01", 1),
        ("2021-01-01", 1),
        ("2021-01-02", 0),
        ("2021-02-01", 0),
        ("2021-03-01", 1),
    ]
    files_before_rerun = list_data_files(run.warehouse)
    assert (
        rows(correct_app_attribution(spark, inputs, run), "clicks", "version")
        == expected
    )
    assert list_data_files(run.warehouse) == files_before_rerun


def test_correction_applies_late_file_already_parsed_by_nightly_load(
    spark, tmp_path, run
):
    inputs = Inputs("", {"attribution_lines": str(tmp_path / "in")})
    for line_id, date in ((1, "2021-03-02"), (2, "2021-03-01")):
        write_file(
            tmp_path / "in" / str(line_id),
            "attribution_lines",
            [make_feed_line(line_id, date)],
        )
        assert rows(app_attribution(spark, inputs, run), "clicks") == [(1,)]
    with stopping(AuditLog, "append"):
        correct_app_attribution(spark, inputs, run)
    corrected_df = correct_app_attribution(spark, inputs, run)
    assert rows(corrected_df, "clicks", "version") == [(1, 1), (2, 2)]
