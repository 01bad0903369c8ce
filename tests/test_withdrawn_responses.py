"""Tests for withdrawing report pages and mailing responses. All responses are synthetic."""

import json
from dataclasses import replace

import pytest

from footfall.cli import main
from footfall.functions.dates import DateRange
from footfall.jobs.landed.inspection import reports_to_fetch
from footfall.jobs.landed.loads import site_search_from_reports
from footfall.sinks.table import Table
from footfall.sinks.warehouse import read_warehouse_table
from footfall.sources.tables import Inputs
from tests.support import (
    list_data_files,
    day,
    make_input_df,
    parse_timestamp,
    rows,
    stopping,
    write_file,
)
from tests.test_arrivals import corrupt_file_rows
from tests.test_landed_files import write_manifest, write_landing_file


def make_search_report(exits: dict[str, int], **extra_fields) -> str:
    metric_header = {"metricHeaderEntries": [{"name": "ga:searchExits"}]}
    report_rows = [
        {
            "dimensions": [f"2021{date.replace('-', '')}"],
            "metrics": [{"values": [str(count)]}],
        }
        for date, count in exits.items()
    ]
    header = {"dimensions": ["ga:date"], "metricHeader": metric_header}
    return json.dumps(
        {
            "reports": [
                {"columnHeader": header, "data": {"rows": report_rows}, **extra_fields}
            ]
        }
    )


def make_report_page(
    date: str, hour: int, exits: dict[str, int], page_no: int = 0, **extra_fields
) -> dict:
    request = {
        "report_name": "site_search",
        "view_name": "Web",
        "report_date": day(f"2021-{date}"),
    }
    metadata = {
        "fetched_at": parse_timestamp(f"2021-04-09 {hour:02}:00"),
        "page_no": page_no,
    }
    return {
        "page_id": hour,
        **request,
        **metadata,
        "body": make_search_report(exits, **extra_fields),
    }


def make_list_response(fetched_at: str, created_dates: dict[int, str]) -> dict:
    campaigns = [
        {"id": str(campaign_id), "created": f"2021-{date} 09:00:00", "status": "3"}
        for campaign_id, date in created_dates.items()
    ]
    response = {
        "response_id": 0,
        "kind": "campaigns",
        "fetched_at": parse_timestamp(f"2021-{fetched_at}"),
    }
    return {**response, "body": json.dumps({"data": campaigns})}


def make_summary_response(fetched_at: str, campaign_id: int, sent_count: int) -> dict:
    response = {
        "response_id": sent_count,
        "kind": "summary",
        "fetched_at": parse_timestamp(f"2021-{fetched_at}"),
    }
    body = json.dumps({"data": {"sent": str(sent_count)}})
    return {**response, "campaign_id": str(campaign_id), "body": body}


def test_withdrawing_page_restores_earlier_download_or_clears_its_dates(
    spark, tmp_path, run
):
    landing_dir = tmp_path / "landing"
    inputs = Inputs("", {"report_pages": str(landing_dir)})

    def write_pages(file_name, *pages):
        write_file(landing_dir / file_name, "report_pages", pages)

    def load_exits(**options):
        stored_df = site_search_from_reports(spark, inputs, run, **options)
        return {
            f"{date:%m-%d}": n
            for date, n in rows(stored_df, "search_date", "search_exits")
        }

    write_pages("untouched", make_report_page("01-05", 1, {"01-05": 1}))
    write_pages(
        "steady",
        make_report_page("03-01", 1, {"03-01": 2}),
        make_report_page("03-01", 2, {}, nextPageToken="1"),
    )
    write_pages(
        "withdrawn",
        make_report_page("03-01", 2, {"03-01": 3}, 1),
        make_report_page("03-02", 3, {"02-28": 4}),
    )
    write_pages(
        "replaced",
        make_report_page("03-03", 4, {"03-03": 5}),
        make_report_page("03-04", 5, {"03-04": 6}),
    )
    initial_exits = {"01-05": 1, "02-28": 4, "03-01": 3, "03-03": 5, "03-04": 6}
    assert load_exits() == initial_exits
    january_partition = run.path(spark, "site_search_from_reports/by_month=2021-01-01")
    january_files = list_data_files(january_partition)

    corrupt_file_rows(landing_dir / "untouched")
    (landing_dir / "withdrawn").unlink()
    write_pages("replaced", make_report_page("03-03", 4, {"03-03": 7}))
    assert load_exits() == initial_exits | {"03-03": 7}
    with stopping(Table, "replace_where"):
        load_exits(withdrawals=True)
    corrected_exits = {"01-05": 1, "03-01": 2, "03-03": 7}
    assert load_exits(withdrawals=True) == corrected_exits
    assert january_files and list_data_files(january_partition) == january_files
    files_before = list_data_files(run.warehouse)
    assert (
        load_exits(withdrawals=True) == corrected_exits
        and list_data_files(run.warehouse) == files_before
    )


def test_withdrawing_json_file_removes_its_rows_from_report_table(spark, tmp_path, run):
    landing_dir = tmp_path / "landing"
    warehouse_arg = f"--warehouse={run.warehouse}"
    table_arg = f"--table=report_pages={run.warehouse}/report_pages"

    def load_exits():
        common_args = [warehouse_arg, "--withdrawals"]
        assert (
            main(["ingest", "responses", f"--landing={landing_dir}", *common_args]) == 0
        )
        load_args = [table_arg, "--data=", "--run-date=2021-04-10", *common_args]
        assert main(["load", "site_search_from_reports", *load_args]) == 0
        return rows(
            read_warehouse_table(spark, run.path(spark, "site_search_from_reports")),
            "search_exits",
        )

    for n in (1, 2):
        write_landing_file(
            landing_dir / f"{n}.json", make_search_report({f"03-0{n}": n})
        )
        request = {
            "kind": "site_search",
            "view_name": "Web",
            "report_date": f"2021-03-0{n}",
        }
        write_manifest(landing_dir, f"{n}.json", n, feed="report", page_no=0, **request)
    assert load_exits() == [(1,), (2,)]
    for file_name in ("2.json", "report-2.jsonl"):
        (landing_dir / file_name).unlink()
    assert load_exits() == [(1,)]


def test_reports_to_fetch_lists_requests_to_retry_with_reason(spark):
    exits = {"04-01": 1}
    incomplete = {"nextPageToken": "1"}
    pages = [
        make_report_page("04-03", 1, exits),
        make_report_page("04-05", 1, exits, **incomplete),
        *(
            make_report_page("04-06", 1, {}),
            make_report_page("04-06", 2, exits, **incomplete),
        ),
        *(
            make_report_page("04-07", 1, exits),
            make_report_page("04-07", 2, exits, **incomplete),
        ),
        *(
            make_report_page("04-08", 1, exits, **incomplete),
            make_report_page("04-08", 2, exits),
        ),
        make_report_page("04-10", 1, exits, **incomplete)
        | {"view_name": "Opened today"},
    ]
    inputs = Inputs("", {"report_pages": make_input_df(spark, "report_pages", pages)})

    def list_pending_reports(**options):
        pending = rows(
            reports_to_fetch(spark, inputs, **options),
            "report_date",
            "reason",
            "attempts",
        )
        return [(date.day, *details) for date, *details in pending]

    expected = [
        (4, "missing", 0),
        (5, "incomplete", 1),
        (6, "empty", 2),
        (7, "outdated", 2),
    ]
    assert list_pending_reports() == [*expected, (9, "missing", 0)]
    assert (
        list_pending_reports(days=DateRange(day("2021-04-04"), day("2021-04-05")))
        == expected[:2]
    )
