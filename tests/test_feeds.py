"""Tests for loading landed reports and email campaign responses across successive fetches."""

import json

import pytest

from footfall.jobs.landed.inspection import flatten_reports, validate_report_fetches
from footfall.jobs.landed.loads import page_type_views_from_reports
from footfall.jobs.marketing.apps import read_attribution_feed
from footfall.jobs.merchandising.cart_adds import expand_cart_payloads
from footfall.sources.tables import read_table
from tests.support import day, parse_timestamp, rows, write_tables


def make_report_page(page_id, view, path, views, **extra_fields):
    header = {
        "dimensions": ["ga:pagepath", "ga:date"],
        "metricHeader": {"metricHeaderEntries": [{"name": "ga:pageviews"}]},
    }
    data = {
        "rows": [
            {"dimensions": [path, "20210301"], "metrics": [{"values": [str(views)]}]}
        ]
    }
    return {
        "page_id": page_id,
        "report_name": "page_paths",
        "view_name": view,
        "report_date": day("2021-03-01"),
        "fetched_at": parse_timestamp("2021-03-03"),
        "page_no": 0,
        "body": json.dumps(
            {"reports": [{"columnHeader": header, "data": data, **extra_fields}]}
        ),
    }


def test_only_complete_fetch_replaces_stored_rows(spark, tmp_path, run):
    first_fetch = [
        make_report_page(n, view, "/cart/", 1) for n, view in enumerate("abcd")
    ]
    second_fetch = [
        make_report_page(0, "a", "/cart/", 2),
        make_report_page(1, "b", "/cart/", 2, nextPageToken="1"),
        make_report_page(2, "c", "/untyped", 2),
    ]
    for name, pages in (("first", first_fetch), ("second", second_fetch)):
        data_dir = write_tables(tmp_path / name, report_pages=pages)
        stored_df = page_type_views_from_reports(spark, data_dir, run)
    assert rows(stored_df, "view_name", "page_views") == [("a", 2), ("b", 1), ("d", 1)]


def make_campaign_responses(campaigns):
    """Build a campaign list response and one summary per (id, created date, sent count) tuple."""
    campaign_list = [
        {"id": str(n), "status": "3", "created": f"{d} 09:00:00"}
        for n, d, _ in campaigns
    ]
    payloads = [("campaigns", None, campaign_list)]
    for campaign_id, _, sent in campaigns:
        counts = {"sent": sent, "opened": "20", "unique_clicks": "5"}
        payloads.append(("summary", str(campaign_id), counts))
    return [
        {
            "response_id": n,
            "kind": kind,
            "campaign_id": campaign_id,
            "fetched_at": parse_timestamp("2021-04-09"),
            "body": json.dumps({"data": data}),
        }
        for n, (kind, campaign_id, data) in enumerate(payloads)
    ]


# Synthetic suffixes that each make a valid JSON object malformed.
JSON_INJECTION_SUFFIXES = [',"x":1', ',"intact":true}junk', "]junk", ",{}"]


def test_first_report_is_parsed_when_later_reports_are_malformed(spark, tmp_path):
    page = make_report_page(0, "a", "/cart/", 1)
    page["body"] = page["body"].removesuffix("]}") + ',"oops",{"data":{"rows":7}}]}'
    data_dir = write_tables(tmp_path, report_pages=[page])
    assert flatten_reports(spark, data_dir).count() == 3
    fetches_df = validate_report_fetches(spark, data_dir)
    assert rows(fetches_df, "report_rows", "is_current") == [(1, True)]


def test_field_count_check_ignores_quoted_commas(spark, tmp_path):
    commas = ',""' * 30_000
    csv_lines = [
        f'2021-01-05,t,,"{commas}",,,,,1,2,3',
        f"2021-01-05,t,,{commas},,,,,1,2,3",
    ]
    csv_lines.append(f'2021-01-05,t",{"," * 30_000}x",1,2,3')
    records = [
        {
            "line_id": n,
            "app": "a",
            "sandbox": False,
            "feed": "traffic",
            "csv_line": line,
        }
        for n, line in enumerate(csv_lines)
    ]
    valid_df = read_attribution_feed(
        spark, write_tables(tmp_path, attribution_lines=records)
    )
    assert rows(valid_df, "line_id", "campaign", "sessions") == [(0, ',"' * 30_000, 3)]
