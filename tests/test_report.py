"""Tests for report metrics, filters and request validation."""

from decimal import Decimal

import pytest

from footfall.functions.dates import DateRange
from footfall.jobs.audience.active_users import active_users
from footfall.jobs.traffic.requests import ReportRequest, custom_report
from footfall.operators.filters import DimensionFilter, exact_filter
from footfall.operators.metrics import DIMENSIONS, METRICS
from footfall.operators.report import build_report
from tests.support import day, make_hit, make_hits_df, rows, write_tables

SALE = {
    "hit_type": "purchase",
    "transaction_id": 7,
    "revenue": Decimal("4.00"),
    "goal_ids": [12],
}
HITS = [
    make_hit(1, "2021-01-04 10:00", page_path="/a", source="mail", medium="email"),
    make_hit(2, "2021-01-05 10:00", page_path="/a", source="ads", medium="cpc"),
    make_hit(3, "2021-01-05 10:20", page_path="/s", search_term="milk"),
    make_hit(4, "2021-01-05 10:40", page_path="/s", search_term="milk"),
    make_hit(5, "2021-01-05 10:41", page_path="/s", search_term="tea"),
    make_hit(6, "2021-01-05 10:42", hit_type="event"),
    make_hit(7, "2021-01-05 10:43", hit_type="event"),
    make_hit(8, "2021-01-05 10:44", hit_type="promo_view"),
    make_hit(9, "2021-01-05 10:45", hit_type="promo_view"),
    make_hit(10, "2021-01-05 10:46", hit_type="promo_click"),
    make_hit(11, "2021-01-05 10:47", hit_type="list_click"),
    make_hit(12, "2021-01-05 10:48", hit_type="add_to_cart"),
    make_hit(13, "2021-01-05 10:49", product_id=1, **SALE),
    make_hit(14, "2021-01-05 10:49", product_id=1, **SALE),
    make_hit(15, "2021-01-05 10:49", product_id=2, **SALE),
    make_hit(16, "2021-01-05 10:00", user_id=2),
    make_hit(17, "2021-01-05 10:00", user_id=2, view_name="App"),
]


@pytest.fixture(scope="module")
def hits(spark):
    return make_hits_df(spark, HITS * 2)


def test_computes_every_metric(hits):
    assert build_report(hits, [], list(METRICS)).first().asDict() == {
        "users": 2,
        "active_days": 2,
        "sessions": 4,
        "new_users": 3,
        "hits": 17,
        "page_views": 7,
        "unique_page_views": 5,
        "total_events": 2,
        "unique_events": 1,
        "goal12_completions": 1,
        "goal18_completions": 0,
        "transactions": 1,
        "revenue": Decimal("12.00"),
        "promo_views": 2,
        "promo_clicks": 1,
        "list_clicks": 1,
        "adds_to_cart": 1,
        "unique_purchases": 2,
        "search_result_views": 3,
        "search_uniques": 2,
        "search_sessions": 1,
        "search_refinements": 1,
        "search_exits": 1,
        "entrances": 4,
        "exits": 4,
        "promo_ctr": 50.0,
        "revenue_per_purchase": 6.0,
        "conversion_rate": 0.25,
    }


def test_every_dimension_has_a_value_for_every_hit(hits):
    result = build_report(hits, list(DIMENSIONS), ["hits"]).collect()
    assert sum(row.hits for row in result) == len(HITS)
    assert all(None not in row for row in result)


@pytest.mark.parametrize("dimension", DIMENSIONS)
def test_filter_on_dimension_value_returns_only_matching_row(hits, dimension):
    report_rows = rows(build_report(hits, [dimension], ["hits"]))
    for row in {report_rows[0], report_rows[-1]}:
        assert rows(
            build_report(
                hits, [dimension], ["hits"], [exact_filter(dimension, str(row[0]))]
            )
        ) == [row]


def test_filter_does_not_split_sessions(hits):
    distant_hits_filter = exact_filter("hit_id", "2", "15")
    assert rows(
        build_report(hits, ["medium"], ["hits", "sessions"], [distant_hits_filter])
    ) == [("cpc", 2, 1)]


def test_traffic_source_filter_applies_at_session_level(hits):
    assert rows(build_report(hits, [], ["hits"], [exact_filter("medium", "cpc")])) == [
        (14,)
    ]


def test_filter_does_not_change_exit_page(hits):
    exits = build_report(
        hits, ["date"], ["page_views", "exits"], [exact_filter("page_path", "/a")]
    )
    assert rows(exits) == [(day("2021-01-04"), 1, 1), (day("2021-01-05"), 1, 0)]


def test_drops_rows_with_all_zero_metrics(hits):
    sales = build_report(hits, ["date"], ["transactions", "promo_ctr"])
    assert rows(sales, "date") == [(day("2021-01-05"),)]


def test_request_filters_and_sorts_but_uses_full_history_for_new_users(spark, tmp_path):
    request = ReportRequest(
        ("medium",),
        ("hits", "new_users"),
        views=("Web",),
        days=DateRange(day("2021-01-05"), day("2021-01-05")),
        order=("-hits",),
    )
    result = custom_report(spark, write_tables(tmp_path, hits=HITS), request=request)
    assert result.collect() == [("cpc", 14, 0), ("(not set)", 1, 1)]


def test_rejects_invalid_requests(hits):
    with pytest.raises(ValueError, match="unknown dimension colour"):
        build_report(hits, ["colour"], ["hits"])
    with pytest.raises(ValueError, match="unknown metric smiles"):
        build_report(hits, [], ["smiles"])
    with pytest.raises(ValueError, match="at least one metric"):
        build_report(hits, ["date"], [])
    with pytest.raises(ValueError, match="at most 8"):
        ReportRequest(tuple(DIMENSIONS)[:9], ("hits",))
    with pytest.raises(ValueError, match="cannot order by users"):
        ReportRequest(("date",), ("hits",), order=("-users",))
    with pytest.raises(ValueError, match="cannot filter on colour"):
        ReportRequest(("date",), ("hits",), (exact_filter("colour", "red"),))
    with pytest.raises(ValueError, match="unknown operator"):
        DimensionFilter("page_path", "sounds_like", ("/",))


def test_mtd_jalali_mtd_and_30d_user_windows_start_on_different_days(spark):
    visits = [
        (1, "2023-12-22"),
        (2, "2023-12-22"),
        (3, "2024-01-01"),
        (1, "2024-01-20"),
    ]
    visits += [(4, "2024-01-21")]
    hits = [
        make_hit(n, f"{date} 10:00", user_id=user)
        for n, (user, date) in enumerate(visits)
    ]
    columns = ("date", "daily_users", "mtd_users", "jalali_mtd_users", "users_30d")
    assert rows(active_users(make_hits_df(spark, hits), ["view_name"]), *columns) == [
        (day("2023-12-22"), 2, 2, 2, 2),
        (day("2024-01-01"), 1, 1, 3, 3),
        (day("2024-01-20"), 1, 2, 3, 3),
        (day("2024-01-21"), 1, 3, 1, 3),
    ]
