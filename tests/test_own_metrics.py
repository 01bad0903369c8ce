"""Tests for custom metrics (goals, aggregates and ratios) defined in a report request."""

from decimal import Decimal

import pytest

from footfall.cli import main
from footfall.jobs.traffic.requests import ReportRequest
from footfall.operators.own_metrics import Aggregate, Goal, Ratio
from footfall.operators.report import build_report
from tests.support import make_hit, make_hits_df, parse_timestamp, rows, write_tables

CUSTOM_METRICS = (
    Ratio("spent_per_signup", "spent", "signups"),
    Goal("signups", 3),
    Goal("helped", "startswith(page_path, '/faq/')"),
    Aggregate("spent", "sum", "revenue", "hit_type = 'purchase'"),
    Aggregate("sales", "count", where="hit_type = 'purchase'"),
    Aggregate("pages", "count_distinct", "page_path"),
    Aggregate("latest", "max", "ts"),
)
SALE = {"hit_type": "purchase", "revenue": Decimal(5)}
HITS = [
    make_hit(
        1,
        "2021-01-04 10:00",
        source="mail",
        medium="email",
        goal_ids=[3],
        page_path="/faq/a",
    ),
    *2 * [make_hit(2, "2021-01-04 10:01", goal_ids=[None, 3], **SALE)],
    make_hit(3, "2021-01-04 10:02", **SALE),
    make_hit(4, "2021-01-04 12:00", goal_ids=[None], page_path="/FAQ/a"),
]


def test_custom_metrics_deduplicate_hits_but_keep_sales_of_equal_value(spark):
    metrics = ["sessions", *(metric.name for metric in CUSTOM_METRICS)]
    assert rows(
        build_report(
            make_hits_df(spark, HITS), ["medium"], metrics, own_metrics=CUSTOM_METRICS
        )
    ) == [
        ("(not set)", 1, None, 0, 0, None, 0, 1, parse_timestamp("2021-01-04 12:00")),
        ("email", 1, 10.0, 1, 1, 10, 2, 1, parse_timestamp("2021-01-04 10:02")),
    ]


@pytest.mark.parametrize(
    ("own", "complaint"),
    [
        ([Goal("Sessions", 1)], "already taken"),
        ([Goal("medium", 1)], "already taken"),
        ([Goal("a", 1), Goal("a", 2)], "already taken"),
        ([Goal("a b", 1)], "not a name"),
        ([Ratio("a", "users", "nobody")], "unknown metric nobody"),
        ([Ratio("a", "b", "users"), Ratio("b", "a", "users")], "refers to itself"),
        ([Aggregate("a", "sum(1) + sum")], "name of a function"),
        ([Goal("b", 1)], "unknown metric a"),
    ],
)
def test_rejects_invalid_metric_definitions(own, complaint):
    with pytest.raises(ValueError, match=complaint):
        ReportRequest((), ("a",), own_metrics=tuple(own))


def test_metrics_can_be_defined_on_the_command_line(spark, tmp_path, capsys):
    custom_metric_args = (
        "--goal signups 3 --aggregate top max revenue --ratio rate signups sessions"
    )
    report_args = f"--metrics signups top rate {custom_metric_args}"
    assert (
        main(f"report --data {write_tables(tmp_path, hits=HITS)} {report_args}".split())
        == 0
    )
    assert "|      1|5.00| 0.5|" in capsys.readouterr().out
