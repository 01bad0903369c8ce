"""Tests that stored half-hour slots yield the same sessions as raw hits, in any arrival order."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.jobs.audience.presence import read_visitor_slots, visitor_slots
from footfall.operators.report import build_report
from footfall.plans.target import RepairOptions
from footfall.sources.hits import read_hits
from footfall.sql_definitions import definition
from tests.support import (
    day,
    make_hit,
    rows,
    write_file,
    write_tables,
)

TWO_VISITS = [
    make_hit(1, "2021-04-05 10:01"),
    make_hit(2, "2021-04-05 10:50", source="ads", medium="cpc"),
]


def sessions_by_medium(spark, data_dir, run):
    slots = read_visitor_slots(spark, data_dir, run, ALL_DAYS)
    return build_report(
        read_hits(spark, data_dir), ["medium"], ["sessions"], slots=slots
    )


def test_late_hit_merges_two_sessions_before_and_after_slot_refresh(
    spark, tmp_path, run
):
    write_file(tmp_path / "hits.parquet/first.parquet", "hits", TWO_VISITS)
    visitor_slots(spark, tmp_path, run)
    assert rows(sessions_by_medium(spark, tmp_path, run)) == [
        ("(not set)", 1),
        ("cpc", 1),
    ]

    late_hit = make_hit(3, "2021-04-05 10:25", source="mail", medium="email")
    write_file(tmp_path / "hits.parquet/late.parquet", "hits", [late_hit])
    assert rows(sessions_by_medium(spark, tmp_path, run)) == [("email", 1)]
    visitor_slots(spark, tmp_path, run)
    assert rows(sessions_by_medium(spark, tmp_path, run)) == [("email", 1)]


def test_sessionizing_stored_slots_shuffles_once_without_scanning_hits(
    spark, tmp_path, run
):
    data_dir = write_tables(tmp_path / "input", hits=TWO_VISITS)
    visitor_slots(spark, data_dir, run)
    plan = (
        sessions_by_medium(spark, data_dir, run)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    window_plan = plan[plan.index("Window") :]
    assert (plan.count("FileScan"), window_plan.count("Exchange")) == (1, 1)
    assert (
        "origin#" in window_plan.partition("FileScan")[2]
        and "landing#" not in window_plan
    )


def test_reload_removes_withdrawn_hit_from_sessions(spark, tmp_path, run):
    visitor_slots(spark, write_tables(tmp_path / "old", hits=TWO_VISITS), run)
    corrected_dir = write_tables(tmp_path / "new", hits=TWO_VISITS[1:])
    repair_options = RepairOptions(
        reload=DateRange(day("2021-04-05"), day("2021-04-05"))
    )
    visitor_slots(spark, corrected_dir, replace(run, mending=repair_options))
    assert rows(sessions_by_medium(spark, corrected_dir, run)) == [("cpc", 1)]
