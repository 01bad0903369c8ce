"""Tests for table repairs, reloads, backfills and syncing a manually maintained table."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from footfall.functions.dates import DateRange
from footfall.jobs.audience.periods import load_periods
from footfall.jobs.content.help_centre import faq_page_views
from footfall.plans.catch_up import catch_up, catch_up_by_key
from footfall.plans.restate import find_missed_ranges, restate
from footfall.plans.target import LoadAbortedError, RepairOptions
from footfall.sinks.layouts import partition_by_month
from tests.support import (
    list_data_files,
    with_failing_column,
    make_df,
    make_hit,
    rows,
    write_tables,
)
from tests.test_load_plans import (
    SCHEMA,
    jan,
    source,
    read_audit_rows,
    get_versions_by_day,
)


@pytest.fixture
def target(spark, run):
    return run.target(spark, "job", partition_by_month())


def with_repair_options(target, **options):
    return replace(target, mending=RepairOptions(**options))


def test_nightly_runs_recover_from_blocked_load_without_gaps(spark, tmp_path, run):
    def at_noon(day_num):
        return dt.datetime.combine(jan(day_num), dt.time(12))

    hits = [make_hit(n, at_noon(n), page_path="/faq/a") for n in range(1, 7)]
    hits += [
        make_hit(9 + n, at_noon(n), page_path="/faq/b", received_at=at_noon(n + 2))
        for n in (2, 4)
    ]

    def run_nightly_load(day_num, **options):
        received_hits = [
            hit for hit in hits if hit["received_at"].date() < jan(day_num)
        ]
        nightly_run = replace(
            run, date=jan(day_num), mending=RepairOptions(**options), traced=True
        )
        return faq_page_views(
            spark,
            write_tables(tmp_path / str(day_num), hits=received_hits),
            nightly_run,
        )

    run_nightly_load(3)
    run_nightly_load(4)
    with pytest.raises(LoadAbortedError, match="too few rows"):
        run_nightly_load(5)
    run_nightly_load(5, reload=DateRange(jan(2), jan(2)))
    run_nightly_load(6)
    run_nightly_load(7, repair=True)
    stored_rows = rows(run_nightly_load(8), "date", "run_date", "load_mode")
    assert [(date.day, run_date.day, mode) for date, run_date, mode in stored_rows] == [
        (1, 3, "append"),
        *[(2, 5, "reload")] * 2,
        (3, 6, "append"),
        *[(4, 7, "repair")] * 2,
        (5, 7, "append"),
        (6, 8, "append"),
    ]
    non_insert_audit_df = run.audit(spark).read().filter("mode != 'Insert'")
    assert rows(
        non_insert_audit_df,
        "batch_date",
        "mode",
        "status",
        "source_rows",
        "stored_rows",
    ) == [
        (jan(2), "Consistency Check", "Nack", 2, 1),
        (jan(2), "Reload", "Ack", 2, 2),
        (jan(4), "Consistency Check", "Nack", 2, 1),
        (jan(4), "Repair", "Ack", 2, 2),
    ]


def test_reload_clears_empty_days_and_defers_unloaded_days_to_next_load(spark, target):
    catch_up(target, source(spark, 1), jan(3))
    reload_target = with_repair_options(target, reload=DateRange(jan(2), jan(5)))
    with pytest.raises(LoadAbortedError, match="made-up failure"):
        catch_up(
            reload_target,
            lambda days: with_failing_column(source(spark, 2)(days), "version"),
            jan(6),
        )
    assert get_versions_by_day(target.table.read()) == [(1, 1), (2, 1), (3, 1)]
    assert get_versions_by_day(
        catch_up(reload_target, source(spark, 2, [1, 3, 5]), jan(6))
    ) == [(1, 1), (3, 2)]
    assert get_versions_by_day(catch_up(target, source(spark, 3), jan(5))) == [
        (1, 1),
        (3, 2),
        (4, 3),
        (5, 3),
    ]


def test_reload_of_one_series_preserves_other_series(spark, run):
    target = run.target(spark, "job", partition_by_month(), series=("app",))
    catch_up(target, source(spark, 1, apps="ab"), jan(1))
    reload_target = with_repair_options(target, reload=DateRange(jan(1), jan(1)))
    stored_df = catch_up(
        reload_target, source(spark, 2), jan(1), built_series=F.col("app") == "a"
    )
    assert rows(stored_df, "app", "version") == [("a", 2), ("b", 1)]


def test_reload_by_key_does_not_duplicate_keys(spark, target):
    initial_df = make_df(spark, SCHEMA, [(1, jan(1), "a", 1), (2, jan(2), "a", 1)])
    catch_up_by_key(target, initial_df, "id", jan(2))
    updated_df = make_df(spark, SCHEMA, [(n, jan(2), "a", 2) for n in (1, 2, 3)])
    stored_df = catch_up_by_key(
        with_repair_options(target, reload=DateRange(jan(2), jan(2))),
        updated_df,
        "id",
        jan(2),
    )
    assert rows(stored_df, "id", "version") == [(1, 1), (2, 2), (3, 2)]


def test_missed_days_are_reported_until_backfilled(spark, target):
    restate(target, source(spark, 1, range(1, 4)), DateRange(jan(2)))
    lookback_range = DateRange(jan(6))
    assert get_versions_by_day(restate(target, source(spark, 2), lookback_range)) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (6, 2),
    ]
    (nack_row,) = rows(target.audit.read().filter("status = 'Nack'"), "mode", "message")
    assert nack_row[0] == "Missed Days" and "2021-01-03..2021-01-05" in nack_row[1]

    for version in (3, 4):
        stored_df = restate(
            with_repair_options(target, backfill=True),
            source(spark, version, [1, 4, 5, 6]),
            lookback_range,
        )
        assert get_versions_by_day(stored_df) == [
            (1, 1),
            (2, 1),
            (4, 3),
            (5, 3),
            (6, 2),
        ]
    assert find_missed_ranges(target, DateRange(jan(7))) == []
    backfilled = [
        row[1:]
        for row in read_audit_rows(target, "mode", "batch_date", "stored_rows")[:3]
    ]
    assert backfilled == [(jan(3), 0), (jan(4), 1), (jan(5), 1)]


def test_period_sync_applies_inserts_updates_and_deletes_and_preserves_values(
    spark, tmp_path, run
):
    def make_period(period_id, **overrides):
        return {
            "id": period_id,
            "app_type": "Web",
            "report_date": jan(period_id),
            **overrides,
        }

    hits = [make_hit(n, f"2021-01-0{n} 10:00") for n in (1, 2, 3, 4)]
    initial_dir = write_tables(
        tmp_path / "a", hits=hits, report_periods=map(make_period, (1, 2, 3))
    )
    load_periods(spark, initial_dir, run)
    edited_period = make_period(2, report_date=dt.date(2021, 2, 2))
    current_periods = [
        make_period(1, cd_users=9),
        edited_period,
        make_period(4, cd_users=9),
    ]
    updated_dir = write_tables(
        tmp_path / "b", hits=hits, report_periods=current_periods
    )
    expected = [(1, 1, "kept"), (2, 1, "edited"), (4, 9, "added")]
    assert (
        rows(load_periods(spark, updated_dir, run), "id", "cd_users", "sync_state")
        == expected
    )

    files_before = list_data_files(run.path(spark, "period_users"))
    assert (
        rows(load_periods(spark, updated_dir, run), "id", "cd_users", "sync_state")
        == expected
    )
    assert list_data_files(run.path(spark, "period_users")) == files_before
