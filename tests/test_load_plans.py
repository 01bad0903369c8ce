"""Tests for incremental loads, restatements and updates across reruns, failures and restarts."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from footfall.functions.dates import DateRange
from footfall.plans.catch_up import catch_up, catch_up_by_key
from footfall.plans.reconcile import compare_counts
from footfall.plans.restate import restate
from footfall.plans.target import LoadAbortedError
from footfall.sinks.layouts import (
    partition_by_day,
    partition_by_month,
    partition_by_value,
)
from footfall.sinks.table import Table
from tests.support import list_data_files, day, with_failing_column, make_df, rows

SCHEMA = "id int, date date, app string, version int"


def jan(day_num):
    return day(f"2021-01-{day_num:02}")


def source(spark, version, days=range(1, 7), apps="a"):
    """Return a stub job builder that produces one row per day and app."""
    records = [
        (10 * n + i, jan(n), app, version) for n in days for i, app in enumerate(apps)
    ]
    return lambda _days: make_df(spark, SCHEMA, records)


def get_versions_by_day(df):
    return [(date.day, version) for date, version in rows(df, "date", "version")]


def read_audit_rows(target, *columns):
    return rows(target.audit.read(), *columns)


class CrashOnCommitTable(Table):
    """Commits only the last day, then raises to simulate a crash mid-commit."""

    def replace_slices(self, df, keys, also_clear=None):
        super().replace_slices(df.filter(F.col("date") == jan(6)), keys)
        raise InterruptedError("made-up stop")


def with_commit_crash(target):
    table = target.table
    return replace(
        target, table=CrashOnCommitTable(table.spark, table.path, table.layout)
    )


@pytest.fixture
def target(spark, run):
    return run.target(spark, "job", partition_by_day())


def test_catch_up_appends_only_missing_days(spark, target):
    requested_ranges = []

    def build(days):
        requested_ranges.append(days)
        return source(spark, len(requested_ranges))(days)

    catch_up(target, build, jan(2))
    initial_files = list_data_files(target.table.path)
    catch_up(target, build, jan(4))
    stored_df = catch_up(target, build, jan(4))

    assert get_versions_by_day(stored_df) == [(1, 1), (2, 1), (3, 2), (4, 2)]
    assert requested_ranges[:2] == [DateRange(None, jan(2)), DateRange(jan(3), jan(4))]
    assert initial_files < list_data_files(target.table.path)
    columns = ("batch_date", "status", "mode", "source_rows", "stored_rows")
    assert read_audit_rows(target, *columns) == [
        (jan(n), "Ack", "Insert", 1, 1) for n in range(1, 5)
    ]


def test_failure_aborts_load_and_is_audited(spark, target):
    catch_up(target, source(spark, 1), jan(2))
    with pytest.raises(LoadAbortedError, match="made-up failure"):
        catch_up(
            target,
            lambda days: with_failing_column(source(spark, 2)(days), "version"),
            jan(4),
        )
    assert get_versions_by_day(target.table.read()) == [(1, 1), (2, 1)]
    assert read_audit_rows(target, "status") == [("Ack",), ("Ack",), ("Nack",)]


@pytest.mark.parametrize(
    "layout", [partition_by_day(), partition_by_month()], ids=["by-day", "by-month"]
)
def test_restart_after_partial_commit_leaves_no_gaps_or_duplicates(spark, run, layout):
    target = run.target(spark, "job", layout)
    catch_up(target, source(spark, 1), jan(2))
    with pytest.raises(LoadAbortedError):
        catch_up(with_commit_crash(target), source(spark, 2), jan(6))
    catch_up(target, source(spark, 3), jan(4), tolerance=0)
    stored_df = catch_up(target, source(spark, 4), jan(6), tolerance=0)
    assert get_versions_by_day(stored_df) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 4),
        (6, 4),
    ]


def test_incomplete_last_day_aborts_load_before_writing(spark, target):
    catch_up(target, source(spark, 1), jan(2))
    with pytest.raises(LoadAbortedError, match="too few rows"):
        catch_up(target, source(spark, 2, apps="abc"), jan(4), tolerance=0.5)
    assert get_versions_by_day(target.table.read()) == [(1, 1), (2, 1)]
    columns = ("status", "mode", "batch_date", "source_rows", "stored_rows")
    assert read_audit_rows(target, *columns)[2:] == [
        ("Nack", "Consistency Check", jan(2), 3, 1)
    ]


def test_each_series_resumes_and_is_blocked_independently(spark, run):
    target = run.target(
        spark, "job", partition_by_value("app") | partition_by_month(), series=("app",)
    )
    catch_up(target, source(spark, 1, apps="ab"), jan(1))
    catch_up(target, source(spark, 2, apps="a"), jan(2))
    with pytest.raises(LoadAbortedError, match="of b has"):
        catch_up(target, source(spark, 3, apps="abbc"), jan(3), tolerance=0.1)
    expected = [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 3), ("c", 3), ("c", 3)]
    assert rows(target.table.read(), "app", "version") == expected


def test_compare_counts_allows_shortfall_at_tolerance_and_any_surplus(spark):
    def make_df_from_counts(counts):
        counts_df = make_df(spark, "app string, date date, size int", counts)
        return counts_df.selectExpr("app", "date", "explode(sequence(1, size))")

    stored_counts = [
        ("a", jan(1), 9990),
        ("b", jan(1), 9989),
        ("c", jan(1), 10_500),
        ("d", jan(1), 1),
    ]
    stored_counts += [("d", jan(2), 10_000)]
    source_counts = [(app, date, 10_000) for app, date, _ in stored_counts] + [
        ("e", jan(1), 1)
    ]
    comparison_df = compare_counts(
        make_df_from_counts(source_counts),
        make_df_from_counts(stored_counts),
        ["app"],
        0.001,
    )
    assert rows(comparison_df.filter("is_short"), "app") == [("b",), ("d",), ("e",)]
    assert rows(comparison_df.filter("blocks_load"), "app") == [("b",)]


def test_late_arriving_rows_are_detected_even_when_counts_match(spark, target):
    def load(records, end_date):
        return catch_up_by_key(
            target, make_df(spark, SCHEMA, records), "id", end_date, "mode"
        )

    load([(1, jan(1), "a", 1), (2, jan(2), "a", 1)], jan(2))
    new_records = [
        (2, jan(3), "a", 2),
        (3, jan(2), "a", 2),
        (4, jan(3), "a", 2),
        (5, jan(1), "a", 2),
    ]
    for _ in range(2):
        stored_rows = rows(load(new_records, jan(3)), "id", "version", "mode")
        assert stored_rows == [
            (1, 1, "new"),
            (2, 1, "new"),
            (3, 2, "late"),
            (4, 2, "new"),
        ]
    assert read_audit_rows(target, "mode", "batch_date", "stored_rows")[3:] == [
        ("Late Insert", jan(2), 1)
    ]


def test_restate_loads_history_once_then_overwrites_only_recent_days(spark, target):
    lookback_range = DateRange(jan(4), jan(5))
    restate(target, source(spark, 1), lookback_range)
    range_overwrite_df = restate(
        target, source(spark, 2, days=[1, 4, 6]), lookback_range
    )
    assert get_versions_by_day(range_overwrite_df) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (6, 1),
    ]

    slice_overwrite_df = restate(
        target, source(spark, 3, days=[5]), lookback_range, slices=["date"]
    )
    assert get_versions_by_day(slice_overwrite_df) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 3),
        (6, 1),
    ]


def test_initial_load_is_tracked_per_view(spark, target):
    def load(version, view):
        def build(days):
            return source(spark, version, [1, 2], "ab")(days).withColumn(
                "view_name", F.col("app")
            )

        return restate(
            target, build, DateRange(jan(2)), slices=["date", "view_name"], views=[view]
        )

    load(1, "a")
    load(2, "b")
    assert rows(load(3, "a"), "app", "version") == [
        ("a", 1),
        ("a", 3),
        ("b", 2),
        ("b", 2),
    ]


def test_partially_committed_initial_load_is_rerun_in_full(spark, target):
    with pytest.raises(LoadAbortedError):
        restate(
            with_commit_crash(target),
            source(spark, 1),
            DateRange(jan(6)),
            slices=["date"],
        )
    stored_df = restate(target, source(spark, 2), DateRange(jan(6)), slices=["date"])
    assert get_versions_by_day(stored_df) == [(n, 2) for n in range(1, 7)]
