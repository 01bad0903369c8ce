"""Incremental loads that append a table's missing days. Normal runs never rewrite stored days."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import EMPTY_DATE_RANGE, ONE_DAY, DateRange
from footfall.plans.progress import (
    lookup_series_date,
    read_committed_rows,
    get_latest_dates,
    loading,
)
from footfall.plans.reconcile import block_series, compare_counts
from footfall.plans.target import (
    WHOLE_TABLE,
    BuildFn,
    LoadAbortedError,
    LoadTarget,
    get_date_span,
)
from footfall.session import cached, staged
from footfall.sinks.audit import Mode

_MIN_DATE_SQL = "DATE '0000-12-31'"


def catch_up(
    target: LoadTarget,
    build: BuildFn,
    end_date: dt.date,
    tolerance: float | None = None,
    built_series: Column | None = None,
) -> DataFrame:
    """Load all days after the last stored day through `end_date` in one plan and return the table.

    If `tolerance` is set, the last stored day is recomputed to reconcile row counts. A series with
    too few rows on that day is skipped, and `LoadAbortedError` is raised after the other series
    have loaded. If the target's run enables repairs, that day is reloaded instead.

    A requested reload overwrites days of the series matching `built_series` (all by default).
    Reloads and corrections stop at each series' last stored day, because writing a later day would
    advance the watermark and make the next load skip the days in between.
    """
    series_filter = F.lit(True) if built_series is None else built_series
    if target.mending.outdated:
        return target.follow(build, series_filter)
    with target.failures_logged(Mode.INSERT):
        committed = read_committed_rows(target)
        watermarks = get_latest_dates(target, committed)
        day = F.col(target.date_column)
        last_day = F.coalesce(
            lookup_series_date(target, watermarks), F.expr(_MIN_DATE_SQL)
        )
        if target.mending.reload:
            return target.reload(build, series_filter & (day <= last_day))
        if target.mending.corrected:
            loaded_range = (
                DateRange(last=max(watermarks.values()))
                if watermarks
                else EMPTY_DATE_RANGE
            )
            return target.correct(
                build, series_filter & (day <= last_day), loaded_range
            )

        days = _days_to_compute(watermarks, end_date, recheck=tolerance is not None)
        with cached(build(days).filter(days.holds(day) & (day >= last_day))) as df:
            blocked = set()
            if watermarks and tolerance is not None:
                is_last_day = (day >= min(watermarks.values())) & (day == last_day)
                sides = [
                    s.filter(is_last_day).withColumn("date", day)
                    for s in (df, committed)
                ]
                comparison = compare_counts(*sides, target.series, tolerance)
                blocked = block_series(target, comparison.filter("is_short"))
                if blocked and target.mending.repair:
                    needs_repair = is_last_day & target.series_label().isin(*blocked)
                    target.replace_where(
                        target.traced(df, "repair"), needs_repair, Mode.REPAIR
                    )
                    blocked = set()
            is_pending = (
                (day > last_day)
                & (day <= end_date)
                & ~target.series_label().isin(*blocked)
            )
            stored = _append_days(
                target, target.traced(df.filter(is_pending), "append"), end_date
            )
    if blocked:
        names = ", ".join(series or "the table" for series in sorted(blocked))
        raise LoadAbortedError(
            f"{target.job}: the last stored day of {names} has too few rows"
        )
    return stored


def _days_to_compute(
    watermarks: dict[str, dt.date], end_date: dt.date, recheck: bool
) -> DateRange:
    """Return the date range to compute.

    The start is unbounded for a table with series, since a new series needs a full backfill.
    """
    last_stored = watermarks.get(WHOLE_TABLE)
    if recheck:
        return DateRange(last_stored, max([end_date, *watermarks.values()]))
    return DateRange(last_stored and last_stored + ONE_DAY, end_date)


def _append_days(target: LoadTarget, df: DataFrame, end_date: dt.date) -> DataFrame:
    daily_counts = target.count_days(df)
    if not daily_counts:
        target.table.declare(df.schema)
        return target.table.read(df.schema)
    with loading(target, daily_counts, end_date):
        target.table.replace_slices(df, (*target.series, target.date_column))
        stored = target.table.read(df.schema)
        written = stored.filter(get_date_span(daily_counts).holds(target.date_column))
        target.confirm(daily_counts, written, Mode.INSERT)
    return stored


def insert_late_rows(target: LoadTarget, df: DataFrame, key: str) -> None:
    """Insert late-arriving rows for the last stored day whose `key` is not yet in the table.

    Keys are compared even if the day's row counts match, since a deleted row can mask a new one.
    """
    with target.failures_logged(Mode.LATE_INSERT):
        committed = read_committed_rows(target)
        watermarks = get_latest_dates(target, committed)
        if not watermarks:
            return
        last_day_df = df.filter(
            F.col(target.date_column) == lookup_series_date(target, watermarks)
        )
        late_df = staged(
            last_day_df.join(committed, key, "left_anti").select(*df.columns), "late"
        )
        if not late_df.isEmpty():
            keys = (*target.series, target.date_column, key)
            target.replace_slices(late_df, keys, Mode.LATE_INSERT)


def catch_up_by_key(
    target: LoadTarget,
    df: DataFrame,
    key: str,
    end_date: dt.date,
    mode_column: str | None = None,
) -> DataFrame:
    """Insert late rows for the last stored day, then append new days, skipping any stored `key`.

    If `mode_column` is set, that column records whether each row was loaded as ``late`` or ``new``.
    """

    def with_load_mode(mode: str) -> DataFrame:
        return df.withColumn(mode_column, F.lit(mode)) if mode_column else df

    def build_new_rows(_: DateRange) -> DataFrame:
        existing = read_committed_rows(target)
        incoming = with_load_mode("new")
        if existing is None:
            return incoming
        if target.mending.reload:
            existing = existing.filter(~target.mending.reload.holds(target.date_column))
        return incoming.join(existing, key, "left_anti").select(incoming.columns)

    with cached(df):
        if not target.mending.reload:
            insert_late_rows(target, target.traced(with_load_mode("late"), "late"), key)
        return catch_up(target, build_new_rows, end_date)
