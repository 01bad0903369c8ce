"""Recompute a lookback window on every run to pick up late-arriving hits.

A date is finalized once a run loads it as the oldest date in its window, or as earlier history.
After an outage, dates can leave the window without being finalized, either because they were never
loaded or because their last load ran too early. Every run reports them until they are backfilled.
"""

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from footfall.functions.dates import (
    ALL_DAYS,
    EMPTY_DATE_RANGE,
    ONE_DAY,
    DateRange,
    is_one_of,
    merge_ranges,
)
from footfall.operators.hits import view_filter
from footfall.plans.target import BuildFn, LoadTarget
from footfall.sinks.audit import AuditRecord, Mode, Status

# Metadata key for the view selections whose initial load started but did not finish. Such a load
# leaves partial data that must not be mistaken for a completed load.
_UNFINISHED_INITIAL_LOADS_KEY = "unfinished_first_loads"
# Metadata key for the finalized date ranges of each explicitly loaded view, and of all views.
_FINALIZED_DAYS_KEY = "settled_days"
_ALL_VIEWS = "*"


def restate(
    target: LoadTarget,
    build_fn: BuildFn,
    lookback: DateRange,
    *,
    slices: Sequence[str] | None = None,
    history: DateRange = ALL_DAYS,
    views: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the `lookback` window of a table, or write all of `history` on the initial load.

    By default, all existing rows in that range are replaced. If `slices` lists key columns, only
    keys present in the new data are replaced. `views` restricts both the load and the initial-load
    check to those views. If the run requests a reload, correction or backfill, that is performed
    instead. Returns the full table.
    """
    if target.mending.reload:
        return target.reload(build_fn, view_filter(views))
    if target.mending.outdated:
        return target.follow(build_fn, view_filter(views))
    if target.mending.backfill:
        return _backfill(target, build_fn, lookback, views)

    table = target.table
    selected_views = sorted(views)
    with target.failures_logged(Mode.REPLACE):
        unfinished = json.loads(table.read_note(_UNFINISHED_INITIAL_LOADS_KEY) or "[]")
        other_unfinished = [entry for entry in unfinished if entry != selected_views]
        is_initial_load = selected_views in unfinished or _needs_initial_load(
            target, views
        )
        if target.mending.corrected:
            return target.correct(
                build_fn,
                view_filter(views),
                EMPTY_DATE_RANGE if is_initial_load else history,
            )
        date_range = history if is_initial_load else lookback
        df = target.traced(
            build_fn(date_range), "first" if is_initial_load else "restate"
        )
        predicate = date_range.holds(target.date_column) & view_filter(views)
        if is_initial_load:
            table.write_note(
                _UNFINISHED_INITIAL_LOADS_KEY,
                json.dumps([*other_unfinished, selected_views]),
            )
        elif gaps := find_missed_ranges(target, lookback, views):
            message = (
                f"{', '.join(map(str, gaps))} left the window unsettled; run a backfill"
            )
            target.audit.append(
                [AuditRecord(target.job, Status.NACK, Mode.MISSED_DAYS, message)]
            )
        if slices is None:
            stored_df = target.replace_where(df, predicate)
        else:
            stored_df = target.replace_slices(df.filter(predicate), slices)
        _mark_finalized(
            target, [DateRange(date_range.first or dt.date.min, lookback.first)], views
        )
        if is_initial_load:
            table.write_note(
                _UNFINISHED_INITIAL_LOADS_KEY, json.dumps(other_unfinished)
            )
        return stored_df


def find_missed_ranges(
    target: LoadTarget, lookback: DateRange, views: Sequence[str] = ()
) -> list[DateRange]:
    """Return the date ranges before `lookback` that at least one of `views` has not finalized."""
    finalized = _read_finalized_ranges(target)
    gaps = []
    for view in views or [_ALL_VIEWS]:
        view_ranges = [*finalized.get(_ALL_VIEWS, []), *finalized.get(view, [])]
        for before, after in pairwise(
            merge_ranges([*view_ranges, DateRange(lookback.first, dt.date.max)])
        ):
            gaps.append(DateRange(before.last + ONE_DAY, after.first - ONE_DAY))
    return merge_ranges(gaps)


def _backfill(
    target: LoadTarget, build_fn: BuildFn, lookback: DateRange, views: Sequence[str]
) -> DataFrame:
    with target.failures_logged(Mode.BACKFILL):
        gaps = find_missed_ranges(target, lookback, views)
        date_range = DateRange(gaps[0].first, gaps[-1].last) if gaps else lookback
        df = target.traced(build_fn(date_range), "backfill")
        if not gaps:
            return target.table.read(df.schema)
        days = [day for gap in gaps for day in gap.days()]
        predicate = is_one_of(target.date_column, days) & view_filter(views)
        stored_df = target.replace_where(df, predicate, Mode.BACKFILL, days)
        _mark_finalized(target, gaps, views)
        return stored_df


def _needs_initial_load(target: LoadTarget, views: Sequence[str]) -> bool:
    if not _read_finalized_ranges(target).keys().isdisjoint([_ALL_VIEWS, *views]):
        return False
    return (
        not target.table.exists()
        or target.table.read(where=view_filter(views)).isEmpty()
    )


def _read_finalized_ranges(target: LoadTarget) -> dict[str, list[DateRange]]:
    raw = json.loads(target.table.read_note(_FINALIZED_DAYS_KEY) or "{}")
    return {view: list(map(DateRange.parse, ranges)) for view, ranges in raw.items()}


def _mark_finalized(
    target: LoadTarget, days: Iterable[DateRange], views: Sequence[str]
) -> None:
    finalized = _read_finalized_ranges(target)
    for view in views or [_ALL_VIEWS]:
        finalized[view] = merge_ranges([*finalized.get(view, []), *days])
    target.table.write_note(_FINALIZED_DAYS_KEY, json.dumps(finalized, default=str))
