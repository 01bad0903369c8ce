"""Progress tracking for incremental (catch-up) loads.

The high-water mark of each series is its latest date in the table. That alone is not enough,
because Spark commits partition directories one at a time and a crash mid-commit leaves only some
dates written. A load therefore records its date range in the table metadata before writing and
clears it afterwards. Dates in a recorded range are not considered loaded.
"""

import datetime as dt
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import ONE_DAY, DateRange
from footfall.plans.target import WHOLE_TABLE, DayCounts, LoadTarget
from footfall.session import literal_records

_UNFINISHED_LOAD_KEY = "unfinished_load"


def lookup_series_date(
    target: LoadTarget, dates_by_series: Mapping[str, dt.date]
) -> Column:
    """Look up the date for each row's series, returning null if the series has no entry."""
    if not target.series or not dates_by_series:
        return F.lit(dates_by_series.get(WHOLE_TABLE)).cast("date")
    entries = (
        {"series": series, "day": day} for series, day in dates_by_series.items()
    )
    lookup = F.map_from_entries(literal_records(entries, "series string, day date"))
    return F.try_element_at(lookup, target.series_label())


def read_committed_rows(target: LoadTarget) -> DataFrame | None:
    """Read the table, excluding rows from interrupted loads. Return None if it does not exist."""
    if not target.table.exists():
        return None
    stored_df = target.table.read()
    start_dates = {
        series: days.first for series, days in _read_unfinished_ranges(target).items()
    }
    if not start_dates:
        return stored_df
    is_uncommitted = F.col(target.date_column) >= lookup_series_date(
        target, start_dates
    )
    return stored_df.filter(~is_uncommitted.eqNullSafe(True))


def get_latest_dates(
    target: LoadTarget, committed_df: DataFrame | None
) -> dict[str, dt.date]:
    """Return the latest date per series in the output of `read_committed_rows`.

    For a table without series, only the latest partition is scanned unless it has no committed rows.
    """
    if committed_df is None:
        return {}

    def get_max_dates_since(start_date: dt.date | None) -> dict[str, dt.date]:
        df = committed_df.filter(DateRange(start_date).holds(target.date_column))
        return dict(
            df.groupBy(target.series_label()).agg(F.max(target.date_column)).collect()
        )

    partition_date = None if target.series else target.table.newest_folder_day()
    return (
        partition_date and get_max_dates_since(partition_date)
    ) or get_max_dates_since(None)


@contextmanager
def loading(
    target: LoadTarget, computed: DayCounts, through: dt.date
) -> Iterator[None]:
    """Mark the `computed` dates as unfinished until the block completes successfully."""
    unfinished = _read_unfinished_ranges(target)
    for series, day in computed:
        date_range = unfinished.get(series, DateRange(day, day))
        unfinished[series] = DateRange(
            min(date_range.first, day), max(date_range.last, day)
        )
    _note(target, unfinished)
    yield
    for series in {series for series, _ in computed}:
        date_range = unfinished.pop(series)
        if date_range.last > through:
            unfinished[series] = DateRange(through + ONE_DAY, date_range.last)
    _note(target, unfinished)


def _read_unfinished_ranges(target: LoadTarget) -> dict[str, DateRange]:
    raw = json.loads(target.table.read_note(_UNFINISHED_LOAD_KEY) or "{}")
    return {
        series: DateRange(*map(dt.date.fromisoformat, bounds))
        for series, bounds in raw.items()
    }


def _note(target: LoadTarget, unfinished: Mapping[str, DateRange]) -> None:
    payload = {
        series: [str(days.first), str(days.last)] for series, days in unfinished.items()
    }
    target.table.write_note(_UNFINISHED_LOAD_KEY, json.dumps(payload))
