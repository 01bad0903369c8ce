"""Local days and ranges of days. Nothing here depends on the session's time zone."""

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, as_column
from footfall.settings import SHOP_TIMEZONE

ONE_DAY = dt.timedelta(days=1)

_SECONDS_PER_DAY = 24 * 60 * 60
_SECONDS_BEFORE_1970 = (dt.date(1970, 1, 1) - dt.date.min).days * _SECONDS_PER_DAY


def wall_clock(moment: dt.date | dt.datetime) -> Column:
    """A timestamp literal without a zone; a date stands for its midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def _epoch_seconds(utc_time: ColumnOrName) -> Column:
    """Whole seconds since 1970, rounded down, without a cast through the session's zone."""
    since_year_one = (as_column(utc_time) - wall_clock(dt.date.min)).cast("bigint")
    return since_year_one - _SECONDS_BEFORE_1970


def local_day(utc_time: ColumnOrName, zone: str = SHOP_TIMEZONE) -> Column:
    """The calendar day in `zone` at a UTC instant, following summer time.

    `convert_timezone` would be shorter, but it parses the zone's name again for every row, which
    costs several times as much as scanning the row.
    """
    local = F.from_utc_timestamp(F.timestamp_seconds(_epoch_seconds(utc_time)), zone)
    return F.date_from_unix_date(F.floor(F.unix_seconds(local) / _SECONDS_PER_DAY))


def month_start(day: ColumnOrName) -> Column:
    """The first day of the Gregorian month."""
    return F.trunc(day, "month")


def week_start(day: ColumnOrName, first_weekday: str = "Saturday") -> Column:
    """The first day of the week; the shop's week begins on Saturday."""
    return F.next_day(F.date_sub(day, 7), first_weekday)


def is_one_of(column: str, days: Iterable[dt.date]) -> Column:
    """Test a date column against a list of days, in a form that prunes folders."""
    listed = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{column} IN ({listed})") if listed else F.lit(False)


def time_slot(time: ColumnOrName, length: dt.timedelta) -> Column:
    """The number of the fixed-length slot of time in which a timestamp falls."""
    return F.floor(_epoch_seconds(time) / length.total_seconds())


@dataclass(frozen=True)
class DateRange:
    """The days from `first` to `last`, both included. An end that is None is open."""

    first: dt.date | None = None
    last: dt.date | None = None

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    def __contains__(self, day: dt.date) -> bool:
        return (self.first or dt.date.min) <= day <= (self.last or dt.date.max)

    @classmethod
    def parse(cls, text: str) -> "DateRange":
        """The range that prints as `text`."""
        return cls(
            *(dt.date.fromisoformat(end) if end else None for end in text.split(".."))
        )

    def days(self) -> list[dt.date]:
        """Every day of the range; none if an end is open."""
        length = (self.last - self.first).days + 1 if self.first and self.last else 0
        return [self.first + later * ONE_DAY for later in range(length)]

    def with_history(self) -> "DateRange":
        """Every day up to the end of this range."""
        return DateRange(None, self.last)

    def holds(self, day: ColumnOrName = "date") -> Column:
        """Test a date column."""
        return self._bounds(day, F.lit)

    def holds_wall_clock(self, time: ColumnOrName) -> Column:
        """Test a column of local timestamps, as plain comparisons that reach the scan."""
        return self._bounds(time, wall_clock)

    def holds_instant(
        self, utc_time: ColumnOrName, zone: str = SHOP_TIMEZONE
    ) -> Column:
        """Test a column of UTC timestamps, as plain comparisons that reach the scan."""
        return self._bounds(
            utc_time,
            lambda day: F.convert_timezone(F.lit(zone), F.lit("UTC"), wall_clock(day)),
        )

    def _bounds(
        self, value: ColumnOrName, start_of: Callable[[dt.date], Column]
    ) -> Column:
        test = F.lit(True)
        if self.first:
            test &= as_column(value) >= start_of(self.first)
        if self.last and self.last < dt.date.max:
            test &= as_column(value) < start_of(self.last + ONE_DAY)
        return test


ALL_DAYS = DateRange()
EMPTY_DATE_RANGE = DateRange(dt.date(1970, 1, 2), dt.date(1970, 1, 1))


def merge_ranges(ranges: Iterable[DateRange]) -> list[DateRange]:
    """The days of closed `ranges` as the fewest ranges, in order."""
    merged = []
    for days in sorted(ranges, key=lambda days: days.first):
        if merged and days.first - merged[-1].last <= ONE_DAY:
            merged[-1] = DateRange(merged[-1].first, max(merged[-1].last, days.last))
        else:
            merged.append(days)
    return merged


def covering_ranges(days: Iterable[dt.date], most: int) -> list[DateRange]:
    """At `most` that many ranges, in order, that hold all `days` and as few others as can be."""
    ranges = merge_ranges(DateRange(day, day) for day in days)
    gaps = [DateRange(before.last, after.first) for before, after in pairwise(ranges)]
    gaps.sort(key=lambda gap: gap.last - gap.first, reverse=True)
    return merge_ranges([*ranges, *gaps[most - 1 :]])
