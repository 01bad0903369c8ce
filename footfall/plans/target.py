"""A job's target table, with audit logging for every write."""

import datetime as dt
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import (
    ALL_DAYS,
    EMPTY_DATE_RANGE,
    DateRange,
    covering_ranges,
    is_one_of,
)
from footfall.operators.joins import join_null_safe
from footfall.operators.shaping import union_by_name
from footfall.session import cached
from footfall.sinks.audit import AuditLog, AuditRecord, Mode, Status
from footfall.sinks.relational import RelationalTable
from footfall.sinks.table import Table

# Computes a job's output for a date range. Any rows returned outside the range are ignored.
BuildFn = Callable[[DateRange], DataFrame]

# Row counts per series and date. Size grows with the number of dates and series, not data volume.
DayCounts = dict[tuple[str, dt.date], int]

# Series label for a table that has no series columns.
WHOLE_TABLE = ""

# Each date range adds a branch to the query plan, so sparse dates are merged into a few ranges.
_MAX_RANGES_PER_BATCH = 3


@dataclass(frozen=True)
class RepairOptions:
    """Repair and reprocessing options for a run.

    With `repair`, a stored date that fails reconciliation is reloaded instead of blocking the load.
    The other options replace the regular load: `reload` overwrites a date range, and `backfill`
    loads the dates that a restated table missed. `outdated` dates are supplied by a stream and are
    overwritten regardless of the run date and load progress. `corrected` dates, whose input has
    changed, are overwritten only within the range already loaded.
    """

    repair: bool = False
    reload: DateRange | None = None
    backfill: bool = False
    outdated: frozenset[dt.date] = frozenset()
    corrected: frozenset[dt.date] = frozenset()


class LoadAbortedError(RuntimeError):
    """Raised when a load is aborted. The cause has already been written to the audit log."""


@contextmanager
def failures_logged(audit: AuditLog, job: str, mode: Mode) -> Iterator[None]:
    """Write any exception from the block to the audit log once and raise `LoadAbortedError`."""
    try:
        yield
    except LoadAbortedError:
        raise
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        audit.append([AuditRecord(job, Status.NACK, mode, message)])
        raise LoadAbortedError(f"{job} failed: {message}") from error


@dataclass(frozen=True)
class LoadTarget:
    """A table loaded by `date_column`. The `series` columns split it into groups, such as apps,
    each with its own load progress and audit records. If `traced_to` is set to a run date, rows get
    lineage columns recording which run wrote them and in which mode.
    """

    job: str
    table: Table | RelationalTable
    audit: AuditLog
    date_column: str = "date"
    series: tuple[str, ...] = ()
    mending: RepairOptions = RepairOptions()
    traced_to: dt.date | None = None

    def traced(self, df: DataFrame, load_mode: str) -> DataFrame:
        """Add the `run_date` and `load_mode` lineage columns if they are enabled for this table."""
        lineage_columns = {
            "run_date": F.lit(self.traced_to),
            "load_mode": F.lit(load_mode),
        }
        return df.withColumns(lineage_columns) if self.traced_to else df

    def series_label(self) -> Column:
        """Return each row's series label, such as ``my_app/false``."""
        return F.concat_ws("/", *self.series)

    def count_days(self, df: DataFrame) -> DayCounts:
        """Count rows per series and date."""
        counts = df.groupBy(self.series_label(), self.date_column).count().collect()
        return {(series, day): count for series, day, count in counts}

    @contextmanager
    def failures_logged(self, mode: Mode) -> Iterator[None]:
        """Prepare the table and run the block, writing any failure to this job's audit log."""
        with failures_logged(self.audit, self.job, mode):
            self.table.prepare()
            yield

    def confirm(
        self, expected_counts: DayCounts, written_df: DataFrame, mode: Mode
    ) -> None:
        """Log expected and written row counts per series and date, and abort on any mismatch."""
        actual_counts = self.count_days(written_df) if expected_counts else {}
        records = []
        for (series, day), source_rows in sorted(expected_counts.items()):
            stored_rows = actual_counts.get((series, day), 0)
            status, message = (
                (Status.ACK, "all rows stored")
                if stored_rows == source_rows
                else (Status.NACK, "stored rows differ from computed rows")
            )
            batch_fields = (series or None, day, source_rows, stored_rows)
            records.append(AuditRecord(self.job, status, mode, message, *batch_fields))
        self.audit.append(records)
        if any(record.status == Status.NACK for record in records):
            raise LoadAbortedError(f"{self.job}: stored rows differ from computed rows")

    def replace_slices(
        self,
        df: DataFrame,
        keys: Sequence[str],
        mode: Mode = Mode.REPLACE,
        also_clear: DataFrame | None = None,
    ) -> DataFrame:
        """Run `Table.replace_slices` with audit logging and return the full table."""
        with self.failures_logged(mode), cached(df):
            counts, table_existed = self.count_days(df), self.table.exists()
            if also_clear is not None:
                counts = dict.fromkeys(self.count_days(also_clear), 0) | counts
            self.table.replace_slices(df, keys, also_clear)
            stored_df = written_df = self.table.read(df.schema)
            if table_existed:
                written_df = join_null_safe(stored_df, df, keys, "left_semi")
            self.confirm(
                counts,
                written_df.filter(get_date_span(counts).holds(self.date_column)),
                mode,
            )
            return stored_df

    def replace_where(
        self,
        df: DataFrame,
        predicate: Column,
        mode: Mode = Mode.REPLACE,
        days: Iterable[dt.date] = (),
    ) -> DataFrame:
        """Run `Table.replace_where`, auditing `days` even if empty, and return the full table."""
        with self.failures_logged(mode), cached(df.filter(predicate)) as incoming_df:
            counts = self.count_days(incoming_df)
            empty_days = set(days).difference(day for _, day in counts)
            self.table.replace_where(incoming_df, predicate)
            stored_df = self.table.read(df.schema)
            expected_counts = counts | {(WHOLE_TABLE, day): 0 for day in empty_days}
            self.confirm(expected_counts, stored_df.filter(predicate), mode)
            return stored_df

    def reload(self, build_fn: BuildFn, row_filter: Column) -> DataFrame:
        """Overwrite rows matching `row_filter` in the run's reload date range."""
        days = self.mending.reload
        with self.failures_logged(Mode.RELOAD):
            df = self.traced(build_fn(days), "reload")
            predicate = days.holds(self.date_column) & row_filter
            return self.replace_where(df, predicate, Mode.RELOAD, days.days())

    def follow(self, build_fn: BuildFn, row_filter: Column) -> DataFrame:
        """Overwrite rows matching `row_filter` on the dates that a stream marked as outdated."""
        return self._rebuild(build_fn, row_filter, self.mending.outdated, Mode.STREAM)

    def correct(
        self, build_fn: BuildFn, row_filter: Column, loaded_range: DateRange = ALL_DAYS
    ) -> DataFrame:
        """Overwrite rows matching `row_filter` on the corrected dates within `loaded_range`."""
        if days := [day for day in self.mending.corrected if day in loaded_range]:
            return self._rebuild(build_fn, row_filter, days, Mode.CORRECTION)
        return self.table.read(
            self.traced(build_fn(EMPTY_DATE_RANGE), "correction").schema
        )

    def _rebuild(
        self,
        build_fn: BuildFn,
        row_filter: Column,
        days: Collection[dt.date],
        mode: Mode,
    ) -> DataFrame:
        with self.failures_logged(mode):
            ranges = covering_ranges(days, _MAX_RANGES_PER_BATCH)
            df = union_by_name(
                build_fn(span).filter(span.holds(self.date_column)) for span in ranges
            )
            predicate = is_one_of(self.date_column, days) & row_filter
            return self.replace_where(
                self.traced(df, mode.lower()), predicate, mode, days
            )


def get_date_span(counts: DayCounts) -> DateRange:
    """Return the range from the earliest to the latest date in `counts`."""
    days = [day for _, day in counts]
    return DateRange(min(days, default=None), max(days, default=None))
