"""Incrementally update the tables of daily loads from the hit stream.

New hits in each micro-batch are appended to the warehouse hit table. Each load then rebuilds from
that table only the dates those hits can affect, as determined by its `AffectedDatesFn`.

Every load's stale dates are persisted before the hits are written, and cleared as each load
completes. After a failure at any point, the batch that Spark replays finishes the remaining work.
"""

import datetime as dt
import json
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import month_start
from footfall.functions.jalali import jalali_month_start
from footfall.jobs.audience.active_users import LOOK_BACK_DAYS, TRAILING_DAYS
from footfall.jobs.audience.periods import explode_cell_ranges
from footfall.jobs.audience.presence import visitor_days
from footfall.jobs.audience.profiles import (
    find_superseded_first_views,
    profile_table,
    visitor_profiles,
)
from footfall.jobs.traffic.ingest import hit_table, find_new_hits
from footfall.operators.joins import join_null_safe
from footfall.operators.selection import Selection
from footfall.plans.nightly import Loader
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.plans.target import RepairOptions, failures_logged
from footfall.session import create_small_df, staged
from footfall.sinks import notes
from footfall.sinks.audit import Mode
from footfall.sources.tables import DataDir, Inputs, read_table
from footfall.streaming.follower import StreamJob, collect_distinct_dates


@dataclass(frozen=True)
class IncomingBatch:
    """New `hits` that are about to be written, and the run's `inputs` before that write."""

    spark: SparkSession
    inputs: Inputs
    run: Run
    hits: DataFrame
    has_earlier_hits: bool
    active_days: set[dt.date]
    names_visitors: bool = True

    @cached_property
    def days(self) -> frozenset[dt.date]:
        """The distinct dates of the hits."""
        return frozenset(collect_distinct_dates(self.hits))

    @classmethod
    def of_days(
        cls,
        spark: SparkSession,
        inputs: Inputs,
        run: Run,
        days: set[dt.date],
        stored_days: set[dt.date],
    ) -> Self:
        """Build a placeholder batch for any hits added or deleted on `days`, given `stored_days`."""
        schema = "date date, view_name string, user_id bigint, device string"
        placeholder_df = create_small_df(spark, ({"date": day} for day in days), schema)
        return cls(
            spark,
            inputs,
            run,
            placeholder_df,
            False,
            stored_days | days,
            names_visitors=False,
        )


# Returns the dates in a load's table that an incoming batch can affect.
AffectedDatesFn = Callable[[IncomingBatch], set[dt.date]]


def own_days(arrivals: IncomingBatch) -> set[dt.date]:
    """Return the dates of the hits, which is sufficient for loads whose sessions end at midnight."""
    return set(arrivals.days)


def days_of_user_windows(arrivals: IncomingBatch) -> set[dt.date]:
    """Return `own_days` plus dates whose month, Jalali month or 30-day window gains a visitor-day."""
    visits = arrivals.hits.select("date", "view_name", "user_id", "device").distinct()
    if arrivals.has_earlier_hits:
        visits = staged(visits, "visits")
        existing_visits = visitor_days(arrivals.spark, arrivals.inputs, arrivals.run)
        existing_visits = Selection(visits, ("date", "user_id")).among(existing_visits)
        visits = join_null_safe(visits, existing_visits, visits.columns, "left_anti")
    window_end = F.explode(
        F.sequence("date", F.date_add("date", LOOK_BACK_DAYS))
    ).alias("later")
    in_window = F.datediff("later", "date") < TRAILING_DAYS
    for period_start in (month_start, jalali_month_start):
        in_window |= period_start("later") <= F.col("date")
    affected_df = (
        visits.select("date").distinct().select("date", window_end).filter(in_window)
    )
    affected_days = collect_distinct_dates(
        affected_df.select(F.col("later").alias("date"))
    )
    return own_days(arrivals) | arrivals.active_days.intersection(affected_days)


def days_of_first_visits(arrivals: IncomingBatch) -> set[dt.date]:
    """Return `own_days` plus dates on which a user's first visit is superseded by an earlier one.

    If the batch does not identify its visitors, any later date may be affected.
    """
    if not arrivals.names_visitors:
        earliest = min(own_days(arrivals))
        return {day for day in arrivals.active_days if day >= earliest}
    if not arrivals.has_earlier_hits:
        return own_days(arrivals)
    visitor_profiles(arrivals.spark, arrivals.inputs, arrivals.run)
    superseded_df = find_superseded_first_views(
        profile_table(arrivals.spark, arrivals.run), arrivals.hits
    )
    return own_days(arrivals).union(collect_distinct_dates(superseded_df))


def days_of_periods(arrivals: IncomingBatch) -> set[dt.date]:
    """Return the report dates of periods with a date range that contains any of the hits."""
    periods = read_table(arrivals.spark, arrivals.inputs, "report_periods")
    days = F.lit(sorted(own_days(arrivals))).cast("array<date>")
    contains_hit_date = F.exists(
        days, lambda day: day.between(F.col("first_date"), F.col("last_date"))
    )
    affected_df = periods.join(
        explode_cell_ranges(periods).filter(contains_hit_date), "id", "left_semi"
    )
    return set(
        collect_distinct_dates(affected_df.select(F.col("report_date").alias("date")))
    )


class DailyLoads(StreamJob):
    """Keeps the tables of daily loads consistent with all hits received so far.

    `loads` maps each load's name to its loader and `AffectedDatesFn`, and `data_dir` holds any
    other inputs they need. A newly added load first backfills all dates of the stored hits.
    """

    name = "daily_loads"
    reads = ("*",)

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        loads: Mapping[str, tuple[Loader, AffectedDatesFn]],
        run: Run = AD_HOC_RUN,
    ) -> None:
        super().__init__(spark, run)
        self._loads, self._hits = loads, hit_table(spark, self.run)
        self._inputs = Inputs.of(data_dir).with_table("hits", self._hits.path)
        self._note = f"{self.state}/outdated_days"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def held(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        """Stage the batch so each step reads only its own columns. Hits are deduplicated on write."""
        return nullcontext(staged(batch, "hits"))

    def apply(self, batch: DataFrame) -> None:
        self._hits.prepare()
        new_hits = find_new_hits(self._hits, batch)
        stale_days = self._outdated_days(new_hits)
        self._write_note(stale_days)
        self._hits.append(new_hits, distinct=True)
        for name, (loader, _) in self._loads.items():
            if days := frozenset(stale_days[name]):
                run = replace(self.run, mending=RepairOptions(outdated=days))
                with failures_logged(run.audit(self.spark), name, Mode.STREAM):
                    loader(self.spark, self._inputs, run)
                stale_days[name] = set()
                self._write_note(stale_days)

    def _outdated_days(self, new_hits: DataFrame) -> dict[str, set[dt.date]]:
        pending = json.loads(notes.read_note(self.spark, self._note) or "{}")
        stored_days = self._hits.folder_days()
        days = stored_days.union(collect_distinct_dates(new_hits))
        arrivals = IncomingBatch(
            self.spark, self._inputs, self.run, new_hits, bool(stored_days), days
        )
        affected_by_fn = {
            fn: fn(arrivals) for fn in {fn for _, fn in self._loads.values()}
        }
        stale_days = {}
        for name, (_, dates_fn) in self._loads.items():
            stale_days[name] = affected_by_fn[dates_fn].union(
                map(dt.date.fromisoformat, pending.get(name, []))
            )
            if stored_days and name not in pending:
                backfill_batch = replace(
                    arrivals, hits=self._hits.read(), has_earlier_hits=False
                )
                stale_days[name] |= dates_fn(backfill_batch)
        return stale_days

    def _write_note(self, stale_days: Mapping[str, set[dt.date]]) -> None:
        payload = {name: sorted(map(str, days)) for name, days in stale_days.items()}
        notes.write_note(self.spark, self._note, json.dumps(payload))
