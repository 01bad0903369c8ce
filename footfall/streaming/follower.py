"""Base classes and helpers for streaming jobs.

Hits can arrive days late and must not be dropped, but state without a watermark grows unbounded.
Each micro-batch therefore appends the few columns it needs to a date-partitioned log, from which
any result can be recomputed. Jobs that keep recent data in Spark's state store need the log only
for data that arrives behind the watermark.

Spark may replay a batch after a restart. This only adds duplicates to the log, and duplicates are
counted once, so the results exactly match those of a single batch computation.
"""

import datetime as dt
import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.functions.dates import ONE_DAY, is_one_of
from footfall.operators.hits import assign_local_day
from footfall.plans.run import AD_HOC_RUN, Run, hits_before_cutoff
from footfall.session import cached, session_option, temporary_stages
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.layouts import PartitionLayout, partition_by_day
from footfall.sinks.table import Table

COMPACT_EVERY = 32

_LATEST_EVENT_KEY = "newest_event"
# No-data micro-batches would only evict state, which the next batch with data does anyway.
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


class StreamJob(ABC):
    """Selects the `reads` columns of a `source` stream and passes each micro-batch to `apply`."""

    name: str
    source: str = "hits"
    reads: tuple[str, ...]

    def __init__(self, spark: SparkSession, run: Run = AD_HOC_RUN) -> None:
        self.spark, self.run = spark, run.located(spark)
        self.batch_no = 0
        self.state = self.run.path(spark, f"stream_state/{self.name}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame. By default, add each hit's local date."""
        return assign_local_day(stream)

    def held(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        """Persist a batch while it is processed. By default, deduplicate and cache it."""
        return cached(batch.distinct())

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the results with a batch of prepared rows. Must be idempotent."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval`, it stops once it has caught up.

        Hits erased before the query starts are filtered out.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        if excluded := self.run.screened(self.spark, "").barred.get(self.source):
            stream = excluded.removed_from(stream)
        with session_option(stream.sparkSession, _NO_DATA_BATCHES_SETTING, "false"):
            return (
                self.prepare(stream.select(*self.reads))
                .writeStream.outputMode("update")
                .foreachBatch(self._apply_batch)
                .option("checkpointLocation", f"{self.state}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.batch_no = batch_id
        # Spark disables AQE in a stateful query's session. The streaming plan is fixed by now.
        aqe_enabled = session_option(
            batch.sparkSession, "spark.sql.adaptive.enabled", "true"
        )
        with aqe_enabled, temporary_stages(self.spark), self.held(batch) as df:
            # State is committed only if the whole batch is consumed, which `apply` may not do.
            df.count()
            self.apply(df)


class StreamingTableJob(StreamJob):
    """A streaming job that maintains the warehouse table `name`, backed by a log for recomputation.

    Small tables set a partition `layout`. Tables that grow with traffic set `keys` instead, so
    that each batch writes only the rows it changes.
    """

    schema: str
    layout: PartitionLayout
    keys: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, run: Run = AD_HOC_RUN) -> None:
        super().__init__(spark, run)
        table_cls, keys_or_layout = (
            (KeyedTable, self.keys) if self.keys else (Table, self.layout)
        )
        self.table = table_cls(spark, self.run.path(spark, self.name), keys_or_layout)
        visitor_cols = ("user_id",) if "user_id" in self.reads else ()
        self.log = Table(spark, f"{self.state}/log", partition_by_day(), visitor_cols)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.log.prepare()
        self.table.prepare()
        return super().start(stream, trigger_interval)

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read(StructType.fromDDL(self.schema))

    def remember(self, df: DataFrame, is_cached: bool = False) -> list[dt.date]:
        """Append rows to the log and return their dates, periodically compacting those partitions.

        Set `is_cached` to skip caching when `df` is already persisted, e.g. as part of the batch.
        """
        with nullcontext() if is_cached else cached(df):
            days = collect_distinct_dates(df)
            self.log.append(df)
        if (self.batch_no + 1) % COMPACT_EVERY == 0:
            self.log.compact(df.schema, is_one_of("date", days))
        return days

    def recall(self, schema: StructType, days: Iterable[dt.date]) -> DataFrame:
        """Read all logged rows for the given dates."""
        return self.log.read(schema, is_one_of("date", days))

    def closed_through(
        self, batch: DataFrame, event_time: Column, delay: dt.timedelta
    ) -> Column:
        """Return the maximum `event_time` of earlier batches minus `delay`, and record this batch's.

        A watermark with the same delay never exceeds this value, and both start at the Unix epoch.
        """
        last_batch_id, previous_max, overall_max = json.loads(
            self.log.read_note(_LATEST_EVENT_KEY) or "[-1, 0, 0]"
        )
        previous_max = previous_max if last_batch_id == self.batch_no else overall_max
        (batch_max,) = batch.agg(F.max(F.unix_seconds(event_time))).first()
        self.log.write_note(
            _LATEST_EVENT_KEY,
            json.dumps([self.batch_no, previous_max, max(overall_max, batch_max or 0)]),
        )
        return F.timestamp_seconds(F.lit(max(previous_max - delay.total_seconds(), 0)))

    def erase(self, erasures: DataFrame) -> Iterator[tuple[str, int]]:
        """Delete each `user_id`'s rows before its `cutoff`; yield (table path, deleted count)."""
        if self.log.exists():
            yield self.log.path, self.log.erase(hits_before_cutoff(erasures))


def collect_distinct_dates(df: DataFrame) -> list[dt.date]:
    """Collect the distinct values of the `date` column."""
    return [day for (day,) in df.select("date").distinct().collect()]


def expand_dates(
    days: Iterable[dt.date], before: int = 0, after: int = 0
) -> set[dt.date]:
    """Return the given dates plus the `before` preceding and `after` following days of each."""
    return {
        day + offset * ONE_DAY for day in days for offset in range(-before, after + 1)
    }
